"""Decontamination, quality rules, the classifier, mixing and sharding."""

import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tabrisk.llm import decontamination, line_quality, mixing, quality_classifier, sharding
from tests.llm.corpus import by_id, documents, folded, rows, words


def test_benchmark_overlap_matches_a_plain_search(spark):
    texts = [r[1] for r in rows() if r[1]]
    items = [(1, texts[0]), (20, texts[8]), (3, "one"), (4, None), (5, ""), (None, texts[9]), (6, texts[0]),
             (7, "Two-words")]
    fold = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", folded(t))
    patterns = {}
    for item, text in items:
        found = fold(text)
        for i in range(max(len(found) - 13, 0) + 1 if found else 0):
            patterns.setdefault(tuple(found[i:i + 13]), set()).add(item)
    expected = {}
    for doc_id, text, *_ in rows():
        found, hit, of = fold(text), set(), set()
        for size in {len(p) for p in patterns}:
            for i in range(len(found) - size + 1):
                if tuple(found[i:i + size]) in patterns:
                    hit.update(range(i, i + size))
                    of |= patterns[tuple(found[i:i + size])]
        expected[doc_id] = (len(found), sorted(hit), sorted(str(i) for i in of if i is not None),
                            bool(hit) and 20 * len(hit) >= len(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (200_000, 60):  # one pass over the documents, and several
        found = decontamination.benchmark_overlap(documents(spark), benchmark, ["doc_id"],
                                                  block_words=block_words)
        assert by_id(found.select("row.doc_id", "n_words", "hits", "items",
                                  decontamination.is_contaminated().alias("bad"))) == expected
    clean = decontamination.without_contaminated(documents(spark), benchmark)
    assert clean.columns == documents(spark).columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, x in expected.items() if not x[3]}
    nothing = decontamination.benchmark_overlap(documents(spark), benchmark.limit(0), ["doc_id"])
    assert nothing.where("size(hits) > 0").count() == 0


def test_quality_figures(spark):
    everything = line_quality.fit_line_model([])
    expected = {}
    for doc_id, text, *_ in rows():
        found, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        often, hit = Counter(windows), set()
        for i, window in enumerate(windows):
            if often[window] > 1:
                hit.update(range(i, i + 5))
        failed = len(found) < 10 or 100 * len(hit) > 20 * len(found)
        expected[doc_id] = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
                            len(lines) - len(set(lines)), len(hit), failed, not failed)
    found = line_quality.judge_documents(documents(spark), everything, ["doc_id"])
    assert by_id(found.select("row.doc_id", *found.columns[1:-1])) == expected


def test_line_labels_are_the_best_of_all(spark):
    model = line_quality.LineModel([0.5, -1.5, 2.0, -0.1], [[0.7, -0.4], [-0.9, 0.3]])
    draw = np.random.default_rng(1)
    for _ in range(50):
        looks = draw.integers(0, 4, 7).tolist()
        score = lambda labels: sum(model.content[x] for x, y in zip(looks, labels) if y) + sum(
            model.change[a][b] for a, b in zip(labels, labels[1:]))
        every = [[n >> i & 1 for i in range(7)] for n in range(2**7)]
        assert math.isclose(score(model.decode(looks)), max(map(score, every)))
    assert model.decode([]) == []


def test_line_model_learns_from_the_end_of_long_texts(spark):
    """Made-up texts: the poor ones turn into shouting after a hundred plain lines."""
    plain = [f"line {i} tells of something else" for i in range(100)]
    shout = [f"BUY NOW {i} AND SAVE" for i in range(150)]
    texts = [(i, "\n".join(plain + shout * (i % 2))) for i in range(20)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(20)], "doc_id long, quality int")
    model = line_quality.train_line_model(docs, labels)
    looks = line_quality.line_looks(plain + shout)[0]
    assert model.decode(looks) == [1] * 100 + [0] * 150


def test_counted_chains_weigh_as_much_as_repeated_ones():
    chains = [(1, bytes([0, 0, 4, 0]), 3), (0, bytes([0, 4, 4]), 2), (0, bytes([4]), 1), (1, b"", 5)]
    counted = line_quality.fit_line_model(chains)
    repeated = line_quality.fit_line_model([(q, x, 1) for q, x, times in chains for _ in range(times)])
    assert np.allclose(counted.content, repeated.content) and np.allclose(counted.change, repeated.change)


def labelled(spark, tiny):
    read = lambda name: spark.read.parquet(f"{tiny}/{name}.parquet")
    return read("documents"), read("labels")


def test_models_tell_held_out_quality(spark, sf001):
    docs, labels = labelled(spark, sf001)
    weights = quality_classifier.train_classifier(docs, labels)
    scored = quality_classifier.score_documents(docs, weights, ["doc_id"]).select("row.doc_id", "score")
    model = line_quality.train_line_model(docs, labels)
    judged = line_quality.judge_documents(docs, model, ["doc_id"]).select("row.doc_id", "kept", "base_failed")
    new = scored.join(judged, "doc_id").join(labels, "doc_id").where(
        quality_classifier.held_out(F.col("doc_id"))).collect()
    good, bad = ([r for r in new if r["quality"] == q] for q in (1, 0))
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 for r in new)
    above = sum(a["score"] > b["score"] for a in good for b in bad) / len(good) / len(bad)
    assert above > 0.95
    assert all(r["kept"] or r["base_failed"] for r in good)
    assert sum(r["kept"] for r in bad) <= 0.2 * len(bad)


def test_classifier_on_odd_rows(spark):
    labels = spark.createDataFrame([(0, 1), (3, None), (None, 0)], "doc_id long, quality int")
    weights = quality_classifier.train_classifier(documents(spark), labels.limit(0))
    scored = quality_classifier.score_documents(documents(spark), weights, ["doc_id"])
    assert scored.count() == len(rows()) and scored.where("score != 0.5").count() == 0
    assert quality_classifier.train_classifier(documents(spark), labels).shape == weights.shape


def test_targets_share_what_capped_sources_leave(spark):
    sizes = {"a": 10, "b": 500, "c": 300, "d": 40, "é": 900, None: 60, "e": 0}
    order = sorted(k for k in sizes if k is not None) + [None]
    weight = {k: (5, 2, 1)[i % 3] for i, k in enumerate(order)}
    due, capped = 1.5 * sum(sizes.values()), set()
    while True:
        left = due - sum(2 * sizes[k] for k in capped)
        free = sum(weight[k] for k in sizes if k not in capped)
        target = {k: 2 * sizes[k] if k in capped else left * weight[k] / free for k in sizes}
        above = {k for k in sizes if target[k] > 2 * sizes[k]}
        if not above:
            break
        capped |= above
    table = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(table, (5, 2, 1), 1.5, 2.0).collect()}
    assert all(math.isclose(found[k], target[k], abs_tol=1e-6) for k in sizes)


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("some few words").alias("text"),
                                      F.element_at(F.array(F.lit("x"), F.lit("y"), F.lit(None)),
                                                   (F.when(F.col("id") % 3 > 0, 1).otherwise(2)
                                                    + (F.col("id") % 6 == 0).cast("int")).cast("int")).alias("source"))
    mixed = mixing.mix_sources(docs)
    sources = mixed.groupBy("row.source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"),
                                              F.first("target").alias("target")).collect()
    assert len(sources) == 3 and all(abs(r["taken"] / r["target"] - 1) < 0.05 for r in sources)
    assert mixed.exceptAll(mixing.mix_sources(docs.repartition(3))).count() == 0
    taken = mixing.take_copies(mixing.mix_sources(documents(spark)))
    assert taken.columns == documents(spark).columns
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_shards_move_only_into_the_new_one(spark):
    keys = spark.range(30_000)
    placed = keys.select(*[sharding.jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 40, 41, 300)]).collect()
    assert {r["s1"] for r in placed} == {0}
    assert all(r["s41"] in (r["s40"], 40) for r in placed)
    assert 500 < sum(r["s41"] == 40 for r in placed) < 1000
    sizes = Counter(r["s300"] for r in placed)
    assert set(sizes) == set(range(300)) and max(sizes.values()) < 160


def test_shard_layout(spark):
    found = sharding.shard_layout(documents(spark), 5).collect()
    texts = {r[0]: (r[1] or "").encode() for r in rows()}
    assert len(found) == len(rows())
    for r in found:
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 16, zlib.crc32(texts[r["doc_id"]]))
    for shard in range(5):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_layout(documents(spark, []), 5).count() == 0
    nulls = sharding.shard_layout(documents(spark, [(None, "a", "b", 1, "x", 1)] * 3), 5).collect()
    assert len({r["shard"] for r in nulls}) == 1 and sorted(r["slot"] for r in nulls) == [0, 1, 2]
