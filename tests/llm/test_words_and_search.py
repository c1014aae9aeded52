"""Spelling variants, ranked search and the toxicity score."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tabrisk.llm import queries, search, spelling, toxicity
from tests.llm.corpus import by_id, documents, folded, rows


def plain_variants(texts, shortest, least, times):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", folded(t)) if len(w) >= shortest)
    known = {w: n for w, n in counts.items() if n >= least}
    letters = {c for w in known for c in w}

    def edits(w):
        return {w[:i] + c + w[i + cut:] for i in range(len(w) + 1) for cut in (0, 1) for c in [*letters, ""]} - {w}

    near = {w: [v for v in edits(w) if v in known] for w in known}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        if best and known[best] >= times * known[w]:
            form[w] = best
    out = set()
    for w in known:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, known[w], len(near[w]), known.get(form.get(w))))
    return out


def test_spelling_variants_match_plain_edits(spark):
    texts = [r[1] for r in rows()] + ["colour " * 90 + "color " * 15 + "colr " * 3 + "ccolour COLOUR, aaaa aaaa aaa aaa"]
    texts += ["é" * 3000 + " " + "é" * 2999, "é" * 3000 + " " + "é" * 2999]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    for shortest, least, times in ((3, 2, 2), (4, 3, 5)):
        found = spelling.spelling_variants(docs, "text", shortest, least, times).collect()
        assert len(found) == len({r["word"] for r in found})
        assert set(map(tuple, found)) == plain_variants(texts, shortest, least, times)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_full_filters_lose_no_near_word(spark):
    words = spark.createDataFrame([(f"word{a}{b}", 1) for a in "abcdefgh" for b in "stuvwxyz"], "word string, n long")
    assert spelling.near_words(words, most_blocks=1).count() == spelling.near_words(words).count() == 64 * 14


def plain_search(docs, items, k):
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", folded(t))
    counted = [(key, Counter(split(text))) for key, text in docs]
    total, length = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding, out = Counter(w for _, c in counted for w in c), []
    weight = {w: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for w, n in holding.items()}
    for item, text in items:
        scores = []
        for key, c in counted:
            long = 25 + 75 * sum(c.values()) * total // length
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * long)) for w in split(text) if w in c)
            if score > 0 and key is not None:
                scores.append((-score, key))
        out += [(item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scores)[:k])]
    return Counter(out)


def test_search_matches_plain_scores(spark, monkeypatch):
    monkeypatch.setattr(search, "_BUCKET", 7)
    texts = [r[1] for r in rows() if r[1]]
    items = [("a", texts[0]), ("b", texts[8]), ("c", "one two TWO"), ("d", None), ("e", ""), (None, texts[9]),
             ("a", texts[0]), ("f", "nowhere-found"), ("g", " ".join(texts[3:6]))]
    docs = rows() + [(None, texts[0], "a", 1, "x", 1)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = plain_search([(r[0], r[1]) for r in docs], items, 4)
    for block_words in (200_000, 50):  # one block of items, and several
        found = search.search_documents(documents(spark, docs), benchmark, 4, block_words=block_words)
        assert Counter(map(tuple, found.collect())) == expected
    assert search.search_documents(documents(spark, []), benchmark).count() == 0
    assert search.search_documents(documents(spark), benchmark.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_ngrams_stay_within_words():
    together = np.sort(np.concatenate(list(toxicity.ngrams(["moron", "a", "über"]))))
    apart = np.sort(np.concatenate([n for w in ("moron", "a", "über") for n in toxicity.ngrams([w])]))
    assert together.tolist() == apart.tolist() and len(apart) == 4 + 3 + 2 + 3 + 2 + 1
    assert len(toxicity.features(None)[0]) == 0


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"  # smaller tables have too few toxic documents to learn from
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.document_toxicity(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    new = scored.join(labels, "doc_id").where("held_out").collect()
    toxic, clean = ([r for r in new if r["toxic"] == t] for t in (1, 0))
    above = sum(a["score"] > b["score"] for a in toxic for b in clean) / len(toxic) / len(clean)
    assert above > 0.95 and sum(r["predicted"] for r in clean) <= 0.02 * len(clean)
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in new)


def test_toxicity_on_odd_rows(spark):
    labels = spark.createDataFrame([(0, 1), (0, 0), (3, None), (None, 0), (3, 0), (6, 0)], "doc_id long, toxic int")
    for some, score in ((labels.limit(0), 1 / 2), (labels.where("doc_id = 0"), 2 / 3)):
        weights = toxicity.train_toxicity(documents(spark), some)
        found = by_id(toxicity.score_toxicity(documents(spark), weights, ["doc_id", "row"])
                      .select("row.doc_id", "row.row", F.round("score", 9)))
        assert set(found.values()) == {("x", round(score, 9))} and len(found) == len(rows()) - 1
    weights = toxicity.train_toxicity(documents(spark), labels)
    scores = toxicity.score_toxicity(documents(spark), weights, ["doc_id"]).select("score").collect()
    assert all(0 <= r["score"] <= 1 for r in scores)


def test_toxicity_follows_the_words_that_tell(spark):
    """Made-up texts: only toxic ones hold a form of one word."""
    texts = [(i, f"plain words {i} stand here" + (f" vilest{'abc'[i % 3]}" if i % 4 == 0 else "")) for i in range(80)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int")
    weights = toxicity.train_toxicity(docs, labels)
    new = spark.createDataFrame([(1, "VILESTO words"), (2, "other words")], "doc_id long, text string")
    bad, good = toxicity.score_toxicity(new, weights, ["doc_id"]).orderBy("row.doc_id").collect()
    assert bad["score"] > 0.9 and good["score"] < 0.1
