"""Repeated passages and near copies, against plain versions over all pairs."""

import hashlib

import xxhash
from pyspark.sql import functions as F

from tabrisk.llm import repeated_passages, simhash
from tabrisk.llm.components import connected_components
from tests.llm.corpus import by_id, documents, folded, rows, words


def test_repeated_passages_are_removed(spark):
    expected, seen = {}, set()
    for doc_id, text, *_ in sorted(set(rows()), key=lambda r: r[0]):
        found = words(text)
        keep = [True] * len(found)
        for i in range(len(found) - 19):
            window = tuple(found[i:i + 20])
            if window in seen:
                keep[i:i + 20] = [False] * 20
            seen.add(window)
        rest = " ".join(w for w, kept in zip(found, keep) if kept)
        expected[doc_id] = (len(found), keep.count(False), hashlib.sha256(rest.encode()).hexdigest(), rest)
    done = repeated_passages.remove_repeated(documents(spark), ["doc_id"])
    assert by_id(done.select("row.doc_id", *done.columns[1:])) == expected
    assert sum(removed for _, removed, *_ in expected.values()) > 500


def test_common_line_amid_different_text_is_dealt_out(spark):
    """Made-up texts of 50 words around one line of 12; every tenth text is a copy of the one before."""
    def text(i):
        return " ".join([*(f"a{i}x{j}" for j in range(19)), *(f"common{j}" for j in range(12)),
                         *(f"b{i}x{j}" for j in range(19))])

    docs = spark.createDataFrame([(i, text(i - (i % 10 == 9))) for i in range(6000)], "doc_id long, text string")
    largest = lambda crowd: (repeated_passages._dealt(docs, "doc_id", "text", 20, crowd)
                             .groupBy("anchor").count().agg(F.max("count")).first()[0])
    assert largest(10**9) > 1000 and largest(1000) < 1000
    for crowd in (10**9, 1000):
        spans = repeated_passages.repeated_passages(docs, crowd=crowd).groupBy("key").agg(
            F.min("start"), F.max("end")).collect()
        assert sorted(map(tuple, spans)) == [(i, 0, 50) for i in range(9, 6000, 10)]


def plain_fingerprint(text):
    found = words(folded(text))
    shingles = [" ".join(found[i:i + 4]) for i in range(max(len(found) - 4, 0) + 1)] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed |= low < group[a]
            group[a] = min(low, group[a])
    found = by_id(simhash.near_duplicates(documents(spark)))
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    kept = simhash.keep_first(documents(spark))
    assert kept.columns == documents(spark).columns
    assert {r["doc_id"] for r in kept.collect()} == set(group.values())


def test_fingerprint_search_loses_no_link_in_a_crowd(spark):
    """Every fingerprint within two bits of one, and some far from it."""
    near = {0} | {1 << a | 1 << b for a in range(64) for b in range(a + 1)}
    far = {(2**40 - 1) << 10, (2**40 - 1) << 10 ^ 0b1111, (2**40 - 1) << 10 ^ 0b111111}
    signed = [(x - 2**64 if x >= 2**63 else x, x) for x in near | far]
    table = spark.createDataFrame([(s,) for s, _ in signed], "fingerprint long")
    links = simhash.similar_fingerprints(table, 4)
    assert links.count() < 70 * len(signed)
    groups = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert len({groups.get(s, s) for s, x in signed if x in near}) == 1
    assert len({groups.get(s, s) for s, x in signed if x in far}) == 1
    assert len({groups.get(s, s) for s, _ in signed}) == 2


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(7, 7), (100, 99), (99, 100), (None, 3), (60, 61), (61, 62), (62, 60)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(1, 41)} | {(100, 99), (61, 60), (62, 60)}


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert simhash.near_duplicates(empty).count() == 0
    assert repeated_passages.remove_repeated(empty, ["doc_id"]).count() == 0
    only_null = documents(spark, [(None, "a b c " * 30, None, 1, "x", 1)] * 2)
    assert simhash.keep_first(only_null).count() == 2
    assert repeated_passages.remove_repeated(only_null, ["doc_id"]).agg(F.sum("n_removed")).first()[0] == 0
