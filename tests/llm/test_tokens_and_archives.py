"""Token counts, token files, revisit records and the pipeline."""

import math
import os
import zlib
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabrisk.llm import revisits, token_counts, token_files
from tests.llm.corpus import by_id, documents, rows, words


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def test_token_counts_are_those_of_the_best_segmentation(spark, tokenizers_dir):
    file = f"{tokenizers_dir}/byte_bpe_50k.tiktoken"
    pieces = token_counts.read_pieces(file)
    assert math.isclose(sum(map(math.exp, pieces.values())), 1)

    def count(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(max((best[i][0] + pieces[word[i:end]], best[i][1] - 1)
                            for i in range(end) if word[i:end] in pieces))
        return -best[-1][1]

    expected = {r[0]: (len(words(r[1])), sum(count(b" " + w.encode()) for w in words(r[1]))) for r in rows()}
    found = token_counts.count_tokens(documents(spark), file, ["doc_id"])
    assert by_id(found.select("row.doc_id", "n_words", "n_tokens")) == expected


def test_token_files_give_back_the_ids(spark, tokenizers_dir):
    from tokenizers import Tokenizer

    file = f"{tokenizers_dir}/byte_bpe_50k.json"
    odd = ["a  b", "x \n y", "a\n b", "it's ... don't!", "<|endoftext|> a <|endoftext|>! <|endoftext|>",
           " lead", "trail ", "1.5, naïve—dash ñ! ab*** (c)", "a  b", "́ é x"]
    table = sorted({r[:2] for r in rows()} | {(5000 + i, t) for i, t in enumerate(odd)})
    tokenizer, at, expected = Tokenizer.from_file(file), 0, []
    for doc_id, text in table:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc_id, at, len(ids), zlib.crc32(ids)))
        at += len(ids)
    docs = spark.createDataFrame(table, "doc_id long, text string")
    parts = token_files.write_tokens(docs, file)
    assert sorted(map(tuple, token_files.read_tokens(parts).collect())) == expected
    assert token_files.read_tokens(token_files.write_tokens(docs.limit(0), file)).count() == 0


def test_canonical_urls(spark):
    urls = {"HTTP://Example.ORG:80": "http://example.org/", "https://a.b:443/X?utm_source=f&q=1#top": "https://a.b/X?q=1",
            "http://a.b:8080/?utm_a=1": "http://a.b:8080/", "http://a.b/c?": "http://a.b/c", " mailto:x ": "mailto:x",
            "http://a.b/c?q=1&utm_x=2": "http://a.b/c?q=1"}
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r[0]: r[1] for r in table.select("url", revisits.canonical_url(F.col("url"))).collect()} == urls


def test_revisits_find_the_latest_earlier_response(spark):
    at = lambda day: datetime(2026, 1, day)
    get = lambda i, day, tag, body, url="http://a.b/": (i, "response", url, at(day), {"ETag": tag, "Age": "0", "Content-Type": "t"}, body)
    see = lambda i, day, headers, url="http://A.b:80/#x": (i, "revisit", url, at(day) if day else None, headers, None)
    records = [get(1, 2, "x", "one"), get(2, 4, 'W/"y"', "two"), get(3, 4, '"y"', None), get(4, 9, "z", "four"),
               get(5, 1, "q", "other", "http://a.a/"),
               see(10, 1, {"ETag": "x"}), see(11, 3, {"etag": "x", "Age": "7", "Content-Type": "no", "New": "n"}),
               see(12, 4, {"ETag": "x"}), see(13, 5, {"ETag": 'W/"y"'}), see(14, 6, {"ETag": "other"}), see(15, 7, None),
               see(16, None, {}), see(17, 5, {}, None), see(18, 8, {}, "http://none/"), (19, "request", "http://a.b/", at(3), {}, "")]
    table = spark.createDataFrame(records, "record_id long, kind string, url string, captured_at timestamp, "
                                           "headers map<string,string>, payload string")
    found = {r["record_id"]: r for r in revisits.resolve_revisits(table).collect()}
    assert {i: (r["outcome"], r["response_id"]) for i, r in found.items()} == {
        10: ("missing", None), 11: ("resolved", 1), 12: ("resolved", 1), 13: ("resolved", 3), 14: ("changed", None),
        15: ("resolved", 3), 16: ("missing", None), 17: ("missing", None), 18: ("missing", None)}
    assert found[11]["headers"] == {"etag": "x", "age": "7", "content-type": "t", "new": "n"}
    assert {i: r["payload"] for i, r in found.items() if r["payload"] is not None} == {
        11: "one", 12: "one", 13: "", 15: ""}
    repeated = revisits.resolve_revisits(table.union(table.where("kind = 'response'")))
    assert repeated.count() == len(found) and repeated.where("payload = 'one'").count() == 2
    binary = revisits.resolve_revisits(table.withColumn("payload", F.encode("payload", "utf-8")))
    assert {r["record_id"]: r["payload"] for r in binary.collect()}[11] == b"one"
    assert revisits.resolve_revisits(table.limit(0)).count() == 0


def test_hot_url_over_many_parts(spark):
    """One URL with all records; every tenth is a full response."""
    table = spark.range(5000).select(
        F.col("id").alias("record_id"), F.when(F.col("id") % 10 == 0, "response").otherwise("revisit").alias("kind"),
        F.lit("http://a.b/").alias("url"), F.timestamp_seconds("id").alias("captured_at"),
        F.create_map(F.lit("a"), F.lit("b")).alias("headers"), F.concat(F.lit("p"), "id").alias("payload"))
    found = revisits.resolve_revisits(table)
    assert found.where("response_id = record_id - record_id % 10 and payload = 'p' || response_id").count() == 4500


def test_response_shared_over_many_parts(spark):
    """One full response, and revisits of it in every part."""
    table = spark.range(5000).select(
        F.col("id").alias("record_id"), F.when(F.col("id") == 0, "response").otherwise("revisit").alias("kind"),
        F.lit("http://a.b/").alias("url"), F.timestamp_seconds("id").alias("captured_at"),
        F.create_map(F.lit("a"), F.lit("b")).alias("headers"), F.when(F.col("id") == 0, "p").alias("payload"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert revisits.resolve_revisits(table).where("payload = 'p'").count() == 4999
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_pipeline_stages(spark, tiny):
    import corpus_pipeline

    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    before = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, tiny)
        assert kept.columns == (before + ["shard"] if name == "sharding" else before)
        docs = spark.createDataFrame(kept.collect(), kept.schema)
    assert docs.count() > 100
    odd = spark.createDataFrame([(None,) * 5, (1, "", None, None, None)], spark.read.parquet(
        f"{tiny}/documents.parquet").schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, tiny).count() <= 4
        assert stage(spark, odd.limit(0), tiny).count() == 0
