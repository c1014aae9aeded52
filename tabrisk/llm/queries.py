"""Reports that apply each operator to the tables of a data folder, whole."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm import (decontamination, line_quality, mixing, quality_classifier, repeated_passages,
                         search, sharding, simhash, token_counts, token_files, toxicity)
from tabrisk.sources.tables import read_table

SHARDS = 40
LEAST_SCORE = 0.3


def _tokenizer(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words and unigram tokens every document has."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.tiktoken"), ["doc_id"]) \
        .select("row.doc_id", "n_words", "n_tokens")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier."""
    docs = read_table(spark, data_dir, "documents")
    return repeated_passages.remove_repeated(docs, ["doc_id"], with_text=False).select(
        "row.doc_id", "n_words", "n_removed", "kept_sha256")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score of every document, and whether training left it out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weights = quality_classifier.train_classifier(docs, read_table(spark, data_dir, "labels"))
    return quality_classifier.score_documents(docs, weights, ["doc_id"]).select(
        "row.doc_id", quality_classifier.held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids as flat files and report them as read back."""
    docs = read_table(spark, data_dir, "documents")
    return token_files.read_tokens(token_files.write_tokens(docs, _tokenizer("byte_bpe_50k.json")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard if one more were appended."""
    return sharding.shard_layout(read_table(spark, data_dir, "documents"), SHARDS)


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality figures and the verdict of the rules on its lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = line_quality.train_line_model(docs, read_table(spark, data_dir, "labels"))
    return line_quality.judge_documents(docs, model, ["doc_id"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "content_share")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's target."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, keep=["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and which items."""
    docs = read_table(spark, data_dir, "documents")
    found = decontamination.benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select("row.doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id in its group of near copies."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned toxicity score of every document, and whether training left it out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    weights = toxicity.train_toxicity(docs, labels.where(~unseen))
    return toxicity.score_toxicity(docs, weights, ["doc_id"]).select("row.doc_id", "score").select(
        "doc_id", unseen.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return search.search_documents(read_table(spark, data_dir, "documents"),
                                   read_table(spark, data_dir, "benchmark"))
