"""From raw documents to sharded training data, in stages.

Each stage is a function of (spark, docs, data_dir): it gets what the stage
before kept and returns what it keeps.  Every result is written as Parquet in the
shared folder and read back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabrisk.llm import decontamination, line_quality, mixing, sharding, simhash
from tabrisk.storage import saved
from tabrisk.sources.tables import read_table

SHARDS = 40


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the base rules or the labels of their lines reject."""
    model = line_quality.train_line_model(docs, read_table(spark, data_dir, "labels"))
    return line_quality.judge_documents(docs, model, docs.columns).where("kept").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near copies."""
    return simhash.keep_first(docs, shingle=4, distance=4)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    return decontamination.without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights."""
    return mixing.take_copies(mixing.mix_sources(docs))


def shard_assignment(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard that each document belongs to."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("sharding", shard_assignment),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
