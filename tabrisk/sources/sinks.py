"""Distributed sinks: header CSV and Parquet folders written by the executors.

A folder must be new; one that exists is never replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> str:
    """Header CSV folder; nulls are written as empty fields."""
    df.write.option("header", True).option("nullValue", "").csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a header CSV folder back with a fixed schema; empty fields are null."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", "")
            .option("mode", "FAILFAST").csv(path))


def write_parquet(df: DataFrame, path: str) -> str:
    df.write.parquet(path)
    return path
