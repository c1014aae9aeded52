"""Inputs shared by the jobs: the cleaned patient table and the exported
predictions with their scalar risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions import positive_probability
from tabrisk.sources.patients import clean_patients
from tabrisk.sources.tables import read_table


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned patients: one row per id, bmi as double."""
    return clean_patients(read_table(spark, data_dir, "patients"))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported held-out predictions, one row per (run_id, patient_id), with
    ``risk``, the class-1 probability (null when unusable)."""
    rp = read_table(spark, data_dir, "run_predictions").dropDuplicates(["run_id", "patient_id"])
    return rp.withColumn("risk", positive_probability("probability"))


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_codes")


def as_int(c: str):
    return F.col(c).cast("int")
