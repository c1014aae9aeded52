"""The patient export: typed cleaning, CSV round trip and Parquet fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabrisk import presets
from tabrisk.functions import parse_decimal

# Fixed schema of the header CSV export; bmi stays text so every marker of a
# missing value can be handled after reading, never by inference.
CSV_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("hypertension", T.IntegerType()),
    T.StructField("heart_disease", T.IntegerType()),
    T.StructField("ever_married", T.StringType()),
    T.StructField("work_type", T.StringType()),
    T.StructField("Residence_type", T.StringType()),
    T.StructField("avg_glucose_level", T.DoubleType()),
    T.StructField("bmi", T.StringType()),
    T.StructField("smoking_status", T.StringType()),
    T.StructField("stroke", T.IntegerType()),
])


def clean_patients(raw: DataFrame, key: str = "id", bmi: str = "bmi") -> DataFrame:
    """One typed row per patient with a numeric bmi.

    Re-exported copies share their key and are identical, so one row per key
    is kept; ``dropDuplicates`` aggregates map-side, so even a key repeated
    across a third of the table is collapsed before the shuffle.  bmi text is
    trimmed and read as a decimal; N/A, empty, null or other text gives null.
    """
    out = raw.dropDuplicates([key]).withColumn(bmi, parse_decimal(bmi))
    return out.select(*[c for c in raw.columns])


def write_patient_csv(df: DataFrame, path: str) -> str:
    """Write rows as a header CSV folder with bmi text as given (null as an
    empty field).  Columns keep table order."""
    (df.select(*presets.PATIENT_COLUMNS)
       .write.option("header", True).option("nullValue", "")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return path


def read_patient_csv(spark: SparkSession, path: str, null_value: str = "N/A") -> DataFrame:
    """Read the header CSV export with the fixed twelve-column schema.

    No inference and no cast that can fail: bmi is read as text, then trimmed
    and parsed, so ``N/A``, an empty field and padded numbers are handled even
    with ANSI mode on.
    """
    raw = (spark.read.schema(CSV_SCHEMA).option("header", True)
           .option("mode", "FAILFAST").option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    bmi = F.when(F.col("bmi") != F.lit(null_value), parse_decimal("bmi"))
    return raw.withColumn("bmi", bmi)


def read_parquet_or_csv(spark: SparkSession, parquet_path: str, csv_path: str,
                        drop: tuple[str, ...] = ("id",)) -> DataFrame:
    """Read Parquet; only when that path does not exist, read the CSV export
    and drop ``drop``.  Any other error (a corrupt file, a bad schema) fails."""
    try:
        df = spark.read.parquet(parquet_path)
        df.schema  # resolves the path now, so a missing one is caught here
        return df
    except Exception as err:
        if not _is_missing_path(err):
            raise
    return read_patient_csv(spark, csv_path).drop(*drop)


def _is_missing_path(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text
