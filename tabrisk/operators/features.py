"""Feature preparation for both recipes.

The training recipe indexes text levels by frequency, one-hot encodes them,
assembles them with the numeric columns and divides by the standard
deviation; these are MLlib stages, fitted on training rows and saved with the
model.  The comparison recipe replaces levels by fixed ordinal codes and
min-max scales the ten predictors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (Imputer, OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk import presets

def with_codes(df: DataFrame, codes: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Adds the fixed code of each text column as ``<column>_code``; an unlisted level or null has none."""
    for c in cols:
        one = codes.where(F.col("column_name") == c).groupBy(F.col("level").alias("_level")).agg(
            F.min("code").cast("int").alias(f"{c}_code"))
        df = df.join(one, F.col(c) == F.col("_level"), "left").drop("_level")
    return df


def map_categories(df: DataFrame, codes: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each text column by its fixed code; unlisted or null gives null."""
    return with_codes(df, codes, cols).select(*[
        F.col(f"{c}_code").alias(c) if c in cols else F.col(c) for c in df.columns])


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null in ``cols`` (all columns by default)."""
    return df.na.drop("any", subset=list(cols) if cols else None)


def impute_mean(df: DataFrame, col: str, flag: str | None = None) -> DataFrame:
    """Fill nulls of ``col`` with the mean of its present values, from one
    scalar aggregate; an all-null column stays as it is."""
    mean = df.select(F.avg(col)).scalar()
    out = df
    if flag:
        out = out.withColumn(flag, F.col(col).isNull() & mean.isNotNull())
    return out.withColumn(col, F.coalesce(F.col(col), mean))


def minmax_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min) per column over all rows, 0 for a constant
    column; nulls stay null and are ignored by min and max.  The extremes come
    from one aggregation, read as a single struct scalar."""
    stats = df.select(F.struct(*[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(cols)],
                               *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(cols)])
                      ).scalar()
    out = {}
    for i, c in enumerate(cols):
        lo, hi = stats.getField(f"lo{i}"), stats.getField(f"hi{i}")
        x = F.col(c).cast("double")
        out[c] = F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
            (x - lo) / (hi - lo))
    return df.withColumns(out)


def level_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Level numbering by descending frequency, ties by level in binary order,
    per text column: (column_name, level, index, patients)."""
    typed = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = typed.unpivot([], list(cols), "column_name", "level").where(F.col("level").isNotNull())
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("patients"))
    w = Window.partitionBy("column_name").orderBy(F.desc("patients"), F.asc("level"))
    return counts.select("column_name", "level", (F.row_number().over(w) - 1).cast("int").alias("index"),
                         "patients")


def index_stages(cols: Sequence[str]) -> list:
    """Frequency indexers then one-hot encoders; unseen and null values get
    the extra index k, which the encoder drops, so they encode as all zeros."""
    idx = [f"{c}_idx" for c in cols]
    vec = [f"{c}_vec" for c in cols]
    return [StringIndexer(inputCols=list(cols), outputCols=idx, handleInvalid="keep",
                          stringOrderType="frequencyDesc"),
            OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True)]


def training_feature_stages(spec: presets.FeatureSpec = presets.STROKE,
                            impute: Sequence[str] = ("bmi",),
                            scaled: bool = True) -> list:
    """Stages of the training recipe: mean imputation, indexing, one-hot,
    assembly of the blocks then the numerics, and scaling by the sample
    standard deviation without centring."""
    stages = []
    if impute:
        stages.append(Imputer(inputCols=list(impute), outputCols=list(impute), strategy="mean"))
    stages += index_stages(spec.categorical)
    inputs = [f"{c}_vec" for c in spec.categorical] + list(spec.numeric)
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features_raw", handleInvalid="error"))
    if scaled:
        stages.append(StandardScaler(inputCol="features_raw", outputCol="features",
                                     withMean=False, withStd=True))
    return stages


def with_double_numerics(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


def fit_feature_pipeline(df: DataFrame, stages: list) -> PipelineModel:
    return Pipeline(stages=stages).fit(df)


def one_hot_long(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """One row per (key, column) with the column's indicator vector as an array."""
    model = Pipeline(stages=index_stages(cols)).fit(df)
    enc = model.transform(df)
    arrays = enc.select(key, *[vector_to_array(F.col(f"{c}_vec")).alias(c) for c in cols])
    return arrays.unpivot([key], list(cols), "column_name", "vector")


def slot_sources(model_or_df, features_col: str = "features_raw") -> list[str]:
    """Source column of every slot of an assembled vector, read from the
    assembler's ML attributes (a one-hot slot names its text column)."""
    schema = model_or_df.schema if isinstance(model_or_df, DataFrame) else model_or_df
    meta = schema[features_col].metadata.get("ml_attr", {})
    attrs = meta.get("attrs", {})
    slots: dict[int, str] = {}
    for group in attrs.values():
        for a in group:
            slots[a["idx"]] = a["name"]
    return [slots[i] for i in sorted(slots)]
