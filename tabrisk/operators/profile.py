"""Profiling: schema, summaries, missing values, level counts, distributions.

Each report is one or two aggregations over the table.  Wide summaries are a
single ``agg`` whose results are turned into rows afterwards, so the table is
scanned once and only partial aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabrisk import storage


def _long(df: DataFrame, cols: Sequence[str], as_text: bool = False,
          value: str = "value", extra: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into (column_name, value) rows, keeping ``extra``.

    Values are cast to one type first: text (integers in plain digits) or double.
    """
    typed = df.select(*extra, *[(F.col(c).cast("string") if as_text else F.col(c).cast("double")).alias(c)
                               for c in cols])
    return typed.unpivot(list(extra), list(cols), "column_name", value)


def _struct_rows(entries: list[Column]) -> Column:
    return F.inline(F.array(*entries))


def schema_profile(df: DataFrame) -> DataFrame:
    """Name, 1-based position, Spark type name and non-null count per column,
    with the table's row count on every row."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"_nn{i}").alias("non_null"), F.col("_rows").alias("rows"))
            for i, f in enumerate(fields)]
    return agg.select(_struct_rows(rows))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min, interpolated quartiles and
    max per column, nulls skipped, in one aggregation."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
                 F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"),
                 F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
                 F.max(x).alias(f"max{i}")]
    agg = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        q = F.col(f"q{i}")
        rows.append(F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
            F.col(f"mean{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).alias("std"),
            F.col(f"min{i}").alias("min"), F.get(q, 0).alias("p25"), F.get(q, 1).alias("median"),
            F.get(q, 2).alias("p75"), F.col(f"max{i}").alias("max")))
    return agg.select(_struct_rows(rows))


def level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (column_name, value) over ``cols`` read as text; a null value
    is its own level.  Partial aggregation collapses hot levels map-side."""
    return _long(df, cols, as_text=True).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("patients"))


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null count, distinct levels, most frequent level (ties to the
    smallest in binary order) and its frequency per text column."""
    counts = level_counts(df, cols).where(F.col("value").isNotNull())
    return counts.groupBy("column_name").agg(
        F.sum("patients").alias("count"), F.count(F.lit(1)).alias("distinct"),
        F.min_by("value", F.struct((-F.col("patients")).alias("n"), F.col("value"))).alias("top"),
        F.max("patients").alias("freq"))


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column (null, and NaN in floating columns) with their
    percentage of all rows."""
    def missing(f: T.StructField) -> Column:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return F.count_if(c.isNull() | F.isnan(c))
        return F.count_if(c.isNull())

    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[missing(f).alias(f"_m{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("missing"),
                     F.when(F.col("_rows") == 0, F.lit(0.0))
                     .otherwise(100.0 * F.col(f"_m{i}") / F.col("_rows")).alias("percent"))
            for i, f in enumerate(fields)]
    return agg.select(_struct_rows(rows))


def class_share(df: DataFrame, label: str) -> DataFrame:
    """Rows and percentage of all rows per label value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("patients"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.select(label, "patients", (100.0 * F.col("patients") / total).alias("percent"))


def distinct_levels(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Distinct non-null values per column numbered from 0 by the smallest key
    carrying them (order of first appearance)."""
    long = _long(df, cols, as_text=True, extra=[key]).where(F.col("value").isNotNull())
    first = long.groupBy("column_name", "value").agg(F.min(key).alias("first_id"))
    w = Window.partitionBy("column_name").orderBy("first_id", "value")
    return first.select("column_name", F.col("value").alias("level"),
                        (F.row_number().over(w) - 1).cast("int").alias("position"), "first_id")


def _bin_index(x: Column, lo: Column, w: Column, bins: int) -> Column:
    """Bin 1..bins of x for right-closed bins (lo + (b-1)w, lo + bw], bin 1
    also holding lo and the last bin everything above its lower edge.

    The bin is the number of lower edges lo + j w (j = 0..bins-1) strictly
    below x, computed with the same expressions the report prints as edges,
    so a value on an edge lands on the side the printed edges say.
    """
    edges_below = F.size(F.filter(F.sequence(F.lit(0), F.lit(bins - 1)), lambda j: lo + j * w < x))
    return F.greatest(edges_below, F.lit(1))


def equal_width_histogram(df: DataFrame, group_cols: Sequence[str], value: str,
                          bins: int = 10) -> DataFrame:
    """Equal-width bins over each group's observed range, empty bins kept.

    A constant group is widened by 0.1% of its value each way (0.001 at 0),
    which puts the value in the middle bin.  Columns: groups, bin, lower,
    upper, rows.
    """
    x = F.col(value)
    stats = df.groupBy(*group_cols).agg(F.min(x).alias("_lo0"), F.max(x).alias("_hi0"))
    pad = F.when(F.col("_lo0") == 0, F.lit(0.001)).otherwise(F.abs(F.col("_lo0")) * 0.001)
    same = F.col("_lo0") == F.col("_hi0")
    stats = stats.select(*group_cols,
                         F.when(same, F.col("_lo0") - pad).otherwise(F.col("_lo0")).alias("_lo"),
                         F.when(same, F.col("_hi0") + pad).otherwise(F.col("_hi0")).alias("_hi"))
    stats = storage.saved(stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins), "value_ranges")
    binned = (df.join(stats, on=list(group_cols), how="inner")
              .withColumn("bin", _bin_index(x, F.col("_lo"), F.col("_w"), bins))
              .groupBy(*group_cols, "bin").agg(F.count(F.lit(1)).alias("rows")))
    grid = stats.select(*group_cols, "_lo", "_w",
                        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.select(*group_cols, "bin",
                       (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
                       (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"))
    return (grid.join(binned, on=[*group_cols, "bin"], how="left")
            .select(*group_cols, F.col("bin").cast("int").alias("bin"), "lower", "upper",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def feature_label_spread(df: DataFrame, cols: Sequence[str], label: str,
                         bins: int = 10) -> DataFrame:
    """Rows, smallest and largest value per (column, equal-width bin, class);
    a constant column puts every value in bin 1."""
    long = _long(df, cols, extra=[label]).where(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    stats = storage.saved(stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins), "value_ranges")
    x = F.col("value")
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        _bin_index(x, F.col("_lo"), F.col("_w"), bins))
    return (long.join(stats, on="column_name", how="inner").withColumn("bin", b)
            .groupBy("column_name", "bin", label)
            .agg(F.count(F.lit(1)).alias("patients"), F.min(x).alias("min_value"),
                 F.max(x).alias("max_value"))
            .select("column_name", F.col("bin").cast("int").alias("bin"), label,
                    "patients", "min_value", "max_value"))


def box_stats(df: DataFrame, cols: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers within ``whisker`` IQRs and outlier count per column."""
    long = _long(df, cols).where(F.col("value").isNotNull())
    q = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select("column_name", "count", F.get("_q", 0).alias("q1"), F.get("_q", 1).alias("median"),
                 F.get("_q", 2).alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    q = storage.saved(q.withColumn("_lo", F.col("q1") - whisker * F.col("iqr")).withColumn(
        "_hi", F.col("q3") + whisker * F.col("iqr")), "quartiles")
    x = F.col("value")
    fences = long.join(q.select("column_name", "_lo", "_hi"), on="column_name", how="inner")
    w = fences.groupBy("column_name").agg(
        F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
        F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("outliers"))
    return q.join(w, on="column_name", how="inner").select(
        "column_name", "count", "q1", "median", "q3", "iqr", "lower_whisker",
        "upper_whisker", "outliers")


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from mergeable sketches: each value is an actual
    value whose rank is within n / accuracy of q n."""
    agg = df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(f"_p{i}")
                   for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("q"),
                     F.get(F.col(f"_p{i}"), j).alias("value"))
            for i, c in enumerate(cols) for j, p in enumerate(probs)]
    return agg.select(_struct_rows(rows)).where(F.col("value").isNotNull())


def pairwise_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every column pair over rows where both are
    present; null when either is constant there or fewer than two rows."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count_if(both).alias(f"n{k}"),
                 F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r{k}")]
    agg = df.agg(*aggs)
    rows = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n{k}").alias("rows"),
                     F.when((F.col(f"n{k}") >= 2) & ~F.isnan(F.col(f"r{k}")), F.col(f"r{k}"))
                     .alias("correlation"))
            for k, (a, b) in enumerate(pairs)]
    return agg.select(_struct_rows(rows))


def rate_by_level(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Rows, positives and positive rate per (column, level as text)."""
    long = _long(df, cols, as_text=True, extra=[label])
    agg = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col(label) == 1).alias("strokes"))
    return agg.withColumn("stroke_rate", F.col("strokes") / F.col("patients"))
