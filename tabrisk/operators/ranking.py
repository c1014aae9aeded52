"""Ordering work that never puts a whole group or table on one task.

A window without ``partitionBy`` (or partitioned by a handful of runs) sorts
everything in one task.  These operators cut the order into contiguous ranges
by approximate quantiles, total each range, take running sums over the few
range totals, and finish with windows inside each range only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk import storage

DEFAULT_RANGES = 256


def _range_bounds(df: DataFrame, group_cols: Sequence[str], order_col: str,
                  ranges: int) -> DataFrame:
    probs = [i / ranges for i in range(1, ranges)]
    agg = F.percentile_approx(order_col, probs, 10 * ranges).alias("_bounds")
    if group_cols:
        return df.groupBy(*group_cols).agg(agg)
    return df.agg(agg)


def with_ranges(df: DataFrame, group_cols: Sequence[str], order_col: str,
                ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Attach ``_range``: the number of quantile bounds strictly below the value.

    Bounds are per group; equal values always share a range, so a range is a
    contiguous slice of the order and ranges are ordered by their number.
    """
    bounds = _range_bounds(df, group_cols, order_col, ranges)
    v = F.col(order_col)
    rng = F.size(F.filter(F.col("_bounds"), lambda b: b < v))
    if group_cols:
        # Read back from a table, the bounds have a known size: Spark broadcasts them if
        # they are small, and then leaves the rows of a hot group where they are.
        joined = df.join(storage.saved(bounds, "range_bounds"), on=list(group_cols), how="inner")
    else:
        # One table-wide set of at most ``ranges`` - 1 bounds: a small
        # aggregate, brought to the driver and applied as a literal array.
        values = bounds.first()["_bounds"] or []
        joined = df.withColumn("_bounds", F.array(*[F.lit(b) for b in values]).cast(
            f"array<{df.schema[order_col].dataType.simpleString()}>"))
    return joined.withColumn("_range", rng).drop("_bounds")


def prefix_sums(df: DataFrame, group_cols: Sequence[str], order_col: str,
                value_cols: Sequence[str], ranges: int = DEFAULT_RANGES,
                suffix: str = "_below") -> DataFrame:
    """For each row, the sum of each value column over rows of its group with a
    strictly smaller ``order_col``.  Rows must be unique in (group, order).

    Adds ``<value><suffix>`` columns.  Work per task is bounded by the range
    size, not by the group size.
    """
    group_cols = list(group_cols)
    ranged = with_ranges(df, group_cols, order_col, ranges)
    totals = ranged.groupBy(*group_cols, "_range").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    offset_w = (Window.partitionBy(*group_cols).orderBy("_range")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *group_cols, "_range",
        *[F.coalesce(F.sum(f"_t_{c}").over(offset_w), F.lit(0)).alias(f"_o_{c}")
          for c in value_cols])
    local_w = (Window.partitionBy(*group_cols, "_range").orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.select(
        "*", *[F.coalesce(F.sum(c).over(local_w), F.lit(0)).alias(f"_l_{c}")
               for c in value_cols])
    out = local.join(offsets, on=[*group_cols, "_range"], how="inner")
    out = out.select(
        *df.columns,
        *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"{c}{suffix}") for c in value_cols])
    return out


def dense_rank_order(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str],
                     ranges: int = DEFAULT_RANGES) -> DataFrame:
    """0-based position of each row in the total order ``order_cols`` within
    its group (the order must be unique).  Adds ``_pos``.

    The first order column decides the ranges; ties on it stay in one range,
    so the remaining columns only need to break ties.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    first = "_order0"
    staged = df.withColumn(first, order_cols[0]).withColumn("_one", F.lit(1))
    ranged = with_ranges(staged, list(group_cols), first, ranges)
    totals = ranged.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_n"))
    offset_w = (Window.partitionBy(*group_cols).orderBy("_range")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*group_cols, "_range",
                            F.coalesce(F.sum("_n").over(offset_w), F.lit(0)).alias("_off"))
    local_w = Window.partitionBy(*group_cols, "_range").orderBy(*order_cols)
    local = ranged.withColumn("_local", F.row_number().over(local_w) - 1)
    out = local.join(offsets, on=[*group_cols, "_range"], how="inner")
    return out.select(*df.columns, (F.col("_off") + F.col("_local")).cast("bigint").alias("_pos"))


def top_k(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered 1..k.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each task sends at most k rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))
