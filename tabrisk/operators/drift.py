"""How far the values of a feature have moved from a reference table.

The population stability index compares the shares of rows that fall into each bin:
deciles of the reference for measurements, single values for everything else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.operators.ranking import prefix_sums

LEAST_SHARE = 1e-4


def quantile_cuts(df: DataFrame, cols: Sequence[str], parts: int = 10) -> dict[str, list[float]]:
    """For each column, the smallest values with at least 1/parts, 2/parts, ... of its
    non-null values at or below them.  Only the cuts reach the driver."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], list(cols), "feature", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count("*").alias("n"))
    total = counts.groupBy("feature").agg(F.sum("n").alias("n"))
    totals = {r["feature"]: r["n"] for r in total.collect()}
    upto = prefix_sums(counts, ["feature"], "value", ["n"]).withColumn("upto", F.col("n_below") + F.col("n"))
    found = upto.groupBy("feature").agg(F.array(*[F.min(F.when(
        parts * F.col("upto") >= j * _pick(totals, "feature"), F.col("value"))) for j in range(1, parts)]).alias("cuts"))
    cuts = {r["feature"]: r["cuts"] for r in found.collect()}
    return {c: cuts.get(c, []) for c in cols}


def _pick(values: dict, name: str) -> Column:
    """The value that belongs to the text in a column."""
    if not values:
        return F.lit(None).cast("long")
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col(name))


def _bin_counts(df: DataFrame, cols: Sequence[str], cuts: dict[str, list[float]], by: Sequence[str]) -> DataFrame:
    """Rows by feature and ``by``, as a map from bin to count; nulls are left out."""
    def bin_of(name: str) -> Column:
        if name not in cuts:
            return F.col(name).cast("string")
        below = [(F.lit(c) < F.col(name)).cast("int") for c in cuts[name]]
        return F.when(F.col(name).isNotNull(), sum(below, F.lit(0))).cast("string")

    long = df.select(*by, *[bin_of(c).alias(c) for c in cols]).unpivot(list(by), list(cols), "feature", "bin")
    counts = long.where(F.col("bin").isNotNull()).groupBy(*by, "feature", "bin").agg(F.count("*").alias("n"))
    return counts.groupBy(*by, "feature").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("bins"), F.sum("n").alias("rows"))


def stability(reference: DataFrame, current: DataFrame, by: str, measures: Sequence[str],
              levels: Sequence[str]) -> DataFrame:
    """The stability index of every feature for each value of ``by`` in ``current``.

    Returns ``by``, feature, rows and psi.  An empty share counts as ``LEAST_SHARE``, so a
    bin that is empty on both sides adds nothing.  Columns in ``levels`` should have few
    distinct values, as all of a column's bins are gathered in one row."""
    cuts = quantile_cuts(reference, measures)
    cols = [*measures, *levels]
    before = _bin_counts(reference, cols, cuts, []).select(
        "feature", F.col("bins").alias("old_bins"), F.col("rows").alias("old_rows"))
    both = _bin_counts(current, cols, cuts, [by]).join(before, "feature", "left")

    def share(bins: str, rows: str, key: Column) -> Column:
        return F.coalesce(F.try_element_at(F.col(bins), key) / F.col(rows), F.lit(LEAST_SHARE))

    def term(key: Column) -> Column:
        new, old = share("bins", "rows", key), share("old_bins", "old_rows", key)
        return (new - old) * F.ln(new / old)

    none = F.array().cast("array<string>")
    keys = F.array_sort(F.array_union(F.map_keys("bins"), F.coalesce(F.map_keys("old_bins"), none)))
    return both.select(by, "feature", "rows", F.aggregate(
        keys, F.lit(0.0), lambda total, key: total + term(key)).alias("psi"))
