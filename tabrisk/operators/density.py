"""Gaussian kernel density per class on a shared grid, stacked so the classes
of a column integrate to one together."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.operators.profile import _long

_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def density_by_class(df: DataFrame, cols: Sequence[str], label: str, grid: int = 200,
                     reach: float = 3.0) -> DataFrame:
    """Kernel density of each column per class, Scott's bandwidth
    h_c = s_c n_c^(-1/5), on ``grid`` points spanning the data plus ``reach``
    times the widest bandwidth.  density(x) = sum_v phi((x - v) / h_c) / (n h_c),
    so the classes share the column's total n.

    Rows are first collapsed to (column, class, distinct value, count); the
    kernel sums then run over distinct values times grid points, which is
    bounded by the values' precision rather than by the row count.
    """
    long = _long(df, cols, extra=[label]).where(F.col("value").isNotNull())
    values = long.groupBy("column_name", label, "value").agg(F.count(F.lit(1)).alias("_m"))
    per_class = long.groupBy("column_name", label).agg(
        F.count(F.lit(1)).alias("_nc"), F.stddev_samp("value").alias("_sc"))
    per_class = per_class.where((F.col("_nc") >= 2) & (F.col("_sc") > 0)).withColumn(
        "_h", F.col("_sc") * F.pow(F.col("_nc").cast("double"), -0.2))
    per_col = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_n"), F.min("value").alias("_min"), F.max("value").alias("_max"))
    widest = per_class.groupBy("column_name").agg(F.max("_h").alias("_H"))
    span = (per_col.join(widest, on="column_name", how="inner")
            .select("column_name", "_n",
                    (F.col("_min") - reach * F.col("_H")).alias("_lo"),
                    (F.col("_max") + reach * F.col("_H")).alias("_hi")))
    params = per_class.join(span, on="column_name", how="inner").select(
        "column_name", label, "_h", "_n", "_lo", "_hi")
    points = params.select(
        "column_name", label, "_h", "_n",
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.lit(grid - 1)),
            lambda j: F.col("_lo") + j * (F.col("_hi") - F.col("_lo")) / (grid - 1)))
        .alias("grid_index", "x"))
    # The grid has a fixed number of points for each column and class; the values grow.
    kernel = values.join(F.broadcast(points), on=["column_name", label], how="inner")
    z = (F.col("x") - F.col("value")) / F.col("_h")
    contrib = F.col("_m") * F.exp(-0.5 * z * z) * _INV_SQRT_2PI / (F.col("_n") * F.col("_h"))
    return (kernel.groupBy("column_name", label, "grid_index", "x")
            .agg(F.sum(contrib).alias("density"))
            .select("column_name", label, F.col("grid_index").cast("int").alias("grid_index"),
                    "x", "density"))
