"""Significance tests from grouped moments: Pearson's chi-square of
independence and Welch's t.  Statistics are aggregated by Spark; p-values come
from a finite sum and a numeric integral, applied by a pandas UDF to the few
result rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def chi2_upper_tail(statistic: float, dof: int) -> float:
    """P(X >= statistic) for chi-square X with a whole number of degrees of freedom.

    With y = statistic / 2 it is a finite sum of exp(-y) y^j / gamma(j + 1): over whole j
    below dof / 2 when dof is even, over halves, plus erfc(sqrt(y)), when it is odd."""
    y = statistic / 2
    if y <= 0:
        return 1.0
    j = np.arange(dof % 2 / 2, dof / 2 - 0.25)
    terms = [math.exp(x * math.log(y) - y - math.lgamma(x + 1)) for x in j]
    return math.fsum(terms) + (math.erfc(math.sqrt(y)) if dof % 2 else 0.0)


def t_two_sided(statistic: float, dof: float) -> float:
    """P(|T| >= |statistic|) for Student's t: the density's area beyond the statistic over
    its area beyond 0, both by the trapezoid rule at points s = exp(pi/2 sinh(u))."""
    u = np.linspace(-4.5, 4.5, 721)
    s = np.exp(np.pi / 2 * np.sinh(u))

    def area(start: float) -> float:
        return float(np.sum(np.exp(-(dof + 1) / 2 * np.log1p((start + s) ** 2 / dof)) * s * np.cosh(u)))

    return area(abs(statistic)) / area(0.0)


@F.pandas_udf(T.DoubleType())
def _p_value(test: pd.Series, statistic: pd.Series, dof: pd.Series) -> pd.Series:
    out = []
    for t, s, d in zip(test, statistic, dof):
        if s is None or d is None or np.isnan(s) or np.isnan(d) or d <= 0:
            out.append(None)
        elif t == "chi_square":
            out.append(chi2_upper_tail(float(s), int(d)))
        else:
            out.append(t_two_sided(float(s), float(d)))
    return pd.Series(out, dtype="float64")


def chi_square(df: DataFrame, factor: str, label: str) -> DataFrame:
    """Pearson's chi-square of independence of ``factor`` and ``label`` over
    the levels present, no continuity correction."""
    cells = df.groupBy(F.col(factor).cast("string").alias("_a"), F.col(label).alias("_b")).agg(
        F.count(F.lit(1)).alias("_o"))
    rows = cells.groupBy("_a").agg(F.sum("_o").alias("_ra"))
    cols = cells.groupBy("_b").agg(F.sum("_o").alias("_cb"))
    total = cells.select(F.sum("_o")).scalar()
    # Every (level, class) pair, empty ones included: the classes are gathered
    # into one small array and exploded beside each level.
    classes = cols.select(F.collect_list(F.struct("_b", "_cb"))).scalar()
    grid = rows.select("_a", "_ra", F.inline(classes))
    full = grid.join(cells, on=["_a", "_b"], how="left").withColumn(
        "_e", F.col("_ra") * F.col("_cb") / total)
    contrib = F.pow(F.coalesce(F.col("_o"), F.lit(0)) - F.col("_e"), 2) / F.col("_e")
    return full.agg(
        F.sum(contrib).alias("statistic"),
        ((F.count_distinct("_a") - 1) * (F.count_distinct("_b") - 1)).cast("double").alias("dof")
    ).select(F.lit(factor).alias("factor"), F.lit("chi_square").alias("test"), "statistic", "dof")


def welch_t(df: DataFrame, measure: str, label: str) -> DataFrame:
    """Welch's t of the class-1 mean minus the class-0 mean, with the
    Welch-Satterthwaite degrees of freedom; nulls skipped."""
    x = F.col(measure).cast("double")
    y = F.col(label)
    one, zero = y == 1, y == 0
    m = df.where(x.isNotNull()).agg(
        F.count_if(one).alias("n1"), F.avg(F.when(one, x)).alias("m1"),
        F.var_samp(F.when(one, x)).alias("v1"),
        F.count_if(zero).alias("n0"), F.avg(F.when(zero, x)).alias("m0"),
        F.var_samp(F.when(zero, x)).alias("v0"))
    a = F.col("v1") / F.col("n1")
    b = F.col("v0") / F.col("n0")
    return m.select(
        F.lit(measure).alias("factor"), F.lit("welch_t").alias("test"),
        ((F.col("m1") - F.col("m0")) / F.sqrt(a + b)).alias("statistic"),
        (F.pow(a + b, 2) / (F.pow(a, 2) / (F.col("n1") - 1) + F.pow(b, 2) / (F.col("n0") - 1)))
        .alias("dof"))


def with_p_values(tests: DataFrame) -> DataFrame:
    return tests.withColumn("p_value", _p_value("test", "statistic", "dof"))
