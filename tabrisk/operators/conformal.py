"""Sets of classes that can't be ruled out at an error rate: split conformal prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk import storage
from tabrisk.operators.ranking import prefix_sums


def class_sets(scored: DataFrame, calibration: DataFrame, group: str, score: str, label: str,
               error_rate: float = 0.1) -> DataFrame:
    """Adds ``p_0``, ``p_1`` and ``classes`` to scored rows.

    ``calibration`` holds rows with known labels that the model wasn't trained on.  p_1 is the share of
    a group's class 1, the row itself counted in, that scores as low as the row or lower; p_0 the
    share of class 0 that scores as high or higher.  Each class with a share above
    ``error_rate`` is in the set.

    Both tables are counted by group and score first, and running totals replace comparisons."""
    known = calibration.where(F.col(score).isNotNull()).groupBy(group, score).agg(
        F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"))
    asked = scored.select(group, score).distinct().select(group, score, F.lit(0).alias("n0"), F.lit(0).alias("n1"))
    both = storage.saved(known.unionByName(asked).groupBy(group, score).agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1")), "calibration_scores")
    totals = both.groupBy(group).agg(F.sum("n0").alias("all0"), F.sum("n1").alias("all1"))
    placed = prefix_sums(both, [group], score, ["n0", "n1"]).join(F.broadcast(totals), group)
    shares = storage.saved(placed.select(
        group, score, ((1 + F.col("all0") - F.col("n0_below")) / (1 + F.col("all0"))).alias("p_0"),
        ((1 + F.col("n1_below") + F.col("n1")) / (1 + F.col("all1"))).alias("p_1")), "conformal_shares")
    return scored.join(shares, [group, score]).withColumn("classes", F.array_compact(F.array(
        F.when(F.col("p_0") > error_rate, 0), F.when(F.col("p_1") > error_rate, 1))))
