"""Whether two runs that scored the same units differ in their area under the ROC curve.

The runs' areas are correlated, so the error of their difference comes from each
unit's own difference in placement among the units of the other class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk import storage
from tabrisk.operators.metrics import score_groups
from tabrisk.operators.ranking import prefix_sums
from tabrisk.operators.stats import with_p_values

PAIR = ["run_a", "run_b"]


def shared_pairs(scored: DataFrame, group: str, run: str, unit: str, score: str, label: str) -> DataFrame:
    """One row per unit and pair of runs of its group that both scored it, ``run_a`` < ``run_b``."""
    runs = scored.where(F.col(score).isNotNull()).groupBy(group, unit).agg(
        F.collect_list(F.struct(F.col(run).alias("run"), F.col(score).alias("score"))).alias("runs"),
        F.max(label).alias(label))
    one = runs.select(group, unit, label, "runs", F.explode("runs").alias("a"))
    both = one.select(group, label, "a", F.explode(
        F.filter("runs", lambda b: b["run"] > F.col("a.run"))).alias("b"))
    return both.select(group, label, F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b"),
                       F.col("a.score").alias("score_a"), F.col("b.score").alias("score_b"))


def compare_auc(scored: DataFrame, group: str, run: str, unit: str, score: str = "risk",
                label: str = "stroke") -> DataFrame:
    """Areas of each pair of runs over the units both scored, their difference's standard
    error, and the two-sided normal p-value of it.

    A positive's placement is the share of negatives with a lower score, a negative's the
    share of positives with a higher one, equal scores counting half.  Areas are null
    without both classes, the error with fewer than two units of either, and the test
    where the error is next to nothing."""
    pairs = storage.saved(shared_pairs(scored, group, run, unit, score, label), "shared_scores")
    sides = pairs.select(*PAIR, label, F.inline(F.array(*[
        F.struct(F.lit(s).alias("side"), F.col(f"score_{s}").alias("score")) for s in "ab"])))
    below = prefix_sums(score_groups(sides, [*PAIR, "side"], "score", label), [*PAIR, "side"], "score",
                        ["p", "q"])
    # Twice the number of units of the other class below, equal ones counting half.
    below = storage.saved(below.select(*PAIR, "side", "score", (2 * F.col("q_below") + F.col("q")).alias("negatives"),
                                       (2 * F.col("p_below") + F.col("p")).alias("positives")), "placements")
    placed = pairs
    for s in "ab":
        side = below.where(F.col("side") == s).select(
            *PAIR, F.col("score").alias(f"score_{s}"), F.col("negatives").alias(f"negatives_{s}"),
            F.col("positives").alias(f"positives_{s}"))
        placed = placed.join(side, [*PAIR, f"score_{s}"])
    positive, negative = F.col(label) == 1, F.col(label) == 0
    gap = lambda name: (F.col(f"{name}_a") - F.col(f"{name}_b")).cast("double")
    sums = placed.groupBy(group, *PAIR).agg(
        F.count_if(positive).alias("positives"), F.count_if(negative).alias("negatives"),
        *[F.avg(F.when(positive, F.col(f"negatives_{s}"))).alias(f"mean_{s}") for s in "ab"],
        F.var_samp(F.when(positive, gap("negatives"))).alias("v1"),
        F.var_samp(F.when(negative, gap("positives"))).alias("v0"))
    p, n = F.col("positives"), F.col("negatives")
    # Placements are counts over twice the other class's size.
    error = F.sqrt(F.col("v1") / (4.0 * n * n) / p + F.col("v0") / (4.0 * p * p) / n)
    areas = sums.select(group, *PAIR, "positives", "negatives", *[
        F.when((p > 0) & (n > 0), F.col(f"mean_{s}") / (2.0 * n)).alias(f"auc_{s}") for s in "ab"],
        F.when((p > 1) & (n > 1), error).alias("std_error"))
    z = F.when(F.col("std_error") >= 1e-12, (F.col("auc_a") - F.col("auc_b")) / F.col("std_error"))
    # The square of a standard normal is chi-square with one degree of freedom.
    tested = areas.withColumn("z", z).withColumns({
        "test": F.lit("chi_square"), "statistic": F.col("z") * F.col("z"), "dof": F.lit(1.0)})
    return with_p_values(tested).drop("test", "statistic", "dof")
