"""Groups in which a model misses more positive rows than chance explains."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk import storage


def _tail(total: int, missed_total: int, size: int, missed: int) -> float:
    """The chance of ``missed`` or more when ``size`` of ``total`` are drawn without replacement."""
    log_choose = np.vectorize(lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1),
                              otypes=[float])
    k = np.arange(max(missed, size - (total - missed_total)), min(size, missed_total) + 1)
    if missed <= max(0, size - (total - missed_total)):
        return 1.0
    return float(min(1.0, np.exp(log_choose(missed_total, k) + log_choose(total - missed_total, size - k)
                                 - log_choose(total, size)).sum()))


def missed_groups(positives: DataFrame, traits: Sequence[str], missed: str, most_traits: int = 3) -> DataFrame:
    """(traits, rows, missed, p_value, q_value) of every group of one value for each of up to
    ``most_traits`` traits.

    ``missed`` is a boolean column.  p_value compares a group with as many rows drawn from all; q_value
    is the share of chance finds among the groups with p-values up to its own.

    The groups, whose number depends on the traits' values and not on the rows, are
    counted in one pass.  Only they are ordered as a whole."""
    text = {c: F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in traits}
    groups = F.array(*[F.array_sort(F.array(*[text[c] for c in some]))
                       for n in range(1, most_traits + 1) for some in combinations(traits, n)])
    counts = storage.saved(
        positives.groupBy(*traits).agg(F.count("*").alias("rows"), F.count_if(missed).alias("missed"))
        .select(F.explode(groups).alias("traits"), "rows", "missed")
        .groupBy("traits").agg(F.sum("rows").alias("rows"), F.sum("missed").alias("missed")), "missed_groups")
    total, lost = positives.agg(F.count("*"), F.count_if(missed)).first()

    @F.pandas_udf("double")
    def chance(size: pd.Series, missed: pd.Series) -> pd.Series:
        return pd.Series([_tail(total, lost, int(s), int(m)) for s, m in zip(size, missed)], dtype=float)

    kinds = storage.saved(counts.select("rows", "missed").distinct().withColumn("p_value", chance("rows", "missed")),
                          "missed_chances")
    found = counts.join(kinds, ["rows", "missed"])
    upto = Window.orderBy("p_value")
    share = F.count("*").over(Window.partitionBy()) * F.col("p_value") / F.count("*").over(upto)
    return (found.withColumn("share", share)
            .withColumn("q_value", F.min("share").over(upto.rangeBetween(Window.currentRow, Window.unboundedFollowing)))
            .select("traits", "rows", "missed", "p_value", F.least(F.lit(1.0), "q_value").alias("q_value")))
