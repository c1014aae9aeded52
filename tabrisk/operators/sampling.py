"""Reproducible sampling, splitting and weighting.

Every random choice is a hash of (operator, seed, key), so results depend
only on the key and the seed: not on partitioning, row order, added rows or a
task retried after a lost executor.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions import bucket, poisson_draws, unit_uniform
from tabrisk.functions.hashing import salt_for
from tabrisk.operators.ranking import dense_rank_order


class SingleClassError(ValueError):
    """The label has only one class, so there is nothing to rebalance."""


def class_counts(df: DataFrame, label: str) -> tuple[int, int]:
    """(negatives, positives) from one aggregate that reaches the driver."""
    row = df.agg(F.count_if(F.col(label) == 0).alias("n"),
                 F.count_if(F.col(label) == 1).alias("p")).first()
    return int(row["n"]), int(row["p"])


def imbalance(df: DataFrame, label: str) -> dict:
    """Counts, minority label (1 on a tie) and whole-number ratio of majority
    to minority; fails naming the missing class when one is absent."""
    neg, pos = class_counts(df, label)
    for cls, n in ((0, neg), (1, pos)):
        if n == 0:
            raise SingleClassError(f"class {label}={cls} is absent; both classes are needed")
    minority = 1 if pos <= neg else 0
    small, large = (pos, neg) if minority == 1 else (neg, pos)
    return {"negatives": neg, "positives": pos, "minority_label": minority,
            "ratio": large // small}


def poisson_copies(df: DataFrame, key: str, fraction: float, seed: int = 42,
                   operator: str = "sample_with_replacement") -> DataFrame:
    """Each key drawn Poisson(fraction) times; adds ``copies`` (may be 0)."""
    return df.withColumn("copies", poisson_draws(fraction, salt_for(operator, seed), key))


def sample_with_replacement(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Rows drawn at least once, with their number of draws in ``copies``."""
    return poisson_copies(df, key, fraction, seed).where(F.col("copies") >= 1)


def oversample_minority(df: DataFrame, key: str, label: str, seed: int = 42,
                        stats: dict | None = None) -> DataFrame:
    """Majority rows once; minority rows drawn Poisson(ratio) times, the draws
    replacing the originals.  Adds ``copies``; rows drawn zero times drop."""
    stats = stats or imbalance(df, label)
    minority = stats["minority_label"]
    draws = poisson_draws(float(stats["ratio"]), salt_for("oversample_minority", seed), key)
    out = df.withColumn("copies", F.when(F.col(label) == minority, draws).otherwise(F.lit(1).cast("bigint")))
    return out.where(F.col("copies") >= 1)


def random_split(df: DataFrame, key: str, test_weight: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split``: test when the key's hashed uniform falls below the test
    weight, else train.  Disjoint and complete by construction."""
    u = unit_uniform(salt_for("random_split", seed), key)
    return df.withColumn("split", F.when(u < test_weight, F.lit("test")).otherwise(F.lit("train")))


def _value_at(df: DataFrame, value: Column, position: int) -> tuple[int, int]:
    """The value at a 0-based position of a column's order, and how many rows with that value
    come before it.  The column has at most 65,536 values, whose counts reach the driver."""
    for found, n in sorted(df.groupBy(value.alias("value")).count().collect()):
        if position < n:
            return found, position
        position -= n
    raise IndexError("position beyond the last row")


def exact_split(df: DataFrame, key: str, test_size: float = 0.25, seed: int = 0) -> DataFrame:
    """Adds ``split`` with exactly ceil(test_size * n) test rows: the rows first in the
    order of (hash of key, key), keys being unique.

    Counting rows by the upper, then the lower half of the hash finds the last test row,
    so that the table is neither sorted nor shuffled."""
    n_test = math.ceil(test_size * df.count() - 1e-9)
    if n_test == 0:
        return df.withColumn("split", F.lit("train"))
    mixed = bucket(salt_for("exact_split", seed), key)
    rows = df.select(F.shiftright(mixed, 16).alias("upper"), mixed.bitwiseAND(0xFFFF).alias("lower"),
                     F.col(key).alias("key"))
    upper, left = _value_at(rows, F.col("upper"), n_test - 1)
    rows = rows.where(F.col("upper") == upper)
    lower, left = _value_at(rows, F.col("lower"), left)
    last = rows.where(F.col("lower") == lower).orderBy("key").limit(left + 1).collect()[-1]["key"]
    cut = upper * 2**16 + lower
    return (df.withColumn("_hash", mixed)
            .withColumn("split", F.when((F.col("_hash") < cut) | ((F.col("_hash") == cut) & (F.col(key) <= last)),
                                        "test").otherwise("train")).drop("_hash"))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 10) -> DataFrame:
    """Adds ``fold``.  With all rows sorted by (label, key) and numbered 0..n-1,
    a class's size in fold f is the number of its positions p with p mod k = f;
    within the class, rows in key order fill fold 0, then fold 1, and so on."""
    counts = sorted((r[0], r[1]) for r in df.groupBy(label).count().collect())
    ends, start = {}, 0
    for cls, n in counts:
        # positions p in [start, start + n) with p mod k == f
        sizes = [(start + n - 1 - f) // k - (start - 1 - f) // k for f in range(k)]
        ends[cls] = [sum(sizes[: f + 1]) for f in range(k)]
        start += n
    lookup = F.create_map(*[x for cls, e in ends.items()
                            for x in (F.lit(cls), F.array(*[F.lit(v) for v in e]))])
    ranked = dense_rank_order(df, [label], [F.col(key)])
    fold = F.size(F.filter(F.element_at(lookup, F.col(label)), lambda e: e <= F.col("_pos")))
    return ranked.withColumn("fold", fold.cast("int")).drop("_pos")


def balanced_weights(df: DataFrame, label: str, weight: str = "weight") -> DataFrame:
    """Row weight n / (classes * rows of the row's class): each present class
    carries total weight n / classes."""
    counts = dict(df.groupBy(label).count().collect())
    total = sum(counts.values())
    per_class = F.create_map(*[F.lit(x) for cls, n in counts.items() if cls is not None
                               for x in (cls, total / (len(counts) * n))])
    return df.where(F.col(label).isNotNull()).withColumn(weight, F.element_at(per_class, F.col(label)))
