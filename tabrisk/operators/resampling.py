"""How far AUCs of runs would vary with other patients: a Poisson bootstrap.

In every resample a unit counts a random number of times, drawn from a hash of the unit.  No
resample is ever written: one pass over a run's scores keeps a sum for each resample.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk import storage
from tabrisk.functions.poisson import poisson_cdf
from tabrisk.operators.ranking import with_ranges

RANGE_ROWS = 50_000
_ROWS_AT_ONCE = 4_000
# The number of draws for each value of 16 hashed bits.
_DRAWS = np.searchsorted(poisson_cdf(1.0), (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def draws(hashes: np.ndarray, resamples: int) -> np.ndarray:
    """Poisson draws with mean 1, one row per hash and one column per resample."""
    mixed = hashes.astype(np.uint64)[:, None] + np.arange(1, -(-resamples // 4) + 1, dtype=np.uint64) \
        * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return _DRAWS[mixed.view(np.uint16)][:, :resamples]


def _range_sums(rows: pd.DataFrame, resamples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per resample: positives, negatives, and twice the pairs in the right order, ties as half."""
    rows = rows.sort_values(["score", "unit_hash"], ignore_index=True)
    new = np.diff(rows["score"].to_numpy(), prepend=np.nan) != 0
    below, pairs = np.zeros(resamples), np.zeros(resamples)
    tied_p, tied_n, total = np.zeros(resamples), np.zeros(resamples), np.zeros(resamples)
    for a in range(0, len(rows), _ROWS_AT_ONCE):
        part = rows.iloc[a:a + _ROWS_AT_ONCE]
        times = draws(part["unit_hash"].to_numpy(), resamples).astype(float)
        positive = part["label"].to_numpy()[:, None] == 1
        starts = np.union1d([0], np.flatnonzero(new[a:a + len(part)]))
        p, n = (np.add.reduceat(np.where(positive == side, times, 0), starts) for side in (True, False))
        for i, start in enumerate(starts):
            if new[a + start]:  # a new score: what was tied so far now lies below
                pairs += tied_p * (2 * below + tied_n)
                below, total = below + tied_n, total + tied_p
                tied_p, tied_n = np.zeros(resamples), np.zeros(resamples)
            tied_p, tied_n = tied_p + p[i], tied_n + n[i]
    return total + tied_p, below + tied_n, pairs + tied_p * (2 * below + tied_n)


def bootstrap_auc(scored: DataFrame, family: str, run: str, unit: str, score: str = "risk", label: str = "stroke",
                  resamples: int = 1000, level: float = 0.95) -> DataFrame:
    """(run, family, lower, upper, best_share): an interval for each run's AUC, and in which share
    of resamples it is its family's highest, ties shared equally.

    Runs of one family see the same resamples.  Those that leave one of its runs without a
    class don't count; if none is left, the figures are null.  Runs are cut into ranges of
    their scores, so that a large one is spread over tasks."""
    rows = scored.where(F.col(score).isNotNull()).select(
        F.col(family).alias("family"), F.col(run).alias("run"), F.col(score).alias("score"),
        F.col(label).cast("int").alias("label"), F.xxhash64(family, unit).alias("unit_hash"))
    largest = rows.groupBy("run").count().agg(F.max("count")).first()[0] or 0
    cut = with_ranges(rows, ["run"], "score", largest // RANGE_ROWS + 1) if largest > RANGE_ROWS \
        else rows.withColumn("_range", F.lit(0))

    def sums(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        p, n, pairs = _range_sums(part, resamples)
        return pd.DataFrame({"family": key[:1], "run": key[1:2], "range": key[2:], "p": [p], "n": [n], "pairs": [pairs]})

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    ranges = storage.saved(cut.groupBy("family", "run", "_range").applyInPandas(
        sums, f"family {kinds['family']}, run {kinds['run']}, range int, p array<double>, n array<double>, "
              f"pairs array<double>"), "resampled_ranges")

    def compare(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        runs, areas = [], []
        for name, own in parts.sort_values("range").groupby("run"):
            p, n, pairs = (np.stack(own[c]) for c in ("p", "n", "pairs"))
            ordered = pairs.sum(0) + 2 * (p * (np.cumsum(n, 0) - n)).sum(0)
            both = 2 * p.sum(0) * n.sum(0)
            runs.append(name)
            areas.append(np.divide(ordered, both, out=np.full(resamples, np.nan), where=both > 0))
        area = np.stack(areas)
        area = area[:, ~np.isnan(area).any(0)]
        out = pd.DataFrame({"run": runs, "family": key[0], "lower": np.nan, "upper": np.nan, "best_share": np.nan})
        if area.shape[1]:
            best = area == area.max(0)
            out["lower"], out["upper"] = np.quantile(area, [(1 - level) / 2, (1 + level) / 2], axis=1)
            out["best_share"] = (best / best.sum(0)).mean(1)
        return out

    found = ranges.groupBy("family").applyInPandas(
        compare, f"run {kinds['run']}, family {kinds['family']}, lower double, upper double, best_share double")
    return found.select(F.col("run").alias(run), F.col("family").alias(family), *[
        F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in ("lower", "upper", "best_share")])
