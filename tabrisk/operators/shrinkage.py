"""Rates of small groups drawn towards those of all: an empirical Bayes fit."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk import storage

_log_gamma = np.vectorize(math.lgamma, otypes=[float])
_LARGE = 1e5
# Of priors that are equally likely but for less than a hundredth, the weaker one is taken.
_FLAT = 1e-4


def _log_rising(start: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """log of start (start + 1) ... (start + steps - 1), also for very large starts, where a
    difference of log gammas would cancel."""
    small = np.minimum(start, _LARGE)
    exact = _log_gamma(small + steps) - _log_gamma(small)
    large = np.maximum(start, _LARGE)
    end = large + steps
    series = ((large - 0.5) * np.log1p(steps / large) - steps) + steps * np.log(end) + (1 / end - 1 / large) / 12
    return np.where(start > _LARGE, series, exact)


def fit_beta(hits: dict[int, int], misses: dict[int, int], sizes: dict[int, int]) -> tuple[float, float]:
    """The beta distribution under which the groups' hits are likeliest.

    Each argument says how many groups have a number of hits, misses or rows.  Mean and
    strength are sought on a grid that is narrowed around its best point.  The likelihood may keep
    rising towards an end of the range, which reaches to where the rest is negligible."""
    tables = [(np.array(list(t), float), np.array(list(t.values()), float)) for t in (hits, misses, sizes)]
    rows = tables[2]
    total = float(rows[0] @ rows[1])
    ends = np.array([[-math.log(1e4 * (total + 1)), math.log(1e4 * (total + 1))],
                     [-math.log(1e4 * (total + 1)), math.log(1e3 * (rows[0]**2 @ rows[1] + 1))]])
    low, high = ends.T
    for _ in range(14):
        odds, strength = np.meshgrid(*np.linspace(low, high, 17).T)
        mean, strength = 1 / (1 + np.exp(-odds)), np.exp(strength)
        a, b = mean * strength, strength / (1 + np.exp(odds))
        likely = sum(sign * (_log_rising(start[..., None], n) @ times) for sign, start, (n, times)
                     in zip((1, 1, -1), (a, b, strength), tables)) - _FLAT * np.log(strength)
        i = np.unravel_index(np.argmax(likely), likely.shape)
        best, width = np.array([odds[i], np.log(strength[i])]), (high - low) / 4
        low, high = np.maximum(best - width, ends[:, 0]), np.minimum(best + width, ends[:, 1])
    return float(a[i]), float(b[i])


def shrunken_rates(groups: DataFrame, size: str, hits: str) -> DataFrame:
    """Adds ``rate``, ``expected_rate``, ``prior_a`` and ``prior_b`` to one row per group.

    Different numbers of rows, hits and misses reach the driver, not groups: n rows in all
    allow at most about the root of 2 n of each."""
    groups = storage.saved(groups, "group_rates")
    counts = [dict(groups.groupBy(value.cast("long")).count().collect())
              for value in (F.col(hits), F.col(size) - F.col(hits), F.col(size))]
    a, b = fit_beta(*counts) if counts[0] else (1.0, 1.0)
    return groups.withColumns({
        "rate": F.col(hits) / F.col(size), "expected_rate": (F.col(hits) + F.lit(a)) / (F.col(size) + F.lit(a + b)),
        "prior_a": F.lit(a), "prior_b": F.lit(b)})
