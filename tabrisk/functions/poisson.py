"""Seeded Poisson draws as a Column, by inverse CDF of a hashed uniform."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabrisk.functions.hashing import unit_uniform


def poisson_cdf(mean: float, tail: float = 1e-13) -> list[float]:
    """CDF values P(X <= k), k = 0, 1, ..., until the tail mass is below ``tail``.

    Terms are computed in log space so large means do not underflow.  A hashed
    uniform is at most 1 - 2**-33, far above 1 - tail, so the table always
    covers the draw and no draw is truncated.
    """
    if mean < 0:
        raise ValueError("a Poisson mean must be non-negative")
    if mean == 0:
        return [1.0]
    cdf, total, k = [], 0.0, 0
    log_mean = math.log(mean)
    while True:
        total += math.exp(-mean + k * log_mean - math.lgamma(k + 1))
        cdf.append(min(total, 1.0))
        if k >= mean and 1.0 - total < tail:
            return cdf
        k += 1


def poisson_draws(mean: float, salt: str, key: Column | str) -> Column:
    """Number of draws of a key: the smallest k with CDF(k) >= u, u hashed from
    (salt, key), which equals the number of CDF values below u."""
    u = unit_uniform(salt, key)
    cdf = F.array(*[F.lit(v) for v in poisson_cdf(mean)])
    return F.size(F.filter(cdf, lambda c: c < u)).cast("bigint")
