"""Scalar risk out of a probability vector, and the dashboard's risk tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabrisk import presets


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(x: Column | str) -> Column:
    x = _col(x)
    return F.when(~F.isnan(x), x)


def positive_probability(probability: Column | str, is_vector: bool = False) -> Column:
    """Element 1 (class 1) of a probability array or ML vector.

    Null when the probability is null, holds fewer than two elements, or the
    element is NaN.  ``get`` returns null out of bounds instead of failing.
    """
    p = _col(probability)
    if is_vector:
        from pyspark.ml.functions import vector_to_array

        p = F.when(p.isNotNull(), vector_to_array(p))
    return nan_to_null(F.get(p, 1))


def risk_tier(risk: Column | str, medium: float = presets.TIER_MEDIUM,
              high: float = presets.TIER_HIGH) -> Column:
    """High above ``high``, Medium above ``medium``, else Low; Unknown when the
    risk is null or NaN (NaN compares greater than every number in Spark)."""
    r = _col(risk)
    return (F.when(r.isNull() | F.isnan(r), F.lit("Unknown"))
            .when(r > F.lit(high), F.lit("High"))
            .when(r > F.lit(medium), F.lit("Medium"))
            .otherwise(F.lit("Low")))
