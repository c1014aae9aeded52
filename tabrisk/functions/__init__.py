"""Column expressions.  All are built-in Spark SQL functions, so they stay
inside whole-stage code generation and need no Python at run time."""

from tabrisk.functions.hashing import bucket, unit_uniform
from tabrisk.functions.parsing import parse_decimal, is_decimal_text, strip_space
from tabrisk.functions.risk import positive_probability, risk_tier, nan_to_null
from tabrisk.functions.poisson import poisson_draws

__all__ = [
    "bucket", "unit_uniform", "parse_decimal", "is_decimal_text", "strip_space",
    "positive_probability", "risk_tier", "nan_to_null", "poisson_draws",
]
