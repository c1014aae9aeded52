"""Text to number parsing that never fails under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction, no exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not just blanks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def is_decimal_text(text: Column | str) -> Column:
    """True when the text, as it stands, is a plain decimal number."""
    return _col(text).rlike(DECIMAL_PATTERN)


def parse_decimal(text: Column | str, trim: bool = True) -> Column:
    """The text read as a double; null for N/A, empty, null or any non-decimal."""
    t = strip_space(text) if trim else _col(text)
    return F.when(is_decimal_text(t), t.try_cast("double"))
