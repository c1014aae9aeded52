"""Portable seeded hashing.

Splits and samples are driven by a hash of (salt, key) instead of a random
number generator, so an assignment depends only on the key and the seed: it is
the same under any partitioning, row order or retry of a lost task, and it can
be reproduced by any SQL engine with ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)


def bucket(salt: str, key: Column | str) -> Column:
    """32-bit unsigned hash: the first 8 hex digits of md5(salt || ':' || key)."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), F.lit(":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_uniform(salt: str, key: Column | str) -> Column:
    """A uniform draw in the open interval (0, 1) from ``bucket``."""
    return (bucket(salt, key).cast("double") + F.lit(0.5)) / F.lit(_TWO_32)


def salt_for(operator: str, seed: int) -> str:
    """Salt naming both the operator and the seed, so operators are independent."""
    return f"{operator}:{seed}"
