"""Mending rejected requests whose faults are spelling or a marker for a missing value."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk import presets
from tabrisk.operators.requests import FIELD_ORDER, TEXT_FIELDS


def letters(text: str | None) -> str | None:
    """The letters of a text in lower case, without accents."""
    if text is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", text) if c.isalpha()).lower()


def repair(rejected: DataFrame) -> DataFrame:
    """Checked requests with ``repaired`` fields, and ``errors`` without them.

    Only fields in error change.  A text field becomes the level with the same letters.  A bmi text
    that marks a missing value counts as absent.  ``body`` keeps the values as sent."""
    @F.pandas_udf("string")
    def plain(text: pd.Series) -> pd.Series:
        return text.map(letters)

    wrong = {c: F.array_contains("errors", c) for c in FIELD_ORDER}
    mended = {}
    for name in TEXT_FIELDS:
        levels = F.create_map(*[F.lit(x) for level in presets.REQUEST_LEVELS[name] for x in (letters(level), level)])
        mended[name] = F.when(wrong[name], F.try_element_at(levels, F.col(f"_letters_{name}")))
    marker = F.try_variant_get(F.try_parse_json("body"), "$.bmi", "string")
    marked = F.coalesce(wrong["bmi"] & marker.rlike(r"^\s*(N/A)?\s*\z"), F.lit(False))
    spelt = rejected.withColumns({f"_letters_{c}": plain(c) for c in TEXT_FIELDS})
    fixed = spelt.withColumn("repaired", F.array_sort(F.array_compact(F.array(
        *[F.when(value.isNotNull(), F.lit(name)) for name, value in mended.items()], F.when(marked, F.lit("bmi"))))))
    return fixed.withColumns({
        **{name: F.coalesce(value, F.col(name)) for name, value in mended.items()},
        "errors": F.array_except("errors", "repaired")}).drop(*[f"_letters_{c}" for c in TEXT_FIELDS])
