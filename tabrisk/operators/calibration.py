"""Calibration of scores to observed rates by isotonic regression.

Neighbouring scores whose observed rates fall are pooled until no rate falls.  The
order in which neighbours are pooled does not matter, so each range of scores is
pooled on its own first, and only the blocks left over are pooled across ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk import storage
from tabrisk.operators.metrics import score_groups
from tabrisk.operators.ranking import with_ranges


def pool(rows: Sequence[int], positives: Sequence[int]) -> np.ndarray:
    """For each entry of an ordered sequence, the number of the block it is pooled into.

    The blocks' rates of positives rise strictly.  Rates are compared as whole-number
    products, so equal ones are never told apart by rounding."""
    blocks: list[list[int]] = []  # entries, rows and positives of each block
    for n, p in zip(map(int, rows), map(int, positives)):
        size = 1
        while blocks and blocks[-1][2] * n >= p * blocks[-1][1]:
            last = blocks.pop()
            size, n, p = size + last[0], n + last[1], p + last[2]
        blocks.append([size, n, p])
    return np.repeat(np.arange(len(blocks)), [b[0] for b in blocks])


def calibrate(scored: DataFrame, group: str, score: str = "risk", label: str = "stroke") -> DataFrame:
    """The non-decreasing function of the score closest to the labels, in squares, per group.

    Returns one row per group and distinct score: ``rows``, ``positives`` and
    ``calibrated``.  Null scores are left out.  A group of n rows leaves fewer than
    n^(2/3) blocks or so in each range, as their rates are different fractions of small
    numbers; only these meet in one task."""
    counts = score_groups(scored, [group], score, label).select(
        group, score, (F.col("p") + F.col("q")).alias("rows"), F.col("p").alias("positives"))
    ranged = with_ranges(counts, [group], score)

    def within(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(score)
        return part.assign(_block=pool(part["rows"], part["positives"]))

    schema = f"{ranged.schema.simpleString()[7:-1]},_block:bigint"
    first = storage.saved(ranged.groupBy(group, "_range").applyInPandas(within, schema), "calibration")

    def across(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["_range", "_block"])
        block = pool(part["rows"], part["positives"])
        sums = part.groupby(block)[["rows", "positives"]].sum()
        return part.assign(calibrated=(sums["positives"] / sums["rows"]).to_numpy()[block])[
            [group, "_range", "_block", "calibrated"]]

    blocks = first.groupBy(group, "_range", "_block").agg(
        F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
    kind = first.schema[group].dataType.simpleString()
    rates = storage.saved(blocks.groupBy(group).applyInPandas(
        across, f"`{group}` {kind}, _range int, _block bigint, calibrated double"), "calibrated_rates")
    return first.join(rates, [group, "_range", "_block"]).select(
        group, score, "rows", "positives", "calibrated")
