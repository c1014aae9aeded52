"""Exact Shapley values of boosted trees against one baseline record, and the effect of
replacing single features by the baseline's.

For the Shapley values, features are switched one by one from the baseline's value to the record's.  A leaf
is reached only if some features (those where the record alone follows the path) are
switched and some (where the baseline alone does) are not; over all orders, the share
in which a feature completes or breaks such a set has a closed form.  So each leaf is
visited once per record, and no order or subset is enumerated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 4096


@dataclass(frozen=True)
class Leaf:
    """A leaf's weighted value, and for each slot on its path the interval (low, high] it allows."""

    value: float
    bounds: dict[int, tuple[float, float]]


def leaves(model: GBTClassificationModel) -> list[Leaf]:
    """The leaves of all trees.  Their values add up to half the log odds of class 1."""
    out: list[Leaf] = []

    def visit(node, weight: float, bounds: dict[int, tuple[float, float]]) -> None:
        if node.subtreeDepth() == 0:
            out.append(Leaf(weight * node.prediction(), bounds))
            return
        split = node.split()
        slot, cut = split.featureIndex(), split.threshold()
        low, high = bounds.get(slot, (-np.inf, np.inf))
        visit(node.leftChild(), weight, {**bounds, slot: (low, min(high, cut))})
        visit(node.rightChild(), weight, {**bounds, slot: (max(low, cut), high)})

    for tree, weight in zip(model.trees, model.treeWeights):
        visit(tree._call_java("rootNode"), weight, {})
    return out


def _fits(leaf: Leaf, rows: np.ndarray, baseline: np.ndarray,
          owner: Sequence[int]) -> tuple[dict[int, np.ndarray], dict[int, bool]]:
    """For each feature on the leaf's path, which rows follow the path there, and whether the baseline does."""
    row_fits: dict[int, np.ndarray] = {}
    base_fits: dict[int, bool] = {}
    for slot, (low, high) in leaf.bounds.items():
        f, x, b = owner[slot], rows[:, slot], baseline[slot]
        fits = x <= high if low == -np.inf else x > low if high == np.inf else (x > low) & (x <= high)
        row_fits[f] = row_fits[f] & fits if f in row_fits else fits
        base_fits[f] = base_fits.get(f, True) and bool(low < b <= high)
    return row_fits, base_fits


def shapley_values(rows: np.ndarray, baseline: np.ndarray, trees: Sequence[Leaf],
                   owner: Sequence[int], features: int) -> np.ndarray:
    """Attribution of each row's log odds, less the baseline's, to each feature.

    ``owner`` gives the feature that each slot belongs to; its slots switch together."""
    out = np.zeros((len(rows), features))
    share = np.array([[factorial(a) * factorial(b) / factorial(a + b + 1) for b in range(features)]
                      for a in range(features)])
    for leaf in trees:
        row_fits, base_fits = _fits(leaf, rows, baseline, owner)
        # Features that must be switched, and features that must not be, to reach the leaf.
        needed = sum((fits.astype(int) for f, fits in row_fits.items() if not base_fits[f]), np.zeros(len(rows), int))
        barred = sum((1 - fits.astype(int) for f, fits in row_fits.items() if base_fits[f]), np.zeros(len(rows), int))
        open_ = np.ones(len(rows), bool)
        for f, fits in row_fits.items():
            open_ &= fits | base_fits[f]
        for f, fits in row_fits.items():
            if base_fits[f]:
                part = np.where(open_ & ~fits, -share[needed, np.maximum(barred - 1, 0)], 0.0)
            else:
                part = np.where(open_, share[np.maximum(needed - 1, 0), barred], 0.0)
            out[:, f] += 2 * leaf.value * part
    return out


def replacement_changes(rows: np.ndarray, baseline: np.ndarray, trees: Sequence[Leaf],
                        owner: Sequence[int], features: int) -> np.ndarray:
    """Change of each row's log odds when one feature alone takes the baseline's value, for every feature.

    It is exactly 0 where the row stays in the same leaves."""
    out = np.zeros((features, len(rows)))
    for leaf in trees:
        row_fits, base_fits = _fits(leaf, rows, baseline, owner)
        missed = sum(~fits.view(np.int8) & 1 for fits in row_fits.values())
        inside, nearly = np.flatnonzero(missed == 0), missed == 1
        for f, fits in row_fits.items():
            if base_fits[f]:  # rows that only this feature kept from the leaf come to it
                out[f, np.flatnonzero(nearly & ~fits)] += 2 * leaf.value
            else:
                out[f, inside] -= 2 * leaf.value
    return out.T


def with_replacement_changes(model: GBTClassificationModel, prepared: DataFrame, baseline: Sequence[float],
                             slots: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Adds ``changes``: what replacing each feature by the baseline's does to the log odds, in the order of
    ``names``.  The arguments are those of ``attribute``."""
    trees, owner, base = leaves(model), [list(names).index(s) for s in slots], np.array(baseline)

    @F.pandas_udf("array<double>")
    def changes(features: pd.Series) -> pd.Series:
        parts = [replacement_changes(np.asfortranarray(np.stack(features.iloc[i:i + ROWS_AT_ONCE])), base, trees,
                                     owner, len(names)) for i in range(0, len(features), ROWS_AT_ONCE)]
        return pd.Series([row for part in parts for row in part], index=features.index, dtype=object)

    return prepared.withColumn("changes", changes(vector_to_array("features")))


def attribute(model: GBTClassificationModel, prepared: DataFrame, baseline: Sequence[float],
              slots: Sequence[str], names: Sequence[str], keep: str) -> DataFrame:
    """Column ``keep`` of each prepared row and its ``attributions``, in the order of ``names``.

    ``prepared`` and ``baseline`` are records as the trees see them; ``slots`` names the
    feature of each slot."""
    trees, owner, base = leaves(model), [list(names).index(s) for s in slots], np.array(baseline)
    rows = prepared.select(keep, vector_to_array("features").alias("features"))
    kind = rows.schema[keep].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[start:start + ROWS_AT_ONCE]
                values = shapley_values(np.stack(part["features"]), base, trees, owner, len(names))
                yield pd.DataFrame({keep: part[keep].to_numpy(), "attributions": list(values)})

    return rows.mapInPandas(run, f"`{keep}` {kind}, attributions array<double>")


def summarise(attributed: DataFrame, by: str, names: Sequence[str], rows: str = "patients") -> DataFrame:
    """Mean attribution and mean absolute attribution per group and feature."""
    at = [F.get("attributions", i) for i in range(len(names))]
    sums = attributed.groupBy(by).agg(F.count("*").alias(rows), *[
        F.struct(F.lit(n).alias("feature"), F.avg(a).alias("mean_attribution"),
                 F.avg(F.abs(a)).alias("mean_abs_attribution")).alias(f"f{i}")
        for i, (n, a) in enumerate(zip(names, at))])
    entries = F.array(*[F.col(f"f{i}") for i in range(len(names))])
    return sums.select(by, rows, F.inline(entries)).select(
        by, "feature", rows, "mean_attribution", "mean_abs_attribution")
