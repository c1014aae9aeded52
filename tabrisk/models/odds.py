"""Odds ratios with standard errors: unpenalised logistic regression by Newton's method."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MOST_STEPS = 60
_FLATTEST = 1e-9
_STEEPEST = 50.0


def _derivatives(data: DataFrame, names: Sequence[str], label: str, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and negated second derivatives of the mean log-likelihood, in one pass."""
    size = len(point)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * (size + 1) + 1)
        for batch in batches:
            x = np.column_stack([np.ones(batch.num_rows), *[batch.column(c).to_numpy() for c in names]])
            risk = 1 / (1 + np.exp(-np.clip(x @ point, -700, 700)))
            slope = x.T @ (batch.column(label).to_numpy() - risk)
            bend = (x * (risk * (1 - risk))[:, None]).T @ x
            total += np.concatenate([slope, bend.ravel(), [batch.num_rows]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "v"])

    sums = dict(data.mapInArrow(part, "i long, v double").groupBy("i").agg(F.sum("v")).collect())
    flat = np.array([sums[i] for i in range(size * (size + 1) + 1)]) / max(sums[size * (size + 1)], 1)
    return flat[:size], flat[size:-1].reshape(size, size)


def adjusted_odds(df: DataFrame, terms: Sequence[str], label: str) -> DataFrame:
    """One row for each term: odds_ratio, std_error, lower, upper (95%), z and p_value.

    Terms are numeric columns without nulls.  All figures are null if the likelihood has no unique
    finite maximum: terms that follow from others, or that tell the classes apart."""
    spark, places = df.sparkSession, {f"x{i}": c for i, c in enumerate(terms)}
    stats = df.agg(*[f(F.col(f"`{c}`").cast("double")).alias(f"{n}{x}") for x, c in places.items()
                     for n, f in (("mean", F.avg), ("sd", F.stddev_pop))], F.count("*").alias("rows")).first()
    rows = [(c, *[None] * 6) for c in terms]
    schema = "term string, odds_ratio double, std_error double, lower double, upper double, z double, p_value double"
    if not stats["rows"] or not all(stats[f"sd{x}"] for x in places):
        return spark.createDataFrame(rows, schema)
    # Standardised terms keep the steps well scaled; the results are scaled back.
    data = df.select(F.col(label).cast("double").alias("y"), *[
        ((F.col(f"`{c}`") - stats[f"mean{x}"]) / stats[f"sd{x}"]).alias(x) for x, c in places.items()]).persist()
    point, found = np.zeros(len(terms) + 1), None
    try:
        for _ in range(_MOST_STEPS):
            slope, bend = _derivatives(data, list(places), "y", point)
            if np.linalg.eigvalsh(bend)[0] < _FLATTEST or np.abs(point).max() > _STEEPEST:
                break
            step = np.linalg.solve(bend, slope)
            if np.abs(step).max() < 1e-11:
                found = np.sqrt(np.diag(np.linalg.inv(bend)) / stats["rows"])
                break
            # Far from the maximum a whole step may lead away from it.
            point = point + step * min(1.0, 2.0 / np.abs(step).max())
    finally:
        data.unpersist()
    if found is not None:
        rows = []
        for i, (x, c) in enumerate(places.items(), 1):
            b, error = (float(v[i] / stats[f"sd{x}"]) for v in (point, found))
            ends = [math.exp(min(b + side * 1.959964 * error, 700)) for side in (-1, 1)]
            rows.append((c, math.exp(b), error, *ends, b / error, math.erfc(abs(b / error) / math.sqrt(2))))
    return spark.createDataFrame(rows, schema)
