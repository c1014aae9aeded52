"""Linear and kernel classifiers for every point of a grid and every fold at once.

All fits share one pass over the rows for each step of the minimiser.  Rows are packed in blocks,
so a task holds the features and margins of one block only, and what is sent back has the
size of the grid, not of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.models.optimise import minimise

BLOCK_ROWS = 1000
NO_FOLD = -1  # left out by a fit that learns from all rows
_CORNER = 0.5  # width over which the hinge is rounded, so that it has a gradient


def logistic(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log loss of signed margins, and its slope."""
    return np.logaddexp(0, -margin), -1 / (1 + np.exp(np.clip(margin, -500, 500)))


def rounded_hinge(margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The support-vector loss of signed margins, rounded at its corner, and its slope."""
    short = np.maximum(1 - margin, 0)
    near = np.minimum(short, _CORNER)
    return near * (short - near / 2) / _CORNER, -near / _CORNER


def packed(data: DataFrame, cols: Sequence[str], label: str, fold: str) -> RDD:
    """Blocks of rows as matrices: the predictors, then the label (0 or 1) and the fold."""
    width = len(cols) + 2

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = np.stack([c.to_numpy() for c in batch.slice(start, BLOCK_ROWS).columns], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()])], ["block"])

    blocks = data.select(*[F.col(c).cast("double") for c in [*cols, label, fold]]).mapInArrow(pack, "block binary")
    parts = max(data.sparkSession.sparkContext.defaultParallelism, blocks.rdd.getNumPartitions())
    return blocks.repartition(parts).rdd.map(lambda row: np.frombuffer(row.block).reshape(-1, width))


@dataclass(frozen=True)
class LinearGrid:
    """A loss, with the values of C to try and, for a kernel, a projection for each width.

    ``projections`` hold the (directions, offsets) of random Fourier features; without any,
    the predictors are used as they are.  ``balanced`` gives both classes equal weight in
    each fit.  Each fit minimises C times its summed loss plus half the squared weights."""

    loss: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    strengths: Sequence[float]
    projections: Sequence[tuple[np.ndarray, np.ndarray] | None] = (None,)
    balanced: bool = False

    def features(self, x: np.ndarray, which: int) -> np.ndarray:
        """The features of one projection, and a constant 1."""
        if self.projections[which] is not None:
            directions, offsets = self.projections[which]
            # Single precision is much faster here, and far finer than the approximation itself.
            x = np.sqrt(2 / len(offsets)) * np.cos((x @ directions + offsets).astype(np.float32))
        return np.column_stack([x, np.ones(len(x))])

    def fit(self, rows: RDD, folds: Sequence[int], tolerance: float = 1e-5, most_steps: int = 150) -> np.ndarray:
        """Weights, the constant's last, by projection, strength and fold left out."""
        counts = _class_counts(rows)
        of_fit = np.stack([counts.sum(0) - (counts[f] if f != NO_FOLD else 0) for f in folds])
        size = np.maximum(of_fit.sum(1), 1)
        per_row = np.repeat(1 / size[:, None], 2, axis=1)
        if self.balanced:
            per_row = 1 / (np.maximum((of_fit > 0).sum(1), 1)[:, None] * np.maximum(of_fit, 1))
        learns = np.arange(len(counts)) != np.array(folds)[:, None]
        weight = learns[:, :, None] * per_row[:, None, :]  # by fit, the row's fold and its label
        width = self.features(np.zeros((1, rows.first().shape[1] - 2)), 0).shape[1]
        shape = (len(self.projections), len(self.strengths), len(folds), width)
        penalty = np.broadcast_to(1 / (np.array(self.strengths)[:, None] * size), shape[:3])[..., None]
        context = rows.context

        def evaluate(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            points = points.reshape(shape)
            sent = context.broadcast(points)
            total = rows.map(lambda block: self._loss(block, sent.value, weight)).treeReduce(add)
            sent.destroy()
            inner = points * (np.arange(width) < width - 1)
            value = total[..., 0] + (penalty * inner**2).sum(-1) / 2
            return value.reshape(-1), (total[..., 1:] + penalty * inner).reshape(-1, width)

        return minimise(evaluate, np.zeros((np.prod(shape[:3]), width)), tolerance, most_steps).reshape(shape)

    def _loss(self, block: np.ndarray, points: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Weighted loss and gradient of one block, for every fit."""
        label, fold = block[:, -2].astype(int), block[:, -1].astype(int)
        counted, sign = weight[:, fold, label].T[:, None, :], (2 * label - 1)[:, None, None]
        out = np.empty((*points.shape[:3], points.shape[3] + 1))
        for i, at in enumerate(points):
            z = self.features(block[:, :-2], i)
            value, slope = self.loss((z @ at.reshape(-1, at.shape[-1]).T).reshape(-1, *at.shape[:2]) * sign)
            out[i, ..., 0] = (value * counted).sum(0)
            out[i, ..., 1:] = ((slope * counted * sign).reshape(len(z), -1).T @ z).reshape(at.shape)
        return out

    def fold_accuracy(self, rows: RDD, weights: np.ndarray) -> np.ndarray:
        """Mean share, over the folds with rows, of right classes in the fold that a fit left
        out, by projection and strength.  Fit number i left out fold i."""
        def right(block: np.ndarray) -> np.ndarray:
            fold = block[:, -1].astype(int)
            own = fold[:, None] == np.arange(weights.shape[2])
            out = np.empty(weights.shape[:3])
            for i, at in enumerate(weights):
                margin = (self.features(block[:, :-2], i) @ at.reshape(-1, at.shape[-1]).T).reshape(-1, *at.shape[:2])
                out[i] = (((margin > 0) == (block[:, -2] > 0)[:, None, None]) & own[:, None, :]).sum(0)
            return out

        size = _class_counts(rows).sum(1)
        correct = rows.map(right).treeReduce(add)[..., :len(size)]
        return (correct[..., size > 0] / size[size > 0]).mean(-1)

    def margins(self, data: DataFrame, cols: Sequence[str], kept: Sequence[str], weights: np.ndarray) -> DataFrame:
        """Columns ``kept`` and the ``margin`` of each row by one fit of the first projection."""
        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_ROWS):
                    part = batch.slice(start, BLOCK_ROWS).columns
                    x = np.stack([c.to_numpy() for c in part[len(kept):]], axis=1)
                    yield pa.RecordBatch.from_arrays([*part[:len(kept)], pa.array(self.features(x, 0) @ weights)],
                                                     [*kept, "margin"])

        kinds = ", ".join(f"`{c}` {data.schema[c].dataType.simpleString()}" for c in kept)
        return data.select(*kept, *[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols)]).mapInArrow(
            measure, f"{kinds}, margin double")

    def classify(self, data: DataFrame, cols: Sequence[str], label: str, weights: np.ndarray) -> DataFrame:
        """The label of each row and the ``prediction`` by one fit of the first projection."""
        return self.margins(data, cols, [label], weights).select(
            F.col(label).cast("int"), (F.col("margin") > 0).cast("int").alias("prediction"))


def _class_counts(rows: RDD) -> np.ndarray:
    """Rows by fold and label."""
    def count(block: np.ndarray) -> dict[tuple[int, int], int]:
        found, n = np.unique(block[:, :-3:-1], axis=0, return_counts=True)
        return {(int(fold), int(label)): int(k) for (fold, label), k in zip(found, n)}

    pairs = rows.flatMap(lambda block: count(block).items()).reduceByKey(add).collectAsMap()
    out = np.zeros((max(fold for fold, _ in pairs) + 1, 2))
    for place, n in pairs.items():
        out[place] = n
    return out
