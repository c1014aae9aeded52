"""Exact k-nearest neighbours under a Minkowski power distance.

Points are cut into blocks that are compact in space, each with a bounding box.  A task
finds the neighbours of its block's points within the block, which it cuts into small
leaves, so that a point is compared with few others.  Only points whose k-th distance
reaches beyond their block are sent on, and only to the blocks within that distance, so
no block that could hold a neighbour is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk import storage

BLOCK_ROWS = 50_000
LEAF_ROWS = 32
ROUND_DIGITS = 9
_SAMPLED_PER_BLOCK = 200
_FIRST_LEAVES = 4
_AT_ONCE = 8192  # pairs of a point and a leaf
_FOUND = "p double, q_key long, q_label long, q_apart long, distance array<double>, c_key array<long>, c_label array<long>"


@dataclass(frozen=True)
class Blocks:
    """Blocks of points: a table of (block, key, label, apart, at), the last four packed, and
    each block's box."""

    table: DataFrame
    low: np.ndarray
    high: np.ndarray


def _cells(sample: np.ndarray, first: Sequence[int], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Splits that leave at most ``most`` sampled points in a cell, and blocks for the cells.

    A split is (coordinate, value, next if not above, next if above), where next is -1 - cell
    for a cell.  Coordinates in ``first`` are split before others.  A cell is (first block, blocks):
    points that all coincide can't be split, and share several blocks."""
    splits, cells, blocks = [], [], 0
    todo = [(np.arange(len(sample)), None)]
    while todo:
        rows, parent = todo.pop()
        x = sample[rows]
        spread = np.ptp(x, axis=0) if len(rows) else np.zeros(sample.shape[1])
        if len(rows) <= most or not spread.any():
            number = -1 - len(cells)
            cells.append((blocks, max(1, math.ceil(len(rows) / most))))
            blocks += cells[-1][1]
        else:
            early = [i for i in first if spread[i] > 0]
            dim = max(early, key=lambda i: spread[i]) if early else int(spread.argmax())
            values = np.sort(x[:, dim])
            cut = values[(len(values) - 1) // 2]
            if cut == values[-1]:
                cut = values[np.searchsorted(values, cut) - 1]
            number = len(splits)
            splits.append([dim, cut, 0, 0])
            below = x[:, dim] <= cut
            todo += [(rows[below], (number, 2)), (rows[~below], (number, 3))]
        if parent:
            splits[parent[0]][parent[1]] = number
    return np.array(splits, float).reshape(-1, 4), np.array(cells)


def cut_blocks(points: DataFrame, key: str, cols: Sequence[str], label: str,
               order: Sequence[str] = (), apart: str | None = None) -> Blocks:
    """Cut points into blocks that are compact in space.

    ``order`` names the coordinates that are cut first; those with few values, which lie far
    apart, make the tightest boxes.  Two points with the same value of ``apart`` (``key`` by
    default) are never neighbours.  Keys, ``label`` and ``apart`` are whole numbers.  The cuts come
    from a sample of some 200 points for each block; it and the boxes reach the driver."""
    rows = storage.saved(points.select(
        F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"),
        F.col(apart or key).cast("long").alias("apart"),
        *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)]), "neighbour_points")
    names = [f"x{i}" for i in range(len(cols))]
    count = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    most = min(BLOCK_ROWS, max(1000, math.ceil(count / (2 * cores))))  # small tables occupy all cores too
    share = _SAMPLED_PER_BLOCK / most
    some = rows.select(*names) if share >= 1 or count <= most else rows.select(*names).sample(share, seed=0)
    sample = np.stack([c.to_numpy() for c in some.toArrow().columns], axis=1)
    splits, cells = _cells(sample, [list(cols).index(c) for c in order],
                           max(1, math.ceil(len(sample) / max(1, math.ceil(count / most)))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(c).to_numpy() for c in names], axis=1)
            at = np.full(len(x), 0 if len(splits) else -1)
            while (inner := np.flatnonzero(at >= 0)).size:
                dim, cut, below, above = splits[at[inner]].T
                at[inner] = np.where(x[inner, dim.astype(int)] <= cut, below, above)
            first, shared = cells[-1 - at].T
            block = first + batch.column("key").to_numpy() % shared
            yield pa.RecordBatch.from_arrays([pa.array(block), *batch.columns], ["block", *batch.schema.names])

    def pack(group: pa.Table) -> pa.Table:
        key, label, apart = (group.column(c).to_numpy() for c in ("key", "label", "apart"))
        at = np.stack([group.column(c).to_numpy() for c in names], axis=1)
        return pa.table({"block": group.column("block")[:1], "low": [at.min(0).tolist()], "high": [at.max(0).tolist()],
                         **{c: [v.tobytes()] for c, v in (("key", key), ("label", label), ("apart", apart), ("at", at))}})

    placed = rows.mapInArrow(place, "block long, key long, label long, apart long, "
                             + ", ".join(f"{c} double" for c in names))
    table = storage.saved(placed.groupBy("block").applyInArrow(
        pack, "block long, low array<double>, high array<double>, key binary, label binary, apart binary, at binary"),
        "neighbour_blocks")
    low, high = np.full((2, int(cells[:, 1].sum()), len(cols)), np.inf)
    for r in table.select("block", "low", "high").collect():
        low[r["block"]], high[r["block"]] = r["low"], r["high"]
    return Blocks(table.drop("low", "high"), low, high)


def _unpack(row: dict) -> tuple[np.ndarray, ...]:
    """Keys, labels, ``apart`` values and coordinates of one block."""
    key, label, apart = (np.frombuffer(row[c], np.int64) for c in ("key", "label", "apart"))
    return key, label, apart, np.frombuffer(row["at"]).reshape(len(key), -1)


def _power(gap: np.ndarray, p: float) -> np.ndarray:
    if p not in (1, 2, 3, 4):
        return gap**p
    square = gap * gap if p > 1 else gap
    return square if p < 3 else square * gap if p == 3 else square * square


def _leaves(at: np.ndarray) -> np.ndarray:
    """Numbers of the points by leaf, -1 filling up the last leaf."""
    todo, out = [np.arange(len(at))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_ROWS:
            out.append(rows)
            continue
        x = at[rows]
        x = x[:, (x.max(0) - x.min(0)).argmax()]
        half = math.ceil(len(rows) / LEAF_ROWS) // 2 * LEAF_ROWS
        cut = x.argpartition(half)
        todo += [rows[cut[half:]], rows[cut[:half]]]
    flat = np.concatenate(out)
    return np.pad(flat, (0, -len(flat) % LEAF_ROWS), constant_values=-1).reshape(-1, LEAF_ROWS)


def _boxes(at: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    filled = at[np.where(leaves < 0, leaves[:, :1], leaves)]
    return filled.min(1), filled.max(1)


def _reached(at: np.ndarray, leaves: np.ndarray, most: np.ndarray, low: np.ndarray, high: np.ndarray,
             p: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a point and a box no farther from it than its ``most``.  ``leaves`` group the points."""
    own_low, own_high = _boxes(at, leaves)
    apart = sum(_power(np.maximum(np.maximum(low[:, i] - own_high[:, i, None], own_low[:, i, None] - high[:, i]), 0), p)
                for i in range(at.shape[1]))
    margin = 10.0**-ROUND_DIGITS
    group, box = np.nonzero(apart <= np.where(leaves < 0, -1.0, most[leaves]).max(1)[:, None] + margin)
    for start in range(0, len(group), _AT_ONCE // 8):
        g, b = group[start:start + _AT_ONCE // 8], box[start:start + _AT_ONCE // 8]
        point, b = leaves[g].ravel(), np.repeat(b, LEAF_ROWS)
        x = at[point]
        gap = _power(np.maximum(np.maximum(low[b] - x, x - high[b]), 0), p).sum(1)
        near = (gap <= most[point] + margin) & (point >= 0)
        yield point[near], b[near]


class _Index:
    """Points of one block that can be among the k nearest of any point, by leaf."""

    def __init__(self, block: tuple[np.ndarray, ...], k: int):
        key, _, apart, at = block
        # Of points in one place, those with the smallest keys come first for every other point.
        single = np.array_equal(key, apart) and len(np.unique(key)) == len(key)
        order = np.lexsort((key, *(() if single else (apart,)), *at.T))
        same = (at[order[1:]] == at[order[:-1]]).all(1)
        if not single:
            same &= apart[order[1:]] == apart[order[:-1]]
        begun = np.maximum.accumulate(np.where(np.r_[False, same], 0, np.arange(len(order))))
        kept = np.sort(order[np.arange(len(order)) - begun < k + single])
        self.key, self.label, self.apart, self.at = (x[kept] for x in block)
        self.leaves = _leaves(self.at)
        self.low, self.high = _boxes(self.at, self.leaves)
        self.filled = np.where((self.leaves < 0)[..., None], np.inf, self.at[self.leaves]).transpose(2, 0, 1).copy()
        self.of = self.apart[self.leaves]

    def distances(self, at: np.ndarray, apart: np.ndarray, leaf: np.ndarray, dims: Sequence[int], p: float) -> np.ndarray:
        """From each point to those of one leaf; infinite if they must not be neighbours."""
        total = np.zeros((len(at), LEAF_ROWS))
        for i in dims:
            total += _power(np.abs(self.filled[i][leaf] - at[:, i, None]), p)
        total[(self.of[leaf] == apart[:, None]) | (self.leaves[leaf] < 0)] = np.inf
        return total.round(ROUND_DIGITS)

    def search(self, at: np.ndarray, apart: np.ndarray, most: np.ndarray, k: int, p: float) -> tuple[np.ndarray, ...]:
        """The up to k nearest within ``most`` of each point: its number, the distance and the
        number of the neighbour, in order."""
        varied = [i for i in range(at.shape[1])
                  if min(at[:, i].min(), self.at[:, i].min()) < max(at[:, i].max(), self.at[:, i].max())]
        groups = _leaves(at)
        most = most.copy()
        # The k-th distance within the nearest leaves, or among points from all over, is a first bound.
        own_low, own_high = _boxes(at, groups)
        middle, centre = (own_low + own_high) / 2, (self.low + self.high) / 2
        nearest = np.argsort(sum(np.abs(centre[:, i] - middle[:, i, None]) for i in range(at.shape[1])),
                             axis=1)[:, :_FIRST_LEAVES]
        for start in range(0, len(groups), 32):
            some = groups[start:start + 32]
            leaf = np.repeat(nearest[start:start + 32], LEAF_ROWS, axis=0)[some.ravel() >= 0]
            some = some[some >= 0]
            found = np.hstack([self.distances(at[some], apart[some], one, varied, p) for one in leaf.T])
            if k <= found.shape[1]:
                most[some] = np.minimum(most[some], np.partition(found, k - 1, axis=1)[:, k - 1])
        spread = np.arange(0, len(self.at), max(1, len(self.at) // (16 * k)))
        open_ = np.flatnonzero(np.isinf(most))
        for some in np.array_split(open_, max(1, len(open_) // 512)):
            if len(some) and len(spread) >= k:
                gap = sum((_power(np.abs(at[some, i, None] - self.at[spread, i]), p) for i in varied),
                          np.zeros((len(some), len(spread))))
                gap[apart[some, None] == self.apart[spread]] = np.inf
                most[some] = np.partition(gap.round(ROUND_DIGITS), k - 1, axis=1)[:, k - 1]
        parts = [(np.zeros(0, int), np.zeros(0), np.zeros(0, int))]
        for point, leaf in _reached(at, groups, most, self.low, self.high, p):
            for start in range(0, len(point), _AT_ONCE):
                q, b = point[start:start + _AT_ONCE], leaf[start:start + _AT_ONCE]
                found = self.distances(at[q], apart[q], b, varied, p)
                i, j = np.nonzero((found <= most[q, None]) & np.isfinite(found))
                parts.append((q[i], found[i, j], self.leaves[b[i], j]))
        q, distance, c = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((self.key[c], distance, q))
        q = q[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        return q[best], distance[order][best], c[order][best]


def _lists(n: int, q: np.ndarray, *values: np.ndarray) -> list[pa.ListArray]:
    """Lists of the values of points 0 to n - 1."""
    ends = pa.array(np.searchsorted(q, np.arange(n + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(ends, pa.array(v)) for v in values]


def neighbour_lists(blocks: Blocks, k: int, powers: Sequence[float], labels_only: bool = False) -> DataFrame:
    """For every point and power p its k nearest points, nearest first, ties by smaller key:
    (p, q_key, q_label, q_apart, distance, c_key, c_label), the last three lists.

    The distance is the sum of |q - c|^p over the coordinates, rounded to nine decimals.
    With ``labels_only``, which writes far less, only ``c_label`` is sure to be filled."""
    low, high = blocks.low, blocks.high

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            key, label, apart, at = block = _unpack(row)
            index, groups, n = _Index(block, k), _leaves(at), len(key)
            others = np.flatnonzero(np.isfinite(low[:, 0]) & (np.arange(len(low)) != row["block"]))
            for p in powers:
                q, distance, c = index.search(at, apart, np.full(n, np.inf), k, p)
                most = np.full(n, np.inf)
                full = np.flatnonzero(np.bincount(q, minlength=n) == k)
                most[full] = distance[np.searchsorted(q, full, "right") - 1]
                reached = [*_reached(at, groups, most, low[others], high[others], p)] if len(others) else []
                point, box = (np.concatenate(x) for x in zip(*reached)) if reached else np.zeros((2, 0), int)
                order = np.argsort(point, kind="stable")
                point, box = point[order], others[box[order]] if len(others) else box
                sent = np.isin(np.arange(n), point)
                told = sent[q] if labels_only else np.full(len(q), True)
                where = pa.array([x.tobytes() if s else None for x, s in zip(at, sent)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, float(p))), pa.array(key), pa.array(label), pa.array(apart),
                     *_lists(n, q[told], distance[told], index.key[c[told]]), *_lists(n, q, index.label[c]),
                     *_lists(n, point, box), where, pa.array(most)],
                    ["p", "q_key", "q_label", "q_apart", "distance", "c_key", "c_label", "targets", "at", "most"])

    def beyond(asked: pa.Table, block: pa.Table) -> pa.Table:
        index, parts = _Index(_unpack(block.to_pylist()[0]), k), []
        for p in np.unique(asked.column("p").to_numpy()) if len(asked) else []:
            some = asked.filter(pa.array(asked.column("p").to_numpy() == p))
            at = np.frombuffer(b"".join(some.column("at").to_pylist())).reshape(len(some), -1)
            apart = some.column("q_apart").to_numpy()
            q, distance, c = index.search(at, apart, some.column("most").to_numpy(), k, p)
            parts.append(pa.table([some.column("p"), some.column("q_key"), some.column("q_label"), some.column("q_apart"),
                                   *_lists(len(some), q, distance, index.key[c], index.label[c])], names=names))
        return pa.concat_tables(parts) if parts else none

    names = ["p", "q_key", "q_label", "q_apart", "distance", "c_key", "c_label"]
    kinds = [pa.float64(), *[pa.int64()] * 3, pa.list_(pa.float64()), *[pa.list_(pa.int64())] * 2]
    none = pa.table([pa.array([], kind) for kind in kinds], names=names)
    found = storage.saved(blocks.table.repartition(len(low), "block").mapInArrow(
        within, f"{_FOUND}, targets array<long>, at binary, most double"), "neighbours_within")
    sent = found.where(F.size("targets") > 0)
    asked = sent.select("p", "q_key", "q_label", "q_apart", "at", "most", F.explode("targets").alias("block"))
    more = asked.groupBy("block").cogroup(blocks.table.groupBy("block")).applyInArrow(beyond, _FOUND)
    near = F.arrays_zip("distance", "c_key", "c_label")
    merged = (sent.select(*names).unionByName(more).groupBy("p", "q_key", "q_label", "q_apart")
              .agg(F.slice(F.array_sort(F.flatten(F.collect_list(near))), 1, k).alias("near"))
              .select("p", "q_key", "q_label", "q_apart", "near.distance", "near.c_key", "near.c_label"))
    return found.where(F.size("targets") == 0).select(*names).unionByName(merged)


def nearest_neighbours(blocks: Blocks, k: int, p: float) -> DataFrame:
    """The k nearest points of every point as rows (q_key, c_key, c_label, distance,
    neighbour_rank), ranks from 1."""
    near = F.arrays_zip("c_key", "c_label", "distance")
    return neighbour_lists(blocks, k, [p]).select("q_key", F.posexplode(near).alias("place", "near")).select(
        "q_key", "near.*", (F.col("place") + 1).alias("neighbour_rank"))
