"""Random forests grown to full depth where the rows are, however large the trees get.

The fully grown trees of a large table have about as many nodes as it has rows, too many for one
machine.  So only the top of each tree is kept as a model.  Below it, the rows of each branch meet in
one task, which grows the rest and gives the rows to be classified the class share of their leaf.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEEPEST = 30
BINS = 32  # ranges of each predictor between which splits are sought
BRANCH_ROWS = 500_000  # rows of a tree, on average, that one task grows a branch from
_DRAWS = np.cumsum([np.exp(-1) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040)])  # Poisson with mean 1


def gini(n: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return 2 * ones * (n - ones) / np.maximum(n, 1)


def entropy(n: np.ndarray, ones: np.ndarray) -> np.ndarray:
    def part(k):
        return k * np.log(np.maximum(n, 1) / np.maximum(k, 1))
    return part(ones) + part(n - ones)


IMPURITIES = {"gini": gini, "entropy": entropy}


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit numbers from others (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def draws(hashes: np.ndarray, tree_seed: int) -> np.ndarray:
    """How often each row is drawn for a tree, by the hash of its key."""
    uniform = (mixed(hashes ^ np.uint64(tree_seed)) >> np.uint64(11)) * 2.0**-53
    return np.searchsorted(_DRAWS, uniform, side="right").astype(np.uint8)


@dataclass(frozen=True)
class Rule:
    """How splits are chosen: by the impurity's fall, among ``tried`` predictors drawn for each node."""

    impurity: Callable[[np.ndarray, np.ndarray], np.ndarray]
    tried: int

    def drawn(self, nodes: np.ndarray, turn: np.ndarray, tree_seed: int, width: int) -> np.ndarray:
        """The predictors tried at each node.  The first turn takes the first of the node's order."""
        order = mixed(mixed(nodes ^ np.uint64(tree_seed))[:, None] + np.arange(width, dtype=np.uint64)).argsort(axis=1)
        return np.take_along_axis(order, (turn[:, None] * self.tried + np.arange(self.tried)) % width, axis=1)

    def counts(self, codes: np.ndarray, label: np.ndarray, weight: np.ndarray, at: np.ndarray,
               drawn: np.ndarray) -> np.ndarray:
        """Drawn rows, all and those of class 1, by node, tried predictor and range."""
        out = np.zeros((2, len(drawn) * self.tried * BINS))
        start, row, ones = at * (self.tried * BINS), np.arange(len(at)) * codes.shape[1], np.flatnonzero(label)
        for j in range(self.tried):
            cell = codes.reshape(-1)[row + drawn[:, j][at]] + start
            cell += j * BINS
            out[0] += np.bincount(cell, weight, out.shape[1])
            np.add.at(out[1], cell[ones], weight[ones])
        return out.reshape(2, len(drawn), self.tried, BINS)

    def split(self, counts: np.ndarray, drawn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each node's best predictor (-1: none parts its rows), the last range that goes left,
        and its rows, all and those of class 1.

        The best cut always lies next to a range with rows of class 1, so only those are weighed."""
        below = counts.cumsum(-1)
        total = below[:, :, 0, -1]
        held = np.flatnonzero(counts[1])
        cell = np.concatenate([held, held[held % BINS > 0] - 1])
        node = cell // (self.tried * BINS)
        left = below.reshape(2, -1)[:, cell]
        right = total[:, node] - left
        parts = np.flatnonzero((left[0] > 0) & (right[0] > 0))
        fall = -self.impurity(*left[:, parts]) - self.impurity(*right[:, parts])
        worst_first = parts[np.lexsort((-cell[parts], fall))]
        best = np.full(len(drawn), -1)
        best[node[worst_first]] = cell[worst_first]  # the last one stays
        tried = best // BINS % self.tried
        return np.where(best >= 0, drawn[np.arange(len(drawn)), tried], -1), best % BINS, total


def leaf_shares(codes: np.ndarray, label: np.ndarray, weight: np.ndarray, rule: Rule, tree_seed: int,
                root: int = 1) -> np.ndarray:
    """The class-1 share of the leaf that each row without a weight reaches, in the branch below node
    ``root`` grown from the others.  Nodes are numbered so that n has the children 2n and 2n + 1.

    All nodes of a level grow together.  A node where no tried predictor differs tries others."""
    share, rows, at = np.zeros(len(codes)), np.arange(len(codes)), np.zeros(len(codes), int)
    weight = weight.astype(float)
    nodes, turn, width = np.array([root], np.uint64), np.zeros(1, int), codes.shape[1]
    while len(rows):
        drawn = rule.drawn(nodes, turn, tree_seed, width)
        feature, cut, (n, ones) = rule.split(rule.counts(codes, label, weight, at, drawn), drawn)
        grows = (ones > 0) & (ones < n) & (nodes < 2**DEEPEST)
        parted = grows & (feature >= 0)
        again = grows & (feature < 0) & ((turn + 1) * rule.tried < width)
        asked = np.flatnonzero(weight == 0)
        share[rows[asked]] = (ones / np.maximum(n, 1))[at[asked]]
        # Children come in pairs, after the nodes that try again.
        place = np.where(parted, again.sum() + 2 * (parted.cumsum() - 1), again.cumsum() - 1)
        children = nodes[parted] * np.uint64(2)
        nodes = np.concatenate([nodes[again], np.stack([children, children + np.uint64(1)], axis=1).reshape(-1)])
        turn = np.concatenate([turn[again] + 1, np.zeros(2 * len(children), int)])
        stays = np.flatnonzero((parted | again)[at])
        codes, label, weight, rows, at = (x.take(stays, axis=0) for x in (codes, label, weight, rows, at))
        right = codes.reshape(-1)[np.arange(len(at)) * width + np.maximum(feature, 0)[at]] > cut[at]
        at = place[at] + (right & parted[at])
    return share


def cut_points(data: DataFrame, cols: Sequence[str]) -> list[np.ndarray]:
    """Upper ends of all but the last range of each predictor: its values if they are few,
    else approximate quantiles."""
    ranks = [i / 1000 for i in range(1001)]
    found = data.agg(*[F.percentile_approx(c, ranks, 10_000) for c in cols]).first()
    values = [np.array(x or [0.0], float) for x in found]
    few = [np.unique(x) for x in values]
    thin = np.linspace(0, 1000, BINS + 1).astype(int)[1:-1]
    return [u[:-1] if len(u) <= BINS else np.unique(x[thin]) for x, u in zip(values, few)]


def _branches(top: dict[int, tuple[int, int]], codes: np.ndarray) -> np.ndarray:
    """The node that each row reaches in the top of a tree: splits by node."""
    at = np.ones(len(codes), int)
    for node in sorted(top):
        here = np.flatnonzero(at == node)
        feature, cut = top[node]
        at[here] = 2 * node + (codes[here, feature] > cut)
    return at


def _joined(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Batches put together until they have so many rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def class_shares(train: DataFrame, data: DataFrame, key: str, cols: Sequence[str], label: str,
                 sizes: Sequence[int], criterion: str = "gini", tried: int = 3, seed: int = 0) -> DataFrame:
    """``key`` of each row of ``data``, and ``risks``: the mean class-1 share over the trees of a forest
    of each of the ascending ``sizes``.  The larger forests contain the smaller.

    Keys are whole numbers, each in one row.  Each tree learns from rows of ``train`` drawn with
    replacement."""
    spark, rule, width = train.sparkSession, Rule(IMPURITIES[criterion], tried), len(cols)
    cuts = cut_points(train, cols)
    seeds = [int(x) for x in mixed(np.arange(1, sizes[-1] + 1, dtype=np.uint64) + np.uint64(seed << 32))]

    def read(block: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, ...]:
        keys, y, learns, *x = (np.asarray(c) for c in block.columns)
        codes = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x)], axis=1).astype(np.uint8)
        return keys, y.astype(np.uint8), learns, codes, mixed(keys.astype(np.uint64))

    def rows_of(df: DataFrame, learns: bool) -> DataFrame:
        known = F.col(label).cast("int") if learns else F.lit(0)
        return df.select(F.col(key).cast("long").alias("key"), known.alias("label"), F.lit(learns).alias("learns"),
                         *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])

    learning = rows_of(train, True)
    tops: list[dict[int, tuple[int, int]]] = [{} for _ in seeds]
    levels = int(np.ceil(np.log2(max(1, train.count() / BRANCH_ROWS))))
    for level in range(levels):
        nodes = np.arange(2**level, 2**(level + 1), dtype=np.uint64)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = [0.0] * len(seeds)
            for _, y, _, codes, hashes in map(read, batches):
                for t, tree_seed in enumerate(seeds):
                    at = _branches(tops[t], codes) - 2**level
                    use = np.flatnonzero((weight := draws(hashes, tree_seed)) * (at >= 0))
                    drawn = rule.drawn(nodes, np.zeros(len(nodes), int), tree_seed, width)
                    total[t] = total[t] + rule.counts(codes[use], y[use], weight[use], at[use], drawn)
            for t, found in enumerate(total):
                if not np.isscalar(found):
                    yield pa.RecordBatch.from_pydict({"tree": [t], "counts": [found.tobytes()]})

        def choose(table: pa.Table) -> pa.Table:
            t = table.column("tree")[0].as_py()
            drawn = rule.drawn(nodes, np.zeros(len(nodes), int), seeds[t], width)
            counts = sum(np.frombuffer(x.as_py()) for x in table.column("counts")).reshape(2, len(nodes), tried, BINS)
            feature, cut, (n, ones) = rule.split(counts, drawn)
            use = np.flatnonzero((feature >= 0) & (ones > 0) & (ones < n))
            return pa.table({"tree": np.full(len(use), t), "node": nodes[use].astype(int), "feature": feature[use],
                             "cut": cut[use]})

        found = learning.mapInArrow(count, "tree long, counts binary").groupBy("tree").applyInArrow(
            choose, "tree long, node long, feature long, cut long").collect()
        for r in found:
            tops[r["tree"]][r["node"]] = r["feature"], r["cut"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The more branches a tree has, the more rows are dealt at once, so that the parts stay large.
        for keys, y, learns, codes, hashes in map(read, _joined(batches, min(500_000, 20_000 * 2**levels))):
            for t, tree_seed in enumerate(seeds):
                weight = np.where(learns, draws(hashes, tree_seed), 0).astype(np.uint8)
                at = _branches(tops[t], codes)
                for node in np.unique(at):
                    use = np.flatnonzero((at == node) & ((weight > 0) | ~learns))
                    yield pa.RecordBatch.from_pydict({
                        "tree": [t], "node": [int(node)], "codes": [codes[use].tobytes()], "label": [y[use].tobytes()],
                        "weight": [weight[use].tobytes()], "keys": [keys[use][weight[use] == 0].tobytes()]})

    def grow(table: pa.Table) -> pa.Table:
        t, node = table.column("tree")[0].as_py(), table.column("node")[0].as_py()
        codes, y, weight, keys = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (
            ("codes", np.uint8), ("label", np.uint8), ("weight", np.uint8), ("keys", np.int64)))
        share = leaf_shares(codes.reshape(-1, width), y, weight, rule, seeds[t], node)
        return pa.table({"key": keys, "tree": np.full(len(keys), t), "share": share[weight == 0]})

    parts = 4 * spark.sparkContext.defaultParallelism
    dealt = learning.unionByName(rows_of(data, False)).mapInArrow(
        deal, "tree long, node long, codes binary, label binary, weight binary, keys binary")
    shares = dealt.repartition(parts, "tree", "node").groupBy("tree", "node").applyInArrow(
        grow, "key long, tree long, share double")
    return shares.groupBy(F.col("key").alias(key)).agg(F.array(*[
        F.sum(F.when(F.col("tree") < size, F.col("share"))) / size for size in sizes]).alias("risks"))
