"""Trees and forests for every depth and size of a grid, from few fits.

A tree grown greedily to a small depth is the top of the tree grown deeper, so one deep tree
gives the class at every smaller depth.  A forest is the sum of its parts, so forests of growing
sizes share their trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (DecisionTreeClassificationModel, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk import storage

DEEPEST = 30  # MLlib grows no deeper trees
_MEMORY_MB = 1024


def nodes(model: DecisionTreeClassificationModel, spark) -> dict[str, np.ndarray]:
    """The nodes of a tree by number, the root first: the class each would give as a leaf,
    the feature and threshold of its split and its children (-1: none)."""
    path = storage.new_version(spark, "scratch", "tree")
    model.write().save(path)
    table = spark.read.parquet(f"{path}/data").select(
        "id", "prediction", F.col("leftChild").alias("left"), F.col("rightChild").alias("right"),
        F.greatest("split.featureIndex", F.lit(0)).alias("feature"),
        F.coalesce(F.get("split.leftCategoriesOrThreshold", F.lit(0)), F.lit(0.0)).alias("threshold"))
    table = table.orderBy("id").toArrow()
    return {name: table.column(name).to_numpy() for name in table.column_names if name != "id"}


def classes_by_depth(tree: dict[str, np.ndarray], x: np.ndarray, depths: Sequence[int]) -> np.ndarray:
    """The class of each row of ``x`` by the tree cut at each of the ascending ``depths``."""
    at, out, row = np.zeros(len(x), int), [], np.arange(len(x))
    for depth in range(max(depths) + 1):
        if depth in depths:
            out.append(tree["prediction"][at])
        child = np.where(x[row, tree["feature"][at]] <= tree["threshold"][at], tree["left"][at], tree["right"][at])
        at = np.where(child < 0, at, child)
    return np.stack(out, axis=1)


def depth_accuracy(data: DataFrame, cols: Sequence[str], label: str, fold: str,
                   trees: dict[int, dict[str, np.ndarray]], depths: Sequence[int]) -> np.ndarray:
    """Mean share, over the folds, of right classes at each depth.  ``trees`` holds, for each
    fold, the tree that was grown without it."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *x, y, of = (c.to_numpy() for c in batch.columns)
            x = np.stack(x, axis=1)
            for f in np.unique(of):
                right = classes_by_depth(trees[int(f)], x[of == f], depths) == y[of == f][:, None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(depths), int(f))), pa.array(np.arange(len(depths))),
                     pa.array(right.sum(0)), pa.array(np.full(len(depths), len(right)))],
                    ["fold", "place", "right", "n"])

    rows = data.select(*[F.col(c).cast("double") for c in [*cols, label, fold]])
    shares = (rows.mapInArrow(check, "fold long, place long, right long, n long").groupBy("fold", "place")
              .agg((F.sum("right") / F.sum("n")).alias("share")).groupBy("place").agg(F.avg("share")))
    return np.array([share for _, share in sorted(shares.collect())])


def grow_forests(train: DataFrame, sizes: Sequence[int], impurity: str, per_split: int,
                 seed: int = 0) -> list[RandomForestClassificationModel]:
    """Parts of a forest.  The first i + 1 of them together have ``sizes[i]`` trees."""
    parts = np.diff(sizes, prepend=0)
    return [RandomForestClassifier(numTrees=int(n), impurity=impurity, maxDepth=DEEPEST, seed=seed + i,
                                   featureSubsetStrategy=str(per_split), bootstrap=True, cacheNodeIds=True,
                                   maxMemoryInMB=_MEMORY_MB).fit(train) for i, n in enumerate(parts)]


def forest_votes(parts: Sequence[RandomForestClassificationModel], data: DataFrame) -> DataFrame:
    """Adds ``votes``: for each number of parts from 1, by how much class 1 leads in the sum
    of their trees' class shares."""
    lead = None
    leads = []
    kept = data.columns
    for i, part in enumerate(parts):
        raw = f"_part{i}"
        data = part.setRawPredictionCol(raw).setProbabilityCol("").setPredictionCol("").transform(data)
        shares = vector_to_array(raw)
        own = F.get(shares, F.lit(1)) - F.get(shares, F.lit(0))
        lead = own if lead is None else lead + own
        leads.append(lead)
    return data.select(*kept, F.array(*leads).alias("votes"))
