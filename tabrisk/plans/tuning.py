"""Grid search of the comparison recipe: five families of classifiers, tuned by the mean accuracy
over ten folds of the training side and compared on the held-out quarter."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable, Iterable
from functools import partial
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk import storage
from tabrisk.models import forest, linear_grid, tree_grid
from tabrisk.models.fourier import projection
from tabrisk.operators import neighbours, sampling
from tabrisk.plans import comparison
from tabrisk.plans.comparison import CODED, PREDICTORS

FOLDS = 10
DECADES = [10.0**e for e in range(-3, 4)]
CRITERIA = ["entropy", "gini"]
DEPTHS = range(4, 30)
FOREST_SIZES = [50, 100, 250, 500]
# Predictors tried at each split.  For ten predictors both rules give three.
SPLIT_RULES = {"log2": int(math.log2(len(PREDICTORS))), "sqrt": math.isqrt(len(PREDICTORS))}
COMPONENTS = 300
FITS_AT_ONCE = 8
MOST_STEPS = 60  # of each fit; only kernel fits with a large C would take more

Point = tuple[dict, float]  # parameters and mean accuracy


def _side_by_side(spark: SparkSession, function: Callable, items: Iterable) -> list:
    """The function's results for all items; several at once, as small fits leave cores idle."""
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(inheritable_thread_target(spark)(function), list(items), chunksize=1)


def _grow_tree(criterion: str, depth: int, rows: DataFrame):
    return DecisionTreeClassifier(impurity=criterion, maxDepth=depth, seed=0, cacheNodeIds=True).fit(rows)


def tree_points(train: DataFrame) -> list[Point]:
    """Every criterion and depth, from one deep tree for each criterion and fold."""
    spark = train.sparkSession
    jobs = [(criterion, fold) for criterion in CRITERIA for fold in range(FOLDS)]
    grown = dict(zip(jobs, _side_by_side(spark, lambda job: tree_grid.nodes(
        _grow_tree(job[0], max(DEPTHS), train.where(F.col("fold") != job[1])), spark), jobs)))
    return [({"criterion": criterion, "max_depth": depth}, float(share)) for criterion in CRITERIA
            for depth, share in zip(DEPTHS, tree_grid.depth_accuracy(
                train, PREDICTORS, "stroke", "fold", {f: grown[criterion, f] for f in range(FOLDS)}, DEPTHS))]


def forest_points(train: DataFrame) -> list[Point]:
    """Every criterion, split rule and size, from one large forest for each fold and pair of
    criterion and number of predictors tried."""
    def accuracy(job: tuple[str, int, int]) -> list[float | None]:
        criterion, tried, fold = job
        left_out = train.where(F.col("fold") == fold)
        shares = forest.class_shares(train.where(F.col("fold") != fold), left_out, "id", PREDICTORS, "stroke",
                                     FOREST_SIZES, criterion, tried)
        voted = shares.join(left_out.select("id", "stroke"), "id")
        return list(voted.agg(*[F.avg(((F.get("risks", F.lit(i)) > 0.5) == (F.col("stroke") == 1)).cast("double"))
                                for i in range(len(FOREST_SIZES))]).first())

    jobs = [(c, tried, f) for c in CRITERIA for tried in sorted(set(SPLIT_RULES.values())) for f in range(FOLDS)]
    found = dict(zip(jobs, _side_by_side(train.sparkSession, accuracy, jobs)))
    return [({"criterion": criterion, "max_features": rule, "n_estimators": size},
             float(np.mean([found[criterion, tried, f][i] for f in range(FOLDS)
                            if found[criterion, tried, f][i] is not None])))
            for criterion in CRITERIA for rule, tried in SPLIT_RULES.items() for i, size in enumerate(FOREST_SIZES)]


def logistic_grid(strengths: list[float]) -> linear_grid.LinearGrid:
    return linear_grid.LinearGrid(linear_grid.logistic, strengths, balanced=True)


def kernel_grid(strengths: list[float], widths: list[float]) -> linear_grid.LinearGrid:
    return linear_grid.LinearGrid(linear_grid.rounded_hinge, strengths,
                                  [projection(len(PREDICTORS), COMPONENTS, gamma, seed=7) for gamma in widths])


def linear_points(train: DataFrame) -> dict[str, list[Point]]:
    """Every penalty of the logistic and every penalty and width of the kernel classifier."""
    rows = linear_grid.packed(train, PREDICTORS, "stroke", "fold").persist(StorageLevel.MEMORY_AND_DISK)
    logistic, kernel = logistic_grid(DECADES), kernel_grid(DECADES, DECADES)
    flat, curved = (grid.fold_accuracy(rows, grid.fit(rows, range(FOLDS), most_steps=MOST_STEPS))
                    for grid in (logistic, kernel))
    rows.unpersist()
    return {"LogisticRegression": [({"C": c}, float(flat[0, i])) for i, c in enumerate(DECADES)],
            "SupportVectorClassifier": [({"C": c, "gamma": gamma}, float(curved[j, i]))
                                        for i, c in enumerate(DECADES) for j, gamma in enumerate(DECADES)]}


def grid_points(train: DataFrame) -> dict[str, list[Point]]:
    """The accuracy of every grid point, by family and in grid order: parameters by name, the
    last one changing fastest.  ``train`` has a column ``fold`` next to the vectors."""
    return {"DecisionTree": tree_points(train), **linear_points(train), "RandomForest": forest_points(train)}


def best_point(points: list[Point]) -> Point:
    """The point of highest accuracy, the first of equal ones."""
    return max(points, key=lambda point: round(point[1], 12))


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The training side with its folds, and the held-out side."""
    train, test = comparison._split(spark, data_dir)
    folds = sampling.stratified_folds(train.drop("split"), "id", "stroke", FOLDS)
    return storage.checkpointed(folds.select("id", "stroke", "label", "fold", "features", *PREDICTORS)), test


def tune_model_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold cross-validated accuracy of every grid point of the tree, forest, logistic and
    kernel classifiers, with the best of each family marked."""
    train, _ = _sides(spark, data_dir)
    rows = []
    for family, points in grid_points(train).items():
        best = best_point(points)
        rows += [(family, json.dumps(params, sort_keys=True), accuracy, params is best[0])
                 for params, accuracy in points]
    return spark.createDataFrame(rows, "algorithm string, params string, mean_accuracy double, best boolean")


def _refit(family: str, params: dict, train: DataFrame, test: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A family's model of the whole training side, as a function that adds ``prediction``.

    A forest is no stored model: its trees grow once, and classify the rows of ``test`` on the way."""
    if family == "DecisionTree":
        return _grow_tree(params["criterion"], params["max_depth"], train).transform
    if family == "RandomForest":
        voted = storage.checkpointed(forest.class_shares(
            train, test, "id", PREDICTORS, "stroke", [params["n_estimators"]], params["criterion"],
            SPLIT_RULES[params["max_features"]]))
        return lambda data: data.join(voted, "id").withColumn(
            "prediction", (F.get("risks", F.lit(0)) > 0.5).cast("int"))
    if family == "KNeighbors":
        return partial(_neighbour_classes, train, params["n_neighbors"], params["p"])
    grid = logistic_grid([params["C"]]) if family == "LogisticRegression" \
        else kernel_grid([params["C"]], [params["gamma"]])
    rows = linear_grid.packed(train, PREDICTORS, "stroke", "fold").persist(StorageLevel.MEMORY_AND_DISK)
    weights = grid.fit(rows, [linear_grid.NO_FOLD], most_steps=MOST_STEPS)[0, 0, 0]
    rows.unpersist()
    return lambda data: grid.classify(data, PREDICTORS, "stroke", weights)


def _neighbour_classes(train: DataFrame, k: int, p: int, data: DataFrame) -> DataFrame:
    """Majority vote of the k nearest training patients of each patient of ``data``."""
    both = train.select("id", "stroke", F.lit(0).alias("side"), *PREDICTORS).unionByName(
        data.select("id", "stroke", F.lit(1).alias("side"), *PREDICTORS))
    blocks = neighbours.cut_blocks(both, "id", PREDICTORS, "stroke", CODED, apart="side")
    lists = neighbours.neighbour_lists(blocks, k, [p], labels_only=True).where(F.col("q_apart") == 1)
    return comparison._positive(lists, k).withColumn("prediction", (F.col("positive_votes") > k / 2).cast("int"))


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best of each of five families, refitted on the training side and scored on the
    held-out patients, who have no part in tuning or fitting.

    ``fit_seconds`` is the time of the refit; nearest neighbours only store their rows."""
    train, test = _sides(spark, data_dir)
    chosen = {family: best_point(points) for family, points in grid_points(train).items()}
    near = comparison._knn_grid(train.select("id", "stroke", *PREDICTORS)).where("best").first()
    chosen["KNeighbors"] = {"n_neighbors": near["k"], "p": near["p"]}, near["mean_accuracy"]
    right = F.avg((F.col("prediction") == F.col("stroke")).cast("double"))
    found = F.avg(F.when(F.col("stroke") == 1, (F.col("prediction") == 1).cast("double")))
    rows = []
    for family, (params, accuracy) in chosen.items():
        begun = time.perf_counter()
        predict = _refit(family, params, train, test)
        seconds = time.perf_counter() - begun
        quality = predict(test).agg(right, F.coalesce(found, F.lit(0.0))).first()
        rows.append((family, json.dumps(params, sort_keys=True), accuracy, *quality, seconds))
    return spark.createDataFrame(rows, "algorithm string, best_params string, cv_accuracy double, "
                                       "test_accuracy double, test_recall double, fit_seconds double")
