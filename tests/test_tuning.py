"""Shortcuts of the grid search against single fits, and held-out rows kept out of it."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabrisk.models import linear_grid, tree_grid
from tabrisk.operators import sampling
from tabrisk.plans import tuning
from tabrisk.plans.comparison import PREDICTORS, synthetic_minority

COLS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def data(spark):
    """Made-up rows of a rare class that depends on two of three predictors, in three folds."""
    rng = np.random.default_rng(3)
    x = rng.random((600, 3)).round(3)
    y = (x[:, 0] + x[:, 1]**2 + rng.normal(0, 0.3, 600) > 1.3).astype(int)
    rows = [(i, *map(float, at), int(label), i % 3) for i, (at, label) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, stroke int, fold int")
    return VectorAssembler(inputCols=COLS, outputCol="features").transform(df).withColumn(
        "label", F.col("stroke").cast("double")).cache()


def test_cut_tree_equals_shallow_fit(spark, data):
    x = np.array(data.orderBy("id").select(*COLS).collect())
    deep = tree_grid.nodes(DecisionTreeClassifier(maxDepth=12, seed=0).fit(data), spark)
    found = tree_grid.classes_by_depth(deep, x, [0, 1, 3, 6, 12])
    for i, depth in enumerate([0, 1, 3, 6, 12]):
        single = DecisionTreeClassifier(maxDepth=depth, seed=0).fit(data).transform(data)
        assert found[:, i].tolist() == [r[0] for r in single.orderBy("id").select("prediction").collect()]


def test_depth_accuracy_is_that_of_the_fold_left_out(spark, data):
    fits = {f: DecisionTreeClassifier(maxDepth=5, seed=0).fit(data.where(F.col("fold") != f)) for f in range(3)}
    shares = [fits[f].transform(data.where(F.col("fold") == f)).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0] for f in range(3)]
    trees = {f: tree_grid.nodes(model, spark) for f, model in fits.items()}
    assert tree_grid.depth_accuracy(data, COLS, "stroke", "fold", trees, [2, 5])[1] == pytest.approx(np.mean(shares))


def test_forest_parts_add_up(data):
    parts = tree_grid.grow_forests(data, [3, 8], "gini", 2)
    assert [p.getNumTrees for p in parts] == [3, 5]
    votes = tree_grid.forest_votes(parts, data).orderBy("id").select("features", "votes").limit(50).collect()
    for row in votes:
        shares = [sum(tree.predictProbability(row["features"])[1] for tree in part.trees) for part in parts]
        assert row["votes"] == pytest.approx([2 * shares[0] - 3, 2 * sum(shares) - 8])


def test_logistic_grid_equals_single_fits(data):
    strengths = [0.01, 1.0, 100.0]
    grid = linear_grid.LinearGrid(linear_grid.logistic, strengths, balanced=True)
    rows = linear_grid.packed(data, COLS, "stroke", "fold")
    weights = grid.fit(rows, [0, 1, 2], tolerance=1e-8)
    accuracy = grid.fold_accuracy(rows, weights)
    for i, c in enumerate(strengths):
        shares = []
        for fold in range(3):
            train = sampling.balanced_weights(data.where(F.col("fold") != fold), "stroke")
            model = LogisticRegression(weightCol="weight", regParam=1 / (c * train.count()), standardization=False,
                                       tol=1e-12, maxIter=500).fit(train)
            assert weights[0, i, fold] == pytest.approx([*model.coefficients, model.intercept], abs=1e-4)
            shares.append(model.transform(data.where(F.col("fold") == fold)).agg(
                F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0])
        assert accuracy[0, i] == pytest.approx(np.mean(shares), abs=0.006)  # a row on the border may differ


def test_kernel_grid_reaches_the_minimum(data):
    """No small step from a fit lowers its loss, computed plainly."""
    grid = linear_grid.LinearGrid(linear_grid.rounded_hinge, [0.1, 10.0],
                                  [tuning.projection(3, 20, gamma, seed=1) for gamma in (0.1, 5.0)])
    weights = grid.fit(linear_grid.packed(data, COLS, "stroke", "fold"), [linear_grid.NO_FOLD, 1], 1e-6, 1000)
    x, y, fold = (np.array(data.select(*c).collect()) for c in (COLS, ["stroke"], ["fold"]))

    def loss(w, j, c, kept):
        short = np.maximum(1 - (grid.features(x, j) @ w) * (2 * y[:, 0] - 1), 0)[kept]
        return c * np.where(short < 0.5, short**2, short - 0.25).sum() + w[:-1] @ w[:-1] / 2

    rng = np.random.default_rng(1)
    for j in range(2):
        for i, c in enumerate(grid.strengths):
            for f, kept in enumerate([fold[:, 0] >= 0, fold[:, 0] != 1]):
                least = loss(weights[j, i, f], j, c, kept)
                for _ in range(20):
                    assert loss(weights[j, i, f] + rng.normal(0, 0.05, 21), j, c, kept) > least


def test_first_of_equal_points_is_best():
    assert tuning.best_point([({"C": 1}, 0.5), ({"C": 2}, 0.9), ({"C": 3}, 0.9)]) == ({"C": 2}, 0.9)


def test_kernel_margins_separate_rings(spark):
    """Two made-up rings around one centre, which no line separates."""
    turn = np.linspace(0, 2 * np.pi, 200, endpoint=False)
    rows = [(i, float(r * np.cos(t)), float(r * np.sin(t)), int(r < 1), 0)
            for i, (t, r) in enumerate(zip(turn, np.tile([0.4, 1.2], 100)))]
    df = spark.createDataFrame(rows, "id long, a double, b double, stroke int, fold int")
    grid = linear_grid.LinearGrid(linear_grid.rounded_hinge, [10.0], [tuning.projection(2, 100, 1.0, seed=1)])
    weights = grid.fit(linear_grid.packed(df, ["a", "b"], "stroke", "fold"), [linear_grid.NO_FOLD])[0, 0, 0]
    found = grid.margins(df, ["a", "b"], ["id", "stroke"], weights)
    assert found.columns == ["id", "stroke", "margin"]
    assert found.where((F.col("margin") > 0) == (F.col("stroke") == 1)).count() == len(rows)


def test_synthetic_rows_need_few_joins(spark):
    """Made-up patients.  Each origin brings its neighbours along instead of being joined to them."""
    rng = np.random.default_rng(2)
    rows = [(i, int(i % 4 == 0), *map(float, rng.random(len(PREDICTORS)))) for i in range(60)]
    data = spark.createDataFrame(rows, "id long, stroke int, " + ", ".join(f"{c} double" for c in PREDICTORS))
    made = synthetic_minority(data)
    assert made._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") <= 4
    places = {r["id"]: r for r in data.collect()}
    found = made.collect()
    assert len(found) == 30
    for r in found:
        a, b = places[r["origin_id"]], places[r["neighbour_id"]]
        assert a["id"] != b["id"] and a["stroke"] == b["stroke"] == 1
        assert [r[c] for c in PREDICTORS] == pytest.approx([a[c] + r["u"] * (b[c] - a[c]) for c in PREDICTORS])
