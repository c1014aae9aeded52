"""Forests whose trees are grown in branches, by rows that are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabrisk.models import forest

COLS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def data(spark):
    """Made-up rows of a class that depends on two of four predictors."""
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.random((1500, 2)).round(3), rng.integers(0, 2, (1500, 2))])
    y = (x[:, 0] + x[:, 2] / 3 + rng.normal(0, 0.1, 1500) > 1).astype(int)
    return spark.createDataFrame([(i, *map(float, at), int(label)) for i, (at, label) in enumerate(zip(x, y))],
                                 "id long, a double, b double, c double, d double, stroke int").cache()


def shares(data, sizes, **more):
    train, test = data.where(F.col("id") % 4 > 0), data.where(F.col("id") % 4 == 0)
    found = forest.class_shares(train, test, "id", COLS, "stroke", sizes, tried=2, **more).collect()
    assert len(found) == test.count()
    return {r["id"]: r["risks"] for r in found}


def test_branches_grow_the_tree_that_one_task_would(data, monkeypatch):
    whole = shares(data, [2, 5])
    monkeypatch.setattr(forest, "BRANCH_ROWS", 100)  # four levels are split before branches grow
    parts = shares(data, [2, 5])
    assert parts.keys() == whole.keys()
    assert all(parts[k] == pytest.approx(whole[k]) for k in whole)


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_forest_knows_the_class_of_unseen_rows(data, criterion):
    found = shares(data, [1, 40], criterion=criterion)
    truth = {r["id"]: r["stroke"] for r in data.collect()}
    right = [np.mean([(risk[i] > 0.5) == (truth[k] == 1) for k, risk in found.items()]) for i in (0, 1)]
    assert right[1] > 0.9 and right[1] >= right[0]
    # Only rows that agree in every range share an impure leaf of a single tree.
    assert np.mean([risk[0] in (0.0, 1.0) for risk in found.values()]) > 0.9


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_best_split_is_that_of_a_search_through_all(criterion):
    rng = np.random.default_rng(1)
    rule = forest.Rule(forest.IMPURITIES[criterion], 3)
    n = rng.integers(0, 4, (50, 3, forest.BINS)) * (rng.random((50, 3, forest.BINS)) < 0.3)
    counts = np.stack([n, rng.binomial(n, 0.2)]).astype(float)
    drawn = np.tile([4, 7, 9], (50, 1))
    counts[:, :, 1:] = counts[:, :, :1]  # every predictor parts the same rows
    for j in (1, 2):
        counts[:, :, j] = rng.permutation(counts[:, :, j], axis=2)
    feature, cut, _ = rule.split(counts, drawn)
    for node in range(50):
        below = counts[:, node].cumsum(-1)
        above = below[:, :, -1:] - below
        loss = np.where((below[0] > 0) & (above[0] > 0), rule.impurity(*below) + rule.impurity(*above), np.inf)
        if counts[1, node].any():
            assert loss[list(drawn[node]).index(feature[node]), cut[node]] == pytest.approx(loss.min())
