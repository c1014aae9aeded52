"""Neighbour searches against brute force on small made-up points."""

import random

import numpy as np
import pytest

from tabrisk.operators import neighbours


def brute_force(points, k, p, apart):
    out = {}
    for q in points:
        others = sorted((round(sum(abs(a - b) ** p for a, b in zip(q[3:], c[3:])), 9), c[0], c[1])
                        for c in points if c[apart] != q[apart])
        out[q[0]] = [(key, label, d) for d, key, label in others[:k]]
    return out


@pytest.mark.parametrize("p", [1, 2, 3])
@pytest.mark.parametrize("apart", [None, "fold"])
def test_neighbours_match_brute_force(spark, monkeypatch, p, apart):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 25)
    draw = random.Random(3)
    # (id, label, fold, coded, x, y): a third of the points share one place.
    points = [(i, i % 2, i % 5, draw.choice([0.0, 0.5, 1.0]), draw.random(), round(draw.random(), 1))
              if i % 3 else (i, i % 2, i % 5, 0.5, 0.25, 0.5) for i in range(150)]
    df = spark.createDataFrame(points, "id long, label int, fold int, coded double, x double, y double")
    blocks = neighbours.cut_blocks(df, "id", ["coded", "x", "y"], "label", ["coded"], apart=apart)
    got = {}
    for r in neighbours.nearest_neighbours(blocks, 4, p).orderBy("q_key", "neighbour_rank").collect():
        got.setdefault(r["q_key"], []).append((r["c_key"], r["c_label"], pytest.approx(r["distance"], abs=1e-8)))
    assert got == brute_force(points, 4, p, 2 if apart else 0)


def test_fewer_points_than_neighbours(spark):
    df = spark.createDataFrame([(1, 0, 0.0), (2, 1, 1.0), (3, 0, 5.0)], "id long, label int, x double")
    blocks = neighbours.cut_blocks(df, "id", ["x"], "label")
    rows = neighbours.nearest_neighbours(blocks, 5, 2).collect()
    assert sorted((r["q_key"], r["neighbour_rank"], r["c_key"]) for r in rows) == [
        (1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 2), (3, 2, 1)]


def test_points_are_compared_with_few_others(monkeypatch):
    rng = np.random.default_rng(5)
    at = rng.random((20_000, 3))
    at[:8000] = at[0]  # copies in one place
    key, compared = np.arange(len(at)), []
    distances = neighbours._Index.distances
    monkeypatch.setattr(neighbours._Index, "distances", lambda self, *a: compared.append(len(a[0])) or distances(self, *a))
    index = neighbours._Index((key, key % 2, key, at), 5)
    q, _, c = index.search(at, key, np.full(len(at), np.inf), 5, 2)
    assert index.key[c[q == 7000]].tolist() == [0, 1, 2, 3, 4]
    assert np.bincount(q).tolist() == [5] * len(at)
    assert sum(compared) * neighbours.LEAF_ROWS < len(at) ** 2 / 20
