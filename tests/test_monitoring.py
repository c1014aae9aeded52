"""Calibration, comparison of runs, drift and attribution against plain versions."""

import itertools
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors

from tabrisk.models.attribution import leaves, replacement_changes, shapley_values
from tabrisk.operators.auc_comparison import compare_auc
from tabrisk.operators.calibration import calibrate
from tabrisk.operators.drift import stability


def test_calibration_equals_minimax_formula(spark):
    draw = random.Random(3)
    rows = [(run, round(draw.random(), 2), int(draw.random() < 0.3)) for run in (1, 2) for _ in range(300)]
    got = calibrate(spark.createDataFrame(rows + [(1, None, 1), (3, 0.5, 1)], "run long, risk double, stroke int"), "run")
    got = {(r["run"], r["risk"]): r for r in got.collect()}
    assert got[3, 0.5]["calibrated"] == 1.0
    for run in (1, 2):
        risks = sorted({r for g, r, _ in rows if g == run})
        n = [sum(g == run and r == x for g, r, _ in rows) for x in risks]
        p = [sum(y for g, r, y in rows if g == run and r == x) for x in risks]
        for i, x in enumerate(risks):
            best = max(min(sum(p[a:b + 1]) / sum(n[a:b + 1]) for b in range(i, len(risks))) for a in range(i + 1))
            assert got[run, x]["calibrated"] == pytest.approx(best)
            assert (got[run, x]["rows"], got[run, x]["positives"]) == (n[i], p[i])


def test_auc_comparison_equals_pairwise_placements(spark):
    draw = random.Random(5)
    labels = {u: int(draw.random() < 0.3) for u in range(60)}
    scores = {run: {u: round(draw.random() * 0.5 + y * 0.2, 1) for u, y in labels.items() if draw.random() < 0.9}
              for run in (1, 2, 3)}
    scores[4] = dict(scores[3])  # the same scores: no error, so no test
    rows = [(7, run, u, s, labels[u]) for run, by in scores.items() for u, s in by.items()]
    rows += [(8, 5, 1, 0.5, 1), (8, 6, 1, 0.4, 1), (8, 6, 2, None, 0)]
    got = compare_auc(spark.createDataFrame(rows, "experiment long, run long, unit long, risk double, stroke int"),
                      "experiment", "run", "unit")
    got = {(r["run_a"], r["run_b"]): r for r in got.collect()}
    assert len(got) == 7
    alone = got[5, 6]
    assert (alone["positives"], alone["negatives"], alone["auc_a"], alone["std_error"]) == (1, 0, None, None)
    assert got[3, 4]["std_error"] == 0 and got[3, 4]["z"] is None and got[3, 4]["p_value"] is None
    for a, b in itertools.combinations((1, 2, 3), 2):
        units = scores[a].keys() & scores[b].keys()
        pos, neg = [u for u in units if labels[u]], [u for u in units if not labels[u]]
        above = lambda s, u, v: (s[u] > s[v]) + (s[u] == s[v]) / 2
        placed = {r: {**{u: statistics.mean(above(scores[r], u, v) for v in neg) for u in pos},
                      **{v: statistics.mean(above(scores[r], u, v) for u in pos) for v in neg}} for r in (a, b)}
        area = [statistics.mean(placed[r][u] for u in pos) for r in (a, b)]
        gap = {u: placed[a][u] - placed[b][u] for u in units}
        error = math.sqrt(statistics.variance(gap[u] for u in pos) / len(pos)
                          + statistics.variance(gap[u] for u in neg) / len(neg))
        row = got[a, b]
        assert [row["auc_a"], row["auc_b"], row["std_error"]] == pytest.approx([*area, error])
        assert row["p_value"] == pytest.approx(math.erfc(abs(area[0] - area[1]) / error / math.sqrt(2)))


def test_stability_index_equals_shares(spark):
    old = [(float(i % 40), "ab"[i % 2]) for i in range(200)] + [(None, "c")]
    new = [(m, float(i % 25 + m), "bd"[i % 2]) for m in (1, 2) for i in range(100)]
    got = stability(spark.createDataFrame(old, "x double, level string"),
                    spark.createDataFrame(new, "month int, x double, level string"), "month", ["x"], ["level"])
    got = {(r["month"], r["feature"]): r["psi"] for r in got.collect()}
    values = sorted(x for x, _ in old if x is not None)
    cuts = [next(v for v in values if 10 * sum(w <= v for w in values) >= j * len(values)) for j in range(1, 10)]

    def psi(before, after):
        share = lambda rows, key: rows.count(key) / len(rows) or 1e-4
        return sum((share(after, k) - share(before, k)) * math.log(share(after, k) / share(before, k))
                   for k in {*before, *after})

    place = lambda v: sum(c < v for c in cuts)
    for month in (1, 2):
        assert got[month, "x"] == pytest.approx(psi(list(map(place, values)), [place(x) for m, x, _ in new if m == month]))
        assert got[month, "level"] == pytest.approx(psi([v for _, v in old], [v for m, _, v in new if m == month]))


def test_attributions_equal_the_mean_over_all_orders(spark):
    draw = random.Random(11)
    rows = [tuple(draw.random() for _ in range(4)) for _ in range(300)]
    rows = [(*r, float(r[0] + r[1] * r[2] > 0.8 + 0.2 * r[3])) for r in rows]
    data = VectorAssembler(inputCols=list("abcd"), outputCol="features").transform(
        spark.createDataFrame(rows, "a double, b double, c double, d double, label double"))
    model = GBTClassifier(maxIter=4, maxDepth=4, seed=1).fit(data)
    trees, owner = leaves(model), [0, 1, 1, 2]  # slots b and c belong to one feature

    def score(x):
        return 2 * sum(leaf.value for leaf in trees
                       if all(low < x[s] <= high for s, (low, high) in leaf.bounds.items()))

    base = [0.5, 0.4, 0.6, 0.3]
    x = np.array([r[:4] for r in rows[:20]])
    got = shapley_values(x, np.array(base), trees, owner, 3)
    for row, changes in zip(x, replacement_changes(x, np.array(base), trees, owner, 3)):
        replaced = [[b if owner[s] == f else v for s, (v, b) in enumerate(zip(row, base))] for f in range(3)]
        assert changes == pytest.approx([score(r) - score(row) for r in replaced])
    for row, values in zip(x, got):
        total = np.zeros(3)
        for order in itertools.permutations(range(3)):
            at = list(base)
            for f in order:
                before = score(at)
                at = [row[s] if owner[s] == f else v for s, v in enumerate(at)]
                total[f] += score(at) - before
        assert values == pytest.approx(total / 6)
        odds = model.predictProbability(Vectors.dense(row.tolist()))
        assert score(row) == pytest.approx(math.log(odds[1] / odds[0]))
