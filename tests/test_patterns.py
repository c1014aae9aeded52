"""Bursts, fault sets, shrunken rates, conformal sets, bootstrap intervals and odds ratios
against plain versions."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabrisk.models.odds import adjusted_odds
from tabrisk.models.optimise import minimise
from tabrisk.operators import resampling
from tabrisk.operators.conformal import class_sets
from tabrisk.operators.faults import frequent_sets
from tabrisk.operators.misses import missed_groups
from tabrisk.operators.repairs import repair
from tabrisk.operators.requests import validate
from tabrisk.operators.shrinkage import fit_beta, shrunken_rates
from tabrisk.plans import request_reports


def plain_bursts(rows):
    by_site, out = defaultdict(list), set()
    for r in rows:
        by_site[r["site_code"]].append((r["received_at"], r["request_id"]))
    for site, events in by_site.items():
        events.sort()
        runs = [[events[0]]]
        for event in events[1:]:
            if event[0] - runs[-1][-1][0] > dt.timedelta(minutes=30):
                runs.append([])
            runs[-1].append(event)
        for run in runs:
            keys, times = {k for _, k in run}, [t for t, _ in run]
            if len(keys) > 1:
                peak = max(sum(dt.timedelta(0) <= t - u < dt.timedelta(minutes=1) for u in times) for t in times)
                out.add((site, times[0], times[-1], len(keys), len(run), peak))
    return out


def test_bursts_match_a_plain_scan(spark, tmp_path):
    draw, start = random.Random(2), dt.datetime(2026, 1, 1, 22, 59)
    rows, at = [], start
    for i in range(1500):
        at += dt.timedelta(seconds=draw.choice([0, 0.5, 20, 59.999999, 60, 900, 1800, 1800.000001, 5000]))
        rows.append((i // 2 if i % 7 else 3, "hot" if i % 3 else f"s{i % 5}", at))
    rows += rows[:40]
    table = spark.createDataFrame(rows, "request_id long, site_code string, received_at timestamp").repartition(5)
    table.write.parquet(str(tmp_path / "risk_requests.parquet"))
    found = request_reports.request_bursts(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == plain_bursts(table.collect()) and len(found) > 50


def test_fault_sets_match_plain_counts(spark):
    draw = random.Random(4)
    rows = [(draw.choice("ab"), [f for f in ("w", "x", "y", "z") if draw.random() < 0.2]) for _ in range(400)]
    got = frequent_sets(spark.createDataFrame(rows, "channel string, faults array<string>"), "channel", 0.02).collect()
    expected = {}
    for channel in "ab":
        sets = [set(f) for c, f in rows if c == channel]
        share = lambda some: sum(set(some) <= s for s in sets) / len(sets)
        for size in (2, 3, 4):
            for some in itertools.combinations("wxyz", size):
                if share(some) >= 0.02:
                    expected[channel, some] = (share(some), share(some) / math.prod(map(share, some)))
    assert len(got) == len(expected)
    for r in got:
        assert (r["share"], r["lift"]) == pytest.approx(expected[r["channel"], tuple(r["faults"])])


def likelihood(sites, a, b):
    beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return sum(beta(k + a, n - k + b) - beta(a, b) for n, k in sites)


def test_prior_is_likeliest(spark):
    draw = random.Random(6)
    sites = [(n, sum(draw.random() < p for _ in range(n)))
             for n, p in ((draw.choice([1, 3, 20, 500]), draw.betavariate(2, 9)) for _ in range(300))]
    got = shrunken_rates(spark.createDataFrame(sites, "n long, k long"), "n", "k").collect()
    a, b = got[0]["prior_a"], got[0]["prior_b"]
    best = max(likelihood(sites, m * s, (1 - m) * s) for m in np.linspace(0.1, 0.3, 60) for s in np.geomspace(3, 60, 60))
    assert likelihood(sites, a, b) > best - 0.01
    assert all(min(r["rate"], a / (a + b)) <= r["expected_rate"] <= max(r["rate"], a / (a + b)) for r in got)


@pytest.mark.parametrize("sites, bound", [
    ([(10, 2)] * 30, 30 * (2 * math.log(0.2) + 8 * math.log(0.8))),  # more alike than chance: no spread
    ([(9, 9)] * 5 + [(9, 0)] * 15, 5 * math.log(0.25) + 15 * math.log(0.75)),  # all or nothing
    ([(7, 0)] * 50, 0.0), ([(1, 1)], 0.0)])
def test_prior_where_the_likelihood_has_no_maximum(sites, bound):
    hits, misses, sizes = Counter(k for _, k in sites), Counter(n - k for n, k in sites), Counter(n for n, _ in sites)
    a, b = fit_beta(hits, misses, sizes)
    assert 0 < a < math.inf and 0 < b < math.inf
    if a + b < 1e6:  # beyond it the plain formula is too rough
        assert likelihood(sites, a, b) > bound - 0.01
    else:
        assert a / (a + b) == pytest.approx(sum(k for _, k in sites) / sum(n for n, _ in sites), abs=1e-3)


def test_class_sets_match_plain_counts(spark):
    draw = random.Random(8)
    known = [(draw.choice("mf"), round(draw.random(), 1), int(draw.random() < 0.3)) for _ in range(200)]
    asked = [(i, draw.choice("mfo"), round(draw.random(), 2)) for i in range(100)]
    got = class_sets(spark.createDataFrame(asked, "id long, g string, risk double"),
                     spark.createDataFrame(known, "g string, risk double, y int"), "g", "risk", "y").collect()
    assert len(got) == 100
    for r in got:
        side = [[x for g, x, y in known if g == r["g"] and y == c] for c in (0, 1)]
        p = [(1 + sum(x >= r["risk"] for x in side[0])) / (1 + len(side[0])),
             (1 + sum(x <= r["risk"] for x in side[1])) / (1 + len(side[1]))]
        assert [r["p_0"], r["p_1"]] == pytest.approx(p) and r["classes"] == [c for c in (0, 1) if p[c] > 0.1]


def test_resampled_auc_matches_repeated_rows(spark, monkeypatch):
    draw = random.Random(9)
    labels = [int(draw.random() < 0.3) for _ in range(150)]
    rows = [(1, run, u, round(draw.random() + y * 0.1 * run, 1), y) for run in (1, 2, 3) for u, y in enumerate(labels)]
    rows += [(2, 9, 1, 0.5, 1), (2, 9, 2, 0.2, 0)]
    table = spark.createDataFrame(rows, "e long, r long, u long, risk double, stroke int").repartition(3)
    find = lambda: {x["r"]: x for x in resampling.bootstrap_auc(table, "e", "r", "u", resamples=200).collect()}
    got = find()
    hashes = {r["u"]: r["h"] for r in table.where("e = 1").select("u", F.xxhash64("e", "u").alias("h")).collect()}
    times = resampling.draws(np.array([hashes[u] for u in range(150)]), 200)
    assert abs(times.mean() - 1) < 0.03 and abs(times.var() - 1) < 0.06
    areas = {}
    for run in (1, 2, 3):
        risk, y = (np.array([x[i] for x in rows if x[:2] == (1, run)]) for i in (3, 4))
        better = (risk[y == 1][:, None] > risk[y == 0]) + (risk[y == 1][:, None] == risk[y == 0]) / 2
        p, n = times[y == 1].astype(float), times[y == 0].astype(float)
        areas[run] = np.einsum("ib,ij,jb->b", p, better, n) / p.sum(0) / n.sum(0)
        assert [got[run]["lower"], got[run]["upper"]] == pytest.approx(np.quantile(areas[run], [0.025, 0.975]))
    assert sum(got[run]["best_share"] for run in (1, 2, 3)) == pytest.approx(1)
    assert got[3]["best_share"] == pytest.approx(np.mean(areas[3] > np.maximum(areas[1], areas[2])), abs=0.02)
    assert got[9]["best_share"] == 1
    monkeypatch.setattr(resampling, "RANGE_ROWS", 40)  # several ranges for each run
    monkeypatch.setattr(resampling, "_ROWS_AT_ONCE", 7)
    again = find()
    assert all(tuple(again[r])[2:] == pytest.approx(tuple(got[r])[2:]) for r in got)


def test_odds_are_at_the_maximum(spark):
    draw = np.random.default_rng(3)
    x = np.column_stack([draw.normal(50, 20, 600), draw.integers(0, 2, 600)])
    y = (draw.random(600) < 1 / (1 + np.exp(3 - 0.05 * x[:, 0] - 0.5 * x[:, 1]))).astype(int)
    data = spark.createDataFrame([(*map(float, a), int(b)) for a, b in zip(x, y)], "`a=b c` double, flag double, y int")
    got = adjusted_odds(data, ["a=b c", "flag"], "y").collect()
    full, point = np.column_stack([np.ones(600), x]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-full @ point))
        bend = (full * (p * (1 - p))[:, None]).T @ full
        point = point + np.linalg.solve(bend, full.T @ (y - p))
    errors = np.sqrt(np.diag(np.linalg.inv(bend)))
    for r, b, e in zip(got, point[1:], errors[1:]):
        assert [r["odds_ratio"], r["std_error"], r["z"], r["lower"]] == pytest.approx(
            [math.exp(b), e, b / e, math.exp(b - 1.959964 * e)], rel=1e-8)
        assert r["p_value"] == pytest.approx(math.erfc(abs(b / e) / 2**0.5), abs=1e-10)
    for data in (data.withColumn("flag", F.lit(1.0)), data.withColumn("flag", F.col("y").cast("double")),
                 data.withColumn("flag", 2 * F.col("`a=b c`")), data.limit(0)):
        assert all(r[1:] == (None,) * 6 for r in adjusted_odds(data, ["a=b c", "flag"], "y").collect())


def test_minima_of_many_functions():
    scale, centre = np.array([[1, 100.0], [3, 0.01], [1, 1]]), np.array([[1, 2.0], [-3, 4], [0, 0]])
    found = minimise(lambda x: ((scale * (x - centre)**2).sum(1) / 2 + ((x - centre)**4).sum(1),
                                scale * (x - centre) + 4 * (x - centre)**3), np.zeros((3, 2)), 1e-9)
    assert found == pytest.approx(centre, abs=1e-3)


def test_missed_groups_match_plain_counts(spark):
    draw = random.Random(11)
    rows = [(draw.choice("ab"), draw.choice([1, 2, 3]), draw.choice("xy"), draw.choice("uv"), draw.random() < 0.4)
            for _ in range(60)]
    table = spark.createDataFrame(rows, "t string, n int, l string, k string, missed boolean")
    got = {tuple(r["traits"]): r for r in missed_groups(table, ["t", "n", "l", "k"], "missed").collect()}
    total, lost, groups = len(rows), sum(r[4] for r in rows), defaultdict(list)
    for r in rows:
        names = [f"{c}={v}" for c, v in zip("tnlk", r)]
        for size in (1, 2, 3):
            for some in itertools.combinations(sorted(names), size):
                groups[some].append(r[4])
    chance = {g: sum(math.comb(lost, k) * math.comb(total - lost, len(m) - k) for k in range(sum(m), len(m) + 1))
              / math.comb(total, len(m)) for g, m in groups.items()}
    assert got.keys() == groups.keys()
    for g, r in got.items():
        assert (r["rows"], r["missed"]) == (len(groups[g]), sum(groups[g]))
        assert r["p_value"] == pytest.approx(chance[g])
        q = min(len(groups) * p / sum(x <= p * (1 + 1e-9) for x in chance.values())
                for p in chance.values() if p >= chance[g] * (1 - 1e-9))
        assert r["q_value"] == pytest.approx(q)


def test_repairs_touch_only_spelling_and_markers(spark):
    """Made-up request bodies, each with some faults."""
    bodies = {
        '{"age": 50, "avg_glucose_level": 90, "gender": " F\u00c9MALE ", "work_type": "Govt-job"}':
            (["gender", "work_type"], [], "Female"),
        '{"age": 50, "avg_glucose_level": 90, "bmi": " N/A ", "gender": "Male"}': (["bmi"], [], "Male"),
        '{"age": 150, "avg_glucose_level": 90, "bmi": "", "gender": "man"}': (["bmi"], ["age", "gender"], "man"),
        '{"age": 50, "avg_glucose_level": "90\\n", "bmi": -1, "gender": 3}':
            ([], ["avg_glucose_level", "bmi", "gender"], None),
        "[1]": ([], ["body"], None), "{": ([], ["body"], None)}
    got = repair(validate(spark.createDataFrame([(b,) for b in [*bodies]], "body string"))).collect()
    assert {r["body"]: (r["repaired"], r["errors"], r["gender"]) for r in got} == bodies
