"""Small built inputs with known answers, including odd rows (nulls, NaN,
ties, a constant column, a single class)."""

import math

import pytest
from pyspark.sql import functions as F

from tabrisk.functions import risk_tier
from tabrisk.operators import metrics, profile, sampling


def test_histogram_example(spark):
    df = spark.createDataFrame([(1, v) for v in (0.0, 0.1, 0.5, 0.5, 1.0)] + [(1, None)], "g int, risk double")
    rows = profile.equal_width_histogram(df.where("risk is not null"), ["g"], "risk").orderBy("bin").collect()
    assert [r["rows"] for r in rows] == [2, 0, 0, 0, 2, 0, 0, 0, 0, 1]


def test_histogram_constant_lands_in_middle_bin(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.3)], "g int, risk double")
    rows = profile.equal_width_histogram(df, ["g"], "risk").orderBy("bin").collect()
    assert [r["rows"] for r in rows] == [0, 0, 0, 0, 2, 0, 0, 0, 0, 0]


def test_risk_tiers_strict_bounds(spark):
    df = spark.createDataFrame([(0.5,), (0.51,), (0.8,), (0.81,), (None,), (float("nan"),)], "r double")
    got = [r[0] for r in df.select(risk_tier("r")).collect()]
    assert got == ["Low", "Medium", "Medium", "High", "Unknown", "Unknown"]


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(1, 0, 0.1), (1, 0, 0.4), (1, 1, 0.4), (1, 1, 0.8)], "g int, stroke int, risk double")
    assert metrics.roc_auc(df, ["g"]).first()["auc"] == pytest.approx(0.875)
    assert metrics.approx_roc_auc(df, ["g"]).first()["auc"] == pytest.approx(0.875)


def test_label_metrics_all_negative_predictions(spark):
    rows = [(1, 0, 0.0)] * 96 + [(1, 1, 0.0)] * 4
    df = spark.createDataFrame(rows, "g int, stroke int, prediction double")
    m = metrics.label_metrics(metrics.confusion_cells(df, ["g"]), ["g"]).first()
    assert (m["precision_stroke"], m["recall_stroke"], m["f1_stroke"]) == (0.0, 0.0, 0.0)
    assert m["f1_weighted"] == pytest.approx(0.9404, abs=1e-4)


def test_box_stats_example(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)] + [(None,)], "x double")
    r = profile.box_stats(df, ["x"]).first()
    assert (r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"], r["outliers"]) == \
        (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_balanced_weights_example(spark):
    df = spark.createDataFrame([(i, 0) for i in range(8)] + [(8, 1), (9, 1)], "id long, stroke int")
    w = {r["stroke"]: r["weight"] for r in sampling.balanced_weights(df, "stroke").collect()}
    assert w == {0: pytest.approx(0.625), 1: pytest.approx(2.5)}


def test_imbalance_single_class_fails(spark):
    df = spark.createDataFrame([(i, 0) for i in range(5)], "id long, stroke int")
    with pytest.raises(ValueError, match="stroke=1"):
        sampling.imbalance(df, "stroke")


def test_imbalance_ratio_example(spark):
    df = spark.createDataFrame([(i, 0) for i in range(10)] + [(10 + i, 1) for i in range(3)], "id long, stroke int")
    assert sampling.imbalance(df, "stroke")["ratio"] == 3


def test_splits_do_not_depend_on_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "id")
    a = sampling.random_split(df, "id").collect()
    b = sampling.random_split(df.repartition(7), "id").collect()
    assert sorted(a) == sorted(b)
    t = sum(1 for r in a if r["split"] == "test")
    assert abs(t - 400) <= 4 * math.sqrt(0.16 * 2000) + 1


def test_exact_split_count(spark):
    df = spark.range(4909)
    out = sampling.exact_split(df.repartition(5), "id", 0.25, 0)
    assert out.where("split = 'test'").count() == 1228
    again = sampling.exact_split(df.repartition(3), "id", 0.25, 0)
    assert sorted(out.collect()) == sorted(again.collect())


def test_poisson_draws_mean_and_stability(spark):
    df = spark.range(20000)
    a = sampling.sample_with_replacement(df, "id", 2.0, 42)
    total = a.agg(F.sum("copies")).first()[0]
    assert abs(total - 40000) <= 4 * math.sqrt(40000) + 1
    b = sampling.sample_with_replacement(df.repartition(9), "id", 2.0, 42)
    assert sorted(a.collect()) == sorted(b.collect())
    c = sampling.sample_with_replacement(df, "id", 2.0, 7)
    assert sorted(a.collect()) != sorted(c.collect())


def test_stratified_fold_sizes(spark):
    df = spark.createDataFrame([(i, 1 if i % 7 == 0 else 0) for i in range(103)], "id long, stroke int")
    out = sampling.stratified_folds(df, "id", "stroke", 10).groupBy("stroke", "fold").count().collect()
    for cls in (0, 1):
        sizes = [r["count"] for r in out if r["stroke"] == cls]
        assert max(sizes) - min(sizes) <= 1
