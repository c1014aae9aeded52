"""Model laws: probabilities in range, held-out quality, reproducibility,
slot naming, and the kernel approximation separating rings."""

import math

import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabrisk.models import stroke
from tabrisk.models.fourier import RandomFourierFeatures
from tabrisk.operators import metrics
from tabrisk.plans import training


def test_boosted_trees_quality_and_repeatability(spark, sf001):
    a = training.fit_boosted_trees(spark, sf001)
    rows = a.collect()
    assert all(0.0 <= r["risk"] <= 1.0 for r in rows)
    assert metrics.roc_auc(a, []).first()["auc"] >= 0.7
    b = training.fit_boosted_trees(spark, sf001)
    assert sorted(rows) == sorted(b.collect())


def test_feature_importance_sums_to_one(spark, tiny):
    imp = training.feature_importance(spark, tiny).collect()
    assert len(imp) == 10
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert all(r["importance"] >= 0 for r in imp)


def test_fourier_features_separate_rings(spark):
    rows = []
    for i in range(400):
        t = 2 * math.pi * i / 400
        radius, label = (1.0, 0.0) if i % 2 == 0 else (3.0, 1.0)
        rows.append((radius * math.cos(t), radius * math.sin(t), label))
    df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        spark.createDataFrame(rows, "x double, y double, label double"))
    rff = RandomFourierFeatures(inputCol="features", outputCol="rff", gamma=0.5, components=200, dim=2, seed=3)
    kernel = LinearSVC(featuresCol="rff", regParam=1e-4, maxIter=200).fit(rff.transform(df))
    acc_k = kernel.transform(rff.transform(df)).select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    linear = LinearSVC(regParam=1e-4, maxIter=200).fit(df)
    acc_l = linear.transform(df).select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc_k > 0.95 and acc_l < 0.8


def test_boosting_starts_few_tasks_however_many_partitions(spark, tiny):
    """Counts the tasks of the stages that find splits, for a table in 300 partitions."""
    train = training.read_patient_export(spark, tiny).repartition(300)
    context = spark.sparkContext
    context.setJobGroup("few tasks", "fit")
    try:
        stroke.fit_stroke_model(train)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("few tasks")
              for s in tracker.getJobInfo(job).stageIds]
    sizes = [s.numTasks for s in stages if s and "RandomForest" in s.name]
    assert sizes and max(sizes) <= 3 * context.defaultParallelism
