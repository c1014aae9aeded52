"""Reports over the predictions and importances that training runs export.

These evaluate models without training anything: accuracy, confusion cells,
label metrics, ROC analysis, risk tiers, rankings and audits per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabrisk import storage
from tabrisk.functions import positive_probability, risk_tier
from tabrisk.operators import auc_comparison, calibration, metrics, resampling
from tabrisk.operators.ranking import top_k
from tabrisk.plans.common import model_runs, patients, predictions
from tabrisk.sources import sinks
from tabrisk.sources.tables import read_table

RUN = ["run_id"]


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions per run, null predictions skipped."""
    cells = metrics.confusion_cells(predictions(spark, data_dir), RUN)
    return metrics.accuracy(cells, RUN)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four cells per run (true by predicted class), empty cells as 0."""
    cells = metrics.confusion_cells(predictions(spark, data_dir), RUN)
    return metrics.cells_to_long(cells, RUN)


def label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stroke-class precision, recall and F1, and the support-weighted F1."""
    cells = metrics.confusion_cells(predictions(spark, data_dir), RUN)
    return metrics.label_metrics(cells, RUN)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class metrics with accuracy, macro and weighted averages per run."""
    cells = metrics.confusion_cells(predictions(spark, data_dir), RUN)
    return metrics.classification_report(cells, RUN)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of risk against stroke, per run."""
    return metrics.roc_auc(predictions(spark, data_dir), RUN)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve from at most 1,000 quantile score ranges."""
    return metrics.approx_roc_auc(predictions(spark, data_dir), RUN)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of each run at every distinct risk threshold."""
    return metrics.roc_curve(predictions(spark, data_dir), RUN)


def _run_quality(preds: DataFrame) -> DataFrame:
    cells = metrics.confusion_cells(preds, RUN)
    m1 = metrics.class_metrics(cells, 1)
    quality = cells.select(*RUN, F.col("scored_rows").alias("rows"),
                           (F.col("correct") / F.col("scored_rows")).alias("accuracy"),
                           m1["recall"].alias("recall_stroke"))
    auc = metrics.roc_auc(preds, RUN).select(*RUN, "auc")
    return quality.join(auc, on=RUN, how="left")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training run with its held-out accuracy, recall, AUC and fit time,
    ranked within its experiment by accuracy."""
    runs = model_runs(spark, data_dir)
    quality = _run_quality(predictions(spark, data_dir))
    board = runs.join(quality, on=RUN, how="left").withColumn(
        "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint"))
    w = Window.partitionBy("experiment_id").orderBy(F.desc_nulls_last("accuracy"), "run_id")
    return board.select("run_id", "experiment_id", "algorithm", "params", "fit_seconds",
                        "rows", "accuracy", "recall_stroke", "auc",
                        F.row_number().over(w).cast("int").alias("rank"))


def metrics_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, stroke recall, precision and AUC per run and patient gender."""
    people = patients(spark, data_dir).select(F.col("id").alias("patient_id"), "gender")
    base = predictions(spark, data_dir).join(people, on="patient_id", how="inner")
    keys = ["run_id", "gender"]
    y, p = F.col("stroke"), F.col("prediction")
    agg = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y == 1).alias("positives"),
        F.count_if(p.isNotNull()).alias("scored"),
        F.count_if(p.isNotNull() & (y.cast("double") == p)).alias("correct"),
        F.count_if((y == 1) & (p == 1.0)).alias("tp"),
        F.count_if((y == 0) & (p == 1.0)).alias("fp"),
        F.count_if((y == 1) & (p == 0.0)).alias("fn"))
    scored = F.col("scored") > 0

    def ratio(num, den):
        return F.when(scored, F.when(den == 0, F.lit(0.0)).otherwise(num / den))

    out = agg.select(*keys, "rows", "positives",
                     F.when(scored, F.col("correct") / F.col("scored")).alias("accuracy"),
                     ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall_stroke"),
                     ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision_stroke"))
    auc = metrics.roc_auc(base, keys).select(*keys, "auc")
    return out.join(auc, on=keys, how="left")


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the run with the highest held-out AUC, and the runner-up AUC."""
    auc = metrics.roc_auc(predictions(spark, data_dir), RUN).where(F.col("auc").isNotNull())
    runs = model_runs(spark, data_dir).select("run_id", "experiment_id", "algorithm", "params")
    ranked = runs.join(auc.select("run_id", "auc"), on=RUN, how="inner")
    order = Window.partitionBy("experiment_id").orderBy(F.desc("auc"), "run_id")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (ranked.withColumn("_rn", F.row_number().over(order))
            .withColumn("runner_up_auc", F.nth_value("auc", 2).over(whole))
            .where(F.col("_rn") == 1)
            .select("experiment_id", "run_id", "algorithm", "params", "auc", "runner_up_auc"))


def compare_run_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the AUCs of each pair of an experiment's runs differ by more than chance."""
    runs = model_runs(spark, data_dir).select("run_id", "experiment_id")
    scored = predictions(spark, data_dir).select("run_id", "patient_id", "stroke", "risk")
    return auc_comparison.compare_auc(scored.join(runs, on=RUN), "experiment_id", "run_id",
                                      "patient_id")


def bootstrap_run_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 95% interval for each run's AUC, and how surely the run is its experiment's best."""
    runs = model_runs(spark, data_dir).select("run_id", "experiment_id")
    scored = storage.saved(predictions(spark, data_dir).where(F.col("risk").isNotNull()).join(runs, on=RUN)
                           .select("run_id", "experiment_id", "patient_id", "stroke", "risk"), "scored_runs")
    auc = metrics.roc_auc(scored, RUN).where(F.col("auc").isNotNull()).select("run_id", "auc")
    spread = resampling.bootstrap_auc(scored.join(auc, on=RUN, how="left_semi"), "experiment_id", "run_id", "patient_id")
    return auc.join(spread, on=RUN).select("run_id", "experiment_id", "auc", "lower", "upper", "best_share")


def calibrate_run_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stroke rate that each risk of a run stands for, rising with the risk."""
    return calibration.calibrate(predictions(spark, data_dir), "run_id").select(
        "run_id", "risk", "rows", F.col("positives").alias("strokes"),
        F.col("calibrated").alias("calibrated_risk"))


def extract_positive_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability of each exported prediction as a scalar risk."""
    return predictions(spark, data_dir).select("run_id", "patient_id", "risk", "prediction", "stroke")


def assign_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """High, Medium, Low or Unknown per exported prediction, strict bounds."""
    return predictions(spark, data_dir).select("run_id", "patient_id", "risk",
                                               risk_tier("risk").alias("risk_tier"))


def risk_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width, right-closed risk bins per run over its observed range,
    empty bins kept."""
    from tabrisk.operators.profile import equal_width_histogram

    preds = predictions(spark, data_dir).where(F.col("risk").isNotNull())
    return equal_width_histogram(preds, RUN, "risk", bins)


def risk_tier_counts_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions per run and risk tier with their share of the run."""
    tiers = predictions(spark, data_dir).withColumn("risk_tier", risk_tier("risk"))
    counts = tiers.groupBy("run_id", "risk_tier").agg(F.count(F.lit(1)).alias("rows"))
    per_run = Window.partitionBy("run_id")
    counts = counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_run))
    algo = model_runs(spark, data_dir).select("run_id", "algorithm")
    return counts.join(algo, on=RUN, how="left").select(
        "run_id", "algorithm", "risk_tier", "rows", "share")


def top_risk_patients(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The k highest-risk patients of each run with tier and key features."""
    preds = predictions(spark, data_dir).withColumn("risk_tier", risk_tier("risk"))
    top = top_k(preds, RUN, [F.desc_nulls_last("risk"), F.asc("patient_id")], k)
    people = patients(spark, data_dir).select(
        F.col("id").alias("patient_id"), "age", "avg_glucose_level", "bmi")
    return top.join(people, on="patient_id", how="left").select(
        "run_id", F.col("rank").cast("int").alias("rank"), "patient_id", "risk", "risk_tier",
        "prediction", "stroke", "age", "avg_glucose_level", "bmi")


def ensemble_risk_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and patient, the mean risk over its runs, classified at 0.5."""
    runs = model_runs(spark, data_dir).select("run_id", "experiment_id")
    preds = predictions(spark, data_dir).where(F.col("risk").isNotNull())
    joined = preds.join(runs, on=RUN, how="inner")
    out = joined.groupBy("experiment_id", "patient_id").agg(
        F.array_sort(F.collect_list("risk")).alias("risks"), F.max("stroke").alias("stroke"))
    # A patient has one risk a run; adding them in sorted order gives the same mean every time.
    total = F.aggregate("risks", F.lit(0.0), lambda a, b: a + b)
    out = out.withColumn("runs", F.size("risks").cast("long")).withColumn("mean_risk", total / F.col("runs"))
    return out.select("experiment_id", "patient_id", "runs", "mean_risk",
                      (F.col("mean_risk") > 0.5).cast("int").alias("prediction"), "stroke")


def audit_prediction_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, unusable probabilities and inconsistent predictions per run."""
    raw = read_table(spark, data_dir, "run_predictions")
    per_row = raw.groupBy("run_id", "patient_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("probability").alias("probability"),
        F.first("prediction").alias("prediction"))
    prob = F.col("probability")
    second = F.get(prob, 1)
    risk = positive_probability(prob)
    pred = F.col("prediction")
    inconsistent = risk.isNotNull() & pred.isNotNull() & (
        ((pred == 1.0) & (risk <= 0.5)) | ((pred == 0.0) & (risk > 0.5)))
    agg = per_row.groupBy("run_id").agg(
        F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("repeated"),
        F.count_if(prob.isNull()).alias("null_probability"),
        F.count_if(prob.isNotNull() & (F.size(prob) < 2)).alias("short_probability"),
        F.count_if(second.isNotNull() & F.isnan(second)).alias("nan_risk"),
        F.count_if(pred.isNull()).alias("null_prediction"),
        F.count_if(inconsistent).alias("inconsistent"))
    known = model_runs(spark, data_dir).select("run_id", F.lit(True).alias("_known"))
    out = agg.join(known, on=RUN, how="full")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("rows", "repeated", "null_probability", "short_probability", "nan_risk",
           "null_prediction", "inconsistent")],
        F.col("_known").isNull().alias("unknown_run"))


def export_prediction_details(spark: SparkSession, data_dir: str,
                              out_path: str | None = None) -> DataFrame:
    """Held-out predictions joined to patient features, written as a Parquet
    folder by the executors and read back."""
    people = patients(spark, data_dir).select(
        F.col("id").alias("patient_id"), "age", "hypertension", "heart_disease",
        "avg_glucose_level", "bmi")
    details = predictions(spark, data_dir).join(people, on="patient_id", how="inner").select(
        "run_id", "patient_id", "age", "hypertension", "heart_disease", "avg_glucose_level",
        "bmi", "prediction", "risk", "stroke")
    path = out_path or storage.new_version(spark, "prediction_details")
    sinks.write_parquet(details, path)
    return spark.read.parquet(path)


PREDICTION_CSV_SCHEMA = "run_id bigint, stroke int, prediction double, risk double"


def write_prediction_csv(spark: SparkSession, data_dir: str,
                         out_path: str | None = None) -> DataFrame:
    """Label, prediction and scalar risk of every exported row, repeats
    included, written as a header CSV folder, registered as the newest in place of
    any earlier one, and read back."""
    raw = read_table(spark, data_dir, "run_predictions")
    rows = raw.select("run_id", "stroke", "prediction",
                      positive_probability("probability").alias("risk"))
    path = out_path or storage.new_version(spark, "prediction_csv")
    sinks.write_csv(rows, path)
    key = storage.fingerprint(data_dir.rstrip("/"))
    storage.register(spark, "prediction_csv", key, path)
    return sinks.read_csv(spark, storage.latest(spark, "prediction_csv", key), PREDICTION_CSV_SCHEMA)


def _ranked_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    imp = read_table(spark, data_dir, "importance_exports").dropDuplicates(["run_id", "feature"])
    w = Window.partitionBy("run_id").orderBy(F.desc("importance"), F.asc("feature"))
    total = F.sum("importance").over(Window.partitionBy("run_id"))
    return imp.select("run_id", "feature", "importance",
                      F.row_number().over(w).cast("int").alias("rank"),
                      F.when(total != 0, F.col("importance") / total).alias("share"))


def rank_exported_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's exported feature importances ranked from largest to smallest.

    A run exports one row per feature, so each window holds a handful of rows.
    """
    return _ranked_importances(spark, data_dir)


def importance_by_algorithm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean importance and rank of each feature over the runs of each algorithm."""
    ranked = _ranked_importances(spark, data_dir)
    algo = model_runs(spark, data_dir).select("run_id", "algorithm")
    return (ranked.join(algo, on=RUN, how="inner")
            .groupBy("algorithm", "feature")
            .agg(F.count(F.lit(1)).alias("runs"), F.avg("importance").alias("mean_importance"),
                 F.avg("rank").alias("mean_rank"),
                 F.count_if(F.col("rank") == 1).alias("top_runs")))
