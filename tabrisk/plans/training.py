"""Training, evaluation and scoring jobs of the training recipe.

``train_stroke_model`` fits the boosted-tree pipeline on a seeded 80% of the
patients, evaluates it on the rest, saves it and exports importances and
held-out predictions.  The scoring jobs load the newest saved model for the
same data folder, training one first when none exists.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk import presets, storage
from tabrisk.models import attribution, stroke
from tabrisk.operators import conformal, features, metrics, misses, profile, repairs
from tabrisk.operators import requests as rq
from tabrisk.sources import sinks
from tabrisk.sources.patients import CSV_SCHEMA, clean_patients, read_parquet_or_csv
from tabrisk.sources.tables import read_table, table_path

PREDICTION_EXPORT_SCHEMA = ("id bigint, age double, hypertension double, heart_disease double, "
                            "avg_glucose_level double, bmi double, prediction int, risk double, "
                            "stroke int")


def _key(data_dir: str) -> str:
    return storage.fingerprint(data_dir.rstrip("/"))


def read_patient_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient export read with the fixed schema (no inference), cleaned."""
    raw = spark.read.schema(CSV_SCHEMA).parquet(table_path(data_dir, "patients"))
    return clean_patients(raw)


def _evaluate(scored: DataFrame) -> DataFrame:
    """roc_auc, class-1 precision, recall, F1 and weighted F1 as (metric, value)."""
    cells = metrics.confusion_cells(scored, [])
    lm = metrics.label_metrics(cells, [])
    auc = metrics.roc_auc(scored, [], score="risk").select("auc")
    both = lm.withColumn("roc_auc", auc.select(F.first("auc")).scalar())
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"))
                        for m, c in (("roc_auc", "roc_auc"), ("precision_stroke", "precision_stroke"),
                                     ("recall_stroke", "recall_stroke"), ("f1_stroke", "f1_stroke"),
                                     ("f1_weighted", "f1_weighted"))])
    return both.select(F.inline(entries))


def train_stroke_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split, oversample the training side, fit, save, export importances and
    held-out predictions, and report held-out metrics recomputed from the
    written prediction export."""
    clean = read_patient_export(spark, data_dir)
    train, test = stroke.split_for_training(clean, seed)
    model = stroke.fit_stroke_model(train, seed)
    stroke.save_model(spark, model, _key(data_dir))
    importances = stroke.importance_by_source(spark, model, clean)
    sinks.write_csv(importances, storage.new_version(spark, "importances"))
    scored = stroke.score(model, test)
    export = scored.select("id", *[F.col(c).cast("double").alias(c) for c in presets.NUMERIC],
                           "prediction", "risk", "stroke")
    path = storage.new_version(spark, "heldout_predictions")
    sinks.write_csv(export, path)
    written = sinks.read_csv(spark, path, PREDICTION_EXPORT_SCHEMA)
    return _evaluate(written)


def stroke_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The newest saved model for this data folder, trained first if none."""
    model = stroke.load_latest(spark, _key(data_dir))
    if model is None:
        train_stroke_model(spark, data_dir)
        model = stroke.load_latest(spark, _key(data_dir))
    return model


def fit_boosted_trees(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Held-out risk and prediction of the training recipe's boosted trees."""
    clean = read_patient_export(spark, data_dir)
    train, test = stroke.split_for_training(clean, seed)
    model = stroke.fit_stroke_model(train, seed)
    return stroke.score(model, test).select("id", "stroke", "risk", "prediction")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each source column in the saved model, summed over its slots."""
    model = stroke_model(spark, data_dir)
    return stroke.importance_by_source(spark, model, read_patient_export(spark, data_dir))


def score_patient_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every patient scored by the saved model, written as a Parquet table that is
    registered as the newest, in place of any earlier one."""
    model = stroke_model(spark, data_dir)
    scored = stroke.score(model, clean_patients(read_table(spark, data_dir, "patients")))
    table = scored.select("id", "stroke", "risk", "prediction", "risk_tier")
    path = out_path or storage.new_version(spark, "scored_patients")
    sinks.write_parquet(table, path)
    storage.register(spark, "scored_patients", _key(data_dir), path)
    return spark.read.parquet(storage.latest(spark, "scored_patients", _key(data_dir)))


def score_new_patients(spark: SparkSession, data_dir: str, raw: DataFrame) -> DataFrame:
    """Risk, prediction and tier of each patient of a table like ``patients``, by the model
    saved for the data folder.  No label is needed; columns may come in any order, and
    others are ignored."""
    predictors = raw.select(presets.STROKE.key, *presets.STROKE.predictors)
    return stroke.score(stroke_model(spark, data_dir), clean_patients(predictors)).select(
        "id", "risk", "prediction", "risk_tier")


def refresh_risk_dashboard(spark: SparkSession, data_dir: str, k: int = 30,
                           csv_fallback: str | None = None) -> DataFrame:
    """Score the whole table (bmi filled with this table's mean), write the
    ten-bin risk distribution, and list the k highest-risk patients.

    The scored table is written once; the bins and the list are read from it."""
    model = stroke_model(spark, data_dir)
    fallback = csv_fallback or f"{data_dir.rstrip('/')}/patients.csv"
    raw = read_parquet_or_csv(spark, table_path(data_dir, "patients"), fallback, drop=())
    clean = features.impute_mean(clean_patients(raw), "bmi")
    path = storage.new_version(spark, "dashboard_scores")
    sinks.write_parquet(stroke.score(model, clean).select(
        "id", "age", "avg_glucose_level", "bmi", "risk", F.col("risk_tier").alias("risk_level"),
        F.col("prediction").alias("stroke_prediction"), F.col("stroke").cast("int").alias("stroke")), path)
    scored = spark.read.parquet(path)
    hist = profile.equal_width_histogram(scored.where(F.col("risk").isNotNull())
                                         .withColumn("_all", F.lit("all")), ["_all"], "risk", 10)
    sinks.write_parquet(hist.drop("_all"), storage.new_version(spark, "dashboard_risk_bins"))
    return scored.orderBy(F.desc_nulls_last("risk"), "id").limit(k)


def _score_requests(model: PipelineModel, checked: DataFrame) -> DataFrame:
    valid = rq.with_defaults(checked.where("valid"))
    scored = stroke.score(model, valid.select("request_id", "site_code", *rq.FIELD_ORDER))
    return scored.select("request_id", "site_code", F.col("prediction").alias("stroke_prediction"),
                         F.col("risk").alias("stroke_risk"), "risk_tier")


def score_request_batch(spark: SparkSession, data_dir: str, reject_path: str | None = None) -> DataFrame:
    """Validate, default and score every distinct request with the saved
    model; invalid requests go to a reject table with their errors."""
    model = stroke_model(spark, data_dir)
    checked = storage.checkpointed(rq.validate_distinct(read_table(spark, data_dir, "risk_requests")))
    rejects = checked.where(~F.col("valid")).select("request_id", "site_code", "errors")
    sinks.write_parquet(rejects, reject_path or storage.new_version(spark, "request_rejects"))
    return _score_requests(model, checked)


def gender_stratified_models(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One boosted-tree model per gender, fitted on that gender's training
    rows and evaluated on its test rows.  Genders are few, so the fits are
    one per group; each fit is a distributed MLlib job."""
    clean = read_patient_export(spark, data_dir)
    train, test = stroke.split_for_training(clean, seed)
    both = train.groupBy("gender").agg(F.count_if(F.col("stroke") == 0).alias("n"),
                                       F.count_if(F.col("stroke") == 1).alias("p"))
    genders = [r["gender"] for r in both.where((F.col("n") > 0) & (F.col("p") > 0)).collect()]
    parts = []
    for g in sorted(genders):
        model = stroke.fit_stroke_model(train.where(F.col("gender") == g), seed)
        scored = stroke.score(model, test.where(F.col("gender") == g))
        cells = metrics.confusion_cells(scored, ["gender"])
        m1 = metrics.class_metrics(cells, 1)
        quality = cells.select("gender", F.col("scored_rows").alias("test_rows"),
                               (F.col("c10") + F.col("c11")).alias("test_positives"),
                               m1["recall"].alias("recall"), m1["precision"].alias("precision"))
        auc = metrics.roc_auc(scored, ["gender"]).select("gender", F.col("auc").alias("roc_auc"))
        parts.append(quality.join(auc, on="gender", how="left"))
    if not parts:
        return spark.createDataFrame([], "gender string, test_rows bigint, test_positives bigint, "
                                         "roc_auc double, recall double, precision double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # A gender without test rows has a model all the same, and no figures.
    fitted = spark.createDataFrame([(g,) for g in genders], "gender string")
    return fitted.join(out, on="gender", how="left").select(
        "gender", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("test_rows", "test_positives")],
        "roc_auc", "recall", "precision")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occlusion attributions: each patient's risk minus its risk with one
    feature replaced by a baseline (the column mean, or its most frequent
    level), for every feature.  Each patient is scored once; the trees then
    tell how far each replacement moves the score."""
    model = stroke_model(spark, data_dir)
    clean = features.impute_mean(storage.saved(
        clean_patients(read_table(spark, data_dir, "patients")), "explained_patients"), "bmi")
    spec = presets.STROKE
    names = list(spec.categorical) + list(spec.numeric)
    typical = clean.agg(*[F.avg(F.col(c).cast("double")).alias(c) if c in spec.numeric
                          else F.mode(c, deterministic=True).alias(c) for c in names])
    baseline = PipelineModel(model.stages[:-1]).transform(stroke.model_input(typical)).first()["features"].toArray()
    scored = stroke.score(model, clean.where(F.col("id").isNotNull())).select(
        "id", "risk", "features", (2 * F.get(vector_to_array("rawPrediction"), 1)).alias("log_odds"))
    changed = attribution.with_replacement_changes(model.stages[-1], scored, baseline.tolist(),
                                                   stroke.slot_sources(model, clean), names)
    parts = changed.select("id", "risk", "log_odds", F.inline(F.arrays_zip(
        F.array(*[F.lit(n) for n in names]).alias("feature"), F.col("changes").alias("change"))).alias("feature", "change"))
    # A patient whose score stays the same keeps the very same risk.
    replaced = F.when(F.col("change") == 0, F.col("risk")).otherwise(
        1 / (1 + F.exp(-F.col("log_odds") - F.col("change"))))
    return parts.select("id", "feature", "risk", replaced.alias("baseline_risk")).withColumn(
        "attribution", F.col("risk") - F.col("baseline_risk"))


def explain_risk_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Shapley value of each feature for each gender's log odds of stroke, against a
    record with mean measurements and the most frequent value of everything else."""
    model = stroke_model(spark, data_dir)
    clean = clean_patients(read_table(spark, data_dir, "patients"))
    names = presets.STROKE.predictors
    typical = clean.agg(*[F.avg(c).alias(c) if c in presets.MEASURES else F.mode(c, deterministic=True).alias(c)
                          for c in names])
    prepared = PipelineModel(model.stages[:-1])
    baseline = prepared.transform(stroke.model_input(typical)).first()["features"].toArray()
    rows = prepared.transform(stroke.model_input(clean)).select("gender", "features")
    values = attribution.attribute(model.stages[-1], rows, baseline.tolist(),
                                   stroke.slot_sources(model, clean), names, "gender")
    return attribution.summarise(values, "gender", names)


def conformal_risk_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which classes can't be ruled out for each valid request at a 10% error rate, by gender."""
    model = stroke_model(spark, data_dir)
    _, unseen = stroke.split_for_training(read_patient_export(spark, data_dir))
    known = stroke.score(model, unseen).select("gender", "stroke", F.col("risk").alias("stroke_risk"))
    valid = rq.with_defaults(rq.validate_distinct(read_table(spark, data_dir, "risk_requests")).where("valid"))
    scored = storage.saved(stroke.score(model, valid.select("request_id", *rq.FIELD_ORDER)).select(
        "request_id", "gender", F.col("risk").alias("stroke_risk")), "request_risks")
    return conformal.class_sets(scored, known, "gender", "stroke_risk", "stroke").select(
        "request_id", "gender", "stroke_risk", "p_0", "p_1", "classes")


def repair_rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests with the fields that could be repaired, and their risk if all could.

    Recovered requests are written with their repaired fields next to the body as sent."""
    model = stroke_model(spark, data_dir)
    checked = rq.validate_distinct(read_table(spark, data_dir, "risk_requests")).where(~F.col("valid"))
    mended = storage.saved(repairs.repair(checked).select(
        "request_id", "site_code", "repaired", "errors", "body", *rq.FIELD_ORDER), "repaired_requests")
    recovered = mended.where(F.size("errors") == 0)
    sinks.write_parquet(recovered, storage.new_version(spark, "recovered_requests"))
    columns = ["request_id", "site_code", "repaired", "errors"]
    scored = stroke.score(model, rq.with_defaults(recovered)).select(*columns, F.col("risk").alias("stroke_risk"))
    return scored.unionByName(mended.where(F.size("errors") > 0).select(
        *columns, F.lit(None).cast("double").alias("stroke_risk")))


def find_missed_stroke_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of held-out patients in which the saved model misses strikingly many strokes."""
    model = stroke_model(spark, data_dir)
    _, unseen = stroke.split_for_training(read_patient_export(spark, data_dir))
    scored = stroke.score(model, unseen.where(F.col("stroke") == 1))
    traits = ["gender", "hypertension", "heart_disease", "ever_married", "work_type", "Residence_type",
              "smoking_status", "age_decade"]
    whole = {c: F.col(c).cast("int") for c in ("hypertension", "heart_disease")}
    strokes = storage.saved(scored.withColumns({"age_decade": (F.floor(F.col("age") / 10) * 10).cast("int"), **whole})
                            .select(*traits, (F.col("prediction") == 0).alias("unseen")), "heldout_strokes")
    return misses.missed_groups(strokes, traits, "unseen").withColumnRenamed("rows", "strokes")


def promote_retrained(spark: SparkSession, key: str, clean: DataFrame, seed: int = 42) -> DataFrame:
    """Train on the present patients, and replace the model stored under ``key`` if the new one
    has the higher AUC on the patients held out from both.

    One row per model, ``saved`` and ``retrained``.  Both models' held-out risks are written.  The
    new model is stored last, so a failed run leaves the old one in place."""
    train, test = stroke.split_for_training(clean, seed)
    models = {"saved": stroke.load_latest(spark, key), "retrained": stroke.fit_stroke_model(train, seed)}
    risks = None
    for name, model in models.items():
        one = stroke.score(model, test).select(F.lit(name).alias("model"), "id", "stroke", "risk", "prediction")
        risks = one if risks is None else risks.unionByName(one)
    risks = storage.saved(risks, "promotion_risks")
    quality = metrics.label_metrics(metrics.confusion_cells(risks, ["model"]), ["model"])
    found = storage.saved(risks.groupBy("model").agg(F.count("*").alias("test_patients"))
                          .join(metrics.roc_auc(risks, ["model"]).select("model", F.col("auc").alias("roc_auc")),
                                "model", "left").join(quality, "model", "left"), "promotion_quality")
    auc = {r["model"]: r["roc_auc"] for r in found.collect()}
    better = None not in (auc.get("saved"), auc.get("retrained")) and auc["retrained"] > auc["saved"]
    if better:
        stroke.save_model(spark, models["retrained"], key)
    return found.select("model", "test_patients", "roc_auc", "precision_stroke", "recall_stroke",
                        (F.col("model") == ("retrained" if better else "saved")).alias("promoted"))
