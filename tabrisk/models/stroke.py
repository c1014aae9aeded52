"""The training recipe: mean-imputed bmi, frequency-indexed one-hot levels,
numeric columns, all divided by their standard deviation, and boosted trees.

Every learned value (fill value, levels, scales, trees) is fitted on training
rows only and saved inside one ``PipelineModel``.  Oversampling is expressed
as row weights (the number of draws of each row), which is the same for tree
learning as repeating the rows, without inflating the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk import presets, storage
from tabrisk.functions import positive_probability, risk_tier
from tabrisk.operators import features, sampling

MODEL_KIND = "stroke_gbt"


def boosted_trees(max_iter: int = 20, max_depth: int = 5, step: float = 0.1,
                  seed: int = 42, weight_col: str | None = "copies") -> GBTClassifier:
    """Logistic-loss boosting, no row subsampling, 32 split bins."""
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter,
                        maxDepth=max_depth, stepSize=step, lossType="logistic",
                        subsamplingRate=1.0, maxBins=32, seed=seed)
    if weight_col:
        gbt.setWeightCol(weight_col)
    return gbt


def model_input(df: DataFrame, spec: presets.FeatureSpec = presets.STROKE) -> DataFrame:
    """Numeric predictors as doubles and the label as a double ``label``."""
    out = features.with_double_numerics(df, spec.numeric)
    if spec.label in df.columns:
        out = out.withColumn("label", F.col(spec.label).cast("double"))
    return out


def split_for_training(clean: DataFrame, seed: int = 42, test_weight: float = 0.2,
                       key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Hold out about ``test_weight`` of the keys by the seeded hash rule."""
    split = sampling.random_split(clean, key, test_weight, seed)
    return (split.where(F.col("split") == "train").drop("split"),
            split.where(F.col("split") == "test").drop("split"))


def gathered(rows: DataFrame) -> DataFrame:
    """The rows in a few partitions for each core, however large the table is.

    Boosting runs two stages for each level of each tree.  With a task for each partition of a large
    table, starting tasks and reporting their results would outweigh the work."""
    return rows.coalesce(3 * rows.sparkSession.sparkContext.defaultParallelism)


def fit_stroke_model(train: DataFrame, seed: int = 42, spec: presets.FeatureSpec = presets.STROKE,
                     key: str = "id") -> PipelineModel:
    """Oversample the training side (as draw weights) and fit the pipeline."""
    weighted = sampling.oversample_minority(train, key, spec.label, seed)
    weighted = gathered(model_input(weighted, spec)).persist()
    try:
        stages = features.training_feature_stages(spec) + [boosted_trees(seed=seed)]
        return Pipeline(stages=stages).fit(weighted)
    finally:
        weighted.unpersist()


def score(model: PipelineModel, df: DataFrame, spec: presets.FeatureSpec = presets.STROKE) -> DataFrame:
    """Adds ``risk`` (class-1 probability), ``prediction`` (risk > 0.5) and
    ``risk_tier``; the label is optional."""
    scored = model.transform(model_input(df, spec))
    risk = positive_probability("probability", is_vector=True)
    return (scored.withColumn("risk", risk)
            .withColumn("prediction", (F.col("risk") > 0.5).cast("int"))
            .withColumn("risk_tier", risk_tier("risk")))


def slot_sources(model: PipelineModel, sample: DataFrame,
                 spec: presets.FeatureSpec = presets.STROKE) -> list[str]:
    """Source column of each assembled slot, from the assembler's attribute
    names (``<text>_vec_<level>`` or the numeric column's own name)."""
    schema = model.transform(model_input(sample.limit(0), spec)).schema
    names = features.slot_sources(schema, "features_raw")
    out = []
    for name in names:
        if name in spec.numeric:
            out.append(name)
            continue
        owner = [c for c in spec.categorical if name.startswith(f"{c}_vec_")]
        if len(owner) != 1:
            raise ValueError(f"cannot tell which column slot {name!r} comes from")
        out.append(owner[0])
    return out


def importance_by_source(spark: SparkSession, model: PipelineModel, sample: DataFrame,
                         spec: presets.FeatureSpec = presets.STROKE) -> DataFrame:
    """Importance of each source column (sum of its slots), ranked."""
    slots = model.stages[-1].featureImportances.toArray().tolist()
    sources = slot_sources(model, sample, spec)
    if len(sources) != len(slots):
        raise ValueError("slot names and importances differ in length")
    # The importance vector is model metadata with one value per slot, so it
    # is summed and ranked here and handed to Spark as a small table.
    totals = {c: 0.0 for c in spec.categorical + spec.numeric}
    for source, value in zip(sources, slots):
        totals[source] += float(value)
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))
    rows = [(name, value, i + 1) for i, (name, value) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def save_model(spark: SparkSession, model: PipelineModel, key: str) -> str:
    """Save to a fresh version folder and register it as the newest model."""
    path = storage.new_version(spark, "models", MODEL_KIND)
    model.save(path)
    storage.register(spark, MODEL_KIND, key, path)
    return path


def load_latest(spark: SparkSession, key: str) -> PipelineModel | None:
    path = storage.latest(spark, MODEL_KIND, key)
    return PipelineModel.load(path) if path else None


def numeric_export_columns(spec: presets.FeatureSpec = presets.STROKE) -> Sequence[str]:
    return spec.numeric
