"""The comparison recipe: complete patients with ordinal codes, min-max
scaled, an exact 75/25 split, and tree, forest, logistic, kernel and
nearest-neighbour classifiers."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk import presets, storage
from tabrisk.functions import bucket, positive_probability, unit_uniform
from tabrisk.models import forest, linear_grid
from tabrisk.models.fourier import projection
from tabrisk.models.stroke import boosted_trees, gathered
from tabrisk.operators import metrics, neighbours, sampling
from tabrisk.operators.ranking import dense_rank_order
from tabrisk.plans.patient_reports import minmax_scale_features

PREDICTORS = list(presets.ORDINAL_PREDICTORS)
# Predictors with few values, which lie far apart after scaling.
CODED = [c for c in PREDICTORS if c not in ("age", "avg_glucose_level", "bmi")]


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled coded predictors, written once: splits and folds read them several times."""
    return storage.saved(minmax_scale_features(spark, data_dir), "scaled_patients")


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled coded predictors of complete patients, rows with a null code dropped."""
    return _scaled(spark, data_dir).na.drop("any", subset=PREDICTORS)


def _vectors(df: DataFrame) -> DataFrame:
    out = VectorAssembler(inputCols=PREDICTORS, outputCol="features").transform(df)
    return out.withColumn("label", F.col("stroke").cast("double"))


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    split = sampling.exact_split(_scaled(spark, data_dir), "id", 0.25, 0)
    data = storage.checkpointed(_vectors(split.na.drop("any", subset=PREDICTORS)))
    return data.where(F.col("split") == "train"), data.where(F.col("split") == "test")


def _class_prediction(scored: DataFrame) -> DataFrame:
    risk = positive_probability("probability", is_vector=True)
    return scored.select("id", "stroke", risk.alias("risk"),
                         (risk > 0.5).cast("int").alias("prediction"))


def fit_decision_tree(spark: SparkSession, data_dir: str, max_depth: int = 5) -> DataFrame:
    """One gini tree of depth at most 5; risk is the leaf's class-1 share."""
    train, test = _split(spark, data_dir)
    model = DecisionTreeClassifier(impurity="gini", maxDepth=max_depth, seed=0).fit(train)
    return _class_prediction(model.transform(test))


def fit_random_forest(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """100 bootstrapped gini trees of full depth (at most 30), sqrt(10) = 3 predictors
    tried per split; risk is the mean of the trees' leaf shares."""
    train, test = _split(spark, data_dir)
    shares = forest.class_shares(train, test, "id", PREDICTORS, "stroke", [trees], tried=math.isqrt(len(PREDICTORS)))
    risk = F.get("risks", F.lit(0))
    return test.select("id", "stroke").join(shares, "id").select(
        "id", "stroke", risk.alias("risk"), (risk > 0.5).cast("int").alias("prediction"))


def fit_logistic_regression(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Class-balanced L2 logistic regression.  MLlib minimises the weighted
    mean loss plus regParam/2 |b|^2, so regParam = 1 / (C * total weight)
    gives the same minimiser as the summed loss plus |b|^2 / (2C)."""
    train, _ = _split(spark, data_dir)
    weighted = sampling.balanced_weights(train, "stroke")
    total = weighted.agg(F.sum("weight")).first()[0]
    lr = LogisticRegression(weightCol="weight", regParam=1.0 / (C * total), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12)
    model = lr.fit(weighted)
    rows = [("intercept", float(model.intercept))] + [
        (name, float(v)) for name, v in zip(PREDICTORS, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def fit_rbf_svm(spark: SparkSession, data_dir: str, C: float = 1.0, components: int = 300) -> DataFrame:
    """Linear SVM on random Fourier features of the RBF kernel with
    gamma = 1 / (10 * variance of all training predictor values).

    The features are computed anew in each step, a block of rows at a time: kept, they would
    take thirty times the space of the predictors."""
    train, test = _split(spark, data_dir)
    values = train.select(F.explode(F.array(*PREDICTORS)).alias("v"))
    var = values.agg(F.var_pop("v")).first()[0]
    gamma = 1.0 / (len(PREDICTORS) * var) if var else 1.0
    grid = linear_grid.LinearGrid(linear_grid.rounded_hinge, [C],
                                  [projection(len(PREDICTORS), components, gamma, seed=7)])
    rows = linear_grid.packed(train.withColumn("fold", F.lit(0)), PREDICTORS, "stroke", "fold").persist(
        StorageLevel.MEMORY_AND_DISK)
    weights = grid.fit(rows, [linear_grid.NO_FOLD], most_steps=200)[0, 0, 0]
    rows.unpersist()
    return grid.margins(test, PREDICTORS, ["id", "stroke"], weights).withColumn(
        "prediction", (F.col("margin") > 0).cast("int"))


def _positive(lists: DataFrame, k: int) -> DataFrame:
    """``positive_votes`` of the k nearest neighbours of each patient, next to its id and stroke."""
    votes = F.size(F.filter(F.slice("c_label", 1, k), lambda label: label == 1)) 
    return lists.select(F.col("q_key").alias("id"), F.col("q_label").cast("int").alias("stroke"),
                        votes.alias("positive_votes"))


def knn_classify_patients(spark: SparkSession, data_dir: str, k: int = 5, p: int = 2) -> DataFrame:
    """Majority vote of each patient's k nearest other patients."""
    blocks = neighbours.cut_blocks(prepared(spark, data_dir), "id", PREDICTORS, "stroke", CODED)
    votes = _positive(neighbours.neighbour_lists(blocks, k, [p], labels_only=True), k)
    return votes.withColumn("prediction", (F.col("positive_votes") > k / 2).cast("int"))


def _knn_grid(data: DataFrame, ks=range(3, 20, 2), ps=(1, 2, 3, 4)) -> DataFrame:
    """Mean fold accuracy of every (k, p): each fold predicted from the other
    nine.  One neighbour search per p with the largest k; smaller k reuse its
    first neighbours."""
    folds = sampling.stratified_folds(data, "id", "stroke", 10).select("id", "stroke", "fold", *PREDICTORS)
    blocks = neighbours.cut_blocks(folds, "id", PREDICTORS, "stroke", CODED, apart="fold")
    lists = neighbours.neighbour_lists(blocks, max(ks), ps, labels_only=True)

    def right(k: int):
        votes = F.size(F.filter(F.slice("c_label", 1, k), lambda label: label == 1))
        return F.avg(((votes > k / 2) == (F.col("q_label") == 1)).cast("double"))

    per_fold = lists.groupBy("p", "q_apart").agg(*[right(k).alias(f"k{k}") for k in ks])
    means = per_fold.groupBy("p").agg(F.array(*[
        F.struct(F.lit(k).alias("k"), F.avg(f"k{k}").alias("mean_accuracy")) for k in ks]).alias("at"))
    # 36 rows, computed once: the best one is looked up in them.
    grid = storage.checkpointed(means.select("p", F.inline("at")))
    best = grid.orderBy(F.desc("mean_accuracy"), "k", "p").first()
    return grid.select(F.col("k").cast("int").alias("k"), F.col("p").cast("int").alias("p"), "mean_accuracy",
                       ((F.col("k") == best["k"]) & (F.col("p") == best["p"])).alias("best"))


def tune_knn_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold cross-validated accuracy of every neighbour count and power."""
    return _knn_grid(prepared(spark, data_dir))


def refit_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbour model tuned on the training quarter split, refitted on
    all complete patients and scored on those same rows (each row is its own
    neighbour), reported as a training score."""
    split = storage.checkpointed(sampling.exact_split(_scaled(spark, data_dir), "id", 0.25, 0))
    data = split.na.drop("any", subset=PREDICTORS)
    train = data.where(F.col("split") == "train").drop("split")
    best = _knn_grid(train).where("best").first()
    k, p = int(best["k"]), int(best["p"])
    # Every patient is its own nearest neighbour: k - 1 others and itself vote.
    blocks = neighbours.cut_blocks(data, "id", PREDICTORS, "stroke", CODED)
    others = _positive(neighbours.neighbour_lists(blocks, k - 1, [p], labels_only=True), k - 1)
    pred = others.withColumn("prediction", (F.col("positive_votes") + F.col("stroke") > k / 2).cast("int"))
    tp = F.count_if((F.col("stroke") == 1) & (F.col("prediction") == 1))
    pos = F.count_if(F.col("stroke") == 1)
    return pred.agg(F.count(F.lit(1)).alias("rows"),
                    F.avg((F.col("stroke") == F.col("prediction")).cast("double")).alias("training_accuracy"),
                    F.when(pos > 0, tp / pos).otherwise(F.lit(0.0)).alias("training_recall"),
                    F.lit("training").alias("scored_on"))


def smote_oversample(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Synthetic minority patients, as many as the minority falls short of the majority."""
    return synthetic_minority(prepared(spark, data_dir), k, seed)


def synthetic_minority(data: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Majority minus minority synthetic minority rows, each on the segment
    from a minority patient to one of its k nearest minority neighbours.
    Origins take turns in a hashed order; the neighbour and the position u
    are hashed from (seed, origin, draw), so partitioning does not matter."""
    stats = sampling.imbalance(data, "stroke")
    minority = data.where(F.col("stroke") == stats["minority_label"])
    n_min = stats["positives"] if stats["minority_label"] == 1 else stats["negatives"]
    n_maj = stats["negatives"] + stats["positives"] - n_min
    synth = n_maj - n_min
    blocks = neighbours.cut_blocks(minority, "id", PREDICTORS, "stroke", CODED)
    near = storage.saved(neighbours.neighbour_lists(blocks, k, [2]).where(F.size("c_key") > 0)
                         .select(F.col("q_key").alias("id"), "c_key"), "minority_neighbours")
    order = dense_rank_order(minority.select("id"), [], [bucket(f"smote:{seed}", "id"), F.col("id")])
    per, extra = divmod(synth, n_min)
    draws = order.withColumn("_draws", F.lit(per) + (F.col("_pos") < extra).cast("long")).where(F.col("_draws") > 0)
    # An origin brings its neighbours and its place along, so only the other end is looked up.
    a = minority.select("id", *[F.col(c).alias(f"a_{c}") for c in PREDICTORS])
    drawn = draws.join(near, on="id").join(a, on="id").withColumnRenamed("id", "q_id").withColumn(
        "_t", F.explode(F.sequence(F.lit(0), F.col("_draws") - 1)))
    tag = F.concat_ws(":", F.col("q_id"), F.col("_t"))
    drawn = drawn.withColumn("c_id", F.get("c_key", (bucket(f"smote-pick:{seed}", tag) % F.size("c_key")).cast("int")))
    drawn = drawn.withColumn("u", unit_uniform(f"smote-u:{seed}", tag)).drop("c_key")
    b = minority.select(F.col("id").alias("c_id"), *[F.col(c).alias(f"b_{c}") for c in PREDICTORS])
    rows = drawn.join(b, on="c_id")
    u = F.col("u")
    return rows.select(F.col("q_id").alias("origin_id"), F.col("c_id").alias("neighbour_id"), "u",
                       *[(F.col(f"a_{c}") + u * (F.col(f"b_{c}") - F.col(f"a_{c}"))).alias(c) for c in PREDICTORS],
                       F.lit(stats["minority_label"]).cast("int").alias("stroke"))


def compare_imbalance_remedies(spark: SparkSession, data_dir: str, test_size: float = 0.25,
                               seed: int = 42) -> DataFrame:
    """Held-out quality of boosted trees after each way of making up for rare strokes.

    Weights, repeats and synthetic rows come from the training side only.  Every remedy's
    held-out predictions are written, and its figures are computed from what was written."""
    data = storage.checkpointed(sampling.exact_split(prepared(spark, data_dir), "id", test_size, 0))
    train = data.where(F.col("split") == "train").drop("split")
    test = _vectors(data.where(F.col("split") == "test"))
    plain = train.withColumn("weight", F.lit(1.0))
    remedies = {
        "none": plain,
        "class_weights": sampling.balanced_weights(train, "stroke"),
        "oversampling": sampling.oversample_minority(train, "id", "stroke", seed)
        .withColumn("weight", F.col("copies").cast("double")),
        "smote": plain.unionByName(synthetic_minority(train, seed=seed).withColumn("weight", F.lit(1.0)),
                                   allowMissingColumns=True),
    }
    written = None
    for name, rows in remedies.items():
        rows = storage.checkpointed(gathered(_vectors(rows).select("features", "label", "weight")))
        model = boosted_trees(seed=seed, weight_col="weight").fit(rows)
        scores = storage.saved(_class_prediction(model.transform(test)), f"heldout_{name}")
        scores = scores.withColumn("remedy", F.lit(name))
        written = scores if written is None else written.unionByName(scores)
    cells = metrics.confusion_cells(written, ["remedy"])
    quality = metrics.label_metrics(cells, ["remedy"]).drop("f1_weighted")
    auc = metrics.roc_auc(written, ["remedy"]).select(
        "remedy", (F.col("positives") + F.col("negatives")).alias("test_rows"),
        F.col("positives").alias("test_positives"), F.col("auc").alias("roc_auc"))
    return auc.join(quality, on="remedy")
