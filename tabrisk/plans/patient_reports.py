"""Exploratory profile and preparation of the patient table.

Profiling runs on the cleaned table (one row per patient, numeric bmi);
the audit runs on the raw export so that every fault is counted.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk import presets, storage
from tabrisk.functions import is_decimal_text, parse_decimal, strip_space
from tabrisk.models import odds
from tabrisk.operators import density, features, profile, sampling, stats
from tabrisk.plans.common import category_codes, patients
from tabrisk.sources import patients as patient_io
from tabrisk.sources.tables import read_table, table_path

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def clean_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per patient with a numeric bmi."""
    return patients(spark, data_dir)


def drop_incomplete_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with every field present, as the comparison recipe needs."""
    return features.drop_incomplete(patients(spark, data_dir))


def impute_bmi_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """bmi filled with the mean of the present values, and whether it was filled."""
    out = features.impute_mean(patients(spark, data_dir), "bmi", flag="filled")
    return out.select("id", "bmi", "filled")


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.schema_profile(patients(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(patients(spark, data_dir), presets.NUMERIC_WITH_LABEL)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_categorical(patients(spark, data_dir), presets.CATEGORICAL)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(patients(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.level_counts(patients(spark, data_dir), presets.COUNTED)


def class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_share(patients(spark, data_dir), "stroke")


def imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts, minority label and whole-number majority/minority ratio;
    fails naming the missing class when one is absent."""
    s = sampling.imbalance(patients(spark, data_dir), "stroke")
    return spark.createDataFrame(
        [(s["negatives"], s["positives"], s["minority_label"], s["ratio"])],
        "negatives bigint, positives bigint, minority_label int, ratio bigint")


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_levels(patients(spark, data_dir), presets.CATEGORICAL, "id")


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return density.density_by_class(patients(spark, data_dir), presets.MEASURES, "stroke")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(patients(spark, data_dir), presets.MEASURES)


def feature_label_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_label_spread(patients(spark, data_dir), presets.MEASURES, "stroke")


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quantiles(patients(spark, data_dir), presets.MEASURES, QUANTILES)


def stroke_rate_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rate_by_level(patients(spark, data_dir), presets.RISK_FACTORS, "stroke")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.pairwise_correlations(patients(spark, data_dir), presets.NUMERIC_WITH_LABEL)


def risk_factor_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square for hypertension and smoking status, Welch's t for glucose
    and bmi, each against stroke."""
    p = patients(spark, data_dir)
    tests = (stats.chi_square(p, "hypertension", "stroke")
             .unionByName(stats.chi_square(p, "smoking_status", "stroke"))
             .unionByName(stats.welch_t(p, "avg_glucose_level", "stroke"))
             .unionByName(stats.welch_t(p, "bmi", "stroke")))
    return stats.with_p_values(tests)


AUDIT_CHECKS = ("repeated_row", "bmi_na", "bmi_empty", "bmi_null", "bmi_padded",
                "bmi_unreadable", "bmi_negative", "unknown_level", "age_out_of_range",
                "glucose_negative", "flag_not_binary")
# Checks that only say bmi is missing; such rows are not quarantined.
MISSING_BMI_CHECKS = ("bmi_na", "bmi_empty", "bmi_null")


def audit_checks(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per distinct patient row with ``copies`` and a boolean per check."""
    per_id = raw.groupBy("id").agg(F.count(F.lit(1)).alias("copies"),
                                   *[F.first(c).alias(c) for c in raw.columns if c != "id"])
    per_id = features.with_codes(per_id, codes, presets.CATEGORICAL)
    unlisted = F.array(*[F.col(c).isNotNull() & F.col(f"{c}_code").isNull() for c in presets.CATEGORICAL])
    text = F.col("bmi")
    trimmed = strip_space(text)
    value = parse_decimal(text)
    flags = {
        "repeated_row": F.col("copies") > 1,
        "bmi_na": trimmed == "N/A",
        "bmi_empty": text.isNotNull() & (trimmed == ""),
        "bmi_null": text.isNull(),
        "bmi_padded": text.isNotNull() & (trimmed != text) & is_decimal_text(trimmed),
        "bmi_unreadable": text.isNotNull() & (trimmed != "") & (trimmed != "N/A")
        & ~is_decimal_text(trimmed),
        "bmi_negative": value < 0,
        "unknown_level": F.array_contains(unlisted, True),
        "age_out_of_range": (F.col("age") < 0) | (F.col("age") > 120),
        "glucose_negative": F.col("avg_glucose_level") < 0,
        "flag_not_binary": ~F.col("hypertension").isin(0, 1) | ~F.col("heart_disease").isin(0, 1)
        | ~F.col("stroke").isin(0, 1),
    }
    return per_id.withColumns({f"_{k}": F.coalesce(v, F.lit(False)) for k, v in flags.items()})


def audit_patient_export(spark: SparkSession, data_dir: str,
                         quarantine_path: str | None = None) -> DataFrame:
    """Rows of the raw export failing each field rule.  Rows failing any rule
    other than a missing bmi are written, with their failed checks, to a
    quarantine table."""
    raw = read_table(spark, data_dir, "patients")
    checked = storage.checkpointed(audit_checks(raw, category_codes(spark, data_dir)))
    failed = F.array_compact(F.array(*[F.when(F.col(f"_{k}"), F.lit(k)) for k in AUDIT_CHECKS
                                       if k not in MISSING_BMI_CHECKS]))
    quarantine = (checked.withColumn("failed_checks", failed)
                  .where(F.size("failed_checks") > 0)
                  .select(*raw.columns, (F.col("copies") - 1).alias("extra_copies"), "failed_checks"))
    quarantine.write.parquet(quarantine_path or storage.new_version(spark, "patient_quarantine"))
    counts = checked.agg(
        F.sum(F.col("copies") - 1).alias("repeated_row"),
        *[F.sum(F.when(F.col(f"_{k}"), F.col("copies")).otherwise(0)).alias(k)
          for k in AUDIT_CHECKS if k != "repeated_row"])
    rows = F.array(*[F.struct(F.lit(k).alias("check"),
                              F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias("rows"))
                     for k in AUDIT_CHECKS])
    return counts.select(F.inline(rows))


def map_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five text columns replaced by their fixed ordinal codes."""
    return features.map_categories(patients(spark, data_dir), category_codes(spark, data_dir),
                                   presets.CATEGORICAL)


def coded_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete patients with ordinal codes (the comparison recipe's input)."""
    complete = features.drop_incomplete(patients(spark, data_dir))
    return features.map_categories(complete, category_codes(spark, data_dir), presets.CATEGORICAL)


def minmax_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten coded predictors of complete patients scaled to [0, 1]."""
    scaled = features.minmax_scale(coded_complete(spark, data_dir), presets.ORDINAL_PREDICTORS)
    return scaled.select("id", *[F.col(c).cast("double").alias(c) for c in presets.ORDINAL_PREDICTORS],
                         "stroke")


def string_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.level_index(patients(spark, data_dir), presets.CATEGORICAL)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.one_hot_long(patients(spark, data_dir), "id", presets.CATEGORICAL)


def _assembled(spark: SparkSession, data_dir: str, scaled: bool) -> DataFrame:
    df = features.with_double_numerics(patients(spark, data_dir), presets.NUMERIC)
    stages = features.training_feature_stages(scaled=scaled)
    model = features.fit_feature_pipeline(df, stages)
    out = model.transform(df)
    col = "features" if scaled else "features_raw"
    return out.select("id", vector_to_array(F.col(col)).alias("features"))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled vectors: five one-hot blocks, then the five numerics."""
    return _assembled(spark, data_dir, scaled=False)


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled vectors divided slot-wise by the sample standard deviation."""
    return _assembled(spark, data_dir, scaled=True)


def sample_with_replacement(spark: SparkSession, data_dir: str, fraction: float = 2.0,
                            seed: int = 42) -> DataFrame:
    out = sampling.sample_with_replacement(patients(spark, data_dir), "id", fraction, seed)
    return out.select("id", "copies")


def oversample_minority(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    out = sampling.oversample_minority(patients(spark, data_dir), "id", "stroke", seed)
    return out.select("id", "stroke", "copies")


def random_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return sampling.random_split(patients(spark, data_dir), "id", 0.2, seed).select("id", "split")


def exact_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    complete = features.drop_incomplete(patients(spark, data_dir))
    return sampling.exact_split(complete, "id", 0.25, seed).select("id", "split")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    complete = features.drop_incomplete(patients(spark, data_dir))
    return sampling.stratified_folds(complete, "id", "stroke", k).select("id", "stroke", "fold")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    complete = features.drop_incomplete(patients(spark, data_dir))
    return sampling.balanced_weights(complete, "stroke").select("id", "stroke", "weight")


def load_patient_csv(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """The patient export written as a header CSV folder (repeats included, bmi
    text as given) and read back with the fixed schema."""
    path = csv_path or storage.new_version(spark, "patient_csv")
    patient_io.write_patient_csv(read_table(spark, data_dir, "patients"), path)
    return patient_io.read_patient_csv(spark, path)


def load_table_with_fallback(spark: SparkSession, data_dir: str,
                             parquet_path: str | None = None) -> DataFrame:
    """Read the scoring table from Parquet, or from the CSV export without its
    id when the Parquet path is missing."""
    csv_path = storage.new_version(spark, "patient_csv")
    patient_io.write_patient_csv(read_table(spark, data_dir, "patients"), csv_path)
    missing = parquet_path or storage.new_version(spark, "missing_scoring_table")
    return patient_io.read_parquet_or_csv(spark, missing, csv_path)


def patient_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploratory profile in one long table:
    (section, column_name, level, statistic, value)."""
    p = patients(spark, data_dir)

    def melt(df: DataFrame, section: str, column: str | None, level: str | None,
             stats_cols: list[str]) -> DataFrame:
        col_expr = F.col(column).cast("string") if column else F.lit(None).cast("string")
        lvl_expr = F.col(level).cast("string") if level else F.lit(None).cast("string")
        typed = df.select(col_expr.alias("column_name"), lvl_expr.alias("level"),
                          *[F.col(c).cast("double").alias(c) for c in stats_cols])
        return typed.unpivot(["column_name", "level"], stats_cols, "statistic", "value").select(
            F.lit(section).alias("section"), "column_name", "level", "statistic", "value")

    parts = [
        melt(profile.schema_profile(p), "schema", "column_name", "data_type", ["position", "non_null", "rows"]),
        melt(profile.null_profile(p), "missing", "column_name", None, ["missing", "percent"]),
        melt(profile.describe_numeric(p, presets.NUMERIC_WITH_LABEL), "numeric", "column_name", None,
             ["count", "mean", "std", "min", "p25", "median", "p75", "max"]),
        melt(profile.describe_categorical(p, presets.CATEGORICAL), "categorical", "column_name", "top",
             ["count", "distinct", "freq"]),
        melt(profile.level_counts(p, presets.COUNTED), "levels", "column_name", "value", ["patients"]),
        melt(profile.class_share(p, "stroke"), "class_share", None, "stroke", ["patients", "percent"]),
        melt(profile.box_stats(p, presets.MEASURES), "box", "column_name", None,
             ["count", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"]),
        melt(profile.rate_by_level(p, presets.RISK_FACTORS, "stroke"), "stroke_rate", "column_name",
             "value", ["patients", "strokes", "stroke_rate"]),
        melt(profile.pairwise_correlations(p, presets.NUMERIC_WITH_LABEL)
             .withColumn("pair", F.concat_ws(":", "col_a", "col_b")), "correlation", "pair", None,
             ["rows", "correlation"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def adjusted_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each factor raises the odds of stroke when all others are held equal."""
    data = drop_incomplete_patients(spark, data_dir)
    levels = sorted(r[0] for r in data.select("smoking_status").distinct().collect() if r[0] != "never smoked")
    terms = ["age", "avg_glucose_level", "bmi", "hypertension", "heart_disease", "male"]
    data = data.withColumn("male", (F.col("gender") == "Male").cast("int")).withColumns({
        f"smoking_status={level}": (F.col("smoking_status") == level).cast("int") for level in levels})
    return odds.adjusted_odds(data, terms + [f"smoking_status={level}" for level in levels], "stroke")
