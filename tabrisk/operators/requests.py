"""Scoring requests: JSON bodies parsed against the fixed request schema,
validated by the request rules, defaulted and deduplicated.

Bodies are parsed once with ``try_parse_json`` into a VARIANT, so each field
keeps its JSON type: a text field accepts only a JSON string, a number field a
JSON number or a string holding a plain decimal, a flag an integral number or
a string holding one.  Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk import presets
from tabrisk.functions.parsing import DECIMAL_PATTERN

TEXT_FIELDS = ("gender", "ever_married", "work_type", "Residence_type", "smoking_status")
NUMBER_FIELDS = ("age", "avg_glucose_level", "bmi")
FLAG_FIELDS = ("hypertension", "heart_disease")
# The fixed request schema: the ten feature fields and their types.
REQUEST_FIELDS = {
    "gender": "string", "age": "double", "hypertension": "int", "heart_disease": "int",
    "ever_married": "string", "work_type": "string", "Residence_type": "string",
    "avg_glucose_level": "double", "bmi": "double", "smoking_status": "string",
}
FIELD_ORDER = tuple(REQUEST_FIELDS)
_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _json_type(v: Column, name: str) -> Column:
    """JSON type of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    OBJECT<..>, ARRAY<..>, VOID for JSON null; SQL null when absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def parse_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``is_object``, the ten typed fields, and ``_present_<f>`` flags
    (field present with a non-null JSON value).  Non-objects get null fields.

    The body is parsed once; each field's JSON type is computed once into its
    own column and the value is read from it, which keeps every expression
    small.
    """
    v = F.col("_v")
    staged = df.withColumn("_v", F.try_parse_json(F.col(body)))
    staged = staged.withColumn(
        "is_object", F.coalesce(v.isNotNull() & F.col(body).rlike(r"^\s*\{"), F.lit(False)))
    staged = staged.withColumns({f"_t_{name}": _json_type(v, name) for name in FIELD_ORDER})
    cols = {}
    for name in FIELD_ORDER:
        t = F.col(f"_t_{name}")
        path = f"$.{name}"
        if name in TEXT_FIELDS:
            value = F.when(t == "STRING", F.try_variant_get(v, path, "string"))
        else:
            text_ok = (t == "STRING") & F.try_variant_get(v, path, "string").rlike(DECIMAL_PATTERN)
            number = F.when(_is_number(t) | text_ok, F.try_variant_get(v, path, "double"))
            if name in FLAG_FIELDS:
                value = F.when(number == F.floor(number), number.try_cast("int"))
            else:
                value = number
        cols[name] = value.cast(REQUEST_FIELDS[name])
        cols[f"_present_{name}"] = F.coalesce(t.isNotNull() & (t != "VOID"), F.lit(False))
    return staged.withColumns(cols).drop("_v", *[f"_t_{n}" for n in FIELD_ORDER])


def request_errors(parsed: DataFrame) -> Column:
    """Sorted distinct names of the fields breaking the request rules, or
    ["body"] when the body is not a JSON object."""
    checks = []
    for name in FIELD_ORDER:
        present = F.col(f"_present_{name}")
        value = F.col(name)
        bad = present & value.isNull()
        if name in presets.REQUEST_REQUIRED:
            bad = bad | ~present
        if name in presets.REQUEST_LEVELS:
            bad = bad | (value.isNotNull() & ~value.isin(*presets.REQUEST_LEVELS[name]))
        if name in FLAG_FIELDS:
            bad = bad | (value.isNotNull() & ~value.isin(0, 1))
        if name in presets.REQUEST_RANGES:
            lo, hi = presets.REQUEST_RANGES[name]
            if lo is not None:
                bad = bad | (value < lo)
            if hi is not None:
                bad = bad | (value > hi)
        checks.append(F.when(bad, F.lit(name)))
    field_errors = F.array_sort(F.array_compact(F.array(*checks)))
    return F.when(F.col("is_object"), field_errors).otherwise(F.array(F.lit("body")))


def one_per_request(df: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request: retries and duplicate deliveries share the body,
    site and channel, so the earliest arrival stands for the request.
    ``min_by`` aggregates map-side, so retried keys collapse before the shuffle."""
    keep = [c for c in df.columns if c != key]
    first = F.min_by(F.struct(*keep), F.col("received_at"))
    return df.groupBy(key).agg(first.alias("_r")).select(key, "_r.*")


def validate(requests: DataFrame) -> DataFrame:
    """Parsed request fields with ``errors`` and ``valid``."""
    parsed = parse_bodies(requests)
    return parsed.withColumn("errors", request_errors(parsed)).withColumn(
        "valid", F.size("errors") == 0)


def validate_distinct(requests: DataFrame) -> DataFrame:
    """One checked row per request_id.  Rows are checked before they are
    reduced to one per request, so filters on the outcome sit above the
    aggregation instead of being expanded into the parsing expressions."""
    return one_per_request(validate(requests))


def with_defaults(validated: DataFrame) -> DataFrame:
    """The ten fields with the request defaults applied to absent or null ones."""
    return validated.withColumns({
        name: F.coalesce(F.col(name), F.lit(default).cast(REQUEST_FIELDS[name]))
        for name, default in presets.REQUEST_DEFAULTS.items()})


def dedupe(requests: DataFrame) -> DataFrame:
    """One record per request_id with first and last arrival and delivery count."""
    out = requests.groupBy("request_id").agg(
        F.first("site_code").alias("site_code"), F.first("channel").alias("channel"),
        F.first("sent_at").alias("sent_at"), F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"), F.count(F.lit(1)).alias("deliveries"))
    lag = (F.unix_micros("first_received_at") - F.unix_micros("sent_at")) / 1e6
    return out.withColumn("lag_seconds", lag.cast("double"))
