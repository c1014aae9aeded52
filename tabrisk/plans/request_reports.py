"""Batch jobs over the received scoring requests: parsing, validation,
defaults, deduplication and rejects per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk import presets
from tabrisk.operators import bursts, drift, faults, shrinkage
from tabrisk.operators import requests as rq
from tabrisk.plans.common import patients
from tabrisk.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_requests")


def parse_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery's JSON body as typed fields; exact duplicates once."""
    rows = _requests(spark, data_dir).dropDuplicates(["request_id", "received_at"])
    parsed = rq.parse_bodies(rows)
    return parsed.select("request_id", "received_at", "is_object", *rq.FIELD_ORDER)


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.validate_distinct(_requests(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct request, whether it is valid and which fields break the rules."""
    return validated_requests(spark, data_dir).select("request_id", "site_code", "valid", "errors")


def apply_request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised, fully filled feature record of every valid request."""
    valid = validated_requests(spark, data_dir).where("valid")
    return rq.with_defaults(valid).select("request_id", "site_code", *rq.FIELD_ORDER)


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retries and duplicate deliveries collapsed into one record per request."""
    return rq.dedupe(_requests(spark, data_dir)).select(
        "request_id", "site_code", "channel", "sent_at", "first_received_at",
        "last_received_at", "deliveries", "lag_seconds")


def request_rejects_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected requests per sending site and failing field, with their share
    of the site's requests.  Both sides are aggregated per site before the
    join, so a site sending a large share of the traffic is one row."""
    checked = validated_requests(spark, data_dir)
    per_site = checked.groupBy("site_code").agg(F.count(F.lit(1)).alias("_site_requests"))
    errors = (checked.where(~F.col("valid"))
              .select("site_code", F.explode("errors").alias("error"))
              .groupBy("site_code", "error").agg(F.count(F.lit(1)).alias("requests")))
    return errors.join(per_site, on="site_code", how="inner").select(
        "site_code", "error", "requests", (F.col("requests") / F.col("_site_requests")).alias("share"))


def monitor_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature's values in a month's valid requests are from the patients'."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / 86400).cast("int"))
    valid = rq.with_defaults(validated_requests(spark, data_dir).where("valid"))
    current = valid.select(F.trunc(day, "month").alias("month"), *rq.FIELD_ORDER)
    levels = [c for c in rq.FIELD_ORDER if c not in presets.MEASURES]
    return drift.stability(patients(spark, data_dir), current, "month", presets.MEASURES, levels).select(
        "month", "feature", F.col("rows").alias("requests"), "psi")


def frequent_fault_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that clients of a channel leave out or send wrong together."""
    checked = rq.validate(_requests(spark, data_dir))
    found = F.array_compact(F.array(*[
        F.when(~F.col(f"_present_{name}"), f"{name} missing")
        .when(F.array_contains("errors", name), f"{name} invalid") for name in rq.FIELD_ORDER]))
    rows = rq.one_per_request(checked.select(
        "request_id", "received_at", "channel",
        F.when(F.col("is_object"), found).otherwise(F.array().cast("array<string>")).alias("faults")))
    return faults.frequent_sets(rows, "channel").withColumnRenamed("rows", "requests")


def site_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's rate of rejected requests, small sites drawn towards the rest."""
    checked = rq.one_per_request(rq.validate(_requests(spark, data_dir)).select(
        "request_id", "received_at", "site_code", "valid"))
    sites = checked.groupBy("site_code").agg(F.count("*").alias("requests"), F.count_if(~F.col("valid")).alias("rejected"))
    return shrinkage.shrunken_rates(sites, "requests", "rejected").withColumnRenamed("rate", "reject_rate")


def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each site sent two or more requests without a pause of over half an hour."""
    found = bursts.bursts(_requests(spark, data_dir), "site_code", "received_at", "request_id")
    return found.where(F.col("keys") > 1).select(
        "site_code", "started_at", "ended_at", F.col("keys").alias("requests"), F.col("events").alias("deliveries"),
        "peak_per_minute")
