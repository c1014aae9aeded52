"""Continuous request validation.

Requests are read as a file stream; each row is checked by the request rules
(stateless), then deduplicated on request_id with streaming state, so a retry
or duplicate delivery in any later micro-batch adds nothing.  Valid and
invalid requests go to two folders of Parquet files, written by one query, so
that each request is checked and remembered once; the commit log of the files
makes the output exactly-once across restarts.
No watermark is used, so no late row is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabrisk.operators import requests as rq

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

OUTPUT = ["request_id", "site_code", "valid", "errors"]

_STORE = "spark.sql.streaming.stateStore"
# Every request_id is remembered for good, so the ids lie on disk, with a bounded part in memory, and a
# batch saves only those that it adds.
STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
}


def start_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with its state on disk.

    A query copies the session's settings when it starts, so the session gets its own back at once."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checked_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Requests of ``source`` as a stream, checked, one row per request_id."""
    stream = (spark.readStream.schema(REQUEST_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    checked = rq.validate(stream).select(*OUTPUT)
    return checked.dropDuplicates(["request_id"])


def start_validation(spark: SparkSession, source: str, out_root: str, files_per_batch: int = 1,
                     available_now: bool = True):
    """Start the query that fills ``sink=accepted`` and ``sink=rejected`` below ``out_root``/requests."""
    checked = checked_stream(spark, source, files_per_batch)
    writer = (checked.withColumn("sink", F.when(F.col("valid"), "accepted").otherwise("rejected"))
              .writeStream.format("parquet").outputMode("append").partitionBy("sink")
              .option("path", f"{out_root}/requests")
              .option("checkpointLocation", f"{out_root}/_checkpoints/requests"))
    return start_on_disk(spark, writer.trigger(availableNow=True) if available_now else writer)


def read_validation(spark: SparkSession, out_root: str) -> DataFrame:
    """The final accepted and rejected rows written so far."""
    return (spark.read.schema("request_id bigint, site_code string, valid boolean, errors array<string>, sink string")
            .parquet(f"{out_root}/requests").select(*OUTPUT))


def validate_request_stream(spark: SparkSession, source: str, out_root: str,
                            files_per_batch: int = 1) -> DataFrame:
    """Run the validation stream over everything available, then return the
    combined sinks."""
    start_validation(spark, source, out_root, files_per_batch).awaitTermination()
    return read_validation(spark, out_root)


SCORED = ["request_id", "site_code", "stroke_prediction", "stroke_risk", "risk_tier"]


def scored_requests(model, checked: DataFrame) -> DataFrame:
    """Checked requests with ``stroke_prediction``, ``stroke_risk`` and ``risk_tier``, null for rejected ones."""
    from tabrisk.models import stroke

    full = rq.with_defaults(checked)
    # The model takes no nulls, so rejected requests get numbers; their risk is not used.
    filled = full.withColumns({c: F.when(F.col("valid"), F.col(c)).otherwise(0).cast(rq.REQUEST_FIELDS[c])
                               for c in (*rq.NUMBER_FIELDS, *rq.FLAG_FIELDS)})
    scored = stroke.score(model, filled.select("request_id", "site_code", "sent_at", "valid", "errors", *rq.FIELD_ORDER))
    return scored.select("request_id", "site_code", "sent_at", "valid", "errors", *[
        F.when(F.col("valid"), F.col(c)).alias(name)
        for c, name in (("prediction", "stroke_prediction"), ("risk", "stroke_risk"), ("risk_tier", "risk_tier"))])


def score_request_stream(spark: SparkSession, model, source: str, out_root: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Score valid requests as they arrive with a fitted pipeline (stateless
    per row) into ``sink=scored`` below ``out_root``/requests, rejected ones with
    their errors into ``sink=rejected``.  One query fills both, so each request is
    checked and remembered once.  Deduplication
    state on request_id keeps one answer per request across batches and
    restarts; returns the scored sink after everything available is done."""
    stream = (spark.readStream.schema(REQUEST_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    # A batch is written in a file for each core and sink, not for each partition of the state.
    checked = rq.validate(stream).dropDuplicates(["request_id"]).repartition(
        spark.sparkContext.defaultParallelism, "request_id")
    writer = (scored_requests(model, checked)
              .select(*SCORED, "errors", F.when(F.col("valid"), "scored").otherwise("rejected").alias("sink"))
              .writeStream.format("parquet").outputMode("append").partitionBy("sink")
              .option("path", f"{out_root}/requests")
              .option("checkpointLocation", f"{out_root}/_checkpoints/requests")
              .trigger(availableNow=True))
    start_on_disk(spark, writer).awaitTermination()
    return read_scored(spark, out_root).where(F.col("sink") == "scored").select(*SCORED)


def read_scored(spark: SparkSession, out_root: str) -> DataFrame:
    """The answers written so far; ``sink`` tells scored from rejected requests."""
    return spark.read.schema("request_id bigint, site_code string, stroke_prediction int, stroke_risk double, "
                             "risk_tier string, errors array<string>, sink string").parquet(f"{out_root}/requests")


COUNTS = ["accepted", "rejected", "high", "medium", "low"]
HOURS = "hour_start timestamp, risk_sum double, batch long, " + ", ".join(f"{c} long" for c in COUNTS)


def hourly_risk(scored: DataFrame) -> DataFrame:
    """Requests per UTC hour of sending: accepted, rejected, by risk tier, and the sum of
    the accepted ones' risks."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600)
    tiers = [F.count_if(F.col("risk_tier") == t).alias(t.lower()) for t in ("High", "Medium", "Low")]
    return scored.groupBy(hour.alias("hour_start")).agg(
        F.count_if("valid").alias("accepted"), F.count_if(~F.col("valid")).alias("rejected"), *tiers,
        F.sum("stroke_risk").alias("risk_sum"))


def newest_hours(rows: DataFrame) -> DataFrame:
    """The row of each hour that the last batch to change it wrote."""
    newest = rows.groupBy("hour_start").agg(F.max_by(F.struct(*COUNTS, "risk_sum"), "batch").alias("now"))
    return newest.select("hour_start", "now.*")


def add_hours(scored: DataFrame, batch: int, table: str) -> None:
    """Append the hours of a batch's requests, marked with its number: their counts after the
    batches before it, plus its own."""
    new = hourly_risk(scored).withColumn("changed", F.lit(True))
    if batch > 0:
        before = scored.sparkSession.read.schema(HOURS).parquet(table).where(F.col("batch") < batch)
        new = new.unionByName(newest_hours(before).withColumn("changed", F.lit(False)))
    total = new.groupBy("hour_start").agg(F.max("changed").alias("changed"), *[
        F.sum(c).alias(c) for c in (*COUNTS, "risk_sum")])
    (total.where("changed").drop("changed").withColumn("batch", F.lit(batch).cast("long"))
     .coalesce(1).write.mode("append").parquet(table))


def stream_hourly_risk(spark: SparkSession, model, source: str, out_root: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Keep the hourly counts up to date as files of requests arrive in ``source``.

    Every batch adds the hours it changed, with its number, to the table below
    ``out_root``; a reader takes each hour's newest row.  A batch that is repeated after a
    failure adds the same rows again, which changes nothing.  Without a watermark no late
    request is dropped, so the state, which lies on disk, holds every request_id.  The counts
    themselves are kept in the table only.  Ends when everything available is counted; after a
    failure, a new call goes on from the checkpoint.  Returns the current counts."""
    table = f"{out_root}/hours"
    stream = (spark.readStream.schema(REQUEST_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    writer = (scored_requests(model, rq.validate(stream).dropDuplicates(["request_id"]))
              .writeStream.outputMode("append")
              .foreachBatch(lambda scored, batch: add_hours(scored, batch, table))
              .option("checkpointLocation", f"{out_root}/_checkpoints/hours")
              .trigger(availableNow=True))
    start_on_disk(spark, writer).awaitTermination()
    return read_hourly_risk(spark, table)


def read_hourly_risk(spark: SparkSession, table: str) -> DataFrame:
    """The newest row of each hour, with the accepted requests' mean risk."""
    return newest_hours(spark.read.schema(HOURS).parquet(table)).select("hour_start", *COUNTS, F.when(
        F.col("accepted") > 0, F.col("risk_sum") / F.col("accepted")).alias("mean_risk"))
