"""Bursts of events per group: runs of events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk import storage

HOUR, MINUTE = 3_600_000_000, 60_000_000


def bursts(events: DataFrame, group: str, at: str, key: str, pause_minutes: int = 30) -> DataFrame:
    """(group, started_at, ended_at, keys, events, peak_per_minute) of each burst.

    An event at most ``pause_minutes`` after the one before it belongs to the same burst.  The peak
    is the largest number of events that lie less than a minute apart.

    Every group is cut into hours, so a busy one is spread over tasks.  An hour also sees
    the last minute before it, for the peak.  Its bursts are then joined with those of the
    hours around it, of which there are few.  ``pause_minutes`` must be at least 1."""
    time = F.unix_micros(at)
    hour = F.floor(time / HOUR).cast("long")
    into = F.when(F.pmod(time, F.lit(HOUR)) >= HOUR - MINUTE, F.array(hour, hour + 1)).otherwise(F.array(hour))
    seen = events.select(group, key, at, time.alias("time"), hour.alias("of"), F.explode(into).alias("hour"))
    order = Window.partitionBy(group, "hour").orderBy("time")
    pause = pause_minutes * MINUTE
    marked = (seen.withColumn("dense", F.count("*").over(order.rangeBetween(1 - MINUTE, 0)))
              .where(F.col("of") == F.col("hour"))
              .withColumn("new", (F.col("time") - F.lag("time").over(order) > pause).cast("int"))
              .withColumn("part", F.coalesce(F.sum("new").over(order), F.lit(0))))
    marked = storage.saved(marked.select(group, key, at, "time", "hour", "part", "dense"), "hourly_bursts")
    parts = marked.groupBy(group, "hour", "part").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    along = Window.partitionBy(group).orderBy("first")
    joined = (parts.withColumn("new", (F.col("first") - F.lag("last").over(along) > pause).cast("int"))
              .withColumn("burst", F.coalesce(F.sum("new").over(along), F.lit(0))))
    return (marked.join(storage.saved(joined.select(group, "hour", "part", "burst"), "joined_bursts"),
                        [group, "hour", "part"])
            .groupBy(group, "burst").agg(
                F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count_distinct(key).alias("keys"),
                F.count("*").alias("events"), F.max("dense").alias("peak_per_minute")).drop("burst"))
