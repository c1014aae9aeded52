"""Resolving "not modified" records of web archives.

A crawler that gets a 304 answer stores a revisit record without a body.  The
body is that of the latest earlier full response for the same URL, provided that
the validators agree; its headers are brought up to date with those of the revisit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.storage import saved

# Fields of a 304 answer that describe the message itself or the missing body.
# They must not replace those of the stored response.
KEPT_FIELDS = ("connection", "content-encoding", "content-length", "content-range", "content-type",
               "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-connection",
               "te", "trailer", "transfer-encoding", "upgrade")
_URL = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?"


def canonical_url(url: Column) -> Column:
    """The URL with scheme and host in lower case, and without a default port, a fragment,
    an empty query or tracking parameters.  What isn't an absolute URL is only trimmed."""
    url = F.trim(url)
    scheme = F.lower(F.regexp_extract(url, _URL, 1))
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _URL, 2)), r":$", "")
    port = F.when(scheme == "http", ":80").when(scheme == "https", ":443").otherwise(":")
    host = F.when(F.endswith(host, port), F.regexp_replace(host, r":\d+$", "")).otherwise(host)
    path = F.regexp_extract(url, _URL, 3)
    query = F.regexp_replace(F.regexp_extract(url, _URL, 4), r"(?<=[?&])utm_[^&]*(&|$)", "")
    return F.when(scheme == "", url).otherwise(F.concat(
        scheme, F.lit("://"), host, F.when(path == "", "/").otherwise(path),
        F.regexp_replace(query, r"[?&]+$", "")))


def header_map(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ in case only, the last one counts."""
    fields = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]), e["value"]))
    last = F.filter(fields, lambda e, i: ~F.exists(
        F.slice(fields, i + 2, F.size(fields)), lambda later: later["col1"] == e["col1"]))
    return F.coalesce(F.map_from_entries(last), F.map_from_arrays(
        F.array().cast("array<string>"), F.array().cast("array<string>")))


def _agree(revisit: Column, response: Column) -> Column:
    """Whether the validators allow the response.  ETags are compared weakly; the date of
    the last change counts only where an ETag is missing; without both, nothing objects."""
    tag = lambda h: F.regexp_replace(F.try_element_at(h, F.lit("etag")), r"^\s*W/", "")
    date = lambda h: F.try_element_at(h, F.lit("last-modified"))
    return F.coalesce(tag(revisit) == tag(response), date(revisit) == date(response), F.lit(True))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit with the body of the full response behind it.

    ``records`` has record_id, kind (``response`` or ``revisit``), url, captured_at, headers
    (map of text) and payload; other columns and kinds are left out.  Returns for each
    revisit: record_id, ``url`` (canonical), captured_at, ``outcome`` (``resolved``,
    ``changed`` if the validators disagree, or ``missing`` without an earlier response),
    ``response_id``, ``headers`` (merged) and ``payload``; the last three are null
    unless it is resolved.  Of responses captured at one time the one of largest id counts.
    Revisits without a URL or a time are missing; a null payload counts as empty.

    All records are put in order of URL and time and cut into parts of equal size, wherever
    that falls within a URL.  Each part is searched on its own and takes over the last
    response of the parts before it, so no URL is too large for a task.  Bodies are joined
    afterwards, by part too: one that very many revisits share is sent once to each part.
    """
    full = F.col("kind") == "response"
    ordered = (records.where(F.col("kind").isin("response", "revisit"))
               .select("record_id", full.alias("is_full"), canonical_url(F.col("url")).alias("url"),
                       "captured_at", header_map(F.col("headers")).alias("headers"),
                       F.when(full, F.coalesce("payload", F.lit("").cast(records.schema["payload"].dataType)))
                       .alias("payload"))
               .where("not is_full or (url is not null and captured_at is not null)"))
    order = ["url", "captured_at", "is_full", "record_id"]
    placed = saved(ordered.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
                   .withColumn("place", F.monotonically_increasing_id()), "captures")
    response = F.when(F.col("is_full"), F.struct("url", "record_id", "headers", "place"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    ends = placed.groupBy("part").agg(F.max_by(response, F.when(F.col("is_full"), F.struct(
        "url", "captured_at", "record_id", "place"))).alias("end"))
    carried = ends.select(F.col("part").alias("of"), F.last("end", True).over(
        before(Window.orderBy("part"))).alias("carried"))
    found = (placed.withColumn("found", F.last(response, True).over(
                before(Window.partitionBy("part").orderBy(*order))))
             .where("not is_full").join(carried, F.col("part") == F.col("of"))
             .withColumn("found", F.coalesce("found", "carried")))
    seen = F.coalesce((F.col("found.url") == F.col("url")) & F.col("captured_at").isNotNull(), F.lit(False))
    outcome = F.when(~seen, "missing").when(_agree(F.col("headers"), F.col("found.headers")), "resolved") \
        .otherwise("changed")
    new = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_FIELDS))
    old = F.map_filter("found.headers", lambda name, _: ~F.map_contains_key(new, name))
    resolved = F.col("outcome") == "resolved"
    answers = found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome",
        F.when(resolved, F.col("found.record_id")).alias("response_id"),
        F.when(resolved, F.map_concat(old, new)).alias("headers"),
        F.col("part").alias("in_part"), F.when(resolved, F.col("found.place")).alias("body"))
    bodies = placed.where("is_full").select("part", "place", "payload")
    lent = carried.select("of", F.col("carried.place").alias("lent")).where("lent is not null")
    bodies = bodies.union(bodies.join(F.broadcast(lent), F.col("place") == F.col("lent"))
                          .select("of", "place", "payload"))
    return (answers.join(bodies, (F.col("in_part") == F.col("part")) & (F.col("body") == F.col("place")), "left")
            .select("record_id", "url", "captured_at", "outcome", "response_id", "headers", "payload"))
