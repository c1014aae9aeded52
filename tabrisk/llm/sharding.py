"""Placing documents in shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone.  No ring
table is kept, and when a shard is appended, only the rows that move into the
new shard move at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.numbering import number_rows
from tabrisk.llm.texts import column

_USUAL_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a key.

    A key starts in shard 0 and jumps ahead by draws that depend on the key and the
    number of the jump only; it stays where the next jump would leave the range.
    About ln(shards) jumps are made.  A key that isn't at rest after the usual number
    of jumps is followed to its end.  Null keys share one shard.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(2**53))
        ahead = F.floor(F.least((at["next"] + 1) / draw, F.lit(float(shards)))).cast("long")
        return F.when(at["next"] < shards,
                      F.struct(at["next"].alias("shard"), ahead.alias("next"))).otherwise(at)

    def follow(jumps: int, end) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, jump, end)

    whole = lambda: follow(shards, lambda at: at["shard"])
    if shards <= _USUAL_JUMPS:
        return whole().cast("int")
    return follow(_USUAL_JUMPS, lambda at: F.when(at["next"] >= shards, at["shard"])
                  .otherwise(whole())).cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", name: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row in column ``name``, which replaces a column
    of that name.  Nothing is shuffled; an empty table stays empty."""
    return docs.withColumn(name, jump_shard(column(key), shards))


def shard_layout(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each document goes: its shard and its slot there, and its shard if one
    more were appended.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``law``, ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard``.
    A null text counts as empty.  Repeated rows get slots of their own.
    """
    body = F.coalesce(column(text).cast("string"), F.lit(""))
    rows = docs.select(column(key).alias("_key"),
                       (F.octet_length(body) + 16).cast("long").alias("size"),
                       F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"))
    placed = (rows.withColumn("law", F.lit("key"))
              .withColumn("shard", jump_shard(F.col("_key"), shards)))
    return (number_rows(placed, "shard", ["_key", "text_crc32", "size"], "slot")
            .withColumn("grown_shard", jump_shard(F.col("_key"), shards + 1))
            .withColumnRenamed("_key", key)
            .select(column(key), "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
