"""Mixing sources of documents to target weights.

Each source gets a target number of words.  The ratio of target to size is its
repetition rate: a document is taken as often as the whole part of the rate
says, plus once more with the probability of the rest, drawn by a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.storage import saved
from tabrisk.llm.texts import column

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float,
                   most: float) -> DataFrame:
    """Target size of each source, from a table (source, size) with one row for each.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total`` times all sizes by them.  No target exceeds ``most`` times its source's
    size; what that leaves over is shared by weight among the others until none is
    above.  This level is found in closed form: sources are capped in the order of cap
    to weight for as long as their share would exceed the cap.  Adds ``target`` and
    ``rate``, the target over the size (0 for an empty source).
    """
    if total > most:
        raise ValueError("total must not exceed most")
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (turn % len(weights) + 1).cast("int"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    return (sizes.withColumn("weight", weight).withColumn("cap", F.col("size") * float(most))
            .withColumn("due", F.sum("size").over(everything) * float(total))
            .withColumn("share", (F.col("due") - F.coalesce(F.sum("cap").over(
                by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
                / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("capped", F.col("cap") <= F.col("share") * F.col("weight"))
            .withColumn("level", F.max(F.when(~F.col("capped"), F.col("share"))).over(everything))
            .withColumn("target", F.when(F.col("capped"), F.col("cap"))
                        .otherwise(F.least("cap", F.col("level") * F.col("weight"))))
            .withColumn("rate", F.when(F.col("size") > 0, F.col("target") / F.col("size"))
                        .otherwise(F.lit(0.0)))
            .select("source", "size", "target", "rate"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5,
                most: float = 2.0, seed: int = 42, key: str = "doc_id", text: str = "text",
                source: str = "source", keep: list[str] | None = None) -> DataFrame:
    """How often the mix takes each document.

    Returns a struct ``row`` of the columns ``keep`` (all of them by default) with
    ``size`` (words), ``source_size``, ``target`` (both of the document's source) and
    ``copies``.  A null text has size 0, null sources are one source, and rows with one
    key are drawn alike.  Draws depend on the seed and the key only, so reruns agree.
    """
    kept = docs.columns if keep is None else keep
    sized = docs.select(F.struct(*[column(c).alias(c) for c in kept]).alias("row"),
                        column(key).alias("key"), column(source).alias("source"),
                        word_count(column(text)).alias("size"))
    sources = docs.select(column(source).alias("source"), word_count(column(text)).alias("size"))
    targets = source_targets(sources.groupBy("source").agg(F.sum("size").alias("size")),
                             weights, total, most)
    # Read back from a table, its size is known: Spark broadcasts it only if it is small.
    targets = saved(targets.select(F.col("source").alias("of"), F.col("size").alias("source_size"),
                                   "target", "rate"), "mixing_targets")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("key")), 11) / F.lit(float(2**53))
    whole = F.floor("rate")
    return (sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", (whole + (draw < F.col("rate") - whole).cast("int")).cast("int"))
            .select("row", "size", "source_size", "target", "copies"))


def take_copies(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it is taken."""
    return (mixed.where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))
