"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one type, in any order and with repeats; links with a
    null end or from a node to itself are left out.  Returns (node, component) for
    each node that isn't the smallest of its component.

    Every round first hangs each node's larger neighbours, then its smaller ones, on
    its smallest neighbour.  Only minima are gathered per node, so a node with very
    many links is no bottleneck.  When a round changes nothing, each component is a
    star around its smallest node.
    """
    a, b = links.columns
    edges = saved(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(),
                  "links")
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()) != before:
        before = now
        both = edges.union(edges.select("other", "node"))
        least = both.groupBy("node").agg(F.min("other").alias("low")) \
            .select(F.col("node").alias("of"), F.least("node", "low").alias("low"))
        hung = (both.join(least, F.col("node") == F.col("of")).where("other > node")
                .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        low = hung.groupBy("node").agg(F.min("other").alias("low"))
        moved = (hung.join(low.withColumnRenamed("node", "of"), F.col("node") == F.col("of"))
                 .where("other != low").select(F.col("other").alias("node"), "low"))
        edges = saved(low.union(moved).toDF("node", "other").distinct(), "links")
    return edges.toDF("node", "component")
