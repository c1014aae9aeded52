"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``.

    A group is dealt into as many blocks as there are shuffle partitions, by a hash
    of ``order``.  Blocks are numbered on their own and shifted by the sizes of the
    blocks before them, so no task needs a whole group.  Rows that are equal in
    ``order`` are numbered in any order.
    """
    blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_block").agg(F.count("*").alias("_size"))
              .select(F.col(group).alias("_group"), F.col("_block").alias("_of"),
                      F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order))
    return (dealt.withColumn("_row", within)
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_of")))
            .withColumn(name, (F.col("_start") + F.col("_row") - 1).cast("long"))
            .drop("_block", "_group", "_of", "_start", "_row"))
