"""Which faults occur together: frequent itemset mining over few kinds of faults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk import storage


def _subsets(faults: Column) -> Column:
    """All non-empty subsets of an array, in the array's order."""
    numbers = F.sequence(F.lit(1), F.pow(F.lit(2), F.size(faults)).cast("int") - 1)
    numbers = F.when(F.size(faults) > 0, numbers).otherwise(F.array().cast("array<int>"))
    return F.transform(numbers, lambda n: F.filter(
        faults, lambda _, i: F.getbit(n, i) == 1))


def frequent_sets(rows: DataFrame, group: str, least_share: float = 0.001) -> DataFrame:
    """Sets of two or more ``faults`` (an array column) that at least ``least_share`` of a
    group's rows have: (group, faults, rows, share, lift).

    Equal rows are counted first, and faults that are rare on their own are left out, so only
    few short arrays are expanded into subsets.  Lift compares the share with that of
    independent faults."""
    kinds = storage.saved(rows.groupBy(group, F.array_sort(F.array_distinct("faults")).alias("faults"))
                          .agg(F.count("*").alias("rows")), "fault_kinds")
    totals = kinds.groupBy(group).agg(F.sum("rows").alias("total"))
    single = (kinds.select(group, F.explode("faults").alias("fault"), "rows").groupBy(group, "fault")
              .agg(F.sum("rows").alias("rows")).join(totals, group)
              .where(F.col("rows") >= least_share * F.col("total")))
    shares = storage.saved(single.groupBy(group).agg(F.first("total").alias("total"), F.map_from_entries(
        F.collect_list(F.struct("fault", F.col("rows") / F.col("total")))).alias("shares")), "fault_shares")
    common = kinds.join(F.broadcast(shares), group).withColumn(
        "faults", F.filter("faults", lambda f: F.map_contains_key("shares", f)))
    sets = (common.groupBy(group, "faults").agg(F.sum("rows").alias("rows"))
            .select(group, F.explode(_subsets(F.col("faults"))).alias("faults"), "rows")
            .where(F.size("faults") > 1).groupBy(group, "faults").agg(F.sum("rows").alias("rows")))
    expected = F.aggregate("faults", F.lit(1.0), lambda product, f: product * F.element_at("shares", f))
    return (sets.join(F.broadcast(shares), group).where(F.col("rows") >= least_share * F.col("total"))
            .select(group, "faults", "rows", (F.col("rows") / F.col("total")).alias("share"), expected.alias("alone"))
            .withColumn("lift", F.col("share") / F.col("alone")).drop("alone"))
