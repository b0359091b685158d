"""Ranks within groups that may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navspark.session import checkpoint_dir


def value_ranks(df: DataFrame, group: str, value: str) -> DataFrame:
    """Rank of each distinct ``value`` in its ``group``, highest first, and the group's number of rows.

    Returns ``group``, ``value``, ``rank`` and ``peers``; rows in which either is
    NULL don't count. Equal values share the better rank and the next one is
    skipped. Values are counted, dealt out in order and ranked inside their
    partition; what stands before a partition is added from its totals. So
    a large group is ranked by many tasks. The counted values are checkpointed, since a task that is run
    again must not deal them out anew.
    """
    checkpoint_dir(df.sparkSession)
    counted = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("_n"))
    dealt = counted.repartitionByRange(F.col(group), F.col(value).desc()).withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = dealt.groupBy(group, "_part").agg(F.sum("_n").alias("_n"))
    above = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group, "_part", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"), F.sum("_n").over(Window.partitionBy(group)).alias("peers"))
    better = Window.partitionBy(group, "_part").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = dealt.withColumn("_better", F.coalesce(F.sum("_n").over(better), F.lit(0))).join(totals, [group, "_part"])
    return ranked.select(group, value, (F.col("_above") + F.col("_better") + 1).alias("rank"), "peers")
