"""Ordered surrogate ids and last-row-per-key reduction without a
single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navspark.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def assign_sequential_ids(
    df: DataFrame, order_cols: Sequence[str | Column], id_col: str, start: int | Column = 0
) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... in ``order_cols`` order.

    The rows are range-partitioned and sorted, numbered inside each partition
    by ``monotonically_increasing_id`` (consecutive within a partition), and
    shifted by the row counts of the partitions before. The numbered rows are
    checkpointed first so that a recomputed task cannot renumber them. Only
    the per-partition counts, one row per partition, are broadcast.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order = list(order_cols)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftrightunsigned(F.col("_mid"), 33))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_off")
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (base + F.col("_off") + F.col("_idx") + 1).cast("bigint"))
        .drop("_mid", "_pid", "_idx", "_off")
    )


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (the last loaded).

    An aggregation of ``max_by(struct(all), struct(order))`` rather than a
    window, so partial aggregation runs before the shuffle and a key with
    many repeats is combined map-side instead of gathered in one task.
    """
    cols = df.columns
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    row = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(row, order_struct).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )
