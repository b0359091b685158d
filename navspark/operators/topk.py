"""Exact top-k per group that stays exact and parallel when one group is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_col: str,
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k in ``order`` within each group, as ``rank_col``.

    ``order`` must be a total order (end with a unique column). Each group is
    first split into ``buckets`` sub-groups by a hash of ``salt_col`` and cut
    to its top k there; the group's top k is always among those candidates,
    so the final ranking sorts at most ``k * buckets`` rows per group.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    cand = df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (
        cand.withColumn(rank_col, F.row_number().over(w2).cast("int"))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_r")
    )
