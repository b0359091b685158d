"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navspark.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and links
    of an id to itself do not matter. Returns ``id`` and ``component``, one
    row per id that occurs. An empty table gives an empty result.

    Every round hangs each id's larger neighbours, then its smaller ones, on
    the smallest id among them, until all links are stars. The rounds grow
    with the logarithm of the longest chain. The smallest neighbour comes from
    an aggregation that combines before it shuffles, and goes back by a join
    whose large partitions can be split, so an id with very many links never
    fills one task.
    """
    forward = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = stored(forward, "links")
    before = _fingerprint(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    ids = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return ids.unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("u", "v")), F.lit(0)), F.coalesce(F.sum(F.col("v").cast("decimal(38,0)")), F.lit(0))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every id's larger neighbours to the smallest id among itself and its neighbours."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every id and its smaller neighbours to the smallest of them. ``u > v`` holds in and out."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    hung = edges.join(least, "u").where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return hung.unionByName(least.select("u", F.col("least").alias("v"))).distinct()
