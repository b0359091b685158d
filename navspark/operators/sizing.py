"""Broadcasts and shuffles that are planned by a counted size.

Dimension lookups (benchmarks, seeds, a benchmark's ids) are a handful of
rows, but they come from tables that nothing stops from growing. ``small``
counts at most ``max_rows + 1`` rows of the side (a bounded job that stops
early) and adds the broadcast hint only when the side fits; a larger side is
returned unchanged, so the join falls back to a shuffle join and AQE may
still pick a broadcast from runtime statistics.

``spread`` shuffles a large table by key into as many parts as its rows need.
Left to itself, Spark merges shuffled parts by their compressed size, and a few
million short rows that compress well would then be held by one task at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 100_000
ROWS_PER_TASK = 200_000


def fits(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if fits(df, max_rows) else df


def parts_for(df: DataFrame) -> int:
    """Parts of about ``ROWS_PER_TASK`` rows that ``df`` makes; at least one."""
    return max(1, -(-df.count() // ROWS_PER_TASK))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` so that a task's memory doesn't grow with the table. Rows of a key stay together."""
    return df.repartition(parts_for(df), *keys)
