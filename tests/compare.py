"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "mutual_fund_company",
    "mutual_fund_scheme",
    "nav_history",
    "current_nav",
    "scheme_benchmark_mapping",
    "benchmark_index",
    "benchmark_history",
    "index_bars",
    "index_quotes",
    "nav_feed_lines",
)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.0001")) if v == v else "NaN"
    return v


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df: DataFrame, tables_dir: str, sql: str) -> None:
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in duckdb_rows(tables_dir, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
