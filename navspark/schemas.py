"""Schemas and logical keys of the warehouse tables and landed inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

NAV = DecimalType(10, 4)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


MUTUAL_FUND_COMPANY = _s(
    ("company_id", LongType()), ("company_name", StringType()), ("created_at", TimestampNTZType())
)
MUTUAL_FUND_SCHEME = _s(
    ("scheme_id", LongType()),
    ("scheme_code", LongType()),
    ("scheme_name", StringType()),
    ("scheme_type", StringType()),
    ("company_id", LongType()),
    ("created_at", TimestampNTZType()),
)
NAV_BASE = _s(
    ("nav_id", LongType()),
    ("scheme_code", LongType()),
    ("nav_date", DateType()),
    ("nav", NAV),
    ("repurchase_price", NAV),
    ("sale_price", NAV),
    ("amc_code", LongType()),
    ("created_at", TimestampNTZType()),
)
RETURN_COLUMNS = _s(("growth_from_start_pct", DoubleType()), ("day_return_pct", DoubleType()))
NAV_WITH_RETURNS = StructType(NAV_BASE.fields + RETURN_COLUMNS.fields)
SCHEME_BENCHMARK_MAPPING = _s(("scheme_code", LongType()), ("benchmark_id", LongType()))
BENCHMARK_INDEX = _s(
    ("benchmark_id", LongType()),
    ("benchmark_name", StringType()),
    ("ticker", StringType()),
    ("created_at", TimestampNTZType()),
)
BENCHMARK_HISTORY_BASE = _s(
    ("history_id", LongType()),
    ("benchmark_id", LongType()),
    ("index_date", DateType()),
    ("index_value", DoubleType()),
    ("created_at", TimestampNTZType()),
)
BENCHMARK_GROWTH_COLUMN = _s(("growth_from_start_pct", DoubleType()))
BENCHMARK_HISTORY = StructType(BENCHMARK_HISTORY_BASE.fields + BENCHMARK_GROWTH_COLUMN.fields)
ETL_AUDIT = _s(
    ("table_name", StringType()),
    ("file_name", StringType()),
    ("rows_inserted", LongType()),
    ("load_timestamp", TimestampNTZType()),
)
INDEX_BARS = _s(("bar_id", LongType()), ("ticker", StringType()), ("bar_date", StringType()), ("close", DoubleType()))
INDEX_QUOTES = _s(
    ("quote_id", LongType()),
    ("requested", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("body", StringType()),
)
FEED_LINES = _s(("path", StringType()), ("line_no", LongType()), ("line", StringType()))

# Parsed NAV batch, the hand-off from every feed parser to the upserts.
NAV_BATCH = _s(
    ("scheme_code", LongType()),
    ("nav_date", DateType()),
    ("nav", NAV),
    ("repurchase_price", NAV),
    ("sale_price", NAV),
    ("amc_code", LongType()),
)

TABLES: dict[str, StructType] = {
    "mutual_fund_company": MUTUAL_FUND_COMPANY,
    "mutual_fund_scheme": MUTUAL_FUND_SCHEME,
    "nav_history": NAV_BASE,
    "current_nav": NAV_BASE,
    "scheme_benchmark_mapping": SCHEME_BENCHMARK_MAPPING,
    "benchmark_index": BENCHMARK_INDEX,
    "benchmark_history": BENCHMARK_HISTORY_BASE,
    "etl_audit": ETL_AUDIT,
    "index_bars": INDEX_BARS,
    "index_quotes": INDEX_QUOTES,
    "nav_feed_lines": FEED_LINES,
}

# The seven warehouse tables the export and count reports cover, in order.
WAREHOUSE_TABLES = (
    "mutual_fund_company",
    "mutual_fund_scheme",
    "nav_history",
    "current_nav",
    "scheme_benchmark_mapping",
    "benchmark_index",
    "benchmark_history",
)

NAV_KEY = ("scheme_code", "nav_date")
BENCHMARK_HISTORY_KEY = ("benchmark_id", "index_date")
