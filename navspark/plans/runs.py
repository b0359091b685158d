"""Runnable reports and jobs over a folder of exported tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<table>.parquet`` per table, and returns its result as a DataFrame.
Read-only reports plan straight over the files. Jobs that write do so in a
fresh table store under the session's checkpoint folder, which reads from the
files all that it hasn't changed, and return what the job's caller would read
back. Keyword arguments carry the run settings; their defaults are the
business dates of the current landed drop (warehouse loaded to 2025-12-19,
feeds landed for 2025-12-15 to 2025-12-31, the full listing of 2025-12-22).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navspark import schemas
from navspark.operators import benchmarks as bm
from navspark.operators import dimensions as dim
from navspark.operators import feeds, fit, investing, restatement, scorecard
from navspark.operators import maintenance as mt
from navspark.operators import performance as pf
from navspark.operators import reports as rp
from navspark.operators import risk
from navspark.operators import returns as rt
from navspark.operators.ids import assign_sequential_ids, keep_last
from navspark.operators.sizing import small
from navspark.plans import jobs
from navspark.session import new_run_dir
from navspark.sources.export import export_tables as _export_tables
from navspark.sources.feeds import (
    DATED_PREFIX,
    HISTORY_PREFIX,
    LATEST_PREFIX,
    dated_feed_date,
    file_name,
    latest_folder_date,
    under,
)
from navspark.sources.jdbc import append_jdbc
from navspark.sources.published import publish, read_published
from navspark.sources.tables import TableStore, read_table

LISTING_DAY = date(2025, 12, 22)
LOADED_TO = date(2025, 12, 19)
YEAR_BEFORE = date(2024, 12, 19)
LAST_LANDED = date(2025, 12, 31)
CATCH_UP_START = date(2025, 12, 1)
RELOAD_START = date(2025, 12, 22)
REPORTS_FROM, REPORTS_TO = date(2024, 1, 31), date(2025, 11, 30)
AUDIT_TS = datetime(2025, 12, 22, 6, 0, 0)
SEEDS_DAILY = (("NIFTY 50", "N50.IX"), ("BSE Sensex", "SNSX.IX"))
SEEDS_WITH_NEXT = (("NIFTY 50", "N50.IX"), ("BSE Sensex", "SNSX.IX"), ("NIFTY Next 50", "NXT50.IX"))
LOOKUP_NAMES = ("NIFTY 50", "BSE Sensex", "NIFTY Next 50", "NIFTY Smallcap 100")

NAV_OUT = ["scheme_code", "nav_date", "nav", "repurchase_price", "sale_price", "amc_code"]


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _listing(as_of: date) -> str:
    return f"{LATEST_PREFIX}{as_of.isoformat()}/"


def _store(spark: SparkSession, tables_dir: str, purpose: str, grain: str = "month") -> TableStore:
    """A fresh store on top of the exported tables, which stay as they are."""
    return TableStore(spark, new_run_dir(spark, purpose), grain=grain, base=tables_dir)


# ------------------------------------------------------------ feed reports


def tag_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.tag_lines(_t(spark, tables_dir, "nav_feed_lines"))


def profile_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts per file; sample lines of each file are left as the report's ``samples``."""
    lines = _t(spark, tables_dir, "nav_feed_lines")
    jobs.publish_report(new_run_dir(spark, "profile_feed"), "profile_feed", samples=feeds.profile_samples(lines))
    return feeds.profile_feed(lines)


def history_folder_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.history_folder_files(under(_t(spark, tables_dir, "nav_feed_lines"), HISTORY_PREFIX))


def dated_feed_files(spark: SparkSession, tables_dir: str, start: date = date(2025, 12, 15), end: date = LAST_LANDED) -> DataFrame:
    return rp.dated_feed_files(under(_t(spark, tables_dir, "nav_feed_lines"), DATED_PREFIX), start, end)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.rejected_history_lines(under(_t(spark, tables_dir, "nav_feed_lines"), HISTORY_PREFIX))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.load_summary(under(_t(spark, tables_dir, "nav_feed_lines"), HISTORY_PREFIX))


# ------------------------------------------------------------------ parsers


def _parse(spark: SparkSession, tables_dir: str, prefix: str, d: feeds.Dialect, cols: list[str], amc=0) -> DataFrame:
    lines = under(_t(spark, tables_dir, "nav_feed_lines"), prefix)
    return feeds.parse_nav(lines, d, amc_code=amc).select(*cols)


def parse_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse(spark, tables_dir, LATEST_PREFIX, feeds.SNAPSHOT, ["path", "line_no", "scheme_code", "scheme_name", "nav_date", "nav"])


_NAMED = ["path", "line_no", "scheme_code", "scheme_name", "nav_date", "nav", "repurchase_price", "sale_price", "amc_code"]
_UNNAMED = ["path", "line_no", "scheme_code", "nav_date", "nav", "repurchase_price", "sale_price", "amc_code"]


def parse_nav_daily_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse(spark, tables_dir, LATEST_PREFIX, feeds.DAILY_CSV, _NAMED)


def parse_nav_daily_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse(spark, tables_dir, LATEST_PREFIX, feeds.DAILY_SPLIT, _NAMED)


def parse_nav_backfill(spark: SparkSession, tables_dir: str, as_of: date = LAST_LANDED, days: int = 10) -> DataFrame:
    return feeds.in_window(_parse(spark, tables_dir, LATEST_PREFIX, feeds.BACKFILL, _UNNAMED), as_of, days)


def _history(spark: SparkSession, tables_dir: str, d: feeds.Dialect, cols: list[str]) -> DataFrame:
    lines = under(_t(spark, tables_dir, "nav_feed_lines"), HISTORY_PREFIX)
    return feeds.parse_history(lines, d).select(*cols)


def parse_nav_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, feeds.HISTORY, _UNNAMED)


def parse_nav_history_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, feeds.HISTORY_LENIENT, _NAMED)


def parse_nav_history_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir, feeds.HISTORY_STRICT, _NAMED)


def parse_nav_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _t(spark, tables_dir, "nav_feed_lines")
    return feeds.parse_nav(lines, feeds.AUTO, amc_code=0).select(
        "path", "line_no", "scheme_code", "scheme_name", "nav_date", "nav", "repurchase_price", "sale_price"
    )


def parse_sectioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = under(_t(spark, tables_dir, "nav_feed_lines"), DATED_PREFIX)
    fd = dated_feed_date(file_name(F.col("path")))
    return feeds.parse_sectioned(lines.where(fd.isNotNull()), fd)


def extract_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim.extract_companies(under(_t(spark, tables_dir, "nav_feed_lines"), LATEST_PREFIX))


def extract_schemes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim.extract_schemes(under(_t(spark, tables_dir, "nav_feed_lines"), LATEST_PREFIX))


def attach_company_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    schemes = dim.extract_schemes(under(_t(spark, tables_dir, "nav_feed_lines"), LATEST_PREFIX), over_categories=True)
    return dim.attach_company_id(schemes, _t(spark, tables_dir, "mutual_fund_company")).select(
        "path", "line_no", "scheme_code", "company_id"
    )


# ------------------------------------------------------------ dimensions


def classify_schemes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim.classify_schemes(_t(spark, tables_dir, "mutual_fund_scheme"))


def map_schemes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim.map_schemes(_t(spark, tables_dir, "mutual_fund_scheme"), _t(spark, tables_dir, "benchmark_index"))


def mapping_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim.mapping_coverage(_t(spark, tables_dir, "mutual_fund_scheme"), _t(spark, tables_dir, "benchmark_index"))


def unmapped_schemes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim.unmapped_schemes(_t(spark, tables_dir, "mutual_fund_scheme"), _t(spark, tables_dir, "benchmark_index"))


def mapping_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim.mapping_drift(
        _t(spark, tables_dir, "mutual_fund_scheme"),
        _t(spark, tables_dir, "benchmark_index"),
        _t(spark, tables_dir, "scheme_benchmark_mapping"),
    )


def new_mapping_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim.new_mapping_keys(
        _t(spark, tables_dir, "mutual_fund_scheme"),
        _t(spark, tables_dir, "benchmark_index"),
        _t(spark, tables_dir, "scheme_benchmark_mapping"),
    )


def lookup_benchmarks(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = LOOKUP_NAMES) -> DataFrame:
    return dim.lookup_benchmarks(_t(spark, tables_dir, "benchmark_index"), names, required=(jobs.DAILY_BENCHMARK,))


def list_schemes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim.list_schemes(_t(spark, tables_dir, "mutual_fund_scheme"))


def dedupe_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim.dedupe_companies(_t(spark, tables_dir, "mutual_fund_company"))


def scheme_dimension_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim.scheme_dimension_conflicts(_t(spark, tables_dir, "mutual_fund_scheme"))


def assign_company_ids(spark: SparkSession, tables_dir: str, ts: datetime = AUDIT_TS) -> DataFrame:
    store = _store(spark, tables_dir, "assign_company_ids")
    lines = under(_t(spark, tables_dir, "nav_feed_lines"), LATEST_PREFIX)
    rows = dim.assign_company_ids(lines, store.read("mutual_fund_company"), F.lit(ts)).checkpoint(eager=True)
    store.replace("mutual_fund_company", rows)
    return store.read("mutual_fund_company").select("company_id", "company_name")


def load_dimensions(spark: SparkSession, tables_dir: str, as_of: date = LISTING_DAY) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "load_dimensions"))
    out = jobs.load_dimensions(store, _t(spark, tables_dir, "nav_feed_lines"), _listing(as_of))
    return out.select("scheme_code", "scheme_name", "scheme_type", "company_name")


def refresh_mapping(spark: SparkSession, tables_dir: str, ts: datetime = AUDIT_TS) -> DataFrame:
    store = _store(spark, tables_dir, "refresh_mapping")
    jobs.refresh_mapping(store, ts=ts)
    return store.read("scheme_benchmark_mapping")


def append_audit(spark: SparkSession, tables_dir: str, ts: datetime = AUDIT_TS) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "append_audit"))
    cov = dim.mapping_coverage(_t(spark, tables_dir, "mutual_fund_scheme"), _t(spark, tables_dir, "benchmark_index")).first()
    jobs.append_audit(store, "scheme_benchmark_mapping", "refresh_mapping", cov["mapped"], ts)
    return store.read("etl_audit")


# ------------------------------------------------------------------ returns


def recompute_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.recompute_returns(_t(spark, tables_dir, "nav_history"))


def benchmark_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.benchmark_growth(_t(spark, tables_dir, "benchmark_history"))


def target_date(spark: SparkSession, tables_dir: str, as_of: date = LISTING_DAY) -> DataFrame:
    return rp.target_date(_t(spark, tables_dir, "current_nav"), as_of)


def fill_returns(spark: SparkSession, tables_dir: str, as_of: date = LISTING_DAY) -> DataFrame:
    store = _store(spark, tables_dir, "fill_returns", grain="day")
    jobs.ensure_return_columns(store)
    t = jobs.target_date(store, as_of)
    jobs.fill_returns_on(store, t)
    return store.read("nav_history", store.parts_of(spark.range(1).select(F.lit(t).alias("nav_date")))).where(
        F.col("nav_date") == F.lit(t)
    ).select("nav_id", "scheme_code", "nav_date", "growth_from_start_pct", "day_return_pct")


def mirror_returns(spark: SparkSession, tables_dir: str, as_of: date = LISTING_DAY) -> DataFrame:
    cur = _t(spark, tables_dir, "current_nav")
    t = rp.target_date_value(cur, as_of)
    return rt.mirror_returns(_t(spark, tables_dir, "nav_history"), cur, F.lit(t)).select(
        "nav_id", "scheme_code", "nav_date", "growth_from_start_pct", "day_return_pct"
    )


def catch_up_returns(spark: SparkSession, tables_dir: str, start: date = CATCH_UP_START, end: date = LOADED_TO) -> DataFrame:
    store = _store(spark, tables_dir, "catch_up_returns")
    jobs.ensure_return_columns(store)
    hist = store.read("nav_history")
    filled = rt.catch_up_returns(hist, start, end)
    months = store.parts_of(filled)
    rest = store.read("nav_history", months).where(~F.col("nav_date").between(F.lit(start), F.lit(end)))
    store.overwrite_partitions("nav_history", rest.unionByName(filled))
    out = store.read("nav_history", months).where(F.col("nav_date").between(F.lit(start), F.lit(end)))
    return keep_last(
        out.select("nav_id", "scheme_code", "nav_date", "growth_from_start_pct", "day_return_pct"),
        ["scheme_code", "nav_date"],
        ["nav_id"],
    ).select("scheme_code", "nav_date", "growth_from_start_pct", "day_return_pct")


def fill_benchmark_growth(spark: SparkSession, tables_dir: str, as_of: date = LISTING_DAY) -> DataFrame:
    store = _store(spark, tables_dir, "fill_benchmark_growth")
    jobs.ensure_return_columns(store)
    ids = dim.benchmark_id_for(store.read("benchmark_index"), jobs.DAILY_BENCHMARK)
    t = jobs.target_date(store, as_of)
    jobs.fill_benchmark_growth_on(store, ids, t)
    return (
        store.read("benchmark_history")
        .join(ids, "benchmark_id", "left_semi")
        .where(F.col("index_date") == F.lit(t))
        .select("history_id", "benchmark_id", "index_date", "growth_from_start_pct")
    )


def compare_to_benchmark(spark: SparkSession, tables_dir: str, as_of: date = LOADED_TO) -> DataFrame:
    return rt.compare_to_benchmark(
        _t(spark, tables_dir, "nav_history"),
        _t(spark, tables_dir, "mutual_fund_scheme"),
        _t(spark, tables_dir, "scheme_benchmark_mapping"),
        _t(spark, tables_dir, "benchmark_history"),
        F.lit(as_of),
    )


def growth_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.growth_comparison(
        _t(spark, tables_dir, "nav_history"), _t(spark, tables_dir, "scheme_benchmark_mapping"), _t(spark, tables_dir, "benchmark_history")
    )


def top_funds_vs_benchmark(spark: SparkSession, tables_dir: str, as_of: date = LOADED_TO) -> DataFrame:
    return rt.top_funds_vs_benchmark(
        _t(spark, tables_dir, "nav_history"),
        _t(spark, tables_dir, "scheme_benchmark_mapping"),
        _t(spark, tables_dir, "benchmark_history"),
        F.lit(as_of),
    )


def trailing_period_returns(spark: SparkSession, tables_dir: str, as_of: date = LOADED_TO) -> DataFrame:
    return rt.trailing_period_returns(_t(spark, tables_dir, "nav_history"), as_of)


# ------------------------------------------------------------------ reports


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.max_drawdown(_t(spark, tables_dir, "nav_history"))


def benchmark_day_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.benchmark_day_returns(_t(spark, tables_dir, "benchmark_history"))


def tracking_error(spark: SparkSession, tables_dir: str, as_of: date = LOADED_TO, months: int = 12) -> DataFrame:
    return risk.tracking_error(
        _t(spark, tables_dir, "nav_history"),
        _t(spark, tables_dir, "scheme_benchmark_mapping"),
        _t(spark, tables_dir, "benchmark_history"),
        as_of,
        months,
    )


def category_returns(spark: SparkSession, tables_dir: str, as_of: date = LOADED_TO, months: int = 12) -> DataFrame:
    return risk.category_returns(
        _t(spark, tables_dir, "nav_history"), _t(spark, tables_dir, "mutual_fund_scheme"), as_of, months
    )


def _compared(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [_t(spark, tables_dir, name) for name in ("nav_history", "scheme_benchmark_mapping", "benchmark_history")]


def rolling_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.rolling_returns(_t(spark, tables_dir, "nav_history"))


def capture_ratios(spark: SparkSession, tables_dir: str, start: date = YEAR_BEFORE, end: date = LOADED_TO) -> DataFrame:
    return pf.capture_ratios(*_compared(spark, tables_dir), start, end)


def benchmark_beat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.benchmark_beat_rate(*_compared(spark, tables_dir))


def direct_vs_regular(spark: SparkSession, tables_dir: str, as_of: date = LOADED_TO, start: date = YEAR_BEFORE) -> DataFrame:
    return pf.direct_vs_regular(_t(spark, tables_dir, "nav_history"), _t(spark, tables_dir, "mutual_fund_scheme"), as_of, start)


def sip_returns(spark: SparkSession, tables_dir: str, as_of: date = LOADED_TO) -> DataFrame:
    return investing.sip_returns(_t(spark, tables_dir, "nav_history"), as_of)


def restated_returns(spark: SparkSession, tables_dir: str, first: date = REPORTS_FROM, last: date = REPORTS_TO) -> DataFrame:
    return restatement.restated_returns(_t(spark, tables_dir, "nav_history"), restatement.month_ends(first, last))


def best_fit_benchmark(spark: SparkSession, tables_dir: str, start: date = YEAR_BEFORE, end: date = LOADED_TO) -> DataFrame:
    nav, mapping, bench = _compared(spark, tables_dir)
    return fit.best_fit_benchmark(nav, bench, mapping, start, end)


def fund_scorecard(spark: SparkSession, tables_dir: str, as_of: date = LOADED_TO) -> DataFrame:
    path = new_run_dir(spark, "fund_scorecard")
    tables = [_t(spark, tables_dir, n) for n in ("nav_history", "mutual_fund_scheme", "mutual_fund_company")]
    publish(scorecard.fund_scorecard(*tables, as_of), path)
    return read_published(spark, path)


def isin_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dim.isin_directory(_t(spark, tables_dir, "nav_feed_lines"))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.table_counts({n: _t(spark, tables_dir, n) for n in schemas.WAREHOUSE_TABLES})


def rows_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.rows_by_date(_t(spark, tables_dir, "nav_history"))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.distinct_counts(_t(spark, tables_dir, "nav_history"))


def amc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.amc_summary(_t(spark, tables_dir, "nav_history"))


def approx_schemes_per_amc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.approx_schemes_per_amc(_t(spark, tables_dir, "nav_history"))


def day_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.day_return_quantiles(_t(spark, tables_dir, "nav_history"))


def nav_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.nav_gaps(_t(spark, tables_dir, "nav_history"))


def stale_schemes(spark: SparkSession, tables_dir: str, as_of: date = LOADED_TO) -> DataFrame:
    return rp.stale_schemes(_t(spark, tables_dir, "mutual_fund_scheme"), _t(spark, tables_dir, "nav_history"), as_of)


def duplicate_nav_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.duplicate_nav_keys(_t(spark, tables_dir, "nav_history"))


def current_history_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.current_history_mismatch(_t(spark, tables_dir, "current_nav"), _t(spark, tables_dir, "nav_history"))


def latest_nav_per_scheme(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.latest_nav_per_scheme(_t(spark, tables_dir, "current_nav"))


def dedupe_nav_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.dedupe_nav_history(_t(spark, tables_dir, "nav_history"))


def upsert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.upsert_counts(_t(spark, tables_dir, "nav_history"), _t(spark, tables_dir, "current_nav"))


def feed_vs_history_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = under(_t(spark, tables_dir, "nav_feed_lines"), LATEST_PREFIX)
    d = feeds.with_dialect(feeds.AUTO, prices="none")
    rows = feeds.parse_nav(lines, d, amc_code=0).withColumn("_folder", latest_folder_date(F.col("path")))
    feed = keep_last(rows.select("scheme_code", "nav_date", "nav", "_folder", "path", "line_no"), ["scheme_code", "nav_date"], ["_folder", "path", "line_no"])
    return mt.feed_vs_history_diff(feed, _t(spark, tables_dir, "nav_history"))


# ------------------------------------------------------------- benchmarks


def clean_index_bars(spark: SparkSession, tables_dir: str, start: date = bm.INDEX_START, as_of: date = LAST_LANDED) -> DataFrame:
    return bm.clean_closes(_t(spark, tables_dir, "index_bars"), start, as_of)


def quote_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bm.quote_values(_t(spark, tables_dir, "index_quotes"))


def upsert_benchmarks(spark: SparkSession, tables_dir: str, ts: datetime = AUDIT_TS) -> DataFrame:
    store = _store(spark, tables_dir, "upsert_benchmarks")
    seeds = bm.seeds_frame(spark, SEEDS_WITH_NEXT)
    rows = bm.upsert_benchmarks(store.read("benchmark_index"), seeds, F.lit(ts)).checkpoint(eager=True)
    store.replace("benchmark_index", rows)
    return store.read("benchmark_index").select("benchmark_id", "benchmark_name", "ticker")


def upsert_index_history(spark: SparkSession, tables_dir: str, start: date = bm.INDEX_START, as_of: date = LAST_LANDED, ts: datetime = AUDIT_TS) -> DataFrame:
    store = _store(spark, tables_dir, "upsert_index_history")
    closes = bm.clean_closes(_t(spark, tables_dir, "index_bars"), start, as_of)
    values = bm.closes_for_benchmarks(closes, _t(spark, tables_dir, "benchmark_index"))
    hist = store.read("benchmark_history")
    merged = bm.upsert_index_values(hist, values, F.lit(ts), jobs.max_id(hist, "history_id")).checkpoint(eager=True)
    store.replace("benchmark_history", merged)
    return store.read("benchmark_history").select("benchmark_id", "index_date", "index_value")


def upsert_index_quote(spark: SparkSession, tables_dir: str, as_of: date = LISTING_DAY, ts: datetime = AUDIT_TS) -> DataFrame:
    store = _store(spark, tables_dir, "upsert_index_quote")
    ids = dim.benchmark_id_for(_t(spark, tables_dir, "benchmark_index"), jobs.DAILY_BENCHMARK)
    t = rp.target_date_value(_t(spark, tables_dir, "current_nav"), as_of)
    quote = bm.day_quote(_t(spark, tables_dir, "index_quotes"), F.lit(as_of)).collect()
    if quote:
        jobs.upsert_benchmark_value(store, ids, t, quote[0]["index_value"], ts)
    return (
        store.read("benchmark_history")
        .join(ids, "benchmark_id", "left_semi")
        .where(F.col("index_date") == F.lit(t))
        .select("benchmark_id", "index_date", "index_value")
    )


def load_benchmarks(spark: SparkSession, tables_dir: str, as_of: date = LAST_LANDED, ts: datetime = AUDIT_TS) -> DataFrame:
    store = _store(spark, tables_dir, "load_benchmarks")
    ids = jobs.load_benchmarks(store, _t(spark, tables_dir, "index_bars"), SEEDS_DAILY, as_of, ts=ts)
    return store.read("benchmark_history").join(ids, "benchmark_id", "left_semi").select("benchmark_id", "index_date", "index_value")


# ------------------------------------------------------- NAV maintenance


def _current_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _t(spark, tables_dir, "current_nav")
    return keep_last(cur, ["scheme_code", "nav_date"], ["nav_id"]).select(*NAV_OUT)


def upsert_nav(spark: SparkSession, tables_dir: str, ts: datetime = AUDIT_TS) -> DataFrame:
    store = _store(spark, tables_dir, "upsert_nav")
    jobs.upsert_nav_table(store, "nav_history", _current_batch(spark, tables_dir), ts)
    return store.read("nav_history").select(*NAV_OUT)


def upsert_nav_keep_amc(spark: SparkSession, tables_dir: str, ts: datetime = AUDIT_TS) -> DataFrame:
    store = _store(spark, tables_dir, "upsert_nav_keep_amc")
    jobs.upsert_nav_table(store, "nav_history", _current_batch(spark, tables_dir), ts, keep_amc=True)
    return store.read("nav_history").select(*NAV_OUT)


def replace_dates(spark: SparkSession, tables_dir: str, ts: datetime = AUDIT_TS) -> DataFrame:
    store = _store(spark, tables_dir, "replace_dates")
    batch = _t(spark, tables_dir, "current_nav").select(*NAV_OUT)
    months = store.parts_of(batch)
    if not months:
        return store.read("nav_history").limit(0).select(*NAV_OUT)
    start = store.reserve_ids("nav_history", batch.count())
    rows = assign_sequential_ids(batch, ["scheme_code", "nav_date"], "nav_id", start).withColumn("created_at", F.lit(ts).cast("timestamp_ntz"))
    hist = store.read("nav_history", months)
    store.rewrite_parts("nav_history", months, mt.replace_dates(hist, jobs.conform(rows, hist)))
    dates = batch.select("nav_date").distinct()
    return store.read("nav_history", months).join(small(dates), "nav_date", "left_semi").select(*NAV_OUT)


def promote_to_history(spark: SparkSession, tables_dir: str, as_of: date = LOADED_TO, ts: datetime = AUDIT_TS) -> DataFrame:
    store = _store(spark, tables_dir, "promote_to_history")
    before = store.read("nav_history").agg(F.max("nav_id").alias("m")).first()["m"] or 0
    jobs.promote_to_history(store, as_of, ts)
    return store.read("nav_history").where(F.col("nav_id") > F.lit(before)).select(*NAV_OUT)


def load_current(spark: SparkSession, tables_dir: str, as_of: date = LISTING_DAY, ts: datetime = AUDIT_TS) -> DataFrame:
    """current_nav after the load; when nothing parses the load refuses to
    write and the table is reported unchanged."""
    store = _store(spark, tables_dir, "load_current")
    try:
        jobs.load_current(store, _t(spark, tables_dir, "nav_feed_lines"), as_of, _listing(as_of), ts)
    except jobs.NothingParsed:
        pass
    return store.read("current_nav").select(*NAV_OUT)


def load_history(spark: SparkSession, tables_dir: str, ts: datetime = AUDIT_TS) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "load_history"))
    jobs.load_history(store, _t(spark, tables_dir, "nav_feed_lines"), ts=ts)
    return store.read("nav_history").select(*NAV_OUT)


def backfill_nav(spark: SparkSession, tables_dir: str, as_of: date = LAST_LANDED, days: int = 10, ts: datetime = AUDIT_TS) -> DataFrame:
    store = _store(spark, tables_dir, "backfill_nav")
    jobs.backfill(store, _t(spark, tables_dir, "nav_feed_lines"), as_of, LATEST_PREFIX, days, ts)
    return feeds.in_window(store.read("nav_history"), as_of, days).select(*NAV_OUT)


def reload_dates(spark: SparkSession, tables_dir: str, as_of: date = LAST_LANDED, days: int = 10, ts: datetime = AUDIT_TS) -> DataFrame:
    store = _store(spark, tables_dir, "reload_dates")
    dates = [date.fromordinal(as_of.toordinal() - i) for i in range(days)]
    batch = jobs.reload_dates(store, _t(spark, tables_dir, "nav_feed_lines"), dates, as_of, ts)
    batch_dates = batch.select("nav_date").distinct()
    return store.read("nav_history").join(small(batch_dates), "nav_date", "left_semi").select(*NAV_OUT)


def daily_returns(spark: SparkSession, tables_dir: str, as_of: date = LISTING_DAY, ts: datetime = AUDIT_TS) -> DataFrame:
    store = _store(spark, tables_dir, "daily_returns")
    rep = jobs.daily_returns(
        store, _t(spark, tables_dir, "nav_feed_lines"), _t(spark, tables_dir, "index_quotes"), as_of, _listing(as_of), ts
    )
    t = F.lit(rep.target_date)
    rows = store.read("nav_history").where(F.col("nav_date") == t)
    return keep_last(rows, ["scheme_code", "nav_date"], ["nav_id"]).select(*NAV_OUT, "growth_from_start_pct", "day_return_pct")


def daily_compare(spark: SparkSession, tables_dir: str, as_of: date = LISTING_DAY, ts: datetime = AUDIT_TS) -> DataFrame:
    store = _store(spark, tables_dir, "daily_compare")
    jobs.daily_compare(
        store, _t(spark, tables_dir, "nav_feed_lines"), _t(spark, tables_dir, "index_quotes"), as_of, _listing(as_of), ts
    )
    r = store.read
    return rt.compare_to_benchmark(r("nav_history"), r("mutual_fund_scheme"), r("scheme_benchmark_mapping"), r("benchmark_history"), F.lit(as_of))


# ----------------------------------------------------------------- exports


def export_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "export_tables")
    return _export_tables(spark, {n: _t(spark, tables_dir, n) for n in schemas.WAREHOUSE_TABLES}, out)


def export_history_external(spark: SparkSession, tables_dir: str, url: str | None = None, table: str = "nav_history") -> DataFrame:
    """Rows of the history folder, read leniently with scheme names, as
    appended to an external database table over JDBC when ``url`` is given.
    Rows per file and their totals are left as the report's ``summary``."""
    lines = under(_t(spark, tables_dir, "nav_feed_lines"), HISTORY_PREFIX)
    rows = feeds.parse_history(lines, feeds.HISTORY_LENIENT).select(
        "scheme_code", "scheme_name", "nav_date", "nav", "repurchase_price", "sale_price", "amc_code"
    )
    if url:
        append_jdbc(rows, url, table)
    report_dir = new_run_dir(spark, "export_history_external")
    jobs.publish_report(report_dir, "export_history_external", summary=feeds.load_summary(lines, feeds.HISTORY_LENIENT))
    return rows
