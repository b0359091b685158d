"""Load and maintenance jobs over a ``TableStore``.

Each job reads only what it needs, pushes its work into DataFrame plans and
writes each table once. Only small results reach the driver: the partitions a
batch touches, a target date, maximum ids and counts.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field as dc_field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from navspark import schemas
from navspark.functions import sql as _q
from navspark.operators import benchmarks as bm
from navspark.operators import dimensions as dim
from navspark.operators import feeds, reports
from navspark.operators import returns as rt
from navspark.operators.ids import assign_sequential_ids, keep_last
from navspark.operators.maintenance import promote_candidates, refresh_current, replace_dates, upsert_nav
from navspark.sources.feeds import DATED_PREFIX, HISTORY_PREFIX, dated_feed_date, file_name, latest_folder_date, under
from navspark.sources.published import publish
from navspark.sources.tables import TableStore
from navspark.operators.sizing import small

log = logging.getLogger(__name__)

NAV_TABLES = ("current_nav", "nav_history")
DAILY_BENCHMARK = "NIFTY 50"


class NothingParsed(ValueError):
    """A load found no usable row and refused to replace its table."""


def report_path(root: str, job: str, part: str) -> str:
    """Where a job leaves a part of its report; ``read_published`` reads the latest one."""
    return f"{root}/_reports/{job}/{part}"


def publish_report(root: str, job: str, **parts: DataFrame) -> None:
    """Leave what a job has to report as small tables below ``root``, one for each part."""
    for part, df in parts.items():
        path = report_path(root, job, part)
        publish(df, path)
        log.info("%s: %s reported at %s", job, part, path)


def lit_ts(ts: datetime | None) -> Column:
    return F.lit(ts or datetime.now()).cast("timestamp_ntz")


def conform(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with exactly the columns of ``like``; missing ones are NULL."""
    have = set(df.columns)
    return df.select(
        *[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema.fields]
    )


def max_id(df: DataFrame, col: str) -> int:
    return df.agg(F.coalesce(F.max(col), F.lit(0)).alias("m")).first()["m"]


def nav_batch(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """One row per key of parsed NAV rows, the greatest in ``order`` winning."""
    cols = [f.name for f in schemas.NAV_BATCH.fields]
    extra = [c for c in order if isinstance(c, str) and c not in cols]
    d = rows.select(*cols, *[F.col(c) for c in extra])
    return keep_last(d, ["scheme_code", "nav_date"], order).select(*cols)


@dataclass
class UpsertCounts:
    staged: int = 0
    updated: int = 0
    inserted: int = 0

    @property
    def affected(self) -> int:
        return self.updated + self.inserted


def upsert_nav_table(
    store: TableStore, table: str, batch: DataFrame, ts: datetime | None = None, keep_amc: bool = False
) -> UpsertCounts:
    """Upsert a one-row-per-key NAV batch into a partitioned NAV table,
    rewriting only the partitions (months or days) the batch touches."""
    months = store.parts_of(batch)
    if not months:
        return UpsertCounts()
    target = store.read(table, months)
    staged = batch.count()
    id_start = store.reserve_ids(table, staged)
    merged = upsert_nav(target, batch, lit_ts(ts), id_start, keep_amc=keep_amc)
    obs = Observation(f"upsert_{table}")
    merged = merged.observe(
        obs,
        F.count_if(F.col("_matched")).alias("updated"),
        F.count_if(F.col("_inserted")).alias("inserted"),
    )
    store.overwrite_partitions(table, merged)
    m = obs.get
    counts = UpsertCounts(staged=staged, updated=m["updated"], inserted=m["inserted"])
    log.info("%s: %d rows staged, %d updated, %d inserted", table, counts.staged, counts.updated, counts.inserted)
    return counts


def append_audit(store: TableStore, table_name: str, file_name_: str, rows: int, ts: datetime | None = None) -> DataFrame:
    row = store.spark.range(1).select(
        F.lit(table_name).alias("table_name"),
        F.lit(file_name_).alias("file_name"),
        F.lit(int(rows)).cast("bigint").alias("rows_inserted"),
        lit_ts(ts).alias("load_timestamp"),
    )
    store.append("etl_audit", row)
    return row


def ensure_return_columns(store: TableStore) -> None:
    for t in NAV_TABLES:
        store.add_columns(t, schemas.RETURN_COLUMNS)
    store.add_columns("benchmark_history", schemas.BENCHMARK_GROWTH_COLUMN)


def target_date(store: TableStore, as_of: date) -> date:
    return store.read("current_nav").agg(F.coalesce(F.max("nav_date"), F.lit(as_of)).alias("t")).first()["t"]


def fill_returns_on(store: TableStore, target: date) -> None:
    """Fill returns on nav_history rows dated ``target`` where either is NULL."""
    t = F.lit(target)
    hist = store.read("nav_history")
    filled = rt.fill_returns(hist, t)
    month = store.parts_of(filled)
    if not month:
        return
    same_month = store.read("nav_history", month).where(F.col("nav_date") != t)
    store.overwrite_partitions("nav_history", same_month.unionByName(filled))


def fill_returns_for_dates(store: TableStore, dates: Sequence[date]) -> None:
    """Fill returns where NULL on the given dates of both NAV tables, each
    date from history up to it, in one windowed pass per table (a catch-up
    batch carries several dates)."""
    wanted = sorted(set(dates))
    if not wanted:
        return
    lo, hi = wanted[0], wanted[-1]
    hist = store.read("nav_history")
    series = rt.returns_between(hist, lo, hi)
    fresh = series.where(F.col("nav_date").isin(wanted)).select(
        "scheme_code", "nav_date", F.col("growth_from_start_pct").alias("_g"), F.col("day_return_pct").alias("_d")
    ).checkpoint(eager=True)
    for table in NAV_TABLES:
        months = [m for m in store.parts_of(fresh)]
        rows = store.read(table, months)
        on = F.col("nav_date").isin(wanted)
        need = on & (F.col("growth_from_start_pct").isNull() | F.col("day_return_pct").isNull())
        j = rows.join(fresh, ["scheme_code", "nav_date"], "left")
        out = j.withColumn("growth_from_start_pct", F.when(need, F.col("_g")).otherwise(F.col("growth_from_start_pct")))
        out = out.withColumn("day_return_pct", F.when(need, F.col("_d")).otherwise(F.col("day_return_pct")))
        store.overwrite_partitions(table, out.select(*rows.columns))


def mirror_returns_on(store: TableStore, target: date) -> None:
    """Copy the returns stored on nav_history's ``target`` rows (the
    last load of each key) onto current_nav rows of that date where either
    is NULL. Reads only the target date's partition of each table."""
    t = F.lit(target)
    part = [store.part_value(target)]
    today = store.read("current_nav", part).where(F.col("nav_date") == t)
    if today.isEmpty():
        return
    stored = keep_last(
        store.read("nav_history", part)
        .where(F.col("nav_date") == t)
        .select("nav_id", "scheme_code", "nav_date", "growth_from_start_pct", "day_return_pct"),
        ["scheme_code", "nav_date"],
        ["nav_id"],
    ).drop("nav_id")
    need = F.col("c.growth_from_start_pct").isNull() | F.col("c.day_return_pct").isNull()
    j = today.alias("c").join(stored.alias("r"), ["scheme_code", "nav_date"], "left")
    cols = []
    for c in today.columns:
        if c in ("growth_from_start_pct", "day_return_pct"):
            cols.append(F.when(need, F.col(f"r.{c}")).otherwise(F.col(f"c.{c}")).alias(c))
        elif c in ("scheme_code", "nav_date"):
            cols.append(F.col(c))
        else:
            cols.append(F.col(f"c.{c}"))
    updated = j.select(*cols)
    rest = store.read("current_nav", part).where(F.col("nav_date") != t)
    store.overwrite_partitions("current_nav", rest.unionByName(updated))


def upsert_benchmark_value(
    store: TableStore, benchmark_ids: DataFrame, day: date, value: float | None, ts: datetime | None = None
) -> None:
    """Every stored row of the benchmarks on ``day`` takes ``value`` (NULL
    included); a benchmark with no row that day gets one."""
    hist = store.read("benchmark_history")
    values = benchmark_ids.select(
        "benchmark_id", F.lit(day).alias("index_date"), F.lit(value).cast("double").alias("index_value")
    )
    merged = bm.upsert_index_values(hist, values, lit_ts(ts), max_id(hist, "history_id"))
    store.replace("benchmark_history", merged.checkpoint(eager=True))


def fill_benchmark_growth_on(store: TableStore, benchmark_ids: DataFrame, target: date) -> None:
    hist = store.read("benchmark_history")
    filled = rt.fill_benchmark_growth(hist, benchmark_ids, F.lit(target))
    key = ["benchmark_id", "index_date", "history_id"]
    rest = hist.join(filled.select(*key), key, "left_anti")
    store.replace("benchmark_history", rest.unionByName(filled).checkpoint(eager=True))


# ------------------------------------------------------------------ E1, E2


@dataclass
class DailyRunReport:
    target_date: date | None = None
    current: UpsertCounts = dc_field(default_factory=UpsertCounts)
    history: UpsertCounts = dc_field(default_factory=UpsertCounts)
    promoted: int = 0


def daily_returns(
    store: TableStore,
    lines: DataFrame,
    quotes: DataFrame,
    as_of: date,
    listing_prefix: str,
    ts: datetime | None = None,
    benchmark: str = DAILY_BENCHMARK,
) -> DailyRunReport:
    """Main daily run: parse the day's listing quoting-aware, upsert both NAV
    tables (a match takes prices and AMC code), fill and mirror the target
    date's returns, upsert the day's index quote and its growth, and audit."""
    ensure_return_columns(store)
    rows = feeds.parse_nav(under(lines, listing_prefix), feeds.DAILY_CSV, amc_code=0)
    batch = nav_batch(rows, ["path", "line_no"]).checkpoint(eager=True)
    rep = DailyRunReport()
    rep.current = upsert_nav_table(store, "current_nav", batch, ts)
    rep.history = upsert_nav_table(store, "nav_history", batch, ts)
    t = target_date(store, as_of)
    rep.target_date = t
    fill_returns_on(store, t)
    mirror_returns_on(store, t)
    ids = dim.benchmark_id_for(store.read("benchmark_index"), benchmark)
    quote = bm.day_quote(quotes, F.lit(as_of)).collect()
    if quote:
        upsert_benchmark_value(store, ids, t, quote[0]["index_value"], ts)
    fill_benchmark_growth_on(store, ids, t)
    append_audit(
        store,
        "current_nav + nav_history + benchmark_history",
        "AMFI/NSE daily",
        rep.current.affected + rep.history.affected,
        ts,
    )
    return rep


def daily_compare(
    store: TableStore,
    lines: DataFrame,
    quotes: DataFrame,
    as_of: date,
    listing_prefix: str,
    ts: datetime | None = None,
    benchmark: str = DAILY_BENCHMARK,
) -> DailyRunReport:
    """Second daily run: upsert the listing into current_nav keeping stored
    AMC codes, promote the day's current_nav rows to nav_history, upsert the
    day's quote dated ``as_of``, and audit. The comparison is then
    ``returns.compare_to_benchmark`` over the updated tables."""
    rows = feeds.parse_nav(under(lines, listing_prefix), feeds.DAILY_SPLIT, amc_code=0)
    batch = nav_batch(rows, ["path", "line_no"]).checkpoint(eager=True)
    rep = DailyRunReport(target_date=as_of)
    rep.current = upsert_nav_table(store, "current_nav", batch, ts, keep_amc=True)
    rep.promoted = promote_to_history(store, as_of, ts)
    ids = dim.benchmark_id_for(store.read("benchmark_index"), benchmark)
    quote = bm.day_quote(quotes, F.lit(as_of)).collect()
    if quote:
        upsert_benchmark_value(store, ids, as_of, quote[0]["index_value"], ts)
    append_audit(store, "current_nav + nav_history", "daily_run", rep.current.affected + rep.promoted, ts)
    return rep


def promote_to_history(store: TableStore, as_of: date, ts: datetime | None = None) -> int:
    """Append the ``as_of`` current_nav rows whose key nav_history lacks;
    returns the number appended. A second run appends nothing."""
    cur = store.read("current_nav").where(F.col("nav_date") == F.lit(as_of))
    hist = store.read("nav_history", store.parts_of(cur))
    cand = promote_candidates(cur, hist, F.lit(as_of)).checkpoint(eager=True)
    n = cand.count()
    if n == 0:
        return 0
    start = store.reserve_ids("nav_history", n)
    rows = assign_sequential_ids(cand.drop("nav_id"), ["scheme_code"], "nav_id", start).withColumn(
        "created_at", lit_ts(ts)
    )
    store.append("nav_history", conform(rows, hist))
    return n


# ------------------------------------------------------------------ E3-E9


def load_dimensions(store: TableStore, lines: DataFrame, listing_prefix: str, ts: datetime | None = None) -> DataFrame:
    """Rebuild both dimensions from a full listing. Returns the scheme lines
    with their company names, and reports the ``row_counts`` of both tables.
    Refuses to replace anything when no scheme line parses."""
    src = under(lines, listing_prefix)
    schemes = dim.extract_schemes(src).checkpoint(eager=True)
    if schemes.isEmpty():
        raise NothingParsed("no scheme line in the listing")
    companies = dim.extract_companies(src).withColumn("created_at", lit_ts(ts))
    store.replace("mutual_fund_company", companies.checkpoint(eager=True))
    with_ids = dim.attach_company_id(schemes, store.read("mutual_fund_company"))
    rows = assign_sequential_ids(with_ids, ["path", "line_no"], "scheme_id").select(
        "scheme_id", "scheme_code", "scheme_name", "scheme_type", "company_id", lit_ts(ts).alias("created_at")
    )
    store.replace("mutual_fund_scheme", rows)
    loaded = {name: store.read(name) for name in ("mutual_fund_company", "mutual_fund_scheme")}
    publish_report(store.root, "load_dimensions", row_counts=reports.table_counts(loaded))
    return schemes.join(store.read("mutual_fund_company").select("company_name"), "company_name", "left_semi")


def load_current(store: TableStore, lines: DataFrame, as_of: date, listing_prefix: str, ts: datetime | None = None) -> int:
    """Load a six-field listing into current_nav, replacing the run date's
    rows; fails without writing when nothing parses."""
    rows = feeds.parse_nav(under(lines, listing_prefix), feeds.SNAPSHOT, amc_code=F.lit(None))
    batch = nav_batch(rows, ["path", "line_no"]).checkpoint(eager=True)
    n = batch.count()
    if n == 0:
        raise NothingParsed("no row of the listing parsed")
    start = store.reserve_ids("current_nav", n)
    new_rows = assign_sequential_ids(batch, ["scheme_code", "nav_date"], "nav_id", start).withColumn("created_at", lit_ts(ts))
    months = sorted(set(store.parts_of(batch)) | set(store.parts_of(store.spark.range(1).select(F.lit(as_of).alias("nav_date")))))
    cur = store.read("current_nav", months)
    result = refresh_current(cur, conform(new_rows, cur), F.lit(as_of))
    store.rewrite_parts("current_nav", months, result)
    return n


def load_history(store: TableStore, lines: DataFrame, dialect: feeds.Dialect = feeds.HISTORY, ts: datetime | None = None) -> DataFrame:
    """Full reload of nav_history from the history folder; one row per key,
    the last line in (path, line_no) order. Returns the load summary.

    Reports that ``summary`` (rows and skipped lines per file, and totals),
    the ``skipped_files`` and every one of the ``rejected_lines`` with its reason."""
    src = under(lines, HISTORY_PREFIX)
    rows = feeds.parse_history(src, dialect)
    batch = nav_batch(rows, ["path", "line_no"]).checkpoint(eager=True)
    if batch.isEmpty():
        raise NothingParsed("no row of the history folder parsed")
    new_rows = assign_sequential_ids(batch, ["scheme_code", "nav_date"], "nav_id").withColumn("created_at", lit_ts(ts))
    store.replace_all("nav_history", new_rows)
    summary = feeds.load_summary(src, dialect)
    files = reports.history_folder_files(src)
    rejected = feeds.rejected_history_lines(src, dialect).where("reason <> 'file_skipped'")
    publish_report(store.root, "load_history", summary=summary, skipped_files=files.where("not accepted"), rejected_lines=rejected)
    return summary


def backfill(
    store: TableStore, lines: DataFrame, as_of: date, listing_prefix: str, days: int = 10, ts: datetime | None = None
) -> UpsertCounts:
    """Upsert the last ``days`` days of landed NAVs into nav_history and the
    run date's into current_nav, keeping stored AMC codes."""
    src = under(lines, listing_prefix)
    rows = feeds.in_window(feeds.parse_nav(src, feeds.BACKFILL, amc_code=0), as_of, days)
    rows = rows.withColumn("_folder", latest_folder_date(F.col("path")))
    batch = nav_batch(rows, ["_folder", "line_no", "path"]).checkpoint(eager=True)
    counts = upsert_nav_table(store, "nav_history", batch, ts, keep_amc=True)
    upsert_nav_table(store, "current_nav", batch.where(F.col("nav_date") == F.lit(as_of)), ts, keep_amc=True)
    return counts


def reload_dates(
    store: TableStore, lines: DataFrame, dates: Sequence[date], as_of: date, ts: datetime | None = None
) -> DataFrame:
    """Replace the given dates of nav_history with the dated sectioned feeds
    of those dates, and current_nav's ``as_of`` rows with the batch's. Returns
    the batch, and reports its ``rows_by_date`` and ``distinct_counts``."""
    src = under(lines, DATED_PREFIX).withColumn("_fd", dated_feed_date(file_name(F.col("path"))))
    src = src.where(F.col("_fd").isin(list(dates)))
    batch = feeds.parse_sectioned(src, F.col("_fd")).checkpoint(eager=True)
    if batch.isEmpty():
        return batch
    start = store.reserve_ids("nav_history", batch.count())
    new_rows = assign_sequential_ids(batch, ["path", "line_no"], "nav_id", start).withColumn("created_at", lit_ts(ts))
    months = store.parts_of(batch)
    hist = store.read("nav_history", months)
    store.rewrite_parts("nav_history", months, replace_dates(hist, conform(new_rows, hist)))
    today = batch.where(F.col("nav_date") == F.lit(as_of))
    if not today.isEmpty():
        own_start = store.reserve_ids("current_nav", today.count())
        today = assign_sequential_ids(today, ["path", "line_no"], "nav_id", own_start).withColumn("created_at", lit_ts(ts))
        cur_months = store.parts_of(today)
        cur = store.read("current_nav", cur_months)
        store.rewrite_parts("current_nav", cur_months, replace_dates(cur, conform(today, cur)))
    publish_report(store.root, "reload_dates", rows_by_date=reports.rows_by_date(batch), distinct_counts=reports.distinct_counts(batch))
    return batch


def load_benchmarks(
    store: TableStore, bars: DataFrame, seeds: Sequence[tuple[str, str]], as_of: date, start: date = bm.INDEX_START, ts: datetime | None = None
) -> DataFrame:
    """Upsert the seeds into benchmark_index, then their cleaned closes into
    benchmark_history. Returns the ids of the seed benchmarks, and reports the
    ``row_counts`` of both tables."""
    seed_df = bm.seeds_frame(store.spark, seeds)
    index = bm.upsert_benchmarks(store.read("benchmark_index"), seed_df, lit_ts(ts)).checkpoint(eager=True)
    store.replace("benchmark_index", index)
    index = store.read("benchmark_index")
    seed_ids = index.select("benchmark_id", "benchmark_name").join(
        small(seed_df.select("benchmark_name", F.col("ticker").alias("seed_ticker"))), "benchmark_name"
    ).select("benchmark_id", "seed_ticker")
    closes = bm.clean_closes(bars.join(small(seed_df.select("ticker")), "ticker", "left_semi"), start, as_of)
    values = closes.join(small(seed_ids), closes["ticker"] == seed_ids["seed_ticker"]).select(
        "benchmark_id", "index_date", F.col("close").alias("index_value")
    )
    hist = store.read("benchmark_history")
    merged = bm.upsert_index_values(hist, values, lit_ts(ts), max_id(hist, "history_id"))
    store.replace("benchmark_history", merged.checkpoint(eager=True))
    loaded = {name: store.read(name) for name in ("benchmark_index", "benchmark_history")}
    publish_report(store.root, "load_benchmarks", row_counts=reports.table_counts(loaded))
    return seed_ids.select("benchmark_id")


def refresh_mapping(store: TableStore, audit_name: str = "refresh_mapping", ts: datetime | None = None) -> DataFrame:
    """Classify every scheme, upsert scheme_benchmark_mapping (update stored
    codes, insert new ones, delete nothing) and append an audit row with the
    number of scheme rows mapped. Returns the coverage counts."""
    index = store.read("benchmark_index")
    dim.require_benchmarks(index)
    schemes = store.read("mutual_fund_scheme")
    fresh = dim.mapping_per_code(schemes, index)
    merged = dim.upsert_mapping(store.read("scheme_benchmark_mapping"), fresh).checkpoint(eager=True)
    store.replace("scheme_benchmark_mapping", merged)
    coverage = dim.mapping_coverage(schemes, index).first()
    append_audit(store, "scheme_benchmark_mapping", audit_name, coverage["mapped"], ts)
    return store.spark.createDataFrame([coverage.asDict()])


# ------------------------------------------------ reference SQL (DuckDB)


def daily_returns_sql(as_of: date, listing_prefix: str) -> str:
    """Reference SQL for the main daily run's result: the day's listing
    upserted into nav_history (and current_nav for T), then every nav_history
    key dated T with its returns over the upserted history."""
    parsed = feeds.PARSE_NAV_DAILY_CSV_SQL
    key = "h.scheme_code = b.scheme_code AND h.nav_date = b.nav_date"

    def pick(c: str) -> str:
        return f"CASE WHEN b.scheme_code IS NULL THEN h.{c} ELSE b.{c} END AS {c}"

    return f"""
WITH b AS (SELECT * FROM ({parsed}) x WHERE starts_with(path, '{listing_prefix}')
           QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY path DESC, line_no DESC) = 1),
h AS (SELECT h.nav_id, h.scheme_code, h.nav_date, {pick("nav")}, {pick("repurchase_price")}, {pick("sale_price")},
             {pick("amc_code")}
      FROM nav_history h LEFT JOIN b ON {key}
      UNION ALL
      SELECT 9223372036854775807, b.scheme_code, b.nav_date, b.nav, b.repurchase_price, b.sale_price, b.amc_code
      FROM b WHERE NOT EXISTS (SELECT 1 FROM nav_history h WHERE {key})),
t AS (SELECT coalesce(max(d), DATE '{as_of.isoformat()}') AS t
      FROM (SELECT nav_date AS d FROM current_nav UNION ALL SELECT nav_date FROM b)),
s AS (SELECT h.* FROM h, t WHERE h.nav_date <= t.t
      QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY nav_id DESC) = 1),
r AS (SELECT s.*, {_q.pct("nav", "first_value(nav) OVER w")} AS growth_from_start_pct,
             coalesce({_q.pct("nav", "lag(nav) OVER w")}, 0) AS day_return_pct
      FROM s WINDOW w AS (PARTITION BY scheme_code ORDER BY nav_date))
SELECT scheme_code, nav_date, nav, repurchase_price, sale_price, amc_code, growth_from_start_pct, day_return_pct
FROM r, t WHERE r.nav_date = t.t
"""


def daily_compare_sql(as_of: date, listing_prefix: str, benchmark: str = DAILY_BENCHMARK) -> str:
    """Reference SQL for the second daily run's result: funds beside their
    benchmark from ``as_of`` minus one month, after the listing is upserted
    into current_nav, the day's current_nav rows are promoted to nav_history
    and the day's last quote is upserted for ``benchmark`` on ``as_of``."""
    d = f"DATE '{as_of.isoformat()}'"
    return f"""
WITH b AS (SELECT * FROM ({feeds.PARSE_NAV_DAILY_SPLIT_SQL}) x WHERE starts_with(path, '{listing_prefix}')
           QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY path DESC, line_no DESC) = 1),
c0 AS (SELECT scheme_code, nav FROM current_nav WHERE nav_date = {d}
       QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY nav_id DESC) = 1),
bd AS (SELECT scheme_code, nav FROM b WHERE nav_date = {d}),
cand AS (SELECT coalesce(bd.scheme_code, c0.scheme_code) AS scheme_code, {d} AS nav_date,
                CASE WHEN bd.scheme_code IS NULL THEN c0.nav ELSE bd.nav END AS nav
         FROM c0 FULL OUTER JOIN bd ON bd.scheme_code = c0.scheme_code),
hist AS (SELECT scheme_code, nav_date, nav FROM nav_history
         UNION ALL
         SELECT * FROM cand
         WHERE NOT EXISTS (SELECT 1 FROM nav_history h WHERE h.scheme_code = cand.scheme_code AND h.nav_date = cand.nav_date)),
ids AS (SELECT benchmark_id FROM benchmark_index WHERE benchmark_name = '{benchmark}'),
q AS (SELECT last_price AS v FROM ({bm.QUOTE_VALUES_SQL}) x WHERE CAST(fetched_at AS DATE) = {d}
      ORDER BY fetched_at DESC, quote_id DESC LIMIT 1),
bh AS (SELECT benchmark_id, index_date,
              CASE WHEN benchmark_id IN (SELECT benchmark_id FROM ids) AND index_date = {d} AND EXISTS (SELECT 1 FROM q)
                   THEN (SELECT v FROM q) ELSE index_value END AS index_value
       FROM benchmark_history
       UNION ALL
       SELECT i.benchmark_id, {d}, (SELECT v FROM q) FROM ids i
       WHERE EXISTS (SELECT 1 FROM q)
         AND NOT EXISTS (SELECT 1 FROM benchmark_history h WHERE h.benchmark_id = i.benchmark_id AND h.index_date = {d}))
SELECT n.scheme_code, s.scheme_name, n.nav_date, n.nav, bh.index_value
FROM hist n
JOIN mutual_fund_scheme s ON s.scheme_code = n.scheme_code
JOIN scheme_benchmark_mapping m ON m.scheme_code = n.scheme_code
JOIN bh ON bh.benchmark_id = m.benchmark_id AND bh.index_date = n.nav_date
WHERE n.nav_date >= {d} - INTERVAL 1 MONTH
"""
