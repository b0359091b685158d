"""Reports over the NAV tables: counts, coverage, gaps and reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navspark.operators.ids import keep_last
from navspark.operators.sizing import spread
from navspark.sources.feeds import dated_feed_date, file_name, history_amc_code, history_file_accepted


def preview(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a total order keeps it stable);
    planned as a top-n per partition and a merge, never a full sort."""
    return df.orderBy(*order).limit(n)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count per table; an empty nav_history is flagged as an error."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = F.when((F.col("table_name") == "nav_history") & (F.col("row_count") == 0), "error").otherwise("ok")
    return out.withColumn("status", status)


def rows_by_date(nav: DataFrame) -> DataFrame:
    return nav.groupBy("nav_date").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col("nav_date").desc())


def distinct_counts(nav: DataFrame) -> DataFrame:
    return nav.agg(F.count_distinct("scheme_code").alias("schemes"), F.count_distinct("amc_code").alias("amc_codes"))


def amc_summary(nav: DataFrame) -> DataFrame:
    return nav.groupBy("amc_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("scheme_code").alias("schemes"),
        F.min("nav_date").alias("first_date"),
        F.max("nav_date").alias("last_date"),
        F.count_if(F.col("nav").isNull()).alias("null_navs"),
    )


def approx_schemes_per_amc(nav: DataFrame) -> DataFrame:
    """Distinct schemes per fund-house code, as a double.

    The count is exact: distinct (code, scheme) pairs combine before the
    shuffle and are spread by both columns, so a hot code costs no more than
    the others and an estimate would save nothing.
    """
    pairs = nav.where(F.col("amc_code").isNotNull()).select("amc_code", "scheme_code").distinct()
    return pairs.groupBy("amc_code").agg(F.count("scheme_code").cast("double").alias("schemes_est"))


def day_return_quantiles(nav: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of unrounded day returns per
    fund-house code, with the exact count of returns."""
    # One shuffle by scheme serves the dedupe (fixed-width max_by, a hash
    # aggregation) and the window; the per-code aggregation merges sketches
    # map-side, so the hot code is no heavier than the others.
    s = (
        spread(nav.select("nav_id", "scheme_code", "nav_date", "nav", "amc_code"), "scheme_code")
        .groupBy("scheme_code", "nav_date")
        .agg(F.max_by("nav", "nav_id").alias("nav"), F.max_by("amc_code", "nav_id").alias("amc_code"))
    )
    w = Window.partitionBy("scheme_code").orderBy("nav_date")
    prev = F.lag("nav").over(w).cast("double")
    r = s.withColumn("_r", (F.col("nav").cast("double") / F.nullif(prev, F.lit(0.0)) - 1.0) * 100.0)
    r = r.where(F.col("_r").isNotNull() & F.col("amc_code").isNotNull())
    q = r.groupBy("amc_code").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_r", [0.05, 0.5, 0.95], accuracy).alias("_q")
    )
    return q.select("amc_code", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))


def nav_gaps(nav: DataFrame, days: int = 7) -> DataFrame:
    """Consecutive stored dates of a scheme more than ``days`` apart."""
    d = nav.select("scheme_code", "nav_date").distinct()
    w = Window.partitionBy("scheme_code").orderBy("nav_date")
    g = d.withColumn("prev_date", F.lag("nav_date").over(w))
    g = g.withColumn("gap_days", F.datediff("nav_date", "prev_date").cast("int"))
    return g.where(F.col("gap_days") > days).select(
        "scheme_code", "prev_date", F.col("nav_date").alias("next_date"), "gap_days"
    )


def stale_schemes(schemes: DataFrame, nav: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    last = (
        nav.where(F.col("nav").isNotNull() & (F.col("nav_date") <= F.lit(as_of)))
        .groupBy("scheme_code")
        .agg(F.max("nav_date").alias("last_nav_date"))
    )
    codes = schemes.select("scheme_code").distinct()
    j = codes.join(last, "scheme_code", "left")
    return j.where(F.col("last_nav_date").isNull() | (F.col("last_nav_date") < F.date_sub(F.lit(as_of), days)))


def duplicate_nav_keys(nav: DataFrame) -> DataFrame:
    g = nav.groupBy("scheme_code", "nav_date").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("nav", "nav_id").alias("first_nav"),
        F.max_by("nav", "nav_id").alias("last_nav"),
    )
    return g.where(F.col("copies") >= 2).withColumn("restated", ~F.col("first_nav").eqNullSafe(F.col("last_nav")))


def current_history_mismatch(current: DataFrame, history: DataFrame) -> DataFrame:
    """Keys in current_nav's date range found in one table only, or in both
    with different NAVs (NULL-safe)."""
    rng = current.agg(F.min("nav_date").alias("lo"), F.max("nav_date").alias("hi")).first()
    if rng["lo"] is None:
        return current.sparkSession.createDataFrame(
            [], "scheme_code bigint, nav_date date, status string, current_value decimal(10,4), history_value decimal(10,4)"
        )
    lo, hi = rng["lo"], rng["hi"]

    def last(df: DataFrame, name: str) -> DataFrame:
        d = df.where(F.col("nav_date").between(F.lit(lo), F.lit(hi))).select("nav_id", "scheme_code", "nav_date", "nav")
        return keep_last(d, ["scheme_code", "nav_date"], ["nav_id"]).select(
            "scheme_code", "nav_date", F.col("nav").alias(name), F.lit(True).alias(f"_{name}")
        )

    j = last(current, "current_value").join(last(history, "history_value"), ["scheme_code", "nav_date"], "full_outer")
    status = (
        F.when(F.col("_history_value").isNull(), "only_current")
        .when(F.col("_current_value").isNull(), "only_history")
        .when(~F.col("current_value").eqNullSafe(F.col("history_value")), "nav_differs")
    )
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "scheme_code", "nav_date", "status", "current_value", "history_value"
    )


def latest_nav_per_scheme(current: DataFrame) -> DataFrame:
    cols = ["scheme_code", "nav_date", "nav", "repurchase_price", "sale_price", "amc_code", "nav_id"]
    return keep_last(current.select(*cols), ["scheme_code"], ["nav_date", "nav_id"])


def target_date(current: DataFrame, as_of: date) -> DataFrame:
    return current.agg(F.coalesce(F.max("nav_date"), F.lit(as_of)).alias("target_date"))


def target_date_value(current: DataFrame, as_of: date) -> date:
    return target_date(current, as_of).first()["target_date"]


def dedupe_nav_history(nav: DataFrame) -> DataFrame:
    cols = ["nav_id", "scheme_code", "nav_date", "nav", "repurchase_price", "sale_price", "amc_code", "created_at"]
    return keep_last(nav.select(*cols), ["scheme_code", "nav_date"], ["nav_id"])


def history_folder_files(lines: DataFrame) -> DataFrame:
    per = lines.groupBy("path").agg(F.count(F.lit(1)).alias("line_count"))
    name = file_name(F.col("path"))
    return per.select(
        "path",
        name.alias("file_name"),
        history_amc_code(name).alias("amc_code"),
        history_file_accepted(name).alias("accepted"),
        "line_count",
    )


def dated_feed_files(lines: DataFrame, start: date, end: date) -> DataFrame:
    """Dated feeds landed per wanted day, zero for days with none."""
    name = file_name(F.col("path"))
    per = (
        lines.withColumn("feed_date", dated_feed_date(name))
        .where(F.col("feed_date").isNotNull())
        .groupBy("feed_date")
        .agg(F.count_distinct("path").alias("files"), F.count(F.lit(1)).alias("lines"))
    )
    spark = lines.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("feed_date"))
    return days.join(per, "feed_date", "left").select(
        "feed_date", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"), F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )


# ------------------------------------------------ reference SQL (DuckDB)

AMC_SUMMARY_SQL = """
SELECT amc_code, count(*) AS rows, count(DISTINCT scheme_code) AS schemes,
       min(nav_date) AS first_date, max(nav_date) AS last_date,
       count(*) FILTER (WHERE nav IS NULL) AS null_navs
FROM nav_history GROUP BY amc_code
"""

DISTINCT_COUNTS_SQL = """
SELECT count(DISTINCT scheme_code) AS schemes, count(DISTINCT amc_code) AS amc_codes FROM nav_history
"""

ROWS_BY_DATE_SQL = "SELECT nav_date, count(*) AS rows FROM nav_history GROUP BY nav_date ORDER BY nav_date DESC"

DUPLICATE_NAV_KEYS_SQL = """
SELECT scheme_code, nav_date, count(*) AS copies,
       arg_min_null(nav, nav_id) AS first_nav, arg_max_null(nav, nav_id) AS last_nav,
       arg_min_null(nav, nav_id) IS DISTINCT FROM arg_max_null(nav, nav_id) AS restated
FROM nav_history GROUP BY scheme_code, nav_date HAVING count(*) >= 2
"""

DEDUPE_NAV_HISTORY_SQL = """
SELECT nav_id, scheme_code, nav_date, nav, repurchase_price, sale_price, amc_code, created_at
FROM nav_history
QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY nav_id DESC) = 1
"""

LATEST_NAV_PER_SCHEME_SQL = """
SELECT scheme_code, nav_date, nav, repurchase_price, sale_price, amc_code, nav_id FROM current_nav
QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY nav_date DESC, nav_id DESC) = 1
"""

TARGET_DATE_SQL = "SELECT coalesce(max(nav_date), DATE '2025-12-22') AS target_date FROM current_nav"

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"CASE WHEN '{t}' = 'nav_history' AND count(*) = 0 THEN 'error' ELSE 'ok' END AS status FROM {t}"
    for t in (
        "mutual_fund_company",
        "mutual_fund_scheme",
        "nav_history",
        "current_nav",
        "scheme_benchmark_mapping",
        "benchmark_index",
        "benchmark_history",
    )
)

NAV_GAPS_SQL = """
WITH d AS (SELECT DISTINCT scheme_code, nav_date FROM nav_history),
g AS (SELECT scheme_code, lag(nav_date) OVER (PARTITION BY scheme_code ORDER BY nav_date) AS prev_date,
             nav_date AS next_date FROM d)
SELECT scheme_code, prev_date, next_date, CAST(next_date - prev_date AS INTEGER) AS gap_days
FROM g WHERE next_date - prev_date > 7
"""

STALE_SCHEMES_SQL = """
WITH last AS (SELECT scheme_code, max(nav_date) AS last_nav_date FROM nav_history
              WHERE nav IS NOT NULL AND nav_date <= DATE '2025-12-19' GROUP BY scheme_code)
SELECT s.scheme_code, l.last_nav_date
FROM (SELECT DISTINCT scheme_code FROM mutual_fund_scheme) s LEFT JOIN last l USING (scheme_code)
WHERE l.last_nav_date IS NULL OR l.last_nav_date < DATE '2025-12-12'
"""

CURRENT_HISTORY_MISMATCH_SQL = """
WITH r AS (SELECT min(nav_date) AS lo, max(nav_date) AS hi FROM current_nav),
c AS (SELECT scheme_code, nav_date, nav FROM current_nav, r WHERE nav_date BETWEEN lo AND hi
      QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY nav_id DESC) = 1),
h AS (SELECT scheme_code, nav_date, nav FROM nav_history, r WHERE nav_date BETWEEN lo AND hi
      QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY nav_id DESC) = 1)
SELECT coalesce(c.scheme_code, h.scheme_code) AS scheme_code, coalesce(c.nav_date, h.nav_date) AS nav_date,
       CASE WHEN h.scheme_code IS NULL THEN 'only_current' WHEN c.scheme_code IS NULL THEN 'only_history'
            ELSE 'nav_differs' END AS status,
       c.nav AS current_value, h.nav AS history_value
FROM c FULL OUTER JOIN h ON c.scheme_code = h.scheme_code AND c.nav_date = h.nav_date
WHERE h.scheme_code IS NULL OR c.scheme_code IS NULL OR c.nav IS DISTINCT FROM h.nav
"""

HISTORY_FOLDER_FILES_SQL = """
WITH p AS (SELECT path, count(*) AS line_count, regexp_extract(path, '([^/]*)$', 1) AS file_name
           FROM nav_feed_lines WHERE starts_with(path, 'landing/amfi/history/') GROUP BY path)
SELECT path, file_name,
       try_cast(nullif(regexp_extract(file_name, '^mf_([0-9]+)[._]', 1), '') AS BIGINT) AS amc_code,
       starts_with(file_name, 'mf_') AND ends_with(file_name, '.txt')
         AND regexp_extract(file_name, '^mf_([0-9]+)[._]', 1) <> '' AS accepted,
       line_count
FROM p
"""
