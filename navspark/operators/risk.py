"""Risk reports over the stored series: drawdowns, benchmark day returns and
tracking error.

Series are reduced to one row per key first (the last load wins), as the
return reports do. Percentages are rounded to four places like the stored
returns.
"""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navspark.functions import sql as _q
from navspark.functions.returns import day_return, pct_change, series_window
from navspark.functions.text import strip
from navspark.operators.returns import index_series, nav_series, trailing_period_returns
from navspark.operators.sizing import small

TRADING_DAYS = 252


def add_months(d: date, months: int) -> date:
    """``d`` moved by whole months, the day clamped to the month's end (as
    Spark's ``add_months``)."""
    k = d.year * 12 + (d.month - 1) + months
    y, m = divmod(k, 12)
    return date(y, m + 1, min(d.day, calendar.monthrange(y, m + 1)[1]))


def max_drawdown(nav: DataFrame) -> DataFrame:
    """Per scheme, the largest fall of NAV from its running peak.

    NULL and zero NAVs carry no price and are left out. The peak of a row is
    the highest NAV on or before its date (earliest date on ties); the
    trough is the row furthest below its peak (earliest date on ties). A
    series that never falls reports 0 at its first row. One shuffle by
    scheme serves the dedupe, the running-peak window and the final
    aggregation.
    """
    s = nav_series(nav).where(F.col("nav").isNotNull() & (F.col("nav") > 0))
    w = series_window("scheme_code", "nav_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.min_by(F.struct(F.col("nav"), F.col("nav_date")), F.struct((-F.col("nav")).alias("n"), F.col("nav_date")))
    d = s.withColumn("_peak", peak.over(w)).withColumn(
        "_dd", pct_change(F.col("nav"), F.col("_peak.nav"))
    )
    left = F.col("nav").cast("double") / F.col("_peak.nav").cast("double")
    worst = d.groupBy("scheme_code").agg(
        F.min_by(F.struct("_dd", "nav_date", "nav", "_peak"), F.struct(left.alias("left"), F.col("nav_date"))).alias("_w")
    )
    return worst.select(
        "scheme_code",
        F.col("_w._peak.nav_date").alias("peak_date"),
        F.col("_w._peak.nav").alias("peak_nav"),
        F.col("_w.nav_date").alias("trough_date"),
        F.col("_w.nav").alias("trough_nav"),
        F.col("_w._dd").alias("max_drawdown_pct"),
    )


def benchmark_day_returns(bench: DataFrame) -> DataFrame:
    """Day-on-day return of every stored benchmark level, with the same
    formula as the fund day return (0 when undefined)."""
    w = series_window("benchmark_id", "index_date")
    return index_series(bench).select(
        "benchmark_id", "index_date", "index_value", day_return(F.col("index_value"), w).alias("day_return_pct")
    )


def tracking_error(nav: DataFrame, mapping: DataFrame, bench: DataFrame, as_of: date, months: int = 12) -> DataFrame:
    """Per mapped (scheme, benchmark) pair, how closely the fund follows its
    benchmark over the trailing ``months`` to ``as_of``.

    The two series are paired on the dates of that period on which both have
    a finite value above zero. The excess is the fund's return from one such date to
    the next minus the benchmark's over the same dates, so a missing value on
    either side lengthens a step and adds no error. Reports the number of
    steps, the mean excess, and the tracking error: the sample standard
    deviation of the excess, annualised by the square root of 252 trading
    days (NULL with fewer than two steps). Pairs without a step are left out.

    Only the period's rows are read. The benchmark side is bounded by
    benchmarks times days and is broadcast after a size check.
    """
    start_date = add_months(as_of, -months)
    start, end = F.lit(start_date), F.lit(as_of)
    fund = nav_series(nav.where(F.col("nav_date").between(start, end))).where("nav > 0")
    b = index_series(bench.where(F.col("index_date").between(start, end))).where((F.col("index_value") > 0) & (F.col("index_value") < float("inf"))).select(
        "benchmark_id", F.col("index_date").alias("nav_date"), "index_value"
    )
    pairs = mapping.select("scheme_code", "benchmark_id").where(F.col("benchmark_id").isNotNull()).distinct()
    common = fund.join(pairs, "scheme_code").join(small(b), ["benchmark_id", "nav_date"])
    steps = Window.partitionBy("scheme_code", "benchmark_id").orderBy("nav_date")
    change = [F.col(c).cast("double") / F.lag(F.col(c).cast("double")).over(steps) for c in ("nav", "index_value")]
    j = common.select("scheme_code", "benchmark_id", ((change[0] - change[1]) * 100).alias("excess")).where("excess is not null")
    excess = F.col("excess")
    return j.groupBy("scheme_code", "benchmark_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.round(F.avg(excess), 4).alias("mean_excess_pct"),
        F.round(F.stddev_samp(excess) * F.sqrt(F.lit(float(TRADING_DAYS))), 4).alias("tracking_error_pct"),
    )


def category_returns(
    nav: DataFrame, schemes: DataFrame, as_of: date, months: int = 12, accuracy: int = 10000
) -> DataFrame:
    """Per scheme category, the spread of trailing ``months`` returns.

    The category is the scheme's type text stripped of spaces, tabs and
    carriage returns and lower-cased (NULL stays NULL); a code stored twice
    takes its latest row (highest scheme_id). Each scheme's return is the
    point-to-point return of ``trailing_period_returns``; schemes without one
    are left out. Reports the count, mean and the 25th, 50th and 75th
    percentiles (``percentile_approx``, exact while a category has no more
    values than ``accuracy``). The percentile sketches merge map-side, so a
    category holding a third of all schemes costs no more than the others.
    """
    rets = trailing_period_returns(nav, as_of, (months,)).select(
        "scheme_code", F.col(f"ret_{months}m").alias("ret")
    ).where(F.col("ret").isNotNull())
    latest = schemes.groupBy("scheme_code").agg(F.max_by("scheme_type", "scheme_id").alias("scheme_type"))
    cat = F.lower(strip(F.col("scheme_type")))
    j = rets.join(latest.select("scheme_code", cat.alias("category")), "scheme_code")
    q = F.percentile_approx("ret", [0.25, 0.5, 0.75], accuracy)
    return j.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_schemes"),
        F.round(F.avg("ret"), 4).alias("mean_ret_pct"),
        q.alias("_q"),
    ).select(
        "category",
        "n_schemes",
        "mean_ret_pct",
        F.col("_q")[0].alias("p25_ret_pct"),
        F.col("_q")[1].alias("median_ret_pct"),
        F.col("_q")[2].alias("p75_ret_pct"),
    )


# ------------------------------------------------ reference SQL (DuckDB)

MAX_DRAWDOWN_SQL = f"""
WITH s AS (SELECT scheme_code, nav_date, nav FROM ({_q.NAV_LAST}) n WHERE nav IS NOT NULL AND nav > 0),
p AS (SELECT *, max(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM s),
d AS (SELECT p.*, {_q.pct("nav", "peak")} AS dd,
             (SELECT min(s2.nav_date) FROM s s2
              WHERE s2.scheme_code = p.scheme_code AND s2.nav_date <= p.nav_date AND s2.nav = p.peak) AS peak_date
      FROM p)
SELECT scheme_code, peak_date, peak AS peak_nav, nav_date AS trough_date, nav AS trough_nav, dd AS max_drawdown_pct
FROM d QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY CAST(nav AS DOUBLE) / CAST(peak AS DOUBLE), nav_date) = 1
"""

BENCHMARK_DAY_RETURNS_SQL = f"""
WITH s AS ({_q.INDEX_LAST})
SELECT benchmark_id, index_date, index_value,
       coalesce({_q.pct("index_value", "lag(index_value) OVER w")}, 0) AS day_return_pct
FROM s WINDOW w AS (PARTITION BY benchmark_id ORDER BY index_date)
"""


def tracking_error_sql(as_of: date, months: int = 12) -> str:
    lo = f"(DATE '{as_of.isoformat()}' - INTERVAL {months} MONTH)"
    hi = f"DATE '{as_of.isoformat()}'"
    return f"""
WITH f AS (SELECT * FROM ({_q.NAV_LAST}) n WHERE nav > 0 AND nav_date >= {lo} AND nav_date <= {hi}),
b AS (SELECT * FROM ({_q.INDEX_LAST}) i WHERE index_value > 0 AND isfinite(index_value)),
m AS (SELECT DISTINCT scheme_code, benchmark_id FROM scheme_benchmark_mapping WHERE benchmark_id IS NOT NULL),
x AS (SELECT m.scheme_code, m.benchmark_id,
             100 * (CAST(f.nav AS DOUBLE) / lag(CAST(f.nav AS DOUBLE)) OVER w - b.index_value / lag(b.index_value) OVER w) AS e
      FROM f JOIN m USING (scheme_code)
      JOIN b ON b.benchmark_id = m.benchmark_id AND b.index_date = f.nav_date
      WINDOW w AS (PARTITION BY m.scheme_code, m.benchmark_id ORDER BY f.nav_date))
SELECT scheme_code, benchmark_id, count(*) AS n_days,
       {_q.round4("avg(e)")} AS mean_excess_pct,
       {_q.round4(f"stddev_samp(e) * sqrt({TRADING_DAYS})")} AS tracking_error_pct
FROM x WHERE e IS NOT NULL GROUP BY scheme_code, benchmark_id
"""
