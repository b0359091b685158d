"""Performance reports for investors and fund selectors: rolling returns,
capture of an index's rises and falls, how often funds beat their benchmark,
and what distribution costs.

Series are reduced to one row per key first (the last load wins). Benchmark
levels are bounded by benchmarks times days and are broadcast after a size
check, so a benchmark that many funds follow adds no skew.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navspark.functions import sql as _q
from navspark.functions.returns import pct_change
from navspark.operators.returns import BENCH_ROWS_MAX, index_series, nav_series
from navspark.operators.sizing import small

STALE_AFTER_DAYS = 7
"""A scheme whose latest NAV is older than this has stopped publishing."""


def rolling_returns(nav: DataFrame) -> DataFrame:
    """One- and three-year returns to every stored date of every scheme.

    A return starts at the latest NAV stored on or before the same day one or
    three years earlier (29 February counts as the 28th in other years). It is
    the change over the whole period, not annualised, and NULL without a
    usable NAV at either end. One window per scheme grows with the dates, so
    the cost is linear in the length of a series.
    """

    def start(months: int) -> Column:
        return F.expr(
            "last(nav, true) OVER (PARTITION BY scheme_code ORDER BY nav_date "
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '{months}' MONTH PRECEDING)"
        )

    return nav_series(nav).select(
        "scheme_code",
        "nav_date",
        pct_change(F.col("nav"), start(12)).alias("ret_1y_pct"),
        pct_change(F.col("nav"), start(36)).alias("ret_3y_pct"),
    )


def common_values(nav: DataFrame, mapping: DataFrame, bench: DataFrame) -> DataFrame:
    """NAV and index level of every mapped pair on the dates that have both, above zero and finite."""
    fund = nav_series(nav).where("nav > 0").select("scheme_code", "nav_date", F.col("nav").cast("double").alias("nav"))
    index = index_series(bench).where((F.col("index_value") > 0) & (F.col("index_value") < float("inf")))
    index = index.select("benchmark_id", F.col("index_date").alias("nav_date"), "index_value")
    pairs = mapping.select("scheme_code", "benchmark_id").distinct()
    return fund.join(pairs, "scheme_code").join(small(index, BENCH_ROWS_MAX), ["benchmark_id", "nav_date"])


def capture_ratios(nav: DataFrame, mapping: DataFrame, bench: DataFrame, start: date, end: date) -> DataFrame:
    """How much of its benchmark's rises and falls each mapped fund takes part in, from ``start`` to ``end``.

    Periods run between consecutive dates on which both have a value, so a
    missing value lengthens a period on both sides alike. Capture is the
    fund's geometric mean change over the periods in which the index rose (or
    fell), in percent of the index's own; 100 moves exactly like the index.
    """
    common = common_values(
        nav.where(F.col("nav_date").between(start, end)), mapping, bench.where(F.col("index_date").between(start, end))
    )
    steps = Window.partitionBy("scheme_code", "benchmark_id").orderBy("nav_date")
    fund, index = (F.col(c) / F.lag(c).over(steps) for c in ("nav", "index_value"))
    periods = common.select("scheme_code", "benchmark_id", fund.alias("fund"), index.alias("index")).where("index IS NOT NULL")

    def capture(inside: Column) -> Column:
        gain = [F.exp(F.avg(F.when(inside, F.log(c)))) - 1 for c in ("fund", "index")]
        return 100 * gain[0] / gain[1]

    up, down = F.col("index") > 1, F.col("index") < 1
    return periods.groupBy("scheme_code", "benchmark_id").agg(
        F.count_if(up).cast("int").alias("up_periods"),
        F.count_if(down).cast("int").alias("down_periods"),
        capture(up).alias("up_capture_pct"),
        capture(down).alias("down_capture_pct"),
    )


def benchmark_beat_rate(nav: DataFrame, mapping: DataFrame, bench: DataFrame) -> DataFrame:
    """Per benchmark and calendar year, how many of its mapped funds beat it.

    A year runs from the last common date of the December before to that of
    its own December. Funds without the latter closed during the year and
    count as not beating the benchmark, which keeps survivors from flattering
    the figure. Years that the benchmark itself does not reach are left out.
    The median holds one number per distinct excess of a benchmark's funds.
    """
    nav, bench = nav.where(F.month("nav_date") == 12), bench.where(F.month("index_date") == 12)
    ends = (
        common_values(nav, mapping, bench)
        .groupBy("scheme_code", "benchmark_id", F.year("nav_date").alias("year"))
        .agg(F.max_by("nav", "nav_date").alias("nav"), F.max_by("index_value", "nav_date").alias("level"))
    )
    starts = ends.select(
        "scheme_code", "benchmark_id", (F.col("year") + 1).alias("year"), F.col("nav").alias("nav_0"), F.col("level").alias("level_0")
    )
    reached = index_series(bench).where((F.col("index_value") > 0) & (F.col("index_value") < float("inf")))
    reached = reached.select("benchmark_id", F.year("index_date").alias("year")).distinct()
    years = starts.join(ends, ["scheme_code", "benchmark_id", "year"], "left").join(small(reached), ["benchmark_id", "year"], "left_semi")
    excess = (F.col("nav") / F.col("nav_0") - F.col("level") / F.col("level_0")) * 100
    return (
        years.select("benchmark_id", "year", excess.alias("excess"))
        .groupBy("benchmark_id", "year")
        .agg(
            F.count("*").alias("funds"),
            F.count("excess").alias("survived"),
            F.count_if(F.col("excess") > 0).alias("beat"),
            F.median("excess").alias("median_excess_pct"),
        )
        .select("benchmark_id", "year", "funds", "survived", "beat", (100 * F.col("beat") / F.col("funds")).alias("beat_pct"), "median_excess_pct")
    )


def direct_vs_regular(nav: DataFrame, schemes: DataFrame, as_of: date, start: date) -> DataFrame:
    """Per fund, the mean return of its direct plans beside that of its regular plans.

    Plans of one fund are matched by name: the names differ only in "direct
    plan" and "regular plan" once case, dashes and spacing are evened out.
    The gap is what distribution costs the investor from ``start`` to
    ``as_of``. Schemes that stopped publishing, or began later, are left out.
    """
    latest = schemes.groupBy("scheme_code").agg(F.max_by("scheme_name", "scheme_id").alias("name"))
    spaced = F.regexp_replace(F.translate(F.lower("name"), "\u2013", "-"), r"[ \t\r\n\u00A0]+", " ")
    plans = latest.select("scheme_code", F.trim(spaced).alias("name"))
    direct, regular = F.col("name").contains("direct plan"), F.col("name").contains("regular plan")
    plans = plans.where(direct != regular).select(
        "scheme_code", direct.alias("direct"), F.regexp_replace("name", "(direct|regular) plan", "plan").alias("fund_name")
    )
    on_start = F.when(F.col("nav_date") <= start, F.col("nav_date"))
    ends = (
        nav_series(nav.where(F.col("nav_date") <= as_of))
        .where("nav > 0")
        .groupBy("scheme_code")
        .agg(F.max("nav_date").alias("last"), F.max_by("nav", "nav_date").alias("end"), F.max_by("nav", on_start).alias("start"))
        .where((F.col("last") >= as_of - timedelta(days=STALE_AFTER_DAYS)) & F.col("start").isNotNull())
    )
    change = (F.col("end").cast("double") / F.col("start").cast("double") - 1) * 100
    means = (
        ends.join(plans, "scheme_code")
        .select("fund_name", "direct", change.alias("ret"))
        .groupBy("fund_name")
        .agg(F.avg(F.when(F.col("direct"), F.col("ret"))).alias("direct_ret_pct"), F.avg(F.when(~F.col("direct"), F.col("ret"))).alias("regular_ret_pct"))
    )
    gap = F.col("direct_ret_pct") - F.col("regular_ret_pct")
    return means.select("fund_name", "direct_ret_pct", "regular_ret_pct", gap.alias("gap_pct")).where("gap_pct IS NOT NULL")


# ------------------------------------------------ reference SQL (DuckDB)

ROLLING_RETURNS_SQL = f"""
WITH s AS ({_q.NAV_LAST}), v AS (SELECT scheme_code, nav_date, nav FROM s WHERE nav IS NOT NULL),
c AS (SELECT scheme_code, nav_date, nav, CAST(nav_date - INTERVAL 12 MONTH AS DATE) AS y1,
             CAST(nav_date - INTERVAL 36 MONTH AS DATE) AS y3 FROM s)
SELECT c.scheme_code, c.nav_date, {_q.pct("c.nav", "a.nav")} AS ret_1y_pct, {_q.pct("c.nav", "b.nav")} AS ret_3y_pct
FROM c ASOF LEFT JOIN v a ON a.scheme_code = c.scheme_code AND c.y1 >= a.nav_date
ASOF LEFT JOIN v b ON b.scheme_code = c.scheme_code AND c.y3 >= b.nav_date
"""

_COMMON_SQL = f"""
f AS (SELECT scheme_code, nav_date, CAST(nav AS DOUBLE) AS nav FROM ({_q.NAV_LAST}) n WHERE nav > 0),
b AS (SELECT benchmark_id, index_date, index_value FROM ({_q.INDEX_LAST}) i WHERE index_value > 0 AND isfinite(index_value)),
m AS (SELECT DISTINCT scheme_code, benchmark_id FROM scheme_benchmark_mapping),
j AS (SELECT m.scheme_code, m.benchmark_id, f.nav_date, f.nav, b.index_value
      FROM f JOIN m USING (scheme_code) JOIN b ON b.benchmark_id = m.benchmark_id AND b.index_date = f.nav_date)"""


def capture_ratios_sql(start: date, end: date) -> str:
    def mean(c: str, where: str) -> str:
        return f"(exp(avg(ln({c})) FILTER (WHERE {where})) - 1)"

    return f"""
WITH {_COMMON_SQL},
p AS (SELECT scheme_code, benchmark_id, nav / lag(nav) OVER w AS f, index_value / lag(index_value) OVER w AS i
      FROM j WHERE nav_date BETWEEN DATE '{start}' AND DATE '{end}'
      WINDOW w AS (PARTITION BY scheme_code, benchmark_id ORDER BY nav_date))
SELECT scheme_code, benchmark_id, count(*) FILTER (WHERE i > 1) AS up_periods, count(*) FILTER (WHERE i < 1) AS down_periods,
       100 * {mean("f", "i > 1")} / {mean("i", "i > 1")} AS up_capture_pct,
       100 * {mean("f", "i < 1")} / {mean("i", "i < 1")} AS down_capture_pct
FROM p WHERE i IS NOT NULL GROUP BY scheme_code, benchmark_id
"""


BENCHMARK_BEAT_RATE_SQL = f"""
WITH {_COMMON_SQL},
d AS (SELECT scheme_code, benchmark_id, year(nav_date) AS y, arg_max(nav, nav_date) AS nav, arg_max(index_value, nav_date) AS v
      FROM j WHERE month(nav_date) = 12 GROUP BY ALL),
x AS (SELECT s.benchmark_id, s.y + 1 AS year, (e.nav / s.nav - e.v / s.v) * 100 AS excess
      FROM d s LEFT JOIN d e ON e.scheme_code = s.scheme_code AND e.benchmark_id = s.benchmark_id AND e.y = s.y + 1)
SELECT benchmark_id, year, count(*) AS funds, count(excess) AS survived, count(*) FILTER (WHERE excess > 0) AS beat,
       100.0 * count(*) FILTER (WHERE excess > 0) / count(*) AS beat_pct, median(excess) AS median_excess_pct
FROM x WHERE EXISTS (SELECT 1 FROM b WHERE b.benchmark_id = x.benchmark_id AND year(index_date) = x.year AND month(index_date) = 12)
GROUP BY benchmark_id, year
"""


def direct_vs_regular_sql(as_of: date, start: date) -> str:
    return f"""
WITH s AS (SELECT scheme_code, trim(regexp_replace(replace(lower(arg_max(scheme_name, scheme_id)), chr(8211), '-'),
                                                   '[ \\t\\r\\n' || chr(160) || ']+', ' ', 'g')) AS name
           FROM mutual_fund_scheme GROUP BY scheme_code),
p AS (SELECT scheme_code, contains(name, 'direct plan') AS direct,
             replace(replace(name, 'direct plan', 'plan'), 'regular plan', 'plan') AS fund_name
      FROM s WHERE contains(name, 'direct plan') <> contains(name, 'regular plan')),
n AS (SELECT scheme_code, nav_date, CAST(nav AS DOUBLE) AS nav FROM ({_q.NAV_LAST}) x WHERE nav > 0 AND nav_date <= DATE '{as_of}'),
r AS (SELECT scheme_code, (arg_max(nav, nav_date) / arg_max(nav, nav_date) FILTER (WHERE nav_date <= DATE '{start}') - 1) * 100 AS ret
      FROM n GROUP BY scheme_code HAVING max(nav_date) >= DATE '{as_of}' - {STALE_AFTER_DAYS}),
g AS (SELECT fund_name, avg(ret) FILTER (WHERE direct) AS d, avg(ret) FILTER (WHERE NOT direct) AS r FROM p JOIN r USING (scheme_code) GROUP BY fund_name)
SELECT fund_name, d AS direct_ret_pct, r AS regular_ret_pct, d - r AS gap_pct FROM g WHERE d IS NOT NULL AND r IS NOT NULL
"""
