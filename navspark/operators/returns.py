"""Fund and benchmark returns, and fund-versus-benchmark comparisons.

Series are keyed ``(scheme_code, nav_date)`` or ``(benchmark_id,
index_date)``. A key loaded twice is first reduced to its last load (highest
surrogate id). Windows are partitioned by series, which is bounded by the
calendar; the hot key of the NAV tables is the fund-house code, never a
window partition here. Formulas are in ``navspark.functions.returns``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navspark.functions import sql as _q
from navspark.functions.returns import day_return, growth_from_start, pct_change, series_window
from navspark.operators.topk import top_k_per_group
from navspark.operators.sizing import small, spread

# Benchmark levels are bounded by benchmarks times trading days; up to this
# many rows they are broadcast to the fund side, so a benchmark that a third
# of all funds follow adds no skew to the join. Past it the join shuffles and
# AQE splits skewed partitions.
BENCH_ROWS_MAX = 1_000_000


def _last_value(df: DataFrame, keys: list[str], id_col: str, value_col: str) -> DataFrame:
    """One row per key: the value of the highest id.

    The rows are shuffled once by the series id (the first key), into parts
    of a bounded number of rows; the aggregation and the per-series window
    that follows both reuse that partitioning, so a return computation costs
    one exchange. Repeated keys are rare, so a map-side combine would save
    little. ``max_by`` over a
    fixed-width value and id keeps the aggregation a hash aggregation.
    """
    return (
        spread(df.select(id_col, *keys, value_col), keys[0])
        .groupBy(*keys)
        .agg(F.max(id_col).alias(id_col), F.max_by(value_col, id_col).alias(value_col))
        .select(id_col, *keys, value_col)
    )


def nav_series(nav: DataFrame) -> DataFrame:
    """One row per (scheme_code, nav_date): the highest nav_id."""
    return _last_value(nav, ["scheme_code", "nav_date"], "nav_id", "nav")


def index_series(bench: DataFrame) -> DataFrame:
    """One row per (benchmark_id, index_date): the highest history_id."""
    return _last_value(
        bench, ["benchmark_id", "index_date"], "history_id", "index_value"
    )


def with_fund_returns(series: DataFrame) -> DataFrame:
    w = series_window("scheme_code", "nav_date")
    return series.withColumn("growth_from_start_pct", growth_from_start(F.col("nav"), w)).withColumn(
        "day_return_pct", day_return(F.col("nav"), w)
    )


def recompute_returns(nav: DataFrame) -> DataFrame:
    """Growth from start and day return for every key over the whole history."""
    return with_fund_returns(nav_series(nav)).select(
        "scheme_code", "nav_date", "nav", "growth_from_start_pct", "day_return_pct"
    )


def benchmark_growth(bench: DataFrame) -> DataFrame:
    w = series_window("benchmark_id", "index_date")
    return (
        index_series(bench)
        .withColumn("growth_from_start_pct", growth_from_start(F.col("index_value"), w))
        .select("benchmark_id", "index_date", "growth_from_start_pct")
    )


def returns_on(nav: DataFrame, target: Column) -> DataFrame:
    """Both returns of every key dated ``target``, from history up to it.

    Only three values per scheme matter: its first NAV, the NAV on the target
    date and the NAV of the last stored date before it. One grouped
    aggregation finds them with partial aggregation before the shuffle, so
    filling a day costs a scan, not a sort of the whole history.
    """
    s = nav.where(F.col("nav_date") <= target)
    # Highest nav_id wins inside a date, so order by (date, id) ascending for
    # "last" and by (date, -id) for "first".
    per = s.groupBy("scheme_code").agg(
        F.min_by("nav", F.struct(F.col("nav_date"), (-F.col("nav_id")).alias("i"))).alias("_first"),
        F.max_by("nav", F.when(F.col("nav_date") == target, F.col("nav_id"))).alias("_today"),
        F.max_by("nav", F.when(F.col("nav_date") < target, F.struct("nav_date", "nav_id"))).alias("_prev"),
        F.count_if(F.col("nav_date") == target).alias("_on_target"),
        F.count_if(F.col("nav_date") < target).alias("_before"),
    )
    return per.where(F.col("_on_target") > 0).select(
        "scheme_code",
        target.alias("nav_date"),
        pct_change(F.col("_today"), F.col("_first")).alias("growth_from_start_pct"),
        F.when(F.col("_before") == 0, F.lit(0.0))
        .otherwise(F.coalesce(pct_change(F.col("_today"), F.col("_prev")), F.lit(0.0)))
        .alias("day_return_pct"),
    )


def fill_returns(nav: DataFrame, target: Column) -> DataFrame:
    """Rows dated ``target`` with returns written where either is NULL.

    ``nav`` carries the two return columns (NULL when the table lacks them).
    """
    fresh = returns_on(nav, target).alias("r")
    today = nav.where(F.col("nav_date") == target).alias("t")
    need = F.col("t.growth_from_start_pct").isNull() | F.col("t.day_return_pct").isNull()
    j = today.join(fresh, ["scheme_code", "nav_date"], "left")
    cols = []
    for c in nav.columns:
        if c in ("growth_from_start_pct", "day_return_pct"):
            cols.append(F.when(need, F.col(f"r.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in ("scheme_code", "nav_date"):
            cols.append(F.col(c))
        else:
            cols.append(F.col(f"t.{c}"))
    return j.select(*cols)


def returns_between(nav: DataFrame, start: date, end: date) -> DataFrame:
    """Both returns of every key dated ``start``..``end``, each from history
    up to its own date, without a window over the whole history.

    Per scheme, one hash aggregation over the scan finds the first NAV and
    the last NAV stored before ``start`` (the seed of the first day's
    return). Only the rows inside the range, plus one seed row per scheme,
    then go through the per-scheme window. For a catch-up of a few days the
    sort therefore covers a few days of rows, not the history.
    """
    lo, hi = F.lit(start), F.lit(end)
    s = nav.where(F.col("nav_date") <= hi)
    per = s.groupBy("scheme_code").agg(
        F.min_by("nav", F.struct(F.col("nav_date"), (-F.col("nav_id")).alias("i"))).alias("_first"),
        F.max_by("nav", F.when(F.col("nav_date") < lo, F.struct("nav_date", "nav_id"))).alias("_seed_nav"),
        F.max(F.when(F.col("nav_date") < lo, F.col("nav_date"))).alias("_seed_date"),
    )
    in_range = nav_series(s.where(F.col("nav_date") >= lo)).select(
        "scheme_code", "nav_date", "nav", F.lit(False).alias("_seed")
    )
    seeds = per.where(F.col("_seed_date").isNotNull()).select(
        "scheme_code", F.col("_seed_date").alias("nav_date"), F.col("_seed_nav").alias("nav"), F.lit(True).alias("_seed")
    )
    w = series_window("scheme_code", "nav_date")
    rows = in_range.unionByName(seeds).withColumn("day_return_pct", day_return(F.col("nav"), w))
    return (
        rows.where(~F.col("_seed"))
        .join(per.select("scheme_code", "_first"), "scheme_code")
        .select(
            "scheme_code",
            "nav_date",
            "nav",
            pct_change(F.col("nav"), F.col("_first")).alias("growth_from_start_pct"),
            "day_return_pct",
        )
    )


def catch_up_returns(nav: DataFrame, start: date, end: date) -> DataFrame:
    """Rows dated ``start``..``end`` with returns filled where either is NULL.

    Filling date by date, each from history up to it, equals
    ``returns_between`` over the range, because a day's returns read only
    that day's and earlier NAVs. The rows keep their ids; repeated keys get
    their key's values.
    """
    fresh = returns_between(nav, start, end).select(
        "scheme_code", "nav_date", F.col("growth_from_start_pct").alias("_g"), F.col("day_return_pct").alias("_d")
    )
    rows = nav.where(F.col("nav_date").between(F.lit(start), F.lit(end)))
    need = F.col("growth_from_start_pct").isNull() | F.col("day_return_pct").isNull()
    j = rows.join(fresh, ["scheme_code", "nav_date"], "left")
    return j.withColumn("growth_from_start_pct", F.when(need, F.col("_g")).otherwise(F.col("growth_from_start_pct"))).withColumn(
        "day_return_pct", F.when(need, F.col("_d")).otherwise(F.col("day_return_pct"))
    ).select(*nav.columns)


def fill_benchmark_growth(bench: DataFrame, benchmark_ids: DataFrame, target: Column) -> DataFrame:
    """History rows of the given benchmarks dated ``target``, growth written
    where NULL, computed over levels up to ``target``."""
    b = bench.join(small(benchmark_ids), "benchmark_id")
    s = b.where(F.col("index_date") <= target)
    per = s.groupBy("benchmark_id").agg(
        F.min_by("index_value", F.struct(F.col("index_date"), (-F.col("history_id")).alias("i"))).alias("_first"),
        F.max_by("index_value", F.when(F.col("index_date") == target, F.col("history_id"))).alias("_today"),
    )
    g = per.select("benchmark_id", pct_change(F.col("_today"), F.col("_first")).alias("_g"))
    today = b.where(F.col("index_date") == target).join(g, "benchmark_id", "left")
    return today.withColumn(
        "growth_from_start_pct", F.coalesce(F.col("growth_from_start_pct"), F.col("_g"))
    ).select(*bench.columns)


def mirror_returns(history: DataFrame, current: DataFrame, target: Column) -> DataFrame:
    """current_nav rows dated ``target`` with the returns of their key in
    nav_history (computed from history up to ``target``), NULL when absent."""
    r = returns_on(history, target)
    return current.where(F.col("nav_date") == target).join(r, ["scheme_code", "nav_date"], "left")


def trailing_month_start(as_of: Column, months: int = 1) -> Column:
    return F.add_months(as_of, -months)


def compare_to_benchmark(nav: DataFrame, schemes: DataFrame, mapping: DataFrame, bench: DataFrame, as_of: Column) -> DataFrame:
    """Each mapped fund's NAV beside its benchmark's level on the same date,
    from ``as_of`` minus one month on. Repeated rows on any side multiply."""
    start = trailing_month_start(as_of)
    n = nav.where(F.col("nav_date") >= start).select("scheme_code", "nav_date", "nav")
    b = bench.where(F.col("index_date") >= start).select(
        "benchmark_id", F.col("index_date").alias("nav_date"), "index_value"
    )
    return (
        n.join(schemes.select("scheme_code", "scheme_name"), "scheme_code")
        .join(mapping.select("scheme_code", "benchmark_id"), "scheme_code")
        .join(small(b, BENCH_ROWS_MAX), ["benchmark_id", "nav_date"])
        .select("scheme_code", "scheme_name", "nav_date", "nav", "index_value")
    )


def growth_comparison(nav: DataFrame, mapping: DataFrame, bench: DataFrame) -> DataFrame:
    """Fund and benchmark growth on every common date of a mapped pair, and
    both rebased to the pair's first common date with usable values."""
    fund = with_fund_returns(nav_series(nav)).select(
        "scheme_code", "nav_date", "nav", F.col("growth_from_start_pct").alias("fund_growth_pct")
    )
    w = series_window("benchmark_id", "index_date")
    idx = index_series(bench).select(
        "benchmark_id",
        F.col("index_date").alias("nav_date"),
        "index_value",
        growth_from_start(F.col("index_value"), w).alias("bench_growth_pct"),
    )
    pairs = mapping.select("scheme_code", "benchmark_id").distinct()
    j = fund.join(pairs, "scheme_code").join(small(idx, BENCH_ROWS_MAX), ["benchmark_id", "nav_date"])
    usable = (
        F.col("nav").isNotNull() & (F.col("nav") != 0) & F.col("index_value").isNotNull() & (F.col("index_value") != 0)
    )
    wp = Window.partitionBy("scheme_code", "benchmark_id").orderBy("nav_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    base = F.first(F.when(usable, F.struct(F.col("nav").alias("n"), F.col("index_value").alias("v"))), ignorenulls=True).over(wp)
    j = j.withColumn("_base", base)
    fr = pct_change(F.col("nav"), F.col("_base.n"))
    br = pct_change(F.col("index_value"), F.col("_base.v"))
    return j.select(
        "scheme_code",
        "benchmark_id",
        "nav_date",
        "fund_growth_pct",
        "bench_growth_pct",
        fr.alias("fund_rebased_pct"),
        br.alias("bench_rebased_pct"),
        (fr - br).alias("excess_pct"),
    )


def top_funds_vs_benchmark(
    nav: DataFrame, mapping: DataFrame, bench: DataFrame, as_of: Column, k: int = 10
) -> DataFrame:
    """Per benchmark, the ``k`` mapped funds with the largest excess return
    over the trailing month (first to last common date with usable values)."""
    start = trailing_month_start(as_of)
    n = nav_series(nav.where(F.col("nav_date").between(start, as_of))).select("scheme_code", "nav_date", "nav")
    b = index_series(bench.where(F.col("index_date").between(start, as_of))).select(
        "benchmark_id", F.col("index_date").alias("nav_date"), "index_value"
    )
    pairs = mapping.select("scheme_code", "benchmark_id").distinct()
    j = (
        n.join(pairs, "scheme_code")
        .join(small(b, BENCH_ROWS_MAX), ["benchmark_id", "nav_date"])
        .where((F.col("nav") != 0) & (F.col("index_value") != 0))
    )
    v = F.struct("nav", "index_value")
    per = j.groupBy("scheme_code", "benchmark_id").agg(
        F.min_by(v, "nav_date").alias("_b"), F.max_by(v, "nav_date").alias("_e"), F.count(F.lit(1)).alias("_n")
    )
    per = per.where(F.col("_n") >= 2).select(
        "benchmark_id",
        "scheme_code",
        pct_change(F.col("_e.nav"), F.col("_b.nav")).alias("fund_ret_pct"),
        pct_change(F.col("_e.index_value"), F.col("_b.index_value")).alias("bench_ret_pct"),
    ).withColumn("excess_pct", F.col("fund_ret_pct") - F.col("bench_ret_pct"))
    ranked = top_k_per_group(
        per, ["benchmark_id"], [F.col("excess_pct").desc_nulls_last(), F.col("scheme_code").asc()], k, salt_col="scheme_code"
    )
    return ranked.select("benchmark_id", "rank", "scheme_code", "fund_ret_pct", "bench_ret_pct", "excess_pct")


def trailing_period_returns(nav: DataFrame, as_of: date, months: tuple[int, ...] = (1, 3, 6, 12, 36)) -> DataFrame:
    """Point-to-point returns per scheme over trailing month periods.

    End is the latest usable row on or before ``as_of``; the start of an
    ``m``-month period is the latest on or before ``as_of`` minus ``m``
    months. All ends are found in one grouped aggregation.
    """
    s = nav_series(nav.where(F.col("nav_date") <= F.lit(as_of))).where(F.col("nav").isNotNull())
    aggs = [F.max_by("nav", "nav_date").alias("_end"), F.max("nav_date").alias("end_date")]
    for m in months:
        cut = F.add_months(F.lit(as_of), -m)
        aggs.append(F.max_by("nav", F.when(F.col("nav_date") <= cut, F.col("nav_date"))).alias(f"_s{m}"))
    per = s.groupBy("scheme_code").agg(*aggs)
    return per.select(
        "scheme_code",
        "end_date",
        *[pct_change(F.col("_end"), F.col(f"_s{m}")).alias(f"ret_{m}m") for m in months],
    )


# ------------------------------------------------ reference SQL (DuckDB)

RECOMPUTE_RETURNS_SQL = f"""
WITH s AS ({_q.NAV_LAST})
SELECT scheme_code, nav_date, nav,
       {_q.pct("nav", "first_value(nav) OVER w")} AS growth_from_start_pct,
       coalesce({_q.pct("nav", "lag(nav) OVER w")}, 0) AS day_return_pct
FROM s WINDOW w AS (PARTITION BY scheme_code ORDER BY nav_date)
"""

BENCHMARK_GROWTH_SQL = f"""
WITH s AS ({_q.INDEX_LAST})
SELECT benchmark_id, index_date, {_q.pct("index_value", "first_value(index_value) OVER w")} AS growth_from_start_pct
FROM s WINDOW w AS (PARTITION BY benchmark_id ORDER BY index_date)
"""

MIRROR_RETURNS_SQL = f"""
WITH t AS (SELECT coalesce(max(nav_date), DATE '2025-12-22') AS t FROM current_nav),
s AS (SELECT n.* FROM ({_q.NAV_LAST}) n, t WHERE n.nav_date <= t.t),
r AS (SELECT scheme_code, nav_date,
             {_q.pct("nav", "first_value(nav) OVER w")} AS growth_from_start_pct,
             coalesce({_q.pct("nav", "lag(nav) OVER w")}, 0) AS day_return_pct
      FROM s WINDOW w AS (PARTITION BY scheme_code ORDER BY nav_date))
SELECT c.nav_id, c.scheme_code, c.nav_date, r.growth_from_start_pct, r.day_return_pct
FROM current_nav c JOIN t ON c.nav_date = t.t
LEFT JOIN r ON r.scheme_code = c.scheme_code AND r.nav_date = c.nav_date
"""

COMPARE_TO_BENCHMARK_SQL = """
SELECT n.scheme_code, s.scheme_name, n.nav_date, n.nav, b.index_value
FROM nav_history n
JOIN mutual_fund_scheme s ON s.scheme_code = n.scheme_code
JOIN scheme_benchmark_mapping m ON m.scheme_code = n.scheme_code
JOIN benchmark_history b ON b.benchmark_id = m.benchmark_id AND b.index_date = n.nav_date
WHERE n.nav_date >= DATE '2025-11-19'
"""

GROWTH_COMPARISON_SQL = f"""
WITH f AS (SELECT scheme_code, nav_date, nav,
                  {_q.pct("nav", "first_value(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date)")} AS fund_growth_pct
           FROM ({_q.NAV_LAST})),
b AS (SELECT benchmark_id, index_date, index_value,
             {_q.pct("index_value", "first_value(index_value) OVER (PARTITION BY benchmark_id ORDER BY index_date)")}
               AS bench_growth_pct
      FROM ({_q.INDEX_LAST})),
p AS (SELECT DISTINCT scheme_code, benchmark_id FROM scheme_benchmark_mapping),
j AS (SELECT f.scheme_code, p.benchmark_id, f.nav_date, f.nav, b.index_value, f.fund_growth_pct, b.bench_growth_pct
      FROM f JOIN p USING (scheme_code) JOIN b ON b.benchmark_id = p.benchmark_id AND b.index_date = f.nav_date),
base AS (SELECT scheme_code, benchmark_id, arg_min(nav, nav_date) AS bn, arg_min(index_value, nav_date) AS bv,
                min(nav_date) AS bd
         FROM j WHERE nav IS NOT NULL AND nav <> 0 AND index_value IS NOT NULL AND index_value <> 0
         GROUP BY scheme_code, benchmark_id),
r AS (SELECT j.*, CASE WHEN j.nav_date >= base.bd THEN {_q.pct("j.nav", "base.bn")} END AS fund_rebased_pct,
             CASE WHEN j.nav_date >= base.bd THEN {_q.pct("j.index_value", "base.bv")} END AS bench_rebased_pct
      FROM j LEFT JOIN base USING (scheme_code, benchmark_id))
SELECT scheme_code, benchmark_id, nav_date, fund_growth_pct, bench_growth_pct, fund_rebased_pct, bench_rebased_pct,
       fund_rebased_pct - bench_rebased_pct AS excess_pct
FROM r
"""

TOP_FUNDS_VS_BENCHMARK_SQL = f"""
WITH n AS (SELECT * FROM ({_q.NAV_LAST}) WHERE nav_date BETWEEN DATE '2025-11-19' AND DATE '2025-12-19'),
b AS (SELECT * FROM ({_q.INDEX_LAST}) WHERE index_date BETWEEN DATE '2025-11-19' AND DATE '2025-12-19'),
p AS (SELECT DISTINCT scheme_code, benchmark_id FROM scheme_benchmark_mapping),
j AS (SELECT p.scheme_code, p.benchmark_id, n.nav_date, n.nav, b.index_value
      FROM n JOIN p USING (scheme_code) JOIN b ON b.benchmark_id = p.benchmark_id AND b.index_date = n.nav_date
      WHERE n.nav <> 0 AND b.index_value <> 0),
e AS (SELECT scheme_code, benchmark_id, count(*) AS k,
             {_q.pct("arg_max(nav, nav_date)", "arg_min(nav, nav_date)")} AS fund_ret_pct,
             {_q.pct("arg_max(index_value, nav_date)", "arg_min(index_value, nav_date)")} AS bench_ret_pct
      FROM j GROUP BY scheme_code, benchmark_id HAVING count(*) >= 2),
x AS (SELECT *, fund_ret_pct - bench_ret_pct AS excess_pct,
             CAST(row_number() OVER (PARTITION BY benchmark_id ORDER BY fund_ret_pct - bench_ret_pct DESC, scheme_code)
                  AS INTEGER) AS rank
      FROM e)
SELECT benchmark_id, rank, scheme_code, fund_ret_pct, bench_ret_pct, excess_pct FROM x WHERE rank <= 10
"""

_RET_SEP = ",\n"
_RET_TAIL = "\nFROM s GROUP BY scheme_code\n"
TRAILING_PERIOD_RETURNS_SQL = f"""
WITH s AS (SELECT * FROM ({_q.NAV_LAST}) WHERE nav IS NOT NULL AND nav_date <= DATE '2025-12-19')
SELECT scheme_code, max(nav_date) AS end_date,
""" + _RET_SEP.join(
    f"""  {_q.pct("arg_max(nav, nav_date)", f"arg_max(nav, nav_date) FILTER (WHERE nav_date <= DATE '2025-12-19' - INTERVAL {m} MONTH)")} AS ret_{m}m"""
    for m in (1, 3, 6, 12, 36)
) + _RET_TAIL


def catch_up_returns_sql(start: date, end: date) -> str:
    """Reference SQL: the full recompute restricted to ``start``..``end``."""
    return f"""
SELECT scheme_code, nav_date, growth_from_start_pct, day_return_pct FROM ({RECOMPUTE_RETURNS_SQL}) r
WHERE nav_date BETWEEN DATE '{start.isoformat()}' AND DATE '{end.isoformat()}'
"""


def fill_returns_sql(run_date: date) -> str:
    """Reference SQL: every nav_history row dated T (the latest current_nav
    date, else the run date) with its key's returns over history up to T."""
    return f"""
WITH t AS (SELECT coalesce(max(nav_date), DATE '{run_date.isoformat()}') AS t FROM current_nav),
s AS (SELECT n.* FROM ({_q.NAV_LAST}) n, t WHERE n.nav_date <= t.t),
r AS (SELECT scheme_code, nav_date,
             {_q.pct("nav", "first_value(nav) OVER w")} AS growth_from_start_pct,
             coalesce({_q.pct("nav", "lag(nav) OVER w")}, 0) AS day_return_pct
      FROM s WINDOW w AS (PARTITION BY scheme_code ORDER BY nav_date))
SELECT h.nav_id, h.scheme_code, h.nav_date, r.growth_from_start_pct, r.day_return_pct
FROM nav_history h JOIN t ON h.nav_date = t.t
LEFT JOIN r ON r.scheme_code = h.scheme_code AND r.nav_date = h.nav_date
"""


def fill_benchmark_growth_sql(run_date: date, benchmark: str = "NIFTY 50") -> str:
    """Reference SQL: the named benchmark's rows dated T with growth over its
    levels up to T (T = the latest current_nav date, else the run date)."""
    return f"""
WITH t AS (SELECT coalesce(max(nav_date), DATE '{run_date.isoformat()}') AS t FROM current_nav),
ids AS (SELECT benchmark_id FROM benchmark_index WHERE benchmark_name = '{benchmark}'),
s AS (SELECT b.* FROM ({_q.INDEX_LAST}) b, t
      WHERE b.index_date <= t.t AND b.benchmark_id IN (SELECT benchmark_id FROM ids)),
g AS (SELECT benchmark_id, index_date,
             {_q.pct("index_value", "first_value(index_value) OVER (PARTITION BY benchmark_id ORDER BY index_date)")} AS g
      FROM s)
SELECT h.history_id, h.benchmark_id, h.index_date, g.g AS growth_from_start_pct
FROM benchmark_history h JOIN t ON h.index_date = t.t
JOIN g ON g.benchmark_id = h.benchmark_id AND g.index_date = h.index_date
"""
