"""Which benchmark a fund really follows, whatever it is mapped to."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navspark.functions import sql as _q
from navspark.operators.returns import BENCH_ROWS_MAX, index_series, nav_series
from navspark.operators.sizing import small

MIN_PERIODS = 60


def usable_levels(bench: DataFrame) -> DataFrame:
    """Index levels above zero and finite, one per benchmark and date, as (benchmark_id, nav_date, index_value)."""
    levels = index_series(bench).where((F.col("index_value") > 0) & (F.col("index_value") < float("inf")))
    return levels.select("benchmark_id", F.col("index_date").alias("nav_date"), "index_value")


def best_fit_benchmark(
    nav: DataFrame, bench: DataFrame, mapping: DataFrame, start: date, end: date, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Per scheme, the benchmark whose moves its NAV follows most closely from ``start`` to ``end``.

    Every scheme is compared with every benchmark over the dates on which both
    have a value; each two consecutive ones give a return of either side.
    Comparisons of fewer than ``min_periods`` returns, or in which one side
    always returned the same, say nothing and don't count. Of equal
    correlations, that with the smallest benchmark id wins. ``mapping_agrees``
    is NULL for schemes that the mapping lacks.

    Benchmarks meet funds by date, which a size-checked broadcast serves, and
    the correlation adds up from partial sums, so a series is never gathered
    in one row. All steps keep the partitioning by scheme.
    """
    fund = nav_series(nav.where(F.col("nav_date").between(start, end))).where("nav > 0")
    fund = fund.select("scheme_code", "nav_date", F.col("nav").cast("double").alias("nav"))
    levels = usable_levels(bench.where(F.col("index_date").between(start, end)))
    steps = Window.partitionBy("scheme_code", "benchmark_id").orderBy("nav_date")
    moves = [F.col(c) / F.lag(c).over(steps) - 1 for c in ("nav", "index_value")]
    both = fund.join(small(levels, BENCH_ROWS_MAX), "nav_date").select("scheme_code", "benchmark_id", moves[0].alias("fund"), moves[1].alias("index"))
    fits = both.where("fund IS NOT NULL").groupBy("scheme_code", "benchmark_id").agg(
        F.try_divide(F.covar_pop("fund", "index"), F.stddev_pop("fund") * F.stddev_pop("index")).alias("correlation"),
        F.count("*").cast("int").alias("periods"),
        ((F.min("fund") < F.max("fund")) & (F.min("index") < F.max("index"))).alias("moves"),
    )
    closest = F.struct((-F.col("correlation")).alias("c"), F.col("benchmark_id").alias("b"))
    best = fits.where(F.col("moves") & (F.col("periods") >= min_periods)).groupBy("scheme_code")
    best = best.agg(F.min_by(F.struct("benchmark_id", "correlation", "periods"), closest).alias("best")).select("scheme_code", "best.*")
    stored = best.select("scheme_code", "benchmark_id").join(mapping.select("scheme_code", F.col("benchmark_id").alias("mapped")), "scheme_code")
    agrees = stored.groupBy("scheme_code").agg(F.coalesce(F.max(F.col("mapped") == F.col("benchmark_id")), F.lit(False)).alias("mapping_agrees"))
    return best.join(agrees, "scheme_code", "left").select("scheme_code", "benchmark_id", "correlation", "periods", "mapping_agrees")


def best_fit_benchmark_sql(start: date, end: date, min_periods: int = MIN_PERIODS) -> str:
    """Reference SQL for ``best_fit_benchmark``."""
    return f"""
WITH f AS (SELECT scheme_code, nav_date AS d, CAST(nav AS DOUBLE) AS nav FROM ({_q.NAV_LAST}) n
           WHERE nav > 0 AND nav_date BETWEEN DATE '{start}' AND DATE '{end}'),
b AS (SELECT benchmark_id, index_date AS d, index_value FROM ({_q.INDEX_LAST}) i WHERE index_value > 0 AND isfinite(index_value)),
m AS (SELECT scheme_code, benchmark_id, nav / lag(nav) OVER w - 1 AS x, index_value / lag(index_value) OVER w - 1 AS y
      FROM f JOIN b USING (d) WINDOW w AS (PARTITION BY scheme_code, benchmark_id ORDER BY d)),
c AS (SELECT scheme_code, benchmark_id, corr(x, y) AS correlation, count(*) AS periods FROM m WHERE x IS NOT NULL
      GROUP BY ALL HAVING count(*) >= {min_periods} AND min(x) < max(x) AND min(y) < max(y)),
best AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY correlation DESC, benchmark_id) = 1)
SELECT scheme_code, benchmark_id, correlation, periods,
       (SELECT bool_or(s.benchmark_id IS NOT DISTINCT FROM best.benchmark_id) FROM scheme_benchmark_mapping s WHERE s.scheme_code = best.scheme_code)
         AS mapping_agrees
FROM best
"""
