"""The fund scorecard: latest NAV, returns and standing of each live scheme among its category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navspark.functions import sql as _q
from navspark.functions.returns import pct_change
from navspark.operators.performance import STALE_AFTER_DAYS
from navspark.operators.ranks import value_ranks
from navspark.operators.returns import nav_series


def fund_scorecard(nav: DataFrame, schemes: DataFrame, companies: DataFrame, as_of: date) -> DataFrame:
    """One row per listed scheme whose latest NAV is at most ``STALE_AFTER_DAYS`` days old.

    Returns run to the latest NAV from the latest one on or before the same day
    one and three years before ``as_of``; that over three years is per year.
    A scheme code stored more than once takes its last row. Categories are
    the type texts in lower case without surrounding blanks. Rank and quartile
    count the category's schemes with a one-year return, the best first.
    """

    def on_or_before(months: int) -> Column:
        return F.max_by("nav", F.when(F.col("nav_date") <= F.add_months(F.lit(as_of), -months), F.col("nav_date")))

    series = nav_series(nav.where(F.col("nav_date") <= as_of)).where("nav > 0")
    ends = series.groupBy("scheme_code").agg(
        F.max("nav_date").alias("nav_date"), F.max_by("nav", "nav_date").alias("nav"), on_or_before(12).alias("start_1y"), on_or_before(36).alias("start_3y")
    )
    category = F.nullif(F.btrim(F.lower("scheme_type"), F.lit(" \t")), F.lit(""))
    latest = schemes.groupBy("scheme_code").agg(F.max_by(F.struct("scheme_name", "scheme_type", "company_id"), "scheme_id").alias("last"))
    latest = latest.select("scheme_code", "last.*").withColumn("category", category)
    named = companies.groupBy("company_id").agg(F.min("company_name").alias("company_name"))
    yearly = F.pow(F.col("nav").cast("double") / F.col("start_3y").cast("double"), F.lit(1 / 3))
    live = ends.where(F.col("nav_date") >= as_of - timedelta(days=STALE_AFTER_DAYS)).join(latest, "scheme_code").join(named, "company_id", "left")
    live = live.withColumn("ret_1y_pct", pct_change(F.col("nav"), F.col("start_1y"))).withColumn("ret_3y_pa_pct", F.round((yearly - 1) * 100, 4))
    ranked = live.join(value_ranks(live, "category", "ret_1y_pct"), ["category", "ret_1y_pct"], "left")
    return ranked.select(
        "scheme_code", "scheme_name", "company_name", "category", "nav_date", "nav", "ret_1y_pct", "ret_3y_pa_pct",
        F.col("rank").cast("int").alias("category_rank"), F.col("peers").cast("int").alias("peers"),
        F.ceil(4 * F.col("rank") / F.col("peers")).cast("int").alias("quartile"),
    )


def fund_scorecard_sql(as_of: date) -> str:
    """Reference SQL for ``fund_scorecard``."""
    day = f"DATE '{as_of}'"
    return f"""
WITH s AS (SELECT scheme_code, nav_date, nav FROM ({_q.NAV_LAST}) n WHERE nav > 0 AND nav_date <= {day}),
e AS (SELECT scheme_code, max(nav_date) AS nav_date, arg_max(nav, nav_date) AS nav,
             arg_max(nav, nav_date) FILTER (WHERE nav_date <= {day} - INTERVAL 12 MONTH) AS y1,
             arg_max(nav, nav_date) FILTER (WHERE nav_date <= {day} - INTERVAL 36 MONTH) AS y3 FROM s GROUP BY scheme_code),
l AS (SELECT * FROM mutual_fund_scheme QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY scheme_id DESC) = 1),
x AS (SELECT e.scheme_code, scheme_name, (SELECT min(company_name) FROM mutual_fund_company c WHERE c.company_id = l.company_id) AS company_name,
             nullif(trim(lower(scheme_type), ' ' || chr(9)), '') AS category, nav_date, nav, {_q.pct("nav", "y1")} AS ret_1y_pct,
             {_q.round4("(pow(CAST(nav AS DOUBLE) / CAST(y3 AS DOUBLE), 1.0 / 3) - 1) * 100")} AS ret_3y_pa_pct
      FROM e JOIN l USING (scheme_code) WHERE nav_date >= {day} - {STALE_AFTER_DAYS}),
r AS (SELECT scheme_code, rank() OVER (PARTITION BY category ORDER BY ret_1y_pct DESC) AS k, count(*) OVER (PARTITION BY category) AS n
      FROM x WHERE category IS NOT NULL AND ret_1y_pct IS NOT NULL)
SELECT x.*, k AS category_rank, n AS peers, CAST(ceil(4.0 * k / n) AS INTEGER) AS quartile FROM x LEFT JOIN r USING (scheme_code)
"""
