"""Published figures that later data has changed.

A NAV that arrives late, or again with another value, changes returns that were
already published. Each stored row is therefore read with the time from which
it was known and the time at which a later load of its key replaced it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navspark.functions import sql as _q
from navspark.functions.returns import pct_change
from navspark.operators.sizing import spread

PUBLISHED_AFTER_DAYS = 10


def month_ends(first: date, last: date) -> list[date]:
    """The last days of all months from that of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [date(m // 12, m % 12 + 1, 1) - timedelta(days=1) for m in months]


def year_before(day: date) -> date:
    return day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)


def _passed(value: Column, limits: Sequence[Column], strictly: bool = False) -> Column:
    """How many of the rising ``limits`` a value has reached (or passed)."""
    return reduce(add, [F.when(value > x if strictly else value >= x, 1).otherwise(0) for x in limits])


def restated_returns(nav: DataFrame, report_dates: Sequence[date], published_after_days: int = PUBLISHED_AFTER_DAYS) -> DataFrame:
    """One-year returns that differ now from what a report said when it was published.

    A report of ``report_date`` was published at midnight ``published_after_days``
    days later. Its return runs between the latest NAVs on or before that date
    and the same day a year earlier. ``published_pct`` uses the rows loaded
    before publication and ``current_pct`` all rows; of a key's rows the one
    with the highest id counts, and the key only if its NAV is above zero. A
    return without a start is NULL, which differs from a number. Returns that
    haven't changed have no row.

    All reports are answered from one pass over the history. What a report can
    use of a series between two of the dates that matter is the latest row, so
    each such stretch is reduced to one row per period of knowledge first.
    """
    reports = sorted(set(report_dates))
    published = [F.lit(datetime.combine(r + timedelta(days=published_after_days), time())).cast("timestamp_ntz") for r in reports]
    ends = sorted({*reports, *map(year_before, reports)})
    later = Window.partitionBy("scheme_code", "nav_date").orderBy("nav_id").rowsBetween(1, Window.unboundedFollowing)
    rows = nav.where(F.col("nav_date") <= reports[-1]).select("nav_id", "scheme_code", "nav_date", "nav", "created_at")
    rows = spread(rows, "scheme_code")
    rows = rows.withColumn("replaced_at", F.min("created_at").over(later)).where("nav > 0")
    # A row is known to the reports numbered from known_from to before known_to; the number after the last stands for now.
    now = len(reports)
    until = F.when(F.col("replaced_at").isNull(), now + 1).otherwise(_passed(F.col("replaced_at"), published))
    rows = rows.select(
        "scheme_code", "nav_date", "nav", _passed(F.col("nav_date"), [F.lit(d) for d in ends], strictly=True).alias("stretch"),
        _passed(F.col("created_at"), published).alias("known_from"), until.alias("known_to"),
    )
    latest = rows.where("known_from < known_to").groupBy("scheme_code", "stretch", "known_from", "known_to")
    latest = latest.agg(F.max("nav_date").alias("nav_date"), F.max_by("nav", "nav_date").alias("nav"))
    asked = [F.struct(F.lit(i).alias("i"), F.lit(r).alias("report_date"), F.lit(year_before(r)).alias("start_date")) for i, r in enumerate(reports)]
    every = latest.select("*", F.inline(F.array(*asked))).where("nav_date <= report_date")

    def change(known: Column) -> Column:
        end, start = (F.max_by("nav", F.when(known & (F.col("nav_date") <= F.col(day)), F.col("nav_date"))) for day in ("report_date", "start_date"))
        return pct_change(end, start)

    then = (F.col("known_from") <= F.col("i")) & (F.col("i") < F.col("known_to"))
    returns = every.groupBy("scheme_code", "report_date").agg(
        change(then).alias("published_pct"), change(F.col("known_to") > now).alias("current_pct")
    )
    return returns.where(~F.col("published_pct").eqNullSafe(F.col("current_pct")))


def restated_returns_sql(first: date, last: date, published_after_days: int = PUBLISHED_AFTER_DAYS) -> str:
    """Reference SQL: both returns worked out anew for each report of the months from ``first`` to ``last``."""

    def returns(known: str) -> str:
        return f"""
SELECT scheme_code, d, {_q.pct("arg_max(nav, nav_date)", "arg_max(nav, nav_date) FILTER (WHERE nav_date <= d - INTERVAL 12 MONTH)")} AS pct
FROM (SELECT scheme_code, nav_date, d, arg_max(struct_pack(v := nav), nav_id).v AS nav
      FROM nav_history JOIN r ON nav_date <= d AND {known} GROUP BY ALL) x
WHERE nav > 0 GROUP BY ALL"""

    return f"""
WITH r AS (SELECT last_day(CAST(m AS DATE)) AS d FROM generate_series(DATE '{first.replace(day=1)}', DATE '{last}', INTERVAL 1 MONTH) g(m)),
p AS ({returns(f"created_at < d + INTERVAL {published_after_days} DAY")}),
c AS ({returns("true")})
SELECT scheme_code, d AS report_date, p.pct AS published_pct, c.pct AS current_pct
FROM p FULL OUTER JOIN c USING (scheme_code, d) WHERE p.pct IS DISTINCT FROM c.pct
"""
