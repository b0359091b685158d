"""What regular investing earned: monthly plans and their money-weighted return."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navspark.operators.returns import nav_series

SOLVER_STEPS = 30
"""Newton steps for a rate. The equation is convex, so that each step lands on the same side, and far fewer suffice."""

# With x = ln(1 + r) and ages in years, the instalments grow to sum(exp(x * age)) times one of them. The logarithm of
# that sum rises between the youngest and the oldest age per unit of x, so that Newton's steps neither stall nor run off.
# The largest exponent is taken out of the sum, which keeps it in range whatever the rate.
_LARGEST = "greatest(x * oldest, x * youngest)"
_LOG_RATE = f"""
  aggregate(sequence(1, {SOLVER_STEPS}), 0D, (x, step) -> aggregate(ages, named_struct('s', 0D, 't', 0D),
    (a, age) -> named_struct('s', a.s + exp(x * age - {_LARGEST}), 't', a.t + age * exp(x * age - {_LARGEST})),
    a -> x - ({_LARGEST} + ln(a.s) - ln(times)) * a.s / a.t))
"""


def sip_returns(nav: DataFrame, as_of: date, instalment: float = 1000.0, months_from_days: int = 365) -> DataFrame:
    """Per scheme, the worth of a monthly investment plan and its annualised money-weighted return.

    The plan buys for ``instalment`` on the scheme's first NAV date of every
    month, up to but not on its last NAV date by ``as_of``, when the units are
    valued. The return is the yearly rate at which the instalments grow to that
    value; it is NULL for plans younger than ``months_from_days`` days, whose
    annual rate would say little. A scheme with a single NAV date has no row.

    A series is first reduced to its months, and the rate is solved over them
    by SQL functions, for all schemes at once.
    """
    series = nav_series(nav.where(F.col("nav_date") <= as_of)).where("nav > 0")
    months = series.groupBy("scheme_code", F.trunc("nav_date", "month").alias("month")).agg(
        F.min("nav_date").alias("bought_on"),
        F.min_by("nav", "nav_date").cast("double").alias("price"),
        F.max("nav_date").alias("last"),
        F.max_by("nav", "nav_date").cast("double").alias("latest"),
    )
    plans = months.groupBy("scheme_code").agg(
        F.max("last").alias("end_date"), F.max_by("latest", "last").alias("end_nav"), F.array_sort(F.collect_list(F.struct("bought_on", "price"))).alias("bought")
    )
    plans = plans.withColumn("bought", F.expr("filter(bought, b -> b.bought_on < end_date)")).where("size(bought) > 0")
    plans = plans.withColumn("times", F.expr("aggregate(bought, 0D, (units, b) -> units + 1 / b.price) * end_nav"))
    plans = plans.withColumn("ages", F.expr("transform(bought, b -> datediff(end_date, b.bought_on) / 365D)"))
    plans = plans.withColumns({"oldest": F.array_max("ages"), "youngest": F.array_min("ages")})
    rate = F.round(100 * F.expr(f"expm1({_LOG_RATE})"), 4)
    return plans.select(
        "scheme_code",
        "end_date",
        F.size("bought").alias("instalments"),
        (instalment * F.col("times")).alias("end_value"),
        F.when(F.datediff("end_date", F.col("bought")[0]["bought_on"]) >= months_from_days, rate).alias("xirr_pct"),
    )
