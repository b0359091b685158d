"""Performance reports on series worked out by hand."""

from datetime import date
from decimal import Decimal

import pytest

from navspark.operators.dimensions import isin_directory
from navspark.operators.performance import benchmark_beat_rate, capture_ratios, direct_vs_regular, rolling_returns

NAV = "nav_id long, scheme_code long, nav_date date, nav decimal(10,4)"
LEVEL = "history_id long, benchmark_id long, index_date date, index_value double"


def _navs(spark, rows):
    return spark.createDataFrame([(i, c, d, None if v is None else Decimal(str(v))) for i, (c, d, v) in enumerate(rows)], NAV)


def _levels(spark, rows):
    return spark.createDataFrame([(i, 1, d, float(v)) for i, (d, v) in enumerate(rows)], LEVEL)


def test_rolling_returns_start_on_the_last_value_a_year_before(spark):
    days = [(date(2023, 2, 27), 100), (date(2023, 2, 28), None), (date(2023, 3, 1), 200), (date(2024, 2, 29), 110), (date(2024, 3, 1), 50)]
    got = {r["nav_date"]: r["ret_1y_pct"] for r in rolling_returns(_navs(spark, [(1, *d) for d in days])).collect()}
    assert got == {days[0][0]: None, days[1][0]: None, days[2][0]: None, days[3][0]: 10.0, days[4][0]: -75.0}


def test_a_fund_that_is_its_index_captures_all_of_it(spark):
    levels = [(date(2025, 1, d), v) for d, v in ((1, 100), (2, 110), (3, 99), (4, 120), (5, 108))]
    fund = [(1, d, v) for d, v in levels if d.day != 2] + [(2, d, None if d.day == 3 else v) for d, v in levels]
    mapping = spark.createDataFrame([(1, 1), (1, 1), (2, 1)], "scheme_code long, benchmark_id long")
    rows = capture_ratios(_navs(spark, fund), mapping, _levels(spark, levels), date(2025, 1, 1), date(2025, 1, 31)).collect()
    assert {(r["scheme_code"], r["up_periods"], r["down_periods"]) for r in rows} == {(1, 1, 2), (2, 2, 1)}
    assert all(r[c] == pytest.approx(100) for r in rows for c in ("up_capture_pct", "down_capture_pct"))


def test_closed_funds_do_not_beat_the_benchmark(spark):
    levels = _levels(spark, [(date(2023, 12, 29), 100), (date(2024, 12, 30), 110)])
    navs = [(1, date(2023, 12, 29), 10), (1, date(2024, 12, 30), 12), (2, date(2023, 12, 29), 10), (2, date(2024, 6, 3), 90)]
    mapping = spark.createDataFrame([(1, 1), (2, 1)], "scheme_code long, benchmark_id long")
    (row,) = benchmark_beat_rate(_navs(spark, navs), mapping, levels).collect()
    assert (row["year"], row["funds"], row["survived"], row["beat"], row["beat_pct"]) == (2024, 2, 1, 1, 50.0)
    assert row["median_excess_pct"] == pytest.approx(10)


def test_plans_of_a_fund_are_matched_by_name(spark):
    names = ["Alpha Fund – Direct  Plan", "alpha fund - regular plan ", "Beta Direct Plan", "Alpha Fund"]
    schemes = spark.createDataFrame(list(enumerate(names, 1)), "scheme_code long, scheme_name string").selectExpr("*", "scheme_code AS scheme_id")
    navs = [(c, d, v) for c, end in ((1, 12), (2, 11), (3, 15), (4, 15)) for d, v in ((date(2024, 1, 1), 10), (date(2025, 1, 1), end))]
    (row,) = direct_vs_regular(_navs(spark, navs), schemes, date(2025, 1, 2), date(2024, 1, 2)).collect()
    assert row["fund_name"] == "alpha fund - plan"
    assert (row["direct_ret_pct"], row["regular_ret_pct"], row["gap_pct"]) == pytest.approx((20, 10, 10))


def test_isins_claimed_by_several_schemes(spark):
    # The ISINs are made up for this test.
    lines = ["7;INF000000017;-;a;1;1-Jan-2025", "8; inf000000017\t;INF00000AB25;b", "7;-;INF000000017;a", "x;INF000000017;-;a", "9;INF000000017;-"]
    rows = isin_directory(spark.createDataFrame([(line,) for line in lines], "line string")).collect()
    assert {tuple(r) for r in rows} == {("INF000000017", 7, True, True, 2), ("INF000000017", 8, True, False, 2), ("INF00000AB25", 8, False, True, 1)}
