"""Return formulas, and filling day by day against the full recompute."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from navspark import schemas
from navspark.operators import returns as rt

START = date(2025, 1, 1)


def history(spark, rows):
    """(nav_id, scheme_code, day offset, nav) with empty return columns."""
    full = [(i, s, START + timedelta(days=o), None if v is None else Decimal(v), None, None, 0, None, None, None)
            for i, s, o, v in rows]
    return spark.createDataFrame(full, schemas.NAV_WITH_RETURNS)


ROWS = [
    # scheme 1: plain series with a restated day (id 4 replaces id 2)
    (1, 1, 0, "10"), (2, 1, 1, "11"), (3, 1, 3, "12.1"), (4, 1, 1, "10.5"),
    # scheme 2: first NAV NULL, so growth stays NULL; day return 0 where undefined
    (5, 2, 0, None), (6, 2, 2, "5"), (7, 2, 3, "5.5"),
    # scheme 3: a zero NAV in the middle
    (8, 3, 0, "2"), (9, 3, 1, "0"), (10, 3, 2, "3"),
]


def as_map(df):
    return {(r["scheme_code"], (r["nav_date"] - START).days): (r["growth_from_start_pct"], r["day_return_pct"]) for r in df.collect()}


def test_recompute_edge_cases(spark):
    got = as_map(rt.recompute_returns(history(spark, ROWS)))
    assert got[(1, 0)] == (0.0, 0.0)
    assert got[(1, 1)] == (5.0, 5.0)
    assert got[(1, 3)] == (21.0, 15.2381)
    assert got[(2, 0)] == (None, 0.0)
    assert got[(2, 2)] == (None, 0.0)
    assert got[(2, 3)] == (None, 10.0)
    assert got[(3, 1)] == (-100.0, -100.0)
    assert got[(3, 2)] == (50.0, 0.0)


def test_filling_day_by_day_equals_full_recompute(spark):
    nav = history(spark, ROWS)
    full = as_map(rt.recompute_returns(nav))
    by_day = {}
    for o in range(4):
        by_day.update(as_map(rt.returns_on(nav, F.lit(START + timedelta(days=o)))))
    assert by_day == full
    caught_up = rt.catch_up_returns(nav, START, START + timedelta(days=3))
    got = {(r["scheme_code"], (r["nav_date"] - START).days): (r["growth_from_start_pct"], r["day_return_pct"])
           for r in caught_up.collect()}
    assert got == full


def test_returns_between_equals_full_recompute_on_every_range(spark):
    # A gap before the range: scheme 4's previous NAV is weeks earlier.
    nav = history(spark, ROWS + [(11, 4, 0, "8"), (12, 4, 30, "9"), (13, 4, 31, "9.9")])
    full = as_map(rt.recompute_returns(nav))
    for lo, hi in [(0, 3), (1, 2), (3, 3), (2, 31), (31, 31)]:
        got = as_map(rt.returns_between(nav, START + timedelta(days=lo), START + timedelta(days=hi)))
        want = {k: v for k, v in full.items() if lo <= k[1] <= hi}
        assert got == want, (lo, hi)


def test_max_drawdown_ties_and_flat_series(spark):
    from navspark.operators.risk import add_months, max_drawdown

    rows = [
        # scheme 5: peak 12 reached twice (the earliest counts), trough 9, then a NULL and a zero
        (20, 5, 0, "10"), (21, 5, 1, "12"), (22, 5, 2, "11"), (23, 5, 3, "12"), (24, 5, 4, "9"),
        (25, 5, 5, None), (26, 5, 6, "0"),
        # scheme 6: never falls
        (27, 6, 0, "1"), (28, 6, 1, "2"),
    ]
    got = {r["scheme_code"]: ((r["peak_date"] - START).days, (r["trough_date"] - START).days, r["max_drawdown_pct"])
           for r in max_drawdown(history(spark, rows)).collect()}
    assert got == {5: (1, 4, -25.0), 6: (0, 0, 0.0)}
    assert add_months(date(2025, 3, 31), -1) == date(2025, 2, 28)
    assert add_months(date(2024, 12, 19), -12) == date(2023, 12, 19)
