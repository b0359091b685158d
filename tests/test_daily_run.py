"""The main daily run over two days with a restatement, then a rerun."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from navspark import schemas
from navspark.plans import jobs
from navspark.session import new_run_dir
from navspark.sources.tables import TableStore

T0 = datetime(2025, 12, 1)


def listing(day: str, rows: list[str]) -> list[tuple[str, int, str]]:
    path = f"landing/amfi/latest/{day}/d1/NAVAll.txt"
    lines = ["Scheme Code;ISIN;ISIN;Scheme Name;NAV;Repurchase;Sale;Date", *rows]
    return [(path, i + 1, x) for i, x in enumerate(lines)]


def warehouse(spark):
    store = TableStore(spark, new_run_dir(spark, "test-daily"))
    nav = [
        (1, 100, date(2025, 12, 1), Decimal("10"), None, None, 4, T0),
        (2, 200, date(2025, 12, 1), Decimal("20"), None, None, 4, T0),
    ]
    df = spark.createDataFrame(nav, schemas.NAV_BASE)
    store.overwrite_partitions("nav_history", df, cluster=True)
    store.overwrite_partitions("current_nav", df, cluster=True)
    store.replace("benchmark_index", spark.createDataFrame([(1, "NIFTY 50", "N50", T0)], schemas.BENCHMARK_INDEX))
    store.replace(
        "benchmark_history",
        spark.createDataFrame([(1, 1, date(2025, 12, 1), 100.0, T0)], schemas.BENCHMARK_HISTORY_BASE),
    )
    return store


def quotes(spark):
    # Quote bodies made up for the test; the later fetch of the day wins.
    rows = [
        (1, "NIFTY 50", datetime(2025, 12, 2, 9, 0), '{"data": [{"lastPrice": 101.0}]}'),
        (2, "NIFTY 50", datetime(2025, 12, 2, 15, 0), '{"data": [{"lastPrice": "102.5"}]}'),
        (3, "NIFTY 50", datetime(2025, 12, 3, 15, 0), "<html>error</html>"),
    ]
    return spark.createDataFrame(rows, schemas.INDEX_QUOTES)


def snapshot(store):
    nav = sorted(
        (r["scheme_code"], r["nav_date"], r["nav"], r["growth_from_start_pct"], r["day_return_pct"], r["nav_id"])
        for r in store.read("nav_history").collect()
    )
    cur = sorted(
        (r["scheme_code"], r["nav_date"], r["nav"], r["growth_from_start_pct"], r["day_return_pct"])
        for r in store.read("current_nav").collect()
    )
    bench = sorted((r["index_date"], r["index_value"], r["growth_from_start_pct"]) for r in store.read("benchmark_history").collect())
    return nav, cur, bench


def test_two_days_with_restatement_then_rerun(spark):
    store = warehouse(spark)
    q = quotes(spark)
    day2 = spark.createDataFrame(listing("2025-12-02", [
        "100;-;-;Alpha;11;;;2-Dec-2025",
        "200;-;-;Beta;N.A.;;;2-Dec-2025",
    ]), schemas.FEED_LINES)
    day3 = spark.createDataFrame(listing("2025-12-03", [
        "100;-;-;Alpha;12.1;;;3-Dec-2025",
        "200;-;-;Beta;21;;;3-Dec-2025",
        "200;-;-;Beta;19;;;2-Dec-2025",  # late restatement of the day before
    ]), schemas.FEED_LINES)
    ts = datetime(2025, 12, 3, 1, 0)
    jobs.daily_returns(store, day2, q, date(2025, 12, 2), "landing/amfi/latest/2025-12-02/", ts)
    rep = jobs.daily_returns(store, day3, q, date(2025, 12, 3), "landing/amfi/latest/2025-12-03/", ts)
    assert rep.target_date == date(2025, 12, 3)
    first = snapshot(store)
    again = jobs.daily_returns(store, day3, q, date(2025, 12, 3), "landing/amfi/latest/2025-12-03/", ts)
    assert snapshot(store) == first
    assert (again.history.inserted, again.history.updated) == (0, 3)

    nav, cur, bench = first
    by_key = {(s, d): (v, g, r) for s, d, v, g, r, _ in nav}
    assert by_key[(100, date(2025, 12, 3))] == (Decimal("12.1000"), 21.0, 10.0)
    # Beta's NULL of the 2nd was restated to 19 on the 3rd; the 3rd's day
    # return reads the restated value.
    assert by_key[(200, date(2025, 12, 2))][0] == Decimal("19.0000")
    assert by_key[(200, date(2025, 12, 3))] == (Decimal("21.0000"), 5.0, 10.5263)
    # The copy to current_nav on the target date.
    assert (200, date(2025, 12, 3), Decimal("21.0000"), 5.0, 10.5263) in cur
    # The 2nd's quote is its later fetch; the 3rd's failed quote writes NULL.
    assert (date(2025, 12, 2), 102.5, 2.5) in bench
    assert (date(2025, 12, 3), None, None) in bench
    # Ids are unique and keys are unique.
    assert len({i for *_, i in nav}) == len(nav) == len(by_key)
