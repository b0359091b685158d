"""What the load jobs report beside the tables they write, on hand-made feeds."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from navspark import schemas
from navspark.operators import feeds
from navspark.plans import jobs
from navspark.session import new_run_dir
from navspark.sources.published import read_published
from navspark.sources.tables import TableStore

TS = datetime(2025, 12, 31, 6, 0)


def feed(spark, files: dict[str, list[str]]):
    return spark.createDataFrame([(path, i, x) for path, lines in files.items() for i, x in enumerate(lines, 1)], schemas.FEED_LINES)


def reported(store, job, part, *columns):
    df = read_published(store.spark, jobs.report_path(store.root, job, part))
    return [tuple(r) for r in df.select(*columns).collect()]


@pytest.fixture
def store(spark):
    return TableStore(spark, new_run_dir(spark, "test-reports"))


def test_history_load_reports_skipped_files_and_rejected_lines(spark, store):
    good = "100;a;b;Alpha;10.5;;;1-Dec-2025"
    lines = feed(spark, {
        "landing/amfi/history/mf_4.txt": [good, "", "100;a;b;Alpha;ten;;;2-Dec-2025", "x;a;b;Beta;1;;;1-Dec-2025", "a;b"],
        "landing/amfi/history/mf_5.txt": ["200;a;b;Beta;20;;;soon"],
        "landing/amfi/history/notes.txt": [good, good],
    })
    jobs.load_history(store, lines, ts=TS)
    assert [(r["scheme_code"], r["nav"], r["amc_code"]) for r in store.read("nav_history").collect()] == [(100, Decimal("10.5000"), 4)]
    assert reported(store, "load_history", "skipped_files", "file_name", "line_count") == [("notes.txt", 2)]
    rejected = sorted(reported(store, "load_history", "rejected_lines", "path", "line_no", "reason"))
    assert [(path[-8:], n, why) for path, n, why in rejected] == [
        ("mf_4.txt", 2, "blank"), ("mf_4.txt", 3, "bad_number"), ("mf_4.txt", 4, "bad_code"), ("mf_4.txt", 5, "too_few_fields"), ("mf_5.txt", 1, "bad_date"),
    ]
    summary = {p and p[-8:]: rest for p, *rest in reported(store, "load_history", "summary", "path", "rows_loaded", "lines_skipped", "files_read", "files_with_rows")}
    assert summary == {"mf_4.txt": [1, 4, None, None], "mf_5.txt": [0, 1, None, None], None: [1, 5, 2, 1]}


def test_history_load_keeps_the_table_when_nothing_parses(spark, store):
    old = spark.createDataFrame([(1, 100, date(2025, 12, 1), Decimal("1"), None, None, 4, TS)], schemas.NAV_BASE)
    store.overwrite_partitions("nav_history", old)
    with pytest.raises(jobs.NothingParsed):
        jobs.load_history(store, feed(spark, {"landing/amfi/history/mf_4.txt": ["no row"]}), ts=TS)
    assert store.read("nav_history").count() == 1


def test_date_reload_reports_rows_per_date_newest_first(spark, store):
    row = (1, 100, date(2025, 12, 30), Decimal("1"), None, None, 4, TS)
    for table in ("nav_history", "current_nav"):
        store.overwrite_partitions(table, spark.createDataFrame([row, (2, 300, date(2025, 12, 29), *row[3:])], schemas.NAV_BASE))
    lines = feed(spark, {
        "landing/amfi/dated/a/NAVAll_30-Dec-2025.txt": ["9;House", "1000;a;b;Alpha;10;1;2", "2000;a;b;Beta;-;20;3;4"],
        "landing/amfi/dated/a/NAVAll_31-Dec-2025.txt": ["1000;a;b;above any house;9;1;2", "8;House", "1000;a;b;Alpha;11;1;2"],
    })
    jobs.reload_dates(store, lines, [date(2025, 12, 30), date(2025, 12, 31)], date(2025, 12, 31), TS)
    history = sorted((r["nav_date"].day, r["scheme_code"], int(r["nav"]), r["amc_code"]) for r in store.read("nav_history").collect())
    assert history == [(29, 300, 1, 4), (30, 1000, 10, 9), (30, 2000, 20, 9), (31, 1000, 11, 8)]
    assert sorted((r["nav_date"].day, r["scheme_code"]) for r in store.read("current_nav").collect()) == [(29, 300), (30, 100), (31, 1000)]
    assert reported(store, "reload_dates", "rows_by_date", "nav_date", "rows") == [(date(2025, 12, 31), 1), (date(2025, 12, 30), 2)]
    assert reported(store, "reload_dates", "distinct_counts", "schemes", "amc_codes") == [(2, 2)]


def test_dimension_load_reports_the_rows_of_both_tables(spark, store):
    lines = feed(spark, {"landing/amfi/latest/2025-12-31/a.txt": ["100;t;x;too early", "House B", "100;t;x;Alpha", "200;;x;Beta", "House A", "300;t;x;Gamma"]})
    jobs.load_dimensions(store, lines, "landing/amfi/latest/2025-12-31/", TS)
    assert sorted((r["company_id"], r["company_name"]) for r in store.read("mutual_fund_company").collect()) == [(1, "House B"), (2, "House A")]
    schemes = sorted((r["scheme_code"], r["scheme_type"], r["company_id"]) for r in store.read("mutual_fund_scheme").collect())
    assert schemes == [(100, "t", 1), (200, None, 1), (300, "t", 2)]
    assert sorted(reported(store, "load_dimensions", "row_counts", "table_name", "row_count")) == [("mutual_fund_company", 2), ("mutual_fund_scheme", 3)]


def test_benchmark_load_reports_the_rows_of_both_tables(spark, store):
    store.replace("benchmark_index", spark.createDataFrame([(3, "One", "OLD", TS)], schemas.BENCHMARK_INDEX))
    store.replace("benchmark_history", spark.createDataFrame([(1, 3, date(2025, 12, 1), 5.0, TS)], schemas.BENCHMARK_HISTORY_BASE))
    bars = [(1, "ONE", "2025-12-01 00:00", 6.0), (2, "ONE", "2025-12-02", 7.0), (3, "ONE", "2025-12-02", 8.0), (4, "ONE", "soon", 9.0), (5, "TWO", "2025-12-02", 1.0)]
    bars = spark.createDataFrame(bars, "bar_id long, ticker string, bar_date string, close double")
    jobs.load_benchmarks(store, bars, [("One", "ONE")], date(2025, 12, 31), ts=TS)
    assert [(r["benchmark_id"], r["ticker"]) for r in store.read("benchmark_index").collect()] == [(3, "ONE")]
    assert sorted((r["index_date"].day, r["index_value"]) for r in store.read("benchmark_history").collect()) == [(1, 6.0), (2, 8.0)]
    assert sorted(reported(store, "load_benchmarks", "row_counts", "table_name", "row_count")) == [("benchmark_history", 2), ("benchmark_index", 1)]


def test_feed_samples(spark):
    lines = [f"{1000 + i};a;b;Fund {i}" if i % 3 else f"{i % 90 + 1};House" for i in range(130)]
    got = sorted((r["sample"], r["line_no"], r["line"]) for r in feeds.profile_samples(feed(spark, {"f": lines})).collect())
    late = [(i, x) for i, x in enumerate(lines) if i > 100]
    schemes = [("after_scheme", i + 1, x) for i, x in late if "Fund" in x][:5]
    houses = [("after_amc", i + 1, x) for i, x in late if "House" in x][:3]
    assert got == sorted([*schemes, *houses, *[("head", i + 1, x) for i, x in enumerate(lines[:10])]])
