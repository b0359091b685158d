"""CSV export round trip, and streaming ingest restarted from its checkpoint
against the same lines applied in one batch."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from navspark import schemas
from navspark.session import new_run_dir
from navspark.sources import export
from navspark.sources.export import export_tables, read_exported
from navspark.sources.tables import TableStore
from navspark.streaming.quality import stream_feed_outcomes

T0 = datetime(2025, 12, 1, 6, 30, 15, 123456)


def test_export_reads_back_equal(spark):
    # Awkward text made up for the test: empty vs NULL, padding, quotes,
    # separators, a line break and non-ASCII letters.
    names = [None, "", "  padded  ", 'say "hi"', "a;b,c", "two\nlines", "Ünïcödé – fund", "\tTab"]
    rows = [(i, n, Decimal("1.2345") if i % 2 else None, T0 if i % 3 else None) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "id bigint, name string, nav decimal(10,4), created_at timestamp_ntz")
    out = new_run_dir(spark, "test-export")
    report = export_tables(spark, {"t": df}, out).collect()
    assert [(r["table_name"], r["row_count"], r["column_count"]) for r in report] == [("t", len(rows), 4)]
    back = read_exported(spark, out, "t")
    assert back.schema.simpleString() == df.schema.simpleString()
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])


def test_export_bounds_the_rows_of_a_file(spark, monkeypatch):
    monkeypatch.setattr(export, "ROWS_PER_FILE", 10)
    out = new_run_dir(spark, "test-export")
    export_tables(spark, {"t": spark.range(25).coalesce(1)}, out)
    back = read_exported(spark, out, "t")
    assert sorted(r["count"] for r in back.groupBy(F.input_file_name()).count().collect()) == [5, 10, 10]
    assert sorted(r["id"] for r in back.collect()) == list(range(25))


def _listing(day: str, rows: list[str]) -> list[tuple[str, int, str]]:
    path = f"landing/amfi/latest/{day}/drop1/NAVAll.txt"
    lines = ["Scheme Code;ISIN;ISIN;Scheme Name;NAV;Repurchase;Sale;Date", "Lark Capital Mutual Fund", *rows]
    return [(path, i + 1, line) for i, line in enumerate(lines)]


DAY1 = _listing("2025-12-15", [
    "100001;-;-;Alpha;10.0;;;15-Dec-2025",
    "100002;-;-;Beta;N.A.;;;15-Dec-2025",
    "100001;-;-;Alpha;10.1;;;15-Dec-2025",  # repeated key: the later line wins
    "100003;-;-;Gamma;bad;;;15-Dec-2025",
])
DAY2 = _listing("2025-12-16", [
    "100001;-;-;Alpha;10.2;;;16-Dec-2025",
    "100002;-;-;Beta;20.0;;;15-Dec-2025",  # a late restatement of the day before
    '100004;-;-;"Delta; Direct";5.0;5.0;5.1;16-Dec-2025',
])


def _store(spark, purpose):
    store = TableStore(spark, new_run_dir(spark, purpose))
    seed = spark.createDataFrame(
        [(1, 100001, date(2025, 12, 12), Decimal("9.9"), None, None, 3, T0)], schemas.NAV_BASE
    )
    store.overwrite_partitions("nav_history", seed, cluster=True)
    store.overwrite_partitions("current_nav", seed, cluster=True)
    return store


def _nav(store):
    rows = store.read("nav_history").collect()
    return sorted((r["scheme_code"], r["nav_date"], r["nav"], r["amc_code"], r["day_return_pct"]) for r in rows)


def test_counts_survive_a_restart_and_a_repeated_batch(spark):
    landing, result, ckpt = (new_run_dir(spark, f"test-counts-{x}") for x in ("landing", "result", "ckpt"))
    for day in (DAY1, DAY2):
        spark.createDataFrame(day, schemas.FEED_LINES).coalesce(1).write.mode("append").parquet(landing)
        counts = stream_feed_outcomes(spark, landing, result, ckpt)
    want = {(DAY1[0][0], "kept"): 3, (DAY1[0][0], "bad_number"): 1, (DAY2[0][0], "kept"): 3}
    want |= {(day[0][0], "too_few_fields"): 1 for day in (DAY1, DAY2)} | {(day[0][0], "bad_code"): 1 for day in (DAY1, DAY2)}
    assert {(r["path"], r["outcome"]): r["lines"] for r in counts.collect()} == want
    # A new checkpoint applies everything again, as a lost one would.
    again = stream_feed_outcomes(spark, landing, result, new_run_dir(spark, "test-counts-other"))
    assert {(r["path"], r["outcome"]): r["lines"] for r in again.collect()} == want
