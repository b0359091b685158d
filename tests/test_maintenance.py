"""Upsert, last-row-per-key, ordered ids and date replacement on hand-made rows."""

from __future__ import annotations

import contextlib
import io

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from navspark import schemas
from navspark.operators.ids import assign_sequential_ids, keep_last
from navspark.operators.maintenance import replace_dates, upsert, upsert_counts, upsert_nav
from navspark.plans import jobs
from navspark.session import new_run_dir
from navspark.sources.tables import TableStore

D1, D2, D3 = date(2025, 11, 28), date(2025, 12, 1), date(2025, 12, 2)
T0 = datetime(2025, 12, 1, 0, 0)


def nav_rows(spark, rows):
    """(nav_id, scheme_code, nav_date, nav, amc_code) into the nav_history schema."""
    full = [(i, s, d, None if v is None else Decimal(v), None, None, a, T0) for i, s, d, v, a in rows]
    return spark.createDataFrame(full, schemas.NAV_BASE)


def batch_rows(spark, rows):
    full = [(s, d, None if v is None else Decimal(v), None, None, a) for s, d, v, a in rows]
    return spark.createDataFrame(full, schemas.NAV_BATCH)


def table(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_keep_last_takes_highest_order_even_for_a_hot_key(spark):
    rows = [(1, i, f"v{i}") for i in range(500)] + [(2, 3, "a"), (2, 9, "b"), (3, None, "c")]
    df = spark.createDataFrame(rows, "k int, o int, v string").repartition(7)
    got = table(keep_last(df, ["k"], ["o"]), "k", "v")
    assert got == [(1, "v499"), (2, "b"), (3, "c")]


def test_sequential_ids_follow_order_over_many_partitions(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2000).alias("k")).repartition(9)
    out = assign_sequential_ids(df, ["k"], "nid", start=100)
    got = table(out, "k", "nid")
    assert got == [(k, 101 + k) for k in range(2000)]


def test_upsert_null_overwrites_every_copy_and_inserts_once(spark):
    target = nav_rows(spark, [(1, 100, D1, "10.0", 5), (2, 100, D1, "10.5", 5), (3, 200, D1, "20.0", 6)])
    batch = batch_rows(spark, [(100, D1, None, 0), (300, D2, "30.0", 0)])
    out = upsert_nav(target, batch, F.lit(T0), id_start=3)
    got = table(out, "nav_id", "scheme_code", "nav", "amc_code")
    assert got == [(1, 100, None, 0), (2, 100, None, 0), (3, 200, Decimal("20.0000"), 6), (4, 300, Decimal("30.0000"), 0)]
    kept = upsert_nav(target, batch, F.lit(T0), id_start=3, keep_amc=True)
    assert table(kept.where("scheme_code = 100"), "nav_id", "amc_code") == [(1, 5), (2, 5)]


def test_upsert_core_marks_matches_and_inserts(spark):
    t = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, keep string")
    b = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    out = upsert(t, b, ["k"], ["v"])
    got = table(out, "k", "v", "keep", "_matched", "_inserted")
    assert got == [(1, "a", "x", False, False), (2, None, "y", True, False), (3, "c", None, False, True)]


def test_upsert_counts(spark):
    target = nav_rows(spark, [(1, 100, D1, "1", 0), (2, 100, D1, "1", 0)])
    batch = nav_rows(spark, [(9, 100, D1, "2", 0), (10, 100, D1, "3", 0), (11, 101, D1, "1", 0)])
    r = upsert_counts(target, batch).first()
    assert (r["staged"], r["batch_keys"], r["updated"], r["inserted"], r["affected"]) == (3, 2, 2, 1, 3)


def test_replace_dates_removes_every_scheme_on_batch_dates(spark):
    target = nav_rows(spark, [(1, 100, D1, "1", 0), (2, 200, D2, "2", 0), (3, 300, D3, "3", 0)])
    batch = nav_rows(spark, [(4, 100, D2, "9", 0)])
    got = table(replace_dates(target, batch), "nav_id", "scheme_code", "nav_date")
    assert got == [(1, 100, D1), (3, 300, D3), (4, 100, D2)]


@pytest.mark.parametrize("grain", ["month", "day"])
def test_store_upsert_is_idempotent_and_keeps_keys_unique(spark, grain):
    store = TableStore(spark, new_run_dir(spark, "test-upsert"), grain=grain)
    store.overwrite_partitions("nav_history", nav_rows(spark, [(1, 100, D1, "1", 7), (2, 200, D2, "2", 7)]), cluster=True)
    batch = batch_rows(spark, [(100, D1, "1.5", 0), (100, D3, "1.6", 0), (400, date(2025, 10, 31), "4", 0)])
    first = jobs.upsert_nav_table(store, "nav_history", batch, T0)
    after_one = table(store.read("nav_history"), "nav_id", "scheme_code", "nav_date", "nav", "amc_code")
    second = jobs.upsert_nav_table(store, "nav_history", batch, T0)
    after_two = table(store.read("nav_history"), "nav_id", "scheme_code", "nav_date", "nav", "amc_code")
    assert (first.updated, first.inserted) == (1, 2)
    assert (second.updated, second.inserted) == (3, 0)
    assert after_one == after_two
    keys = [(s, d) for _, s, d, _, _ in after_two]
    assert len(keys) == len(set(keys)) == 4
    # An untouched partition keeps its row; ids of new keys follow the stored maximum.
    assert (2, 200, D2, Decimal("2.0000"), 7) in after_two
    assert sorted(i for i, *_ in after_two) == [1, 2, 3, 4]


def test_ensure_tables_creates_missing_and_keeps_existing(spark):
    store = TableStore(spark, new_run_dir(spark, "test-ensure"))
    store.overwrite_partitions("nav_history", nav_rows(spark, [(1, 100, D1, "1", 7)]), cluster=True)
    created = store.ensure_tables(["nav_history", "etl_audit", "benchmark_index"])
    assert created == ["etl_audit", "benchmark_index"]
    assert store.read("nav_history").count() == 1
    assert store.read("etl_audit").count() == 0
    assert store.read("benchmark_index").columns == [f.name for f in schemas.BENCHMARK_INDEX.fields]
    assert store.ensure_tables(["etl_audit"]) == []


def test_preview_is_ordered_and_planned_as_top_n(spark):
    from navspark.operators.reports import preview

    df = spark.range(0, 1000).select((F.col("id") * 37 % 1000).alias("k"))
    out = preview(df, 5, ["k"])
    assert [r["k"] for r in out.collect()] == [0, 1, 2, 3, 4]
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        out.explain()
    assert "TakeOrderedAndProject" in buf.getvalue()
