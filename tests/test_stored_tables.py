"""What write jobs leave alone, and values that are easily lost on the way."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from navspark import schemas
from navspark.functions.text import split_fields
from navspark.operators.risk import max_drawdown, tracking_error
from navspark.plans import jobs
from navspark.session import new_run_dir
from navspark.sources.export import read_exported, write_exported
from navspark.sources.tables import TableStore

DAY, T0 = date(2025, 12, 1), datetime(2025, 12, 1)


def navs(spark, rows):
    """(scheme, day, nav) rows with ids in order."""
    full = [(k, s, DAY + timedelta(days=d), None if v is None else Decimal(v), None, None, 0, T0) for k, (s, d, v) in enumerate(rows, 1)]
    return spark.createDataFrame(full, schemas.NAV_BASE)


def files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names if f.startswith("part-")}


@pytest.fixture
def root(spark):
    return new_run_dir(spark, "test-stored").removeprefix("file:")


def test_a_later_store_keeps_stored_returns(spark, root):
    first = TableStore(spark, root)
    first.add_columns("nav_history", schemas.RETURN_COLUMNS)
    returns = {f.name: F.lit(10.0).cast(f.dataType) for f in schemas.RETURN_COLUMNS.fields}
    first.overwrite_partitions("nav_history", navs(spark, [(1, 0, "5"), (2, 0, "6")]).withColumns(returns))
    later = TableStore(spark, root)
    batch = spark.createDataFrame([(2, DAY, Decimal("7"), None, None, 0)], schemas.NAV_BATCH)
    jobs.upsert_nav_table(later, "nav_history", batch, T0)
    rows = {r["scheme_code"]: r for r in TableStore(spark, root).read("nav_history").collect()}
    assert all(float(rows[1][c]) == 10.0 for c in returns) and rows[2]["nav"] == 7


def test_emptying_a_day_leaves_other_days_alone(spark, root):
    store = TableStore(spark, root, grain="day")
    store.overwrite_partitions("current_nav", navs(spark, [(1, d, "5") for d in range(6)]))
    before = files(root)
    store.rewrite_parts("current_nav", [20251203, 20251204], navs(spark, [(9, 2, "8")]))
    kept = {p: t for p, t in before.items() if "20251203" not in p and "20251204" not in p}
    after = files(root)
    assert len(kept) == 4 and all(after.get(p) == t for p, t in kept.items())
    got = sorted((r["scheme_code"], (r["nav_date"] - DAY).days) for r in store.read("current_nav").collect())
    assert got == [(1, 0), (1, 1), (1, 4), (1, 5), (9, 2)]


def test_full_replacement_keeps_the_old_table_when_it_fails(spark, root):
    store = TableStore(spark, root)
    store.overwrite_partitions("nav_history", navs(spark, [(1, 0, "5"), (1, 60, "6")]))
    broken = navs(spark, [(2, 0, "5")]).withColumn("nav", F.raise_error(F.lit("no more input")).cast("decimal(10,4)"))
    with pytest.raises(Exception, match="no more input"):
        store.replace_all("nav_history", broken)
    assert store.read("nav_history").count() == 2
    store.replace_all("nav_history", navs(spark, [(3, 0, "7")]))
    assert [r["scheme_code"] for r in store.read("nav_history").collect()] == [3]


def test_long_quoted_field(spark):
    name = "a;" * 100_000
    got = spark.createDataFrame([(f'1;"{name}""x";2',)], "line string").select(split_fields(F.col("line"), quoted=True)).first()[0]
    assert got == ["1", name + '"x', "2"]


def test_export_keeps_texts_that_look_like_null(spark, root):
    rows = [(1, "\\N"), (2, None), (3, ""), (4, "\\NN"), (5, "N")]
    write_exported(spark.createDataFrame(rows, "id long, name string"), root, "names")
    assert sorted(read_exported(spark, root, "names").collect()) == rows


def test_a_fund_equal_to_its_index_has_no_tracking_error(spark):
    level = [100.0 * 1.1**k for k in range(8)]
    bench = spark.createDataFrame([(k, 1, DAY + timedelta(days=k), v, T0) for k, v in enumerate(level)], schemas.TABLES["benchmark_history"])
    mapping = spark.createDataFrame([(s, 1) for s in (1, 2, 3)], "scheme_code long, benchmark_id long")
    rows = [(s, k, None if (s, k) == (3, 4) else f"{v:.4f}") for s in (1, 2, 3) for k, v in enumerate(level) if (s, k) != (2, 3)]
    got = {r["scheme_code"]: r for r in tracking_error(navs(spark, rows), mapping, bench, DAY + timedelta(days=7)).collect()}
    assert {s: r["n_days"] for s, r in got.items()} == {1: 7, 2: 6, 3: 6}
    assert all(abs(r["tracking_error_pct"]) < 0.01 and abs(r["mean_excess_pct"]) < 0.01 for r in got.values())


def test_drawdown_names_the_true_trough(spark):
    row = max_drawdown(navs(spark, [(1, 0, "500"), (1, 1, "400.0001"), (1, 2, "400"), (1, 3, "450")])).first()
    assert (row["trough_nav"], row["max_drawdown_pct"]) == (400, -20.0)


def test_a_store_on_exported_tables_writes_only_what_changes(spark, root):
    exported = f"{root}-exported"
    navs(spark, [(1, d, "5") for d in range(0, 90, 10)]).write.parquet(f"{exported}/nav_history.parquet")
    before = files(exported)
    store = TableStore(spark, root, base=exported)
    batch = spark.createDataFrame([(1, DAY, Decimal("7"), None, None, 0), (2, DAY, Decimal("8"), None, None, 0)], schemas.NAV_BATCH)
    counts = jobs.upsert_nav_table(store, "nav_history", batch, T0)
    assert (counts.staged, counts.updated, counts.inserted) == (2, 1, 1)
    assert {p.split("/")[-2] for p in files(f"{root}/nav_history")} == {"nav_month=202512"} and files(exported) == before
    store.append("nav_history", navs(spark, [(3, 35, "9")]))
    got = sorted((r["scheme_code"], (r["nav_date"] - DAY).days, int(r["nav"])) for r in store.read("nav_history").collect())
    assert got == [(1, 0, 7), *((1, d, 5) for d in range(10, 90, 10)), (2, 0, 8), (3, 35, 9)]
    assert store.read("nav_history", [202601]).count() == 4


def test_ids_go_on_without_looking_at_the_rows(spark, root, monkeypatch):
    store = TableStore(spark, root)
    store.overwrite_partitions("nav_history", navs(spark, [(1, 0, "5"), (2, 0, "6")]))
    assert store.reserve_ids("nav_history", 5) == 2
    later = TableStore(spark, root)
    monkeypatch.setattr(later, "read", lambda *_: pytest.fail("read the rows"))
    assert [later.reserve_ids("nav_history", n) for n in (3, 0, 1)] == [7, 10, 10]
