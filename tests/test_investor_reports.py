"""Investment plans, restated returns, best-fitting benchmarks, the scorecard and the live board on made-up rows."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from navspark import schemas
from navspark.functions import sql as _q
from navspark.operators import fit, investing, restatement
from navspark.operators.ranks import value_ranks
from navspark.plans import runs
from navspark.sources.published import publish, read_published
from navspark.streaming.board import stream_fund_board
from tests.conftest import data_dir

NAV = "nav_id long, scheme_code long, nav_date date, nav decimal(10,4), created_at timestamp_ntz"


def navs(spark, rows):
    """NAV rows from (scheme, date, nav) or (scheme, date, nav, load time), with ids in order."""
    return spark.createDataFrame([(i, s, d, None if v is None else round(v, 4), *(t or [datetime(2020, 1, 1)])) for i, (s, d, v, *t) in enumerate(rows, 1)], "nav_id long, scheme_code long, nav_date date, nav double, created_at timestamp_ntz").select(
        "nav_id", "scheme_code", "nav_date", F.col("nav").cast("decimal(10,4)").alias("nav"), "created_at"
    )


def plan(series: dict[date, float]) -> tuple[int, float, float | None]:
    """Instalments, worth and rate of a plan, with the rate found by halving an interval."""
    end, firsts = max(series), {}
    for day in sorted(series):
        firsts.setdefault((day.year, day.month), day)
    bought = [d for d in firsts.values() if d < end]
    worth = sum(1000 / series[d] for d in bought) * series[end]
    if not bought or (end - bought[0]).days < 365:
        return len(bought), worth, None
    low, high = -0.999999, 1e6
    for _ in range(200):
        r = (low + high) / 2
        low, high = (low, r) if sum(1000 * (1 + r) ** ((end - d).days / 365) for d in bought) > worth else (r, high)
    return len(bought), worth, 100 * low


def test_plans_match_halving(spark):
    days = [date(2022, 1, 5) + timedelta(days=9 * k) for k in range(160)]
    series = {
        1: {d: 10.0 for d in days},
        2: {d: 10 * 1.001**k for k, d in enumerate(days)},
        3: {d: 5000 * 0.94**k + 0.001 for k, d in enumerate(days)},
        4: {d: 0.01 * 1.08**k for k, d in enumerate(days)},
        5: {d: 20.0 + k for k, d in enumerate(days[:20])},
        6: {days[0]: 7.0},
    }
    rows = [(s, d, v) for s, of in series.items() for d, v in of.items()]
    rows += [(1, date(2026, 1, 1), 99.0), (1, days[3], 10.0), (2, days[-1] + timedelta(1), None), (2, days[-1] + timedelta(2), 0.0)]
    got = {r["scheme_code"]: r for r in investing.sip_returns(navs(spark, rows), date(2025, 12, 31)).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[1]["xirr_pct"] == 0 and got[5]["xirr_pct"] is None
    for s, row in got.items():
        count, worth, rate = plan({d: round(v, 4) for d, v in series[s].items()})
        assert row["instalments"] == count and row["end_value"] == pytest.approx(worth)
        assert row["xirr_pct"] == (rate if rate is None else pytest.approx(rate, abs=1e-4, rel=1e-6))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plans_of_stored_funds(spark, scale):
    folder, series = data_dir(scale), {}
    stored = f"SELECT scheme_code, nav_date, CAST(nav AS DOUBLE) FROM ({_q.NAV_LAST}) n WHERE nav > 0 AND nav_date <= DATE '2025-12-19'"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW nav_history AS SELECT * FROM read_parquet('{folder}/nav_history.parquet')")
    for scheme, day, value in con.execute(stored).fetchall():
        series.setdefault(scheme, {})[day] = value
    want = {s: (max(of), *plan(of)) for s, of in series.items()}
    got = {r[0]: r[1:] for r in runs.sip_returns(spark, folder).collect()}
    assert set(got) == {s for s, w in want.items() if w[1]}
    for s, (end, count, worth, rate) in got.items():
        assert (end, count) == want[s][:2] and worth == pytest.approx(want[s][2])
        assert rate == (None if want[s][3] is None else pytest.approx(want[s][3], abs=1e-4))


def test_late_navs_show_in_the_reports_that_they_changed(spark):
    early, late = datetime(2023, 1, 1), datetime(2024, 5, 5)
    rows = [(1, date(2023, 1, 31), 10.0, early), (1, date(2023, 3, 31), 10.0, early), (1, date(2024, 2, 20), 11.0, early), (1, date(2024, 4, 30), 12.0, early)]
    # The NAV of 15 March comes in May: after the report for March, before that for April, which has a later NAV.
    rows += [(1, date(2024, 3, 15), 15.0, late)]
    # A correction to no NAV at all, and one that came in time.
    rows += [(2, date(2023, 2, 1), 10.0, early), (2, date(2024, 3, 1), 20.0, early), (2, date(2024, 3, 1), None, late), (3, date(2023, 2, 1), 10.0, early)]
    rows += [(3, date(2024, 3, 1), 20.0, early), (3, date(2024, 3, 1), 30.0, datetime(2024, 4, 9, 23, 59))]
    reports = restatement.month_ends(date(2024, 1, 1), date(2024, 5, 1))
    assert reports[1:3] == [date(2024, 2, 29), date(2024, 3, 31)]
    got = {tuple(r) for r in restatement.restated_returns(navs(spark, rows), reports).collect()}
    march, april = date(2024, 3, 31), date(2024, 4, 30)
    assert got == {(1, march, 10.0, 50.0), (2, march, 100.0, 0.0)}
    assert april not in {r[1] for r in got}


def test_fit_ignores_the_unit_of_a_nav(spark):
    rng, days = random.Random(3), [date(2025, 1, 1) + timedelta(days=k) for k in range(90)]
    levels = {b: [1000.0] for b in (1, 2)}
    for of in levels.values():
        for _ in days[1:]:
            of.append(of[-1] * (1 + rng.gauss(0, 0.01)))
    bench = [(b * 1000 + k, b, d, v) for b, of in levels.items() for k, (d, v) in enumerate(zip(days, of))]
    bench += [(5000 + k, 3, d, 7.0) for k, d in enumerate(days)] + [(6000, 2, days[5], float("nan"))]
    bench = spark.createDataFrame(bench, "history_id long, benchmark_id long, index_date date, index_value double")
    rows = [(s, d, v * unit) for s, unit, b in ((1, 1, 2), (2, 64, 2), (3, 2, 1)) for d, v in zip(days, levels[b])]
    rows += [(4, d, 5.0) for d in days] + [(5, d, v) for d, v in zip(days[:50], levels[1])]
    mapping = spark.createDataFrame([(1, 2), (1, 1), (2, 1)], "scheme_code long, benchmark_id long")
    got = {r["scheme_code"]: r for r in fit.best_fit_benchmark(navs(spark, rows), bench, mapping, days[0], days[-1]).collect()}
    assert {s: (r["benchmark_id"], r["periods"], r["mapping_agrees"]) for s, r in got.items()} == {1: (2, 88, True), 2: (2, 88, False), 3: (1, 89, None)}
    assert got[1]["correlation"] == pytest.approx(got[2]["correlation"], abs=1e-6) == pytest.approx(1, abs=1e-5)


def test_ranks_of_a_large_group(spark):
    rng = random.Random(6)
    rows = [("a", float(rng.randint(0, 400))) for _ in range(3000)] + [("b", 1.0), ("b", 1.0), ("b", 0.5), (None, 1.0), ("a", None)]
    df = spark.createDataFrame(rows, "kind string, score double")
    got = {(r["kind"], r["score"]): (r["rank"], r["peers"]) for r in value_ranks(df, "kind", "score").collect()}
    known = [r for r in rows if None not in r]
    assert got == {(k, v): (1 + sum(x > v for g, x in known if g == k), sum(g == k for g, _ in known)) for k, v in known}


def test_a_failed_run_leaves_the_published_report(spark, tmp_path):
    path = f"{tmp_path}/report"
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(3), path)
    before = read_published(spark, path)
    failing = spark.range(100, numPartitions=4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(PySparkException):
        publish(failing, path)
    assert read_published(spark, path).count() == 3
    publish(spark.range(5), path)
    assert (read_published(spark, path).count(), before.count()) == (5, 3)


def test_board_is_the_same_however_rows_arrive(spark, tmp_path):
    days = [date(2025, 3, k) for k in range(1, 8)]
    bench = [(k, 9, d, 100.0 + k) for k, d in enumerate(days)] + [(50, 9, days[6], None)]
    bench = spark.createDataFrame(bench, "history_id long, benchmark_id long, index_date date, index_value double")
    mapping = spark.createDataFrame([(1, 9), (1, 9), (2, 9), (3, 9)], "scheme_code long, benchmark_id long")
    rows = [(1, d, 10.0 + k) for k, d in enumerate(days)] + [(1, days[5], None), (1, days[4], 20.0), (2, days[0], 5.0), (2, days[3], 6.0), (2, days[3], 0.0), (3, days[1], 4.0), (3, days[2], 5.0)]
    rows = navs(spark, rows).collect()
    boards = []
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        landing, run = f"{tmp_path}/landing{seed}", f"{tmp_path}/run{seed}"
        for part in (rows[:6], rows[6:]):
            # The second part lands after the first run has ended, and the stream goes on from its checkpoint.
            for k in range(0, len(part), 3):
                table = spark.createDataFrame(part[k : k + 3], NAV)
                for name in ("repurchase_price", "sale_price", "amc_code"):
                    table = table.withColumn(name, F.lit(None).cast(schemas.NAV_BASE[name].dataType))
                table.coalesce(1).write.mode("append").parquet(landing)
            board = stream_fund_board(spark, landing, mapping, bench, f"{run}/board", f"{run}/checkpoint", files_per_batch=1 + seed)
        boards.append(sorted(map(tuple, board.collect())))
    assert boards[0] == boards[1] == boards[2]
    moves = {r[0]: r[1:] for r in boards[0]}
    assert moves == {1: (9, days[3], days[4], 53.8462, 0.9709), 3: (9, days[1], days[2], 25.0, 0.9901)}
