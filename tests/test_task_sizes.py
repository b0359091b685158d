"""Reports over the whole NAV history deal it out by its number of rows, so that no task's share grows with the table."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from navspark import schemas
from navspark.operators import fit, maintenance, performance, reports, restatement, returns, risk, scorecard, sizing

FROM, TO = date(2024, 1, 1), date(2024, 1, 5)
REPORTS = {
    "max_drawdown": lambda t: risk.max_drawdown(t["nav_history"]),
    "restated_returns": lambda t: restatement.restated_returns(t["nav_history"], [TO]),
    "returns_between": lambda t: returns.returns_between(t["nav_history"], FROM, TO),
    "best_fit_benchmark": lambda t: fit.best_fit_benchmark(t["nav_history"], t["benchmark_history"], t["scheme_benchmark_mapping"], FROM, TO),
    "growth_comparison": lambda t: returns.growth_comparison(t["nav_history"], t["scheme_benchmark_mapping"], t["benchmark_history"]),
    "recompute_returns": lambda t: returns.recompute_returns(t["nav_history"]),
    "rolling_returns": lambda t: performance.rolling_returns(t["nav_history"]),
    "day_return_quantiles": lambda t: reports.day_return_quantiles(t["nav_history"]),
    "direct_vs_regular": lambda t: performance.direct_vs_regular(t["nav_history"], t["mutual_fund_scheme"], TO, FROM),
    "upsert_counts": lambda t: maintenance.upsert_counts(t["nav_history"], t["current_nav"]),
    "fund_scorecard": lambda t: scorecard.fund_scorecard(t["nav_history"], t["mutual_fund_scheme"], t["mutual_fund_company"], TO),
    "category_returns": lambda t: risk.category_returns(t["nav_history"], t["mutual_fund_scheme"], TO),
    "trailing_period_returns": lambda t: returns.trailing_period_returns(t["nav_history"], TO),
}


@pytest.mark.parametrize("name", REPORTS)
def test_history_is_dealt_out_by_its_rows(spark, monkeypatch, capsys, name):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    tables = {n: spark.createDataFrame([], schema) for n, schema in schemas.TABLES.items()}
    rows = spark.range(300).select(
        F.col("id").alias("nav_id"), (F.col("id") % 60).alias("scheme_code"), F.date_add(F.lit(FROM), (F.col("id") / 60).cast("int")).alias("nav_date"),
        F.lit(10).cast("decimal(10,4)").alias("nav"),
    )
    tables["nav_history"] = tables["nav_history"].unionByName(rows, allowMissingColumns=True)
    REPORTS[name](tables).explain()
    parts = 31 if name == "upsert_counts" else 30
    assert f", {parts}), REPARTITION_BY_NUM" in capsys.readouterr().out
