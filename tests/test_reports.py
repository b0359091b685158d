"""Approximate reports against brute force on hand-made rows."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from navspark.operators.reports import approx_schemes_per_amc


def test_schemes_per_amc_is_exact_with_a_hot_code(spark):
    # Code 1 is hot: most rows, with repeats; code NULL is left out.
    rows = [(1, s % 300, d) for s in range(3000) for d in range(2)]
    rows += [(2, s, 0) for s in range(40)] + [(None, 5, 0), (3, 7, 0), (3, 7, 1)]
    df = spark.createDataFrame(rows, "amc_code long, scheme_code long, d int").repartition(5)
    got = {r["amc_code"]: r["schemes_est"] for r in approx_schemes_per_amc(df).collect()}
    want = defaultdict(set)
    for a, s, _ in rows:
        if a is not None:
            want[a].add(s)
    assert got == {a: float(len(v)) for a, v in want.items()}


def test_schemes_per_amc_is_exact_for_large_codes(spark):
    df = spark.range(0, 20000).select(F.lit(9).cast("long").alias("amc_code"), F.col("id").alias("scheme_code"))
    est = approx_schemes_per_amc(df).first()["schemes_est"]
    assert est == 20000.0


def test_category_returns_against_brute_force(spark):
    from datetime import date, timedelta
    from decimal import Decimal

    from navspark import schemas
    from navspark.operators.risk import category_returns
    from navspark.operators.returns import trailing_period_returns

    as_of = date(2025, 12, 19)
    start = date(2024, 12, 19)
    nav, sch = [], []
    i = 0
    for code in range(1, 41):
        for d, v in ((start - timedelta(days=3), 10), (as_of, 10 + code % 9 + code / 7)):
            i += 1
            nav.append((i, code, d, Decimal(str(round(v, 4))), None, None, 0, None))
        t = ["Equity Scheme - Large Cap Fund", " equity scheme - large cap fund\t", "Debt Scheme", None][code % 4]
        sch.append((code, code, f"S{code}", t, 1, None))
    sch.append((100, 3, "S3 again", "Debt Scheme", 1, None))  # a later row for code 3 changes its type
    nav_df = spark.createDataFrame(nav, schemas.NAV_BASE)
    sch_df = spark.createDataFrame(sch, schemas.MUTUAL_FUND_SCHEME)
    got = {r["category"]: r for r in category_returns(nav_df, sch_df, as_of).collect()}

    rets = {r["scheme_code"]: r["ret_12m"] for r in trailing_period_returns(nav_df, as_of, (12,)).collect()}
    types = {code: t for _, code, _, t, _, _ in sorted(sch, key=lambda x: x[0])}
    groups = defaultdict(list)
    for c, r in rets.items():
        t = types[c]
        groups[None if t is None else t.strip(" \t\r").lower()].append(r)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)

        def pct(p):
            return next(vals[j] for j in range(n) if (j + 1) / n >= p)

        row = got[k]
        assert row["n_schemes"] == n
        assert (row["p25_ret_pct"], row["median_ret_pct"], row["p75_ret_pct"]) == (pct(0.25), pct(0.5), pct(0.75))
        assert abs(row["mean_ret_pct"] - sum(vals) / n) <= 0.00005 + 1e-9


def test_day_return_quantiles_against_brute_force(spark):
    from datetime import date, timedelta
    from decimal import Decimal

    from navspark import schemas
    from navspark.operators.reports import day_return_quantiles

    rows, i = [], 0
    for code in range(1, 31):
        amc = None if code == 30 else (1 if code <= 20 else 2)  # code 1 is the hot house
        for k in range(12):
            i += 1
            v = None if (code, k) == (3, 5) else (0 if (code, k) == (4, 2) else 10 + ((code * 7 + k * 13) % 17) / 3)
            rows.append((i, code, date(2025, 1, 1) + timedelta(days=k), None if v is None else Decimal(str(round(v, 4))),
                         None, None, amc, None))
    rows.append((i + 1, 5, date(2025, 1, 3), Decimal("99"), None, None, 1, None))  # a later load of a key wins
    df = spark.createDataFrame(rows, schemas.NAV_BASE)
    got = {r["amc_code"]: (r["n"], r["p05"], r["p50"], r["p95"]) for r in day_return_quantiles(df).collect()}

    last = {}
    for nid, code, d, v, _, _, amc, _ in sorted(rows, key=lambda r: r[0]):
        last[(code, d)] = (v, amc)
    per = defaultdict(list)
    for code in {c for c, _ in last}:
        series = sorted((d, v, a) for (c, d), (v, a) in last.items() if c == code)
        for (d0, v0, _), (d1, v1, a1) in zip(series, series[1:]):
            if v0 is not None and v1 is not None and float(v0) != 0 and a1 is not None:
                per[a1].append((float(v1) / float(v0) - 1.0) * 100.0)
    want = {}
    for a, vals in per.items():
        vals.sort()
        n = len(vals)

        def pct(p):
            return next(vals[j] for j in range(n) if (j + 1) / n >= p)

        want[a] = (n, pct(0.05), pct(0.5), pct(0.95))
    assert got.keys() == want.keys()
    for a in want:
        assert got[a][0] == want[a][0]
        for g, w in zip(got[a][1:], want[a][1:]):
            assert abs(g - w) < 1e-9
