"""The feed dialects on hand-made landed lines, with odd rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from navspark.operators import dimensions, feeds
from navspark.sources.feeds import read_feed_files

LATEST = "landing/amfi/latest/2025-12-22/d1/NAVAll.txt"
HIST = "landing/amfi/history/d1/mf_7.txt"
STRAY = "landing/amfi/history/d1/mf_x.txt"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


def by_line(df, *cols):
    return {r["line_no"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_daily_csv_skips_header_keeps_null_nav_and_quoted_names(spark):
    rows = [
        (LATEST, 1, ""),
        (LATEST, 2, "Scheme Code;ISIN;ISIN;Scheme Name;Net Asset Value;Repurchase;Sale;Date"),
        (LATEST, 3, "Lark Capital Mutual Fund"),
        (LATEST, 4, '100001;-;-;"Alpha; Growth";12.5;;;22-Dec-2025\r'),
        (LATEST, 5, "100002;-;-;Beta;N.A.;;;22-Dec-2025"),
        (LATEST, 6, "100003;-;-;Gamma;1,234.5;;;22-Dec-2025"),
        (LATEST, 7, "10000x;-;-;Delta;1.0;;;22-Dec-2025"),
        (LATEST, 8, "100004;-;-;Eps;2.0;;;31-Feb-2025"),
        (LATEST, 9, "\t100005 ;-;-; Zeta ; 3.25 ;3.2;3.3;5-Dec-2025"),
    ]
    got = by_line(feeds.parse_nav(lines_df(spark, rows), feeds.DAILY_CSV, amc_code=0),
                  "scheme_code", "scheme_name", "nav", "repurchase_price", "nav_date", "amc_code")
    assert got == {
        4: (100001, "Alpha; Growth", Decimal("12.5000"), None, date(2025, 12, 22), 0),
        5: (100002, "Beta", None, None, date(2025, 12, 22), 0),
        9: (100005, "Zeta", Decimal("3.2500"), Decimal("3.2000"), date(2025, 12, 5), 0),
    }


def test_snapshot_needs_nav_and_date_in_six_fields(spark):
    rows = [
        (LATEST, 1, "100001;Growth;-;Alpha;12.5;22-Dec-2025"),
        (LATEST, 2, "100002;Growth;-;Beta;;22-Dec-2025"),
        (LATEST, 3, "100003;-;-;Gamma;1.0;1.1;1.2;22-Dec-2025"),
    ]
    got = by_line(feeds.parse_nav(lines_df(spark, rows), feeds.SNAPSHOT, amc_code=0), "scheme_code", "nav", "nav_date")
    assert got == {1: (100001, Decimal("12.5000"), date(2025, 12, 22))}


def test_history_dialects_differ_only_on_bad_numbers(spark):
    rows = [
        (HIST, 1, "Scheme Code;ISIN;ISIN;Scheme Name;NAV;Rep;Sale;Date"),
        (HIST, 2, "100001;-;-;Alpha;10.0;;;1-Dec-2025"),
        (HIST, 3, "100002;-;-;Beta;12.34.5;;;1-Dec-2025"),
        (HIST, 4, "100003;-;-;Gamma;N.A.;;;1-Dec-2025"),
        (STRAY, 2, "100009;-;-;Stray;1.0;;;1-Dec-2025"),
    ]
    df = lines_df(spark, rows)
    plain = by_line(feeds.parse_history(df, feeds.HISTORY), "scheme_code", "nav", "amc_code")
    lenient = by_line(feeds.parse_history(df, feeds.HISTORY_LENIENT), "scheme_code", "nav")
    strict = by_line(feeds.parse_history(df, feeds.HISTORY_STRICT), "scheme_code", "nav")
    assert plain == {2: (100001, Decimal("10.0000"), 7), 4: (100003, None, 7)}
    assert lenient == {2: (100001, Decimal("10.0000")), 3: (100002, None), 4: (100003, None)}
    assert strict == {2: (100001, Decimal("10.0000"))}


def test_kept_and_rejected_lines_partition_the_history_folder(spark):
    rows = [(HIST, i, f"{100000 + i};-;-;S{i};{v};;;{d}") for i, (v, d) in enumerate(
        [("1.0", "1-Dec-2025"), ("x", "1-Dec-2025"), ("2.0", "bad"), ("", "2-Dec-2025")], start=1)]
    rows += [(HIST, 9, ""), (HIST, 10, "short;line"), (STRAY, 1, "100001;-;-;A;1.0;;;1-Dec-2025")]
    df = lines_df(spark, rows)
    kept = {(r["path"], r["line_no"]) for r in feeds.parse_history(df).collect()}
    rejected = {(r["path"], r["line_no"]): r["reason"] for r in feeds.rejected_history_lines(df).collect()}
    assert not kept & set(rejected)
    assert kept | set(rejected) == {(p, n) for p, n, _ in rows}
    assert rejected[(STRAY, 1)] == "file_skipped"
    assert rejected[(HIST, 2)] == "bad_number"
    assert rejected[(HIST, 3)] == "bad_date"
    assert rejected[(HIST, 9)] == "blank"
    assert rejected[(HIST, 10)] == "too_few_fields"


def test_sectioned_feed_takes_amc_from_line_above_and_first_number(spark):
    p = "landing/amfi/dated/d1/NAVAll_5-Dec-2025.txt"
    rows = [
        (p, 1, "Scheme Code;ISIN;ISIN;Scheme Name;NAV;Rep;Sale;Date"),
        (p, 2, "100000;-;-;Before any amc;1.0;;;05-Dec-2025"),
        (p, 3, "12;Lark Capital Mutual Fund"),
        (p, 4, "100001;-;-;Alpha;10.5;10.4;10.6;05-Dec-2025"),
        (p, 5, "100002;-;-;Beta;N.A.;9.5;9.6;05-Dec-2025"),  # NAV missing: repurchase slides in
        (p, 6, "34;Cedar Investments Mutual Fund"),
        (p, 7, "100003;-;-;Gamma;-;-;-;05-Dec-2025"),
        (p, 8, "100004;-;-;Delta;7;;;05-Dec-2025"),
    ]
    got = by_line(feeds.parse_sectioned(lines_df(spark, rows), F.lit(date(2025, 12, 5))),
                  "scheme_code", "nav", "repurchase_price", "amc_code")
    assert got == {
        4: (100001, Decimal("10.5000"), Decimal("10.4000"), 12),
        5: (100002, Decimal("9.5000"), Decimal("9.6000"), 12),
        8: (100004, Decimal("7.0000"), None, 34),
    }


def test_file_lines_keep_their_order_over_many_splits(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    n = 5000
    (folder / "NAVAll.txt").write_text("".join(f"{i};line {i}\n" for i in range(1, n + 1)))
    (folder / "other.txt").write_text("a\nb\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_feed_files(spark, str(folder), "NAVAll*.txt")
        got = [(r["line_no"], r["line"]) for r in df.orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i, f"{i};line {i}") for i in range(1, n + 1)]


def test_category_lines_between_a_fund_house_and_its_schemes(spark):
    text = ["1;x;-;Early;9", "Wren Mutual Fund", "Open Ended Schemes(Debt Scheme - Gilt Fund)", "2;x;-;One;9", "", " Open Ended Schemes(Equity)", "3;x;-;Two;9", "Tern Mutual Fund", "4;x;-;Three;9"]
    lines = spark.createDataFrame([("f", k, line) for k, line in enumerate(text, 1)], "path string, line_no long, line string")
    companies = spark.createDataFrame([(7, "Wren Mutual Fund"), (5, "Wren Mutual Fund"), (9, "tern mutual fund")], "company_id long, company_name string")
    found = dimensions.attach_company_id(dimensions.extract_schemes(lines, over_categories=True), companies)
    assert sorted((r["scheme_code"], r["company_id"]) for r in found.collect()) == [(2, 5), (3, 5)]


def test_a_long_file_is_numbered_by_several_tasks(spark, tmp_path):
    lines = {"a.txt": [f"a{k}" for k in range(5000)], "b.txt": ["only"], "c.txt": [f"c{k}" * (k % 7) for k in range(3000)]}
    for name, of in lines.items():
        (tmp_path / name).write_text("\n".join(of) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_feed_files(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 5
        got = {(r["path"].rsplit("/", 1)[1], r["line_no"]): r["line"] for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(name, k): line for name, of in lines.items() for k, line in enumerate(of, 1)}
