"""Field splitting, value parsing and classification rules on hand-made values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from navspark.functions.rules import classify
from navspark.functions.text import as_feed_date, as_integer, as_iso_date_prefix, as_plain_decimal, split_fields, strip


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_strip_removes_space_tab_cr_only(spark):
    got = one_col(spark, [" a ", "\tb\r", "c ", "", None], strip)
    assert got == ["a", "b", "c ", "", None]


def test_plain_split_keeps_empty_trailing_fields(spark):
    got = one_col(spark, ["1; a ;;x;", ";", "no separator"], lambda c: split_fields(c))
    assert got == [["1", "a", "", "x", ""], ["", ""], ["no separator"]]


def test_quoted_split_keeps_separator_inside_quotes(spark):
    lines = ['101;"Alpha; Growth";x', '102;"say ""hi""";', '103;plain;"  padded  "', '"";;']
    got = one_col(spark, lines, lambda c: split_fields(c, quoted=True))
    assert got == [["101", "Alpha; Growth", "x"], ["102", 'say "hi"', ""], ["103", "plain", "padded"], ["", "", ""]]


def test_plain_decimal_rejects_other_number_forms(spark):
    vals = ["12.5", "-3", "+0.00005", "1,234.5", "12.34.5", "1e5", "NaN", "inf", "", "9999999", "999999.99994"]
    got = one_col(spark, vals, as_plain_decimal)
    want = [Decimal("12.5000"), Decimal("-3.0000"), Decimal("0.0001"), None, None, None, None, None, None, None,
            Decimal("999999.9999")]
    assert got == want


def test_integer(spark):
    assert one_col(spark, ["120503", "-7", "12a", "", " 1"], as_integer) == [120503, -7, None, None, None]


def test_feed_date_single_digit_day_and_invalid_dates(spark):
    vals = ["5-Aug-2025", "05-Aug-2025", "31-Feb-2025", "2025-08-05", "5-Aug-25", ""]
    got = one_col(spark, vals, as_feed_date)
    assert got == [date(2025, 8, 5), date(2025, 8, 5), None, None, None, None]


def test_iso_date_prefix_accepts_time_suffix(spark):
    vals = ["2025-12-01", "2025-12-01 00:00:00+05:30", "NaT", "2025-02-30", ""]
    got = one_col(spark, vals, as_iso_date_prefix)
    assert got == [date(2025, 12, 1), date(2025, 12, 1), None, None, None]


def test_first_matching_rule_wins(spark):
    rows = [
        (0, "Sensex Next 50 Index Fund", None),
        (1, "Alpha Nifty 500 Index Fund", "Index Funds"),  # "nifty 50" is tested first
        (2, "Beta Nifty Next 50 Fund", None),
        (3, "Gamma Fund", "Equity Scheme - Large & Mid Cap Fund"),
        (4, "Delta Mid Cap Fund", None),  # a non-breaking space is not a space
        (5, None, None),
        (6, "Epsilon LARGE CAP", "growth"),
    ]
    df = spark.createDataFrame(rows, "i int, n string, t string")
    got = [r[0] for r in df.orderBy("i").select(classify(F.col("n"), F.col("t"))).collect()]
    assert got == ["BSE Sensex", "NIFTY 50", "NIFTY Next 50", "NIFTY 500", None, None, "NIFTY 50"]
