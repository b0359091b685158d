"""Feed line tagging, section carry-forward and the NAV parser dialects.

A dialect is a handful of settings (minimum fields, quoting, a skipped first
line, null tokens, what a bad number does, where the date and prices are),
so the one parser below covers every feed layout the load jobs read.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navspark.functions import sql as _q
from navspark.functions.text import (
    as_feed_date,
    as_integer,
    as_plain_decimal,
    field,
    last_field,
    split_fields,
    strip,
    with_fields,
)
from navspark.sources.feeds import file_name, history_amc_code, history_file_accepted

# ---------------------------------------------------------------- tagging


def tag_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Kind and field count of every line, beside the columns in ``keep``.

    kind is the first that applies: blank, header (field 0 is 'Scheme Code'
    in any case), company (no ';'), amc (2+ fields, field 0 of 1-3 digits),
    scheme (4+ fields, field 0 of 4+ digits), other.
    """
    fields = split_fields(F.col("line"))
    f0 = field(fields, 0)
    n = F.size(fields)
    kind = (
        F.when(strip(F.col("line")) == "", "blank")
        .when(F.lower(f0) == "scheme code", "header")
        .when(~F.col("line").contains(";"), "company")
        .when((n >= 2) & f0.rlike(r"^[0-9]{1,3}\z"), "amc")
        .when((n >= 4) & f0.rlike(r"^[0-9]{4,}\z"), "scheme")
        .otherwise("other")
    )
    return lines.select("path", "line_no", kind.alias("kind"), n.cast("int").alias("n_fields"), *[F.col(c) for c in keep])


def profile_feed(lines: DataFrame) -> DataFrame:
    """Line counts per file, kind and field count, beside each file's total."""
    tagged = tag_lines(lines)
    per = tagged.groupBy("path", "kind", "n_fields").agg(F.count(F.lit(1)).alias("lines"))
    totals = per.groupBy("path").agg(F.sum("lines").alias("total_lines"))
    return per.join(totals, "path").select("path", "kind", "n_fields", "lines", "total_lines")


def profile_samples(lines: DataFrame, head: int = 10, after: int = 100, schemes: int = 5, amcs: int = 3) -> DataFrame:
    """Sample lines per file: the first ``head`` lines, then after zero-based
    line ``after`` the first ``schemes`` scheme lines and ``amcs`` amc lines.
    Each sample is a top-k per file taken by ``row_number`` over the few
    candidate kinds, so no file is gathered whole."""
    tagged = tag_lines(lines, keep=("line",))
    first = tagged.where(F.col("line_no") <= head).withColumn("sample", F.lit("head"))
    later = tagged.where((F.col("line_no") - 1 > after) & F.col("kind").isin("scheme", "amc"))
    w = Window.partitionBy("path", "kind").orderBy("line_no")
    later = (
        later.withColumn("_r", F.row_number().over(w))
        .where(((F.col("kind") == "scheme") & (F.col("_r") <= schemes)) | ((F.col("kind") == "amc") & (F.col("_r") <= amcs)))
        .drop("_r")
        .withColumn("sample", F.concat(F.lit("after_"), F.col("kind")))
    )
    return first.unionByName(later).select("path", "sample", "line_no", "kind", "n_fields", "line")


# ---------------------------------------------------------- carry-forward


def carry_forward(
    df: DataFrame, value: str, out: str, part: str = "path", order: str = "line_no", block: int = 1 << 16
) -> DataFrame:
    """``out`` = the last non-NULL ``value`` at or before each row of a file.

    Lines are cut into blocks of ``block`` line numbers. Inside a block a
    running ``last(ignorenulls)`` window does the work; a per-block summary
    (one row per block) carries the value across blocks. A very long file is
    therefore spread over many tasks instead of landing in one.
    """
    blk = F.floor(F.col(order) / F.lit(block)).cast("bigint")
    d = df.withColumn("_blk", blk)
    w_in = Window.partitionBy(part, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_local", F.last(F.col(value), ignorenulls=True).over(w_in))
    summary = d.groupBy(part, "_blk").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias("_blast")
    )
    w_b = Window.partitionBy(part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(part, "_blk", F.last("_blast", ignorenulls=True).over(w_b).alias("_carry"))
    return (
        d.join(carry, [part, "_blk"], "left")
        .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_blk", "_local", "_carry")
    )


def drop_first_nonempty(lines: DataFrame) -> DataFrame:
    """Drop each file's first line that is not empty after stripping."""
    firsts = (
        lines.where(strip(F.col("line")) != "")
        .groupBy("path")
        .agg(F.min("line_no").alias("line_no"))
    )
    return lines.join(firsts, ["path", "line_no"], "left_anti")


# ---------------------------------------------------------------- dialects


@dataclass(frozen=True)
class Dialect:
    """How one loader reads ``;``-separated NAV rows.

    min_fields: fewer fields reject the line. quoted: ';' inside double
    quotes does not split. skip: 'first_nonempty' or 'line1' drops a header
    line per file. null_tokens: values read as NULL. bad_number: 'drop' the
    line or make the value 'null'. nav_required: a NULL NAV drops the line.
    date_field: index of the date, None for the last field. prices: 'present'
    (fields 5 and 6 when the line has them), 'not_last' (only when neither is
    the last field) or 'none'.
    """

    name: str
    min_fields: int
    quoted: bool = False
    skip: str | None = None
    null_tokens: tuple[str, ...] = ("", "N.A.")
    bad_number: str = "drop"
    nav_required: bool = False
    date_field: int | None = None
    prices: str = "present"


SNAPSHOT = Dialect("snapshot", 6, null_tokens=(), nav_required=True, date_field=5, prices="none")
DAILY_CSV = Dialect("daily_csv", 5, quoted=True, skip="first_nonempty", null_tokens=("", "N.A.", "NA", "NaN"))
DAILY_SPLIT = Dialect("daily_split", 6)
BACKFILL = Dialect("backfill", 6)
HISTORY = Dialect("history", 5)
HISTORY_LENIENT = Dialect("history_lenient", 5, skip="line1", bad_number="null")
HISTORY_STRICT = Dialect("history_strict", 5, null_tokens=("",))
AUTO = Dialect("auto", 6, quoted=True, null_tokens=("", "N.A.", "NA", "NaN", "-"), prices="not_last")

DIALECTS = {d.name: d for d in (SNAPSHOT, DAILY_CSV, DAILY_SPLIT, BACKFILL, HISTORY, HISTORY_LENIENT, HISTORY_STRICT, AUTO)}


def _value(raw: Column, d: Dialect) -> tuple[Column, Column]:
    """(value, bad) for one price field; an absent field is NULL and fine."""
    token = raw.isin(list(d.null_tokens)) if d.null_tokens else F.lit(False)
    parsed = as_plain_decimal(raw)
    bad = raw.isNotNull() & ~token & parsed.isNull()
    if d.bad_number == "null":
        return F.when(~token, parsed), F.lit(False)
    return F.when(~token, parsed), bad


def classify_lines(lines: DataFrame, d: Dialect, with_file_rule: bool = False) -> DataFrame:
    """Every line with its parsed values and a ``reason``: NULL when kept,
    otherwise the first failed check (file_skipped, blank, too_few_fields,
    bad_code, bad_date, bad_number, no_nav)."""
    if d.skip == "first_nonempty":
        lines = drop_first_nonempty(lines)
    elif d.skip == "line1":
        lines = lines.where(F.col("line_no") != 1)
    base = with_fields(lines, "_f", d.quoted).withColumn("_n", F.size("_f"))
    f = F.col("_f")
    n = F.col("_n")
    code = as_integer(field(f, 0))
    date_raw = last_field(f) if d.date_field is None else field(f, d.date_field)
    nav_date = as_feed_date(date_raw)
    nav, nav_bad = _value(field(f, 4), d)
    if d.prices == "none":
        rep, rep_bad, sale, sale_bad = F.lit(None), F.lit(False), F.lit(None), F.lit(False)
    elif d.prices == "not_last":
        rep_raw = F.when(n - 1 > 5, field(f, 5))
        sale_raw = F.when(n - 1 > 6, field(f, 6))
        rep, rep_bad = _value(rep_raw, d)
        sale, sale_bad = _value(sale_raw, d)
    else:
        rep, rep_bad = _value(field(f, 5), d)
        sale, sale_bad = _value(field(f, 6), d)
    reason = F.when(strip(F.col("line")) == "", "blank").when(n < d.min_fields, "too_few_fields")
    reason = reason.when(code.isNull(), "bad_code").when(nav_date.isNull(), "bad_date")
    reason = reason.when(nav_bad | rep_bad | sale_bad, "bad_number")
    if d.nav_required:
        reason = reason.when(nav.isNull(), "no_nav")
    if with_file_rule:
        reason = F.when(~history_file_accepted(file_name(F.col("path"))), "file_skipped").otherwise(reason)
    return base.select(
        "path",
        "line_no",
        "line",
        code.alias("scheme_code"),
        field(f, 3).alias("scheme_name"),
        nav_date.alias("nav_date"),
        nav.cast("decimal(10,4)").alias("nav"),
        rep.cast("decimal(10,4)").alias("repurchase_price"),
        sale.cast("decimal(10,4)").alias("sale_price"),
        reason.alias("reason"),
    )


def parse_nav(lines: DataFrame, d: Dialect, amc_code: Column | int | None = None) -> DataFrame:
    """Kept lines of a dialect as typed NAV rows with path and line_no.

    ``amc_code`` is a constant (the daily jobs store 0) or, for history
    folders, taken from each file name when None.
    """
    rows = classify_lines(lines, d).where(F.col("reason").isNull()).drop("reason", "line")
    if amc_code is None:
        amc = history_amc_code(file_name(F.col("path")))
    elif isinstance(amc_code, Column):
        amc = amc_code
    else:
        amc = F.lit(amc_code)
    return rows.withColumn("amc_code", amc.cast("bigint"))


def history_lines(lines: DataFrame) -> DataFrame:
    """Lines of accepted history files (``mf_<digits>[._]...txt``)."""
    return lines.where(history_file_accepted(file_name(F.col("path"))))


def parse_history(lines: DataFrame, d: Dialect = HISTORY) -> DataFrame:
    return parse_nav(history_lines(lines), d, amc_code=None)


def in_window(rows: DataFrame, as_of: date, days: int) -> DataFrame:
    """Rows dated from ``days - 1`` days before ``as_of`` through ``as_of``."""
    start = F.date_sub(F.lit(as_of), days - 1)
    return rows.where(F.col("nav_date").between(start, F.lit(as_of)))


def rejected_history_lines(lines: DataFrame, d: Dialect = HISTORY) -> DataFrame:
    """Every line of the history folder the history load does not keep."""
    return (
        classify_lines(lines, d, with_file_rule=True)
        .where(F.col("reason").isNotNull())
        .select("path", "line_no", "reason")
    )


def load_summary(lines: DataFrame, d: Dialect = HISTORY) -> DataFrame:
    """Rows loaded and lines skipped per accepted history file, plus a total
    row (path NULL) that also counts files read and files with rows."""
    accepted = history_lines(lines)
    per = (
        classify_lines(accepted, d)
        .groupBy("path")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
            F.count_if(F.col("reason").isNotNull()).alias("lines_skipped"),
        )
    )
    total = per.agg(
        F.lit(None).cast("string").alias("path"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum("lines_skipped"), F.lit(0)).cast("bigint").alias("lines_skipped"),
        F.count(F.lit(1)).alias("files_read"),
        F.count_if(F.col("rows_loaded") > 0).alias("files_with_rows"),
    )
    per = per.select(
        "path",
        "rows_loaded",
        "lines_skipped",
        F.lit(None).cast("bigint").alias("files_read"),
        F.lit(None).cast("bigint").alias("files_with_rows"),
    )
    return per.unionByName(total)


# ---------------------------------------------------------------- sections


def parse_sectioned(lines: DataFrame, file_date: Column) -> DataFrame:
    """Sectioned feeds: an amc line (2+ fields, field 0 of 1-3 digits) sets
    amc_code for the lines after it; a scheme line (6+ fields, field 0 of 4+
    digits) takes the first of fields 4-6 that is a plain decimal as its NAV
    and the two fields after it as prices. Rows take ``file_date``. Scheme
    lines with no amc line above or no NAV are dropped."""
    f = split_fields(F.col("line"))
    d = lines.withColumn("_f", f).withColumn("_n", F.size("_f"))
    f0 = field(F.col("_f"), 0)
    is_amc = (F.col("_n") >= 2) & f0.rlike(r"^[0-9]{1,3}\z")
    d = d.withColumn("_amc", F.when(is_amc, f0.cast("bigint")))
    d = carry_forward(d, "_amc", "_amc_above")
    # The amc line itself is not a scheme row; a scheme line takes the code
    # set by lines strictly above it, which a scheme line never changes.
    d = d.where((F.col("_n") >= 6) & f0.rlike(r"^[0-9]{4,}\z") & F.col("_amc_above").isNotNull())
    v = [as_plain_decimal(field(F.col("_f"), i)) for i in (4, 5, 6, 7, 8)]
    pos = F.when(v[0].isNotNull(), 4).when(v[1].isNotNull(), 5).when(v[2].isNotNull(), 6)
    nav = F.when(pos == 4, v[0]).when(pos == 5, v[1]).when(pos == 6, v[2])
    rep = F.when(pos == 4, v[1]).when(pos == 5, v[2]).when(pos == 6, v[3])
    sale = F.when(pos == 4, v[2]).when(pos == 5, v[3]).when(pos == 6, v[4])
    return d.where(pos.isNotNull()).select(
        "path",
        "line_no",
        f0.cast("bigint").alias("scheme_code"),
        file_date.alias("nav_date"),
        nav.alias("nav"),
        rep.alias("repurchase_price"),
        sale.alias("sale_price"),
        F.col("_amc_above").alias("amc_code"),
    )


def with_dialect(d: Dialect, **changes) -> Dialect:
    return replace(d, **changes)


# ------------------------------------------------ reference SQL (DuckDB)


def _dialect_sql(where: str, d: Dialect, out: str, history_files: bool = False, amc: str = "0") -> str:
    """Reference SQL for a dialect: its kept lines with typed values."""
    toks = ", ".join(f"'{t}'" for t in d.null_tokens) or "NULL"
    x4 = _q.fld("f", 4)
    if d.prices == "not_last":
        x5 = f"CASE WHEN len(f) > 6 THEN {_q.fld('f', 5)} END"
        x6 = f"CASE WHEN len(f) > 7 THEN {_q.fld('f', 6)} END"
    else:
        x5, x6 = _q.fld("f", 5), _q.fld("f", 6)
    date_raw = _q.last("f") if d.date_field is None else _q.fld("f", d.date_field)

    def val(x: str) -> str:
        return f"CASE WHEN {x} IN ({toks}) THEN NULL ELSE {_q.decimal(x)} END"

    def ok(x: str) -> str:
        if d.bad_number == "null":
            return "TRUE"
        return f"({x} IS NULL OR {x} IN ({toks}) OR {_q.decimal(x)} IS NOT NULL)"

    if d.prices == "none":
        rep = sale = "CAST(NULL AS DECIMAL(10,4))"
        checks = ok(x4)
    else:
        rep, sale = val(x5), val(x6)
        checks = f"{ok(x4)} AND {ok(x5)} AND {ok(x6)}"
    if d.nav_required:
        checks += f" AND {val(x4)} IS NOT NULL"
    fname = "regexp_extract(path, '([^/]*)$', 1)"
    files = ""
    amc_expr = amc
    if history_files:
        files = (
            f" AND starts_with({fname}, 'mf_') AND ends_with({fname}, '.txt')"
            f" AND regexp_extract({fname}, '^mf_([0-9]+)[._]', 1) <> ''"
        )
        amc_expr = f"try_cast(regexp_extract({fname}, '^mf_([0-9]+)[._]', 1) AS BIGINT)"
    skip = ""
    if d.skip == "line1":
        skip = " AND line_no <> 1"
    elif d.skip == "first_nonempty":
        skip = (
            " AND (path, line_no) NOT IN (SELECT (path, min(line_no)) FROM nav_feed_lines"
            f" WHERE {_q.strip('line')} <> '' GROUP BY path)"
        )
    split = _q.quoted_fields("line") if d.quoted else _q.fields("line")
    return f"""
WITH l AS (SELECT path, line_no, line, {split} AS f FROM nav_feed_lines WHERE {where}{files}{skip})
SELECT {out} FROM (
  SELECT path, line_no, {_q.integer(_q.fld('f', 0))} AS scheme_code, {_q.fld('f', 3)} AS scheme_name,
         {_q.feed_date(date_raw)} AS nav_date, {val(x4)} AS nav, {rep} AS repurchase_price,
         {sale} AS sale_price, CAST({amc_expr} AS BIGINT) AS amc_code
  FROM l WHERE len(f) >= {d.min_fields} AND {_q.integer(_q.fld('f', 0))} IS NOT NULL
    AND {_q.feed_date(date_raw)} IS NOT NULL AND {checks}
) q
"""


_LATEST = "starts_with(path, 'landing/amfi/latest/')"
_HIST = "starts_with(path, 'landing/amfi/history/')"
_NAMED = "path, line_no, scheme_code, scheme_name, nav_date, nav, repurchase_price, sale_price, amc_code"
_UNNAMED = "path, line_no, scheme_code, nav_date, nav, repurchase_price, sale_price, amc_code"

PARSE_SNAPSHOT_SQL = _dialect_sql(_LATEST, SNAPSHOT, "path, line_no, scheme_code, scheme_name, nav_date, nav")
PARSE_NAV_DAILY_SPLIT_SQL = _dialect_sql(_LATEST, DAILY_SPLIT, _NAMED)
PARSE_NAV_BACKFILL_SQL = (
    _dialect_sql(_LATEST, BACKFILL, _UNNAMED) + " WHERE nav_date BETWEEN DATE '2025-12-22' AND DATE '2025-12-31'"
)
PARSE_NAV_HISTORY_SQL = _dialect_sql(_HIST, HISTORY, _UNNAMED, history_files=True)
PARSE_NAV_HISTORY_LENIENT_SQL = _dialect_sql(_HIST, HISTORY_LENIENT, _NAMED, history_files=True)
PARSE_NAV_HISTORY_STRICT_SQL = _dialect_sql(_HIST, HISTORY_STRICT, _NAMED, history_files=True)
PARSE_NAV_DAILY_CSV_SQL = _dialect_sql(_LATEST, DAILY_CSV, _NAMED)
PARSE_NAV_AUTO_SQL = _dialect_sql(
    "TRUE", AUTO, "path, line_no, scheme_code, scheme_name, nav_date, nav, repurchase_price, sale_price"
)

EXPORT_HISTORY_EXTERNAL_SQL = _dialect_sql(
    _HIST, HISTORY_LENIENT, "scheme_code, scheme_name, nav_date, nav, repurchase_price, sale_price, amc_code", history_files=True
)
LOAD_HISTORY_SQL = f"""
SELECT scheme_code, nav_date, nav, repurchase_price, sale_price, amc_code FROM ({PARSE_NAV_HISTORY_SQL}) p
QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY path DESC, line_no DESC) = 1
"""
LATEST_NAV_ONLY_SQL = _dialect_sql(_LATEST, with_dialect(AUTO, prices="none"), "path, line_no, scheme_code, nav_date, nav")

TAG_FEED_LINES_SQL = f"""
WITH l AS (SELECT path, line_no, line, {_q.fields('line')} AS f FROM nav_feed_lines)
SELECT path, line_no,
  CASE WHEN {_q.strip('line')} = '' THEN 'blank'
       WHEN lower({_q.fld('f', 0)}) = 'scheme code' THEN 'header'
       WHEN NOT contains(line, ';') THEN 'company'
       WHEN len(f) >= 2 AND regexp_full_match({_q.fld('f', 0)}, '[0-9]{{1,3}}') THEN 'amc'
       WHEN len(f) >= 4 AND regexp_full_match({_q.fld('f', 0)}, '[0-9]{{4,}}') THEN 'scheme'
       ELSE 'other' END AS kind,
  CAST(len(f) AS INTEGER) AS n_fields
FROM l
"""

PROFILE_FEED_SQL = f"""
WITH t AS ({TAG_FEED_LINES_SQL}),
g AS (SELECT path, kind, n_fields, count(*) AS lines FROM t GROUP BY ALL)
SELECT path, kind, n_fields, lines, sum(lines) OVER (PARTITION BY path) AS total_lines FROM g
"""

_HIST_CLASSIFIED = f"""
WITH l AS (SELECT path, line_no, line, {_q.fields('line')} AS f, regexp_extract(path, '([^/]*)$', 1) AS fname
           FROM nav_feed_lines WHERE {_HIST})
SELECT path, line_no,
  CASE WHEN NOT (starts_with(fname, 'mf_') AND ends_with(fname, '.txt')
                 AND regexp_extract(fname, '^mf_([0-9]+)[._]', 1) <> '') THEN 'file_skipped'
       WHEN {_q.strip('line')} = '' THEN 'blank'
       WHEN len(f) < 5 THEN 'too_few_fields'
       WHEN {_q.integer(_q.fld('f', 0))} IS NULL THEN 'bad_code'
       WHEN {_q.feed_date(_q.last('f'))} IS NULL THEN 'bad_date'
       WHEN NOT ({' AND '.join(f"({_q.fld('f', i)} IS NULL OR {_q.fld('f', i)} IN ('', 'N.A.') OR {_q.decimal(_q.fld('f', i))} IS NOT NULL)" for i in (4, 5, 6))})
         THEN 'bad_number' END AS reason
FROM l
"""

REJECTED_LINES_SQL = f"SELECT path, line_no, reason FROM ({_HIST_CLASSIFIED}) WHERE reason IS NOT NULL"

LOAD_SUMMARY_SQL = f"""
WITH c AS (SELECT * FROM ({_HIST_CLASSIFIED}) WHERE reason IS DISTINCT FROM 'file_skipped'),
p AS (SELECT path, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded,
             count(*) FILTER (WHERE reason IS NOT NULL) AS lines_skipped FROM c GROUP BY path)
SELECT path, rows_loaded, lines_skipped, CAST(NULL AS BIGINT) AS files_read, CAST(NULL AS BIGINT) AS files_with_rows FROM p
UNION ALL
SELECT NULL, coalesce(sum(rows_loaded), 0), coalesce(sum(lines_skipped), 0), count(*),
       count(*) FILTER (WHERE rows_loaded > 0) FROM p
"""

DATED_FEED_FILES_SQL = """
WITH f AS (SELECT path, CASE WHEN regexp_full_match(regexp_extract(path, 'NAVAll_([^/]*)\\.txt$', 1),
                                                    '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
                             THEN CAST(try_strptime(regexp_extract(path, 'NAVAll_([^/]*)\\.txt$', 1), '%d-%b-%Y') AS DATE)
                        END AS feed_date
           FROM nav_feed_lines
           WHERE starts_with(path, 'landing/amfi/dated/')
             AND regexp_full_match(regexp_extract(path, '([^/]*)$', 1), 'NAVAll_.+\\.txt')),
g AS (SELECT feed_date, count(DISTINCT path) AS files, count(*) AS lines FROM f WHERE feed_date IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(DATE '2025-12-15', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS feed_date)
SELECT d.feed_date, coalesce(g.files, 0) AS files, coalesce(g.lines, 0) AS lines FROM d LEFT JOIN g USING (feed_date)
"""

PARSE_SECTIONED_SQL = f"""
WITH l AS (SELECT path, line_no, {_q.fields('line')} AS f,
                  CAST(try_strptime(regexp_extract(path, 'NAVAll_([^/]*)\\.txt$', 1), '%d-%b-%Y') AS DATE) AS fd
           FROM nav_feed_lines
           WHERE starts_with(path, 'landing/amfi/dated/')
             AND regexp_full_match(regexp_extract(path, '([^/]*)$', 1), 'NAVAll_[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}\\.txt')),
a AS (SELECT *, last_value(CASE WHEN len(f) >= 2 AND regexp_full_match({_q.fld('f', 0)}, '[0-9]{{1,3}}')
                                THEN CAST({_q.fld('f', 0)} AS BIGINT) END IGNORE NULLS)
                OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS amc
      FROM l WHERE fd IS NOT NULL),
s AS (SELECT *, {_q.decimal(_q.fld('f', 4))} AS v4, {_q.decimal(_q.fld('f', 5))} AS v5, {_q.decimal(_q.fld('f', 6))} AS v6,
             {_q.decimal(_q.fld('f', 7))} AS v7, {_q.decimal(_q.fld('f', 8))} AS v8
      FROM a WHERE len(f) >= 6 AND regexp_full_match({_q.fld('f', 0)}, '[0-9]{{4,}}') AND amc IS NOT NULL)
SELECT path, line_no, CAST({_q.fld('f', 0)} AS BIGINT) AS scheme_code, fd AS nav_date,
       coalesce(v4, v5, v6) AS nav,
       CASE WHEN v4 IS NOT NULL THEN v5 WHEN v5 IS NOT NULL THEN v6 ELSE v7 END AS repurchase_price,
       CASE WHEN v4 IS NOT NULL THEN v6 WHEN v5 IS NOT NULL THEN v7 ELSE v8 END AS sale_price,
       amc AS amc_code
FROM s WHERE coalesce(v4, v5, v6) IS NOT NULL
"""


def reload_dates_sql(start: date, end: date) -> str:
    """Reference SQL: after replacing the batch's dates, nav_history holds
    exactly the sectioned-feed rows of the wanted dates on them."""
    return f"""
SELECT scheme_code, nav_date, nav, repurchase_price, sale_price, amc_code FROM ({PARSE_SECTIONED_SQL}) p
WHERE nav_date BETWEEN DATE '{start.isoformat()}' AND DATE '{end.isoformat()}'
"""


_FOLDER_DATE_SQL = (
    "CAST(try_strptime(regexp_extract(path, '/latest/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d') AS DATE)"
)

# nav_history rows of the backfill window after the window's landed rows
# (latest folder, then highest line_no, per key) are upserted keeping amc_code.
BACKFILL_NAV_SQL = f"""
WITH b AS (SELECT * FROM ({PARSE_NAV_BACKFILL_SQL}) x
           QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date
                                      ORDER BY {_FOLDER_DATE_SQL} DESC NULLS LAST, line_no DESC, path DESC) = 1)
SELECT h.scheme_code, h.nav_date,
       CASE WHEN b.scheme_code IS NULL THEN h.nav ELSE b.nav END AS nav,
       CASE WHEN b.scheme_code IS NULL THEN h.repurchase_price ELSE b.repurchase_price END AS repurchase_price,
       CASE WHEN b.scheme_code IS NULL THEN h.sale_price ELSE b.sale_price END AS sale_price,
       h.amc_code
FROM nav_history h LEFT JOIN b ON b.scheme_code = h.scheme_code AND b.nav_date = h.nav_date
WHERE h.nav_date BETWEEN DATE '2025-12-22' AND DATE '2025-12-31'
UNION ALL
SELECT scheme_code, nav_date, nav, repurchase_price, sale_price, amc_code FROM b
WHERE NOT EXISTS (SELECT 1 FROM nav_history h WHERE h.scheme_code = b.scheme_code AND h.nav_date = b.nav_date)
"""


def load_current_sql(as_of: date, listing_prefix: str) -> str:
    """Reference SQL: current_nav after a snapshot load of one listing; left
    unchanged when no line parses."""
    return f"""
WITH b AS (SELECT * FROM ({PARSE_SNAPSHOT_SQL}) x WHERE starts_with(path, '{listing_prefix}')
           QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY path DESC, line_no DESC) = 1),
n AS (SELECT count(*) AS n FROM b)
SELECT c.scheme_code, c.nav_date, c.nav, c.repurchase_price, c.sale_price, c.amc_code FROM current_nav c, n
WHERE n.n = 0 OR (c.nav_date <> DATE '{as_of.isoformat()}'
                  AND NOT EXISTS (SELECT 1 FROM b WHERE b.scheme_code = c.scheme_code AND b.nav_date = c.nav_date))
UNION ALL
SELECT scheme_code, nav_date, nav, CAST(NULL AS DECIMAL(10,4)), CAST(NULL AS DECIMAL(10,4)), CAST(NULL AS BIGINT) FROM b
"""
