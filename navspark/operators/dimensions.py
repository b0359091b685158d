"""Fund-house and scheme dimensions, and the scheme-to-benchmark mapping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navspark.functions import sql as _q
from navspark.functions.rules import DEFAULT_RULES, Rules, classify
from navspark.functions.text import DIGITS, field, split_fields, strip, with_fields
from navspark.operators.feeds import carry_forward
from navspark.operators.ids import assign_sequential_ids
from navspark.operators.sizing import small

ISIN = r"^[A-Z]{2}[A-Z0-9]{9}[0-9]\z"


class EmptyBenchmarkIndex(ValueError):
    """Mapping needs at least one benchmark."""


class MissingBenchmark(ValueError):
    """A benchmark a job depends on is not in benchmark_index."""


# ------------------------------------------------------- listing dimensions


def company_lines(lines: DataFrame) -> DataFrame:
    """Lines without ';' that are not empty once stripped: fund-house names
    (category headings count too)."""
    name = strip(F.col("line"))
    return lines.where(~F.col("line").contains(";") & (name != "")).select(
        "path", "line_no", name.alias("company_name")
    )


def extract_companies(lines: DataFrame) -> DataFrame:
    """One row per distinct name, ids 1, 2, ... by first appearance in
    (path, line_no) order."""
    firsts = company_lines(lines).groupBy("company_name").agg(
        F.min(F.struct("path", "line_no")).alias("_first")
    )
    return assign_sequential_ids(firsts, ["_first"], "company_id").select("company_id", "company_name")


CATEGORY_HEADING = "Open Ended Schemes("


def extract_schemes(lines: DataFrame, over_categories: bool = False) -> DataFrame:
    """Scheme lines (4+ fields, all-digit field 0, non-empty field 3) with the
    nearest company line above them in the same file. ``over_categories``
    passes over headings of scheme categories, which stand between a fund
    house and its schemes."""
    f = split_fields(F.col("line"))
    name = strip(F.col("line"))
    heading = ~F.col("line").contains(";") & (name != "")
    if over_categories:
        heading &= ~name.startswith(CATEGORY_HEADING)
    d = lines.withColumn("_f", f).withColumn("_company", F.when(heading, name))
    d = carry_forward(d, "_company", "company_name")
    f0 = field(F.col("_f"), 0)
    f3 = field(F.col("_f"), 3)
    f1 = field(F.col("_f"), 1)
    return d.where(
        (F.size("_f") >= 4) & f0.rlike(r"^[0-9]+\z") & (f3 != "") & F.col("company_name").isNotNull()
    ).select(
        "path",
        "line_no",
        f0.try_cast("bigint").alias("scheme_code"),
        f3.alias("scheme_name"),
        F.when(f1 != "", f1).alias("scheme_type"),
        "company_name",
    )


def company_ids_by_name(companies: DataFrame) -> DataFrame:
    """The smallest id of each exact company name."""
    return companies.groupBy("company_name").agg(F.min("company_id").alias("company_id"))


def attach_company_id(schemes: DataFrame, companies: DataFrame) -> DataFrame:
    """Scheme lines with the id of their company; unknown names drop."""
    return schemes.join(company_ids_by_name(companies), "company_name")


def assign_company_ids(lines: DataFrame, companies: DataFrame, ts: Column) -> DataFrame:
    """Stored companies plus one new row per name not yet stored, with ids
    continuing after the current maximum in order of first appearance."""
    firsts = company_lines(lines).groupBy("company_name").agg(
        F.min(F.struct("path", "line_no")).alias("_first")
    )
    fresh = firsts.join(companies.select("company_name"), "company_name", "left_anti")
    start = companies.agg(F.coalesce(F.max("company_id"), F.lit(0)).alias("m")).first()["m"]
    new_rows = assign_sequential_ids(fresh, ["_first"], "company_id", start).select(
        "company_id", "company_name", ts.cast("timestamp_ntz").alias("created_at")
    )
    return companies.select("company_id", "company_name", "created_at").unionByName(new_rows)


def dedupe_companies(companies: DataFrame) -> DataFrame:
    """One row per name compared without case and surrounding white space:
    the smallest id, that row's stored name and the number of rows."""
    norm = F.lower(F.regexp_replace("company_name", r"(?U)^\s+|\s+\z", ""))
    return (
        companies.withColumn("_norm", norm)
        .groupBy("_norm")
        .agg(
            F.min_by(F.struct("company_id", "company_name"), "company_id").alias("_keep"),
            F.count(F.lit(1)).alias("ids"),
        )
        .select(F.col("_keep.company_id").alias("company_id"), F.col("_keep.company_name").alias("company_name"), "ids")
    )


def scheme_dimension_conflicts(schemes: DataFrame) -> DataFrame:
    """Scheme codes stored more than once and how their rows disagree."""
    return (
        schemes.groupBy("scheme_code")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("scheme_name").alias("names"),
            F.count_distinct("scheme_type").alias("types"),
            F.count_distinct("company_id").alias("companies"),
        )
        .where(F.col("copies") >= 2)
    )


def list_schemes(schemes: DataFrame) -> DataFrame:
    return schemes.select("scheme_id", "scheme_code", "scheme_name", "scheme_type").orderBy("scheme_code", "scheme_id")


# ------------------------------------------------------------ classification


def classify_schemes(schemes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return schemes.select(
        "scheme_id", "scheme_code", classify(F.col("scheme_name"), F.col("scheme_type"), rules).alias("benchmark_name")
    )


def require_benchmarks(index: DataFrame) -> None:
    if index.isEmpty():
        raise EmptyBenchmarkIndex("benchmark_index is empty")


def map_schemes(schemes: DataFrame, index: DataFrame, rules: Rules = DEFAULT_RULES, check: bool = True) -> DataFrame:
    """Classified schemes joined to benchmark ids by exact name. The index is
    a handful of benchmarks, so it is broadcast once its size is checked."""
    if check:
        require_benchmarks(index)
    names = index.select("benchmark_name", "benchmark_id")
    return classify_schemes(schemes, rules).join(small(names), "benchmark_name").select(
        "scheme_id", "scheme_code", "benchmark_id"
    )


def _with_mapping_status(schemes: DataFrame, index: DataFrame, rules: Rules) -> DataFrame:
    known = index.select("benchmark_name").distinct().withColumn("_known", F.lit(True))
    return (
        classify_schemes(schemes, rules)
        .join(small(known), "benchmark_name", "left")
        .withColumn(
            "status",
            F.when(F.col("benchmark_name").isNull(), "no_rule")
            .when(F.col("_known").isNull(), "unknown_benchmark")
            .otherwise("mapped"),
        )
    )


def mapping_coverage(schemes: DataFrame, index: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    s = _with_mapping_status(schemes, index, rules)
    return s.agg(
        F.count(F.lit(1)).alias("schemes"),
        F.count_if(F.col("status") == "mapped").alias("mapped"),
        F.count_if(F.col("status") == "no_rule").alias("unclassified"),
        F.count_if(F.col("status") == "unknown_benchmark").alias("unknown_benchmark"),
    )


def unmapped_schemes(schemes: DataFrame, index: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    s = _with_mapping_status(schemes, index, rules)
    return s.where(F.col("status") != "mapped").select(
        "scheme_id", "scheme_code", F.col("status").alias("reason"), "benchmark_name"
    )


def fresh_pairs(schemes: DataFrame, index: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return map_schemes(schemes, index, rules, check=False).select("scheme_code", "benchmark_id").distinct()


def mapping_drift(schemes: DataFrame, index: DataFrame, mapping: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    fresh = fresh_pairs(schemes, index, rules)
    stored = mapping.select("scheme_code", "benchmark_id").distinct()
    return (
        stored.subtract(fresh).withColumn("side", F.lit("stored_only"))
        .unionByName(fresh.subtract(stored).withColumn("side", F.lit("fresh_only")))
    )


def new_mapping_keys(schemes: DataFrame, index: DataFrame, mapping: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return fresh_pairs(schemes, index, rules).join(mapping.select("scheme_code"), "scheme_code", "left_anti")


def mapping_per_code(schemes: DataFrame, index: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One benchmark per scheme code: the code's highest scheme_id row is
    classified; an exact name match gives the (smallest) benchmark id."""
    latest = schemes.groupBy("scheme_code").agg(
        F.max_by(F.struct("scheme_name", "scheme_type"), "scheme_id").alias("_s")
    )
    ids = index.groupBy("benchmark_name").agg(F.min("benchmark_id").alias("benchmark_id"))
    named = latest.select(
        "scheme_code", classify(F.col("_s.scheme_name"), F.col("_s.scheme_type"), rules).alias("benchmark_name")
    )
    return named.join(small(ids), "benchmark_name").select("scheme_code", "benchmark_id")


def upsert_mapping(mapping: DataFrame, fresh: DataFrame) -> DataFrame:
    """Every stored row of a freshly mapped code takes its benchmark; codes
    not stored are added; nothing is deleted."""
    m = mapping.alias("m").join(fresh.alias("f"), "scheme_code", "full_outer")
    return m.select(
        "scheme_code",
        F.when(F.col("f.benchmark_id").isNotNull(), F.col("f.benchmark_id")).otherwise(F.col("m.benchmark_id")).alias("benchmark_id"),
    )


def lookup_benchmarks(index: DataFrame, names: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """benchmark_index rows with one of ``names`` (exact); raises when a
    ``required`` name has no row."""
    found = index.where(F.col("benchmark_name").isin(list(names))).select("benchmark_name", "benchmark_id")
    for name in required:
        if found.where(F.col("benchmark_name") == name).isEmpty():
            raise MissingBenchmark(f"benchmark {name!r} is not in benchmark_index")
    return found


def benchmark_id_for(index: DataFrame, name: str) -> DataFrame:
    """The ids of the benchmark named exactly ``name``; raises when none."""
    ids = index.where(F.col("benchmark_name") == name).select("benchmark_id")
    if ids.isEmpty():
        raise MissingBenchmark(f"benchmark {name!r} is not in benchmark_index")
    return ids


def isin_directory(lines: DataFrame) -> DataFrame:
    """Which scheme codes the feeds give for each ISIN, and in which of the two ISIN fields.

    A line counts when it has four fields or more and a plain scheme code.
    ``claimed_by`` is the number of schemes with the same ISIN; above one, the
    ISIN does not identify a scheme. Text that is not formed like an ISIN is
    left out; case does not matter, and the check digit is not tested.
    """
    f = F.col("_f")
    code = F.when(field(f, 0).rlike(DIGITS), field(f, 0).try_cast("bigint"))
    uses = F.array(*[F.struct(F.upper(field(f, k)).alias("isin"), F.lit(k == 1).alias("payout")) for k in (1, 2)])
    found = (
        with_fields(lines)
        .where((F.size("_f") >= 4) & code.isNotNull())
        .select(code.alias("scheme_code"), F.inline(uses))
        .where(F.col("isin").rlike(ISIN))
        .groupBy("isin", "scheme_code")
        .agg(F.bool_or("payout").alias("is_payout_or_growth"), F.bool_or(~F.col("payout")).alias("is_reinvestment"))
    )
    return found.join(found.groupBy("isin").agg(F.count("*").alias("claimed_by")), "isin").select(
        "isin", "scheme_code", "is_payout_or_growth", "is_reinvestment", "claimed_by"
    )


# ------------------------------------------------ reference SQL (DuckDB)

_CLASSIFIED = f"SELECT *, {_q.classify('scheme_name', 'scheme_type')} AS benchmark_name FROM mutual_fund_scheme"

CLASSIFY_SCHEMES_SQL = f"SELECT scheme_id, scheme_code, benchmark_name FROM ({_CLASSIFIED})"

MAP_SCHEMES_SQL = f"""
SELECT c.scheme_id, c.scheme_code, b.benchmark_id FROM ({_CLASSIFIED}) c
JOIN benchmark_index b ON b.benchmark_name = c.benchmark_name
"""

_STATUS = f"""
SELECT c.*, CASE WHEN c.benchmark_name IS NULL THEN 'no_rule'
                 WHEN c.benchmark_name IN (SELECT benchmark_name FROM benchmark_index) THEN 'mapped'
                 ELSE 'unknown_benchmark' END AS status
FROM ({_CLASSIFIED}) c
"""

MAPPING_COVERAGE_SQL = f"""
SELECT count(*) AS schemes, count(*) FILTER (WHERE status = 'mapped') AS mapped,
       count(*) FILTER (WHERE status = 'no_rule') AS unclassified,
       count(*) FILTER (WHERE status = 'unknown_benchmark') AS unknown_benchmark
FROM ({_STATUS})
"""

UNMAPPED_SCHEMES_SQL = f"""
SELECT scheme_id, scheme_code, status AS reason, benchmark_name FROM ({_STATUS}) WHERE status <> 'mapped'
"""

_FRESH = f"SELECT DISTINCT scheme_code, benchmark_id FROM ({MAP_SCHEMES_SQL})"

MAPPING_DRIFT_SQL = f"""
(SELECT scheme_code, benchmark_id, 'stored_only' AS side FROM
   (SELECT scheme_code, benchmark_id FROM scheme_benchmark_mapping EXCEPT SELECT * FROM ({_FRESH})))
UNION ALL
(SELECT scheme_code, benchmark_id, 'fresh_only' AS side FROM
   (SELECT * FROM ({_FRESH}) EXCEPT SELECT scheme_code, benchmark_id FROM scheme_benchmark_mapping))
"""

NEW_MAPPING_KEYS_SQL = f"""
SELECT * FROM ({_FRESH}) f WHERE f.scheme_code NOT IN (SELECT scheme_code FROM scheme_benchmark_mapping)
"""

LIST_SCHEMES_SQL = """
SELECT scheme_id, scheme_code, scheme_name, scheme_type FROM mutual_fund_scheme ORDER BY scheme_code, scheme_id
"""

SCHEME_DIMENSION_CONFLICTS_SQL = """
SELECT scheme_code, count(*) AS copies, count(DISTINCT scheme_name) AS names, count(DISTINCT scheme_type) AS types,
       count(DISTINCT company_id) AS companies
FROM mutual_fund_scheme GROUP BY scheme_code HAVING count(*) >= 2
"""

LOOKUP_BENCHMARKS_SQL = """
SELECT benchmark_name, benchmark_id FROM benchmark_index
WHERE benchmark_name IN ('NIFTY 50', 'BSE Sensex', 'NIFTY Next 50', 'NIFTY Smallcap 100')
"""

_COMPANY_LINES = f"""
SELECT path, line_no, {_q.strip('line')} AS company_name FROM nav_feed_lines
WHERE starts_with(path, 'landing/amfi/latest/') AND NOT contains(line, ';') AND {_q.strip('line')} <> ''
"""

EXTRACT_COMPANIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY min(path || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0'))) AS BIGINT)
         AS company_id, company_name
FROM ({_COMPANY_LINES}) GROUP BY company_name
"""



def _scheme_lines_sql(over_categories: bool = False) -> str:
    skip = f"AND NOT starts_with({_q.strip('line')}, '{CATEGORY_HEADING}')" if over_categories else ""
    return f"""
WITH l AS (SELECT path, line_no, line, {_q.fields('line')} AS f,
                  CASE WHEN NOT contains(line, ';') AND {_q.strip('line')} <> '' {skip} THEN {_q.strip('line')} END AS co
           FROM nav_feed_lines WHERE starts_with(path, 'landing/amfi/latest/')),
c AS (SELECT *, last_value(co IGNORE NULLS) OVER (PARTITION BY path ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS company_name FROM l)
SELECT path, line_no, try_cast({_q.fld('f', 0)} AS BIGINT) AS scheme_code, {_q.fld('f', 3)} AS scheme_name,
       nullif({_q.fld('f', 1)}, '') AS scheme_type, company_name
FROM c WHERE len(f) >= 4 AND regexp_full_match({_q.fld('f', 0)}, '[0-9]+') AND {_q.fld('f', 3)} <> ''
  AND company_name IS NOT NULL
"""


EXTRACT_SCHEMES_SQL = _scheme_lines_sql()

ATTACH_COMPANY_ID_SQL = f"""
SELECT s.path, s.line_no, s.scheme_code, c.company_id FROM ({_scheme_lines_sql(over_categories=True)}) s
JOIN (SELECT company_name, min(company_id) AS company_id FROM mutual_fund_company GROUP BY company_name) c
  USING (company_name)
"""


DEDUPE_COMPANIES_SQL = r"""
SELECT min(company_id) AS company_id, arg_min(company_name, company_id) AS company_name, count(*) AS ids
FROM mutual_fund_company
GROUP BY lower(regexp_replace(company_name, '^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$', '', 'g'))
"""


ASSIGN_COMPANY_IDS_SQL = f"""
WITH n AS (SELECT {_q.strip('line')} AS name, path, line_no FROM nav_feed_lines
           WHERE starts_with(path, 'landing/amfi/latest/') AND NOT contains(line, ';') AND {_q.strip('line')} <> ''),
f AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY name ORDER BY path, line_no) = 1),
m AS (SELECT coalesce(max(company_id), 0) AS m FROM mutual_fund_company)
SELECT company_id, company_name FROM mutual_fund_company
UNION ALL
SELECT m.m + row_number() OVER (ORDER BY f.path, f.line_no), f.name FROM f, m
WHERE f.name NOT IN (SELECT company_name FROM mutual_fund_company WHERE company_name IS NOT NULL)
"""


def load_dimensions_sql(listing_prefix: str) -> str:
    """Reference SQL: the scheme lines of one listing with their company."""
    return f"""
SELECT scheme_code, scheme_name, scheme_type, company_name FROM ({EXTRACT_SCHEMES_SQL}) x
WHERE starts_with(path, '{listing_prefix}')
"""


# The mapping after a refresh: the latest row of each code is classified;
# mapped codes take the benchmark id, new codes are added, none removed.
REFRESH_MAPPING_SQL = f"""
WITH s AS (SELECT * FROM mutual_fund_scheme
           QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY scheme_id DESC) = 1),
f AS (SELECT s.scheme_code, b.benchmark_id FROM s
      JOIN benchmark_index b ON b.benchmark_name = {_q.classify('s.scheme_name', 's.scheme_type')})
SELECT m.scheme_code, CASE WHEN f.scheme_code IS NULL THEN m.benchmark_id ELSE f.benchmark_id END AS benchmark_id
FROM scheme_benchmark_mapping m LEFT JOIN f ON f.scheme_code = m.scheme_code
UNION ALL
SELECT f.scheme_code, f.benchmark_id FROM f
WHERE NOT EXISTS (SELECT 1 FROM scheme_benchmark_mapping m WHERE m.scheme_code = f.scheme_code)
"""


def append_audit_sql(ts: str) -> str:
    """Reference SQL: the audit row of a mapping refresh run at ``ts``
    (``yyyy-MM-dd HH:mm:ss``), counting scheme rows mapped."""
    return f"""
SELECT 'scheme_benchmark_mapping' AS table_name, 'refresh_mapping' AS file_name, count(*) AS rows_inserted,
       TIMESTAMP '{ts}' AS load_timestamp
FROM ({_CLASSIFIED}) c WHERE c.benchmark_name IN (SELECT benchmark_name FROM benchmark_index)
"""

ISIN_DIRECTORY_SQL = f"""
WITH l AS (SELECT {_q.fields('line')} AS f FROM nav_feed_lines),
u AS (SELECT try_cast(f[1] AS BIGINT) AS scheme_code, unnest([upper(f[2]), upper(f[3])]) AS isin, unnest([true, false]) AS payout
      FROM l WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+')),
d AS (SELECT isin, scheme_code, bool_or(payout) AS is_payout_or_growth, bool_or(NOT payout) AS is_reinvestment
      FROM u WHERE scheme_code IS NOT NULL AND regexp_full_match(isin, '[A-Z]{{2}}[A-Z0-9]{{9}}[0-9]') GROUP BY isin, scheme_code)
SELECT *, count(*) OVER (PARTITION BY isin) AS claimed_by FROM d
"""
