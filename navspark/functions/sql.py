"""SQL text fragments shared by the DuckDB reference queries.

The reference queries restate a result in plain SQL over the same tables;
these helpers spell the feed-field rules (strip, split, integer, plain
decimal, feed date) and Spark's rounding in DuckDB's dialect.
"""

from __future__ import annotations

from navspark.functions.rules import DEFAULT_RULES


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g')"


def fields(line: str) -> str:
    return f"list_transform(string_split({line}, ';'), lambda f: {strip('f')})"


def quoted_fields(line: str) -> str:
    """Split honouring double quotes, unquote, then strip each field."""
    parts = f"""regexp_extract_all({line} || ';', '("(?:[^"]|"")*"|[^;]*);', 1)"""
    unq = "CASE WHEN regexp_full_match(p, '\"(.*)\"', 's') THEN replace(substr(p, 2, length(p) - 2), '\"\"', '\"') ELSE p END"
    return f"list_transform({parts}, lambda p: {strip(unq)})"


def fld(fs: str, i: int) -> str:
    """Zero-based field ``i`` of a list, NULL past the end."""
    return f"list_extract({fs}, {i + 1})"


def last(fs: str) -> str:
    return f"list_extract({fs}, len({fs}))"


def integer(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN try_cast({x} AS BIGINT) END"


def decimal(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN try_cast({x} AS DECIMAL(10,4)) END"


def feed_date(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({x}, '%d-%b-%Y') AS DATE) END"
    )


def round4(x: str) -> str:
    """Round half away from zero on the shortest decimal text of a double,
    as Spark's ``round`` does."""
    return f"CAST(round(TRY_CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,20)), 4) AS DOUBLE)"


def pct(v: str, base: str) -> str:
    return round4(f"(CAST({v} AS DOUBLE) / nullif(CAST({base} AS DOUBLE), 0) - 1) * 100")


def classify(name: str, type_: str) -> str:
    """The default classification rules as a CASE expression."""
    text = f"lower(coalesce({name}, '') || ' ' || coalesce({type_}, ''))"
    arms = []
    for phrases, bench in DEFAULT_RULES:
        cond = " OR ".join(f"contains({text}, '{p}')" for p in phrases)
        arms.append(f"WHEN {cond} THEN '{bench}'")
    return "CASE " + " ".join(arms) + " END"


NAV_LAST = (
    "SELECT * FROM nav_history "
    "QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY nav_id DESC) = 1"
)
INDEX_LAST = (
    "SELECT * FROM benchmark_history "
    "QUALIFY row_number() OVER (PARTITION BY benchmark_id, index_date ORDER BY history_id DESC) = 1"
)
