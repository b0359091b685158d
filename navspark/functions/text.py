"""Field splitting and value parsing for ';'-separated NAV feed lines.

All functions return Columns, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns end in \z, the end of the text: in Java regular expressions $ also
# matches before a final line terminator.
# Characters removed from both ends of a field: space, tab and carriage return.
_EDGE_WS = r"^[ \t\r]+|[ \t\r]+\z"
# One field and its ';' terminator: a double-quoted field (a doubled quote
# inside stands for one quote) or a run of characters other than ';'.
# The possessive loops never go back, so a long field costs no stack.
_QUOTED_FIELD = '("[^"]*+(?:""[^"]*+)*+"|[^;]*+);'
# Plain decimal: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER = r"^[+-]?[0-9]+\z"
DIGITS = r"^[0-9]+\z"
# Feed dates, day of one or two digits, English month abbreviation.
FEED_DATE_FORMAT = "d-MMM-yyyy"
_FEED_DATE_SHAPE = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}\z"

NAV_DECIMAL = "decimal(10,4)"


def strip(c: Column) -> Column:
    """Remove spaces, tabs and carriage returns at both ends."""
    return F.regexp_replace(c, _EDGE_WS, "")


def split_fields(line: Column, quoted: bool = False) -> Column:
    """Split a line on ';' keeping empty trailing fields; strip every field.

    With ``quoted`` a field wrapped in double quotes may hold ';' and a doubled
    quote stands for one quote, as in CSV.
    """
    if not quoted:
        parts = F.split(line, ";", -1)
        return F.transform(parts, strip)
    parts = F.regexp_extract_all(F.concat(line, F.lit(";")), F.lit(_QUOTED_FIELD), 1)

    def unquote(p: Column) -> Column:
        inner = F.regexp_extract(p, r'(?s)^"(.*)"\z', 1)
        return strip(
            F.when(p.rlike(r'(?s)^"(.*)"\z'), F.regexp_replace(inner, '""', '"')).otherwise(p)
        )

    return F.transform(parts, unquote)


def with_fields(lines: DataFrame, name: str = "_f", quoted: bool = False) -> DataFrame:
    """``lines`` with the split fields of ``line`` as column ``name``.

    The split is computed once per line. It comes from exploding a one-element
    array rather than from a plain projection: the optimizer would otherwise
    push later filters below the projection and inline the split (a regular
    expression over the whole line) into every field reference there, where
    no common-subexpression elimination happens. Filters on the other
    columns still reach the scan.
    """
    return lines.select("*", F.explode(F.array(split_fields(F.col("line"), quoted))).alias(name))


def field(fields: Column, i: int) -> Column:
    """Zero-based field ``i`` or NULL when the line is shorter."""
    return F.get(fields, i)


def last_field(fields: Column) -> Column:
    return F.get(fields, F.size(fields) - 1)


def as_integer(c: Column) -> Column:
    """BIGINT when the text is an optionally signed integer, else NULL."""
    return F.when(c.rlike(INTEGER), c.try_cast("bigint"))


def as_plain_decimal(c: Column, type_: str = NAV_DECIMAL) -> Column:
    """Decimal when the text is a plain decimal that fits ``type_`` after
    rounding half up, else NULL."""
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(type_))


def as_feed_date(c: Column) -> Column:
    """DATE from ``d-MMM-yyyy`` text (e.g. ``5-Aug-2025``), NULL if invalid."""
    return F.when(
        c.rlike(_FEED_DATE_SHAPE), F.try_to_date(c, FEED_DATE_FORMAT)
    )


def as_iso_date_prefix(c: Column) -> Column:
    """DATE from text that begins with a valid ``yyyy-MM-dd``, else NULL."""
    head = F.substring(c, 1, 10)
    return F.when(
        head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(head, "yyyy-MM-dd")
    )
