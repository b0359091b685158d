"""Scheme-to-benchmark classification rules.

The text tested is ``lower(scheme_name || ' ' || scheme_type)`` with NULL
parts taken as empty. Rules are tried in order and the first rule with any
matching substring gives the benchmark name. Only lower-casing is applied, so
a hyphen or a non-breaking space never matches a plain space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default rules, in priority order: (substrings, benchmark name).
# "nifty 50" is tested before "nifty 500", so a Nifty 500 fund maps to NIFTY 50.
DEFAULT_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("sensex",), "BSE Sensex"),
    (("nifty next 50", "next 50"), "NIFTY Next 50"),
    (("nifty 50",), "NIFTY 50"),
    (("nifty 500",), "NIFTY 500"),
    (("midcap 100", "mid cap 100"), "NIFTY Midcap 100"),
    (("smallcap 100", "small cap 100"), "NIFTY Smallcap 100"),
    (("large & mid", "large and mid"), "NIFTY 500"),
    (("large cap",), "NIFTY 50"),
    (("mid cap", "midcap"), "NIFTY Midcap 100"),
    (("small cap", "smallcap"), "NIFTY Smallcap 100"),
    (("flexi cap", "multi cap", "multicap"), "NIFTY 500"),
    (("elss", "tax saver", "taxsaver"), "NIFTY 500"),
    (("value", "focused", "contra", "dividend yield"), "NIFTY 500"),
)

Rules = Sequence[tuple[Sequence[str], str]]


def classification_text(name: Column, type_: Column) -> Column:
    return F.lower(F.concat(F.coalesce(name, F.lit("")), F.lit(" "), F.coalesce(type_, F.lit(""))))


def classify(name: Column, type_: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Benchmark name given by the first matching rule, NULL when none match."""
    text = classification_text(name, type_)
    expr = None
    for phrases, benchmark in rules:
        cond = None
        for p in phrases:
            c = text.contains(p)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(benchmark)) if expr is None else expr.when(cond, F.lit(benchmark))
    return expr if expr is not None else F.lit(None).cast("string")
