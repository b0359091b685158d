"""Quality rules for text, applied as a short-circuit cascade of SQL expressions.

A document is kept if it passes every rule, so it can stop at the first one it
fails. Each rule's cost and the share that it rejects are measured on a sample;
the rules then run in the order of rejections per cost. The order changes how
long the job takes and never which documents are kept.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SAMPLE_DOCS = 2000


class Rule(NamedTuple):
    """A condition that a document must meet, over ``text`` and the columns of ``text_statistics``."""

    name: str
    passes: str


RULES = (
    Rule("few_symbols", "n_symbols * 10 <= n_words"),
    Rule("word_length", "word_chars between 2 * n_words and 15 * n_words"),
    Rule("distinct_lines", "n_dup_lines * 10 <= 6 * regexp_count(text, '\\n') + 6"),
    Rule("few_capitals", "regexp_count(text, '[A-Z]{2,}') * 10 <= 3 * n_words"),
    Rule("words_have_letters", r"regexp_count(text, '(?<![^\\x20\\x09-\\x0D])[^\\x20\\x09-\\x0D\\p{L}]++(?![^\\x20\\x09-\\x0D])') * 10 <= 3 * n_words"),
)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in a run of ``window`` words that the text has twice or more."""

    def among_repeats(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(ordered, repeated_places)

    def repeated_places(s: Column) -> Column:
        last = F.size(s) - 1
        again = F.filter(
            F.sequence(F.lit(0), last),
            lambda j: ((j > 0) & (s[j]["h"] == s[F.greatest(j - 1, F.lit(0))]["h"])) | ((j < last) & (s[j]["h"] == s[F.least(j + 1, last)]["h"])),
        )
        places = F.sort_array(F.transform(again, lambda j: s[j]["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
        covered = F.aggregate(
            places, start, lambda a, p: F.struct((a["n"] + F.least(F.lit(window), p - a["last"])).alias("n"), p.alias("last"))
        )
        return covered["n"]

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - window), lambda i: F.xxhash64(*[words[i + k] for k in range(window)]))
    counted = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), among_repeats(h)).otherwise(0))
    return F.when(F.size(words) >= window, counted).otherwise(0)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` (null read as empty) and what the rules look at, each a long.

    ``n_words`` and ``word_chars`` count words between ASCII white space and
    their code points; ``n_symbols`` counts the characters ``#*$%&|<>``;
    ``n_dup_lines`` lines with a word that equal an earlier line;
    ``n_repeat_words`` words inside three-word runs that occur at least twice.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    words = F.filter(F.split("text", SPACE), lambda w: w != "")
    of_words = _let(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words")
        ),
    )
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return source.select(
        "doc_id",
        "text",
        of_words.alias("w"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select(
        "doc_id", "text", *[F.col(f"w.{c}").cast("long").alias(c) for c in ("n_words", "word_chars")], "n_symbols", "n_dup_lines",
        F.col("w.n_repeat_words").cast("long").alias("n_repeat_words"),
    )


def cascade_order(statistics: DataFrame, rules: tuple[Rule, ...] = RULES, sample_docs: int = SAMPLE_DOCS) -> list[Rule]:
    """The rules by rejections per second on ``sample_docs`` documents, most first."""
    sample = statistics.limit(sample_docs).persist()
    try:
        total = sample.count()
        worth = []
        for rule in rules:
            began = time.perf_counter()
            passed = sample.where(F.expr(rule.passes)).count()
            worth.append(((total - passed) / (time.perf_counter() - began), rule))
    finally:
        sample.unpersist()
    return [rule for _, rule in sorted(worth, key=lambda x: -x[0])]


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Statistics and verdict for each document.

    Returns ``doc_id``, the statistics, ``base_failed`` (under 50 words, or
    more than half of them in repeated three-word runs), ``kept`` (it passes
    the base and every rule) and ``failed_rule``, the first in the cascade
    that it fails, null when kept or failed by the base. Which one that is can
    differ between runs for a document that fails several, as costs are
    measured anew. Null, empty and wordless texts fail the base. Other columns
    are ignored, whatever their names.
    """
    statistics = text_statistics(docs, id_col, text_col)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    failed = F.when(base_failed, F.lit("base"))
    for rule in cascade_order(statistics, rules):
        failed = failed.when(~F.expr(rule.passes), F.lit(rule.name))
    judged = statistics.withColumn("failed", failed).drop("text")
    return judged.select(
        *[c for c in judged.columns if c != "failed"],
        F.coalesce(F.col("failed") == "base", F.lit(False)).alias("base_failed"),
        F.col("failed").isNull().alias("kept"),
        F.when(F.col("failed") != "base", F.col("failed")).alias("failed_rule"),
    )
