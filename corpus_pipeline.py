"""From raw documents to a training mix, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``; its result is written
as Parquet and read again as the next one's ``docs``. All stages but the last
return the columns of the documents that they are given. A row is a document of
its own, also when its ``doc_id`` is null or that of another row. ``run`` applies
the stages to the ``documents`` table of a folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navspark.llm.decontaminate import benchmark_hits
from navspark.llm.language import in_known_languages, learn_languages
from navspark.llm.mixing import mix_sources
from navspark.llm.neardup import near_duplicates
from navspark.llm.passages import repeated_passages
from navspark.llm.storage import stored
from navspark.llm.text import without_ranges

MIN_LANGUAGE_SCORE = 0.4
"""Texts that the filter did not learn from score above 0.5 in a language that it knows. Of those in a language that
was left out of the labels, 99 % of 200 characters or more score below 0.38."""
SHORT_TEXT_CHARS = 20
"""Texts shorter than this have too few n-grams to be turned down for their score."""


GIVEN_ID = "__given_doc_id"
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def by_row(stage: Stage) -> Stage:
    """``stage`` with a ``doc_id`` that is unique and not null for each row, and the given one in its result.

    Ids that are so already serve as they are. Otherwise the rows are numbered
    in the order of their ids, null first, and stored, so that a row keeps its
    number however often it is read.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        if docs.schema["doc_id"].dataType.typeName() in ("long", "integer", "short", "byte"):
            if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
                return stage(spark, docs, tables_dir)
        in_order = docs.orderBy("doc_id", F.xxhash64("text")).withColumnRenamed("doc_id", GIVEN_ID)
        out = stage(spark, stored(in_order.withColumn("doc_id", F.monotonically_increasing_id()), "rows"), tables_dir)
        names = [*docs.columns, *[c for c in out.columns if c not in (*docs.columns, GIVEN_ID)]]
        return out.select(*[F.col(GIVEN_ID).alias(c) if c == "doc_id" else F.col(c) for c in names])

    return run_stage


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those in none of the languages that the labelled ones are in.
    Texts of fewer than ``SHORT_TEXT_CHARS`` characters stay if they have a letter, since so little text doesn't
    show its language. Without a labelled document, all stay."""
    model = learn_languages(docs)
    return in_known_languages(docs, model, MIN_LANGUAGE_SCORE, SHORT_TEXT_CHARS) if model.languages else docs


@by_row
def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti")


@by_row
def passages_once(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which no word is left go."""
    found = repeated_passages(docs).groupBy("doc_id")
    return without_ranges(docs, found.agg(F.flatten(F.collect_set(F.array("start_byte", "end_byte"))).alias("ranges")))


@by_row
def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the words that stand in benchmark items; documents of which no word is left go."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")).where(F.size("spans") > 0)
    return without_ranges(docs, hits.select("doc_id", F.flatten(F.transform("spans", lambda s: F.array(s["start"], s["end"]))).alias("ranges")))


@by_row
def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of ``copies`` of each."""
    taken = mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    return docs.drop("copies").join(taken, "doc_id")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_passages", passages_once),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``<tables_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
