"""Landed NAV feeds as ordered lines ``(path, line_no, line)``.

Feeds land under three folders of a landing zone:
``amfi/latest/<yyyy-mm-dd>/<drop>/NAVAll.txt`` (the day's full listing),
``amfi/dated/<drop>/NAVAll_<d-Mon-yyyy>.txt`` (sectioned dated feeds) and
``amfi/history/<drop>/mf_<amc>.txt`` (per fund-house history). Lines are
either already a table or read from text files with ``read_feed_files``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navspark.functions.text import as_feed_date
from navspark.operators.sizing import small

LATEST_PREFIX = "landing/amfi/latest/"
DATED_PREFIX = "landing/amfi/dated/"
HISTORY_PREFIX = "landing/amfi/history/"


def under(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose path starts with ``prefix`` (a folder)."""
    return lines.where(F.col("path").startswith(prefix))


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def history_amc_code(name: Column) -> Column:
    """The number right after a leading ``mf_`` when '.' or '_' follows it."""
    digits = F.regexp_extract(name, r"^mf_([0-9]+)[._]", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def history_file_accepted(name: Column) -> Column:
    return name.startswith("mf_") & name.endswith(".txt") & history_amc_code(name).isNotNull()


def dated_feed_date(name: Column) -> Column:
    """Date in a ``NAVAll_<d-Mon-yyyy>.txt`` file name, NULL when invalid."""
    inner = F.regexp_extract(name, r"^NAVAll_(.+)\.txt\z", 1)
    return as_feed_date(inner)


def latest_folder_date(path: Column) -> Column:
    """The ``<yyyy-mm-dd>`` folder of a full listing under ``latest/``."""
    d = F.regexp_extract(path, r"/latest/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.when(d != "", F.try_to_date(d, "yyyy-MM-dd"))


def read_feed_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Read landed text feeds under ``folder`` as ``(path, line_no, line)``.

    A text scan has no line index. Each split of a file is read by one task,
    which numbers its rows in order; a count of every split's lines tells how
    many stand before it. So a long file is numbered by as many tasks as read
    it, and no line is sorted or shuffled.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(folder).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    splits = raw.groupBy("path", "_block").agg(F.min("_seq").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("path", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    numbered = raw.join(small(before), ["path", "_block"])
    return numbered.select("path", (F.col("_seq") + F.col("_shift") + 1).alias("line_no"), "line")
