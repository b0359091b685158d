"""CSV-with-DDL export of warehouse tables that reads back equal.

Each table becomes ``data/<table>/`` (headed CSV part files written in
parallel) and ``schema/<table>/`` (one line of DDL). The CSV options keep
NULL (a mark that no text value of the table equals, kept beside the DDL) apart from the empty string, keep surrounding white space, quotes,
separators, line breaks and non-ASCII text, and timestamps to the
microsecond; reading with ``read_exported`` and the DDL gives the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

ROWS_PER_FILE = 1_000_000
"""Values may hold line breaks, so a file is read by one task; this bounds what that task reads."""


def ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def null_mark(df: DataFrame) -> str:
    """A backslash and one more N than in any text value of that form."""
    texts = [F.max(F.when(F.col(f"`{f.name}`").rlike(r"^\\N*\z"), F.length(f"`{f.name}`"))) for f in df.schema.fields if isinstance(f.dataType, StringType)]
    longest = max((n for n in df.agg(*texts).first() if n), default=1) if texts else 1
    return "\\" + "N" * longest


def write_exported(df: DataFrame, out_dir: str, name: str) -> None:
    spark = df.sparkSession
    mark = null_mark(df)
    df.write.mode("overwrite").options(**CSV_OPTIONS, nullValue=mark, maxRecordsPerFile=ROWS_PER_FILE).csv(f"{out_dir}/data/{name}")
    for kind, text in (("schema", ddl(df.schema)), ("null_mark", mark)):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(f"{out_dir}/{kind}/{name}")


def read_ddl(spark: SparkSession, out_dir: str, name: str) -> str:
    return spark.read.text(f"{out_dir}/schema/{name}").first()["value"]


def read_exported(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return (
        spark.read.schema(read_ddl(spark, out_dir, name))
        .options(**CSV_OPTIONS, nullValue=spark.read.text(f"{out_dir}/null_mark/{name}").first()["value"])
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(f"{out_dir}/data/{name}")
    )


def export_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Export every table, then report rows and columns read back."""
    for name, df in tables.items():
        write_exported(df, out_dir, name)
    parts = []
    for name in tables:
        back = read_exported(spark, out_dir, name)
        parts.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(back.columns)).cast("int").alias("column_count")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_counts_sql(tables: Mapping[str, StructType]) -> str:
    """Reference SQL: the row and column count of each exported table."""
    return " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, count(*) AS row_count, CAST({len(t.fields)} AS INTEGER) AS column_count FROM {n}"
        for n, t in tables.items()
    )
