"""Reading tables, and the Parquet table store the write jobs maintain.

A table folder in a store is partitioned: the two NAV fact tables by the
month of ``nav_date`` (``nav_month=yyyyMM``, the default grain) or by the
day (``nav_day=yyyyMMdd``), every other table by one constant partition.
Every rewrite is a dynamic partition overwrite, so Spark stages the new
files and swaps whole partitions only when the job commits: an upsert
rewrites just the partitions it touches, and a failed job leaves the table
as it was. The schema a table has grown to is kept with the store, so a later
job neither reads nor rewrites it without the added columns. The day grain suits a large warehouse fed by daily listings (a
day's upsert rewrites a few days, not whole months); the month grain keeps
files large enough where a day holds few rows. Reads pin the table schema, so columns a table gained later
(such as the return percentages) read as NULL on old files.

A store may stand on a ``base``, a folder of exported tables that it reads and
never changes. It then holds only the partitions that jobs have written, and
every other row comes from the base, so that no table is copied to change a
part of it.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from navspark import schemas
from navspark.sources.files import create_empty, names_in

MONTH_PARTITIONED = {"nav_history": "nav_date", "current_nav": "nav_date"}
PART_COL = "_part"
MONTH_COL = "nav_month"
DAY_COL = "nav_day"
GRAINS = ("month", "day")
ID_COLUMNS = {"nav_history": "nav_id", "current_nav": "nav_id"}


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet`` with its declared schema."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def month_of(date_col: Column) -> Column:
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


def day_of(date_col: Column) -> Column:
    return (F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)).cast("int")


class TableStore:
    """A folder of partitioned Parquet tables with upsert-friendly rewrites."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table_schemas: dict[str, StructType] | None = None,
        grain: str = "month",
        base: str | None = None,
    ):
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.grain = grain
        self.base = base
        self.schemas = dict(schemas.TABLES)
        if table_schemas:
            self.schemas.update(table_schemas)
        self._loaded: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fact_col(self) -> str:
        return MONTH_COL if self.grain == "month" else DAY_COL

    def part_of(self, date_col: Column) -> Column:
        """The partition value of a fact row dated ``date_col``."""
        return month_of(date_col) if self.grain == "month" else day_of(date_col)

    def _part_field(self, name: str) -> StructField:
        return StructField(self._fact_col() if name in MONTH_PARTITIONED else PART_COL, IntegerType(), True)

    def _part_value(self, name: str) -> Column:
        if name in MONTH_PARTITIONED:
            return self.part_of(F.col(MONTH_PARTITIONED[name]))
        return F.lit(0)

    def schema(self, name: str) -> StructType:
        """The table's columns, with those that earlier jobs added."""
        if name not in self._loaded:
            self._loaded.add(name)
            for row in self._added_columns(name):
                self._widen(name, StructType.fromJson(json.loads(row["value"])))
        return self.schemas[name]

    def _added_columns(self, name: str) -> list:
        if name not in names_in(self.spark, f"{self.root}/_added_columns"):
            return []
        return self.spark.read.text(f"{self.root}/_added_columns/{name}").collect()

    def _widen(self, name: str, columns: StructType) -> list[StructField]:
        have = {f.name for f in self.schemas[name].fields}
        extra = [f for f in columns.fields if f.name not in have]
        self.schemas[name] = StructType(self.schemas[name].fields + extra)
        return extra

    def add_columns(self, name: str, columns: StructType) -> None:
        """Widen a table's schema for this and later jobs; rows written before read the new columns as NULL."""
        self.schema(name)
        extra = self._widen(name, columns)
        if extra:
            added = self.spark.createDataFrame([(StructType(extra).json(),)], "value string").coalesce(1)
            added.write.mode("append").text(f"{self.root}/_added_columns/{name}")

    def exists(self, name: str) -> bool:
        return name in names_in(self.spark, self.root) or self._in_base(name)

    def _written(self, name: str) -> list[str]:
        """Values of the partitions that the store itself holds."""
        prefix = self._part_field(name).name + "="
        return [n.removeprefix(prefix) for n in names_in(self.spark, self.path(name)) if n.startswith(prefix)]

    def _in_base(self, name: str) -> bool:
        return self.base is not None and f"{name}.parquet" in names_in(self.spark, self.base)

    def ensure_tables(self, names: Iterable[str]) -> list[str]:
        """Create each missing table empty with its schema; existing tables
        are left alone. Returns the names created."""
        created = []
        for n in names:
            if not self.exists(n):
                self.overwrite_partitions(n, self.spark.createDataFrame([], self.schema(n)))
                created.append(n)
        return created

    def _full_schema(self, name: str) -> StructType:
        return StructType(self.schema(name).fields + [self._part_field(name)])

    def read(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        """The table's rows; ``parts`` (values from ``parts_of``) prunes a
        fact table to those partitions."""
        own = self.base is None or name in names_in(self.spark, self.root)
        from_base = self._in_base(name) and (name in MONTH_PARTITIONED or not own)
        if from_base:
            rest = read_table(self.spark, self.base, name, self.schema(name))
            if own:
                rest = rest.where(~self._dated_in(name, [int(p) for p in self._written(name) if p.isdigit()]))
            if parts is not None:
                rest = rest.where(self._dated_in(name, parts))
            if not own:
                return rest
        df = self.spark.read.schema(self._full_schema(name)).parquet(self.path(name))
        if parts is not None:
            df = df.where(F.col(self._fact_col()).isin(sorted(set(parts))))
        df = df.drop(self._part_field(name).name)
        return df.unionByName(rest) if from_base else df

    def _dated_in(self, name: str, parts: Iterable[int]) -> Column:
        """Whether a row's date lies in one of the partitions, as date ranges that a Parquet scan can skip by."""
        day = F.col(MONTH_PARTITIONED[name])
        if self.grain == "day":
            return F.coalesce(day.isin([date(p // 10000, p // 100 % 100, p % 100) for p in parts]), F.lit(False))
        months = [(date(p // 100, p % 100, 1), date(p // 100 + p % 100 // 12, p % 100 % 12 + 1, 1) - timedelta(days=1)) for p in sorted(set(parts))]
        return F.coalesce(reduce(or_, [day.between(*ends) for ends in months], F.lit(False)), F.lit(False))

    def _writer(self, df: DataFrame, name: str, cluster: bool = False):
        part = self._part_field(name).name
        have = set(df.columns)
        cols = [F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema(name).fields]
        out = df.select(*cols, self._part_value(name).alias(part))
        if cluster and name in MONTH_PARTITIONED:
            # Contiguous (partition, scheme) ranges per task: about one file
            # per task and partition instead of one per task for every one.
            out = out.repartitionByRange(part, "scheme_code")
        else:
            out = out.sortWithinPartitions(part)
        return out.write.option("partitionOverwriteMode", "dynamic").partitionBy(part)

    def overwrite_partitions(self, name: str, df: DataFrame, cluster: bool = False) -> None:
        """Replace every partition ``df`` has rows in; others stay untouched."""
        self._writer(df, name, cluster).mode("overwrite").parquet(self.path(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the whole of an unpartitioned table (one constant partition)."""
        if name in MONTH_PARTITIONED:
            raise ValueError(f"{name} is month-partitioned; use overwrite_partitions")
        self.overwrite_partitions(name, df)

    def replace_all(self, name: str, df: DataFrame) -> None:
        """Replace the whole table with ``df``. The new partitions are swapped
        in first and those without new rows emptied after that, so a load
        that fails while writing leaves the old table."""
        old = self.parts_of(self.read(name), MONTH_PARTITIONED[name]) if name in MONTH_PARTITIONED and self.exists(name) else []
        written = Observation()
        self.overwrite_partitions(name, df.observe(written, F.collect_set(self._part_value(name)).alias("parts")), cluster=True)
        self._empty_parts(name, set(old) - set(written.get["parts"]))

    def _empty_parts(self, name: str, parts: Iterable[int]) -> None:
        """Leave partitions of a fact table without rows; a dynamic overwrite cannot."""
        nothing = self.spark.createDataFrame([], self.schema(name)).coalesce(1)
        for part in sorted(parts):
            nothing.write.mode("overwrite").parquet(f"{self.path(name)}/{self._fact_col()}={part}")

    def part_value(self, d: date) -> int:
        """The fact partition holding date ``d``."""
        return d.year * 100 + d.month if self.grain == "month" else d.year * 10000 + d.month * 100 + d.day

    def parts_of(self, df: DataFrame, date_col: str = "nav_date") -> list[int]:
        """Distinct fact partitions (months or days) of a batch; bounded by
        the calendar, so collected."""
        return sorted(r[0] for r in df.select(self.part_of(F.col(date_col))).distinct().collect() if r[0] is not None)

    def rewrite_parts(self, name: str, parts: Iterable[int], new_rows: DataFrame) -> None:
        """Make ``new_rows`` the whole content of partitions ``parts`` of a
        fact table; all other partitions stay untouched."""
        parts = sorted(set(parts))
        if not parts:
            return
        written = Observation()
        self.overwrite_partitions(name, new_rows.observe(written, F.collect_set(self._part_value(name)).alias("parts")))
        self._empty_parts(name, set(parts) - set(written.get["parts"]))

    def append(self, name: str, df: DataFrame) -> None:
        if self._in_base(name):
            # A partition that the store holds hides the base's, so the base's rows have to come along.
            parts = self.parts_of(df, MONTH_PARTITIONED[name]) if name in MONTH_PARTITIONED else None
            self.overwrite_partitions(name, self.read(name, parts).unionByName(df))
            return
        self._writer(df, name).mode("append").parquet(self.path(name))

    def reserve_ids(self, name: str, n: int) -> int:
        """Set the next ``n`` ids of a table aside, and return the highest id before them.

        The highest id is the name of an empty file kept with the table, so only
        the first call for a table looks for it in the rows. A job that fails
        leaves a gap. Two jobs that ask at the same time would both create
        the same file, and one of them fails.
        """
        folder = f"{self.root}/_last_ids/{name}"
        kept = [int(x) for x in names_in(self.spark, folder) if x.isdigit()]
        if kept:
            last = max(kept)
        else:
            last = self.read(name).agg(F.coalesce(F.max(ID_COLUMNS[name]), F.lit(0)).alias("last")).first()["last"]
        if n:
            create_empty(self.spark, f"{folder}/{last + n}")
        return last

    def import_table(self, tables_dir: str, name: str) -> None:
        """Copy ``<tables_dir>/<name>.parquet`` into the store's layout."""
        src = read_table(self.spark, tables_dir, name, self.schema(name))
        self.overwrite_partitions(name, src, cluster=True)

    def import_tables(self, tables_dir: str, names: Iterable[str]) -> "TableStore":
        for n in names:
            self.import_table(tables_dir, n)
        return self
