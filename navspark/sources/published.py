"""Published reports: a table that readers see whole, replaced in one step.

Each run writes a version folder of its own. Spark adds the ``_SUCCESS`` file
when the last task's output is in place, and readers take the newest version
that has one. So a run that fails leaves the previous report in force, and a
reader of that report keeps its files. Old versions are the publisher's to
remove, when no reader can hold them any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from navspark.sources.files import names_in


def _versions(spark: SparkSession, path: str) -> list[str]:
    return sorted(name for name in names_in(spark, path) if name.startswith("version="))


def publish(df: DataFrame, path: str) -> None:
    """Make ``df`` the report at ``path``."""
    taken = _versions(df.sparkSession, path)
    number = int(taken[-1].removeprefix("version=")) + 1 if taken else 1
    df.write.parquet(f"{path}/version={number:06d}")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The report that was last published at ``path``."""
    for version in reversed(_versions(spark, path)):
        if "_SUCCESS" in names_in(spark, f"{path}/{version}"):
            return spark.read.parquet(f"{path}/{version}")
    raise FileNotFoundError(f"nothing is published at {path}")
