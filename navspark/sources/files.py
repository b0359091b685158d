"""Names in a folder of any file system that Spark can reach, without a Spark job."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Files and folders directly in ``folder``; none if it doesn't exist."""
    path, fs = _open(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []


def create_empty(spark: SparkSession, file: str) -> None:
    """Create an empty file, which must not exist yet."""
    path, fs = _open(spark, file)
    fs.create(path, False).close()
