"""Intermediate results that survive lost executors.

A long job cuts its lineage by writing a result to the shared folder named by
``spark.checkpoint.dir`` and reading it back, so that a lost executor costs a
re-read and never a recomputation from the first step. What no later step reads can
be discarded, to free its disk before the job ends.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from navspark.session import new_run_dir

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
"""Where this process stored the results that are still in use."""


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back."""
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    read = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[read] = path
    return read


def discard(result: DataFrame) -> None:
    """Delete the files behind a result of ``stored``, which nothing may read any more."""
    jvm = result.sparkSession.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(result))
    path.getFileSystem(result.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
