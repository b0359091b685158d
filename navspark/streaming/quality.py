"""Streaming per-file quality counts of landed feed lines.

A stateful streaming aggregation counts lines per file and outcome (kept or
the first failed check of the default dialect). The state holds one counter
per (file, outcome); in update mode each micro-batch emits only the changed
counters. Each batch writes them to a folder of its own, so a batch that is
interrupted and repeated replaces its own folder and touches no other. The
latest counter of a file and outcome is the valid one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navspark.operators import feeds
from navspark.streaming.ingest import line_stream

RESULT_SCHEMA = "path string, outcome string, lines bigint, batch bigint"


def feed_outcomes(spark: SparkSession, result_dir: str) -> DataFrame:
    """The counts that all finished batches left in ``result_dir``."""
    counts = spark.read.schema(RESULT_SCHEMA).option("basePath", result_dir).parquet(f"{result_dir}/batch=*")
    return counts.groupBy("path", "outcome").agg(F.max_by("lines", "batch").alias("lines"))


def stream_feed_outcomes(
    spark: SparkSession, landing: str, result_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Run the quality count over everything landed, then return the counts."""
    lines = line_stream(spark, landing, files_per_batch)
    counted = (
        feeds.classify_lines(lines, feeds.AUTO)
        .withColumn("outcome", F.coalesce(F.col("reason"), F.lit("kept")))
        .groupBy("path", "outcome")
        .agg(F.count(F.lit(1)).alias("lines"))
    )

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_dir}/batch={batch_id}")

    q = (
        counted.writeStream.outputMode("update")
        .foreachBatch(keep)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return feed_outcomes(spark, result_dir)
