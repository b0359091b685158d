"""Streaming upsert of index quotes into benchmark_history.

Quotes arrive as Parquet files of index_quotes rows. Each micro-batch takes
the last quote of each fetch day (latest fetched_at, then highest
quote_id), keeps only days where it is newer than the quote already applied
(a small log table in the store), upserts those values for the benchmark
and then records them in the log. A replayed batch finds nothing newer, and
a crash between the two writes re-applies the same values, so a restart
neither skips nor re-applies a quote out of order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from navspark import schemas
from navspark.functions.quotes import last_price
from navspark.operators import benchmarks as bm
from navspark.operators.dimensions import benchmark_id_for
from navspark.plans import jobs
from navspark.sources.tables import TableStore

QUOTE_LOG = "index_quote_log"
QUOTE_LOG_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "benchmark_id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "index_date", "type": "date", "nullable": True, "metadata": {}},
            {"name": "fetched_at", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
            {"name": "quote_id", "type": "long", "nullable": True, "metadata": {}},
        ],
    }
)


def apply_quote_batch(store: TableStore, batch: DataFrame, benchmark_ids: DataFrame, ts: datetime | None = None) -> None:
    best = batch.groupBy(F.to_date("fetched_at").alias("index_date")).agg(
        F.max_by(F.struct("body", "fetched_at", "quote_id"), F.struct("fetched_at", "quote_id")).alias("_q")
    )
    # The benchmark has one id (a name may repeat a few times): a literal array.
    ids = [r["benchmark_id"] for r in benchmark_ids.collect()]
    cand = best.select(
        F.explode(F.array(*[F.lit(i).cast("bigint") for i in ids])).alias("benchmark_id"),
        "index_date",
        F.col("_q.fetched_at").alias("fetched_at"),
        F.col("_q.quote_id").alias("quote_id"),
        last_price(F.col("_q.body")).alias("index_value"),
    )
    log = store.read(QUOTE_LOG)
    j = cand.alias("c").join(log.alias("l"), ["benchmark_id", "index_date"], "left")
    newer = j.where(
        F.col("l.quote_id").isNull()
        | (F.struct(F.col("c.fetched_at"), F.col("c.quote_id")) > F.struct(F.col("l.fetched_at"), F.col("l.quote_id")))
    ).select("benchmark_id", "index_date", F.col("c.fetched_at").alias("fetched_at"), F.col("c.quote_id").alias("quote_id"), "index_value")
    newer = newer.checkpoint(eager=True)
    if newer.isEmpty():
        return
    hist = store.read("benchmark_history")
    merged = bm.upsert_index_values(hist, newer.select("benchmark_id", "index_date", "index_value"), jobs.lit_ts(ts), jobs.max_id(hist, "history_id"))
    store.replace("benchmark_history", merged.checkpoint(eager=True))
    kept = log.join(newer.select("benchmark_id", "index_date"), ["benchmark_id", "index_date"], "left_anti")
    store.replace(QUOTE_LOG, kept.unionByName(newer.drop("index_value")).checkpoint(eager=True))


def stream_index_quotes(
    spark: SparkSession,
    landing: str,
    store: TableStore,
    checkpoint: str,
    benchmark: str = jobs.DAILY_BENCHMARK,
    files_per_batch: int | None = None,
    ts: datetime | None = None,
) -> None:
    """Apply every quote landed since the last run, then stop. A micro-batch
    takes everything pending unless ``files_per_batch`` caps it; the result
    does not depend on how the files are batched."""
    store.schemas[QUOTE_LOG] = QUOTE_LOG_SCHEMA
    store.ensure_tables([QUOTE_LOG])
    ids = benchmark_id_for(store.read("benchmark_index"), benchmark).checkpoint(eager=True)
    reader = spark.readStream.schema(schemas.INDEX_QUOTES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    q = (
        reader.parquet(landing)
        .writeStream.foreachBatch(lambda df, bid: apply_quote_batch(store, df, ids, ts))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception():
        raise q.exception()
