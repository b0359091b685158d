"""A live board of each mapped fund's latest move beside its benchmark's.

NAV rows arrive in any order: late, repeated or corrected by a row with a higher
id. So the stream keeps, for each fund and benchmark, the last load of every
date on which the benchmark has a level. A correction can also take a date away
again, and the one before it then counts. Spark's state store holds this state
and restores it after a restart together with the place in the stream.

Each batch writes the pairs that it changed to a folder of its own, so a batch
that is interrupted and repeated replaces its own rows and no others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from navspark import schemas
from navspark.functions import sql as _q
from navspark.functions.returns import pct_change
from navspark.operators.fit import usable_levels
from navspark.operators.returns import BENCH_ROWS_MAX
from navspark.operators.sizing import small

KEY = ["scheme_code", "benchmark_id"]
_STATE = "days array<int>, ids array<long>, navs array<double>, levels array<double>"
_MOVE = "prev_day int, last_day int, prev_nav double, last_nav double, prev_level double, last_level double"
_ROW = f"scheme_code long, benchmark_id long, {_MOVE}"


def _latest_move(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take a pair's new rows into its state, and give its last two dates with a value; NULL if there are fewer."""
    known = [np.array(column) for column in state.get] if state.exists else [np.array([], kind) for kind in (int, int, float, float)]
    for batch in batches:
        new = (batch[c].to_numpy(k) for c, k in (("day", int), ("nav_id", int), ("nav", float), ("index_value", float)))
        known = [np.concatenate(pair) for pair in zip(known, new)]
        order = np.lexsort((known[1], known[0]))
        last_of_day = np.append(np.diff(known[0][order]) != 0, True)
        known = [column[order][last_of_day] for column in known]
    state.update(tuple(column.tolist() for column in known))
    days, _, navs, levels = known
    usable = np.flatnonzero(np.nan_to_num(navs) > 0)[-2:]
    if len(usable) == 2:
        row = [x for column in (days, navs, levels) for x in column[usable].tolist()]
    else:
        row = [None] * 6
    yield pd.DataFrame([[*key, *row]], columns=[c.split()[0] for c in _ROW.split(", ")])


def fund_board(spark: SparkSession, board_dir: str) -> DataFrame:
    """The board as of the last finished batch."""
    moves = spark.read.schema(f"{_ROW}, batch long").option("basePath", board_dir).parquet(f"{board_dir}/batch=*")
    names = [c.split()[0] for c in _MOVE.split(", ")]
    latest = moves.groupBy(*KEY).agg(F.max_by(F.struct(*names), "batch").alias("move")).select(*KEY, "move.*").where("last_day IS NOT NULL")
    return latest.select(
        *KEY,
        F.date_from_unix_date("prev_day").alias("prev_date"),
        F.date_from_unix_date("last_day").alias("last_date"),
        pct_change(F.col("last_nav"), F.col("prev_nav")).alias("fund_move_pct"),
        pct_change(F.col("last_level"), F.col("prev_level")).alias("index_move_pct"),
    )


def stream_fund_board(
    spark: SparkSession, landing: str, mapping: DataFrame, bench: DataFrame, board_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Bring the board up to date with every NAV row landed since the last run, and return it.

    ``landing`` holds files of ``nav_history`` rows. The mapping and the index
    levels are complete from the start. Each batch updates the board;
    ``files_per_batch`` caps how much one takes.
    """
    reader = spark.readStream.schema(schemas.NAV_BASE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    pairs = mapping.select(*KEY).distinct()
    rows = reader.parquet(landing).select("nav_id", "scheme_code", "nav_date", F.col("nav").cast("double").alias("nav"))
    rows = rows.join(small(pairs), "scheme_code").join(small(usable_levels(bench), BENCH_ROWS_MAX), ["benchmark_id", "nav_date"])
    moves = (
        rows.select(*KEY, F.unix_date("nav_date").alias("day"), "nav_id", "nav", "index_value")
        .groupBy(*KEY)
        .applyInPandasWithState(_latest_move, _ROW, _STATE, "update", GroupStateTimeout.NoTimeout)
    )

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{board_dir}/batch={batch_id}")

    query = moves.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return fund_board(spark, board_dir)


STREAM_FUND_BOARD_SQL = f"""
WITH f AS (SELECT scheme_code, nav_date AS d, nav FROM ({_q.NAV_LAST}) n WHERE nav > 0),
b AS (SELECT benchmark_id, index_date AS d, index_value AS v FROM ({_q.INDEX_LAST}) i WHERE index_value > 0 AND isfinite(index_value)),
j AS (SELECT scheme_code, benchmark_id, d, nav, v, lag(d) OVER w AS pd, lag(nav) OVER w AS pn, lag(v) OVER w AS pv
      FROM f JOIN (SELECT DISTINCT scheme_code, benchmark_id FROM scheme_benchmark_mapping) m USING (scheme_code) JOIN b USING (benchmark_id, d)
      WINDOW w AS (PARTITION BY scheme_code, benchmark_id ORDER BY d))
SELECT scheme_code, benchmark_id, pd AS prev_date, d AS last_date, {_q.pct("nav", "pn")} AS fund_move_pct, {_q.pct("v", "pv")} AS index_move_pct
FROM j WHERE pd IS NOT NULL QUALIFY row_number() OVER (PARTITION BY scheme_code, benchmark_id ORDER BY d DESC) = 1
"""
"""Reference SQL for the board over all rows of ``nav_history``."""
