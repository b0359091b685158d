"""Table maintenance as DataFrame plans: upsert, date replacement, promotion
and the dry-run diff.

The upsert core reduces the batch to one row per key (the last one wins),
full-outer-joins it to the target once and picks every column by a matched
flag. A NULL in the batch overwrites a stored value (no coalescing), all
copies of a repeated stored key are updated, and batch keys new to the
target are inserted once. The store decides which partitions to rewrite.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navspark.functions import sql as _q
from navspark.operators.ids import assign_sequential_ids, keep_last
from navspark.operators.sizing import parts_for, small

NAV_VALUES = ("nav", "repurchase_price", "sale_price")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    insert_defaults: dict[str, Column] | None = None,
) -> DataFrame:
    """Target rows updated from the batch, plus batch keys new to the target.

    ``batch`` must already hold one row per key. Columns of the target that
    are neither keys nor in ``update_cols`` keep their stored values;
    inserted rows take them from the batch, else from ``insert_defaults``,
    else NULL. Every returned row has a boolean ``_matched`` / ``_inserted``
    pair for counting.
    """
    insert_defaults = insert_defaults or {}
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    b = batch.withColumn("_in_b", F.lit(True)).alias("b")
    j = t.join(b, list(keys), "full_outer")
    in_t = F.col("t._in_t").isNotNull()
    in_b = F.col("b._in_b").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            ins = F.col(f"b.{c}") if c in batch.columns else insert_defaults.get(c, F.lit(None))
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(ins).cast(target.schema[c].dataType).alias(c))
    return j.select(*out, (in_t & in_b).alias("_matched"), (~in_t).alias("_inserted"))


def upsert_nav(
    target: DataFrame,
    batch: DataFrame,
    ts: Column,
    id_start: int,
    keep_amc: bool = False,
) -> DataFrame:
    """Upsert a one-row-per-key NAV batch into a NAV table.

    A match overwrites the three prices and, unless ``keep_amc``, the AMC
    code; ids, load times and stored returns stay. Inserted keys get ids
    after ``id_start`` in key order and the load time ``ts``.
    """
    keys = ["scheme_code", "nav_date"]
    update = list(NAV_VALUES) + ([] if keep_amc else ["amc_code"])
    merged = upsert(target, batch, keys, update, {"created_at": ts.cast("timestamp_ntz")})
    old = merged.where(~F.col("_inserted"))
    new = assign_sequential_ids(
        merged.where(F.col("_inserted")).drop("nav_id"), ["scheme_code", "nav_date"], "nav_id", id_start
    )
    return old.unionByName(new.select(*old.columns))


def upsert_counts(target: DataFrame, batch: DataFrame, keys: Sequence[str] = ("scheme_code", "nav_date")) -> DataFrame:
    """Rows staged, distinct batch keys, stored rows updated (every copy) and
    keys inserted, for upserting ``batch`` into ``target``.

    Both sides are shuffled by key into the same parts, whose number follows
    from their rows; the counts and the join need no further shuffle."""
    keys = list(keys)
    parts = parts_for(target) + parts_for(batch)
    staged = batch.select(*keys).repartition(parts, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_staged"))
    stored = target.select(*keys).repartition(parts, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_stored"))
    j = staged.join(stored, keys, "left")
    return j.agg(
        F.coalesce(F.sum("_staged"), F.lit(0)).cast("bigint").alias("staged"),
        F.count(F.lit(1)).alias("batch_keys"),
        F.coalesce(F.sum("_stored"), F.lit(0)).cast("bigint").alias("updated"),
        F.count_if(F.col("_stored").isNull()).alias("inserted"),
    ).withColumn("affected", F.col("updated") + F.col("inserted"))


def replace_dates(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target rows on dates absent from the batch, plus every batch row.

    The batch's distinct dates are bounded by the calendar and broadcast
    after a size check, so the target is never shuffled by date (a date holds
    every scheme's row for that day)."""
    dates = batch.select("nav_date").distinct()
    kept = target.join(small(dates), "nav_date", "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def promote_candidates(current: DataFrame, history: DataFrame, as_of: Column) -> DataFrame:
    """current_nav rows dated ``as_of`` (one per scheme, highest nav_id)
    whose key is not yet in nav_history."""
    today = keep_last(current.where(F.col("nav_date") == as_of), ["scheme_code"], ["nav_id"])
    return today.join(
        history.where(F.col("nav_date") == as_of).select("scheme_code", "nav_date"), ["scheme_code", "nav_date"], "left_anti"
    )


def refresh_current(current: DataFrame, batch: DataFrame, as_of: Column) -> DataFrame:
    """current_nav without its ``as_of`` rows and without rows whose key is in
    the batch, plus the batch rows whatever their dates."""
    keys = batch.select("scheme_code", "nav_date").distinct()
    kept = current.where(F.col("nav_date") != as_of).join(keys, ["scheme_code", "nav_date"], "left_anti")
    return kept.unionByName(batch.select(*current.columns))


def feed_vs_history_diff(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Each feed key as 'new', 'changed' (NAV differs NULL-safe) or 'same'
    against the last load of the key in nav_history."""
    stored = keep_last(history.select("nav_id", "scheme_code", "nav_date", "nav"), ["scheme_code", "nav_date"], ["nav_id"])
    j = feed.select("scheme_code", "nav_date", F.col("nav").alias("feed_nav")).join(
        stored.select("scheme_code", "nav_date", F.col("nav").alias("stored_nav"), F.lit(True).alias("_s")),
        ["scheme_code", "nav_date"],
        "left",
    )
    status = (
        F.when(F.col("_s").isNull(), "new")
        .when(~F.col("feed_nav").eqNullSafe(F.col("stored_nav")), "changed")
        .otherwise("same")
    )
    return j.select("scheme_code", "nav_date", status.alias("status"), "feed_nav", "stored_nav")


# ------------------------------------------------ reference SQL (DuckDB)

UPSERT_COUNTS_SQL = """
WITH b AS (SELECT scheme_code, nav_date, count(*) AS k FROM current_nav GROUP BY 1, 2),
t AS (SELECT scheme_code, nav_date, count(*) AS k FROM nav_history GROUP BY 1, 2)
SELECT CAST(sum(b.k) AS BIGINT) AS staged, count(*) AS batch_keys, CAST(coalesce(sum(t.k), 0) AS BIGINT) AS updated,
       count(*) FILTER (WHERE t.k IS NULL) AS inserted,
       CAST(coalesce(sum(t.k), 0) AS BIGINT) + count(*) FILTER (WHERE t.k IS NULL) AS affected
FROM b LEFT JOIN t USING (scheme_code, nav_date)
"""


def feed_vs_history_diff_sql(feed_sql: str) -> str:
    """Reference SQL for the dry-run diff over parsed feed rows
    ``(path, line_no, scheme_code, nav_date, nav)`` given as SQL."""
    return f"""
WITH p AS ({feed_sql}),
f AS (SELECT scheme_code, nav_date, nav FROM p
      QUALIFY row_number() OVER (
        PARTITION BY scheme_code, nav_date
        ORDER BY CAST(try_strptime(regexp_extract(path, '/latest/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1), '%Y-%m-%d') AS DATE)
                 DESC NULLS LAST, path DESC, line_no DESC) = 1),
s AS (SELECT scheme_code, nav_date, nav FROM ({_q.NAV_LAST}) n)
SELECT f.scheme_code, f.nav_date,
       CASE WHEN s.scheme_code IS NULL THEN 'new' WHEN f.nav IS DISTINCT FROM s.nav THEN 'changed' ELSE 'same' END AS status,
       f.nav AS feed_nav, s.nav AS stored_nav
FROM f LEFT JOIN s ON s.scheme_code = f.scheme_code AND s.nav_date = f.nav_date
"""


_NAV_COLS = "scheme_code, nav_date, nav, repurchase_price, sale_price, amc_code"

def upsert_nav_sql(keep_amc: bool = False) -> str:
    """Reference SQL: upsert of current_nav (one row per key, highest nav_id)
    into nav_history; with ``keep_amc`` a match keeps its stored amc_code."""
    amc = "h.amc_code" if keep_amc else "CASE WHEN b.nav_id IS NULL THEN h.amc_code ELSE b.amc_code END"
    return f"""
WITH b AS (SELECT * FROM current_nav
           QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY nav_id DESC) = 1)
SELECT h.scheme_code, h.nav_date,
       CASE WHEN b.nav_id IS NULL THEN h.nav ELSE b.nav END AS nav,
       CASE WHEN b.nav_id IS NULL THEN h.repurchase_price ELSE b.repurchase_price END AS repurchase_price,
       CASE WHEN b.nav_id IS NULL THEN h.sale_price ELSE b.sale_price END AS sale_price,
       {amc} AS amc_code
FROM nav_history h LEFT JOIN b ON b.scheme_code = h.scheme_code AND b.nav_date = h.nav_date
UNION ALL
SELECT {_NAV_COLS} FROM b
WHERE NOT EXISTS (SELECT 1 FROM nav_history h WHERE h.scheme_code = b.scheme_code AND h.nav_date = b.nav_date)
"""


UPSERT_NAV_SQL = upsert_nav_sql()
UPSERT_NAV_KEEP_AMC_SQL = upsert_nav_sql(keep_amc=True)

# After replacing current_nav's dates in nav_history, those dates hold exactly
# the batch rows.
REPLACE_DATES_SQL = f"SELECT {_NAV_COLS} FROM current_nav"


def promote_to_history_sql(as_of: date) -> str:
    return f"""
WITH c AS (SELECT * FROM current_nav WHERE nav_date = DATE '{as_of.isoformat()}'
           QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY nav_id DESC) = 1)
SELECT {_NAV_COLS} FROM c
WHERE NOT EXISTS (SELECT 1 FROM nav_history h WHERE h.scheme_code = c.scheme_code AND h.nav_date = c.nav_date)
"""
