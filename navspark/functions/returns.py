"""Return formulas over a per-series window ordered by date.

growth_from_start_pct = round((v / f - 1) * 100, 4), f the series' first value;
NULL when f is NULL or 0, or v is NULL.
day_return_pct = round((v / p - 1) * 100, 4), p the previous stored value;
0 when v or p is NULL, p is 0, or there is no previous row.
Arithmetic is in double precision; ``round`` rounds half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(id_col: str, date_col: str) -> WindowSpec:
    return Window.partitionBy(id_col).orderBy(date_col)


def pct_change(v: Column, base: Column) -> Column:
    """round((v / base - 1) * 100, 4); NULL when base is NULL or 0 or v is NULL."""
    vd = v.cast("double")
    bd = base.cast("double")
    return F.round((vd / F.nullif(bd, F.lit(0.0)) - 1.0) * 100.0, 4)


def growth_from_start(v: Column, w: WindowSpec) -> Column:
    first = F.first(v, ignorenulls=False).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return pct_change(v, first)


def day_return(v: Column, w: WindowSpec) -> Column:
    return F.coalesce(pct_change(v, F.lag(v, 1).over(w)), F.lit(0.0))
