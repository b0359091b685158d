"""Append a DataFrame to a table of an external relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 5000,
    max_connections: int = 8,
    properties: dict[str, str] | None = None,
) -> None:
    """Append ``df`` over JDBC in batches of ``batch_size`` rows per insert,
    with at most ``max_connections`` concurrent writers (one per task)."""
    w = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(max_connections))
    )
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.mode("append").save()
