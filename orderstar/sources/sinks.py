"""Writes of warehouse tables: full refresh and append, both as Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Facts take about a third less room than with Spark's default codec, and another
# eighth less with numbers stored as differences; those that rise steadily need no dictionary.
STORAGE = {
    "compression": "zstd", "parquet.writer.version": "v2",
    "parquet.enable.dictionary#OrderID": "false", "parquet.enable.dictionary#SalesKey": "false",
}


def write_full_refresh(
    df: DataFrame, target: str, partition_by: Sequence[str] | None = None
) -> str:
    """Replace the contents of ``target`` with ``df``.

    A table cannot overwrite a path it is reading; callers write each new
    state of a table to its own folder.
    """
    writer = df.write.mode("overwrite").options(**STORAGE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def write_append(
    df: DataFrame, target: str, partition_by: Sequence[str] | None = None
) -> str:
    """Append ``df`` to ``target`` (created on first use)."""
    writer = df.write.mode("append").options(**STORAGE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_written(df: DataFrame, target: str) -> DataFrame:
    """Read back a table written by this package, with the writer's schema."""
    return df.sparkSession.read.schema(df.schema).parquet(target)
