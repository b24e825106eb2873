"""Scans of the order-entry source tables (one Parquet dataset per table)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the source tables the warehouse reads.
SOURCE_TABLES = (
    "categories",
    "suppliers",
    "employees",
    "customers",
    "products",
    "order_headers",
    "order_details",
    "product_snapshots",
    "customer_snapshots",
    "order_changes",
    "detail_changes",
    "customer_changes",
)


def scan_table(
    spark: SparkSession, location: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a whole Parquet table, optionally projected to ``columns``.

    Projection and later filters are pushed into the Parquet scan by Catalyst.
    """
    df = spark.read.parquet(location)
    return df.select(*columns) if columns else df


def stream_tables(
    spark: SparkSession, folder: str, name: str | None = None, files_per_batch: int | None = None, schema=None
) -> DataFrame:
    """The Parquet files in ``folder`` as a stream, or only those of its table ``name`` (which may be a pattern).

    A table is one file or a folder of files. A micro-batch takes
    ``files_per_batch`` new files, by default every file that has landed.
    """
    location = f"{folder}/{name}" if name else folder
    reader = spark.readStream.schema(schema or spark.read.parquet(location).schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The stream source takes a plain path for a folder; a pattern may also stand for one file.
    return reader.parquet(f"{folder}/{{{name}}}" if name else folder)


def scan_current(dim: DataFrame) -> DataFrame:
    """Rows of an SCD2 history that are the current version."""
    return dim.filter(F.col("IsCurrent") == 1)


class SourceTables:
    """Lazy access to the source tables stored under one folder.

    ``tables.order_headers`` or ``tables["order_headers"]`` reads
    ``<base>/order_headers.parquet``. Nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, base: str, suffix: str = ".parquet"):
        self.spark = spark
        self.base = base.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.base}/{name}{self.suffix}"

    def __getitem__(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
