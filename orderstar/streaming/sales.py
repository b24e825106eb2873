"""Net sales by quarter kept current while order lines arrive as a stream.

Order lines are read with the file stream source and joined to the static
order headers; the quarterly sums live in Spark's state store under the
query's checkpoint location, so a stopped query resumes its running
aggregate. Each micro-batch writes the complete (quarter-sized) result to
its own folder, so a retried batch overwrites rather than duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.money import with_line_financials
from orderstar.operators.analytics import quarterly
from orderstar.sources.tables import stream_tables


def quarterly_sales_stream(
    spark: SparkSession,
    lines_dir: str,
    headers: DataFrame,
    checkpoint_dir: str,
    result_dir: str,
    files_per_batch: int | None = 1,
    glob: str | None = None,
    schema=None,
):
    """Start the streaming aggregate; returns the running query.

    ``lines_dir`` holds order-line Parquet files (``glob`` narrows it to one
    table); each micro-batch takes ``files_per_batch`` new files (None: all that
    have landed). The trigger processes everything available, then stops.
    """
    lines = stream_tables(spark, lines_dir, glob, files_per_batch, schema)
    priced = with_line_financials(lines.join(headers.select("OrderID", "OrderDate"), "OrderID"))
    agg = quarterly(priced)

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_dir}/epoch={epoch}")

    return (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def latest_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """The result written by the newest micro-batch."""
    epochs = spark.read.parquet(result_dir).select(F.max("epoch")).first()[0]
    return spark.read.parquet(f"{result_dir}/epoch={epochs}")
