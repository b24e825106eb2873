"""Cleaning a raw change feed continuously, with a moving checkpoint.

Rows are grouped into half hours of CDCProcessedAt (starting on the hour or
half past), taken in time order. The checkpoint before a half hour is the
greatest position kept by all earlier ones; a half hour keeps rows with
Operation not 3 and position strictly after it, one row per change (the
latest copy). Because the checkpoint is a running maximum, it equals the
greatest position (Operation not 3) seen in any earlier half hour, so the
half hours of one micro-batch are processed together with a running
maximum over a per-half-hour table (bounded by the half hours in the batch).

Each micro-batch writes its clean rows, then its checkpoint, to folders
named by batch id; a batch reads only the checkpoints of earlier batches,
so a retry recomputes and overwrites its own output exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import half_hour
from orderstar.operators import cdc as C
from orderstar.sources.tables import stream_tables


def clean_by_half_hour(rows: DataFrame, checkpoint: tuple[str, str] | None) -> DataFrame:
    """Kept rows of consecutive half hours after ``checkpoint``, with BatchStart."""
    rows = rows.withColumn("BatchStart", half_hour(F.col("CDCProcessedAt")))
    per = rows.filter(F.col("Operation") != C.BEFORE).groupBy("BatchStart").agg(
        F.max(F.struct("StartLSN", "SeqVal")).alias("_top")
    )
    earlier = Window.orderBy("BatchStart").rowsBetween(Window.unboundedPreceding, -1)
    # One row per half hour of this micro-batch: small, safe to broadcast.
    ck = F.broadcast(per.select("BatchStart", F.max("_top").over(earlier).alias("_ck")))
    with_ck = rows.join(ck, "BatchStart", "left")
    stored = F.struct(F.lit(checkpoint[0]).alias("StartLSN"), F.lit(checkpoint[1]).alias("SeqVal")) if checkpoint else None
    if stored is not None:
        limit = F.when(F.col("_ck").isNull() | (F.col("_ck") < stored), stored).otherwise(F.col("_ck"))
    else:
        limit = F.col("_ck")
    pos = F.struct("StartLSN", "SeqVal")
    kept = with_ck.filter((F.col("Operation") != C.BEFORE) & (limit.isNull() | (pos > limit)))
    return C.latest_copy(kept.drop("_ck"), list(C.CHANGE_KEY) + ["BatchStart"])


def stored_checkpoint(spark: SparkSession, target: str, before_epoch: int) -> tuple[str, str] | None:
    """Greatest checkpoint written by micro-batches before ``before_epoch``."""
    log = spark.read.parquet(f"{target}/checkpoints")
    top = log.filter(F.col("epoch") < before_epoch).agg(F.max(F.struct("LastLSN", "LastSeqVal")).alias("_p")).first()["_p"]
    return (top["LastLSN"], top["LastSeqVal"]) if top else None


def clean_stream(
    spark: SparkSession,
    feed_dir: str,
    target: str,
    checkpoint_dir: str,
    glob: str | None = None,
    files_per_batch: int | None = 1,
):
    """Start the cleaning stream over ``feed_dir``; returns the running query.

    ``glob`` narrows the folder to one table. Each half hour must arrive whole
    in one micro-batch of ``files_per_batch`` files (None: all that have landed).
    Clean rows go to ``<target>/clean/epoch=<id>`` and checkpoints to
    ``<target>/checkpoints/epoch=<id>``, the checkpoint only after the rows.
    """
    feed = stream_tables(spark, feed_dir, glob, files_per_batch)

    # An empty checkpoint, so that a log that cannot be read is always an error.
    spark.createDataFrame([], "LastLSN string, LastSeqVal string").write.mode("ignore").parquet(f"{target}/checkpoints/epoch=-1")

    def process(batch: DataFrame, epoch: int) -> None:
        ck = stored_checkpoint(spark, target, epoch)
        kept = clean_by_half_hour(batch, ck)
        path = f"{target}/clean/epoch={epoch}"
        kept.write.mode("overwrite").parquet(path)
        top = C.greatest_position(spark.read.parquet(path)).first()
        if top["LastLSN"] is not None:
            spark.createDataFrame([(top["LastLSN"], top["LastSeqVal"])], "LastLSN string, LastSeqVal string") \
                .write.mode("overwrite").parquet(f"{target}/checkpoints/epoch={epoch}")

    return (
        feed.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )


def cleaned(spark: SparkSession, target: str, schema) -> DataFrame:
    """Every kept row of every micro-batch, with its BatchStart."""
    return spark.read.parquet(f"{target}/clean").select(*schema.fieldNames(), "BatchStart")
