"""Dense surrogate keys without a single-partition window.

A global ``row_number()`` over an unpartitioned window moves every row into
one task. Instead the rows are range-partitioned on the ordering columns and
sorted within each partition; ``monotonically_increasing_id`` then carries
(partition index, position in partition) in its upper 31 and lower 33 bits.
Per-partition totals (one row per partition, a bounded broadcast) give each
partition's offset, and key = offset + position + start.

The range boundaries come from a random sample seeded per exchange, so the
partitioned table is checkpointed to the shared folder once; totals and
positions are then read from the same files. Only the ordering columns (and
a weight) are checkpointed, never the payload.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.session import shared_dir

_POSITION_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def _ranged(df: DataFrame, order_cols: Sequence[str], partitions: int | None) -> DataFrame:
    """Range-partitioned, sorted, position-tagged and checkpointed copy of ``df``."""
    shared_dir(df.sparkSession)
    ordering = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = (
        df.repartitionByRange(_partitions(df, partitions), *ordering)
        .sortWithinPartitions(*ordering)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    return ranged.checkpoint(eager=True).withColumn("_part", F.shiftright("_rid", _POSITION_BITS))


def _offsets(totals: DataFrame) -> DataFrame:
    # One row per partition: bounded by the partition count, safe to broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(
        totals.select("_part", F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_offset"))
    )


def distinct_keys(
    df: DataFrame, order_cols: Sequence[str], key_name: str,
    start: int | Column = 1, partitions: int | None = None,
) -> DataFrame:
    """One row per distinct value of ``order_cols`` with its dense rank from ``start``.

    NULLs sort first and text compares by code point.
    """
    ranged = _ranged(df.select(*order_cols).distinct(), order_cols, partitions)
    offsets = _offsets(ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_w")))
    start_col = start if isinstance(start, Column) else F.lit(start)
    position = F.col("_rid").bitwiseAND((1 << _POSITION_BITS) - 1)
    return ranged.join(offsets, "_part").select(
        *order_cols, (F.col("_offset") + position + start_col).cast("long").alias(key_name)
    )


def dense_rank_keys(
    df: DataFrame,
    order_cols: Sequence[str],
    key_name: str,
    start: int | Column = 1,
    unique: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key_name``: the dense rank of ``order_cols`` (from ``start``).

    Equal values (NULL equal to NULL) share a key. The distinct key values
    are numbered and joined back; with ``unique=True`` the caller promises
    the columns identify rows, and the join uses plain equality.
    """
    keys = distinct_keys(df, order_cols, key_name, start, partitions)
    if unique and not any(df.schema[c].nullable for c in order_cols):
        return df.join(keys, list(order_cols))
    joined = df.join(keys, _null_safe_on(df, keys, order_cols), "inner")
    return joined.select(*[df[c] for c in df.columns], keys[key_name])


def weighted_starts(
    df: DataFrame, order_col: str, weight_col: str, start_name: str,
    start: int = 1, partitions: int | None = None,
) -> DataFrame:
    """(order_col, start_name): start + the total weight of all smaller keys.

    ``df`` holds one row per distinct ``order_col`` with a non-negative
    weight, e.g. one row per order with its line count; a line's dense
    number is then its order's start plus its rank inside the order.
    """
    ranged = _ranged(df.select(order_col, weight_col), [order_col], partitions)
    offsets = _offsets(ranged.groupBy("_part").agg(F.sum(weight_col).alias("_w")))
    inside = Window.partitionBy("_part").orderBy("_rid").rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(offsets, "_part").select(
        order_col,
        (F.col("_offset") + F.coalesce(F.sum(weight_col).over(inside), F.lit(0)) + F.lit(start))
        .cast("long").alias(start_name),
    )


def max_key(df: DataFrame, key_name: str) -> int:
    """The greatest key in ``df`` (0 when empty): one scalar to the driver."""
    value = df.agg(F.max(key_name)).first()[0]
    return int(value or 0)
