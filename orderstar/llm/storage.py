"""Intermediate tables and bounded samples shared by the operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.textarrays import batch_of, slices, texts_of
from orderstar.session import new_run_dir


def written(df: DataFrame, name: str, partition_by: Sequence[str] = (), inside: str | None = None) -> DataFrame:
    """``df`` written to a new folder (``inside`` another, or in the shared storage) and read back.

    Later stages start from the files, so a lost executor costs no more than
    its own tasks, and every reader sees the same rows.
    """
    path = f"{inside}/{name}-{uuid.uuid4().hex[:12]}" if inside else new_run_dir(df.sparkSession, name)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def from_texts(docs: DataFrame, text_col: str, made: str, compute: Callable[[list[str]], list], keep_text: bool = False) -> DataFrame:
    """``docs`` with the columns ``made`` (a DDL list), which ``compute`` derives from a list of texts.

    Null texts are passed as empty ones. The text itself is left out of the
    result unless ``keep_text`` is set; all other columns are passed on, except
    those that a made column replaces.
    """
    names = [field.split()[0].strip("`") for field in made.split(", ")]
    passed = [c for c in docs.columns if c not in names and (keep_text or c != text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            values = compute(texts_of(batch, text_col))
            yield batch_of([*((c, batch.column(c)) for c in passed), *zip(names, values, strict=True)])

    return docs.mapInArrow(run, ", ".join([*(f"`{c}` {type_of(docs, c)}" for c in passed), made]))


def sample_per_class(df: DataFrame, label: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of every value of ``label`` (all, if fewer), chosen by a hash of ``key``.

    Adds stands_for, the number of rows of its class that each row stands
    for: weighted by it, the classes have their shares of the whole table.
    The choice depends on the keys alone: the same rows give the same sample
    on every run. There are as many labels as classes, so their counts fit
    the driver.
    """
    counts = {r[0]: r[1] for r in df.filter(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return df.limit(0).withColumn("stands_for", F.lit(1.0))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows / n))])
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_003)) / 1_000_003.0
    return df.filter(F.col(label).isNotNull() & (draw < share[F.col(label)])).withColumn("stands_for", 1 / share[F.col(label)])


def remainder(key: str, modulus: int) -> Column:
    """crc32 of the key as text, modulo ``modulus``: a stable way to hold rows out."""
    return F.crc32(F.col(key).cast("string")) % modulus
