"""Document fingerprints from closed syncmers.

A k-mer (k characters in a row) is a closed syncmer if the smallest of its
inner s-mers is its first or its last one. Whether a k-mer is chosen depends
on its own characters only, so a passage has the same anchors in every
document, wherever it stands. A fingerprint is the 64 smallest distinct
anchor hashes, which estimates how much of two texts is shared.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.storage import from_texts, type_of, written
from orderstar.llm.textarrays import batch_of, code_points, mix, slices, texts_of

KMER, INNER, KEPT = 16, 6, 64
_LOW = np.uint64(0xFFFFFFFF)


def syncmers(codes: np.ndarray, bounds: np.ndarray, k: int = KMER, s: int = INNER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, position in ``codes``, hash) of every closed syncmer."""
    if len(codes) < k:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    inner = np.zeros(len(codes) - s + 1, np.uint64)
    for j in range(s):
        inner = inner * np.uint64(0x100000001B3) + codes[j : j + len(inner)]
    inner = mix(inner)
    width, n = k - s + 1, len(codes) - k + 1
    low, size = inner, 1
    while size * 2 <= width:
        low, size = np.minimum(low[: len(low) - size], low[size:]), size * 2
    low = np.minimum(low[:n], low[width - size : width - size + n])
    at = np.flatnonzero((inner[:n] == low) | (inner[width - 1 : width - 1 + n] == low))
    row = np.searchsorted(bounds, at, "right") - 1
    inside = at + k <= bounds[row + 1]
    at, row = at[inside], row[inside]
    value = np.zeros(len(at), np.uint64)
    for j in [*range(0, k - s, s), k - s]:
        value = value * np.uint64(0x9E3779B97F4A7C15) + inner[at + j]
    return row, at, mix(value)


def _smallest(keys: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys (row, hash), cut to the smallest hashes of each row, with row bounds."""
    keys = np.unique(keys)
    first = np.searchsorted(keys, np.arange(rows, dtype=np.uint64) << np.uint64(32))
    row = (keys >> np.uint64(32)).astype(np.int64)
    keys = keys[np.arange(len(keys)) - first[row] < KEPT]
    return keys, np.searchsorted(keys, np.arange(rows + 1, dtype=np.uint64) << np.uint64(32))


def sketches(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``texts`` as (row << 32 | hash) keys with row bounds.

    A text shorter than one k-mer is its own anchor; an empty one has none.
    """
    row, _, value = syncmers(*code_points(texts))
    some = np.zeros(len(texts), bool)
    some[row] = True
    short = [i for i in np.flatnonzero(~some).tolist() if texts[i]]
    whole = np.array([i << 32 | zlib.crc32(texts[i].encode("utf-8", "surrogatepass")) for i in short], np.uint64)
    return _smallest(np.concatenate([row.astype(np.uint64) << np.uint64(32) | value >> np.uint64(32), whole]), len(texts))


def likeness(a: np.ndarray, b: np.ndarray, rows: int) -> np.ndarray:
    """Estimated share of common anchors per row: among the smallest of both, those in both.

    Two empty texts are alike (1), an empty and another text are not (0).
    """
    both = np.sort(np.concatenate([a, b]))
    repeated = both[1:] == both[:-1]
    new = np.append(True, ~repeated)[: len(both)]
    keys, twice = both[new], np.append(repeated, False)[: len(both)][new]
    row = (keys >> np.uint64(32)).astype(np.int64)
    first = np.searchsorted(keys, np.arange(rows, dtype=np.uint64) << np.uint64(32))
    kept = np.arange(len(keys)) - first[row] < KEPT
    of = np.bincount(row[kept], minlength=rows)
    return np.where(of > 0, np.bincount(row[kept & twice], minlength=rows) / np.maximum(of, 1), 1.0)


def _packed(keys: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    raw = (keys & _LOW).astype(">u4").tobytes()
    return [raw[4 * a : 4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def anchors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every anchor of every text: (id, position in code points, hash), for positional matching.

    Null, empty and very short texts have no anchors. Repeated rows repeat theirs.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            codes, bounds = code_points(texts_of(batch, text_col))
            row, at, value = syncmers(codes, bounds)
            yield batch_of([(id_col, batch.column(id_col).take(pa.array(row))), ("position", at - bounds[row]), ("anchor", value.view(np.int64))])

    return docs.select(id_col, text_col).mapInArrow(find, f"`{id_col}` {type_of(docs, id_col)}, position long, anchor long")


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every text: up to 64 big-endian 32-bit hashes as binary.

    Equal texts have equal fingerprints; a null or empty text has an empty one.
    """

    return from_texts(docs.select(id_col, text_col), text_col, "fingerprint binary", lambda texts: [pa.array(_packed(*sketches(texts)), pa.binary())])


_COMPARED = "n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _compared(ids: pa.Array, id_col: str, texts: list[str], following: list[str]) -> list[tuple[str, object]]:
    edited = [t[: len(t) - len(t) // 3] + f[: len(t) // 3] for t, f in zip(texts, following)]
    (own, own_at), (changed, changed_at), (after, _) = sketches(texts), sketches(edited), sketches(following)
    return [
        (id_col, ids), ("n_chars", np.array([len(t) for t in texts], np.int64)),
        ("edited_sha256", [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]),
        ("fingerprint", pa.array(_packed(own, own_at), pa.binary())),
        ("edited_fingerprint", pa.array(_packed(changed, changed_at), pa.binary())),
        ("near_edited", likeness(own, changed, len(texts))), ("near_next", likeness(own, after, len(texts))),
    ]


def compare_with_spliced(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far fingerprints follow an edit: each text against itself with its last third replaced.

    The last floor(n / 3) code points give way to as many (or all) of the next
    document's first ones; documents follow each other by descending id, and
    the first follows the last. Null ids come last; rows of equal id follow
    each other by text. A table of one row follows itself.

    The rows are range-partitioned and sorted once and read as a stream. Only
    the last row of a partition lacks its successor: it is written with its
    text, as is the first row of each partition, and these boundary rows are
    joined afterwards.
    """
    kind = type_of(docs, id_col)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, text, opening = None, "", True
        for batch in slices(batches, text_col):
            ids, texts = batch.column(id_col), texts_of(batch, text_col)
            here = ids if held is None else pa.concat_arrays([held, ids])
            row = texts if held is None else [text, *texts]
            done = len(row) - 1
            if opening:
                yield edge(ids.slice(0, 1), texts[0], True)
            if done:
                yield batch_of([*_compared(here.slice(0, done), id_col, row[:-1], row[1:]), ("edge", pa.nulls(done, pa.string())), ("opens", pa.nulls(done, pa.bool_()))])
            held, text, opening = ids.slice(len(ids) - 1, 1), texts[-1], False
        if held is not None:
            yield edge(held, text, False)

    def edge(ids: pa.Array, text: str, opens: bool) -> pa.RecordBatch:
        blank = [("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.binary()), ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
        return batch_of([(id_col, ids), *[(n, pa.nulls(1, t)) for n, t in blank], ("edge", [text]), ("opens", [opens])])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch_of(_compared(batch.column(id_col), id_col, texts_of(batch, "edge"), texts_of(batch, "following")))

    order = F.col(id_col).desc_nulls_last()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    swept = written(
        docs.select(id_col, text_col).repartitionByRange(parts, order).sortWithinPartitions(order, F.col(text_col))
        .mapInArrow(sweep, f"`{id_col}` {kind}, {_COMPARED}, edge string, opens boolean").withColumn("part", F.spark_partition_id()),
        "spliced",
    )
    edges = swept.filter(F.col("edge").isNotNull())
    opening = edges.filter("opens")
    # One row per partition: the part that each part is followed by, the last one by the first.
    by_part = Window.orderBy("part")
    follows = opening.select("part", F.lead("part").over(by_part).alias("then"), F.first("part").over(by_part).alias("start")).select("part", F.coalesce("then", "start").alias("then"))
    joined = edges.filter("not opens").join(F.broadcast(follows), "part").join(opening.select(F.col("part").alias("then"), F.col("edge").alias("following")), "then")
    last = joined.select(id_col, "edge", "following").mapInArrow(finish, f"`{id_col}` {kind}, {_COMPARED}")
    return swept.filter(F.col("edge").isNull()).drop("edge", "opens", "part").unionByName(last)
