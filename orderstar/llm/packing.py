"""Packing of tokenized documents into sequences of fixed length: concatenate and cut.

The first pass tokenizes every document once and cuts the tokens of each
partition into full windows; what is left at its end, less than one window,
becomes a boundary record. Prefix sums over the partitions' totals (one row
per partition) then number the windows globally and join the remainders end
to end, which are cut into further windows. Only the very last sequence can
be short.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderstar.llm.storage import type_of, written
from orderstar.llm.textarrays import batch_of, slices, texts_of

WINDOW = 2048
END_OF_DOCUMENT = 1
# A full stop or comma between a letter and white space is always a token of its own.
_LOOSE = re.compile(r"[.,](?<=[^\W\d_].)(?=\s|$)")
# White space to Python, but not to the tokenizer.
_CONTROLS = re.compile(r"[\x1c-\x1f]")


class WordTokens:
    """Tokenizes text word by word, and each distinct word once.

    The tokenizer drops white space and never joins what it separates, so a
    text's ids are those of its words in a row.
    """

    def __init__(self, tokenizer_file: str, kept: int = 500_000):
        path = tokenizer_file if os.path.exists(tokenizer_file) else SparkFiles.get(os.path.basename(tokenizer_file))
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._ends[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._known: dict[str, bytes] = {}
        self._kept = kept

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        plain = [w for w in new if w.isalpha()]
        ids = self._ids([" ".join(plain)])[0]
        ends = (4 * np.flatnonzero(self._ends[ids]) + 4).tolist()
        if len(ends) == len(plain):  # one word end each
            self._known.update(zip(plain, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))
            new = [w for w in new if not w.isalpha()]
        self._known.update(zip(new, (i.tobytes() for i in self._ids(new))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed little-endian 32-bit ids of every text."""
        split = [None if _CONTROLS.search(t) else _LOOSE.sub(r" \g<0>", t).split() for t in texts]
        if len(self._known) > self._kept:
            self._known.clear()
        new = set().union(*(s for s in split if s)).difference(self._known)
        if new:
            self._learn(list(new))
        return [self._ids([t])[0].tobytes() if s is None else b"".join(map(self._known.__getitem__, s)) for t, s in zip(texts, split)]


@lru_cache(maxsize=1)
def _tokens(tokenizer_file: str) -> WordTokens:
    return WordTokens(tokenizer_file)


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
         window: int = WINDOW, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Where the tokens of each document lie: one row per piece of a document in a sequence.

    Columns: id, start (the document's tokens before the piece), length,
    ids_crc32 (of the packed ids), doc_tokens (with the closing ``end_id``),
    sequence_id and offset in the sequence. Null and empty texts are one
    ``end_id``. Every row is a document of its own, also if ids repeat. An
    empty table gives no sequences.
    """
    kind = type_of(docs, id_col)
    closing = np.array([end_id], "<u4").tobytes()
    fields = f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

    def rows(ids: pa.Array, found: list[tuple]) -> list[tuple[str, object]]:
        """found: (row in ids, start, length, crc, doc_tokens, sequence_id, offset)."""
        columns = np.array(found, np.int64).reshape(-1, 7)
        names = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
        return [(id_col, ids.take(pa.array(columns[:, 0]))), *((n, columns[:, i + 1]) for i, n in enumerate(names))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, sequence, offset = _tokens(tokenizer_file), 0, 0
        waiting: list[pa.RecordBatch] = []  # pieces in the window that is not yet full, with their ids
        for batch in slices(batches, text_col):
            ids, found, raw_of = batch.column(id_col), [], []
            for i, raw in enumerate(tokens.encode(texts_of(batch, text_col))):
                raw += closing
                start, total = 0, len(raw) // 4
                while start < total:
                    length = min(window - offset, total - start)
                    piece = raw[4 * start : 4 * (start + length)]
                    found.append((i, start, length, zlib.crc32(piece), total, sequence, offset))
                    raw_of.append(piece)
                    start, offset = start + length, offset + length
                    if offset == window:
                        sequence, offset = sequence + 1, 0
            done = next((k for k, f in enumerate(found) if f[5] == sequence), len(found))
            if done:  # the window that was open is full now, so its pieces need no ids any more
                yield from (b.set_column(b.num_columns - 1, "token_ids", pa.nulls(b.num_rows, pa.binary())) for b in waiting)
                waiting = []
                yield batch_of([*rows(ids, found[:done]), ("token_ids", pa.nulls(done, pa.binary()))])
            if done < len(found):
                waiting.append(batch_of([*rows(ids, found[done:]), ("token_ids", pa.array(raw_of[done:], pa.binary()))]))
        yield from waiting

    def recut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, r in enumerate(batch.select(["start", "doc_tokens", "at", "base", "token_ids"]).to_pylist()):
                raw, done = r["token_ids"], 0
                while done < len(raw) // 4:
                    sequence, offset = divmod(r["at"] + done, window)
                    length = min(window - offset, len(raw) // 4 - done)
                    found.append((i, r["start"] + done, length, zlib.crc32(raw[4 * done : 4 * (done + length)]), r["doc_tokens"], r["base"] + sequence, offset))
                    done += length
            yield batch_of(rows(batch.column(id_col), found))

    first = written(docs.select(id_col, text_col).mapInArrow(cut, f"{fields}, token_ids binary").withColumn("part", F.spark_partition_id()), "packed")
    rest = F.col("token_ids").isNotNull()
    # One row per partition: full windows and left-over tokens before it, and full windows in all.
    totals = first.groupBy("part").agg(
        F.coalesce(F.max(F.when(~rest, F.col("sequence_id") + 1)), F.lit(0)).alias("full"),
        F.coalesce(F.sum(F.when(rest, F.col("length"))), F.lit(0)).alias("left"),
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    offsets = F.broadcast(totals.select(
        "part", F.coalesce(F.sum("full").over(before), F.lit(0)).alias("windows"),
        F.coalesce(F.sum("left").over(before), F.lit(0)).alias("tail"), F.sum("full").over(every).alias("base"),
    ))
    placed = first.join(offsets, "part")
    full = placed.filter(~rest).withColumn("sequence_id", F.col("sequence_id") + F.col("windows"))
    tails = placed.filter(rest).select(id_col, "start", "doc_tokens", (F.col("tail") + F.col("offset")).alias("at"), "base", "token_ids")
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return full.select(*names).unionByName(tails.mapInArrow(recut, fields))
