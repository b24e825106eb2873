"""Passages repeated across documents, found by sliding spans of sentences.

Every run of consecutive sentences that just reaches a number of words is
hashed. Of equal runs anywhere in the table, the first stays; sentences
covered by any later one are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.storage import type_of, written
from orderstar.llm.textarrays import RunHashes, batch_of, code_points, slices, table, texts_of, words

SPAN_WORDS = 20
LONG = 12
_MARKS = np.frombuffer(".!?…。！？।॥؟۔።".encode("utf-32-le"), np.uint32)


def _chosen(word: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Flags of the words with the smallest hash of any LONG words in a row within a sentence.

    A word that repeats the one before it is never chosen.
    """
    out = np.zeros(len(word), bool)
    if len(word) >= LONG:
        again = np.append(False, word[1:] == word[:-1])
        sentence = np.cumsum(opens)
        at = np.flatnonzero(sentence[LONG - 1 :] == sentence[: 1 - LONG])
        windows = np.lib.stride_tricks.sliding_window_view(np.where(again, np.uint64(2**64 - 1), word), LONG)
        out[at + windows[at].argmin(1)] = True
        out &= ~again
    return out


def sentence_spans(texts: list[str], span_words: int = SPAN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, start, end, hash) of the shortest runs of sentences with ``span_words`` words.

    A sentence begins after an end mark or line break, and at any capital
    letter: a passage pasted into the middle of another sentence still begins
    one. Sentences of LONG words or more are also cut before the word with the
    smallest hash of any LONG in a row, the same ones wherever the passage
    stands, and one word repeated is cut at every 24th. For each sentence
    there is the shortest run that starts with it and the shortest that ends
    with it. Hashes leave out white space. Positions count code points within
    the text.
    """
    codes, bounds = code_points(texts)
    start, end, row = words(codes, bounds)
    if not len(start):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    ends = np.isin(codes[end - 1], _MARKS)
    lines = np.append(0, np.cumsum(codes == 10))
    opens = np.append(True, ends[:-1] | (row[1:] != row[:-1]) | (lines[start[1:]] > lines[start[:-1]])) | table("isupper")[codes[start]]
    word = RunHashes(codes)(start, end)
    opens |= _chosen(word, opens)
    here = np.arange(len(start))
    since = here - np.maximum.accumulate(np.where(opens, here, 0))
    first = np.flatnonzero(opens | (since % (2 * LONG) == 0) & (since > 0))  # first word of each sentence
    after = np.append(first[1:], len(start))  # first word of the next one
    forward = np.searchsorted(after, first + span_words)
    backward = np.searchsorted(first, after - span_words, "right") - 1
    here = np.arange(len(first))
    runs = np.concatenate([np.column_stack([here, forward]), np.column_stack([backward, here])])
    runs = runs[(runs[:, 0] >= 0) & (runs[:, 1] < len(first))]
    runs = runs[row[first[runs[:, 0]]] == row[first[runs[:, 1]]]]
    runs = np.unique(runs[:, 0] * len(first) + runs[:, 1])
    a, b = first[runs // len(first)], after[runs % len(first)] - 1  # first and last word
    base = bounds[row[a]]
    return row[a], start[a] - base, end[b] - base, RunHashes(word)(a, b + 1)


def _without(text: str, cuts: list[tuple[int, int]]) -> str:
    """``text`` without the given stretches and the white space that follows each."""
    kept, at = [], 0
    for start, end in sorted(cuts):
        if start > at:
            kept.append(text[at:start])
        at = max(at, end)
        while at < len(text) and text[at].isspace():
            at += 1
    return "".join([*kept, text[at:]])


def drop_repeated_passages(docs: DataFrame, span_words: int = SPAN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the sentences of passages that an earlier place holds already.

    Earlier means a smaller id, or the same text further up. Adds
    n_removed, the number of code points removed. Null texts become empty.
    Texts of fewer than ``span_words`` words stay as they are. Rows that
    share both id and text count as one document.
    """
    kind = type_of(docs, id_col)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            row, start, end, value = sentence_spans(texts_of(batch, text_col), span_words)
            yield batch_of([*((c, batch.column(c).take(pa.array(row))) for c in (id_col, "__t")), ("_start", start.astype(np.int32)), ("_end", end.astype(np.int32)), ("_span", value.view(np.int64))])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            texts, cuts = texts_of(batch, text_col), batch.column("__cuts").to_pylist()
            left = [_without(t, [(c["_start"], c["_end"]) for c in cut]) if cut else t for t, cut in zip(texts, cuts)]
            removed = np.array([len(t) - len(k) for t, k in zip(texts, left)], np.int64)
            yield batch_of([*((c, batch.column(c)) for c in passed), (text_col, pa.array(left, pa.string())), ("n_removed", removed)])

    # The id and a hash of the text tell rows apart, even where ids repeat.
    keyed = docs.withColumn("__t", F.hash(text_col))
    spans = keyed.select(id_col, "__t", text_col).mapInArrow(find, f"`{id_col}` {kind}, __t int, _start int, _end int, _span long")
    place = F.struct(id_col, "__t", "_start")
    # Written, so that both sides of the join are plain shuffles: one passage may be in very many
    # documents, and adaptive execution splits such a key only then.
    repeated = written(spans.groupBy("_span").agg(F.min(place).alias("_first"), F.count("*").alias("_n")).filter("_n > 1").drop("_n"), "repeated-spans")
    later = spans.join(repeated, "_span").filter(place != F.col("_first"))
    cuts = later.groupBy(F.col(id_col).alias("__id"), F.col("__t").alias("__text")).agg(F.collect_set(F.struct("_start", "_end")).alias("__cuts"))
    passed = [c for c in docs.columns if c not in (text_col, "n_removed")]
    marked = keyed.join(cuts, keyed[id_col].eqNullSafe(cuts["__id"]) & (keyed["__t"] == cuts["__text"]), "left").drop("__id", "__text", "__t")
    fields = ", ".join([*(f"`{c}` {type_of(docs, c)}" for c in passed), f"`{text_col}` string", "n_removed long"])
    return marked.mapInArrow(remove, fields)
