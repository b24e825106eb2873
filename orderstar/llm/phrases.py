"""Where phrases of a test set occur in training documents: a positional inverted index.

The index is split into shards of documents. A shard has one row for each of
its words, with the sorted places where the word stands. A phrase is looked
for in the shards that hold its rarest word: every place of that word, less the
word's offset in the phrase, is a possible start, and the places of the other
words, from the rarest to the commonest, thin the starts out.

A test set is small beside the corpus, so the index keeps only places that can
belong to one of its phrases. A table of fixed size tells which: it has a bucket
for every two words that follow each other in a phrase. Buckets can be shared,
which keeps some places in vain but never loses one.

Words are runs of letters and digits (and of anything beyond ASCII), without
regard to the case of A to Z, and are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.storage import type_of, written
from orderstar.llm.textarrays import batch_of, mix, runs, slices

WINDOW = 10
BUCKET_BITS = 22
SHARD_PLACES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every byte of UTF-8: whether it belongs to a word, and its value in a hash (A like a)."""
    inside = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
    return inside, mix(np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64) + np.uint64(1))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in a row, and where the words of each text start (and the last end)."""
    column = column.fill_null("").cast(pa.large_string())
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside, values = _letters()
    start, end, text = runs(inside[raw], bounds)
    up, down = _powers(1 << max(20, len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(values[raw] * up[: len(raw)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    return hashes, np.searchsorted(text, np.arange(len(bounds)))


def _bucket(first: np.ndarray, second: np.ndarray | int = 0) -> np.ndarray:
    return (mix(first * _PAIR + np.uint64(second)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def phrases(items: DataFrame, size: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(id, phrase, terms): every run of ``size`` words of each item; all words of an item that has fewer.

    ``phrase`` is a hash of the terms, so equal phrases of several items share
    it. Items without words (null texts too) have no phrases.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            hashes, bounds = _words(batch.column(text_col))
            lengths = np.diff(bounds)
            width = np.minimum(lengths, size)
            count = np.where(lengths > 0, lengths - width + 1, 0)
            item = np.repeat(np.arange(len(lengths)), count)
            start = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count) + bounds[item]
            offsets = np.concatenate([[0], np.cumsum(width[item])])
            terms = hashes[np.repeat(start - offsets[:-1], width[item]) + np.arange(offsets[-1])].view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(terms))
            yield batch_of([(id_col, batch.column(id_col).take(pa.array(item))), ("terms", lists)])

    found = items.select(id_col, text_col).mapInArrow(windows, f"`{id_col}` {type_of(items, id_col)}, terms array<long>").distinct()
    return written(found.select(id_col, F.xxhash64("terms").alias("phrase"), "terms"), "phrases")


def _buckets(wanted: DataFrame, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the phrases' words or pairs of words, each with its shortest phrase: at most 2**BUCKET_BITS rows."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("terms")
            terms, size = lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy().astype(np.int64)
            last = np.cumsum(size) - 1
            after = np.append(terms[1:], np.uint64(0))
            after[last] = 0
            bucket = _bucket(terms, after if not slop else 0)
            used = np.ones(len(terms), bool)
            if not slop:
                used[last[size > 1]] = False
            yield batch_of([("bucket", bucket[used]), ("shortest", np.repeat(np.minimum(size, 255), size)[used] if not slop else np.ones(used.sum(), np.int64))])

    found = wanted.select("terms").mapInArrow(pairs, "bucket long, shortest long").groupBy("bucket").agg(F.min("shortest").cast("tinyint").alias("shortest"))
    rows = found.select(F.col("bucket").cast("int"), F.col("shortest")).toArrow()
    return rows.column("bucket").to_numpy(), rows.column("shortest").to_numpy()


def _possible(hashes: np.ndarray, bounds: np.ndarray, shortest: np.ndarray, slop: int) -> np.ndarray:
    """Which words can belong to a phrase: those in a run of known pairs as long as the shortest phrase of a pair."""
    alone = shortest[_bucket(hashes)] == 1
    if slop or len(hashes) < 2:
        return alone
    known = shortest[_bucket(hashes[:-1], hashes[1:])]
    ends = bounds[(bounds > 0) & (bounds < len(hashes))] - 1
    known[ends] = 0
    start, end, _ = runs(known > 0, np.array([0, len(known)]))
    good = np.zeros(len(hashes) + 1, bool)
    inside = np.flatnonzero(known)
    good[inside + 1] = np.repeat(end - start, end - start) + 1 >= known[inside]
    return alone | good[:-1] | good[1:]


def index(docs: DataFrame, wanted: DataFrame, slop: int = 0, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The positional index of ``docs`` for the phrases ``wanted``, as two stored tables.

    Documents: shard, row, base, id, n_words. Postings: shard, term, places,
    rows; a place is the document's base plus the number of the word in it.
    Every row of ``docs`` is a document, also if ids repeat or are null.
    """
    buckets, lengths = _buckets(wanted, slop)
    fields = f"shard long, row int, base long, _id {type_of(docs, id_col)}, n_words long, term long, places binary, rows binary"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shortest = np.zeros(1 << BUCKET_BITS, np.uint8)
        shortest[buckets] = lengths
        shard, row, base, held = TaskContext.get().partitionId() << 32, 0, 0, []

        def postings() -> pa.RecordBatch:
            terms, places, rows = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(terms, kind="stable")
            terms = terms[order]
            cuts = np.append(np.flatnonzero(np.append(True, terms[1:] != terms[:-1])), len(terms)) if len(terms) else np.zeros(1, np.int64)
            n = len(cuts) - 1

            def packed(values: np.ndarray) -> pa.Array:
                values = values[order]
                ends = pa.py_buffer((cuts * values.itemsize).astype(np.int32))
                return pa.Array.from_buffers(pa.binary(), n, [None, ends, pa.py_buffer(values)])

            return batch_of([
                ("shard", np.full(n, shard)), ("row", pa.nulls(n, pa.int32())), ("base", pa.nulls(n, pa.int64())),
                ("_id", pa.nulls(n, id_type)), ("n_words", pa.nulls(n, pa.int64())), ("term", terms[cuts[:-1]].view(np.int64)), ("places", packed(places)), ("rows", packed(rows)),
            ])

        for batch in slices(batches, text_col):
            id_type = batch.column(id_col).type
            hashes, bounds = _words(batch.column(text_col))
            n, sizes = batch.num_rows, np.diff(bounds)
            bases = base + np.cumsum(sizes + slop + 1) - (sizes + slop + 1)
            kept = np.flatnonzero(_possible(hashes, bounds, shortest, slop))
            of = np.searchsorted(bounds, kept, "right") - 1
            held.append((hashes[kept], bases[of] + kept - bounds[of], (row + of).astype(np.int32)))
            yield batch_of([
                ("shard", np.full(n, shard)), ("row", np.arange(row, row + n, dtype=np.int32)), ("base", bases),
                ("_id", batch.column(id_col)), ("n_words", sizes), ("term", pa.nulls(n, pa.int64())), ("places", pa.nulls(n, pa.binary())), ("rows", pa.nulls(n, pa.binary())),
            ])
            row, base = row + n, int(bases[-1] + sizes[-1] + slop + 1)
            if sum(len(h[0]) for h in held) >= SHARD_PLACES:
                yield postings()
                shard, row, base, held = shard + 1, 0, 0, []
        if held:
            yield postings()

    kind = F.when(F.col("term").isNull(), "documents").otherwise("postings").alias("kind")
    table = written(docs.select(id_col, text_col).mapInArrow(scan, fields).select(kind, "*"), "phrase-index", ["kind"])
    return (
        table.filter("kind = 'documents'").select("shard", "row", "base", F.col("_id").alias(id_col), "n_words"),
        table.filter("kind = 'postings'").select("shard", "term", "places", "rows"),
    )


def matches(postings: DataFrame, wanted: DataFrame, slop: int = 0) -> DataFrame:
    """(shard, row, phrase, first, last): every occurrence of every phrase, by the places of its first and last word.

    With ``slop``, words may stand up to so many places later than in the
    phrase, which finds phrases with words put in between. An index made
    with a smaller ``slop`` has not all of the places for it.
    """
    counts = postings.groupBy("term").agg(F.sum(F.length("rows")).alias("n"))
    every = wanted.select("phrase", "terms").dropDuplicates(["phrase"])
    # From the rarest word to the commonest; a phrase with a word that is nowhere cannot occur.
    ranked = (
        every.select("phrase", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term")).join(counts, "term")
        .groupBy("phrase", "size").agg(F.sort_array(F.collect_list(F.struct("n", "offset", "term"))).alias("ranked")).filter(F.size("ranked") == F.col("size"))
        .select("phrase", F.col("ranked")[0]["term"].alias("term"), F.col("ranked.offset").alias("offsets"), F.col("ranked.term").alias("terms"))
    )
    asked = postings.select("shard", "term").join(ranked, "term").select(F.col("shard").alias("asked"), "phrase", "offsets", "terms")

    def intersect(own: pa.Table, asked: pa.Table) -> pa.Table:
        places = np.frombuffer(b"".join(own.column("places").to_pylist()), np.int64)
        rows = np.frombuffer(b"".join(own.column("rows").to_pylist()), np.int32)
        size = np.array([len(r) // 4 for r in own.column("rows").to_pylist()], np.int64)
        terms = own.column("term").to_numpy()
        order = np.argsort(terms)
        begin = np.cumsum(size) - size
        # One sorted list of all places, a stretch of its own for every term.
        extent = int(places.max(initial=0)) + slop + 2
        by_term = np.concatenate([np.arange(begin[i], begin[i] + size[i]) for i in order]) if len(order) else np.zeros(0, np.int64)
        keys = np.repeat(np.arange(len(order)), size[order]) * extent + places[by_term]
        lists = asked.column("terms").combine_chunks()
        width = lists.value_lengths().to_numpy().astype(np.int64)
        at = np.cumsum(width) - width
        wanted_terms = lists.flatten().to_numpy()
        number = np.searchsorted(terms[order], wanted_terms)
        present = terms[order][np.minimum(number, len(order) - 1)] == wanted_terms
        offsets = asked.column("offsets").combine_chunks().flatten().to_numpy().astype(np.int64)

        # Every place of the rarest term, and with slop every start from which it is near enough.
        rarest = order[number[at]]
        query = np.repeat(np.arange(len(width)), size[rarest])
        anchor = np.arange(len(query)) - np.repeat(np.cumsum(size[rarest]) - size[rarest], size[rarest]) + begin[rarest][query]
        start = places[anchor] - offsets[at][query]
        query, anchor = np.repeat(query, slop + 1), np.repeat(anchor, slop + 1)
        start = np.repeat(start, slop + 1) - np.tile(np.arange(slop + 1), len(start))
        ahead, last = np.full(len(start), slop), np.zeros(len(start), np.int64)
        for k in range(int(width.max(initial=0))):
            live = np.flatnonzero(width[query] > k)
            word = at[query[live]] + k
            place = start[live] + offsets[word]
            found = np.searchsorted(keys, number[word] * extent + place)
            gap = keys[np.minimum(found, len(keys) - 1)] - number[word] * extent - place
            good = present[word] & (place >= 0) & (found < len(keys)) & (gap >= 0) & (gap <= slop)
            ahead[live] = np.minimum(ahead[live], gap)
            last[live] = np.maximum(last[live], place + gap)
            stay = np.ones(len(start), bool)
            stay[live] = good
            query, anchor, start, ahead, last = (x[stay] for x in (query, anchor, start, ahead, last))
        one = ahead == 0  # a start that is not put off: the same words are found from one start only
        query, anchor, start, last = (x[one] for x in (query, anchor, start, last))
        return pa.table({
            "shard": np.repeat(own.column("shard").to_numpy()[:1], len(query)), "row": rows[anchor], "phrase": asked.column("phrase").combine_chunks().take(pa.array(query)), "first": start, "last": last,
        })

    return postings.groupBy("shard").cogroup(asked.groupBy("asked")).applyInArrow(
        intersect, "shard long, row int, phrase long, first long, last long"
    )


def overlaps(
    docs: DataFrame, items: DataFrame, size: int = WINDOW, slop: int = 0,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """What every document shares with a test set: id, n_words, n_hit and items.

    n_hit counts the words inside any occurrence of ``size`` consecutive words
    of an item (of all its words, if it has fewer); ``items`` lists the ids of
    the items found, null ids left out. Documents without words (null, empty)
    have zeros and an empty list. Each row of ``docs`` gives one row.
    """
    wanted = phrases(items, size, item_col, item_text_col)
    documents, postings = index(docs, wanted, slop, id_col, text_col)
    documents = documents.withColumnRenamed(id_col, "_id")
    found = written(matches(postings, wanted, slop), "phrase-matches")
    key = ["shard", "row"]
    before = Window.partitionBy(*key).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    hit = (
        found.select(*key, "first", "last").distinct().withColumn("seen", F.coalesce(F.max("last").over(before), F.lit(-1)))
        .groupBy(*key).agg(F.sum(F.greatest(F.lit(0), F.col("last") - F.greatest(F.col("first") - 1, "seen"))).alias("n_hit"))
    )
    named = found.select(*key, "phrase").distinct().join(wanted.select("phrase", F.col(item_col).alias("item")), "phrase")
    held = named.groupBy(*key).agg(F.collect_set("item").alias("items"))
    return documents.join(hit.join(held, key, "left"), key, "left").select(
        F.col("_id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast(f"array<{type_of(items, item_col)}>")).alias("items")
    )
