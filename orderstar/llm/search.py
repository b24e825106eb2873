"""Exact top-k inner-product search with MaxScore.

Each dimension of a vector is a term and its component the term's weight.
Vectors are dealt to shards once, by a hash of their id, and stay there as
postings: the weights of each term, one after the other. Only the queries are
sent to every shard. There, the terms that a vector needs to reach the top k
(essential, by their score bounds alone) are summed posting by posting, and the
others are looked up only for vectors that remain competitive. The best k of
each shard are merged per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.textarrays import batch_of

SHARD_ROWS = 16_384
_FIRST, _PROBES = 1_024, 4


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as rows of doubles, shorter ones filled up with zeros."""
    size = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(size), size.max(initial=0)))
    out[np.arange(out.shape[1]) < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class Postings:
    """The vectors of a shard by term. Weights are integers held as doubles, so sums are exact below 2**53."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.weights = ids, np.ascontiguousarray(vectors.T)
        self.high, self.low = vectors.max(0), vectors.min(0)

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best vectors other than ``own``, ties to the smaller id."""
        q = np.zeros(len(self.weights))
        q[: len(query)] = query[: len(q)]
        most, least = np.maximum(q * self.high, q * self.low), np.minimum(q * self.high, q * self.low)
        terms = np.argsort(least - most, kind="stable")  # those that tell vectors apart best come first
        rest = np.append(np.cumsum(most[terms][::-1])[::-1], 0.0)  # the most that the terms from here on can add
        ids, scores, entry = np.empty(0, np.int64), np.empty(0), -math.inf
        for part in (slice(0, _FIRST), slice(_FIRST, None)):  # the first vectors only set the score to beat
            weak = np.flatnonzero(rest < entry)
            at = int(weak[0]) if len(weak) else len(terms)
            total = np.zeros(len(self.ids[part]))
            for term in terms[:at]:
                total += q[term] * self.weights[term, part]
            alive = np.flatnonzero((total + rest[at] >= entry) & (self.ids[part] != own))
            total = total[alive]
            while at < len(terms) and len(alive):
                for term in terms[at : at + _PROBES]:
                    total += q[term] * self.weights[term, part][alive]
                at = min(at + _PROBES, len(terms))
                fit = total + rest[at] >= entry
                alive, total = alive[fit], total[fit]
            ids, scores = np.append(ids, self.ids[part][alive]), np.append(scores, total)
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
            entry = scores[-1] if len(scores) == k else -math.inf
        return ids, scores


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Results of each shard, whose vectors come before its queries, both sorted by id."""
    shard, held, postings, last = None, [], None, None
    for batch in batches:
        shards, asks, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "asks", "id"))
        if not len(ids):
            continue
        cuts = np.flatnonzero((shards[1:] != shards[:-1]) | (asks[1:] != asks[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(ids)]):
            if shards[start] != shard:
                shard, held, postings = shards[start], [], None
            new = np.append((shard, asks[start], ids[start]) != last, ids[start + 1 : end] != ids[start : end - 1])
            last = (shard, asks[start], ids[end - 1])
            own = ids[start:end][new]
            vectors = batch.column("v").slice(start, end - start).filter(pa.array(new))
            if not asks[start]:
                held.append((own, vectors))
                continue
            if postings is None and held:
                postings = Postings(np.concatenate([i for i, _ in held]), _matrix(pa.concat_arrays([v for _, v in held])))
                held = []
            if postings is not None and len(own):
                found = [postings.best(q, i, k) for q, i in zip(_matrix(vectors), own)]
                yield batch_of([
                    ("query_id", np.repeat(own, [len(i) for i, _ in found])), ("vec_id", np.concatenate([i for i, _ in found])),
                    ("score", np.concatenate([s for _, s in found]).astype(np.int64)),
                ])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the greatest inner product to each query: (query_id, rank, vec_id, score).

    Components count as floor(scale * x). Queries are the rows for which
    ``is_query`` holds; a query is not its own candidate. Ties go to the
    smaller id. Rows that share an id count as one, with the least of their
    vectors. Vectors that are null or hold a null or non-finite component take
    no part; of vectors of different lengths, the common dimensions
    count. Fewer than k candidates give fewer rows.
    """
    x = lambda v: v.cast("double")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(x(v)) != F.lit(math.inf))
    whole = vectors.filter(F.col(vector_col).isNotNull() & F.forall(vector_col, finite) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda v: F.floor(x(v) * scale).cast("double")).alias("v"), is_query.alias("asks")
    )
    rows, largest = whole.agg(F.count("*"), F.max(F.array_max(F.transform("v", lambda v: F.abs(v))))).first()
    shards = max(1, math.ceil(rows / SHARD_ROWS))
    # Sent as the smallest type that holds every component.
    packed = F.col("v").cast(next((f"array<{t}>" for t, bits in (("short", 15), ("int", 31)) if (largest or 0) < 2**bits), "array<double>"))
    held = whole.select("id", packed.alias("v"), F.lit(False).alias("asks"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    queries = whole.filter("asks").select("id", packed.alias("v"), "asks", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    dealt = held.unionByName(queries).repartition("shard").sortWithinPartitions("shard", "asks", "id", "v")
    of_shards = dealt.mapInArrow(lambda batches: _search(batches, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return of_shards.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
