"""Similarity join of documents on word n-grams by chosen paths.

Documents with the same set of n-grams are copies and take part once. Each
set is embedded as minhash tokens. A run deals the sets to buckets by tokens
that a hash of the path chooses, about 1.25 per set and level, so that sets
of the target similarity share one bucket on average; buckets that are still
large are split again by further tokens, small ones are compared by brute
force. As a run may miss a pair, runs repeat until the target recall.

Comparing the minhash tokens of a bucket gives candidate links, whose
connected groups are then compared exactly, on all their n-grams and all
pairs. Only sums and one link per set leave a task, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.components import components
from orderstar.llm.storage import from_texts, written
from orderstar.llm.textarrays import RunHashes, batch_of, code_points, mix, words

NGRAM, SIMILARITY, RECALL = 5, 0.8, 0.99
TOKENS = 64
BUCKET, DEPTH = 64, 3
BLOCK = 512


def ngrams(texts: list[str], n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the word n-grams of each text, and where each text's begin.

    Words are separated by white space. A text of fewer than ``n`` words has
    one n-gram, all of its words; a text without words has none.
    """
    codes, bounds = code_points(texts)
    start, end, row = words(codes, bounds)
    count = np.bincount(row, minlength=len(texts))
    first = np.cumsum(count) - count
    last = np.repeat(first + count, count)
    here = np.arange(len(start))
    begins = (here + n <= last) | (here == first[row])
    at = here[begins]
    value = RunHashes(RunHashes(codes)(start, end))(at, np.minimum(at + n, last[begins]))
    order = np.lexsort((value, row[at]))
    value, owner = value[order], row[at][order]
    new = np.append(True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1]))[: len(value)]
    value, owner = value[new], owner[new]
    return value, np.searchsorted(owner, np.arange(len(texts) + 1))


def _set_hash(value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash per set of n-grams, from the sum of its members (0 for the empty set)."""
    sums = np.append(np.uint64(0), np.cumsum(mix(value)))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]])


def _sketch(texts: list[str], n: int) -> list:
    """The hash of each text's set of n-grams (null without words), and its packed minhash tokens."""
    value, bounds = ngrams(texts, n)
    some = np.diff(bounds) > 0
    tokens = np.zeros((len(texts), TOKENS), "<u4")
    if some.any():
        for i, key in enumerate(mix(np.arange(1, TOKENS + 1, dtype=np.uint64))):
            tokens[some, i] = np.minimum.reduceat((value ^ key) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32), bounds[:-1][some])
    return [pa.array(_set_hash(value, bounds).view(np.int64), mask=~some), pa.array([row.tobytes() for row in tokens], pa.binary())]


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, TOKENS)


def _next_paths(path: np.ndarray, tokens: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, longer path) for every token that its path chooses: 1 / similarity per set on average."""
    row, paths = [], []
    for i in range(TOKENS):
        value = mix(path ^ mix(tokens[:, i] + np.uint64(i << 32)))
        chosen = np.flatnonzero(value < np.uint64(2**64 / (similarity * TOKENS)))
        row.append(chosen)
        paths.append(mix(value[chosen] + np.uint64(1)))
    return np.concatenate(row), np.concatenate(paths)


def _runs(similarity: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``, if all its buckets were split to the end."""
    met = 1.0
    for _ in range(DEPTH):
        met = 1 - math.exp(-met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _together(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Batches sorted by ``key``, cut so that rows of equal key stay together."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        whole = batch if held is None else pa.concat_batches([held, batch])
        keys = whole.column(key).to_numpy(zero_copy_only=False)
        last = int(np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[-1])
        if last:
            yield whole.slice(0, last)
        held = whole.slice(last)
    if held is not None:
        yield held


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first row that each of ``n`` rows is connected to by the pairs (a, b)."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _blocks(members: DataFrame, group: str) -> DataFrame:
    """``members`` dealt to tasks (_task) in which every pair of a group meets, at most two blocks in each.

    A group of any size is cut into blocks of about BLOCK rows by a hash of
    the node; _own is the row's block.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("_size")).filter("_size > 1")
    count = F.ceil(F.col("_size") / BLOCK).cast("int")
    dealt = members.join(sizes, group).withColumn("_own", F.pmod(F.xxhash64("node", F.lit("block")), count).cast("int")).withColumn("_other", F.explode(F.sequence(F.lit(0), count - 1)))
    task = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return dealt.withColumn("_task", task).drop("_size")


def _candidates(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (u, v) between sets of a bucket whose tokens agree nearly as often as the threshold asks.

    Four standard errors are allowed. The pairs stay in the task; each set
    gets one link to the first set that it is connected to.
    """
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / TOKENS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _together(batches, "_task"):
            task, tokens = batch.column("_task").to_numpy(), _tokens(batch.column("tokens"))
            a, b, at, step = [], [], np.arange(len(task)), 0
            while len(at):  # compare each row with the next, the one after it, and so on within its task
                step += 1
                at = at[at + step < len(task)]
                at = at[task[at] == task[at + step]]
                near = at[(tokens[at] == tokens[at + step]).mean(1) >= least]
                a.append(near)
                b.append(near + step)
            root = _roots(len(task), np.concatenate(a), np.concatenate(b))
            node, own = batch.column("node").to_numpy(), np.flatnonzero(root != np.arange(len(task)))
            yield batch_of([("u", node[own]), ("v", node[root[own]])])

    dealt = _blocks(buckets, "path").join(sets.select("node", "tokens"), "node").select("_task", "node", "tokens")
    return dealt.repartition("_task").sortWithinPartitions("_task").mapInArrow(compare, "u long, v long")


def _buckets(sets: DataFrame, similarity: float, runs: int) -> DataFrame:
    """(path, node): the buckets of all runs, those over BUCKET sets split again up to DEPTH times."""

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, node = _tokens(batch.column("tokens")), batch.column("node").to_numpy()
            for run in range(runs if len(node) else 0):
                row, path = _next_paths(np.full(len(node), run + 1, np.uint64), tokens, similarity)
                yield batch_of([("path", path.view(np.int64)), ("node", node[row])])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, path = _next_paths(batch.column("path").to_numpy().view(np.uint64), _tokens(batch.column("tokens")), similarity)
                yield batch_of([("path", path.view(np.int64)), ("node", batch.column("node").to_numpy()[row])])

    level, out = written(sets.select("node", "tokens").mapInArrow(start, "path long, node long"), "buckets"), []
    for depth in range(DEPTH):
        # Written, so that adaptive execution can split the buckets that hold very many sets.
        sizes = written(level.groupBy("path").agg(F.count("*").alias("n")).filter("n > 1"), "bucket-sizes")
        last = depth == DEPTH - 1
        out.append(level.join(sizes if last else sizes.filter(F.col("n") <= BUCKET), "path", "left_semi"))
        if not last:
            large = level.join(sizes.filter(F.col("n") > BUCKET), "path", "left_semi").join(sets.select("node", "tokens"), "node")
            level = written(large.select("path", "node", "tokens").mapInArrow(split, "path long, node long"), "buckets")
    found = out[0]
    for more in out[1:]:
        found = found.union(more)
    return found


def _exact(groups: DataFrame, docs: DataFrame, similarity: float, n: int, text_col: str) -> DataFrame:
    """(node, root, links) from comparing all pairs of each group on all their n-grams.

    links counts the documents of linked sets; root is one set that the node
    is connected to within the task.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _together(batches, "_task"):
            keys = batch.column("_task").to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                value, bounds = ngrams([t or "" for t in part.column(text_col).to_pylist()], n)
                node = part.column("node").to_numpy()
                # Rows that only share the id with the node's document have another set.
                own = np.flatnonzero(_set_hash(value, bounds).view(np.int64) == node)
                own = own[np.unique(node[own], return_index=True)[1]]
                yield from links(part.take(pa.array(own)), [value[bounds[i] : bounds[i + 1]] for i in own])

    def links(part: pa.RecordBatch, held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(held) < 2:
            return
        size = np.array([len(h) for h in held])
        row = np.repeat(np.arange(len(held)), size)
        _, term, count = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
        shared = count > 1  # only these can be in an intersection
        place = np.cumsum(shared) - 1
        row, term = row[shared[term]], place[term[shared[term]]]
        order, width = np.argsort(term, kind="stable"), max(1, (1 << 22) // len(held))
        row, term = row[order], term[order]
        common = np.zeros((len(held), len(held)))
        for first in range(0, int(shared.sum()), width):
            a, b = np.searchsorted(term, [first, first + width])
            chunk = np.zeros((len(held), min(width, int(shared.sum()) - first)), np.float32)
            chunk[row[a:b], term[a:b] - first] = 1
            common += chunk @ chunk.T
        similar = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-6
        np.fill_diagonal(similar, False)
        block, copies = part.column("_own").to_numpy(), part.column("copies").to_numpy()
        counted = similar if (block == block[0]).all() else similar & (block[:, None] != block[None, :])
        root = _roots(len(held), *np.nonzero(similar))
        node = part.column("node").to_numpy()
        yield batch_of([("node", node), ("root", node[root]), ("links", (counted @ copies).astype(np.int64))])

    dealt = _blocks(groups, "component")
    texts = docs.join(dealt, docs["_id"].eqNullSafe(dealt["id"])).select("_task", "node", "_own", "copies", text_col)
    return texts.repartition("_task").sortWithinPartitions("_task").mapInArrow(compare, "node long, root long, links long")


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, n: int = NGRAM, recall: float = RECALL,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, class_id, n_links) of every document.

    Two documents are linked if the Jaccard similarity of their sets of word
    n-grams is at least ``similarity``. class_id is the smallest id of all
    documents connected by links; n_links counts the documents linked to this
    one, copies included. A text without words has no links and its own id as
    class. Repeated rows are copies of each other. A pair at the threshold is
    found with probability ``recall`` or more, a more similar one likelier.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = written(from_texts(rows, "text", "node long, tokens binary", lambda texts: _sketch(texts, n)), "sketches")
    some = sketched.filter("node is not null")
    sets = written(some.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min("tokens").alias("tokens")), "sets")
    likely = components(_candidates(_buckets(sets, similarity, _runs(similarity, recall)), sets, similarity))
    groups = sets.select("node", "id", "copies").join(likely, "node")
    exact = written(_exact(groups, rows.withColumnRenamed("id", "_id"), similarity, n, "text"), "links")
    linked = components(exact.select(F.col("node").alias("u"), F.col("root").alias("v")))
    degree = exact.groupBy("node").agg(F.sum("links").alias("links"))
    each = sets.select("node", "id", "copies").join(linked, "node", "left").join(degree, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = each.groupBy("component").agg(F.min("id").alias("class_id"))
    found = each.join(classes, "component").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketched.select("id", "node").join(found, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
