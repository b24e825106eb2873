"""Text quality: histogram gradient-boosted trees over document statistics.

The trees are fitted by Spark's GBTClassifier, which bins every feature into
histograms, on a bounded sample of labelled documents. They are then
flattened into arrays, so that a task walks all its documents down a tree at
once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.storage import from_texts, sample_per_class, written
from orderstar.llm.textarrays import RunHashes, batch_of, code_points, slices, table, texts_of, totals, words

STATISTICS = (
    "log_chars", "word_length", "letters", "digits", "upper", "spaces", "symbols", "marks",
    "distinct_words", "top_word", "repeated_next", "line_length", "short_words", "symbol_words",
)
GOOD = 0.7  # the score from which a text counts as good
_DEPTH = 4


def statistics(texts: list[str]) -> np.ndarray:
    """One row of STATISTICS per text: lengths, and shares between 0 and 1. Empty texts get zeros."""
    codes, bounds = code_points(texts)
    n = np.maximum(np.diff(bounds), 1)
    letter, digit, space = (table(k)[codes] for k in ("isalpha", "isdigit", "isspace"))
    mark = np.isin(codes, np.frombuffer(".,;:!?'\"-()".encode("utf-32-le"), np.uint32))
    symbol = ~(letter | digit | space | mark)
    share = lambda flags: totals(flags, bounds) / n
    start, end, row = words(codes, bounds)
    count = np.bincount(row, minlength=len(texts))
    per_word = lambda values: np.bincount(row, values, len(texts)) / np.maximum(count, 1)
    hashes = RunHashes(codes)(start, end)
    order = np.lexsort((hashes, row))
    ranked, owner = hashes[order], row[order]
    new = np.append(True, (ranked[1:] != ranked[:-1]) | (owner[1:] != owner[:-1]))[: len(order)]
    at = np.flatnonzero(new)
    top = np.zeros(len(texts))
    np.maximum.at(top, owner[at], np.diff(np.append(at, len(order))))
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))[: len(row)]
    odd = np.append(0, np.cumsum(symbol))
    return np.column_stack([
        np.log1p(np.diff(bounds)), per_word(end - start), share(letter), share(digit), share(table("isupper")[codes]),
        share(space), share(symbol), share(mark), np.bincount(owner[at], minlength=len(texts)) / np.maximum(count, 1),
        top / np.maximum(count, 1), per_word(again), np.log1p(n / (1 + totals(codes == 10, bounds))),
        per_word(end - start <= 2), per_word(odd[end] > odd[start]),
    ])


@dataclass(frozen=True)
class Trees:
    """Trees as arrays: node i of tree t tests feature[t, i] <= threshold[t, i] and goes on to left or right."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  # of leaves, times the tree's weight

    def probability(self, x: np.ndarray) -> np.ndarray:
        margin = np.zeros(len(x))
        for f, t, left, right, value in zip(self.feature, self.threshold, self.left, self.right, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(_DEPTH):  # a leaf leads to itself
                node = np.where(x[np.arange(len(x)), f[node]] <= t[node], left[node], right[node])
            margin += value[node]
        return 1 / (1 + np.exp(-2 * margin))


def _flat(model) -> Trees:
    rows = []
    for tree, weight in zip(model.trees, model.treeWeights):
        nodes, todo = [], [tree._call_java("rootNode")]
        while todo:  # breadth first: children follow their parent
            node = todo.pop(0)
            k, inner = len(nodes), node.subtreeDepth() > 0
            if inner:
                nodes.append([node.split().featureIndex(), node.split().threshold(), k + len(todo) + 1, k + len(todo) + 2, 0.0])
                todo += [node.leftChild(), node.rightChild()]
            else:
                nodes.append([0, 0.0, k, k, node.prediction() * weight])
        rows.append(nodes + [[0, 0.0, 0, 0, 0.0]] * (2 ** (_DEPTH + 1) - 1 - len(nodes)))
    flat = np.array(rows, float)
    return Trees(*(flat[:, :, i].astype(np.int64) if i in (0, 2, 3) else flat[:, :, i] for i in range(5)))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
          rows_per_class: int = 10_000, trees: int = 20) -> Trees | None:
    """Fit on at most about ``rows_per_class`` labelled documents of each class (0 and 1).

    Documents of a thinned class weigh more, so that scores are probabilities
    among all labelled documents, however many of them are used.
    Other labels are left out. Without both classes there is nothing to learn:
    the result is None.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            yield batch_of([("label", batch.column("label")), ("stands_for", batch.column("stands_for")), ("x", pa.array(list(statistics(texts_of(batch, text_col))), pa.list_(pa.float64())))])

    known = labels.filter(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("double").alias("label"))
    # The sample is bounded by rows_per_class, so every executor can hold it.
    sample = F.broadcast(sample_per_class(known, "label", id_col, rows_per_class))
    rows = docs.select(id_col, text_col).join(sample, id_col).select("label", "stands_for", text_col)
    measured = written(rows.mapInArrow(measure, "label double, stands_for double, x array<double>"), "quality-sample")
    if measured.select("label").distinct().count() < 2:
        return None
    boosting = GBTClassifier(featuresCol="features", labelCol="label", weightCol="stands_for", maxIter=trees, maxDepth=_DEPTH, maxBins=64, stepSize=0.3, seed=7)
    return _flat(boosting.fit(measured.select("label", "stands_for", array_to_vector("x").alias("features")).coalesce(4)))


def score(docs: DataFrame, trees: Trees | None, text_col: str = "text", score_col: str = "score", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``score_col``, the probability of label 1 (0.5 if nothing was learned).

    Null and empty texts are scored by their zero statistics. The text is
    left out unless ``keep_text`` is set.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def walk(texts: list[str]) -> list:
        return [np.full(len(texts), 0.5) if shared.value is None else shared.value.probability(statistics(texts))]

    return from_texts(docs, text_col, f"`{score_col}` double", walk, keep_text)
