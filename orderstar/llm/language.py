"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of the training texts per language; the smoothed
log-probability matrix (buckets x languages, a few MB at most) is broadcast,
and each task sums the matrix rows of the n-grams that its texts contain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.storage import from_texts, sample_per_class
from orderstar.llm.textarrays import batch_of, code_points, lower_case, mix, slices, table, texts_of, totals

UNKNOWN = "und"
ORDERS = (1, 2, 3)


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, and the log-probability of every n-gram bucket in each."""

    languages: list[str]
    log_prob: np.ndarray  # (languages, buckets)


def _grams(texts: list[str], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, bucket) of each n-gram that holds a letter; which texts have a letter."""
    codes, bounds = code_points(texts)
    letters = totals(table("isalpha")[codes], bounds) > 0
    folded = lower_case()[codes].astype(np.uint64)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    rows, buckets = [], []
    for n in ORDERS:
        size = max(0, len(codes) - n + 1)
        value, any_letter = np.full(size, n, np.uint64), np.zeros(size, bool)
        for j in range(n):
            part = folded[j : j + size]
            value = value * np.uint64(0x110001) + part
            any_letter |= part != 32
        kept = any_letter & (row[:size] == row[n - 1 : n - 1 + size])
        rows.append(row[:size][kept])
        buckets.append((mix(value[kept]) >> np.uint64(64 - bits)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(buckets), letters


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          rows_per_language: int = 10_000, bits: int = 15) -> LanguageModel:
    """Fit on at most about ``rows_per_language`` documents of each language.

    Rows without a language or text are not used. The counts that reach the
    driver are bounded by languages x 2**bits.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in slices(batches, text_col):
            names = np.array(batch.column(lang_col).to_pylist(), object)
            row, bucket, _ = _grams(texts_of(batch, text_col), bits)
            for name in set(names):
                one = np.bincount(bucket[(names == name)[row]], minlength=1 << bits)
                seen[name] = seen.get(name, 0) + one
        for name, counts in seen.items():
            at = np.flatnonzero(counts)
            yield batch_of([(lang_col, [name] * len(at)), ("bucket", at), ("n", counts[at])])

    known = docs.select(id_col, text_col, F.col(lang_col).cast("string").alias(lang_col)).filter(F.col(text_col).isNotNull())
    sample = sample_per_class(known, lang_col, id_col, rows_per_language)
    counted = sample.select(text_col, lang_col).mapInArrow(count, f"`{lang_col}` string, bucket long, n long")
    found = counted.groupBy(lang_col, "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(found[lang_col]))
    counts = np.full((len(languages), 1 << bits), 0.5)
    counts[[languages.index(x) for x in found[lang_col]], found["bucket"].to_numpy(np.int64)] += found["n"].to_numpy(float)
    log_prob = np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, log_prob)


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with lang_pred and score, the probability of that language.

    A text that is null or has no letter gets ``und`` and score 0, as does
    every text if no language was learned. Ties go to the first language in
    alphabetical order.
    """
    shared, bits = docs.sparkSession.sparkContext.broadcast(model), int(model.log_prob.shape[1]).bit_length() - 1

    def best(texts: list[str]) -> list:
        known, n = shared.value, len(texts)
        row, bucket, letters = _grams(texts, bits)
        names, sure = np.full(n, UNKNOWN, object), np.zeros(n)
        if known.languages:
            like = np.column_stack([np.bincount(row, known.log_prob[k][bucket], n) for k in range(len(known.languages))])
            sure = np.where(letters, 1 / np.exp(like - like.max(1, keepdims=True)).sum(1), 0.0)
            names[letters] = np.array(known.languages, object)[like.argmax(1)[letters]]
        return [pa.array(names, pa.string()), sure]

    return from_texts(docs, text_col, "lang_pred string, score double", best)
