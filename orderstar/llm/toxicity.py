"""Toxicity: a weighted lexicon matched by an Aho-Corasick automaton.

Before matching, texts are folded: lower case, accents off, look-alike
letters of other scripts and digits in letters' places turned into plain
letters, everything else into blanks. Terms match at the start of a word, so
one term covers the inflections of its stem; a term that ends in a blank
matches the whole word only, as a short one begins many others. Terms,
weights and exceptions are learned from labelled documents: an exception is a
word or pair of words that holds a toxic term, yet stands in clean documents.
Words inside an exception do not count.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.storage import from_texts, sample_per_class, written
from orderstar.llm.textarrays import batch_of, code_points, slices, table, texts_of, words

# Cyrillic and Greek letters that look like the Latin ones below them, and digits and signs put in letters' places.
LOOK_ALIKES = (
    "авеікмнорстухѕјԁԛԝαβεικνορτυχγ0134578@$",
    "abeikmhopctyxsjdqwabeikvoptuxyoieastbas",
)
TERM_LENGTHS = (4, 5, 6, 7, 8)


@lru_cache(maxsize=None)
def _folding() -> np.ndarray:
    out = np.full(0x110000, 32, np.uint32)
    letters = np.flatnonzero(table("isalnum"))
    out[letters] = letters
    for i in letters[letters < 0x3000].tolist():
        plain = unicodedata.normalize("NFKD", chr(i).lower())[0]
        out[i] = ord(plain) if plain.isalnum() else 32
    for seen, meant in zip(*LOOK_ALIKES, strict=True):
        out[[ord(seen), ord(seen.upper()[0])]] = ord(meant)
    return out


def fold(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Folded code points of ``texts``, each behind a blank, and where each begins."""
    codes, bounds = code_points([" " + t for t in texts])
    return _folding()[codes], bounds


def _string(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded terms, and the weight per word from which a text counts as toxic."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    cut: float = 1.0


@lru_cache(maxsize=4)
def _automaton(terms: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in terms:
        found.add_word(" " + term, (len(term) + 1, weight))
    for phrase in exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 2, -1.0))
    found.make_automaton()
    return found


def weigh(texts: list[str], lexicon: Lexicon) -> np.ndarray:
    """Weight of the toxic words of each text, normalised by the logarithm of its length in words.

    A word counts once, with the greatest weight of the terms that begin it.
    """
    codes, bounds = fold(texts)
    owner = words(codes, bounds)[2]
    total = np.zeros(len(texts))
    if len(codes) and (lexicon.weights or lexicon.exceptions):
        hits: dict[int, float] = {}
        spared = []
        for end, (size, weight) in _automaton(tuple(lexicon.weights.items()), lexicon.exceptions).iter(_string(codes) + " "):
            start = end - size + 1
            if weight < 0:
                spared.append((start, end))
            else:
                hits[start] = max(weight, hits.get(start, 0.0))
        for start, end in spared:
            for at in range(start, end):  # the blank at the end begins the next word
                hits.pop(at, None)
        at = np.fromiter(hits, np.int64, len(hits))
        total = np.bincount(np.searchsorted(bounds, at, "right") - 1, np.fromiter(hits.values(), float, len(hits)), len(texts))
    return total / np.log(np.e + np.bincount(owner, minlength=len(texts)) / 100)


def _unlike(toxic: Column, n: Column, share: float, tried: int) -> Column:
    """Whether chance is ruled out, for ``tried`` terms, if ``toxic`` of ``n`` documents are toxic where ``share`` is usual."""
    rate = toxic / n
    part = lambda p, q: F.when(p > 0, p * F.log(p / q)).otherwise(0.0)
    return n * (part(rate, F.lit(max(share, 1e-9))) + part(1 - rate, F.lit(max(1 - share, 1e-9)))) > float(np.log(max(tried, 1)) + 3)


def _counts(rows: DataFrame, text_col: str, terms_of: Callable[[str], set[str]]) -> DataFrame:
    """(term, toxic, clean): in how many documents of either class each term of a folded text occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in slices(batches, text_col):
            for text, label in zip(texts_of(batch, text_col), batch.column("label").to_pylist()):
                seen[label].update(terms_of(_string(fold([text])[0])))
        terms = list(seen[0].keys() | seen[1].keys())
        yield batch_of([("term", pa.array(terms, pa.string())), ("toxic", np.array([seen[1][t] for t in terms], np.int64)), ("clean", np.array([seen[0][t] for t in terms], np.int64))])

    counted = rows.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return written(counted, "term-counts")


def _beginnings(text: str) -> set[str]:
    """What a lexicon can hold of a text: beginnings of its words, and whole words too short for one."""
    own = set(text.split())
    return {w + " " for w in own if len(w) < TERM_LENGTHS[0]} | {w[:n] for w in own for n in TERM_LENGTHS if len(w) >= n}


def _exceptions(rows: DataFrame, text_col: str, terms: frozenset[str]) -> tuple[str, ...]:
    """Words and pairs of words that hold a toxic term, but stand in clean documents far more often than such terms do."""

    def around(text: str) -> set[str]:
        said = ["", *text.split(), ""]
        hit = [i for i, w in enumerate(said) if w + " " in terms or any(w[:n] in terms for n in TERM_LENGTHS if len(w) >= n)]
        return {""} | {" ".join(said[a:b]).strip() for i in hit for a, b in ((i - 1, i + 1), (i, i + 1), (i, i + 2))} if hit else set()

    counted = _counts(rows, text_col, around)
    whole = counted.filter("term = ''").first()  # documents with any toxic term
    if whole is None:
        return ()
    n, share = F.col("toxic") + F.col("clean"), whole["toxic"] / (whole["toxic"] + whole["clean"])
    harmless = (F.col("term") != "") & (F.col("toxic") < F.col("clean")) & _unlike(F.col("toxic"), n, share, counted.count())
    return tuple(sorted(r["term"] for r in counted.filter(harmless).collect()))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
          rows_per_class: int = 10_000) -> Lexicon:
    """Learn weights and the cut from at most about ``rows_per_class`` labelled documents of each class.

    Spark counts in how many toxic and clean documents each term occurs. Only
    terms that are in toxic documents too often for chance reach the driver,
    and so do the exceptions. Without labels of both classes the lexicon is
    empty, and every text scores 0.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label"))
    # The sample is bounded by rows_per_class, so every executor can hold it.
    sample = sample_per_class(known, "label", id_col, rows_per_class)
    rows = docs.select(id_col, text_col).join(F.broadcast(sample), id_col).select("label", "stands_for", text_col)
    classes = rows.groupBy("label").agg(F.count("*").alias("n"), F.max("stands_for").alias("stands_for")).collect()
    sizes = {r["label"]: r["n"] for r in classes}
    if len(sizes) < 2:
        return Lexicon({})
    counted = _counts(rows, text_col, _beginnings)
    toxic, clean = F.col("toxic"), F.col("clean")
    likely = counted.filter((toxic >= 3) & (toxic * sizes[0] > clean * 2 * sizes[1]))
    odds = F.log((toxic + 0.5) / (sizes[1] + 1)) - F.log((clean + 0.5) / (sizes[0] + 1))
    sure = _unlike(toxic, toxic + clean, sizes[1] / (sizes[0] + sizes[1]), 100 * likely.count())
    weights = {r["term"]: r["odds"] for r in likely.withColumn("odds", odds).filter(sure & (F.col("odds") > 2)).collect()}
    lexicon = Lexicon(weights, _exceptions(rows, text_col, frozenset(weights)))
    return Lexicon(weights, lexicon.exceptions, _cut(rows, lexicon, text_col, {r["label"]: r["stands_for"] for r in classes}))


def _cut(rows: DataFrame, lexicon: Lexicon, text_col: str, stands_for: dict[int, float]) -> float:
    """The weight that separates the classes with the fewest errors.

    An error counts for as many documents as the sampled one stands for.
    """

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            yield batch_of([("label", batch.column("label")), ("weight", weigh(texts_of(batch, text_col), lexicon))])

    # Bounded by the sample: grouped to hundredths, so only a few thousand rows.
    grouped = rows.mapInArrow(weighed, "label int, weight double").groupBy(F.round("weight", 2).alias("weight")).agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    found = sorted((r["weight"], r["toxic"] * stands_for[1], (r["n"] - r["toxic"]) * stands_for[0]) for r in grouped.collect())
    errors = best = sum(clean for _, _, clean in found)  # everything toxic
    cut = found[0][0] / 2
    for (weight, toxic, clean), after in zip(found, found[1:]):
        errors += toxic - clean
        if errors < best:
            best, cut = errors, (weight + after[0]) / 2
    return max(cut, 0.01)


def score(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``score``: 0 without toxic words, 0.5 at the learned cut, towards 1 above it.

    Null and empty texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def match(texts: list[str]) -> list:
        weight = weigh(texts, shared.value)
        return [weight / (weight + shared.value.cut)]

    return from_texts(docs, text_col, "score double", match)
