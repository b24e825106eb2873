"""Alignment of two tokenizers over the same texts, and how often their tokens meet.

The tokens of both are intervals of the text's bytes. Sorted by start, with a
running maximum of their ends, they fall into groups: a new one begins where a
start reaches the maximum, which is where both tokenizers have a boundary.
Every token of one is linked to every token of the other in its group.

Both tokenizers begin anew at a blank after another character, so a text is
aligned word by word, each different word once per worker. A vocabulary built
for one tokenizer can be carried over to the other by the links found most
often in the whole corpus, which are counted in blocks of documents first.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderstar.llm.storage import type_of, written
from orderstar.llm.textarrays import batch_of, slices, texts_of

_BLANK = "▁"  # how the second tokenizer writes a blank
_WORDS = re.compile(r"(?<=\S)(?= )")
_RUN = re.compile(r"\s ")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


def group_numbers(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The group of every interval: groups are as small as possible, and no interval crosses their bounds."""
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    opens = np.ones(len(order), bool)
    opens[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    return group


class _Rows:
    """A numpy array that grows at its end."""

    def __init__(self, kind: type):
        self._room, self.size = np.zeros(1 << 12, kind), 0

    def add(self, values: np.ndarray) -> None:
        need = self.size + len(values)
        if need > len(self._room):
            self._room = np.concatenate([self._room, np.zeros(need, self._room.dtype)])
        self._room[self.size : need] = values
        self.size = need

    @property
    def all(self) -> np.ndarray:
        return self._room[: self.size]


def _local(path: str) -> str:
    return path if os.path.exists(path) else SparkFiles.get(os.path.basename(path))


class WordLinks:
    """Tokens, groups and links of every word seen so far.

    A word here is what follows a blank up to the next one that stands after
    a character other than white space. Pairs of token ids are numbered in the
    order of their first link.
    """

    def __init__(self, a_file: str, b_file: str, kept: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self._a = Tokenizer.from_file(_local(a_file))
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=_local(b_file))
        # The bytes behind the letters of a byte-level vocabulary: printable ones stand for themselves, the others follow from 256.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
        vocabulary = self._a.get_vocab()
        self._a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self._a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        pieces = map(self._b.id_to_piece, range(self._b.get_piece_size()))
        self._b_bytes = [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace(_BLANK, " ").encode() for p in pieces]
        self._a_size, self._b_size = (np.array([len(t) for t in table], np.int64) for table in (self._a_bytes, self._b_bytes))
        self._kept = kept
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = [_Rows(np.int64) for _ in range(4)]  # tokens of either side, groups, links of each word
        self.ends, self.pairs, self.times = _Rows(np.int64), _Rows(np.int64), _Rows(np.int64)  # links of each word
        self.ends.add(np.zeros(1, np.int64))
        self.numbers: dict[int, int] = {}

    @property
    def full(self) -> bool:
        return len(self.known) > self._kept

    def split(self, text: str) -> list[str]:
        """The words of a blank and ``text``, without the blank before each."""
        if text[0] == " " or _RUN.search(text):
            return [w[1:] for w in _WORDS.split(" " + text)]
        return text.split(" ")

    def learn(self, words: list[str]) -> None:
        """Align new words. A word whose tokens do not give back its bytes gets none (and one link of -1)."""
        if words:
            # White space at the end of a word would join the next blank, so such words are encoded alone.
            inner = [w for w in words if w and not w[-1].isspace()]
            alone = [w for w in words if not w or w[-1].isspace()]
            if not self._align(inner + alone, [*(["".join(f" {w}" for w in inner)] if inner else []), *(f" {w}" for w in alone)]):
                for word in words:
                    if not self._align([word], [f" {word}"]):
                        self._add([word], [""], *(np.full(1, -1, np.int64) for _ in range(4)), np.zeros(1, np.int64), *(np.zeros(0, np.int64) for _ in range(2)))

    def _add(self, words: list[str], groups: list[str], a: np.ndarray, b: np.ndarray, n: np.ndarray, links: np.ndarray, found: np.ndarray, codes: np.ndarray, times: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.groups += groups
        for rows, values in zip(self.sizes, (a, b, n, links)):
            rows.add(values)
        self.ends.add(np.cumsum(found) + self.pairs.size)
        numbers = self.numbers
        self.pairs.add(np.fromiter((numbers.setdefault(c, len(numbers)) for c in codes.tolist()), np.int64, len(codes)))
        self.times.add(times)

    def _align(self, words: list[str], texts: list[str]) -> bool:
        a = np.concatenate([np.array(e.ids, np.int64) for e in self._a.encode_batch_fast(texts, add_special_tokens=False)])
        # No blank is put before an empty text, so a blank alone is looked up.
        found = self._b.encode([t[1:] for t in texts], num_threads=1)
        b = np.concatenate([np.array(i if t != " " else [self._b.piece_to_id(_BLANK)], np.int64) for t, i in zip(texts, found)])
        whole = "".join(texts).encode()
        if any(b"".join(map(table.__getitem__, ids.tolist())) != whole for table, ids in ((self._a_bytes, a), (self._b_bytes, b))):
            return False
        bounds = np.cumsum([0, *(len(w.encode()) + 1 for w in words)])
        size = np.concatenate([self._a_size[a], self._b_size[b]])
        end = np.concatenate([np.cumsum(size[: len(a)]), np.cumsum(size[len(a) :])])
        group = group_numbers(end - size, end)
        ids, side = np.concatenate([a, b]), np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((end, side, group))
        group, side, ids, start = group[order], side[order], ids[order], (end - size)[order]
        opens = np.append(True, group[1:] != group[:-1])
        word = np.searchsorted(bounds, start[opens], "right") - 1  # of each group
        between = np.where(opens, np.where(np.append(True, word[1:] != word[:-1])[group], 3, 2), np.append(0, side[1:] != side[:-1]))
        marks = np.array([",", "|", ";", "\n"])[between].tolist()
        text = "".join(x for pair in zip(marks, map(str, ids.tolist())) for x in pair)

        # Different ids of each side in each group, with how often they occur there; then all pairs of both sides.
        code, times = np.unique((2 * group + side) << 32 | ids, return_counts=True)
        part, ids = code >> 32, code & 0xFFFFFFFF
        first = np.searchsorted(part, np.arange(2 * len(word) + 1))
        left = np.flatnonzero(part % 2 == 0)
        partners = (first[part[left] + 2] - first[part[left] + 1])
        right = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners) + np.repeat(first[part[left] + 1], partners)
        left = np.repeat(left, partners)
        times, of = times[left] * times[right], word[part[left] // 2]
        n = len(words)
        count = [np.bincount(word[group[side == s]], minlength=n) for s in (0, 1)]
        links = np.bincount(of, times, n).astype(np.int64)
        self._add(words, text[1:].split("\n"), *count, np.bincount(word, minlength=n), links, np.bincount(of, minlength=n), ids[left] << 32 | ids[right], times)
        return True


@lru_cache(maxsize=1)
def _links(a_file: str, b_file: str) -> WordLinks:
    return WordLinks(a_file, b_file)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sum of the values of each."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[starts], np.add.reduceat(values[order], starts) if len(starts) else values


def align(
    docs: DataFrame, a_file: str, b_file: str, groups: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Aligned documents and counted pairs of token ids, as two stored tables.

    ``a_file`` is a byte-level BPE for the tokenizers library, ``b_file`` a
    sentencepiece model; a blank is put before every text, as the latter does.

    Documents: block, id, n_a and n_b (tokens), n_groups, n_links, groups, and
    packed links (numbers, times). ``groups`` reads like ``5,6|7;8|9,2``: ids of
    either side, group by group. It takes more room than the texts, so the
    argument of that name can be an expression on it that is stored instead.
    Pairs: block, number, a, b, n (the documents of the block that link them).

    Texts that are null or empty, or that the tokens do not give back byte for
    byte, have no tokens. Every row is a document, also if ids repeat.
    """
    fields = f"block long, _id {type_of(docs, id_col)}, n_a long, n_b long, n_groups long, n_links long, groups string, numbers binary, times binary, number long, pair long, n long"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, block, seen = _links(a_file, b_file), TaskContext.get().partitionId() << 32, np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            number = np.flatnonzero(seen)
            codes = np.fromiter(links.numbers, np.int64, len(links.numbers))
            empty = {"_id": id_type, "groups": pa.string(), "numbers": pa.binary(), "times": pa.binary()}
            made = {"block": np.full(len(number), block), "number": number, "pair": codes[number], "n": seen[number]}
            names = [f.split()[0] for f in fields.split(", ")]
            return batch_of([(c, made[c] if c in made else pa.nulls(len(number), empty.get(c, pa.int64()))) for c in names])

        for batch in slices(batches, text_col):
            id_type, n = batch.column(id_col).type, batch.num_rows
            if links.full:
                if seen.any():
                    yield counted()
                links.clear()
                block, seen = block + 1, np.zeros(0, np.int64)
            words = [links.split(t) if t and _BLANK not in t else [] for t in texts_of(batch, text_col)]
            links.learn(list(set().union(*words).difference(links.known)))
            at = np.cumsum([0, *map(len, words)])
            word = np.fromiter((links.known[w] for text in words for w in text), np.int64, at[-1])
            doc = np.repeat(np.arange(n), np.diff(at))
            lost = np.bincount(doc, links.sizes[0].all[word] < 0, n) > 0
            groups = ["" if gone else ";".join(map(links.groups.__getitem__, word[s:e].tolist())) for gone, s, e in zip(lost.tolist(), at, at[1:])]
            word, doc = word[~lost[doc]], doc[~lost[doc]]
            sizes = [np.bincount(doc, rows.all[word], n).astype(np.int64) for rows in links.sizes]

            # Different words of each document with their number, then different pairs.
            key, often = _summed(doc << 32 | word, np.ones(len(word), np.int64))
            word, begin = key & 0xFFFFFFFF, links.ends.all[key & 0xFFFFFFFF]
            some = links.ends.all[word + 1] - begin
            link = np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some) + np.repeat(begin, some)
            key, often = _summed(np.repeat(key >> 32, some) << 32 | links.pairs.all[link], np.repeat(often, some) * links.times.all[link])
            number = key & 0xFFFFFFFF
            held = np.bincount(number, minlength=max(len(seen), len(links.numbers)))
            held[: len(seen)] += seen
            seen = held
            cuts = pa.py_buffer((4 * np.searchsorted(key >> 32, np.arange(n + 1))).astype(np.int32))
            packed = [pa.Array.from_buffers(pa.binary(), n, [None, cuts, pa.py_buffer(values.astype("<u4"))]) for values in (number, often)]
            none = pa.nulls(n, pa.int64())
            yield batch_of([
                ("block", np.full(n, block)), ("_id", batch.column(id_col)), *zip(("n_a", "n_b", "n_groups", "n_links"), sizes), ("groups", pa.array(groups, pa.string())),
                ("numbers", packed[0]), ("times", packed[1]), ("number", none), ("pair", none), ("n", none),
            ])
        if seen.any():
            yield counted()

    found = docs.select(id_col, text_col).mapInArrow(scan, fields)
    if groups is not None:
        found = found.withColumn("groups", groups)
    kind = F.when(F.col("pair").isNull(), "documents").otherwise("pairs")
    table = written(found.withColumn("kind", kind), "aligned", ["kind"])
    return (
        table.filter("kind = 'documents'").select("block", F.col("_id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "groups", "numbers", "times"),
        table.filter("kind = 'pairs'").select("block", "number", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "n"),
    )


def pair_counts(pairs: DataFrame) -> DataFrame:
    """(a, b, n, best): how many documents link two ids, and whether no other partner of ``a`` has more."""
    counts = written(pairs.groupBy("a", "b").agg(F.sum("n").alias("n")), "pair-counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def support(documents: DataFrame, pairs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Aligned documents with n_best and count_sum in place of their packed links.

    n_best counts the links of a document that are the most frequent of their
    first id in the whole corpus (ties included); count_sum adds up the number
    of documents that hold each link.
    """
    counted = pairs.drop("n").join(pair_counts(pairs), ["a", "b"]).select(F.col("block").alias("of"), "number", "n", "best")
    passed = [c for c in documents.columns if c not in ("block", "numbers", "times")]

    def add_up(rows: pa.Table, counted: pa.Table) -> pa.Table:
        number = counted.column("number").to_numpy()
        sums = np.zeros((2, int(number.max(initial=0)) + 1), np.int64)
        sums[0][number] = counted.column("best").to_numpy()
        sums[1][number] = counted.column("n").to_numpy()
        found = []
        for numbers, times in zip(rows.column("numbers"), rows.column("times")):
            found.append(sums[:, np.frombuffer(numbers.as_py(), "<u4")] @ np.frombuffer(times.as_py(), "<u4").astype(np.int64))
        made = np.array(found, np.int64).reshape(-1, 2)
        return rows.select(passed).append_column("n_best", pa.array(made[:, 0])).append_column("count_sum", pa.array(made[:, 1]))

    fields = ", ".join(f"`{c}` {type_of(documents, c)}" for c in passed)
    return documents.groupBy("block").cogroup(counted.groupBy("of")).applyInArrow(add_up, f"{fields}, n_best long, count_sum long")
