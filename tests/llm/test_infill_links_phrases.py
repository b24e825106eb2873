"""Fill-in-the-middle, tokenizer alignment and phrase search against plain Python versions, through their queries."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderstar.llm import alignment, infill, phrases, queries

# Made-up texts with odd white space, marks, strings of special tokens and letters of several scripts.
PARTS = ["a", "B", " ", "  ", "\n", "\t", "é", "😀", "▁", "'s", "x" * 40, "\x00", "　", "12", "...", "<s>", "<P>", "the", "\x1c", "中文", "$1\\"]
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    made = [(i, "".join(pick.choice(PARTS) for _ in range(pick.randrange(14)))) for i in range(400)]
    return [*made, (500, None), (501, "x" * 70_000), (502, "One two, three! " * 9_000), (None, "the end"), (3, "the"), (3, "the")]


@pytest.fixture(scope="module")
def base(spark, rows, tmp_path_factory):
    """A folder of documents with columns named like some of the library's own, and a benchmark with short and empty items."""
    folder = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n": F.lit("n"), "groups": F.lit(1), "shard": F.lit(1), "row": F.lit(None).cast("int")}).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items(), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def items():
    return [(10, "three one TWO three one two three one two, three one"), (9, "THE"), (8, "the"), (7, None), (6, " .. "), (5, "the end"), (4, "never seen here"), (5, "the end")]


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def infilled(i, text):
    text = text or ""
    h = [int(sha(f"1:{'' if i is None else i}")[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or "<P>" in text or h[2] % 100 >= 90:
        return (i, len(text), "plain", None, None, sha(text), sha(text))
    spm = h[3] % 100 < 20
    made = f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}" if spm else f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
    return (i, len(text), "spm" if spm else "psm", a, b - a, sha(made), sha(text))


def test_infill_examples(spark, base, rows, nothing):
    found = Counter(tuple(r) for r in queries.infill_examples(spark, base).collect())
    assert found == Counter(infilled(*r) for r in rows)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    assert infill.rearrange(nothing).count() == 0


def test_infill_in_words_with_other_marks(spark):
    rows = spark.createDataFrame([(i, f"one  two three {i} ") for i in range(50)], "doc_id long, text string")
    marks = ("$0|", "\\suffix|", "[middle]")
    made = infill.rearrange(rows, unit=r"\S++\s*+|\s++", marks=marks, rate=100)
    both = made.withColumn("back", infill.restore(F.col("output"), F.col("form"), marks)).collect()
    assert {r.back for r in both} == {f"one  two three {i} " for i in range(50)} and {r.n for r in both} == {4}
    assert all(re.match(r"(\$0\||\\suffix\|)((one|two|three|\d+) |\\|\[|\$|$)", r.output) for r in both)
    for bad in (("<P>", "<P>", "<M>"), ("aba", "x", "y"), ("<P", "P>", "x"), ("", "a", "b")):
        with pytest.raises(ValueError):
            infill.rearrange(rows, marks=bad)


def tokenizers():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def linked(rows):
    """The same digests from whole texts: groups end where both tokenizers have a boundary."""
    a_file, b_file = tokenizers()
    first, second = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    documents = []
    for i, text in rows:
        groups, whole = [], f" {text}"
        if text and "▁" not in text:
            code = first.encode(whole, add_special_tokens=False)
            ids = [code.ids, second.encode(text)]
            sizes = [
                [len(first.id_to_token(t)) for t in ids[0]],  # one letter a byte
                [1 if re.fullmatch("<0x..>", p) else len(p.replace("▁", " ").encode()) for p in map(second.id_to_piece, ids[1])],
            ]
            ends = [list(itertools.accumulate(s)) for s in sizes]
            cuts = sorted({*ends[0]} & {*ends[1]})
            assert cuts[-1] == len(whole.encode())
            at = [0, 0]
            for cut in cuts:
                group = []
                for side in (0, 1):
                    start = at[side]
                    while at[side] < len(ends[side]) and ends[side][at[side]] <= cut:
                        at[side] += 1
                    group.append(ids[side][start : at[side]])
                groups.append(group)
        documents.append((i, groups))
    count = Counter(pair for _, groups in documents for pair in {(a, b) for x, y in groups for a in x for b in y})
    best: dict = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    for i, groups in documents:
        links = [(a, b) for x, y in groups for a in x for b in y]
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (i, *(sum(len(g[s]) for g in groups) for s in (0, 1)), len(groups), len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links), sha(text) if text else "")


def test_tokenizer_links(spark, base, rows, nothing):
    assert Counter(tuple(r) for r in queries.tokenizer_links(spark, base).collect()) == Counter(linked(rows))
    assert alignment.support(*alignment.align(nothing, *tokenizers())).count() == 0


def test_words_are_forgotten_when_there_are_too_many(rows):
    few = alignment.WordLinks(*tokenizers(), kept=1)
    few.learn(["one", "two ", ""])
    assert few.full and [g.count("|") for g in few.groups] == [1, 2, 1]
    few.clear()
    assert not few.full and not few.numbers


def overlapping(rows, wanted, size=10):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    windows: dict = {}
    for item, text in wanted:
        words = WORDS.findall((text or "").translate(lower))
        for k in range(max(len(words) - size, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(item)
    for i, text in rows:
        words, hit, found = WORDS.findall((text or "").translate(lower)), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if words[k] == window[0] and tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        yield (i, len(words), len(hit), len(found), sha(",".join(sorted(map(str, found)))), bool(hit))


def test_benchmark_overlaps(spark, base, rows, nothing, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_PLACES", 1000)  # several shards
    expected = Counter(overlapping(rows, items()))
    assert sum(r[5] for r in expected) > 20
    assert Counter(tuple(r) for r in queries.benchmark_overlaps(spark, base).collect()) == expected
    wanted = spark.createDataFrame(items(), "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert phrases.overlaps(nothing, wanted).count() == 0
    assert phrases.overlaps(docs, wanted.limit(0)).filter("n_hit > 0 or size(items) > 0").count() == 0


def test_phrases_with_words_put_in_between(spark):
    said = {1: "we met an old red fox today", 2: "an old and very red fox", 3: "an old and very much too red fox", 4: "fox red old an", 5: "an old red an old red fox"}
    docs = spark.createDataFrame(list(said.items()), "doc_id long, text string")
    wanted = phrases.phrases(spark.createDataFrame([(1, "An old red fox")], "item_id long, text string"))
    for slop, expected in ((0, {(1, 2, 5), (5, 3, 6)}), (2, {(1, 2, 5), (2, 0, 5), (5, 3, 6)})):
        documents, postings = phrases.index(docs, wanted, slop)
        found = phrases.matches(postings, wanted, slop).join(documents, ["shard", "row"])
        assert {(r.doc_id, r["first"] - r.base, r["last"] - r.base) for r in found.collect()} == expected
