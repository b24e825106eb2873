"""The registered text queries over a small folder of tables, against plain Python versions."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from orderstar.llm import bpe, queries
from tests.llm.test_text_operators import prose


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents():
    """Made-up texts: two languages, junk, an insult ("grobz"), shared lines, and odd rows."""
    rows = []
    for i in range(240):
        text = prose(i, 40) if i % 2 else prose(i, 40).replace("a", "ø")
        text += (" grobz" if i % 5 == 0 else "") + ("\n  SHARED line \t\n" if i % 9 == 0 else "") + (" ### $$$ |||" * 40 if i % 7 == 0 else "")
        rows.append((i, text, "en" if i % 2 else "da"))
    return [*rows, (300, None, None), (301, "", "en"), (302, " \n\n1 2", None), (303, "é😀 " * 900, "xx"), (304, rows[1][1], "en")]


@pytest.fixture(scope="module")
def base(spark, documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(documents, "doc_id long, text string, lang string")
    # Further columns named like those that operators add.
    docs.withColumns({c: F.lit("x") for c in ("score", "n_lines", "n_dropped", "n_removed", "lang_pred", "n_tokens")}).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 7 > 0), int(i % 5 == 0)) for i in range(240)] + [(301, None, 2), (302, 5, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def held_out(i: int, modulus: int, remainder: int) -> bool:
    return zlib.crc32(str(i).encode()) % modulus == remainder


def test_predictions_of_held_out_documents(spark, base, documents):
    languages = {r.doc_id: r for r in queries.document_languages(spark, base).collect()}
    toxic = {r.doc_id: r for r in queries.toxic_documents(spark, base).collect()}
    good = {r.doc_id: r for r in queries.document_quality(spark, base).collect()}
    for i, text, lang in documents:
        assert languages[i].held_out == toxic[i].held_out == held_out(i, 5, 0) and good[i].held_out == held_out(i, 4, 2)
        assert all(0 <= found[i].score <= 1 for found in (languages, toxic, good))
        assert (toxic[i].predicted, good[i].predicted) == (toxic[i].score >= 0.5, good[i].score >= 0.7)
        if i < 240:
            assert (languages[i].lang_pred, toxic[i].predicted, good[i].predicted) == (lang, i % 5 == 0, i % 7 > 0), i
    assert [languages[i].lang_pred for i in (300, 301, 302)] == ["und"] * 3


def test_token_digests(spark, base, documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {i: plain.encode_ordinary(text or "") for i, text, _ in documents}
    expected = {(i, len(ids[i]), sha(np.array(ids[i], "<u4").tobytes()), sha(text or "")) for i, text, _ in documents}
    assert {tuple(r) for r in queries.token_round_trip(spark, base).collect()} == expected


def test_lines_of_many_documents(spark, base, documents):
    upper = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    keys = {i: [line.strip(" \t\n\x0b\f\r").translate(upper) for line in (text or "").split("\n")] for i, text, _ in documents}
    count = Counter(key for own in keys.values() for key in set(own) if key)
    expected = set()
    for i, text, _ in documents:
        kept = [line for line, key in zip((text or "").split("\n"), keys[i]) if count[key] < 10]
        expected.add((i, len(keys[i]), len(keys[i]) - len(kept), sha("\n".join(kept))))
    assert sum(r[2] for r in expected) > 20
    assert {tuple(r) for r in queries.without_repeated_lines(spark, base).collect()} == expected


def test_edited_texts(spark, base, documents):
    order = sorted(documents, reverse=True, key=lambda d: d[0])
    after = {order[k][0]: order[(k + 1) % len(order)][1] or "" for k in range(len(order))}
    found = {r.doc_id: r for r in queries.fingerprint_edits(spark, base).collect()}
    for i, text, _ in documents:
        text = text or ""
        cut = len(text) // 3
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), sha(text[: len(text) - cut] + after[i][:cut]))
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1
    assert found[1].fingerprint == found[304].fingerprint != found[3].fingerprint
