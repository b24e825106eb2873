"""Byte-level BPE encoding and decoding with tiktoken and a local file of ranks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from orderstar.llm.storage import from_texts

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 1 << 16


@lru_cache(maxsize=2)
def _encoding(ranks_file: str, pattern: str) -> tiktoken.Encoding:
    path = ranks_file if os.path.exists(ranks_file) else SparkFiles.get(os.path.basename(ranks_file))
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE) -> list[str]:
    """``text`` cut before blanks that follow a character other than white space.

    The pattern always starts a new match there, so the pieces encode to the
    same ids as the whole. A run without such a place stays in one piece.
    """
    out, start = [], 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        out.append(text[start:cut])
        start = cut
    return [*out, text[start:]]


def encode(docs: DataFrame, ranks_file: str, text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``docs`` without the text, with n_tokens and token_ids (little-endian unsigned 32-bit integers).

    Strings of special tokens are ordinary text. Null and empty texts have no
    tokens. Workers read ``ranks_file`` from their own disk, or the file of
    that name sent to them with SparkContext.addFile.
    """

    def ids_of(texts: list[str]) -> list:
        encoding = _encoding(ranks_file, pattern)
        ids = [np.concatenate([np.array(encoding.encode_ordinary(p), "<u4") for p in pieces(t)]) for t in texts]
        return [np.array([len(i) for i in ids], np.int64), pa.array([i.tobytes() for i in ids], pa.binary())]

    return from_texts(docs, text_col, "n_tokens long, token_ids binary", ids_of)


def decode(encoded: DataFrame, ranks_file: str, ids_col: str = "token_ids", pattern: str = PATTERN) -> DataFrame:
    """``encoded`` without the ids, with text_bytes, the raw bytes they stand for.

    Bytes, not text: ids cut at any place may end inside a character. Null
    ids decode to no bytes.
    """

    def bytes_of(packed: list[bytes]) -> list:
        encoding = _encoding(ranks_file, pattern)
        return [pa.array([encoding.decode_bytes(np.frombuffer(p or b"", "<u4").tolist()) for p in packed], pa.binary())]

    return from_texts(encoded, ids_col, "text_bytes binary", bytes_of)
