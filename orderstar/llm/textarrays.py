"""Texts of Arrow batches as flat numpy arrays of code points.

Operators that look at every character work on one long array per slice of a
batch instead of one Python object per character or word. Slices hold about
half a million characters, so memory stays bounded whatever the batch size is; one
text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_CODES = 0x110000
_BASE = 0x9E3779B97F4A7C15


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, about ``size`` bytes of ``text`` at a time."""
    for batch in batches:
        if not batch.num_rows:
            continue
        length = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(length.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, text: str) -> list[str]:
    return [t or "" for t in batch.column(text).to_pylist()]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of ``texts`` in a row, and where each text starts (and the last ends)."""
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), bounds


@lru_cache(maxsize=None)
def table(kind: str) -> np.ndarray:
    """One flag per code point: whether str.<kind>() holds, e.g. isspace or isalpha."""
    test = getattr(str, kind)
    return np.fromiter((test(chr(i)) for i in range(_CODES)), bool, _CODES)


@lru_cache(maxsize=None)
def lower_case() -> np.ndarray:
    """The lower-case code point of every letter, and a blank for everything else."""
    out = np.full(_CODES, 32, np.uint32)
    for i in np.flatnonzero(table("isalpha")).tolist():
        out[i] = ord(chr(i).lower()[0])
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that any part of them is usable."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


class RunHashes:
    """Hashes of any run of characters in constant time, from prefix sums of a polynomial."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        powers = np.full(n + 1, _BASE, np.uint64)
        powers[0] = 1
        self._sums = np.zeros(n + 1, np.uint64)
        values = mix(codes.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:n]
        np.cumsum(values, out=self._sums[1:])
        back = np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        back[0] = 1
        self._back = np.cumprod(back)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts] + (ends - starts).astype(np.uint64))


def runs(solid: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of characters marked in ``solid``; no run crosses ``bounds``."""
    edges = bounds[bounds < len(solid)]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    first[edges] = solid[edges]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    inner = edges[edges > 0] - 1
    last[inner] = solid[inner]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(bounds, starts, "right") - 1


def words(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of characters other than white space."""
    return runs(~table("isspace")[codes], bounds)


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive ``bounds`` (0 where nothing lies between)."""
    sums = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def batch_of(schema: list[tuple[str, object]]) -> pa.RecordBatch:
    """An output batch from (column name, values) pairs."""
    return pa.RecordBatch.from_arrays(
        [v if isinstance(v, pa.Array) else pa.array(v) for _, v in schema], names=[n for n, _ in schema]
    )
