"""Numpy helpers that hash the words of many texts at once.

Texts are joined into one byte buffer in which every separator is a space, so
words are runs of non-space bytes.  A word's hash is a polynomial of its bytes
modulo 2**64, read off one running sum, then mixed; equal words always get
equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
PIECE = 1 << 18  # bytes hashed at a time
GROUP = 2 << 20  # bytes of text handled together

_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept for the next call."""
    found = _tables.get(base)
    if found is None or len(found) < n:
        found = np.full(max(n, PIECE + 4096), base, np.uint64)
        found[0] = 1
        found = _tables[base] = np.cumprod(found, dtype=np.uint64)
    return found[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that their order looks random."""
    h = values.astype(np.uint64)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def groups(sizes: list[int], limit: int = GROUP) -> Iterator[tuple[int, int]]:
    """Index ranges whose sizes add up to at most ``limit``; a larger text stands alone."""
    lo = total = 0
    for i, size in enumerate(sizes):
        if i > lo and total + size > limit:
            yield lo, i
            lo, total = i, 0
        total += size
    if lo < len(sizes):
        yield lo, len(sizes)


def text_groups(texts: pa.Array, limit: int = GROUP) -> Iterator[tuple[int, int, list[bytes]]]:
    """Ranges of a column with their texts as bytes (null: empty), one group of ``limit`` bytes at a time."""
    data = texts.cast(pa.binary())
    for lo, hi in groups(pc.fill_null(pc.binary_length(data), 0).to_pylist(), limit):
        yield lo, hi, [t or b"" for t in data.slice(lo, hi - lo).to_pylist()]


def _pieces(data: bytes) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE bytes that end at a space (or where a longer word ends)."""
    lo = 0
    while lo < len(data):
        hi = data.find(b" ", lo + PIECE)
        hi = len(data) if hi < 0 else hi
        yield lo, hi
        lo = hi


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, in order, and where each text's words start.

    The texts must have spaces as their only separators.  The second array has
    one entry more than there are texts, so text ``i`` has the words
    ``bounds[i]:bounds[i + 1]``.
    """
    data = b" ".join(texts)
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in _pieces(data):
        codes = np.frombuffer(data, np.uint8, hi - lo, lo)
        inside = np.zeros(len(codes) + 2, np.int8)
        inside[1:-1] = codes != 32
        edges = np.flatnonzero(np.diff(inside))
        begin, end = edges[::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(codes)), out=sums[1:])
        hashes.append(mix((sums[end] - sums[begin]) * _powers(INVERSE, len(codes) + 1)[begin]))
        starts.append(begin + lo)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    bounds = np.append(0, np.cumsum(sizes + 1))
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; fewer words make one shorter run."""
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + words[k : k + n]
    return mix(out)
