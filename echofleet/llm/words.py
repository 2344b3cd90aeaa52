"""Words of texts as 64-bit hashes, computed for whole Arrow batches at once.

All work is on UTF-8 bytes. A word rule says which bytes belong to words;
bytes from 0x80 on are parts of letters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTE = np.arange(256)
LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 0x20, _BYTE).astype(np.uint8)
#: Everything but blanks and control characters that count as white space.
NOT_SPACE = (_BYTE != 0x20) & ~((_BYTE >= 0x09) & (_BYTE <= 0x0D))
#: Digits, lower-case letters and all characters beyond ASCII.
ALPHANUMERIC = ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80)

_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


@dataclass
class Words:
    """Words of consecutive rows: ``bounds[i]:bounds[i + 1]`` are those of row ``first + i``."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(max(n, _PIECE), base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = (tables[0], tables[1])
    return _powers


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte span, from running sums over pieces of the data."""
    out, a = np.empty(len(starts), np.uint64), 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + _PIECE, "right")))
        lo, hi = int(starts[a]), int(ends[b - 1])
        up, down = _power_tables(hi - lo)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum((data[lo:hi].astype(np.uint64) + np.uint64(1)) * up[: hi - lo], out=sums[1:])
        s = starts[a:b] - lo
        out[a:b] = (sums[ends[a:b] - lo] - sums[s]) * down[s]
        a = b
    return mix(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; null is empty."""
    column = column.fill_null("").cast(pa.large_binary())
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(buffers[2] or b"", np.uint8), offsets


def row_groups(offsets: np.ndarray, size: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows with about ``size`` bytes each; a longer row stands alone."""
    i = 0
    while i < len(offsets) - 1:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, j
        i = j


def words_of(column: pa.Array, inside: np.ndarray) -> Iterator[Words]:
    """Lower-cased words of every row, whole rows at a time; ``inside`` is a word rule."""
    data, offsets = text_bytes(column)
    for i, j in row_groups(offsets):
        at = offsets[i : j + 1] - offsets[i]
        low = LOWER[data[offsets[i] : offsets[j]]]
        word = inside[low]
        edge = at[:-1][at[:-1] < at[1:]]  # first bytes of rows that have text
        before, after = np.zeros_like(word), np.zeros_like(word)
        before[1:], after[:-1] = word[:-1], word[1:]
        before[edge] = False
        after[edge[1:] - 1] = False
        starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
        yield Words(i, np.searchsorted(starts, at), _hash_spans(low, starts, ends), starts, ends, low)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words, those that run over a row's end included."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * _STEP + hashes[k : k + n]
    return mix(out)
