"""Whole texts as NumPy arrays: hashes of words and word shingles, many documents at a time.

Words are runs of characters other than space and the control characters 9 to
13; A-Z count as a-z. Hashes have 64 bits and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

#: Texts are worked through in slices of about this many characters.
SLICE_CHARS = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[65:91] = codes[97:123]
    codes[[32, *range(9, 14)]] = 0
    return codes


_CODES = _byte_codes()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Scale:
    """Powers of the hash base and of its inverse, kept for the longest slice so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        return cls.up[:n], cls.down


def slices(texts: Sequence[str], limit: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive slices of about ``limit`` characters; a longer text gets its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the number of words of each text."""
    parts = [text.encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    codes = _CODES[data]
    inside = codes != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    up, down = _Scale.get(len(data))
    sums = np.cumsum(codes * up, dtype=np.uint64)
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
    firsts = np.concatenate(([1], 1 + np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)))
    return hashes, np.diff(np.searchsorted(starts, firsts))


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and how many each text has.

    A text with fewer words, but at least one, has its whole sequence as one.
    """
    scale = _powers(_BASE, size + 1)[1:]
    runs = np.where(counts >= size, counts - size + 1, counts > 0).astype(np.int64)
    firsts = np.cumsum(counts) - counts
    starts = np.repeat(firsts - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    rolled = np.zeros(len(words), np.uint64)
    for k in range(size):
        rolled += mix(padded[k:k + len(words)] + np.uint64(k)) * scale[k]
    out = rolled[starts]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[firsts[i]:firsts[i] + counts[i]]
        part = mix(own + np.arange(len(own), dtype=np.uint64)) * scale[:len(own)]
        out[np.searchsorted(starts, firsts[i])] = part.sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), runs


class Lines(NamedTuple):
    """The lines of some texts, without white space around them."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    chars: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


_LINE_CODES = np.where(_CODES == 0, mix(np.arange(1, 257, dtype=np.uint64)), _CODES)


def line_hashes(texts: Sequence[str]) -> Lines:
    """Bytes, length in characters and hash of all lines of the texts in order, and the number of lines of each text."""
    parts = [text.encode("utf-8", "replace") for text in texts]
    joined = b"\n".join(parts)
    data = np.frombuffer(b"\n" + joined + b"\n", np.uint8)
    breaks = np.flatnonzero(data == 10)
    solid = np.flatnonzero(_CODES[data] != 0)
    starts, ends = np.searchsorted(solid, breaks[:-1]), np.searchsorted(solid, breaks[1:])
    padded = np.append(solid, 0)
    filled = ends > starts
    starts, ends = np.where(filled, padded[starts], breaks[:-1] + 1), np.where(filled, padded[ends - 1] + 1, breaks[:-1] + 1)
    up, down = _Scale.get(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LINE_CODES[data] * up, dtype=np.uint64)))
    letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    hashes = mix((sums[ends] - sums[starts]) * down[np.minimum(starts, len(data) - 1)])
    counts = np.array([part.count(b"\n") + 1 for part in parts], np.int64)
    return Lines(joined, starts - 1, ends - 1, letters[ends] - letters[starts], hashes, counts)
