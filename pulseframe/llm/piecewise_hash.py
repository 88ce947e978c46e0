"""Fingerprints of whole texts by context-triggered piecewise hashing.

A rolling hash over seven bytes decides where a text is cut, so an edit moves
only the cuts beside it. Every piece between two cuts gives one code of twelve
bits. A fingerprint reads ``size:codes:codes`` and holds the codes of a block
size and of the next larger one; the block size is the smallest power of two
that is at least a 64th of the text's bytes. Two fingerprints are compared by the edit distance of codes
of the same block size.

Null texts count as empty. Equal texts have equal fingerprints; the fingerprint
of an empty text has no codes and is like no other but itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseframe.llm.texts import mix, slices

WINDOW = 7
PIECES = 64
#: Longer runs of one code are cut to this many, as repeated lines say little about likeness.
MAX_RUN = 3
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text."""
    return [x for part in slices(texts) for x in _fingerprints(texts[part])]


def _fingerprints(texts: list[str]) -> list[str]:
    parts = [text.encode("utf-8", "replace") for text in texts]
    sizes = np.array([len(p) for p in parts])
    gap = bytes(WINDOW)
    data = np.frombuffer(gap + gap.join(parts) + gap, np.uint8)
    firsts = WINDOW + np.cumsum(sizes + WINDOW) - (sizes + WINDOW)
    rolled = np.zeros(len(data), np.uint64)
    codes = mix(np.arange(256, dtype=np.uint64) + np.uint64(77))[data]
    for k in range(WINDOW):
        rolled[k:] += codes[:len(codes) - k] * np.uint64(pow(0x5851F42D4C957F2D, k, 1 << 64))
    rolled = mix(rolled)
    owner = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(owner)) + np.repeat(firsts - (np.cumsum(sizes) - sizes), sizes)
    rolled = rolled[at]
    low = rolled & (~rolled + np.uint64(1))
    level = np.log2(np.maximum(low, np.uint64(1)).astype(np.float64)).astype(np.int64)
    chosen = np.ceil(np.log2(np.maximum(sizes / PIECES, 1))).astype(np.int64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(rolled + np.uint64(1)), dtype=np.uint64)))
    last = np.zeros(len(owner), bool)
    last[(np.cumsum(sizes) - 1)[sizes > 0]] = True
    fine, coarse = (_signatures(sums, level, chosen + up, owner, last, len(texts)) for up in (0, 1))
    return [f"{1 << int(c)}:{a}:{b}" for c, a, b in zip(chosen, fine, coarse, strict=True)]


def _signatures(sums, level, chosen, owner, last, n: int) -> list[str]:
    ends = np.flatnonzero((level >= chosen[owner]) | last)
    starts = np.concatenate(([0], ends[:-1] + 1)).astype(np.int64)[:len(ends)]
    codes = (mix(sums[ends + 1] - sums[starts]) >> np.uint64(52)).astype(np.int64)
    whose = owner[ends]
    keep = np.ones(len(codes), bool)
    if len(codes) > MAX_RUN:
        tagged = whose * 4096 + codes
        keep[MAX_RUN:] = ~np.logical_and.reduce([tagged[MAX_RUN:] == tagged[MAX_RUN - k:-k] for k in range(1, MAX_RUN + 1)])
    codes, whose = codes[keep], whose[keep]
    text = np.stack((_ALPHABET[codes >> 6], _ALPHABET[codes & 63]), 1).tobytes().decode("ascii")
    bounds = 2 * np.searchsorted(whose, np.arange(n + 1))
    return [text[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _common(a: str, b: str) -> int:
    """Length of the longest common subsequence of two code strings, by bit-parallel rows."""
    masks: dict[str, int] = {}
    n = len(a) // 2
    for i in range(n):
        masks[a[2 * i:2 * i + 2]] = masks.get(a[2 * i:2 * i + 2], 0) | 1 << i
    full = row = (1 << n) - 1
    for i in range(0, len(b), 2):
        if hit := row & masks.get(b[i:i + 2], 0):
            row = ((row + hit) | (row - hit)) & full
    return n - row.bit_count()


def alike(a: str, b: str) -> float:
    """Likeness of two fingerprints from 0 to 1: the share of codes that insertions and deletions spare."""
    if a == b:
        return 1.0
    (size_a, *codes_a), (size_b, *codes_b) = a.split(":"), b.split(":")
    of_a = {int(size_a) << k: codes for k, codes in enumerate(codes_a)}
    of_b = {int(size_b) << k: codes for k, codes in enumerate(codes_b)}
    return max((4.0 * _common(of_a[k], of_b[k]) / (len(of_a[k]) + len(of_b[k])) for k in of_a.keys() & of_b.keys() if of_a[k] or of_b[k]), default=0.0)


def fingerprint(text: Column) -> Column:
    """Column with the fingerprint of a text column."""
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts.fillna("").tolist()), dtype=object)

    return F.pandas_udf(of, T.StringType())(text)


def likeness(a: Column, b: Column) -> Column:
    """Column with the likeness of two fingerprint columns; null if either is null."""
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else alike(x, y) for x, y in zip(left, right, strict=True)], dtype="float64")

    return F.pandas_udf(of, T.DoubleType())(a, b)
