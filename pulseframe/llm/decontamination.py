"""Find benchmark items inside documents by SimHash.

A window as long as an item gets a SimHash of its weighted word shingles. The
fingerprints of all items lie in tables by blocks of bits: with one block more
than the radius has bits, two fingerprints within the radius agree in a whole
block, so looking up the blocks finds all of them. What is found is verified by
the exact weighted Jaccard similarity of the shingles.

A window gets a fingerprint unless the shingles that it shares with all items of
its length together weigh too little for the least similarity. Items shorter
than a shingle are matched as whole sequences. Null or empty items and texts
match nothing. Upper and lower case count alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.texts import mix, shingle_hashes, slices, word_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Bits in which fingerprints may differ. Shingle sets of similarity 0.8 differ in 10 of 64 bits on average, and in over 20 once in 5000 times.
RADIUS = 20
#: Items sent to all tasks at once; a larger benchmark is searched in several such blocks.
ITEMS_AT_ONCE = 5000
LEAKS = "array<struct<item_id: long, first_word: long, n_words: int, similarity: double>>"
_BITS = np.arange(64, dtype=np.uint64)


class ItemIndex:
    """Multi-index SimHash tables of benchmark items."""

    def __init__(self, ids: Sequence[int], texts: Sequence[str]):
        words, counts = word_hashes([text.lower() for text in texts])
        ends = np.cumsum(counts)
        self.items: list[tuple[int, int, np.ndarray]] = []
        for item, end, n in zip(ids, ends.tolist(), counts.tolist(), strict=True):
            if n:
                size = min(SHINGLE_WORDS, n)
                self.items.append((item, n, shingle_hashes(words[end - n:end], np.array([n]), size)[0]))
        every, seen = np.unique(np.concatenate([np.unique(x[2]) for x in self.items] or [np.zeros(0, np.uint64)]), return_counts=True)
        self.known, self.weight = every, 1 + np.log(max(len(self.items), 1) / np.maximum(seen, 1))
        self.new_weight = 1 + np.log(max(len(self.items), 1))
        #: By shingle size: known shingles in order, and the length of an item that has each.
        self.lengths: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in {min(SHINGLE_WORDS, n) for _, n, _ in self.items}:
            own = sorted({(h, n) for _, n, hashes in self.items if min(SHINGLE_WORDS, n) == size for h in hashes.tolist()})
            self.lengths[size] = np.array([x[0] for x in own], np.uint64), np.array([x[1] for x in own])
        cuts = np.linspace(0, 64, RADIUS + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        self.prints = [self.simhash(x[2]) for x in self.items]
        self.table: dict[tuple[int, int, int], list[int]] = {}
        for i, own in enumerate(self.prints):
            for key in self._keys(self.items[i][1], own):
                self.table.setdefault(key, []).append(i)

    def _keys(self, n: int, own: np.uint64) -> list[tuple[int, int, int]]:
        return [(n, k, int((own >> shift) & mask)) for k, (shift, mask) in enumerate(self.blocks)]

    def _weigh(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles and their weights."""
        own = np.unique(hashes)
        return own, self._weights(own)

    def _weights(self, hashes: np.ndarray) -> np.ndarray:
        """Weight of each shingle: the rarer among the items, the more."""
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.weight[at], self.new_weight)

    def simhash(self, hashes: np.ndarray) -> np.uint64:
        """Fingerprint whose bits are the signs of the weighted sums of the shingles' bits."""
        own, weights = self._weigh(hashes)
        bits = (mix(own)[:, None] >> _BITS) & np.uint64(1)
        return np.bitwise_or.reduce(np.where(weights @ (bits * 2.0 - 1) > 0, np.uint64(1) << _BITS, np.uint64(0)))

    def similarity(self, a: np.ndarray, b: np.ndarray) -> float:
        """Weighted Jaccard similarity of two shingle sets."""
        (of_a, weights), (of_b, more) = self._weigh(a), self._weigh(b)
        both = weights[np.isin(of_a, of_b)].sum()
        return float(both / (weights.sum() + more.sum() - both))

    def _windows(self, hashes: np.ndarray, hits: np.ndarray, n: int) -> list[int]:
        """Where windows of ``n`` shingles start whose distinct hits have enough of the weight to be similar to an item."""
        low, high = max(int(hits[0]) - 2 * n, 0), int(hits[-1]) + 2 * n
        own, hits = hashes[low:high], hits - low
        places, order = np.arange(len(own)), np.argsort(own, kind="stable")
        before = np.full(len(own), -1)
        again = own[order[1:]] == own[order[:-1]]
        before[order[1:][again]] = order[:-1][again]
        first = np.maximum(before, places - n) + 1
        weights = self._weights(own)
        shared = np.zeros(len(own))
        shared[hits] = weights[hits]

        def sums(of: np.ndarray) -> np.ndarray:
            """Sum over the distinct shingles of each window: each counts from its first start to its own place."""
            return np.cumsum(np.bincount(np.maximum(first, 0), of, len(own) + 1)[:-1] - np.concatenate(([0.0], of[:-1])))

        # The slack covers rounding in the running sums.
        enough = (sums(shared) >= MIN_SIMILARITY * sums(weights) - 1e-6)[:max(len(own) - n, 0) + 1]
        return (low + np.flatnonzero(enough)).tolist()

    def find(self, texts: Sequence[str]) -> list[list[dict]]:
        """Items in each text, each at its best place."""
        return [x for part in slices(texts) for x in self._find(texts[part])] if self.items else [[] for _ in texts]

    def _find(self, texts: Sequence[str]) -> list[list[dict]]:
        words, counts = word_hashes([text.lower() for text in texts])
        ends = np.cumsum(counts)
        best: dict[tuple[int, int], dict] = {}
        for size, (known, lengths) in self.lengths.items():
            hashes, runs = shingle_hashes(words, counts, size)
            shift = np.cumsum(runs) - runs
            hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)
            doc = np.searchsorted(shift + runs, hits, side="right")
            low, high = np.searchsorted(known, hashes[hits]), np.searchsorted(known, hashes[hits], side="right")
            many = high - low
            at = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
            doc, hits, n = np.repeat(doc, many), np.repeat(hits, many), lengths[at]
            order = np.lexsort((n, doc))
            doc, hits, n = doc[order], hits[order], n[order]
            edges = np.flatnonzero(np.diff(doc, prepend=-1) | np.diff(n, prepend=-1))
            windows = ((d, start, length) for d, length, own in zip(doc[edges].tolist(), n[edges].tolist(), np.split(hits, edges[1:]), strict=True)
                       for start in self._windows(hashes[shift[d]:shift[d] + runs[d]], own - shift[d], length - size + 1)) if len(hits) else ()
            for d, start, length in windows:
                begin = int(shift[d]) + start
                own = hashes[begin:min(begin + length - size + 1, int(shift[d] + runs[d]))]
                mark = self.simhash(own)
                for i in {i for key in self._keys(length, mark) for i in self.table.get(key, ())}:
                    item, _, shingles = self.items[i]
                    if int(self.prints[i] ^ mark).bit_count() <= RADIUS and (alike := self.similarity(own, shingles)) >= MIN_SIMILARITY:
                        if (d, item) not in best or alike > best[d, item]["similarity"]:
                            best[d, item] = {"item_id": item, "first_word": start, "n_words": min(length, int(counts[d])), "similarity": alike}
        out: list[list[dict]] = [[] for _ in ends]
        for (d, _), leak in sorted(best.items()):
            out[d].append(leak)
        return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``leaks``: the benchmark items that the text holds, their place and similarity.

    Each item is listed once per document, at its best place. The array is
    empty for clean, empty and null texts.
    """
    items = benchmark.select(F.col(item).cast("long"), item_text).where(F.col(item).isNotNull() & F.col(item_text).isNotNull())
    n_blocks = -(-items.count() // ITEMS_AT_ONCE)
    found = [F.array().cast(LEAKS)]
    for block in range(n_blocks):
        own = items.where(F.pmod(F.xxhash64(item), F.lit(n_blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([r[0] for r in own], [r[1] for r in own]))
        found.append(F.pandas_udf(_finder(index), LEAKS)(F.col(text)))
    return docs.withColumn("leaks", F.concat(*found))


def _finder(index: Broadcast):
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(index.value.find(texts.fillna("").tolist()), dtype=object)

    return find
