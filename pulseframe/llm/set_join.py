"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Each set is listed under its first shingles in one order for all sets, as many as
two sets of the wanted similarity cannot both miss. The order is that of hashes, but
shingles that many documents have come last, so that few sets are listed under them.
A sample of documents tells which these are; any order gives the same links. Lists are sorted by set size, and a
set skips the rest of a list once the sizes there are too far apart. What is
left is compared by marks, the numbers of shingles in 256 ranges of hashes modulo
4, whose difference is never larger than that of the sets, and then by whole
numbers in 1024 ranges. In the first list that two sets share, whatever stands before it is in
only one of them, so their places there count as differences too; this keeps a
pair from coming up again in later lists. No pair that is similar enough gets lost on the way, and those that
remain are counted exactly.

Answers are derived from those of similar sets. Equal sets are looked up once.
Each set is first linked to the ones most like it before and after it in each
list, which joins a group of similar sets into one class or a few; the sets of a
class share their answers, so a second pass compares only across classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.components import components
from pulseframe.llm.texts import mix, shingle_hashes, slices, word_hashes
from pulseframe.operators.joins import broadcast_if_small
from pulseframe.session import shared_dir

_RANGES, _FINE_RANGES = 256, 1024
#: For each range, the bits of the marks that belong to later ranges.
_LATER = np.tile(np.packbits(np.arange(_RANGES) > np.arange(_RANGES)[:, None], axis=1), 2).view(np.uint64)
#: List entries that are compared at once; a longer list is taken whole.
_ENTRIES = 50_000
#: Documents whose marks are sent to all tasks; the marks of more are joined by a shuffle.
_SENT_MARKS = 500_000
#: Documents, in the mean, whose shingles tell which are common, and the most shingles taken as common.
_SAMPLED, _COMMON = 20_000, 200_000


def _common_last(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Hashes moved so that those in the sorted array ``common`` take the last sixteenth of all values."""
    among = np.append(common, np.uint64(0))[np.searchsorted(common, hashes)] == hashes
    return np.where(among & (len(common) > 0), (hashes >> np.uint64(4)) | np.uint64(0xF << 60), hashes - (hashes >> np.uint64(4)))


def _sets(texts: pd.Series, size: int, common: np.ndarray) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of each text, in order."""
    texts = texts.fillna("").tolist()
    for part in slices(texts):
        hashes, runs = shingle_hashes(*word_hashes(texts[part]), size)
        for own in np.split(_common_last(hashes, common), np.cumsum(runs)[:-1]):
            yield np.unique(own)


def _common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of the shingles that most documents of a sample have, three at least."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for part in slices(texts):
                hashes, runs = shingle_hashes(*word_hashes(texts[part]), size)
                for own in np.split(hashes, np.cumsum(runs)[:-1]):
                    yield pd.DataFrame({"shingle": np.unique(own).view(np.int64)})

    sample = docs.where(F.pmod(F.xxhash64("doc"), F.lit(max(docs.count(), 1))) < _SAMPLED)
    often = sample.mapInPandas(spread, "shingle long").groupBy("shingle").count().where("count > 2")
    found = often.orderBy(F.desc("count"), "shingle").limit(_COMMON).select("shingle").toPandas()
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def _counts(own: np.ndarray, ranges: int) -> np.ndarray:
    """Number of shingles in each range of hashes."""
    width = np.uint64(65 - ranges.bit_length())
    return np.bincount((own >> width).astype(np.int64), minlength=ranges)


def _marks(own: np.ndarray) -> bytes:
    """Two bits for each range of hashes, in Gray code: as many bits differ as the numbers of shingles do modulo 4."""
    counts = _counts(own, _RANGES)
    return np.packbits([counts & 2 > 0, (counts + 1) & 2 > 0]).tobytes()


def _fine_marks(own: np.ndarray) -> bytes:
    """Number of shingles in each fine range of hashes, up to 255."""
    return np.minimum(_counts(own, _FINE_RANGES), 255).astype(np.uint8).tobytes()


def _described(docs: DataFrame, size: int, common: np.ndarray) -> DataFrame:
    """Size, marks and a 128-bit hash of each document's set."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(s), *np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).view(np.int64).tolist(),
                     _marks(s)) for s in _sets(batch["text"], size, common)]
            yield pd.DataFrame(rows, columns=["n", "key_a", "key_b", "marks"]).assign(doc=batch["doc"].to_numpy())

    return docs.mapInPandas(describe, "doc long, n long, key_a long, key_b long, marks binary")


def _listed(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """Each document under the shingles that it is listed by, where another one of similar size is next to it."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(_sets(batch["text"], size, common))
            first = [s[:len(s) - -(-percent * len(s) // 100) + 1] if len(s) else s for s in sets]
            sizes = [len(s) for s in first]
            yield pd.DataFrame({"shingle": np.concatenate([*first, np.zeros(0, np.uint64)]).view(np.int64), "place": np.concatenate([*map(np.arange, map(len, first)), np.zeros(0, int)]),
                                "n": np.repeat([len(s) for s in sets], sizes), "doc": np.repeat(batch["doc"].to_numpy(), sizes)})

    def shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, shares = None, False  # the last row so far, and whether the one before it is like it
        for batch in batches:
            rows = pd.concat([held, batch], ignore_index=True)
            shingle, n = rows["shingle"].to_numpy(), rows["n"].to_numpy()
            same = (shingle[1:] == shingle[:-1]) & (100 * n[:-1] >= percent * n[1:])
            keep = np.append(same, False) | np.insert(same, 0, shares)
            held, shares = rows.iloc[-1:], bool(keep[-1])
            yield rows.iloc[:-1][keep[:-1]]
        if shares:
            yield held

    columns = "shingle long, place int, n long, doc long"
    return docs.mapInPandas(spread, columns).repartition("shingle").sortWithinPartitions("shingle", "n").mapInPandas(shared, columns)


def _differences(marks: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.concatenate([np.bitwise_count(marks[a[k:k + 50_000]] ^ marks[b[k:k + 50_000]]).sum(1, dtype=np.int64) for k in range(0, len(a), 50_000)] or [np.zeros(0, np.int64)])


def _compare(entries: pd.DataFrame, percent: int, nearest: bool) -> pd.DataFrame:
    """Pairs of different classes in the same list that may be similar enough; with ``nearest`` only the likeliest before and after each entry."""
    shingle, place, n, doc, label = (entries[c].to_numpy() for c in ("shingle", "place", "n", "doc", "label"))
    marks = np.frombuffer(b"".join(entries["marks"]), np.uint64).reshape(-1, _LATER.shape[1])
    marks = marks & _LATER[(shingle.view(np.uint64) >> np.uint64(56)).astype(np.int64)]
    before, after = np.full((2, len(doc)), np.iinfo(np.int64).max)
    out, at, step = [], np.arange(len(doc)), 1
    while len(at := at[at + step < len(doc)]):
        at = at[(shingle[at] == shingle[at + step]) & (100 * n[at] >= percent * n[at + step])]
        a = at[label[at] != label[at + step]]
        far = _differences(marks, a, a + step) + place[a] + place[a + step]
        near = (100 + percent) * far <= (100 - percent) * (n[a] + n[a + step])
        a, far = a[near], far[near]
        if nearest:
            after[a] = np.minimum(after[a], far << 32 | a + step)
            before[a + step] = np.minimum(before[a + step], far << 32 | a)
        else:
            out.append(np.stack((doc[a], doc[a + step]), 1))
        step += 1
    if nearest:
        for best in (before, after):
            own = np.flatnonzero(best < np.iinfo(np.int64).max)
            out.append(np.stack((doc[own], doc[best[own] & 0xFFFFFFFF]), 1))
    pairs = np.unique(np.sort(np.concatenate([*out, np.zeros((0, 2), np.int64)]), axis=1), axis=0)
    return pd.DataFrame(pairs, columns=["a", "b"])


def _candidates(entries: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Distinct pairs from all lists."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        for batch in batches:
            rest.append(batch)
            if sum(map(len, rest)) >= _ENTRIES and batch["shingle"].iloc[-1] != rest[0]["shingle"].iloc[0]:
                held = pd.concat(rest, ignore_index=True)
                open_ = held["shingle"] == held["shingle"].iloc[-1]
                yield _compare(held[~open_], percent, nearest)
                rest = [held[open_]]
        if rest:
            yield _compare(pd.concat(rest, ignore_index=True), percent, nearest)

    ordered = entries.repartition("shingle").sortWithinPartitions("shingle", "n", "doc")
    return ordered.select("shingle", "place", "doc", "n", "marks", "label").mapInPandas(compare, "a long, b long").distinct()


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, counted exactly; only sets that occur in pairs are moved."""
    def joined(pairs: DataFrame, *columns: Column) -> DataFrame:
        """Pairs beside columns of both sets, whose names end in ``_a`` and ``_b``."""
        ids = pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct().checkpoint()
        few = sets.join(broadcast_if_small(ids), "doc", "left_semi").select("doc", F.struct(*columns).alias("of"))
        one, other = (few.select(F.col("doc").alias(c), F.col("of").alias(f"of_{c}")) for c in "ab")
        return broadcast_if_small(pairs).join(one, "a").join(other, "b")

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(-1, _FINE_RANGES).astype(np.int16) for c in ("marks_a", "marks_b"))
            far = np.abs(a - b).sum(1, dtype=np.int64)
            yield batch.loc[(100 + percent) * far <= (100 - percent) * (batch["n_a"] + batch["n_b"]), ["a", "b"]]

    marked = joined(pairs.checkpoint(), F.size("shingles").alias("n"), F.col("marks"))
    left = marked.select("a", "b", *(F.col(f"of_{c}.{x}").alias(f"{x}_{c}") for c in "ab" for x in ("n", "marks"))).mapInPandas(near, "a long, b long").checkpoint()
    of_a, of_b = F.col("of_a.shingles"), F.col("of_b.shingles")
    both = F.size(F.array_intersect(of_a, of_b))
    return joined(left, F.col("shingles")).where(100 * both >= percent * (F.size(of_a) + F.size(of_b) - both)).select("a", "b")


def link_similar(docs: DataFrame, key: str = "doc_id", text: str | Column = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that a document reaches by links.

    Two documents are linked when the Jaccard similarity of their sets is at
    least ``percent`` / 100. A text with fewer words than a shingle has its
    whole sequence as one; an empty or null text has none and is linked with
    nothing. Rows with the same id count as one document, and rows without one are
    left out.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("doc"), (F.col(text) if isinstance(text, str) else text).alias("text")).where("doc is not null")
    common = _common_shingles(texts, shingle_words)
    described = _described(texts, shingle_words, common).checkpoint()
    classes = described.where("n > 0").groupBy("key_a", "key_b").agg(F.min("doc").alias("lowest"))
    copies = described.join(classes, ["key_a", "key_b"]).where("doc <> lowest").select("doc").distinct()
    entries = _listed(texts.join(broadcast_if_small(copies), "doc", "left_anti"), shingle_words, percent, common).checkpoint()
    marks = described.select("doc", "marks").distinct().checkpoint()

    near = _candidates(entries.join(broadcast_if_small(marks, _SENT_MARKS), "doc").withColumn("label", F.col("doc")), percent, nearest=True).checkpoint()
    wanted = broadcast_if_small(near.select(F.explode(F.array("a", "b")).alias("doc")).distinct())

    def as_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(_sets(batch["text"], shingle_words, common))
            yield pd.DataFrame({"doc": batch["doc"], "shingles": [s.view(np.int64) for s in found], "marks": [_fine_marks(s) for s in found]})

    sets = texts.join(wanted, "doc").mapInPandas(as_sets, "doc long, shingles array<long>, marks binary").checkpoint()
    links = _similar(near, sets, percent).checkpoint()
    labels = components(links)
    classed = wanted.join(labels, wanted.doc == labels.node, "left").select("doc", F.coalesce("component", "doc").alias("label"))
    labelled = entries.join(broadcast_if_small(marks.join(classed, "doc").checkpoint(), _SENT_MARKS), "doc")
    more = _similar(_candidates(labelled, percent, nearest=False), sets, percent).checkpoint()
    if not more.isEmpty():
        labels = components(links.union(more))
    named = classes.join(labels, classes.lowest == labels.node, "left").select("key_a", "key_b", F.coalesce("component", "lowest").alias("component"))
    return described.join(named, ["key_a", "key_b"], "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc")).alias("component_id"))
