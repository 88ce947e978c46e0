"""Drop lines that occur in many documents, such as licences, menus and notices.

Most lines occur once, and these need not be moved. Every task enters the hashes
of its lines in a Bloom filter of lines seen once; lines that it meets again go
into one of lines seen twice. When filters are put together, what is in the first
filter of both has been seen twice as well. Only lines that the last filter
suspects are shuffled, by a digest, to count their documents exactly. A filter
never misses a repeat, so the result is exact; the filter's size only sets how
many other lines are shuffled with the repeats.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseframe.llm.texts import line_hashes, slices
from pulseframe.operators.joins import BROADCAST_ROW_LIMIT
from pulseframe.session import shared_dir

#: Bits for each line. Larger tables than ``MAX_BITS`` allows for get a fuller filter, which suspects more lines.
BITS_A_LINE, MAX_BITS = 16, 1 << 30
#: Bits that are kept and put together as one piece; all bits of a line are in the same one.
_PIECE = 1 << 20
_HASHES = 4
#: Hashes that a task gathers before it enters them.
_GATHERED = 1 << 21


def _bits(hashes: np.ndarray, pieces: int) -> np.ndarray:
    """The places of each hash in a filter of so many pieces, as lines of a table."""
    first, step = hashes & np.uint64(0xFFFFFFFF), (hashes >> np.uint64(20)) | np.uint64(1)
    inside = (first + np.arange(_HASHES, dtype=np.uint64)[:, None] * step) % np.uint64(_PIECE)
    return ((hashes >> np.uint64(32)) % np.uint64(pieces) * np.uint64(_PIECE) + inside).astype(np.int64)


def _pack(places: np.ndarray) -> bytes:
    bits = np.zeros(_PIECE, bool)
    bits[places] = True
    return zlib.compress(np.packbits(bits).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8)


def _distinct(texts: list[str], min_chars: int) -> np.ndarray:
    """Hashes of the lines of each text, each once a text; shorter lines are left out."""
    lines = line_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), lines.counts)[lines.chars >= min_chars]
    own = lines.hashes[lines.chars >= min_chars]
    order = np.lexsort((own, owner))
    own, owner = own[order], owner[order]
    return own[np.concatenate(([True], (own[1:] != own[:-1]) | (owner[1:] != owner[:-1])))[:len(own)]]


def _twice_seen(docs: DataFrame, text: str, min_chars: int) -> np.ndarray:
    """Bits of the filter of lines that occur in two documents or more."""
    newlines = F.octet_length(text) - F.octet_length(F.translate(text, "\n", "")) + 1
    lines = docs.agg(F.sum(newlines)).first()[0] or 1
    pieces = -(-min(lines * BITS_A_LINE, MAX_BITS) // _PIECE)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entered(hashes: np.ndarray) -> pa.RecordBatch:
            own, times = np.unique(hashes, return_counts=True)
            once, twice = (np.sort(_bits(x, pieces), None) for x in (own, own[times > 1]))
            found = np.unique(once // _PIECE)
            part = lambda bits, k: _pack(bits[slice(*np.searchsorted(bits, (k * _PIECE, (k + 1) * _PIECE)))] - k * _PIECE)
            return pa.RecordBatch.from_pydict({"piece": found, "once": [part(once, k) for k in found], "twice": [part(twice, k) for k in found]})

        kept, size = [], 0
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for part in slices(texts):
                kept.append(_distinct(texts[part], min_chars))
                size += len(kept[-1])
                if size >= _GATHERED:
                    yield entered(np.concatenate(kept))
                    kept, size = [], 0
        if size:
            yield entered(np.concatenate(kept))

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces come in order, so that one is held at a time."""
        piece = once = twice = None
        done = lambda: pa.RecordBatch.from_pydict({"piece": np.array([piece]), "twice": [zlib.compress(twice.tobytes(), 1)]})
        for batch in batches:
            for row in batch.to_pylist():
                own, again = _unpack(row["once"]), _unpack(row["twice"])
                if row["piece"] == piece:
                    once, twice = once | own, twice | again | (once & own)
                    continue
                if piece is not None:
                    yield done()
                piece, once, twice = row["piece"], own, again
        if piece is not None:
            yield done()

    parts = docs.select(text).mapInArrow(enter, "piece long, once binary, twice binary")
    out = np.zeros((pieces, _PIECE // 8), np.uint8)
    for row in parts.repartition("piece").sortWithinPartitions("piece").mapInArrow(put_together, "piece long, twice binary").toLocalIterator():
        out[row["piece"]] = _unpack(row["twice"])
    return out.ravel()


def _suspects(docs: DataFrame, text: str, min_chars: int):
    """Column of the places and digests of the lines that the filter suspects."""
    seen = docs.sparkSession.sparkContext.broadcast(_twice_seen(docs, text, min_chars))
    lower = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

    @F.pandas_udf("array<struct<place: int, line: binary>>")
    def find(texts: pd.Series) -> pd.Series:
        bits, out = seen.value, []
        texts = [t or "" for t in texts]
        for part in slices(texts):
            lines = line_hashes(texts[part])
            places = _bits(lines.hashes, len(bits) * 8 // _PIECE)
            known = (lines.chars >= min_chars) & ((bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).all(0))
            ends = np.cumsum(lines.counts)
            for first, end in zip(ends - lines.counts, ends):
                own = first + np.flatnonzero(known[first:end])
                out.append([{"place": k - first, "line": hashlib.blake2b(lines.data[lines.starts[k]:lines.ends[k]].translate(lower), digest_size=16).digest()} for k in own.tolist()])
        return pd.Series(out, dtype=object)

    return find(text)


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """Texts without the lines at the given places; null where none are given."""
    def rest(text: str, places: np.ndarray) -> str:
        gone = set(places.tolist())
        return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)

    return pd.Series([None if places is None else rest(text or "", places) for text, places in zip(texts, dropped)], dtype=object)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Documents without the lines that occur in ``min_docs`` documents or more, with ``n_lines`` (before) and ``n_dropped``.

    Lines are alike if they differ only in the case of A-Z and in white space
    around them; those of fewer than ``min_chars`` characters without it always
    stay. With ``keep_first`` the first occurrence stays, in the order of ``key``
    and then of lines. Null texts count as one empty line and become empty.
    Repeated rows count as one document each. Columns of the new names are replaced.
    """
    if min_docs < 2:
        raise ValueError("a line that may go occurs in two documents at least")
    shared_dir(docs.sparkSession)
    # Rows are told apart by key and text; those that agree in both lose the same lines.
    mark = [F.col(key).alias("_key"), F.xxhash64(text).alias("_hash")]
    found = docs.select(*mark, _suspects(docs, text, min_chars).alias("_lines")).where(F.size("_lines") > 0).checkpoint()
    once = F.array_distinct(F.transform("_lines", lambda x: x["line"]))
    repeated = found.select(F.explode(once).alias("line")).groupBy("line").count().where(F.col("count") >= min_docs).select("line")
    each = found.select("_key", "_hash", F.inline("_lines"))
    if keep_first:
        firsts = each.groupBy("line").agg(F.min(F.struct("_key", "_hash", "place")).alias("first"))
        repeated = repeated.join(firsts, "line")
    repeated = repeated.checkpoint()
    few = repeated.count() <= BROADCAST_ROW_LIMIT // 4
    gone = each.join(F.broadcast(repeated) if few else repeated, "line")
    if keep_first:
        gone = gone.where(~F.struct("_key", "_hash", "place").eqNullSafe(F.col("first")))
    gone = gone.groupBy("_key", "_hash").agg(F.collect_set("place").alias("_gone"))
    kept = docs.drop("n_lines", "n_dropped")
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_hash"))
    n_lines = F.octet_length(F.coalesce(text, F.lit(""))) - F.octet_length(F.translate(F.coalesce(text, F.lit("")), "\n", "")) + 1
    rest = F.coalesce(_without(F.when(F.col("_gone").isNotNull(), F.col(text)), F.col("_gone")), text, F.lit(""))
    return kept.join(gone, same, "left").select(
        *(rest.alias(c) if c == text else F.col(c) for c in kept.columns), n_lines.cast("long").alias("n_lines"),
        F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("long").alias("n_dropped"))
