"""Hard negatives: rows of another label that score somewhat below a positive of the same anchor.

Anchors meet all rows in cells: every cell holds a bounded part of the rows and
of the anchors. A cell passes on only the pairs that may still be among the
first ones of their anchor. These are shuffled by anchor and sorted within
partitions by (anchor, descending score, id), so that a positive comes before
all its negatives. One pass over the sorted pairs opens a window at each
positive and gives it the first negatives that fall in, so no anchor's pairs
are ever held together.

Scores are inner products of whole numbers, which are the same in any order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows and anchors that one task holds at most, on average.
CELL = 1 << 16
#: Scores worked out at once.
_SCORES = 1 << 22
_PAIRS = "anchor_id long, score long, id long"
_MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _whole_vectors(column: pa.ChunkedArray, scale: float, width: int = 0) -> np.ndarray:
    """Vectors as rows of a matrix, each component times ``scale`` and rounded down; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = np.asarray(lists.value_lengths())
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(lists.flatten(), dtype=float)
    return np.floor(out * scale)


def _scored(rows: pa.Table, anchors: pa.Table, scale: float, choose: Callable) -> pa.Table:
    """Pairs of an anchor and a row that ``choose`` picks by score, in slices of the anchors.

    ``choose`` gets the scores, places in the order (descending score, id) as one
    number each, whether the labels are equal, whether the ids are, and the slice.
    """
    rows = rows.sort_by("id")
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    left = _whole_vectors(anchors["vector"], scale)
    right = _whole_vectors(rows["vector"], scale, left.shape[1])
    left = np.pad(left, ((0, 0), (0, right.shape[1] - left.shape[1])))
    found = [np.zeros((3, 0), np.int64)]
    step = max(1, _SCORES // max(1, len(ids)))
    for start in range(0, len(anchor_ids) if len(ids) else 0, step):
        part = slice(start, start + step)
        scores = (left[part] @ right.T).astype(np.int64)
        order = scores * len(ids) - np.arange(len(ids))
        a, b = choose(scores, order, anchor_labels[part, None] == labels, anchor_ids[part, None] == ids, part)
        found.append(np.stack((anchor_ids[part][a], scores[a, b], ids[b])))
    return pa.table(dict(zip(("anchor_id", "score", "id"), np.concatenate(found, 1))))


def _first(order: np.ndarray, allowed: np.ndarray, n: int) -> np.ndarray:
    """Mask of the ``n`` first allowed entries of each line."""
    order = np.where(allowed, order, np.iinfo(np.int64).min)
    n = min(n, order.shape[1])
    best = np.argpartition(order, order.shape[1] - n, 1)[:, order.shape[1] - n:]
    out = np.zeros_like(allowed)
    np.put_along_axis(out, best, True, 1)
    return out & allowed


def _in_cells(rows: DataFrame, anchors: DataFrame, pick: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
    """Let all anchors meet all rows; the more anchors and rows there are, the more cells share them."""
    n, k = rows.count(), anchors.count()
    parts = max(1, math.ceil(k / CELL))
    groups = max(1, math.ceil(n / CELL), math.ceil(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) / parts))
    draw, copies = F.xxhash64("id"), lambda m: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    dealt = rows.select("*", F.pmod(draw, F.lit(groups)).cast("int").alias("group"), copies(parts).alias("part"))
    asked = anchors.select("*", F.pmod(draw, F.lit(parts)).cast("int").alias("part"), copies(groups).alias("group"))
    return dealt.groupBy("group", "part").cogroup(asked.groupBy("group", "part")).applyInArrow(pick, _PAIRS)


def _windows(n: int, low: int, high: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Read sorted pairs; each positive takes the first ``n`` negatives that score ``low`` to ``high`` % of its own score."""

    def mine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, opened = None, []
        for batch in batches:
            out = []
            for own, score, other, positive in zip(batch["anchor_id"], batch["score"], batch["id"], batch["positive"]):
                if own != anchor:
                    anchor, opened = own, []
                if positive:
                    opened.append([other, score, 0])
                    continue
                for window in opened:
                    if window[2] < n and low * window[1] <= 100 * score <= high * window[1]:
                        window[2] += 1
                        out.append((own, window[0], window[2], other, window[1], score))
            yield pd.DataFrame(out, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return mine


def mine_hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                        positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: float = 256) -> DataFrame:
    """For each anchor's best ``positives``, the first ``negatives`` that score ``low`` to ``high`` % of the positive.

    Anchors are the rows that meet the condition ``anchors``. Positives are other
    rows of an anchor's label; higher scores come first, ties by smaller key.
    Rows with a null key, label or vector, or with a component that is null or
    not finite, take no part. Shorter vectors count as ending in zeros. Keys are
    unique: of anchors that repeat one, a single row is used, and other repeated
    rows count as often as they occur. Further columns are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    known = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    columns = [F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"), F.col(vector).alias("vector")]
    asked = known.where(anchors).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*")
    known = known.select(*columns)

    def alike(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        return _scored(rows, anchors, scale, lambda scores, order, same, self, part: np.nonzero(_first(order, same & ~self, positives)))

    place = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = _in_cells(known, asked, alike).withColumn("place", F.row_number().over(place)).where(F.col("place") <= positives).drop("place")
    best = best.checkpoint()
    wanted = best.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_set("score")).alias("wanted"))

    def below(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        wanted = _whole_vectors(anchors["wanted"], 1).astype(np.int64)

        def choose(scores, order, same, self, part):
            chosen = np.zeros_like(same)
            for goal in wanted[part].T[:, :, None]:
                chosen |= _first(order, ~same & (100 * scores >= low * goal) & (100 * scores <= high * goal), negatives)
            return np.nonzero(chosen)

        return _scored(rows, anchors, scale, choose)

    pairs = _in_cells(known, asked.join(wanted, "id"), below).withColumn("positive", F.lit(False)).union(best.withColumn("positive", F.lit(True)))
    ordered = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), F.desc("positive"), "id")
    return ordered.mapInPandas(_windows(negatives, low, high), _MINED)
