"""Mix sources to target weights by systematic sampling.

Each source gets a share of all words by its weight, up to a number of
repetitions; what a source cannot take goes to the others by their weights. A
document's expected copies are its source's target over its source's size. They
are summed up over the documents of a source, one random offset is added, and a
document is taken once for each whole number that its part of the sum crosses.
As documents are ordered by size, every size gets its share, and the words
taken come near the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Sums are in whole millionths or so of a copy, which makes them the same in any order.
_UNIT = 1 << 20
#: Pieces that the documents of one size and source are cut into, so that many equal ones are summed up in many tasks.
_PIECES = 64


def count_words(text: Column) -> Column:
    """Words of a text: runs of characters other than space and the controls 9 to 13. Null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> dict[str | None, float]:
    """Target of each source; the weights go round over the sources in order of their names, null last."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out: dict[str | None, float] = {}
    left = float(sum(sizes.values()))
    while open_ := [s for s in names if s not in out]:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > max_repeats * sizes[s]]
        for s in full or open_:
            out[s] = float(max_repeats * sizes[s]) if full else weight[s] * unit
        left -= sum(out[s] for s in full)
    return out


def mix_sources(docs: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id",
                weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each document.

    The same rows give the same copies on every run. Documents of size 0 are
    never taken, and columns of the new names are replaced. There is one weight for each source, so their table is small
    enough for the driver.
    """
    sizes = {r[0]: int(r[1]) for r in docs.groupBy(source).agg(F.sum(size)).collect()}
    plan = [(s, n, t, round(t / n * _UNIT) if n else 0) for (s, n), t in zip(sizes.items(), map(targets(sizes, weights, max_repeats).get, sizes), strict=True)]
    table = docs.sparkSession.createDataFrame(plan, "_source string, source_size long, target double, _expected long")
    draw = F.xxhash64(F.col(key), F.lit(seed))
    known = (docs.drop("source_size", "target").join(F.broadcast(table), F.col(source).eqNullSafe(F.col("_source")), "left")
             .withColumns({"_expected": F.when(F.col(size) > 0, F.col("_expected")).otherwise(0),
                           "_size": F.col(size), "_piece": F.pmod(draw, F.lit(_PIECES)), "_draw": draw}))
    piece = ["_source", "_size", "_piece"]
    before = Window.partitionBy("_source").orderBy("_size", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (known.groupBy(*piece).agg(F.sum("_expected").alias("_sum"))
              .select(*(F.col(c).alias(c + "_") for c in piece), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(*piece).orderBy("_draw", key, size).rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("_start") + F.pmod(F.xxhash64(F.col("_source"), F.lit(seed)), F.lit(_UNIT)) + F.col("_run")
    same = F.lit(True)
    for c in piece:
        same = same & F.col(c).eqNullSafe(F.col(c + "_"))
    summed = known.withColumn("_run", F.sum("_expected").over(within)).join(starts, same)
    new = ["source_size", "target", "copies"]
    copies = F.floor(end / _UNIT) - F.floor((end - F.col("_expected")) / _UNIT)
    return summed.withColumn("copies", copies).select(*(c for c in docs.columns if c not in new), *new)
