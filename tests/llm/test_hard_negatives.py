"""Hard negatives against a plain search over small vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pulseframe.llm import hard_negatives
from pulseframe.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def _plain(rows, is_anchor, positives=5, negatives=3):
    known = [(i, [math.floor(256 * x) for x in v], l) for i, v, l, _ in rows
             if None not in (i, v, l) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, own, label in (r for r in known if is_anchor(r[0])):
        ranked = sorted((-sum(x * y for x, y in zip(own, v)), i, l == label) for i, v, l in known if i != a)
        for p, positive, _ in [r for r in ranked if r[2]][:positives]:
            fits = [(n, i) for n, i, same in ranked if not same and 50 * -p <= 100 * -n <= 95 * -p]
            out |= {(a, positive, k, i, -p, -n) for k, (n, i) in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("cell", [1 << 16, 40])
def test_negatives_match_a_plain_search(spark, monkeypatch, cell):
    monkeypatch.setattr(hard_negatives, "CELL", cell)
    draw = random.Random(5)
    rows = [(i, [draw.choice((-0.2, 0.0, 0.1, 0.30001, 0.9)) for _ in range(4)], i % 3 if i % 11 else None, "x") for i in range(300)]
    rows += [(1000 + i, [0.5, 0.5, 0.5, 0.5], i % 2, "x") for i in range(60)]  # one common vector
    rows += [(2000, None, 1, "x"), (2010, [0.1, None, 0.1, 0.1], 1, "x"), (2020, [math.nan, 0.0, 0.0, 0.0], 1, "x"), (2030, [math.inf, 0.0, 0.0, 0.0], 1, "x"),
             (2040, [0.5], 1, "x"), (2050, [], 1, "x"), (None, [0.5] * 4, 1, "x"), (2060, [0.9] * 4, 77, "x")]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == _plain(rows, lambda i: i % 10 == 0)


def test_repeated_and_missing_rows(spark):
    rows = [(0, [1.0], 1, "x")] * 2 + [(1, [1.0], 1, "x"), (2, [0.75], 2, "x"), (2, [0.75], 2, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = mine_hard_negatives(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.positive_id, r["rank"], r.negative_id) for r in got] == [(1, 1, 2), (1, 2, 2)]
    assert mine_hard_negatives(table.where("vec_id > 5"), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
