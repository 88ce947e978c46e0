"""Merkle manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from pulseframe.llm.merkle import fold_proof, leaf_digest, with_proofs


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _climb(level, fanout=3):
    """Root of a list of digests, and for each place the digests beside it on the way up."""
    beside, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for i, place in enumerate(at):
            run = place // fanout * fanout
            beside[i] += [d for k, d in enumerate(level[run:run + fanout], run) if k != place]
        level, at = [_hash(*level[i:i + fanout]) for i in range(0, len(level), fanout)], [p // fanout for p in at]
    return level[0], beside


@pytest.mark.parametrize("sizes", [{None: 1}, {"b": 28, None: 2, "a": 10, "é": 1, "Z": 3}, {"a": 9}, {"x": 4, "y": 27}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 101 if i else None, s, f"text\n{i}" if i % 5 else None, 1) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root int").repartition(3)
    marked = docs.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    got = with_proofs(marked)
    assert got.columns == ["doc_id", "source", "text", "leaf", "subroot", "root", "proof"]
    found = got.select("*", fold_proof(F.col("leaf"), F.col("proof")).alias("folded"), fold_proof(F.lit("0"), F.col("proof")).alias("forged")).collect()
    want, tops = {}, []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0))
        top, beside = _climb([_leaf(*r[:3]) for r in own])
        want |= {(r[1], r[0]): (_leaf(*r[:3]), top, b, len(tops)) for r, b in zip(own, beside)}
        tops.append(top)
    root, further = _climb(tops)
    assert len(found) == len(rows) == len(want)
    for r in found:
        leaf, top, beside, place = want[r.source, r.doc_id]
        assert (r.leaf, r.subroot, r.root) == (leaf, top, root)
        assert _hash(*(s.left + s.right for s in r.proof)) == _hash(*beside, *further[place])
        assert r.folded == root and (r.forged != root or len(rows) == 1)


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "same")] * 5, "doc_id long, source string, text string")
    marked = docs.withColumn("leaf", leaf_digest(F.col("text")))
    got = with_proofs(marked).select("root", fold_proof(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(got) == 5 and {r.root for r in got} == {r.folded for r in got} == {_climb([_leaf("same")] * 5)[0]}
    assert with_proofs(marked.where("doc_id > 1")).count() == 0
