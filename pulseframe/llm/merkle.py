"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of a group are the leaves of a tree in a fixed order; runs of
neighbours are hashed together until one node is left, and the groups' top nodes
are hashed in the same way. Every node is labelled with the interval of leaf
ranks that it covers. A node's parent is the one on the next level that contains
its interval; its siblings are what the parent covers besides. So proofs grow
from the top down, one join a level, and each is joined to a leaf only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.operators.joins import broadcast_if_small
from pulseframe.operators.ordering import with_position
from pulseframe.session import shared_dir

#: Nodes that are hashed together.
FANOUT = 3
_STEPS = "array<struct<left: string, right: string>>"


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row's values: each is ``-`` if null, else its number of UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def _bucket(width: int) -> Column:
    return F.floor(F.col("first") / F.lit(width))


def _prove(leaves: DataFrame, most: int, fanout: int) -> DataFrame:
    """Add ``top``, the digest above all leaves of a ``part``, and ``proof``, the siblings on the way there.

    ``leaves`` have ``part``, its ``size``, ``first`` and ``last`` (both the leaf's
    rank from 0) and ``digest``; ``most`` is the largest size.
    """
    levels, width = [leaves], 1
    while width < most:
        width *= fanout
        runs = levels[-1].groupBy("part", "size", _bucket(width)).agg(F.sort_array(F.collect_list(F.struct("first", "last", "digest"))).alias("nodes"))
        # A part of which a single node is left stays as it is.
        hashed = F.col("size") > width // fanout
        levels.append(runs.select("part", "size", F.col("nodes")[0]["first"].alias("first"), F.element_at("nodes", -1)["last"].alias("last"),
                                  F.when(hashed, F.sha2(F.array_join("nodes.digest", ""), 256)).otherwise(F.col("nodes")[0]["digest"]).alias("digest"),
                                  hashed.alias("hashed"), "nodes").checkpoint())
    done = levels.pop().withColumns({"top": F.col("digest"), "proof": F.array().cast(_STEPS)})
    while levels:
        above = done.select("part", _bucket(width).alias("bucket"), F.col("first").alias("from"), F.col("last").alias("to"),
                            F.col("hashed").alias("grown"), F.col("nodes").alias("inside"), "top", F.col("proof").alias("further"))
        nodes = levels.pop()
        beside = [F.array_join(F.transform(F.filter("inside", outside), lambda n: n["digest"]), "").alias(name) for name, outside in
                  (("left", lambda n: n["last"] < F.col("first")), ("right", lambda n: n["first"] > F.col("last")))]
        proof = F.when(F.col("grown"), F.concat(F.array(F.struct(*beside)), "further")).otherwise(F.col("further"))
        inside = (F.col("from") <= F.col("first")) & (F.col("last") <= F.col("to"))
        done = nodes.withColumn("bucket", _bucket(width)).join(above, ["part", "bucket"]).where(inside).select(*nodes.columns, "top", proof.alias("proof"))
        width //= fanout
        if levels and len(levels) % 4 == 0:
            done = done.checkpoint()
    return done


def _tree(rows: DataFrame, part: Column, size: Column, fanout: int) -> DataFrame:
    """``rows`` (``rank`` from 0 over all parts, ``digest``) with ``top`` and ``proof`` within their part; a part is named by its first rank."""
    leaves = rows.withColumns({"part": part, "size": size, "first": F.col("rank") - part}).withColumn("last", F.col("first"))
    return _prove(leaves, leaves.agg(F.max("size")).first()[0] or 0, fanout).drop("size", "first", "last")


def with_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "source", key: str = "doc_id", fanout: int = FANOUT) -> DataFrame:
    """Add ``subroot`` (the group's top digest), ``root`` (that of all groups) and ``proof`` to rows with a ``leaf`` digest.

    Leaves stand in the order of ``key`` in their group, equal keys in that of
    the digest; groups stand in the order of their names. Nulls come first in
    both. While a group has more than one node, every ``fanout`` neighbours
    become the digest of their digests; the last run may have fewer. A table
    without rows has no root. Columns of the new names are replaced.
    """
    shared_dir(rows.sparkSession)
    named = rows.select(F.struct(*(c for c in rows.columns if c not in ("subroot", "root", "proof"))).alias("row"),
                        F.col(group).alias("name"), F.col(key).alias("key"), F.col(leaf).alias("digest"))
    ranked = with_position(named, ["name", "key", "digest"], name="rank").withColumn("rank", F.col("rank") - 1).drop("key")
    groups = ranked.groupBy(F.col("name").alias("group")).agg(F.min("rank").alias("start"), F.count(F.lit(1)).alias("members"))
    placed = ranked.join(broadcast_if_small(groups), F.col("name").eqNullSafe(F.col("group"))).drop("name", "group")
    proved = _tree(placed, F.col("start"), F.col("members"), fanout).drop("start", "members", "rank", "digest")
    tops = proved.groupBy("part").agg(F.first("top").alias("digest")).checkpoint()
    tops = with_position(tops.withColumnRenamed("part", "of"), ["of"], name="rank").withColumn("rank", F.col("rank") - 1)
    over = _tree(tops, F.lit(0).cast("long"), F.lit(tops.count()), fanout).select("of", F.col("top").alias("root"), F.col("proof").alias("onward"))
    out = proved.join(broadcast_if_small(over), F.col("part") == F.col("of"))
    return out.select("row.*", F.col("top").alias("subroot"), "root", F.concat("proof", "onward").alias("proof"))
