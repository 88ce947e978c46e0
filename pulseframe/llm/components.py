"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for all nodes of links ``a``-``b``.

    Every round gives each node the smallest label beside it and then the label
    of its label, so the number of rounds grows with the logarithm of the
    longest path. Labels are written to the shared folder after each round.
    """
    shared_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component"))
    while True:
        beside = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("beside"))
        lower = labels.join(beside, labels.node == beside.a).select("node", F.col("component").alias("old"), F.least("component", "beside").alias("next"))
        further = labels.select(F.col("node").alias("next"), "component")
        after = lower.join(further, "next").select("node", "old", F.least("next", "component").alias("component")).checkpoint()
        labels = after.select("node", "component")
        if after.where("component < old").isEmpty():
            return labels
