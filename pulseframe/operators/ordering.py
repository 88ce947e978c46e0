"""Order-dependent helpers that stay distributed.

``with_position`` numbers rows in a total order without moving the whole
table into one task: the rows are range-partitioned and sorted, each
partition is numbered locally, and the per-partition row counts (one row per
partition, so a proven small table) give the offsets. Positions within a
group are the global position minus the group's first position.

``consecutive_pairs`` pairs every row of a series with its predecessor in
time. It windows within (key, time bucket) and joins bucket boundaries
through a per-bucket summary, so a patient holding a large share of the
rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions.timecols import bucket_index
from pulseframe.operators.joins import broadcast_groups
from pulseframe.session import shared_dir

_PART = "_pf_part"
_MONO = "_pf_mono"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_position(df: DataFrame, order_by, partition_by=(), name: str = "seq") -> DataFrame:
    """Add a 1-based position in the order (partition_by..., order_by...).

    ``order_by`` must make the order total (end it with a unique column) for
    positions to be reproducible. With ``partition_by`` the numbering restarts
    at 1 in every group.
    """
    partition_by = list(partition_by)
    keys = [_as_col(c) for c in partition_by] + [_as_col(c) for c in order_by]
    spark = df.sparkSession
    shared_dir(spark)
    ranged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_MONO, F.monotonically_increasing_id()))
    # Materialise so partition ids and local numbers are fixed for both uses below.
    ranged = ranged.checkpoint(eager=True)
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_pf_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_pf_n").over(before), F.lit(0)).alias("_pf_off"))
    out = (ranged.join(F.broadcast(offsets), _PART)
           .withColumn(name, F.col("_pf_off") + local + F.lit(1))
           .drop(_PART, _MONO, "_pf_off"))
    if partition_by:
        firsts = out.groupBy(*partition_by).agg(F.min(name).alias("_pf_first"))
        out = (out.join(broadcast_groups(firsts), partition_by)
               .withColumn(name, F.col(name) - F.col("_pf_first") + F.lit(1))
               .drop("_pf_first"))
    return out


def consecutive_pairs(df: DataFrame, key: str, time: str, tie: str | None = None,
                      bucket_seconds: int = 60, prev_name: str = "prev_time") -> DataFrame:
    """Each row with the time of the previous row of the same key, in time order.

    The first row of a key has a null previous time. ``tie`` breaks equal
    times. Work is split by (key, bucket of ``bucket_seconds``).
    """
    order = [F.col(time)] + ([F.col(tie)] if tie else [])
    bucketed = df.withColumn("_pf_bucket", bucket_index(time, bucket_seconds))
    inner = Window.partitionBy(key, "_pf_bucket").orderBy(*order)
    with_prev = bucketed.withColumn("_pf_prev_in", F.lag(time).over(inner))
    summary = bucketed.groupBy(key, "_pf_bucket").agg(F.max(time).alias("_pf_last"))
    prev_bucket = Window.partitionBy(key).orderBy("_pf_bucket")
    boundary = summary.select(key, "_pf_bucket", F.lag("_pf_last").over(prev_bucket).alias("_pf_prev_bucket"))
    return (with_prev.join(boundary, [key, "_pf_bucket"])
            .withColumn(prev_name, F.coalesce(F.col("_pf_prev_in"), F.col("_pf_prev_bucket")))
            .drop("_pf_bucket", "_pf_prev_in", "_pf_prev_bucket"))
