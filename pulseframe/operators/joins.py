"""Join helpers: broadcast a dimension only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.session import shared_dir

# Largest dimension (rows) shipped whole to every task; beyond it the join
# shuffles and adaptive execution handles skew.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a dimension for broadcast when it holds at most ``limit`` rows.

    The count runs on the small side only (metadata, manifest, headers), so
    the check is cheap; a side over the limit is joined with a shuffle.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def broadcast_groups(df: DataFrame) -> DataFrame:
    """``broadcast_if_small`` for the result of a grouping, which is computed once and not again for the count."""
    shared_dir(df.sparkSession)
    return broadcast_if_small(df.checkpoint())
