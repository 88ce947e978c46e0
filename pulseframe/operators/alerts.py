"""Alerts for heart rates that stay too fast or too slow.

An alert is a run of consecutive readings of one kind. Each hour of a patient is
summed up as runs; those at its edges may go on in the hours beside it, and
``join_runs`` puts them together. So a late reading changes the runs of its own
hour only, and alerts never need more than the runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions.rates import valid_rates
from pulseframe.functions.timecols import MICROS_PER_SECOND, bucket_index, micros
from pulseframe.operators.monitor import dedupe_hr_readings

HOUR = 3600
FAST, SLOW = 100.0, 60.0
MIN_READINGS = 3
MAX_STEP_SECONDS = 300


def _too_far(time: str, before: str) -> Column:
    return micros(time) - micros(before) > MAX_STEP_SECONDS * MICROS_PER_SECOND


def hourly_runs(readings: DataFrame, fast: float = FAST, slow: float = SLOW) -> DataFrame:
    """Longest runs of readings of one kind (fast, slow or normal) within each hour of a patient.

    A reading's rate is the mean of its valid leads; readings without any, and
    those without a patient or time, are left out. Retried inserts count once.
    """
    rate = F.aggregate("rates", F.lit(0.0), lambda a, b: a + b) / F.size("rates")
    rated = (dedupe_hr_readings(readings).where("signame is not null and time is not null").withColumn("rates", valid_rates())
             .where(F.size("rates") > 0).select("signame", bucket_index("time", HOUR).alias("hour"), "time", "batchnum", "id", rate.alias("rate")))
    kinds = rated.withColumn("kind", F.when(F.col("rate") > fast, "fast").when(F.col("rate") < slow, "slow").otherwise("normal"))
    order = Window.partitionBy("signame", "hour").orderBy("time", "batchnum", "id")
    before = kinds.withColumns({"last_kind": F.lag("kind").over(order), "last_time": F.lag("time").over(order)})
    begins = F.when((F.col("kind") == F.col("last_kind")) & ~_too_far("time", "last_time"), 0).otherwise(1)
    numbered = before.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
    return numbered.groupBy("signame", "hour", "run", "kind").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count(F.lit(1)).alias("readings"),
        F.min("rate").alias("lowest"), F.max("rate").alias("highest"))


def join_runs(runs: DataFrame, min_readings: int = MIN_READINGS) -> DataFrame:
    """Alerts: runs of ``min_readings`` or more fast or slow readings, put together over the edges of hours."""
    order = Window.partitionBy("signame").orderBy("hour", "run")
    before = runs.withColumns({"last_kind": F.lag("kind").over(order), "last_time": F.lag("end_time").over(order)})
    goes_on = (F.col("run") == 1) & (F.col("kind") == F.col("last_kind")) & ~_too_far("start_time", "last_time")
    whole = (before.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("alert", F.sum("begins").over(order))
             .groupBy("signame", "alert", "kind").agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                                                      F.sum("readings").alias("readings"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest")))
    peak = F.when(F.col("kind") == "fast", F.col("highest")).otherwise(F.col("lowest"))
    return whole.where((F.col("kind") != "normal") & (F.col("readings") >= min_readings)).select(
        "signame", "kind", "start_time", "end_time", "readings", peak.alias("peak"))
