"""Live views kept fresh as messages and readings arrive.

Replaying a batch writes identical rows again, so no view changes by it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseframe.functions.rates import RATE_COLUMNS, average_hr
from pulseframe.functions.timecols import MICROS_PER_SECOND, bucket_index, bucket_start, micros
from pulseframe.operators import messages as msg
from pulseframe.operators.alerts import HOUR, hourly_runs, join_runs
from pulseframe.streaming.parts import CurrentRows, ReplacedParts
from pulseframe.streaming.store import _exists

MOST_SPANS = 50


class UpsertLog:
    """foreachBatch sink appending update-mode rows tagged with their batch id."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_pf_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(self.path)

    def current(self, spark: SparkSession, key) -> DataFrame | None:
        """The latest row per key; None before the first write."""
        if not _exists(spark, self.path):
            return None
        key = list(key)
        log = spark.read.parquet(self.path)
        values = [c for c in log.columns if c not in key and c != "_pf_batch"]
        latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("_pf_batch")).alias("_pf_v"))
        return latest.select(*key, *[F.col(f"_pf_v.{c}").alias(c) for c in values])


def latest_hr_updates(rates: DataFrame) -> DataFrame:
    """Streaming aggregation: each patient's latest reading by (time, batchnum, id)."""
    scored = rates.withColumn("avg_hr", average_hr(RATE_COLUMNS, "zero"))
    return scored.groupBy("signame").agg(
        F.max_by(F.struct("time", "batchnum", "avg_hr"), F.struct("time", "batchnum", "id")).alias("_pf_last")
    ).select("signame", "_pf_last.time", "_pf_last.batchnum", "_pf_last.avg_hr")


def latest_hr_stream(rates: DataFrame, sink: CurrentRows, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    return (latest_hr_updates(rates).writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "2 seconds"}))
            .start())


class SampleCounts:
    """foreachBatch sink that keeps distinct sample times and recounts the windows a batch touches.

    Every (patient, time) is appended to a table of keys by hour, however late it
    is. Of each hour that a batch touches, only files with times in its windows are read.
    Counts are of distinct keys, so replaying a batch changes nothing.
    """

    def __init__(self, path: str, seconds: int = 10):
        self.keys, self.seconds = f"{path}/keys", seconds
        self.totals = UpsertLog(f"{path}/totals")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.distinct().withColumns({"window_start": bucket_start("time", self.seconds), "hour": bucket_index("time", 3600)}).persist()
        if not rows.isEmpty():
            rows.write.mode("append").partitionBy("hour").parquet(self.keys)
            touched = rows.select("hour", "signame", "window_start").distinct()
            known = spark.read.parquet(self.keys).where(self._spans(rows))
            counts = known.join(touched, ["hour", "signame", "window_start"], "left_semi").groupBy("signame", "window_start")
            self.totals(counts.agg(F.count_distinct("time").alias("samples")), batch_id)
        rows.unpersist()

    def _spans(self, rows: DataFrame) -> Column:
        """Whether a stored key lies between the first and last window of its hour in ``rows``."""
        start = micros("window_start")
        hours = rows.groupBy("hour").agg(F.min(start).alias("first"), F.max(start).alias("last")).collect()
        inside = F.col("hour").isin([h.hour for h in hours])
        if len(hours) > MOST_SPANS:  # so many hours come only when old messages are loaded
            return inside
        end = self.seconds * MICROS_PER_SECOND
        spans = [(F.col("hour") == h.hour) & (F.col("time") >= F.timestamp_micros(F.lit(h.first)))
                 & (F.col("time") < F.timestamp_micros(F.lit(h.last + end))) for h in hours]
        return inside & reduce(or_, spans)

    def current(self, spark: SparkSession) -> DataFrame | None:
        """The latest count of every patient and window; None before the first valid message."""
        found = self.totals.current(spark, ["signame", "window_start"])
        return None if found is None else found.select("signame", "window_start", "samples")


def sample_count_stream(messages: DataFrame, sink: SampleCounts, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count distinct valid samples per patient and window of sample time; late messages count like others."""
    keys = msg.valid_rows(msg.classify_messages(messages), ("signame", "time"))
    return (keys.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"})).start())


class PreviewSink:
    """Print the first rows of every micro-batch and keep them for inspection."""

    def __init__(self, path: str, n: int = 10):
        self.path = path
        self.n = n

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        head = batch.limit(self.n).withColumn("batch_id", F.lit(batch_id).cast("long"))
        head = head.persist()
        head.show(self.n, truncate=False)
        head.write.mode("append").parquet(self.path)
        head.unpersist()

    def kept(self, spark: SparkSession) -> DataFrame | None:
        """The rows printed so far; None before the first batch."""
        return spark.read.parquet(self.path) if _exists(spark, self.path) else None


def preview_stream(messages: DataFrame, sink: PreviewSink, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Parsed messages of each micro-batch, first ``n`` printed (the console view)."""
    parsed = msg.valid_rows(msg.classify_messages(messages), (
        "kafka_partition", "kafka_offset", "broker_time", "signame", "time", "ecg1", "ecg2", "ecg3"))
    return (parsed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"})).start())


def console_preview(messages: DataFrame, n: int = 10) -> StreamingQuery:
    """The plain console sink variant for interactive use."""
    parsed = msg.valid_rows(msg.classify_messages(messages), ("signame", "time", "ecg1", "ecg2", "ecg3"))
    return parsed.writeStream.format("console").option("numRows", n).option("truncate", False).start()


class RateAlerts:
    """foreachBatch sink that keeps alerts right for readings in any order.

    Readings are stored by hour. The runs of the hours that a batch touches are
    worked out anew from their stored readings, so late and repeated readings count
    as if they had come in order.
    """

    def __init__(self, path: str):
        self.readings = f"{path}/readings"
        self.runs = ReplacedParts(f"{path}/runs", "hour")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("hour", bucket_index("time", HOUR)).where("hour is not null").persist()
        hours = [r.hour for r in rows.select("hour").distinct().collect()]
        if hours:
            rows.write.mode("append").partitionBy("hour").parquet(self.readings)
            stored = batch.sparkSession.read.parquet(self.readings).where(F.col("hour").isin(hours))
            self.runs.replace(hourly_runs(stored), batch_id)
        rows.unpersist()

    def current(self, spark: SparkSession) -> DataFrame | None:
        """All alerts so far; None before the first reading."""
        runs = self.runs.current(spark)
        return None if runs is None else join_runs(runs)


def rate_alert_stream(rates: DataFrame, sink: RateAlerts, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return (rates.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "60 seconds"})).start())
