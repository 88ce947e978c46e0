"""Continuous heart rates per patient and 60 s window that stay right when samples come late.

Each batch stores its valid samples by minute, works out anew the patients and
minutes that it touches from all their stored samples, and replaces their rates.
So there is no limit to how late a sample may come, nothing is held in state, and
a batch reads only the minutes that it touches. A batch that runs again finds its
samples stored twice, which count once, and gives the same rates.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseframe.functions.timecols import bucket_index
from pulseframe.operators import detection as dt
from pulseframe.operators import messages as msg
from pulseframe.operators.segments import LEADS, lead_segments
from pulseframe.streaming.parts import ReplacedParts

ARRIVAL = ("broker_time", "kafka_partition", "kafka_offset")


@dataclass
class RateSink:
    """foreachBatch sink for parsed messages; samples and rates are kept under ``path``.

    ``fs`` has the sampling rate of each patient; those without one get -1 for
    every lead. ``clock="broker_time"`` cuts windows by arrival instead of sample time.
    """

    path: str
    fs: DataFrame
    seconds: int = 60
    mask: str = "zero"
    clock: str = "time"
    rates: ReplacedParts = field(init=False)

    def __post_init__(self) -> None:
        self.rates = ReplacedParts(f"{self.path}/rates", "minute")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, samples = batch.sparkSession, f"{self.path}/samples"
        rows = batch.select("signame", "time", *LEADS, *ARRIVAL, bucket_index(self.clock, self.seconds).alias("minute")).persist()
        touched = rows.select("signame", "minute").distinct().persist()
        minutes = [r.minute for r in touched.select("minute").distinct().collect()]
        if minutes:
            rows.hint("rebalance", F.col("minute")).write.mode("append").partitionBy("minute").parquet(samples)
            stored = spark.read.parquet(samples).where(F.col("minute").isin(minutes)).join(touched, ["signame", "minute"], "left_semi")
            self.rates.replace(self._recomputed(stored, batch_id, touched, minutes), batch_id)
        rows.unpersist()
        touched.unpersist()

    def _recomputed(self, stored: DataFrame, batch_id: int, touched: DataFrame, minutes: list[int]) -> DataFrame:
        """New rates of the touched patients and minutes, and the present ones of other patients in these minutes."""
        first = F.min_by(F.struct("broker_time", *LEADS), F.struct(*ARRIVAL)).alias("row")
        once = stored.groupBy("signame", "minute", "time").agg(first).select("signame", "time", "row.*")
        segments = lead_segments(once, self.seconds, clock=self.clock).join(self.fs, "signame", "left")
        new = dt.heart_rates(segments, self.seconds, self.mask).select(
            F.xxhash64("signame", "window_start").alias("id"), F.lit(batch_id + 1).cast("long").alias("batchnum"), "time", "signame",
            "hr1", "hr2", "hr3", "window_start", "n", "expected", bucket_index("window_start", self.seconds).alias("minute"))
        present = self.rates.current(stored.sparkSession, minutes)
        return new if present is None else new.unionByName(present.join(touched, ["signame", "minute"], "left_anti"))


def heart_rate_stream(messages: DataFrame, sink: RateSink, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the rate of every patient and minute up to date with the messages that have arrived."""
    return (msg.valid_rows(msg.classify_messages(messages)).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "60 seconds"})).start())
