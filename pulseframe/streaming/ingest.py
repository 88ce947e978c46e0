"""Continuous ingestion: topic -> validate -> insert-if-absent into the store.

Each micro-batch
1. validates and parses every message; rejects go (once per topic,
   partition and offset) to the quarantine table with their raw value,
   reason and batch id,
2. (copies of a message share its sample key and collapse in step 3),
3. keeps the earliest message per (signame, time) by (broker_time,
   partition, offset),
4. removes keys already stored (looking only at the span of time it covers),
5. tags rows with the batch number (batch id + 1) and fresh ids above the
   store's largest id (read once per run, then carried from batch to batch),
   and appends them partitioned by 1-minute chunk.

A batch replayed after a failure finds its keys stored and adds nothing;
progress is kept in the checkpoint location. Late rows are stored like any
other row (there is no watermark).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseframe.functions.timecols import micros
from pulseframe.operators import messages as msg
from pulseframe.streaming.store import SAMPLE_COLUMNS, SampleStore, _exists


@dataclass
class IngestSink:
    store: SampleStore
    quarantine_path: str
    # Largest id handed out so far; read from the store once per query run.
    high_water: int | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = msg.classify_messages(batch).persist()
        new = None
        try:
            self._quarantine(classified, batch_id)
            valid = msg.valid_rows(classified)
            first_time, last_time = valid.agg(F.min(micros("time")), F.max(micros("time"))).first()
            if first_time is None:
                return
            stored = self.store.keys_between(spark, first_time, last_time)
            new = msg.first_per_key(valid, ("signame", "time")).join(stored, ["signame", "time"], "left_anti").persist()
            counts = dict(new.groupBy(F.spark_partition_id()).count().collect())
            if not counts:
                return
            if self.high_water is None:
                self.high_water = self.store.max_id(spark)
            rows = new.withColumns({"id": _ids(counts, self.high_water), "batchnum": F.lit(batch_id + 1).cast("long")})
            self.store.append(rows.select(*SAMPLE_COLUMNS))
            self.high_water += sum(counts.values())
        finally:
            classified.unpersist()
            if new is not None:
                new.unpersist()

    def _quarantine(self, classified: DataFrame, batch_id: int) -> None:
        """Write the batch's rejects to a folder of its own; those that an earlier try has written are left out."""
        spark = classified.sparkSession
        path = f"{self.quarantine_path}/batch_id={batch_id}"
        columns = (*msg.MESSAGE_KEY, "broker_time", "raw", "reason")
        rejects = msg.distinct_messages(msg.reject_rows(classified.withColumnRenamed("value", "raw"), columns))
        if _exists(spark, path):
            written = spark.read.schema(rejects.schema).parquet(path).select(*msg.MESSAGE_KEY)
            rejects = rejects.join(written, list(msg.MESSAGE_KEY), "left_anti")
        rejects.write.mode("append").parquet(path)


def _ids(counts: dict[int, int], after: int) -> Column:
    """Consecutive ids above ``after`` for rows whose number per partition is known; no sort or shuffle is needed."""
    starts = dict(zip(sorted(counts), accumulate((counts[p] for p in sorted(counts)), initial=after + 1)))
    start = F.create_map(*[F.lit(v) for p, n in starts.items() for v in (p, n - (p << 33))])[F.spark_partition_id()]
    return start + F.monotonically_increasing_id()


def ingest_stream(messages: DataFrame, store: SampleStore, quarantine_path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest query; ``trigger`` defaults to a 2 s processing-time trigger."""
    trigger = trigger or {"processingTime": "2 seconds"}
    return (messages.writeStream.foreachBatch(IngestSink(store, quarantine_path))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())
