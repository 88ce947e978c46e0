"""Streaming jobs run over the captured topic and rate table.

Each job starts its streaming query on the table files with an
``availableNow`` trigger (every file present is processed, then the query
stops), waits for it, and returns the sink's final content. In service the
same queries run with processing-time triggers on the live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.operators.alerts import hourly_runs, join_runs
from pulseframe.operators.joins import broadcast_if_small
from pulseframe.operators.monitor import latest_hr
from pulseframe.operators.records import sampling_rates
from pulseframe.session import scratch_path
from pulseframe.sources.tables import METADATA_DOCS, MESSAGES, RATES, SAMPLES, read_table, stream_path, table_path
from pulseframe.streaming import heart_rate as hrs
from pulseframe.streaming import live
from pulseframe.streaming.ingest import ingest_stream
from pulseframe.streaming.parts import CurrentRows
from pulseframe.streaming.sources import RATE_SCHEMA, read_message_stream, read_table_stream
from pulseframe.streaming.store import SAMPLE_COLUMNS, SampleStore

ONCE = {"availableNow": True}


def _topic(spark: SparkSession, base: str) -> DataFrame:
    return read_message_stream(spark, "parquet", path=stream_path(base, MESSAGES))


def ingest_sample_stream(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Rows the ingest stream appends to the store (new (signame, time) keys only)."""
    work = work or scratch_path(spark, "ingest")
    store = SampleStore(write_path=f"{work}/store", read_paths=[table_path(base, SAMPLES)])
    query = ingest_stream(_topic(spark, base), store, f"{work}/quarantine", f"{work}/checkpoint", ONCE)
    query.awaitTermination()
    appended = store.appended(spark)
    if appended is None:
        return read_table(spark, base, SAMPLES).select(*SAMPLE_COLUMNS).where(F.lit(False))
    return appended.select(*SAMPLE_COLUMNS)


def stream_sample_counts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Distinct valid samples per patient and 10 s window, updated as messages arrive."""
    work = work or scratch_path(spark, "counts")
    sink = live.SampleCounts(work)
    live.sample_count_stream(_topic(spark, base), sink, f"{work}/checkpoint", trigger=ONCE).awaitTermination()
    found = sink.current(spark)
    return spark.createDataFrame([], "signame string, window_start timestamp, samples long") if found is None else found


def live_latest_hr(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Each patient's current average rate, maintained as rate rows arrive."""
    work = work or scratch_path(spark, "live-hr")
    rates = read_table_stream(spark, stream_path(base, RATES), RATE_SCHEMA)
    sink = CurrentRows(f"{work}/current", "signame")
    live.latest_hr_stream(rates, sink, f"{work}/checkpoint", trigger=ONCE).awaitTermination()
    found = sink.current(spark)
    return latest_hr(read_table(spark, base, RATES).limit(0)) if found is None else found.select("signame", "time", "batchnum", "avg_hr")


def live_rate_alerts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Alerts for patients whose heart rate stays too fast or too slow, updated as readings arrive in any order."""
    work = work or scratch_path(spark, "alerts")
    sink = live.RateAlerts(work)
    rates = read_table_stream(spark, stream_path(base, RATES), RATE_SCHEMA)
    live.rate_alert_stream(rates, sink, f"{work}/checkpoint", trigger=ONCE).awaitTermination()
    found = sink.current(spark)
    return join_runs(hourly_runs(read_table(spark, base, RATES).limit(0))) if found is None else found


LIVE_RATE_ALERTS_SQL = """
WITH once AS (SELECT signame, time, batchnum, hr1, hr2, hr3, min(id) AS id FROM hr_readings GROUP BY ALL),
rated AS (SELECT *, list_avg(list_filter([hr1, hr2, hr3], lambda x: isfinite(x) AND x <> -1)) AS rate FROM once),
kinds AS (SELECT *, CASE WHEN rate > 100 THEN 'fast' WHEN rate < 60 THEN 'slow' ELSE 'normal' END AS kind
          FROM rated WHERE rate IS NOT NULL AND signame IS NOT NULL AND time IS NOT NULL),
marked AS (SELECT *, CASE WHEN kind = lag(kind) OVER w AND epoch_us(time) - epoch_us(lag(time) OVER w) <= 300000000
                          THEN 0 ELSE 1 END AS begins
           FROM kinds WINDOW w AS (PARTITION BY signame ORDER BY time, batchnum, id)),
runs AS (SELECT *, sum(begins) OVER (PARTITION BY signame ORDER BY time, batchnum, id ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT signame, kind, min(time) AS start_time, max(time) AS end_time, count(*) AS readings,
       CASE kind WHEN 'fast' THEN max(rate) ELSE min(rate) END AS peak
FROM runs WHERE kind <> 'normal' GROUP BY signame, run, kind HAVING count(*) >= 3"""


def stream_heart_rates(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """One rate per lead for every patient and minute with enough samples, kept up to date however late they arrive."""
    fs = broadcast_if_small(sampling_rates(read_table(spark, base, METADATA_DOCS)))
    sink = hrs.RateSink(work or scratch_path(spark, "stream-hr"), fs)
    hrs.heart_rate_stream(_topic(spark, base), sink, f"{sink.path}/checkpoint", trigger=ONCE).awaitTermination()
    found = sink.rates.current(spark)
    if found is not None:
        return found.drop("minute")
    return spark.createDataFrame([], "id long, batchnum long, time timestamp, signame string, hr1 double, hr2 double, hr3 double, window_start timestamp, n long, expected double")


def preview_batches(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The first ten parsed messages of each micro-batch, as printed for operators."""
    work = work or scratch_path(spark, "preview")
    sink = live.PreviewSink(f"{work}/preview", 10)
    live.preview_stream(_topic(spark, base), sink, f"{work}/checkpoint", trigger=ONCE).awaitTermination()
    found = sink.kept(spark)
    if found is not None:
        return found
    return spark.createDataFrame([], "kafka_partition int, kafka_offset long, broker_time timestamp, signame string, time timestamp, ecg1 double, ecg2 double, ecg3 double, batch_id long")
