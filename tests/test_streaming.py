import glob
import os
import shutil
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulseframe.functions.timecols import bucket_start
from pulseframe.operators import messages as msg
from pulseframe.operators import monitor
from pulseframe.operators.detection import heart_rates
from pulseframe.operators.records import sampling_rates
from pulseframe.operators.segments import lead_segments
from pulseframe.plans import streams
from pulseframe.streaming import heart_rate as hrs
from pulseframe.streaming import live
from pulseframe.streaming import parts as parts_module
from pulseframe.streaming.ingest import ingest_stream
from pulseframe.streaming.parts import GROUPS, CurrentRows
from pulseframe.streaming.sources import MESSAGE_SCHEMA, RATE_SCHEMA, read_message_stream
from pulseframe.streaming.store import SAMPLE_COLUMNS, SampleStore

ONCE = {"availableNow": True}


def _land_in_parts(df, folder, order_col, parts=3):
    """Write a table as several files ordered by ``order_col`` (a stand-in for topic segments)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col, "kafka_offset")))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _copy_part(spark, src, landing, name):
    spark.read.parquet(src).coalesce(1).write.parquet(os.path.join(landing, name))


@pytest.fixture(scope="module")
def tiny_topic(spark, sf_tiny):
    work = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    raw = spark.read.parquet(f"{sf_tiny}/ecg_messages.parquet")
    return raw, _land_in_parts(raw, work, "broker_time")


def _stream(spark, landing):
    return read_message_stream(spark, "parquet", {"recursiveFileLookup": "true"}, path=landing,
                               max_files_per_trigger=1)


def test_ingest_restart_and_replay(spark, sf_tiny, tiny_topic):
    raw, parts = tiny_topic
    work = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    landing = os.path.join(work, "landing")
    stored_path = f"{sf_tiny}/stored_samples.parquet"
    store = SampleStore(write_path=f"{work}/store", read_paths=[stored_path])
    ckpt, quarantine = f"{work}/ckpt", f"{work}/quarantine"
    _copy_part(spark, parts[0], landing, "a")
    ingest_stream(_stream(spark, landing), store, quarantine, ckpt, ONCE).awaitTermination()
    first_run = store.appended(spark).count()
    # Restart on the same checkpoint after more messages arrive.
    _copy_part(spark, parts[1], landing, "b")
    _copy_part(spark, parts[2], landing, "c")
    ingest_stream(_stream(spark, landing), store, quarantine, ckpt, ONCE).awaitTermination()
    added = store.appended(spark).select(*SAMPLE_COLUMNS)
    total = added.count()
    # Running again with nothing new adds no rows.
    ingest_stream(_stream(spark, landing), store, quarantine, ckpt, ONCE).awaitTermination()
    assert store.appended(spark).count() == total >= first_run

    stored = spark.read.parquet(stored_path)
    expected = msg.new_samples(msg.parsed_messages(raw), stored)
    got = added.select("signame", "time", "ecg1", "ecg2", "ecg3")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert added.select("id").distinct().count() == total
    max_stored = stored.agg(F.max("id")).first()[0]
    assert added.where(F.col("id") <= max_stored).count() == 0
    assert added.where(F.col("batchnum") < 1).count() == 0
    assert spark.read.parquet(quarantine).count() == msg.rejected_messages(raw).count()


def test_stream_counts_equal_batch(spark, tiny_topic):
    raw, parts = tiny_topic
    work = tempfile.mkdtemp(prefix="counts-", dir="/tmp")
    landing = os.path.join(work, "landing")
    for i, p in enumerate(parts):
        _copy_part(spark, p, landing, f"p{i}")
    sink = live.SampleCounts(work)
    live.sample_count_stream(_stream(spark, landing), sink, f"{work}/ckpt", trigger=ONCE).awaitTermination()
    got = sink.current(spark)
    valid = msg.parsed_messages(raw)
    want = (valid.withColumn("window_start", bucket_start("time", 10))
            .groupBy("signame", "window_start").agg(F.count_distinct("time").alias("samples")))
    assert got.select("signame", "window_start", "samples").exceptAll(want).count() == 0
    assert want.exceptAll(got.select("signame", "window_start", "samples")).count() == 0


def test_stream_counts_keep_late_messages_over_a_restart(spark, tiny_topic):
    raw, _ = tiny_topic
    work = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    landing = os.path.join(work, "landing")
    # Made up for the test: 11:10 arrives after 12:00, and 12:00 is sent again.
    for i, clock in enumerate(("12:00:01", "11:00:00", "11:10:00", "12:00:01", "12:00:02")):
        part = raw.limit(1).withColumns({"value": F.lit(f"p1,2024-03-04 {clock}+00:00,0.1,0.2,0.3"), "kafka_offset": F.lit(i).cast("long")})
        part.coalesce(1).write.parquet(os.path.join(landing, f"p{i}"))
        if i != 1:
            live.sample_count_stream(_stream(spark, landing), live.SampleCounts(work), f"{work}/ckpt", trigger=ONCE).awaitTermination()
    sink = live.SampleCounts(work)
    sink(msg.valid_rows(msg.classify_messages(part), ("signame", "time")), 99)
    got = {r.window_start.strftime("%H:%M:%S"): r.samples for r in sink.current(spark).collect()}
    assert got == {"11:00:00": 1, "11:10:00": 1, "12:00:00": 2}


def _topic_table(spark, messages, files):
    """A base folder whose message table is one file, or a folder of ``files`` files."""
    base = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    rows = [("ecg", 0, i, datetime(2024, 3, 4, 12), None, m) for i, m in enumerate(messages)]
    folder = f"{base}/{'' if files > 1 else 'landed-'}ecg_messages.parquet"
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(files).write.parquet(folder)
    if files == 1:
        shutil.copy(glob.glob(f"{folder}/part-*")[0], f"{base}/ecg_messages.parquet")
    return base


# Made up for the test: the second message is sent twice and the last one is broken.
MESSAGES = [f"p1,2024-03-04 12:00:0{s}+00:00,0.1,0.2,0.3" for s in (1, 2, 2)] + ["p1,broken"]


@pytest.mark.parametrize("files", [1, 3])
def test_preview_reads_a_table_of_one_or_many_files(spark, files):
    got = streams.preview_batches(spark, _topic_table(spark, MESSAGES, files))
    assert sorted(r.time.second for r in got.collect()) == [1, 2, 2]


@pytest.mark.parametrize("files", [1, 3])
def test_sample_counts_read_a_table_of_one_or_many_files(spark, files):
    got = streams.stream_sample_counts(spark, _topic_table(spark, MESSAGES, files))
    assert [(r.signame, r.samples) for r in got.collect()] == [("p1", 2)]


def test_sample_counts_without_a_valid_message(spark):
    got = streams.stream_sample_counts(spark, _topic_table(spark, ["p1,broken"], 1))
    assert got.columns == ["signame", "window_start", "samples"] and got.count() == 0


@pytest.mark.parametrize("job", [streams.live_latest_hr, streams.live_rate_alerts])
def test_rate_streams_read_a_folder(spark, job):
    base = tempfile.mkdtemp(prefix="rates-", dir="/tmp")
    rows = [(i, i, datetime(2024, 3, 4, 12, i), "p1", 150.0, 150.0, 150.0) for i in range(4)]
    spark.createDataFrame(rows, RATE_SCHEMA).repartition(2).write.parquet(f"{base}/hr_readings.parquet")
    assert [r.signame for r in job(spark, base).collect()] == ["p1"]


def test_live_latest_hr_equals_batch(spark, sf_small):
    work = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    rates = spark.read.parquet(f"{sf_small}/hr_readings.parquet")
    landing = os.path.join(work, "landing")
    # Later files carry earlier times too: arrival order must not matter.
    for i, frac in enumerate((0, 1, 2)):
        rates.where(F.col("id") % 3 == frac).coalesce(1).write.parquet(os.path.join(landing, f"r{i}"))
    stream = spark.readStream.schema(RATE_SCHEMA).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(landing)
    sink = CurrentRows(f"{work}/current", "signame")
    live.latest_hr_stream(stream, sink, f"{work}/ckpt", trigger=ONCE).awaitTermination()
    got = sink.current(spark).select("signame", "time", "batchnum", "avg_hr")
    want = monitor.latest_hr(rates)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_current_rows_keep_their_size(spark, monkeypatch):
    monkeypatch.setattr(parts_module, "VERSIONS", 2)
    path = tempfile.mkdtemp(prefix="current-", dir="/tmp") + "/rows"
    sink = CurrentRows(path, "signame")
    assert sink.current(spark) is None
    for i in range(6):
        if i == 4:
            sink = CurrentRows(path, "signame")  # a restart
        sink(spark.createDataFrame([("all", i), (f"p{i}", i)], "signame string, v long"), i)
    sink(spark.createDataFrame([], "signame string, v long"), 6)
    assert {tuple(r) for r in sink.current(spark).collect()} == {("all", 5)} | {(f"p{i}", i) for i in range(6)}
    versions = [len(os.listdir(f"{path}/{p}")) for p in os.listdir(path) if p.startswith("part=")]
    assert len(versions) <= GROUPS and max(versions) <= 4  # two of each run


def test_stream_rates_equal_batch_for_late_samples_and_restarts(spark, sf_tiny, tiny_topic):
    raw, parts = tiny_topic
    work = tempfile.mkdtemp(prefix="hr-", dir="/tmp")
    landing = os.path.join(work, "landing")
    fs = sampling_rates(spark.read.parquet(f"{sf_tiny}/metadata_docs.parquet"))
    # The last part of the day comes first, and each run of the query is a restart.
    for name, own in (("p2", parts[2]), ("p0", parts[0]), ("p1", parts[1])):
        _copy_part(spark, own, landing, name)
        sink = hrs.RateSink(f"{work}/out", fs)
        hrs.heart_rate_stream(_stream(spark, landing), sink, f"{work}/ckpt", trigger=ONCE).awaitTermination()
    columns = ["signame", "window_start", "time", "n", "hr1", "hr2", "hr3"]
    got = sink.rates.current(spark).select(*columns)
    first = msg.first_per_key(msg.parsed_messages(raw), ("signame", "time"))
    batch = heart_rates(lead_segments(first).join(fs, "signame", "left")).select(*columns)
    rounded = [{tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()} for df in (got, batch)]
    assert got.count() == batch.count() == len(rounded[0]) and rounded[0] == rounded[1]
    known = {r.signame for r in fs.collect()}
    assert {(r.hr1, r.hr2, r.hr3) for r in got.collect() if r.signame not in known} <= {(-1.0, -1.0, -1.0)}
