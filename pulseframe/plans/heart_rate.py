"""Heart-rate jobs: filtered segments, detected beats and per-lead rates.

The rate chain runs per patient-window with one shuffle (grouping samples
into windows); filtering and detection run as Arrow-batched UDFs on the
segment arrays, the rest with built-in array functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions.timecols import bucket_index, bucket_start
from pulseframe.operators import detection as dt
from pulseframe.operators import messages as msg
from pulseframe.operators.beats import explode_positions
from pulseframe.operators.joins import broadcast_if_small
from pulseframe.operators.records import sampling_rates
from pulseframe.operators.segments import MIN_SAMPLES, lead_segments
from pulseframe.plans.messages import CLASSIFIED_MESSAGES_SQL
from pulseframe.session import scratch_path, shared_dir
from pulseframe.sources.tables import MESSAGES, METADATA_DOCS, RATES, SAMPLES, read_table
from pulseframe.streaming.parts import ReplacedParts

WINDOW_SECONDS = 60


def _fs(spark: SparkSession, base: str) -> DataFrame:
    return broadcast_if_small(sampling_rates(read_table(spark, base, METADATA_DOCS)))


def bandpass_filter_leads(spark: SparkSession, base: str) -> DataFrame:
    """Every lead segment of patients with a sampling rate, band-passed 3-45 Hz."""
    segs = lead_segments(read_table(spark, base, SAMPLES)).join(_fs(spark, base), "signame")
    return dt.in_small_batches(segs).select("signame", "window_start", "lead", "fs", "n", dt.bandpass("signal", "fs").alias("filtered"))


def detect_r_peaks(spark: SparkSession, base: str) -> DataFrame:
    """R-peak positions in every filtered, masked lead segment (Hamilton's detector)."""
    filtered = bandpass_filter_leads(spark, base)
    masked = filtered.withColumn("clean", F.transform(
        "filtered", lambda v: F.when(F.abs(v) > F.lit(0.05), v).otherwise(F.lit(0.0))))
    peaks = masked.select("signame", "window_start", "lead", dt.detect_r_peaks("clean", "fs").alias("_pf_p"))
    return explode_positions(peaks, "_pf_p")


def stored_windows(spark: SparkSession, base: str) -> DataFrame:
    """Lead segments of every stored patient-minute, with the patient's fs, or null if it is not known."""
    samples = read_table(spark, base, SAMPLES)
    return lead_segments(samples, WINDOW_SECONDS).join(_fs(spark, base), "signame", "left")


def batch_heart_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per-lead rates of every patient-minute of the sample store, with each patient's fs."""
    return dt.heart_rates(stored_windows(spark, base), WINDOW_SECONDS, mask="zero")


def heart_rates_drop_mask(spark: SparkSession, base: str) -> DataFrame:
    """Per-lead rates with low-amplitude samples deleted, reproducing historic values."""
    return dt.heart_rates(stored_windows(spark, base), WINDOW_SECONDS, mask="drop")


def arrival_window_heart_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per-lead rates over 60 s windows of broker arrival time, from the topic."""
    valid = msg.parsed_messages(read_table(spark, base, MESSAGES))
    first = valid.groupBy("signame", "time").agg(
        F.min_by(F.struct("broker_time", "ecg1", "ecg2", "ecg3"),
                 F.struct("broker_time", "kafka_partition", "kafka_offset")).alias("_pf_m"))
    samples = first.select("signame", "time", "_pf_m.*")
    windows = lead_segments(samples, WINDOW_SECONDS, clock="broker_time").join(_fs(spark, base), "signame", "left")
    return dt.heart_rates(windows, WINDOW_SECONDS, mask="zero")


def described_minutes(rates: DataFrame) -> DataFrame:
    """Patient-minutes with a rate row, and when the last one was written.

    A row written at t describes the last minute that ended at or before t.
    """
    ended = F.timestamp_micros(F.unix_micros(bucket_start("time", WINDOW_SECONDS)) - F.lit(WINDOW_SECONDS * 1_000_000))
    return rates.groupBy("signame", ended.alias("window_start")).agg(F.max("time").alias("written"))


def missing_minutes(samples: DataFrame, rates: DataFrame) -> DataFrame:
    """Patient-minutes with enough stored samples for a rate, but without a rate row."""
    stored = samples.groupBy("signame", bucket_start("time", WINDOW_SECONDS).alias("window_start")).count()
    return (stored.where(F.col("count") >= MIN_SAMPLES)
            .join(described_minutes(rates), ["signame", "window_start"], "left_anti").select("signame", "window_start"))


def stale_minutes(messages: DataFrame, rates: DataFrame) -> DataFrame:
    """Patient-minutes with a sample that first arrived after their last rate row was written."""
    first = msg.parsed_messages(messages).groupBy("signame", "time").agg(F.min("broker_time").alias("arrived"))
    minutes = first.groupBy("signame", bucket_start("time", WINDOW_SECONDS).alias("window_start")).agg(F.max("arrived").alias("arrived"))
    return (minutes.join(described_minutes(rates), ["signame", "window_start"])
            .where(F.col("arrived") > F.col("written")).select("signame", "window_start"))


def rates_to_repair(spark: SparkSession, base: str) -> DataFrame:
    """Every patient-minute whose rate is missing or older than a late sample, with the reason."""
    rates = read_table(spark, base, RATES)
    missing = missing_minutes(read_table(spark, base, SAMPLES), rates).withColumn("reason", F.lit("missing"))
    return missing.union(stale_minutes(read_table(spark, base, MESSAGES), rates).withColumn("reason", F.lit("stale")))


RATES_TO_REPAIR_SQL = CLASSIFIED_MESSAGES_SQL + """,
described AS (
  SELECT signame, epoch_us(time) // 60000000 - 1 AS m, max(time) AS written FROM hr_readings GROUP BY ALL),
stored AS (SELECT signame, epoch_us(time) // 60000000 AS m FROM stored_samples GROUP BY ALL HAVING count(*) >= 4),
arrivals AS (SELECT signame, time, min(broker_time) AS arrived FROM valid GROUP BY ALL),
late AS (SELECT signame, epoch_us(time) // 60000000 AS m, max(arrived) AS arrived FROM arrivals GROUP BY ALL)
SELECT signame, make_timestamp(m * 60000000) AS window_start, 'missing' AS reason
FROM stored ANTI JOIN described USING (signame, m)
UNION ALL
SELECT signame, make_timestamp(m * 60000000), 'stale' FROM late JOIN described USING (signame, m) WHERE arrived > written"""


def recompute_missing_rates(spark: SparkSession, base: str) -> DataFrame:
    """Backfill rates for stored patient-minutes that have no rate row; only their samples are gathered."""
    samples = read_table(spark, base, SAMPLES)
    missing = broadcast_if_small(missing_minutes(samples, read_table(spark, base, RATES)))
    wanted = samples.withColumn("window_start", bucket_start("time", WINDOW_SECONDS)).join(missing, ["signame", "window_start"], "left_semi")
    segments = lead_segments(wanted.drop("window_start"), WINDOW_SECONDS).join(_fs(spark, base), "signame", "left")
    return dt.heart_rates(segments, WINDOW_SECONDS, mask="zero")


def refreshed_rates(samples: DataFrame, rates: DataFrame, fs: DataFrame) -> DataFrame:
    """One row per patient and minute that has enough samples or a rate row.

    Minutes with enough samples get rates from them; the others keep the values
    of their latest rate row. ``samples`` are distinct in patient and time.
    """
    minute = bucket_start("time", WINDOW_SECONDS).alias("window_start")
    counts = samples.groupBy("signame", minute).agg(F.count(F.lit(1)).alias("samples"))
    new = dt.heart_rates(lead_segments(samples, WINDOW_SECONDS).join(fs, "signame", "left"), WINDOW_SECONDS).select(
        "signame", "window_start", F.struct("hr1", "hr2", "hr3").alias("new"))
    ended = F.timestamp_micros(F.unix_micros(bucket_start("time", WINDOW_SECONDS)) - F.lit(WINDOW_SECONDS * 1_000_000))
    old = rates.groupBy("signame", ended.alias("window_start")).agg(F.max_by(F.struct("hr1", "hr2", "hr3"), F.struct("time", "id")).alias("old"))
    both = counts.join(new, ["signame", "window_start"], "left").join(old, ["signame", "window_start"], "full")
    chosen = both.where("new is not null or old is not null").withColumn("hr", F.coalesce("new", "old"))
    return chosen.select("signame", "window_start", F.coalesce("samples", F.lit(0)).cast("long").alias("samples"), F.col("new").isNotNull().alias("recomputed"), "hr.*")


def refresh_heart_rates(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The rate table, brought up to date with every sample that has arrived, in the store or on the topic.

    The table is kept by hour under ``path``. Only hours with a changed row are
    replaced, so a second run on the same input writes nothing.
    """
    shared_dir(spark)
    stored = read_table(spark, base, SAMPLES).select("signame", "time", F.struct("ecg1", "ecg2", "ecg3").alias("leads"), F.struct(F.lit(0).alias("sent"), F.col("id").alias("order")).alias("rank"))
    sent = msg.first_per_key(msg.parsed_messages(read_table(spark, base, MESSAGES))).select(
        "signame", "time", F.struct("ecg1", "ecg2", "ecg3").alias("leads"), F.struct(F.lit(1).alias("sent"), F.lit(0).cast("long").alias("order")).alias("rank"))
    samples = stored.union(sent).groupBy("signame", "time").agg(F.min_by("leads", "rank").alias("leads")).select("signame", "time", "leads.*")
    known = broadcast_if_small(sampling_rates(read_table(spark, base, METADATA_DOCS)).where("fs > 0"))
    table = ReplacedParts(path or scratch_path(spark, "rates"), "hour")
    rows = refreshed_rates(samples, read_table(spark, base, RATES), known).withColumn("hour", bucket_index("window_start", 3600)).checkpoint()
    present = table.current(spark)
    if present is not None:
        present = present.select(*rows.columns)
        changed = rows.exceptAll(present).union(present.exceptAll(rows)).select("hour").distinct()
        rows = rows.join(broadcast_if_small(changed), "hour", "left_semi")
    if not rows.isEmpty():
        table.replace(rows)
    return rows.drop("hour") if table.current(spark) is None else table.current(spark).drop("hour")
