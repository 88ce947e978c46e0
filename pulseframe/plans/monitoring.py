"""Monitoring jobs: live waveform, latest rates, rate history, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseframe.operators import monitor
from pulseframe.operators.records import text_attribute
from pulseframe.plans.messages import SAMPLING_RATES_SQL
from pulseframe.sources.tables import METADATA_DOCS, RATES, SAMPLES, read_table

TRAILING_SECONDS = 10
ORIGIN_MICROS = 1_709_510_400_000_000  # 2024-03-04 00:00:00 UTC
PLOT_PATIENTS = ("m000000",)
PLOT_LEADS = ("ecg1", "ecg3")

_AVG_ZERO = ("CAST(trunc(((CASE WHEN hr1 = -1 THEN 0 ELSE hr1 END) + (CASE WHEN hr2 = -1 THEN 0 ELSE hr2 END)"
             " + (CASE WHEN hr3 = -1 THEN 0 ELSE hr3 END)) / 3.0) AS INTEGER)")
_AVG_SKIP = ("CAST(trunc(((CASE WHEN hr1 = -1 THEN 0 ELSE hr1 END) + (CASE WHEN hr2 = -1 THEN 0 ELSE hr2 END)"
             " + (CASE WHEN hr3 = -1 THEN 0 ELSE hr3 END)) / NULLIF((CASE WHEN hr1 = -1 THEN 0 ELSE 1 END)"
             " + (CASE WHEN hr2 = -1 THEN 0 ELSE 1 END) + (CASE WHEN hr3 = -1 THEN 0 ELSE 1 END), 0)) AS INTEGER)")
_LATEST_HR = f"""
SELECT signame, time, batchnum, avg_hr FROM (
  SELECT signame, time, batchnum, {_AVG_ZERO} AS avg_hr,
         row_number() OVER (PARTITION BY signame ORDER BY time DESC, batchnum DESC, id DESC) AS rn
  FROM hr_readings) WHERE rn = 1"""


def latest_waveforms(spark: SparkSession, base: str) -> DataFrame:
    """Raw samples of the trailing 10 s, measured back from the newest sample of any patient."""
    return monitor.latest_samples(read_table(spark, base, SAMPLES), TRAILING_SECONDS, "global")


LATEST_WAVEFORMS_SQL = """
SELECT id, batchnum, signame, time, ecg1, ecg2, ecg3 FROM stored_samples
WHERE time > (SELECT max(time) FROM stored_samples) - INTERVAL 10 SECOND"""


def latest_waveforms_per_patient(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's samples of their own trailing 10 s."""
    return monitor.latest_samples(read_table(spark, base, SAMPLES), TRAILING_SECONDS, "patient")


LATEST_WAVEFORMS_PER_PATIENT_SQL = """
SELECT s.id, s.batchnum, s.signame, s.time, s.ecg1, s.ecg2, s.ecg3
FROM stored_samples s JOIN (SELECT signame, max(time) AS m FROM stored_samples GROUP BY signame) t
  ON s.signame = t.signame
WHERE s.time > t.m - INTERVAL 10 SECOND"""


def patient_lead_series(spark: SparkSession, base: str) -> DataFrame:
    """Long-form series of the plotted patient's chosen leads."""
    return monitor.patient_series(read_table(spark, base, SAMPLES), PLOT_PATIENTS, PLOT_LEADS)


PATIENT_LEAD_SERIES_SQL = """
SELECT signame, time, 'ecg1' AS lead, ecg1 AS value FROM stored_samples WHERE signame IN ('m000000')
UNION ALL
SELECT signame, time, 'ecg3' AS lead, ecg3 AS value FROM stored_samples WHERE signame IN ('m000000')"""


def average_hr(spark: SparkSession, base: str) -> DataFrame:
    """Average rate of each reading with a failed lead counted as zero."""
    return monitor.with_average_hr(read_table(spark, base, RATES), "zero").select("id", "signame", "time", "avg_hr")


AVERAGE_HR_SQL = f"SELECT id, signame, time, {_AVG_ZERO} AS avg_hr FROM hr_readings"


def average_hr_skip_missing(spark: SparkSession, base: str) -> DataFrame:
    """Average rate of each reading over its valid leads only."""
    return monitor.with_average_hr(read_table(spark, base, RATES), "skip").select("id", "signame", "time", "avg_hr")


AVERAGE_HR_SKIP_MISSING_SQL = f"SELECT id, signame, time, {_AVG_SKIP} AS avg_hr FROM hr_readings"


def latest_batch_hr(spark: SparkSession, base: str) -> DataFrame:
    """Readings of each patient's highest batch number."""
    return monitor.latest_batch_hr(read_table(spark, base, RATES))


LATEST_BATCH_HR_SQL = """
SELECT DISTINCT h.batchnum, h.signame, h.time, h.hr1, h.hr2, h.hr3
FROM hr_readings h JOIN (SELECT signame, max(batchnum) AS b FROM hr_readings GROUP BY signame) m
  ON h.signame = m.signame AND h.batchnum = m.b"""


def latest_hr_by_time(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's average rate from their latest reading by time."""
    return monitor.latest_hr(read_table(spark, base, RATES))


LATEST_HR_BY_TIME_SQL = _LATEST_HR


def active_patients(spark: SparkSession, base: str) -> DataFrame:
    """Distinct patients with sample counts and first and last sample times."""
    return monitor.active_patients(read_table(spark, base, SAMPLES))


ACTIVE_PATIENTS_SQL = """
SELECT signame, count(*) AS samples, min(time) AS first_time, max(time) AS last_time
FROM stored_samples GROUP BY signame"""


def ordered_series(spark: SparkSession, base: str) -> DataFrame:
    """Samples ordered by patient and time with each row's position."""
    return monitor.ordered_series(read_table(spark, base, SAMPLES))


ORDERED_SERIES_SQL = """
SELECT id, signame, time, row_number() OVER (ORDER BY signame, time, id) AS seq FROM stored_samples"""


def hr_history(spark: SparkSession, base: str) -> DataFrame:
    """Every patient's time-ordered series of average rates."""
    return monitor.hr_history(read_table(spark, base, RATES))


HR_HISTORY_SQL = f"""
SELECT signame, row_number() OVER (PARTITION BY signame ORDER BY time, batchnum, id) AS seq,
       time, {_AVG_ZERO} AS avg_hr
FROM hr_readings"""


def hr_history_nested(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's rate trend as one time-ordered list."""
    return monitor.hr_history_nested(read_table(spark, base, RATES))


HR_HISTORY_NESTED_SQL = f"""
SELECT signame, count(*) AS n,
       list({{'time': time, 'avg_hr': {_AVG_ZERO}}} ORDER BY time, batchnum, id) AS series
FROM hr_readings GROUP BY signame"""


def dedupe_hr_readings(spark: SparkSession, base: str) -> DataFrame:
    """Rate table without rows duplicated by retried inserts."""
    return monitor.dedupe_hr_readings(read_table(spark, base, RATES))


DEDUPE_HR_READINGS_SQL = """
SELECT min(id) AS id, batchnum, time, signame, hr1, hr2, hr3 FROM hr_readings
GROUP BY batchnum, time, signame, hr1, hr2, hr3"""


def lead_failure_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per patient, the share of readings in which each lead failed."""
    return monitor.lead_failure_rates(read_table(spark, base, RATES))


LEAD_FAILURE_RATES_SQL = """
SELECT signame, count(*) AS readings,
       avg(CASE WHEN hr1 = -1 THEN 1.0 ELSE 0.0 END) AS fail1,
       avg(CASE WHEN hr2 = -1 THEN 1.0 ELSE 0.0 END) AS fail2,
       avg(CASE WHEN hr3 = -1 THEN 1.0 ELSE 0.0 END) AS fail3
FROM hr_readings GROUP BY signame"""


def monitor_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Recent sample counts of active patients with their latest average rate."""
    return monitor.monitor_snapshot(read_table(spark, base, SAMPLES), read_table(spark, base, RATES),
                                    TRAILING_SECONDS)


MONITOR_SNAPSHOT_SQL = f"""
WITH recent AS (
  SELECT signame, count(*) AS samples, min(time) AS first_time, max(time) AS last_time
  FROM stored_samples WHERE time > (SELECT max(time) FROM stored_samples) - INTERVAL 10 SECOND
  GROUP BY signame),
latest AS ({_LATEST_HR})
SELECT r.signame, r.samples, r.first_time, r.last_time, l.avg_hr
FROM recent r LEFT JOIN latest l ON r.signame = l.signame"""


def sample_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Gaps of more than 1 s between consecutive samples of a patient."""
    return monitor.sample_gaps(read_table(spark, base, SAMPLES), 1.0)


SAMPLE_GAPS_SQL = """
SELECT signame, prev AS gap_start, time AS gap_end,
       (epoch_us(time) - epoch_us(prev)) / 1000000.0 AS gap_seconds
FROM (SELECT signame, time, lag(time) OVER (PARTITION BY signame ORDER BY time, id) AS prev
      FROM stored_samples)
WHERE prev IS NOT NULL AND epoch_us(time) - epoch_us(prev) > 1000000"""


def assign_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Each sample's 1-minute chunk, the unit of partitioning and expiry."""
    samples = read_table(spark, base, SAMPLES).select("id", "time")
    return monitor.with_chunk(samples, 60)


ASSIGN_CHUNKS_SQL = """
SELECT id, time, CAST(floor(epoch_us(time) / 60000000) AS BIGINT) AS chunk,
       to_timestamp(CAST(floor(epoch_us(time) / 60000000) AS BIGINT) * 60) AS chunk_start
FROM stored_samples"""


def tag_batch_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Batch number of each sample in fixed 2 s batches from the day's origin."""
    samples = read_table(spark, base, SAMPLES).select("id", "time")
    return monitor.with_batch_number(samples, ORIGIN_MICROS, 2.0)


TAG_BATCH_NUMBERS_SQL = f"""
SELECT id, time, CAST(floor((epoch_us(time) - {ORIGIN_MICROS}) / 2000000) AS BIGINT) + 1 AS batch
FROM stored_samples"""


def stable_row_ids(spark: SparkSession, base: str) -> DataFrame:
    """Replay-stable surrogate id from (signame, time)."""
    samples = read_table(spark, base, SAMPLES).select("id", "signame", "time")
    return monitor.with_row_id(samples)


def rate_plausibility(spark: SparkSession, base: str) -> DataFrame:
    """Per patient, the share of stored rates above twice the patient's median rate."""
    return monitor.rate_plausibility(read_table(spark, base, RATES))


VALID_RATES_SQL = """
each_rate AS (
  SELECT signame, unnest([hr1, hr2, hr3]) AS rate FROM readings),
valid_rates AS (SELECT signame, rate FROM each_rate WHERE isfinite(rate) AND rate <> -1)"""

RATE_PLAUSIBILITY_SQL = "WITH readings AS (SELECT * FROM hr_readings)," + VALID_RATES_SQL + """,
medians AS (SELECT signame, median(rate) AS median_hr FROM valid_rates GROUP BY signame),
patients AS (SELECT DISTINCT signame FROM hr_readings)
SELECT p.signame, count(v.rate) AS rates, any_value(m.median_hr) AS median_hr,
       count(*) FILTER (WHERE v.rate > 2 * m.median_hr) AS implausible,
       CASE WHEN count(v.rate) > 0 THEN count(*) FILTER (WHERE v.rate > 2 * m.median_hr) / count(v.rate) END AS share
FROM patients p LEFT JOIN valid_rates v ON p.signame IS NOT DISTINCT FROM v.signame
LEFT JOIN medians m ON p.signame IS NOT DISTINCT FROM m.signame
GROUP BY p.signame"""


def cohort_heart_rates(spark: SparkSession, base: str) -> DataFrame:
    """Heart rates compared between the diagnoses in the patients' metadata."""
    diagnoses = text_attribute(read_table(spark, base, METADATA_DOCS), "diagnoses")
    return monitor.cohort_heart_rates(read_table(spark, base, RATES), diagnoses)


COHORT_HEART_RATES_SQL = "WITH readings AS (SELECT DISTINCT * EXCLUDE (id) FROM hr_readings)," + VALID_RATES_SQL + "," + SAMPLING_RATES_SQL + """,
means AS (SELECT signame, avg(rate) AS rate FROM valid_rates GROUP BY signame),
known AS (SELECT signame, min(json_extract_string(content, '$.diagnoses')) AS diagnosis FROM meta
          WHERE json_type(content, '$.diagnoses') = 'VARCHAR' GROUP BY signame)
SELECT diagnosis, count(*) AS patients, avg(rate) AS mean_hr, min(rate) AS min_hr, max(rate) AS max_hr
FROM means LEFT JOIN known USING (signame) GROUP BY diagnosis"""
