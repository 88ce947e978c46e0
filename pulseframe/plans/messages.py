"""Jobs over the captured sample topic: parsing, quarantine and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.operators import messages as msg
from pulseframe.operators.joins import broadcast_if_small
from pulseframe.operators.records import manifest_names, sampling_rates
from pulseframe.session import scratch_path
from pulseframe.sources.tables import MANIFEST, MESSAGES, METADATA_DOCS, SAMPLES, read_table

LATE_SECONDS = 10

# DuckDB statement prefix: distinct messages with their reject reason and parsed fields.
CLASSIFIED_MESSAGES_SQL = r"""
WITH dedup AS (
  SELECT * FROM ecg_messages
  QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, kafka_offset ORDER BY broker_time) = 1),
split AS (
  SELECT *, string_split(value, ',') AS f,
         regexp_replace(string_split(value, ',')[3], '^\s+|\s+$', '', 'g') AS l1,
         regexp_replace(string_split(value, ',')[4], '^\s+|\s+$', '', 'g') AS l2,
         regexp_replace(string_split(value, ',')[5], '^\s+|\s+$', '', 'g') AS l3
  FROM dedup),
classified AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null'
         WHEN len(f) <> 5 THEN 'field_count'
         WHEN length(f[1]) < 1 OR length(f[1]) > 50 THEN 'key'
         WHEN NOT regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{6})?[+-]\d{2}:\d{2}')
              OR TRY_CAST(f[2] AS TIMESTAMPTZ) IS NULL THEN 'time'
         WHEN NOT (regexp_full_match(l1, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(l1 AS DOUBLE))
               AND regexp_full_match(l2, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(l2 AS DOUBLE))
               AND regexp_full_match(l3, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(l3 AS DOUBLE)))
              THEN 'lead'
    END AS reason
  FROM split),
valid AS (
  SELECT kafka_partition, kafka_offset, broker_time, f[1] AS signame, CAST(f[2] AS TIMESTAMPTZ) AS time,
         CAST(l1 AS DOUBLE) AS ecg1, CAST(l2 AS DOUBLE) AS ecg2, CAST(l3 AS DOUBLE) AS ecg3
  FROM classified WHERE reason IS NULL)"""

# DuckDB statement prefix: numeric sampling rate of patients with a parsable metadata document.
SAMPLING_RATES_SQL = r"""
meta AS (
  SELECT regexp_extract(file_path, '^meta/(.+)_metadata\.txt$', 1) AS signame, content FROM metadata_docs
  WHERE regexp_full_match(file_path, 'meta/(.+)_metadata\.txt') AND json_valid(content)
    AND json_type(content) = 'OBJECT'),
rates AS (
  SELECT signame, CAST(json_extract(content, '$.fs') AS DOUBLE) AS fs FROM meta
  WHERE json_type(content, '$.fs') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'))"""


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, MESSAGES)


def parse_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every valid message split into patient, UTC time and three numeric leads."""
    return msg.parse_messages(_messages(spark, base))


PARSE_MESSAGES_SQL = CLASSIFIED_MESSAGES_SQL + "\nSELECT * FROM valid"


def validate_messages(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """Write every malformed message, with the first rule it breaks, to the quarantine table and return that."""
    path = quarantine or scratch_path(spark, "rejected-messages")
    msg.rejected_messages(_messages(spark, base)).select("kafka_partition", "kafka_offset", "raw", "reason").write.parquet(path)
    return spark.read.parquet(path)


VALIDATE_MESSAGES_SQL = CLASSIFIED_MESSAGES_SQL + """
SELECT kafka_partition, kafka_offset, value AS raw, reason FROM classified WHERE reason IS NOT NULL"""


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected messages per reason with their arrival span."""
    return msg.reject_summary(_messages(spark, base))


REJECT_SUMMARY_SQL = CLASSIFIED_MESSAGES_SQL + """
SELECT reason, count(*) AS messages, min(broker_time) AS first_arrival, max(broker_time) AS last_arrival
FROM classified WHERE reason IS NOT NULL GROUP BY reason"""


def late_messages(spark: SparkSession, base: str) -> DataFrame:
    """Valid messages that reached the broker more than 10 s after their sample time."""
    return msg.late_messages(msg.valid_messages(_messages(spark, base)), LATE_SECONDS)


LATE_MESSAGES_SQL = CLASSIFIED_MESSAGES_SQL + """
SELECT kafka_partition, kafka_offset, signame, time, broker_time,
       (epoch_us(broker_time) - epoch_us(time)) / 1000.0 AS lateness_ms
FROM valid WHERE epoch_us(broker_time) - epoch_us(time) > 10000000"""


def replayed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Per patient, valid messages that repeat an already sent sample time."""
    return msg.replayed_messages(msg.valid_messages(_messages(spark, base)))


REPLAYED_MESSAGES_SQL = CLASSIFIED_MESSAGES_SQL + """
SELECT signame, count(*) AS messages, count(DISTINCT time) AS samples,
       count(*) - count(DISTINCT time) AS replays
FROM valid GROUP BY signame"""


def ingest_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per-patient approximate p50/p95/p99 of broker delay in milliseconds."""
    return msg.delay_quantiles(msg.valid_messages(_messages(spark, base)))


def select_listed_records(spark: SparkSession, base: str) -> DataFrame:
    """Valid messages of records listed in the manifest."""
    listed = broadcast_if_small(manifest_names(read_table(spark, base, MANIFEST)))
    valid = msg.valid_messages(_messages(spark, base))
    return msg.select_records(valid, listed).select("kafka_partition", "kafka_offset", "signame", "time")


SELECT_LISTED_RECORDS_SQL = CLASSIFIED_MESSAGES_SQL + r""",
listed AS (
  SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS signame FROM record_list
  WHERE length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0)
SELECT kafka_partition, kafka_offset, signame, time FROM valid
WHERE signame IN (SELECT signame FROM listed)"""


def new_samples_time_key(spark: SparkSession, base: str) -> DataFrame:
    """Messages a store keyed on sample time alone would accept."""
    valid = msg.parsed_messages(_messages(spark, base))
    return msg.new_samples(valid, read_table(spark, base, SAMPLES), key=("time",))


NEW_SAMPLES_TIME_KEY_SQL = CLASSIFIED_MESSAGES_SQL + """,
first AS (
  SELECT signame, time, ecg1, ecg2, ecg3 FROM valid
  QUALIFY row_number() OVER (PARTITION BY time ORDER BY broker_time, kafka_partition, kafka_offset) = 1)
SELECT signame, time, ecg1, ecg2, ecg3 FROM first
WHERE time NOT IN (SELECT time FROM stored_samples)"""


def patients_without_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Patients with samples or valid messages but no usable sampling rate."""
    stored = read_table(spark, base, SAMPLES).select("signame").distinct().withColumn("in_store", F.lit(True))
    sent = (msg.parsed_messages(_messages(spark, base)).select("signame").distinct()
            .withColumn("in_messages", F.lit(True)))
    rates = broadcast_if_small(sampling_rates(read_table(spark, base, METADATA_DOCS)).select("signame"))
    patients = stored.join(sent, "signame", "full").select(
        "signame", F.coalesce("in_store", F.lit(False)).alias("in_store"),
        F.coalesce("in_messages", F.lit(False)).alias("in_messages"))
    return patients.join(rates, "signame", "left_anti")


PATIENTS_WITHOUT_METADATA_SQL = CLASSIFIED_MESSAGES_SQL + ",\n" + SAMPLING_RATES_SQL + """,
patients AS (SELECT signame FROM stored_samples UNION SELECT signame FROM valid)
SELECT p.signame,
       p.signame IN (SELECT signame FROM stored_samples) AS in_store,
       p.signame IN (SELECT signame FROM valid) AS in_messages
FROM patients p WHERE p.signame NOT IN (SELECT signame FROM rates)"""


def encode_sample_messages(spark: SparkSession, base: str) -> DataFrame:
    """Stored samples as topic messages keyed by patient."""
    samples = read_table(spark, base, SAMPLES)
    return msg.encode_messages(samples).select("id", "key", "value")
