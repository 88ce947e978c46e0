"""Operators on sample messages: dedupe, validate, parse, encode, audit.

A message table has the topic columns ``topic, kafka_partition,
kafka_offset, broker_time, msg_key, value``. Rows sharing (topic, partition,
offset) are copies of one message and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.messages import LEAD_COLUMNS, with_message_fields
from pulseframe.functions.timecols import MICROS_PER_SECOND, micros, millis_between, utc_text

MESSAGE_KEY = ("topic", "kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("broker_time", "kafka_partition", "kafka_offset")
UTC_SUFFIX = "+00:00"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows sharing that key are identical copies. Grouping is on the key only
    (values are carried, never grouped on, so a lead of -0.0 keeps its sign).
    Copies are few, so messages are dealt out by key before they are compared;
    looking for copies in each file first would sort whole files in memory.
    """
    keys = [c for c in MESSAGE_KEY if c in messages.columns]
    return messages.repartition(*keys).dropDuplicates(keys)


def classify_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add parsed signame, time, ecg1..3 (null when invalid) and ``reason``."""
    return with_message_fields(messages, value)


PARSED_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "broker_time", "signame", "time", *LEAD_COLUMNS)


def rows_where(df: DataFrame, cond: Column, cols) -> DataFrame:
    """Rows meeting ``cond`` projected to ``cols``, through a generator.

    A plain filter on a parsed column would be pushed below the parsing
    projections with the parser inlined into its condition, so every
    message would be parsed twice; a generator is not crossed by predicate
    push-down, so parsing runs once.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*[F.col(c) for c in cols])))))


def valid_rows(classified: DataFrame, cols=PARSED_COLUMNS) -> DataFrame:
    return rows_where(classified, F.col("reason").isNull(), cols)


def reject_rows(classified: DataFrame, cols) -> DataFrame:
    return rows_where(classified, F.col("reason").isNotNull(), cols)


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Valid messages with parsed columns, copies not removed.

    For results that keep one message per sample key (or only distinct
    patients), copies change nothing and removing them would cost a shuffle.
    """
    return valid_rows(classify_messages(messages))


def valid_messages(messages: DataFrame) -> DataFrame:
    """Valid messages, one per (topic, partition, offset), with parsed columns.

    Messages are parsed before copies are removed, so the shuffle carries
    the narrow parsed row rather than the raw text.
    """
    return distinct_messages(valid_rows(classify_messages(messages)))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Invalid messages, one per (topic, partition, offset), with the raw value and first failing rule."""
    classified = classify_messages(messages).withColumnRenamed("value", "raw")
    return distinct_messages(reject_rows(classified, ("topic", "kafka_partition", "kafka_offset", "raw", "reason",
                                                      "broker_time")))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Valid messages as (partition, offset, broker_time, signame, time, ecg1..3)."""
    return valid_messages(messages).select(
        "kafka_partition", "kafka_offset", "broker_time", "signame", "time", *LEAD_COLUMNS)


def reject_summary(messages: DataFrame) -> DataFrame:
    """Rejected messages per reason with the span of their arrival times."""
    classified = rejected_messages(messages)
    return classified.groupBy("reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("broker_time").alias("first_arrival"),
        F.max("broker_time").alias("last_arrival"))


def late_messages(valid: DataFrame, seconds: float = 10) -> DataFrame:
    """Valid messages that reached the broker more than ``seconds`` after their sample time."""
    limit = int(round(seconds * MICROS_PER_SECOND))
    late = valid.where(micros("broker_time") - micros("time") > F.lit(limit))
    return late.select("kafka_partition", "kafka_offset", "signame", "time", "broker_time",
                       millis_between("broker_time", "time").alias("lateness_ms"))


def replayed_messages(valid: DataFrame) -> DataFrame:
    """Per patient: valid messages, distinct sample times and the repeats between them.

    Sample times are dealt to a given number of parts, which Spark does not merge
    into a few large ones, so that the times in one task stay few.
    """
    parts = int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    times = valid.select("signame", "time").repartition(parts, "signame", "time").groupBy("signame", "time").count()
    counts = times.groupBy("signame").agg(F.sum("count").alias("messages"), F.count(F.lit(1)).alias("samples"))
    return counts.withColumn("replays", F.col("messages") - F.col("samples"))


def delay_quantiles(valid: DataFrame, quantiles=(0.5, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per patient: message count and approximate quantiles of broker delay (ms).

    ``percentile_approx`` merges partial sketches, so a busy patient is
    summarised on every executor before the shuffle; the rank error is at
    most ``1/accuracy`` of the patient's messages.
    """
    delay = millis_between("broker_time", "time")
    q = F.percentile_approx(delay, list(quantiles), accuracy)
    stats = valid.groupBy("signame").agg(F.count(F.lit(1)).alias("messages"), q.alias("_pf_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return stats.select("signame", "messages", *[F.col("_pf_q")[i].alias(n) for i, n in enumerate(names)])


def first_per_key(valid: DataFrame, key=("signame", "time")) -> DataFrame:
    """One message per key: the earliest by (broker_time, partition, offset)."""
    key = list(key)
    order = F.struct(*ARRIVAL_ORDER)
    payload = F.struct(*[c for c in ("signame", "time", *LEAD_COLUMNS) if c not in key])
    picked = valid.groupBy(*key).agg(F.min_by(payload, order).alias("_pf_first"))
    return picked.select(*key, "_pf_first.*")


def new_samples(valid: DataFrame, stored: DataFrame, key=("signame", "time")) -> DataFrame:
    """Insert-if-absent: the first message per key whose key is not stored yet.

    ``key=("time",)`` reproduces a store keyed on sample time alone, where
    two patients sampled in the same microsecond keep one row.
    """
    key = list(key)
    first = first_per_key(valid, key)
    return first.join(stored.select(*key), key, "left_anti").select("signame", "time", *LEAD_COLUMNS)


def encode_messages(samples: DataFrame) -> DataFrame:
    """Topic key and value ``signame,time,ecg1,ecg2,ecg3`` with the time in UTC.

    Leads are written with the shortest text that reads back to the same double.
    """
    when = F.concat(utc_text("time"), F.lit(UTC_SUFFIX))
    value = F.concat_ws(",", F.col("signame"), when, *[F.col(c).cast("string") for c in LEAD_COLUMNS])
    return samples.withColumn("key", F.col("signame")).withColumn("value", value)


def select_records(df: DataFrame, listed: DataFrame) -> DataFrame:
    """Keep rows of listed records (a semi join on signame)."""
    return df.join(listed.select("signame"), "signame", "left_semi")


def arrival_key(messages: DataFrame) -> Column:
    return F.struct(*ARRIVAL_ORDER)
