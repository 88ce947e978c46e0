import math

import pytest
from pyspark.sql import functions as F

from pulseframe.functions.timecols import utc_text
from pulseframe.operators import messages as msg
from pulseframe.plans import messages as pm
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (pm.parse_messages, pm.PARSE_MESSAGES_SQL),
    (pm.validate_messages, pm.VALIDATE_MESSAGES_SQL),
    (pm.reject_summary, pm.REJECT_SUMMARY_SQL),
    (pm.late_messages, pm.LATE_MESSAGES_SQL),
    (pm.replayed_messages, pm.REPLAYED_MESSAGES_SQL),
    (pm.select_listed_records, pm.SELECT_LISTED_RECORDS_SQL),
    (pm.new_samples_time_key, pm.NEW_SAMPLES_TIME_KEY_SQL),
    (pm.patients_without_metadata, pm.PATIENTS_WITHOUT_METADATA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_tables, job, sql):
    assert_same_rows(job(spark, odd_tables), sql, odd_tables)


def _messages(spark, values):
    rows = [("ecg-samples", 0, i, f"2024-03-04 00:00:{i:02d}", None, v) for i, v in enumerate(values)]
    return (spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, "
                                        "broker_time string, msg_key string, value string")
            .withColumn("broker_time", F.col("broker_time").cast("timestamp")))


def test_each_rule_rejects_only_its_row(spark):
    # Invented messages covering every reject rule, with valid neighbours.
    values = [
        "p1,2024-03-04 00:00:01.000000+00:00,0.1,0.2,0.3",
        None,
        "p1,2024-03-04 00:00:02.000000+00:00,0.1,0.2",
        "p1,2024-03-04 00:00:02.000000+00:00,0.1,0.2,0.3,0.4",
        ",2024-03-04 00:00:03.000000+00:00,0.1,0.2,0.3",
        "k" * 51 + ",2024-03-04 00:00:03.000000+00:00,0.1,0.2,0.3",
        "p1,2024-03-04T00:00:04.000000,0.1,0.2,0.3",
        "p1,2024-03-04 00:00:05-05:00,0.1,nan,0.3",
        "p1,2024-03-04 00:00:05+00:00,0.1,,0.3",
        "p1,2024-03-04 00:00:05+00:00,0.1,inf,0.3",
        "p1,2024-03-04 00:00:05+00:00,0.1,0.1.2,0.3",
        "p1,2024-03-04 00:00:06+00:00, -9.04e-7 ,-0,0.3\r",
    ]
    df = _messages(spark, values)
    reasons = {r.kafka_offset: r.reason for r in msg.rejected_messages(df).collect()}
    assert reasons == {1: "null", 2: "field_count", 3: "field_count", 4: "key", 5: "key", 6: "time",
                       7: "lead", 8: "lead", 9: "lead", 10: "lead"}
    parsed = {r.kafka_offset: r for r in msg.parse_messages(df).collect()}
    assert sorted(parsed) == [0, 11]
    assert parsed[11].ecg1 == -9.04e-7 and math.copysign(1, parsed[11].ecg2) == -1.0
    assert parsed[11].time.second == 6


def test_files_are_not_sorted_whole_to_find_copies(spark, sf_small):
    plan = pm.replayed_messages(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    reading = plan[plan.rindex("Exchange"):]
    assert "Scan parquet" in reading and "Aggregate" not in reading and "Sort" not in reading


def test_time_offset_is_applied(spark):
    df = _messages(spark, ["p1,2024-03-03 19:00:13.625000-05:00,1,2,3"])
    row = msg.parse_messages(df).collect()[0]
    assert (row.time.hour, row.time.minute, row.time.second, row.time.microsecond) == (0, 0, 13, 625000)


def test_encode_round_trips(spark, sf_small):
    samples = spark.read.parquet(f"{sf_small}/stored_samples.parquet")
    encoded = msg.encode_messages(samples).select(
        "id", "signame", "time", "ecg1", "ecg2", "ecg3",
        F.lit("ecg-samples").alias("topic"), F.lit(0).alias("kafka_partition"),
        F.col("id").alias("kafka_offset"), F.col("time").alias("broker_time"), "value")
    back = msg.parse_messages(encoded.select("topic", "kafka_partition", "kafka_offset", "broker_time", "value"))
    joined = encoded.alias("a").join(back.alias("b"), F.col("a.id") == F.col("b.kafka_offset"))
    bad = joined.where((F.col("a.signame") != F.col("b.signame")) | (F.col("a.time") != F.col("b.time"))
                       | (F.col("a.ecg1") != F.col("b.ecg1")) | (F.col("a.ecg2") != F.col("b.ecg2"))
                       | (F.col("a.ecg3") != F.col("b.ecg3")))
    assert back.count() == samples.count()
    assert bad.count() == 0
    assert encoded.where(~F.col("value").rlike(r"^[^,]+,\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}\+00:00,")).count() == 0


def test_delay_quantiles_within_rank_error(spark, sf_small):
    got = {r.signame: r for r in pm.ingest_delay_quantiles(spark, sf_small).collect()}
    delays = duckdb_rows(pm.CLASSIFIED_MESSAGES_SQL + """
        SELECT signame, list(d ORDER BY d) FROM (
            SELECT signame, (epoch_us(broker_time) - epoch_us(time)) / 1000.0 AS d FROM valid) GROUP BY signame""",
                         sf_small)
    assert len(got) == len(delays)
    for signame, values in delays:
        row = got[signame]
        n = len(values)
        assert row.messages == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_encoded_times_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    # 02:30 does not exist in New York on this day; the second instant is before 1970.
    rows = spark.sql("SELECT timestamp_micros(m) AS t FROM VALUES (1710037800000001), (-1) AS x(m)")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r[0] for r in rows.select(utc_text("t")).collect()] == ["2024-03-10 02:30:00.000001", "1969-12-31 23:59:59.999999"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
