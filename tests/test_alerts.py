"""Heart-rate alerts: known runs, any order of arrival, restarts."""

import datetime as dt
import os
import random
import tempfile

import pytest

from pulseframe.operators.alerts import hourly_runs, join_runs
from pulseframe.plans import streams
from pulseframe.streaming import live
from pulseframe.streaming.sources import RATE_SCHEMA
from tests.compare import assert_same_rows

START = dt.datetime(2024, 3, 4, 10, 55, tzinfo=dt.timezone.utc)


def _readings(spark, rows):
    """Rows of (patient, minutes after the start, rate of the first lead)."""
    return spark.createDataFrame([(i, 1, START + dt.timedelta(minutes=m), who, float(hr), -1.0, float("nan")) for i, (who, m, hr) in enumerate(rows)], RATE_SCHEMA)


def _found(df):
    return sorted((r.signame, r.kind, round((r.start_time.timestamp() - START.timestamp()) / 60, 3), round((r.end_time.timestamp() - START.timestamp()) / 60, 3), r.readings, r.peak)
                  for r in df.collect())


def test_known_runs(spark):
    rows = [("edge", m, 120 + m) for m in range(8)]                                    # over the end of an hour
    rows += [("limits", m, hr) for m, hr in enumerate((100, 101, 101, 100, 60, 59, 59, 59, 60))]
    rows += [("steps", m, 110) for m in (0, 5, 10, 15.01, 16, 20)]                     # a step of just over 5 minutes ends a run
    rows += [("long", m, 40) for m in range(0, 200, 4)]                                # over several whole hours
    rows += [("short", 0, 130), ("short", 1, 130), ("short", 2, -1), ("short", 3, 90), ("short", 4, 130)]
    rows += [("skips", 0, 130), ("skips", 1, -1), ("skips", 2, 140), ("skips", 3, 150)]  # a reading without a lead does not count
    df = _readings(spark, rows)
    assert _found(join_runs(hourly_runs(df.union(df)))) == [
        ("edge", "fast", 0, 7, 8, 127.0), ("limits", "slow", 5, 7, 3, 59.0), ("long", "slow", 0, 196, 50, 40.0), ("skips", "fast", 0, 3, 3, 150.0),
        ("steps", "fast", 0, 10, 3, 110.0), ("steps", "fast", 15.01, 20, 3, 110.0)]


def test_any_order_and_a_restart_give_the_same_alerts(spark):
    draw = random.Random(2)
    rows = [(f"p{p}", m, draw.choice((50, 80, 120, 120))) for p in range(3) for m in range(0, 150, 2)]
    df = _readings(spark, rows)
    want = _found(join_runs(hourly_runs(df)))
    assert want
    work = tempfile.mkdtemp(prefix="alerts-", dir="/tmp")
    late = [df.where("id % 5 = 3"), df.where("id % 5 in (0, 4)"), df.where("id % 5 in (1, 3)"), df.where("id % 5 = 2")]
    for i, part in enumerate(late):  # each run of the query is a restart; the third sends readings again
        part.coalesce(1).write.parquet(os.path.join(work, "landing", f"r{i}"))
        stream = spark.readStream.schema(RATE_SCHEMA).option("recursiveFileLookup", "true").parquet(os.path.join(work, "landing"))
        sink = live.RateAlerts(f"{work}/out")
        live.rate_alert_stream(stream, sink, f"{work}/ckpt", {"availableNow": True}).awaitTermination()
    assert _found(sink.current(spark)) == want
    sink(late[1], 1)  # a batch that runs again
    assert _found(sink.current(spark)) == want


@pytest.mark.parametrize("tables", ["sf_small", "odd_tables"])
def test_job_matches_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_same_rows(streams.live_rate_alerts(spark, base), streams.LIVE_RATE_ALERTS_SQL, base)
