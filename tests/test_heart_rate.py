import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulseframe.functions import dsp
from pulseframe.functions.timecols import bucket_start
from pulseframe.operators import detection
from pulseframe.operators import messages as msg
from pulseframe.operators.segments import lead_segments
from pulseframe.plans import heart_rate as ph
from tests.compare import assert_same_rows

FS = 360.0
START = dt.datetime(2024, 1, 1)


def _pulse_rows(users=range(15)):
    # Pulse train: one sample of 1.0 every P samples, 60 s at 360 Hz.
    rows = []
    for u in users:
        period = 180 + 20 * (u % 10)
        i = np.arange(21600)
        lead = np.where(i % period == period // 2, 1.0, 0.0)
        lead3 = np.zeros_like(lead) if u % 5 == 0 else lead
        micros = i * 1_000_000 // 360
        name = f"p{u:04d}"
        rows += [(int(k) + 1, name, START + dt.timedelta(microseconds=int(m)), float(a), float(a), float(b))
                 for k, m, a, b in zip(i, micros, lead, lead3)]
    return rows


@pytest.fixture(scope="module")
def pulse(spark):
    df = spark.createDataFrame(_pulse_rows(), "id long, signame string, time timestamp, "
                                             "ecg1 double, ecg2 double, ecg3 double")
    fs = df.select("signame").distinct().withColumn("fs", F.lit(FS))
    return df, fs


def _rates(df, fs, mask="zero"):
    windows = lead_segments(df).join(fs, "signame")
    return {r.signame: r for r in detection.heart_rates(windows, mask=mask).collect()}


def test_pulse_rates(pulse):
    df, fs = pulse
    got = _rates(df, fs)
    assert len(got) == 15
    for name, row in got.items():
        u = int(name[1:])
        true = 21600 / (180 + 20 * (u % 10))
        assert abs(row.hr1 - true) < 1.0 and abs(row.hr2 - true) < 1.0
        assert (row.hr3 == -1.0) if u % 5 == 0 else abs(row.hr3 - true) < 1.0
        assert row.n == 21600 and row.time == START + dt.timedelta(seconds=60)


def test_shuffled_input_gives_same_rates(pulse):
    df, fs = pulse
    shuffled = df.orderBy(F.rand(7)).repartition(5)
    a, b = _rates(df, fs), _rates(shuffled, fs)
    assert {k: (v.hr1, v.hr2, v.hr3) for k, v in a.items()} == {k: (v.hr1, v.hr2, v.hr3) for k, v in b.items()}


def test_flat_lead_gives_no_rate(spark):
    rows = [(i, "z", START + dt.timedelta(milliseconds=10 * i), 0.0, 0.0, 0.0) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, signame string, time timestamp, ecg1 double, ecg2 double, ecg3 double")
    fs = spark.createDataFrame([("z", 100.0)], "signame string, fs double")
    row = _rates(df, fs)["z"]
    assert (row.hr1, row.hr2, row.hr3) == (-1.0, -1.0, -1.0)


def test_python_gets_few_long_segments_at_once(spark, pulse):
    df, fs = pulse
    detection.heart_rates(lead_segments(df).join(fs, "signame"))

    @F.pandas_udf("long")
    def values_at_once(signal: pd.Series) -> pd.Series:
        return pd.Series([sum(map(len, signal))] * len(signal))

    long = spark.range(0, 40, 1, 1).select(F.array_repeat(F.col("id").cast("double"), 60_000).alias("signal"))
    assert long.select(F.max(values_at_once("signal"))).first()[0] <= 10 * 60_000


def _synthetic_ecg(fs, seconds, seed):
    # Made-up ECG: narrow R wave, wide T wave, noise, baseline drift, uneven intervals.
    rng = np.random.default_rng(seed)
    n = int(fs * seconds)
    t = np.arange(n) / fs
    beats, pos = [], 0.4
    while pos < seconds - 0.5:
        beats.append(pos)
        pos += 60.0 / rng.uniform(60, 100)
    x = 0.3 * np.sin(2 * np.pi * 0.3 * t) + rng.normal(0, 0.02, n)
    for b in beats:
        x += np.exp(-0.5 * ((t - b) / 0.008) ** 2) + 0.3 * np.exp(-0.5 * ((t - b - 0.25) / 0.05) ** 2)
    return x, np.round(np.array(beats) * fs).astype(int)


@pytest.mark.parametrize("fs", [125.0, 250.0, 360.0, 500.0, 1000.0])
def test_detector_finds_shaped_beats(fs):
    x, truth = _synthetic_ecg(fs, 60, seed=int(fs))
    found = dsp.hamilton_peaks(dsp.bandpass(x, fs), fs)
    tol = int(0.05 * fs)
    hits = sum(1 for b in truth if np.any(np.abs(found - b) <= tol))
    assert hits >= 0.97 * len(truth)
    assert len(found) <= len(truth) + 1


def test_bandpass_response():
    fs = 500.0
    t = np.arange(int(10 * fs)) / fs
    gain = {}
    for f in (0.5, 10.0, 20.0, 100.0):
        y = dsp.bandpass(np.sin(2 * np.pi * f * t), fs)
        mid = slice(len(t) // 4, 3 * len(t) // 4)
        gain[f] = np.sqrt(2) * np.std(y[mid])
    assert gain[10.0] > 0.9 and gain[20.0] > 0.9
    assert gain[0.5] < 0.1 and gain[100.0] < 0.1
    # Zero phase: a pass-band sine is not shifted.
    y = dsp.bandpass(np.sin(2 * np.pi * 10 * t), fs)
    lag = np.argmax(np.correlate(y[1000:1500], np.sin(2 * np.pi * 10 * t)[1000:1500], "full")) - 499
    assert lag == 0


def test_jobs_run_on_tables(spark, sf_small):
    rates = ph.batch_heart_rates(spark, sf_small)
    rows = rates.collect()
    assert rows and all(r.hr1 == -1.0 or 40 <= r.hr1 <= 200 for r in rows)
    stored = spark.read.parquet(f"{sf_small}/stored_samples.parquet").groupBy("signame", bucket_start("time", 60)).count()
    assert len(rows) == stored.where("count >= 4").count()
    assert ph.detect_r_peaks(spark, sf_small).count() >= 0
    assert ph.arrival_window_heart_rates(spark, sf_small).count() > 0
    assert ph.heart_rates_drop_mask(spark, sf_small).count() == len(rows)


def test_exactly_the_minutes_without_a_rate_are_redone(spark, tmp_path):
    # Made up for the test: eight minutes of four samples each; minutes 3 and 6 have no rate row.
    minute = dt.timedelta(minutes=1)
    samples = [(8 * m + k, 1, "p1", START + m * minute + dt.timedelta(seconds=k), 0.1, 0.1, 0.1) for m in range(8) for k in range(4)]
    samples.append((999, 1, "p1", START + 9 * minute, 0.1, 0.1, 0.1))
    rates = [(m, 1, START + (m + 1) * minute + dt.timedelta(seconds=m % 3), "p1", -1.0, -1.0, -1.0) for m in range(8) if m not in (3, 6)]
    spark.createDataFrame(samples, "id long, batchnum long, signame string, time timestamp, ecg1 double, ecg2 double, ecg3 double").write.parquet(f"{tmp_path}/stored_samples.parquet")
    spark.createDataFrame(rates, "id long, batchnum long, time timestamp, signame string, hr1 double, hr2 double, hr3 double").write.parquet(f"{tmp_path}/hr_readings.parquet")
    spark.createDataFrame([], "file_path string, content string").write.parquet(f"{tmp_path}/metadata_docs.parquet")
    redone = ph.recompute_missing_rates(spark, str(tmp_path)).collect()
    assert sorted(r.window_start for r in redone) == [START + 3 * minute, START + 6 * minute]
    assert {(r.hr1, r.hr2, r.hr3) for r in redone} == {(-1.0, -1.0, -1.0)}


@pytest.mark.parametrize("tables", ["sf_small", "odd_tables"])
def test_minutes_to_repair_match_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_same_rows(ph.rates_to_repair(spark, base), ph.RATES_TO_REPAIR_SQL, base)


def test_refreshed_rates_keep_old_minutes_and_change_nothing_twice(spark, sf_small):
    path = tempfile.mkdtemp(prefix="refresh-", dir="/tmp") + "/rates"
    got = {(r.signame, r.window_start): r for r in ph.refresh_heart_rates(spark, sf_small, path).collect()}
    files = sorted(f for _, _, names in os.walk(path) for f in names)
    again = {(r.signame, r.window_start): r for r in ph.refresh_heart_rates(spark, sf_small, path).collect()}
    assert again == got and files == sorted(f for _, _, names in os.walk(path) for f in names)
    samples = spark.read.parquet(f"{sf_small}/stored_samples.parquet").select("signame", "time")
    every = samples.union(msg.parsed_messages(spark.read.parquet(f"{sf_small}/ecg_messages.parquet")).select("signame", "time")).distinct()
    counts = {(r.signame, r.m): r["count"] for r in every.groupBy("signame", bucket_start("time", 60).alias("m")).count().collect()}
    old = {}
    for r in sorted(spark.read.parquet(f"{sf_small}/hr_readings.parquet").collect(), key=lambda r: (r.time, r.id)):
        old[r.signame, r.time.replace(second=0, microsecond=0) - dt.timedelta(minutes=1)] = (r.hr1, r.hr2, r.hr3)
    assert set(got) == {k for k, n in counts.items() if n >= 4} | set(old)
    for k, r in got.items():
        assert r.samples == counts.get(k, 0) and r.recomputed == (r.samples >= 4)
        assert r.recomputed or (r.hr1, r.hr2, r.hr3) == old[k]
