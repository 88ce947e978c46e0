import os
import re
import tempfile

import pytest

from pyspark.sql import functions as F

from pulseframe.functions.timecols import bucket_index
from pulseframe.operators import maintenance as mt
from pulseframe.operators.monitor import latest_samples
from pulseframe.plans import maintenance as pm
from tests.compare import assert_same_rows


def test_archive_matches_sql_and_file(spark, sf_small):
    out = tempfile.mkdtemp(prefix="dump-", dir="/tmp")
    rows = pm.archive_samples(spark, sf_small, out_dir=out)
    assert_same_rows(rows, pm.ARCHIVE_SAMPLES_SQL, sf_small)
    folder = os.path.join(out, mt.archive_name(pm.AS_OF_MICROS))
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    assert len(parts) == 1
    lines = open(os.path.join(folder, parts[0])).read().splitlines()
    assert lines[0] == "id,batchnum,signame,time,ecg1,ecg2,ecg3"
    times = [line.split(",")[3] for line in lines[1:]]
    assert times == sorted(times) and all(len(t) == 26 for t in times)


def test_archive_and_expire(spark, sf_small):
    out = tempfile.mkdtemp(prefix="maint-", dir="/tmp")
    remaining = pm.archive_and_expire(spark, sf_small, out_dir=out)
    assert_same_rows(remaining, pm.ARCHIVE_AND_EXPIRE_SQL, sf_small)


def test_unarchived_chunk_is_kept(spark):
    # Invented rows: chunk 0 is old and archived, chunk 1 is old but one row is missing from the archive.
    rows = [(1, 1, "a", 10), (2, 1, "a", 20), (3, 1, "a", 70), (4, 1, "b", 80), (5, 1, "a", 500)]
    df = (spark.createDataFrame(rows, "id long, batchnum long, signame string, t long")
          .withColumn("time", F.timestamp_seconds("t")).drop("t")
          .withColumn("ecg1", F.lit(0.1)).withColumn("ecg2", F.lit(0.2)).withColumn("ecg3", F.lit(0.3)))
    archived = df.where("id != 4")
    drop = mt.expirable_chunks(df, archived, as_of_micros=400_000_000, older_than_seconds=60)
    assert [r.chunk for r in drop.collect()] == [0]
    path = tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/store"
    mt.write_store(df, path)
    files = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names}
    assert mt.open_store(spark, "expiring", path).count() == 5
    mt.expire_chunks(spark, "expiring", drop)
    assert sorted(r.id for r in spark.table("expiring").collect()) == [3, 4, 5]
    assert files == {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names}


def test_recent_samples_open_only_the_last_minutes(spark, sf_tiny):
    samples = spark.read.parquet(f"{sf_tiny}/stored_samples.parquet")
    path = tempfile.mkdtemp(prefix="recent-", dir="/tmp") + "/store"
    mt.write_store(samples, path)
    store = mt.open_store(spark, "recent", path)
    want = latest_samples(samples.select(*mt.SAMPLE_COLUMNS))
    newest = store.agg(F.max("chunk")).first()[0]
    for folder in os.listdir(path):  # older files are made unreadable
        if folder.startswith("chunk=") and int(folder[6:]) < newest - 1:
            for name in os.listdir(os.path.join(path, folder)):
                if name.endswith(".parquet"):
                    with open(os.path.join(path, folder, name), "wb") as broken:
                        broken.write(b"broken")
    got = mt.recent_samples(spark, "recent")
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
    mt.expire_chunks(spark, "recent", samples.select(bucket_index("time", 60).alias("chunk")).distinct())
    assert mt.recent_samples(spark, "recent").isEmpty()


@pytest.mark.parametrize("tables", ["sf_small", "odd_tables"])
def test_history_comes_back_from_archives(spark, request, tables):
    base = request.getfixturevalue(tables)
    out = tempfile.mkdtemp(prefix="periodic-", dir="/tmp")
    restored = pm.restore_archives(spark, base, out_dir=out)
    assert_same_rows(restored, pm.RESTORE_ARCHIVES_SQL, base, digits=17)
    folders = [f for f in os.listdir(f"{out}/periodic") if f.startswith("archive=")]
    assert all(re.fullmatch(r"archive=signal_samples_dump_2024-03-0\d_\d\d-\d[05]-00", f) for f in folders)


def test_archives_keep_odd_values(spark):
    # Made up for the test: a row just before and one just at the full 5 minutes, names with spaces, quotes and commas.
    rows = [(1, 1, ' a"b, \\', 299_999_999, -0.1, 1e-300, 0.1 + 0.2), (2, 1, "c", 300_000_000, 0.1, 0.2, 0.3), (3, 2, "c", 180_000_000, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "id long, batchnum long, signame string, t long, ecg1 double, ecg2 double, ecg3 double")
    path = tempfile.mkdtemp(prefix="odd-", dir="/tmp") + "/archives"
    mt.write_periodic_archives(df.withColumn("time", F.timestamp_micros("t")).drop("t"), path)
    back = mt.restore_samples(spark, path).withColumn("time", F.unix_micros("time")).orderBy("id").collect()
    assert [tuple(r) for r in back] == [(*rows[0], 2), (*rows[1], 1), (*rows[2], 1)]


def test_archive_counts_are_written(spark, sf_tiny):
    out = tempfile.mkdtemp(prefix="counts-", dir="/tmp")
    n = pm.archive_samples(spark, sf_tiny, out_dir=out).count()
    assert [r.asDict() for r in spark.read.json(f"{out}/{mt.archive_name(pm.AS_OF_MICROS)}_counts").collect()] == [dict.fromkeys(["_rows", *mt.SAMPLE_COLUMNS], n)]
