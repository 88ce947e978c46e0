"""Maintenance jobs: archive the sample store and expire old chunks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pulseframe.operators import maintenance as mt
from pulseframe.session import scratch_path
from pulseframe.sources.tables import SAMPLES, read_table

AS_OF_MICROS = 1_709_553_600_000_000  # 2024-03-04 12:00:00 UTC
RETENTION_SECONDS = 60


def archive_samples(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Dump the whole store as a time-ordered CSV archive; return the rows with their position."""
    archive = mt.archive_samples(read_table(spark, base, SAMPLES), out_dir or scratch_path(spark, "dumps"),
                                 AS_OF_MICROS)
    return archive.rows


ARCHIVE_SAMPLES_SQL = """
SELECT id, batchnum, signame, time, ecg1, ecg2, ecg3,
       row_number() OVER (ORDER BY time, signame, id) AS seq
FROM stored_samples"""


def archive_and_expire(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Archive first, then drop fully archived chunks older than the retention cutoff.

    Returns the store as readers see it afterwards.
    """
    work = out_dir or scratch_path(spark, "maintenance")
    name = f"samples_{uuid.uuid4().hex}"
    mt.write_store(read_table(spark, base, SAMPLES), f"{work}/store")
    samples = mt.open_store(spark, name, f"{work}/store")
    archive = mt.archive_samples(samples, f"{work}/dumps", AS_OF_MICROS)
    archived = mt.files.read_csv_archive(spark, archive.path, samples.select(*mt.SAMPLE_COLUMNS).schema)
    mt.expire_chunks(spark, name, mt.expirable_chunks(samples, archived, AS_OF_MICROS, RETENTION_SECONDS))
    return spark.table(name).select(*mt.SAMPLE_COLUMNS)


ARCHIVE_AND_EXPIRE_SQL = f"""
SELECT id, batchnum, signame, time, ecg1, ecg2, ecg3 FROM stored_samples
WHERE (CAST(floor(epoch_us(time) / 60000000) AS BIGINT) + 1) * 60000000 > {AS_OF_MICROS} - 60000000"""


def restore_archives(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The whole sample history from overlapping archives of every 5 minutes, with the number of archives that hold each row."""
    path = f"{out_dir or scratch_path(spark, 'archives')}/periodic"
    mt.write_periodic_archives(read_table(spark, base, SAMPLES), path)
    return mt.restore_samples(spark, path)


RESTORE_ARCHIVES_SQL = """
SELECT id, batchnum, signame, time, ecg1, ecg2, ecg3,
       ((epoch_us(time) // 60000000 + 1) * 60 + 359) // 300 - epoch_us(time) // 300000000 AS archives
FROM stored_samples"""
