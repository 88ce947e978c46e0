"""Table maintenance: time-ordered archives, chunk expiry and the way back.

The sample store is an external table of the catalog with 1-minute chunks as
partitions. Expiring takes chunks out of the table; it deletes no files and
writes no surviving rows. Archives are CSV folders that read back exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseframe.functions.timecols import MICROS_PER_SECOND, bucket_index, micros, utc_text
from pulseframe.operators.monitor import latest_samples
from pulseframe.operators.ordering import with_position
from pulseframe.sources import files
from pulseframe.sources.tables import SAMPLE_SCHEMA

SAMPLE_COLUMNS = ("id", "batchnum", "signame", "time", "ecg1", "ecg2", "ecg3")
CHUNK_SECONDS = 60
ARCHIVE_PREFIX = "signal_samples_dump_"


def column_counts(df: DataFrame) -> dict[str, int]:
    """Row count and non-null count of every column, in one pass."""
    return df.agg(*_counts(df)).first().asDict()


def _counts(df: DataFrame) -> list[Column]:
    return [F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in df.columns]]


def archive_name(as_of_micros: int) -> str:
    import datetime as dt

    stamp = dt.datetime.fromtimestamp(as_of_micros / MICROS_PER_SECOND, dt.timezone.utc)
    return f"{ARCHIVE_PREFIX}{stamp:%Y-%m-%d_%H-%M-%S}"


@dataclass
class Archive:
    path: str
    rows: DataFrame            # archived rows with their 1-based ``seq``
    counts: dict[str, int]     # row and non-null counts of the written archive


def archive_samples(samples: DataFrame, folder: str, as_of_micros: int) -> Archive:
    """Write the whole table as a CSV archive ordered by time, signame, id.

    Rows and values are counted as they are written; the archive read back must
    have as many, otherwise it is reported as incomplete. The counts are written
    as one JSON line to a folder beside the archive.
    """
    spark = samples.sparkSession
    path = f"{folder.rstrip('/')}/{archive_name(as_of_micros)}"
    numbered = with_position(samples.select(*SAMPLE_COLUMNS), ["time", "signame", "id"], name="seq")
    rows, seen = numbered.select(*SAMPLE_COLUMNS), Observation()
    files.write_csv_archive(rows.observe(seen, *_counts(rows)), path)
    counts = column_counts(files.read_csv_archive(spark, path, rows.schema))
    if counts != seen.get:
        raise RuntimeError(f"archive {path} is incomplete: {counts} != {seen.get}")
    spark.createDataFrame([counts]).coalesce(1).write.json(f"{path}_counts")
    return Archive(path, numbered, counts)


def write_periodic_archives(samples: DataFrame, path: str, every: int = 300, keep: int = CHUNK_SECONDS) -> None:
    """One archive for every ``every`` seconds at which the store holds rows, each a folder named after its instant.

    After each archive, the store drops the chunks that ended at least ``keep``
    seconds before. So an archive holds the rows up to its instant whose chunk was
    still there after the one before, and neighbouring archives overlap.
    """
    second = F.floor(micros("time") / MICROS_PER_SECOND)
    first = F.floor(second / every) * every + every
    gone = F.floor(second / CHUNK_SECONDS) * CHUNK_SECONDS + CHUNK_SECONDS + every + keep
    last = F.floor((gone - 1) / every) * every
    at = F.transform(F.sequence(first, last, F.lit(every).cast("long")), F.timestamp_seconds)
    named = samples.select(*SAMPLE_COLUMNS, F.explode(at).alias("at"))
    stamp = F.translate(F.substring(utc_text("at"), 1, 19), " :", "_-")
    rows = named.withColumn("archive", F.concat(F.lit(ARCHIVE_PREFIX), stamp)).drop("at")
    order = ["archive", "time", "id"]
    files.write_csv_archive(rows.repartitionByRange(*order).sortWithinPartitions(*order), path, by="archive")


def restore_samples(spark: SparkSession, path: str) -> DataFrame:
    """Every row in any archive under ``path`` once, by id, with the number of ``archives`` that hold it."""
    rows = files.read_csv_archive(spark, path, T.StructType([*SAMPLE_SCHEMA.fields, T.StructField("archive", T.StringType())]))
    values = [c for c in SAMPLE_COLUMNS if c != "id"]
    each = rows.groupBy("id", "archive").agg(F.min(F.struct(*values)).alias("row"))
    return each.groupBy("id").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("archives")).select("id", "row.*", "archives")


def expirable_chunks(samples: DataFrame, archived: DataFrame, as_of_micros: int,
                     older_than_seconds: int = 60, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Chunks ending at or before as_of - older_than whose rows are all archived."""
    cutoff = as_of_micros - older_than_seconds * MICROS_PER_SECOND
    chunked = samples.withColumn("chunk", bucket_index("time", chunk_seconds))
    old = chunked.where((F.col("chunk") + 1) * F.lit(chunk_seconds * MICROS_PER_SECOND) <= F.lit(cutoff))
    missing = old.join(archived.select("id", "signame", "time"), ["id", "signame", "time"], "left_anti")
    return old.select("chunk").distinct().join(missing.select("chunk").distinct(), "chunk", "left_anti")


def write_store(rows: DataFrame, path: str) -> None:
    """Write samples partitioned by 1-minute chunk, the layout of the sample store."""
    (rows.withColumn("chunk", bucket_index("time", CHUNK_SECONDS)).hint("rebalance", F.col("chunk"))
     .write.mode("errorifexists").partitionBy("chunk").parquet(path))


def open_store(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Enter the sample store under ``path`` in the catalog, with every chunk as a partition."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SAMPLE_SCHEMA.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}, chunk bigint) USING parquet PARTITIONED BY (chunk) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def expire_chunks(spark: SparkSession, name: str, chunks: DataFrame) -> None:
    """Take chunks out of the table; readers no longer see them, and no other row is touched.

    The table is external, so its files stay until the storage's own retention retires them.
    """
    gone = [f"PARTITION (chunk={r.chunk})" for r in chunks.select("chunk").collect()]
    for k in range(0, len(gone), 1000):
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(gone[k:k + 1000])}")


def recent_samples(spark: SparkSession, name: str, seconds: float = 10) -> DataFrame:
    """Samples of the trailing interval; the newest chunk comes from the catalog, so older files are not opened."""
    listed = spark.sql(f"SHOW PARTITIONS {name}").agg(F.max(F.substring_index("partition", "=", -1).cast("long"))).first()[0]
    back = -(-int(seconds * MICROS_PER_SECOND) // (CHUNK_SECONDS * MICROS_PER_SECOND))
    near = spark.table(name).where(F.col("chunk") >= (0 if listed is None else listed - back))
    return latest_samples(near, seconds).select(*SAMPLE_COLUMNS)
