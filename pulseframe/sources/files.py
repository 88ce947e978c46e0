"""Text-file sources and sinks: signal files, metadata files, archives, topics.

A signal file is one sequence of lines. Those of ``write_signal_files`` are one
file for each patient; ``write_recordings`` cuts long ones into part files that
follow one another, as archives are. ``read_signal_files`` reads both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseframe.session import shared_dir

MICRO_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
#: Stands for an empty name, which no folder can have.
_NO_NAME = "%"


def folder_name(name: Column | str) -> Column:
    """A patient's name in ASCII letters that any file system keeps; common names stay as they are."""
    return F.when(F.length(name) == 0, _NO_NAME).otherwise(F.url_encode(name))


def name_of_folder(folder: Column | str) -> Column:
    """The patient's name behind a folder name; one that was not encoded stays as it is."""
    folder = F.col(folder) if isinstance(folder, str) else folder
    return F.when(folder == _NO_NAME, "").otherwise(F.coalesce(F.try_url_decode(folder), folder))


def write_signal_files(lines: DataFrame, path: str) -> None:
    """Write ``(signame, line_no, line)`` as one text file per patient, in line order, under ``path/signame=<name>/``."""
    ordered = lines.select(folder_name("signame").alias("signame"), "line_no", "line").repartition("signame").sortWithinPartitions("signame", "line_no")
    ordered.select("signame", "line").write.mode("overwrite").partitionBy("signame").text(path)


def write_recordings(lines: DataFrame, path: str, order: list[str]) -> None:
    """Write ``(signame, line)`` as text files under ``path/signame=<name>/``, each patient's lines by ``order``.

    Rows are dealt by range, so a patient with many of them has several part
    files, written by as many tasks. Put together in the order of their names,
    they are the patient's signal file.
    """
    keys = ["signame", *order]
    ordered = lines.withColumn("signame", folder_name("signame")).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.select("signame", "line").write.partitionBy("signame").text(path)


def write_metadata_files(docs: DataFrame, path: str) -> None:
    """Write ``(signame, json)`` as one JSON text file per record under ``path/signame=<name>/``."""
    docs.select(folder_name("signame").alias("signame"), "json").repartition("signame").write.mode("overwrite").partitionBy("signame").text(path)


#: Archives read back exactly: microseconds in UTC, spaces kept, quotes doubled.
ARCHIVE_FORMAT = {"header": True, "timestampFormat": MICRO_TIMESTAMP_FORMAT, "timeZone": "UTC", "escape": '"',
                  "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_archive(df: DataFrame, path: str, by: str | None = None) -> None:
    """Write rows as CSV with a header, in the order that they have; with ``by``, one archive for each of its values."""
    writer = df.write.mode("errorifexists").options(**ARCHIVE_FORMAT)
    (writer.partitionBy(by) if by else writer).csv(path)


def read_csv_archive(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**ARCHIVE_FORMAT).csv(path)


def _numbered_lines(raw: DataFrame, file: str, parts: list[str]) -> DataFrame:
    """``(file, line_no, line)`` of text rows; ``parts`` order the splits of a file.

    Each split numbers its own lines, and the counts of the splits before it (a
    table with one row per split) give where it starts.
    """
    shared_dir(raw.sparkSession)
    raw = raw.withColumn("_pf_mono", F.monotonically_increasing_id()).checkpoint(eager=True)
    splits = raw.groupBy(file, *parts).agg(F.count(F.lit(1)).alias("_pf_n"), F.min("_pf_mono").alias("_pf_first"))
    earlier = Window.partitionBy(file).orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(file, *parts, "_pf_first", F.coalesce(F.sum("_pf_n").over(earlier), F.lit(0)).alias("_pf_off"))
    return raw.join(offsets, [file, *parts]).select(
        file, (F.col("_pf_off") + F.col("_pf_mono") - F.col("_pf_first") + 1).alias("line_no"), "line")


def read_text_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Lines of every text file under ``path`` as ``(file_path, line_no, line)``.

    Line numbers are exact and 1-based per file even when a large file is
    split across tasks.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_pf_block"),
        F.col("value").alias("line"))
    return _numbered_lines(raw, "file_path", ["_pf_block"])


def read_signal_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of exported signal files in either layout as ``(signame, line_no, line)``, numbered from 1 over a patient's part files."""
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    raw = spark.read.schema("value string, signame string").text(path).select(
        name_of_folder("signame").alias("signame"), part.alias("_pf_part"), F.col("_metadata.file_block_start").alias("_pf_block"), F.col("value").alias("line"))
    return _numbered_lines(raw, "signame", ["_pf_part", "_pf_block"])


def read_metadata_files(spark: SparkSession, path: str) -> DataFrame:
    """Exported metadata files as ``(signame, content)``, each read whole."""
    raw = spark.read.schema("value string, signame string").text(path, wholetext=True)
    return raw.select(name_of_folder("signame").alias("signame"), F.col("value").alias("content"))


def read_metadata_docs(spark: SparkSession, path: str) -> DataFrame:
    """Downloaded metadata files, ``<signame>_metadata.txt`` anywhere under ``path``, as ``(file_path, content)``."""
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*_metadata.txt")
    return reader.text(path, wholetext=True).select(F.try_url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("file_path"), F.col("value").alias("content"))


def publish_messages(messages: DataFrame, fmt: str = "kafka", options: dict | None = None,
                     path: str | None = None) -> None:
    """Send ``(key, value)`` rows to the sample topic, keyed by patient.

    ``fmt="kafka"`` needs the Kafka connector and ``options`` such as
    ``kafka.bootstrap.servers`` and ``topic``; a file format (``parquet``,
    ``json``) lands the same rows in ``path`` instead.
    """
    writer = messages.select("key", "value").write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode("append").format(fmt).save(path)
