"""Stream readers with explicit schemas: the sample topic and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

RATE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("batchnum", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("signame", T.StringType()),
    T.StructField("hr1", T.DoubleType()),
    T.StructField("hr2", T.DoubleType()),
    T.StructField("hr3", T.DoubleType()),
])


def read_message_stream(spark: SparkSession, fmt: str = "kafka", options: dict | None = None,
                        path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sample topic as a stream of topic columns.

    ``fmt="kafka"`` subscribes with ``options`` (``kafka.bootstrap.servers``,
    ``subscribe``); a file format (``parquet``) reads landed topic files with
    the same schema from ``path``, a folder or a pattern.
    """
    reader = spark.readStream.options(**(options or {}))
    if fmt == "kafka":
        raw = reader.format("kafka").load()
        return raw.select("topic", F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("broker_time"),
                          F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(MESSAGE_SCHEMA).format(fmt).load(path)


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType, glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a stored table (e.g. the rate table) as a stream."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
