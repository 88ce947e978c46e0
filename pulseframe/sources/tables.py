"""Table locations and readers for the service's stored data.

A table is addressed by a base folder and a name; ``<base>/<name>.parquet``
may be a single file or a folder of part files (for example the
chunk-partitioned sample store). Reading is always through the parquet
source so that filters and column pruning reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGES = "ecg_messages"
SAMPLES = "stored_samples"
RATES = "hr_readings"
SIGNAL_LINES = "signal_lines"
HEADERS = "record_headers"
METADATA_DOCS = "metadata_docs"
MANIFEST = "record_list"

PROJECT_TABLES = (MESSAGES, SAMPLES, RATES, SIGNAL_LINES, HEADERS, METADATA_DOCS, MANIFEST)

SAMPLE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("batchnum", T.LongType()),
    T.StructField("signame", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("ecg1", T.DoubleType()),
    T.StructField("ecg2", T.DoubleType()),
    T.StructField("ecg3", T.DoubleType()),
])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """The table as a pattern that matches nothing else, for streams.

    A stream takes a plain path only if it is a folder; a pattern may match a file or a folder.
    """
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one stored table (samples, rates, messages, record files)."""
    return spark.read.parquet(table_path(base, name))
