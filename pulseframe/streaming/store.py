"""The sample store seen by the ingest job: read-only parts plus an append part.

New samples are appended under ``write_path`` partitioned by 1-minute chunk;
``read_paths`` are earlier stores (for example the table the service started
from). Key lookups are restricted to the time that a micro-batch covers, which
skips chunks of the append part and row groups of the others.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseframe.functions.timecols import MICROS_PER_SECOND, bucket_index
from pulseframe.sources.tables import SAMPLE_SCHEMA

CHUNK_SECONDS = 60
SAMPLE_COLUMNS = [f.name for f in SAMPLE_SCHEMA.fields]
STORE_SCHEMA = T.StructType(SAMPLE_SCHEMA.fields + [T.StructField("chunk", T.LongType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


@dataclass
class SampleStore:
    write_path: str
    read_paths: list[str] = field(default_factory=list)

    def appended(self, spark: SparkSession) -> DataFrame | None:
        if not _exists(spark, self.write_path):
            return None
        return spark.read.schema(STORE_SCHEMA).parquet(self.write_path)

    def keys_between(self, spark: SparkSession, first: int, last: int, key=("signame", "time")) -> DataFrame:
        """Stored keys with a time from ``first`` to ``last`` (microseconds); files outside of it are skipped."""
        key = list(key)
        inside = F.col("time").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
        parts = [spark.read.parquet(path).where(inside).select(*key) for path in self.read_paths]
        appended = self.appended(spark)
        if appended is not None:
            width = CHUNK_SECONDS * MICROS_PER_SECOND
            parts.append(appended.where(F.col("chunk").between(first // width, last // width) & inside).select(*key))
        if not parts:
            return spark.createDataFrame([], SAMPLE_SCHEMA).select(*key)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def max_id(self, spark: SparkSession) -> int:
        """Largest id in the store (parquet footers answer it when aggregate push-down is on)."""
        best = 0
        for path in self.read_paths:
            best = max(best, spark.read.parquet(path).agg(F.max("id")).first()[0] or 0)
        appended = self.appended(spark)
        if appended is not None:
            best = max(best, appended.agg(F.max("id")).first()[0] or 0)
        return int(best)

    def append(self, rows: DataFrame) -> None:
        (rows.withColumn("chunk", bucket_index("time", CHUNK_SECONDS))
         .hint("rebalance", F.col("chunk")).write.mode("append").partitionBy("chunk").parquet(self.write_path))

    def read(self, spark: SparkSession) -> DataFrame:
        parts = [spark.read.parquet(p).select(*SAMPLE_COLUMNS) for p in self.read_paths]
        appended = self.appended(spark)
        if appended is not None:
            parts.append(appended.select(*SAMPLE_COLUMNS))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

