"""Tables of which a batch replaces only the parts that it touches.

Each replacement is written beside the earlier ones as a new version of its part,
and readers take the newest version, so nothing that others may still read is
removed. A batch that runs again writes its parts again, with the same rows.
Retiring old versions is left to the storage's own retention.
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.streaming.store import _exists

GROUPS = 16
VERSIONS = 30


@dataclass
class ReplacedParts:
    """A folder of parquet files by ``part`` (a whole number, such as the hour) and version."""

    path: str
    part: str

    def replace(self, rows: DataFrame, batch_id: int = 0) -> str:
        """Put ``rows`` in the place of all rows of the parts that occur in them; return the name of their version."""
        version = f"v{batch_id:012d}-{time.time_ns():020d}"
        rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy(self.part, "version").parquet(self.path)
        return version

    def current(self, spark: SparkSession, parts: Iterable[int] | None = None) -> DataFrame | None:
        """Rows of the newest version of each part, or of the given parts only; None before the first write.

        Only folder names are used to choose, so files of other parts and versions are not read.
        """
        if not _exists(spark, self.path):
            return None
        rows = spark.read.parquet(self.path)
        if parts is not None:
            rows = rows.where(F.col(self.part).isin(list(parts)))
        newest = rows.groupBy(self.part).agg(F.max("version").alias("version")).collect()
        name = F.concat_ws("/", F.col(self.part).cast("string"), "version")
        return rows.where(name.isin([f"{r[0]}/{r[1]}" for r in newest])).drop("version")


class CurrentRows:
    """foreachBatch sink that keeps the newest row of each key, and no others.

    Keys are dealt to groups, and a batch writes only the groups that it touches. Of the versions that this
    object wrote, all but the last few of each group are removed, so the table's size follows the number of
    keys and not the time in service. The last few stay for readers that have just listed them.
    """

    def __init__(self, path: str, *key: str):
        self.key, self.rows = list(key), ReplacedParts(path, "part")
        self.written: dict[int, list[str]] = {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.withColumn("part", F.pmod(F.hash(*self.key), F.lit(GROUPS))).persist()
        touched = [r.part for r in new.select("part").distinct().collect()]
        if touched:
            old = self.rows.current(spark, touched)
            rows = new if old is None else new.unionByName(old.join(new.select(*self.key), self.key, "left_anti"))
            version = self.rows.replace(rows.repartition("part"), batch_id)
            for part in touched:
                self.written.setdefault(part, []).append(version)
                if len(self.written[part]) > VERSIONS:
                    _remove(spark, f"{self.rows.path}/part={part}/version={self.written[part].pop(0)}")
        new.unpersist()

    def current(self, spark: SparkSession) -> DataFrame | None:
        """The newest row of each key; None before the first."""
        rows = self.rows.current(spark)
        return None if rows is None else rows.drop("part")


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
