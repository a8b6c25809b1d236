"""A keyed "current state" table kept up to date by appending batches.

Every load is written to a folder of its own and never changed again, so a
crash cannot harm rows stored earlier, and repeating a load replaces only
itself. Reading keeps the newest row of each key. Every so many loads the
reduced table is written as a snapshot; later reads start from the newest
complete one, and a retention job may remove the folders before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SNAPSHOT_EVERY = 50


def finished(spark: SparkSession, path: str, kind: str) -> list[int]:
    """Numbers of the completely written folders ``<kind>-<number>`` under ``path``."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{kind}-*/_SUCCESS")
    fs = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(s.getPath().getParent().getName().rsplit("-", 1)[1]) for s in fs.globStatus(marks) or [])


class KeyedTable:
    """The row with the greatest ``order`` for each combination of ``keys``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str, keys: Sequence[str], order: str):
        self.spark, self.path, self.keys, self.order = spark, path, list(keys), order
        self.empty = spark.createDataFrame([], schema)

    def load(self, rows: DataFrame, number: int | None = None) -> None:
        """Append ``rows`` as load ``number``, by default the next one."""
        snapshot = max(finished(self.spark, self.path, "snapshot"), default=-1)
        if number is None:
            number = max([snapshot, *finished(self.spark, self.path, "load")]) + 1
        rows.select(self.empty.columns).write.mode("overwrite").parquet(f"{self.path}/load-{number}")
        if number - snapshot >= SNAPSHOT_EVERY:
            self.read().write.mode("overwrite").parquet(f"{self.path}/snapshot-{number}")

    def read(self) -> DataFrame:
        snapshot = max(finished(self.spark, self.path, "snapshot"), default=-1)
        paths = [f"{self.path}/load-{n}" for n in finished(self.spark, self.path, "load") if n > snapshot]
        if snapshot >= 0:
            paths.append(f"{self.path}/snapshot-{snapshot}")
        if not paths:
            return self.empty
        rest = [c for c in self.empty.columns if c not in self.keys]
        newest = self.spark.read.schema(self.empty.schema).parquet(*paths).groupBy(*self.keys).agg(F.max_by(F.struct(*rest), self.order).alias("row"))
        return newest.select(*self.keys, "row.*").select(self.empty.columns)
