"""A table of sums that grows by small loads.

Every load is aggregated by key and written to a folder of its own, so repeating
one after a crash replaces only itself. A read adds up the loads. Every so many
loads their sums are written as a snapshot; later reads start from it, so they open
a bounded number of folders however long the table has been growing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.sinks.keyed import SNAPSHOT_EVERY, finished


class SummedTable:
    """Sums of all columns other than ``keys``; nulls add nothing, and a sum of nulls is null.

    Rows are stored in directories by ``parts``, some of the keys, and in order of the
    other keys, so that a filter on keys reads little.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], parts: Sequence[str] = ()):
        self.spark, self.path, self.keys, self.parts = spark, path, list(keys), list(parts)
        self.schema: StructType = spark.createDataFrame([], schema).schema

    def _summed(self, rows: DataFrame) -> DataFrame:
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in self.schema if f.name not in self.keys]
        return rows.groupBy(*self.keys).agg(*sums).select(self.schema.names)

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.sortWithinPartitions(*self.parts, *(k for k in self.keys if k not in self.parts)).write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy(*self.parts).parquet(f"{self.path}/{folder}")

    def add(self, rows: DataFrame, number: int | None = None, summed: bool = False) -> None:
        """Add ``rows`` as load ``number``, by default the next one.

        With ``summed`` the rows are sums already, one for each combination of keys.
        """
        snapshot = max(finished(self.spark, self.path, "snapshot"), default=-1)
        if number is None:
            number = max([snapshot, *finished(self.spark, self.path, "load")]) + 1
        self._write(rows.select(self.schema.names) if summed else self._summed(rows), f"load-{number}")
        if number - snapshot >= SNAPSHOT_EVERY:
            self._write(self.read(number + 1), f"snapshot-{number}")

    def load(self, number: int) -> DataFrame:
        """The sums of one load."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/load-{number}").select(self.schema.names)

    def read(self, before: int | None = None) -> DataFrame:
        """The sums of all loads, or of those with a number less than ``before``."""
        wanted = [n for n in finished(self.spark, self.path, "load") if before is None or n < before]
        snapshot = max((n for n in finished(self.spark, self.path, "snapshot") if before is None or n < before), default=-1)
        paths = [f"{self.path}/load-{n}" for n in wanted if n > snapshot] + [f"{self.path}/snapshot-{snapshot}"] * (snapshot >= 0)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        # Each folder is read with its own partition directories.
        tables = [self.spark.read.schema(self.schema).parquet(p).select(self.schema.names) for p in paths]
        whole = tables[0]
        for table in tables[1:]:
            whole = whole.unionByName(table)
        return self._summed(whole) if tables[1:] else whole
