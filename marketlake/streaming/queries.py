"""Structured Streaming forms of the ingest and the hourly results.

Every query reads an append-only landing folder with a declared schema,
keeps its progress in a checkpoint folder, and writes through an
exactly-once sink, so it can be stopped and restarted at any point without
losing or double counting documents. Event time is the creation time in the
document id; ids without a time are dropped from windowed results. Windows
are aligned, half-open hours ``[h, h + 1h)``.

Users and products are static: their copy counts and price sums are stored
once when a query starts, and only the purchase lines stream. As in the batch
plans, the bag joins are never materialised: a line is valued against the
per-product price sums, and the per-user copy counts multiply the hourly sums.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlake.functions.ids import id_seconds
from marketlake.operators import spend
from marketlake.operators.documents import POLL_SECONDS
from marketlake.sinks.keyed import KeyedTable, finished

DELAY_MINUTES = 10
TRIGGER_INTERVAL = "5 minutes"


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a landing folder (or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def stream_path(spark: SparkSession, path: str) -> str:
    """A file stream reads folders; a single file is read as a one-file glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _start(writer, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def _valued_lines(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Join lines to price sums by product (null matches null): one row per
    line with quantity x price sum as exact decimal."""
    prices = prices.withColumnRenamed("product_id", "p_product_id")
    joined = lines.where(F.col("user_id").isNotNull()).join(prices, F.col("product_id").eqNullSafe(F.col("p_product_id")))
    return joined.withColumn("v", F.col("quantity").cast("decimal(20,0)") * F.col("price_sum"))


def _total() -> Column:
    """A user's summed line values times the number of its stored documents."""
    return (F.coalesce("v", F.lit(0)) * F.col("user_docs").cast("decimal(20,0)")).cast(spend.MONEY)


def _money(amount) -> Column:
    return F.lit(spend.Decimal(str(amount))).cast(spend.MONEY)


LATE_SCHEMA = (
    "_id string, purchase_id long, user_id long, product_id long, quantity int, "
    "event_time timestamp, window_start timestamp, watermark timestamp"
)


def read_late_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LATE_SCHEMA).parquet(os.path.join(root, "late", "batch-*"))


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to consume everything and stop."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
