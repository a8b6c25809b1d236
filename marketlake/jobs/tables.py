"""Keyed current-state tables and plain appends over a data folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.ids import id_seconds, timestamp_literal
from marketlake.functions.text import clean_address
from marketlake.jobs.inputs import load_shop
from marketlake.session import fresh_dir
from marketlake.sinks.collections import append_documents, new_document_ids
from marketlake.sinks.keyed import KeyedTable

# Batch boundaries (id time) used to feed the merges: documents arrive in
# three spans of ingest time; ids without a time come with the last batch.
BATCH_EDGES = [
    datetime(2024, 3, 11, tzinfo=timezone.utc),
    datetime(2024, 3, 21, tzinfo=timezone.utc),
]


def ingest_batches(docs: DataFrame) -> list[DataFrame]:
    """Split documents into consecutive spans of id time (every document is
    in exactly one batch)."""
    s = id_seconds("_id")
    edges = [int(e.timestamp()) for e in BATCH_EDGES]
    batches = [docs.where(s < edges[0])]
    for lo, hi in zip(edges, edges[1:]):
        batches.append(docs.where((s >= lo) & (s < hi)))
    batches.append(docs.where((s >= edges[-1]) | s.isNull()))
    return batches


def _merge_all(spark, docs: DataFrame, key: str) -> DataFrame:
    table = KeyedTable(spark, fresh_dir(spark, f"current-{key}"), docs.schema, [key], "_id")
    batches = ingest_batches(docs.where(F.col(key).isNotNull()))
    # Later batches first, then a replay of the first: the result must not
    # depend on order, and a replay must change nothing.
    for batch in [*reversed(batches), batches[0]]:
        table.load(batch)
    return table.read()


def current_users_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    users = load_shop(spark, data_dir).users.withColumn("address", clean_address("address"))
    cols = ["user_id", "_id", "address", "email", "signed_up_at", "tier"]
    return _merge_all(spark, users.select(*cols), "user_id").select(*cols)


def current_products_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["product_id", "_id", "product_name", "price", "category", "description"]
    products = load_shop(spark, data_dir).products.select(*cols)
    return _merge_all(spark, products, "product_id").select(*cols)


APPEND_TIME = datetime(2024, 3, 31, 12, 0, tzinfo=timezone.utc)


def collection_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned user documents twice to a new collection and count
    the copies of each source document."""
    users = load_shop(spark, data_dir).users.withColumn("address", clean_address("address"))
    path = fresh_dir(spark, "collection")
    for token in ("append-1", "append-2"):
        append_documents(new_document_ids(users, timestamp_literal(APPEND_TIME), token), path)
    stored = spark.read.parquet(path)
    return stored.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_id").alias("ids"),
        F.first("user_id").alias("user_id"),
        F.first("address").alias("address"),
    ).select("source_id", "copies", "user_id", "address")
