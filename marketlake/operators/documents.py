"""Operators on stored documents: id times, time windows, snapshots, history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.documents import row_to_document
from marketlake.functions.ids import (
    IdWindow,
    id_seconds,
    id_timestamp,
    id_window,
    is_well_formed_id,
    window_bounds,
)
from marketlake.functions.text import clean_address
from marketlake.operators.spend import latest_per_key

POLL_SECONDS = 300


def tagged_ids(collections: dict[str, DataFrame]) -> DataFrame:
    """``collection, _id`` of several collections in one table; the keys of
    ``collections`` are the collection names ('user', 'product', ...)."""
    parts = [df.select(F.lit(name).alias("collection"), "_id") for name, df in collections.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def id_times(collections: dict[str, DataFrame]) -> DataFrame:
    """Creation time decoded from every document id (null when malformed)."""
    return tagged_ids(collections).select("collection", "_id", id_timestamp("_id").alias("doc_time"))


def malformed_ids(collections: dict[str, DataFrame]) -> DataFrame:
    """Documents whose id is not 24 characters of 0-9 and a-f."""
    return (
        tagged_ids(collections)
        .where(~is_well_formed_id("_id"))
        .select("collection", "_id", F.length("_id").cast("int").alias("id_length"))
    )


def poll_start(id_col="_id", seconds: int = POLL_SECONDS):
    """Start of the poll interval holding the id time (epoch-aligned)."""
    s = id_seconds(id_col)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def documents_per_poll(collections: dict[str, DataFrame]) -> DataFrame:
    """Document count per collection and five-minute poll of id time."""
    return (
        tagged_ids(collections)
        .where(is_well_formed_id("_id"))
        .groupBy("collection", poll_start("_id").alias("poll_start"))
        .agg(F.count(F.lit(1)).alias("documents"))
    )


def lookback_filter(docs: DataFrame, as_of: datetime, minutes: float = 60) -> DataFrame:
    """Documents whose id time lies in ``[as_of - minutes, as_of]``."""
    return docs.where(window_bounds(as_of, minutes).contains("_id"))


def collection_scan(docs: DataFrame, lo: datetime | None = None, hi: datetime | None = None) -> DataFrame:
    """A collection under an id-time predicate ``[lo, hi]``, or whole."""
    if lo is None and hi is None:
        return docs
    w = id_window(lo or datetime(1970, 1, 1), hi or datetime(2106, 2, 7, 6, 28, 15))
    return docs.where(w.contains("_id"))


def window_document_count(docs: DataFrame, window: IdWindow) -> DataFrame:
    """One row: the window, its id range and the documents it selects."""
    from marketlake.functions.ids import timestamp_literal

    return docs.where(window.contains("_id")).agg(F.count(F.lit(1)).alias("documents")).select(
        timestamp_literal(window.lo).alias("lo"),
        timestamp_literal(window.hi).alias("hi"),
        F.lit(window.lo_id).alias("lo_id"),
        F.lit(window.hi_id).alias("hi_id"),
        "documents",
    )


def cleaned_users(users: DataFrame) -> DataFrame:
    """User documents with addresses flattened to one line."""
    return users.withColumn("address", clean_address("address"))


def rows_to_documents(users: DataFrame) -> DataFrame:
    """One JSON document per user row, keyed by column name."""
    return users.select(
        "_id", row_to_document("user_id", "address", "email", "signed_up_at", "tier").alias("doc")
    )


def latest_user_snapshot(users: DataFrame) -> DataFrame:
    """The most recently ingested document per user, address cleaned."""
    cols = ["user_id", "_id", "address", "email", "signed_up_at", "tier"]
    return latest_per_key(users.select(*cols), "user_id").select(
        "user_id", "_id", clean_address("address").alias("address"), "email", "signed_up_at", "tier"
    )


def latest_product_snapshot(products: DataFrame) -> DataFrame:
    """The most recently ingested catalogue entry per product."""
    cols = ["product_id", "_id", "product_name", "price", "category", "description"]
    return latest_per_key(products.select(*cols), "product_id").select(*cols)


def price_history(products: DataFrame) -> DataFrame:
    """Each change of a product's price over its polls, in id order.

    A window partitioned by product sorts one product's polls (their number
    grows with time, not with the data volume); Spark spills the sort if a
    product has very many.
    """
    df = products.where(F.col("product_id").isNotNull() & is_well_formed_id("_id"))
    w = Window.partitionBy("product_id").orderBy("_id")
    with_prev = df.select(
        "product_id",
        "_id",
        id_timestamp("_id").alias("doc_time"),
        "price",
        F.lag("price").over(w).alias("previous_price"),
        F.lag("_id").over(w).alias("previous_id"),
    )
    changed = F.col("previous_id").isNull() | ~F.col("price").eqNullSafe(F.col("previous_price"))
    return with_prev.where(changed).drop("previous_id")


def window_dropped_lines(
    users: DataFrame, products: DataFrame, lines: DataFrame, as_of: datetime, minutes: float = 60
) -> DataFrame:
    """Lines in the window whose user or product has documents, but none in
    the window, so the hourly run's windowed joins drop them.

    Only the keys that occur in the window's lines are looked up, with one
    aggregation per dimension giving "has any document" and "has one in the
    window"; the window itself is selected with the pushed-down id range.
    """
    win = window_bounds(as_of, minutes)
    wl = lines.where(
        win.contains("_id") & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    ).select("_id", "user_id", "product_id")

    def presence(docs: DataFrame, key: str) -> DataFrame:
        keys = wl.select(key).distinct()
        return (
            docs.join(keys, key, "left_semi")
            .groupBy(key)
            .agg(F.max(win.contains("_id").cast("int")).alias(f"{key}_in_window"))
        )

    j = wl.join(presence(users, "user_id"), "user_id", "left").join(
        presence(products, "product_id"), "product_id", "left"
    )
    user_missing = F.col("user_id_in_window") == 0
    product_missing = F.col("product_id_in_window") == 0
    missing = (
        F.when(user_missing & product_missing, "both")
        .when(user_missing, "user")
        .when(product_missing, "product")
    )
    return j.select("_id", "user_id", "product_id", missing.alias("missing")).where(
        F.col("missing").isNotNull()
    )
