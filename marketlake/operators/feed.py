"""Monitoring of the feed: skew, repeated lines and cheap approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.spend import spend_by_user


def hot_key_share(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` buyers with the most lines and their share of all lines
    (null users included in the denominator), ties by smaller user_id."""
    total = lines.select(F.count(F.lit(1))).scalar()
    per = (
        lines.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    top = per.orderBy(F.col("lines").desc(), F.col("user_id").asc()).limit(k)
    return top.select("user_id", "lines", (F.col("lines") / total.cast("double")).alias("share"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines with identical (purchase, user, product, quantity),
    nulls equal to nulls, stored more than once."""
    keys = ["purchase_id", "user_id", "product_id", "quantity"]
    return (
        lines.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("_id").alias("first_id"))
        .where(F.col("copies") > 1)
    )


def approx_buyers_per_product(lines: DataFrame, log_size: int = 12) -> DataFrame:
    """HyperLogLog estimate (``2**log_size`` registers) of distinct buyers per product: a fixed-size
    sketch per product and partition, merged after the shuffle, so no
    (product, user) pair is ever shuffled. Null users are not buyers."""
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size)), F.lit(0)).cast("long").alias("buyers"))
    )


def approx_spend_quantiles(
    lines: DataFrame, users: DataFrame, products: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """p25, p50, p75 and p99 of total spend per user from a mergeable
    quantile summary (rank error at most 1/accuracy of the population)."""
    spend = spend_by_user(lines, users, products)
    q = F.percentile_approx("total_purchase_value", [0.25, 0.5, 0.75, 0.99], accuracy)
    return spend.agg(q.alias("q")).select(
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        F.col("q")[3].alias("p99"),
    )


def approx_top_products(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most bought products by quantity.

    Per-product sums are combined on the map side, so the pass over the lines
    shuffles at most one row per product and partition, and the top ``k`` is
    taken per partition before the final merge. The sums are exact, which is
    within any allowed estimation error.
    """
    per = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"))
    )
    return per.orderBy(F.col("quantity").desc(), F.col("product_id")).limit(k)
