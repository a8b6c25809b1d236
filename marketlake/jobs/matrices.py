"""Matrix and basket-analysis jobs over a data folder."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.jobs.defaults import AS_OF, LOOKBACK_MINUTES
from marketlake.jobs.inputs import load_shop
from marketlake.operators import baskets, feed, matrices, similarity, time_ranges
from marketlake.operators.documents import lookback_filter
from marketlake.operators.joins import natural_join
from marketlake.session import fresh_dir
from marketlake.sinks.files import write_csv
from marketlake.sinks.matrices import DEFAULT_MAX_COLUMNS, TooManyColumns, column_ids, read_wide_matrix, wide_matrix, write_wide_lines, write_wide_matrix


def _lines(spark, data_dir):
    return load_shop(spark, data_dir).lines


def _publish(lines: DataFrame, matrix, key: str, value: str, name: str, max_columns: int) -> DataFrame:
    """Publish the wide matrix, or all its cells in long form if the wide layout is refused."""
    cells, path = matrix(lines), fresh_dir(lines.sparkSession, name)
    try:
        write_wide_matrix(cells, matrices.matrix_columns(lines), key, value, path, max_columns=max_columns)
    except TooManyColumns:
        write_csv(cells, path)
    return cells


def basket_matrix(spark: SparkSession, data_dir: str, max_columns: int = DEFAULT_MAX_COLUMNS) -> DataFrame:
    """Publish the wide basket matrix as CSV, or its cells in long form if it has too many columns; returns the cells."""
    return _publish(_lines(spark, data_dir), matrices.basket_matrix, "purchase_id", "line_count", "basket_analysis", max_columns)


def user_product_matrix(spark: SparkSession, data_dir: str, max_columns: int = DEFAULT_MAX_COLUMNS) -> DataFrame:
    """Publish the wide user-product matrix as CSV, or its cells in long form if it has too many columns; returns the cells."""
    return _publish(_lines(spark, data_dir), matrices.user_product_matrix, "user_id", "quantity", "recommendation_engine_analysis", max_columns)


def basket_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrices.basket_line_counts(_lines(spark, data_dir))


def user_product_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrices.user_product_cells(_lines(spark, data_dir))


def basket_matrix_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrices.basket_matrix_map(_lines(spark, data_dir))


def user_product_matrix_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrices.user_product_matrix_map(_lines(spark, data_dir))


def basket_matrix_mean(spark: SparkSession, data_dir: str, product_ids=None) -> DataFrame:
    return matrices.basket_matrix_mean(_lines(spark, data_dir), product_ids)


def best_selling_product_ids(lines: DataFrame, n: int = 30) -> list[int]:
    """The ``n`` products with the most lines (ties by smaller id), a data-
    derived default column list for a matrix slice."""
    rows = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("product_id"))
        .limit(n)
        .collect()
    )
    return [r["product_id"] for r in rows]


def matrix_slice(spark: SparkSession, data_dir: str, axis: str = "purchase", product_ids=None) -> DataFrame:
    lines = _lines(spark, data_dir)
    ids = product_ids if product_ids is not None else best_selling_product_ids(lines)
    return matrices.matrix_slice(lines, axis, ids)


def windowed_matrices(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, minutes: float = LOOKBACK_MINUTES
) -> DataFrame:
    return matrices.windowed_matrices(lookback_filter(_lines(spark, data_dir), as_of, minutes))


def published_matrices(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 3, 16, 13, tzinfo=timezone.utc),
    minutes: float = LOOKBACK_MINUTES,
    include_key: bool = False,
    out_dir: str | None = None,
    max_columns: int = DEFAULT_MAX_COLUMNS,
) -> DataFrame:
    """Publish the wide matrices of one window as files and read them back.

    The files go to ``out_dir``, replacing earlier ones, after the number of
    columns has been checked. By default they have no key column, the form that
    basket and recommender tools load. Returns the cells other than 0.
    """
    lines = lookback_filter(_lines(spark, data_dir), as_of, minutes)
    ids = column_ids(matrices.matrix_columns(lines), max_columns)
    out = out_dir or fresh_dir(spark, "published-matrices")
    published = {
        "basket_analysis": (matrices.basket_matrix(lines), "purchase_id", "line_count"),
        "basket_mean": (matrices.basket_matrix_mean(lines), "purchase_id", "mean_quantity"),
        "recommendation_engine_analysis": (matrices.user_product_matrix(lines), "user_id", "quantity"),
    }
    found = None
    for name, (cells, key, value) in published.items():
        path = os.path.join(out, name)
        write_wide_lines(wide_matrix(cells, key, value, ids, include_key), path)
        back = read_wide_matrix(spark, path).select(F.lit(name).alias("matrix"), "*")
        found = back if found is None else found.unionByName(back)
    return found


def product_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_cooccurrence(_lines(spark, data_dir))


def product_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_support(_lines(spark, data_dir))


def basket_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_association_rules(_lines(spark, data_dir))


def user_product_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return baskets.user_product_recommendations(_lines(spark, data_dir), k=k)


def recommendation_backtest(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 24, tzinfo=timezone.utc), k: int = 10
) -> DataFrame:
    return baskets.recommendation_backtest(_lines(spark, data_dir), cutoff, k)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_product_sets(_lines(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    return similarity.similar_products(_lines(spark, data_dir), threshold)


# Two weeks, three whole days and one hour.
RANGES = [
    (datetime(2024, 3, 2, 6, 30, tzinfo=timezone.utc), datetime(2024, 3, 16, 18, 45, 10, tzinfo=timezone.utc)),
    (datetime(2024, 3, 9, tzinfo=timezone.utc), datetime(2024, 3, 11, 23, 59, 59, tzinfo=timezone.utc)),
    (datetime(2024, 3, 16, 12, tzinfo=timezone.utc), datetime(2024, 3, 16, 13, tzinfo=timezone.utc)),
]


def matrix_time_ranges(spark: SparkSession, data_dir: str, ranges=None) -> DataFrame:
    """Store the sums of all purchase lines and read the cells of ``ranges`` from them."""
    table = time_ranges.stored_cells(spark, fresh_dir(spark, "matrix-sums"))
    time_ranges.add_lines(table, _lines(spark, data_dir))
    return time_ranges.cells_in_ranges(table, RANGES if ranges is None else ranges)


def hot_key_share(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return feed.hot_key_share(_lines(spark, data_dir), k)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.repeated_lines(_lines(spark, data_dir))


def repeated_line_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored copy of the basket lines that occur more than once."""
    lines = _lines(spark, data_dir).select("_id", "purchase_id", "user_id", "product_id", "quantity")
    return natural_join(lines, feed.repeated_lines(lines).drop("first_id"))


def approx_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.approx_buyers_per_product(_lines(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return feed.approx_top_products(_lines(spark, data_dir), k)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = load_shop(spark, data_dir)
    return feed.approx_spend_quantiles(s.lines, s.users, s.products)
