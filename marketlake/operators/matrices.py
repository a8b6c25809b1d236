"""The purchase x product and user x product matrices.

Matrices are computed and kept in long form, one row per non-empty cell,
which is what a distributed plan can produce at any scale: one partial+final
aggregation keyed by (row key, product). The wide layout, one column per
product, is only an export format (see :mod:`marketlake.sinks.matrices`) and
is refused beyond a configured number of columns. The map layout keeps one
row per row key with a ``product -> cell`` map, bounded by the catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_line_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (purchase_id, product_id), both non-null: the number of lines with a
    non-null quantity (repeated identical lines each count; 0 if all null).
    ``by`` names further keys of ``lines`` to keep apart."""
    return (
        lines.where(F.col("purchase_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(*by, "purchase_id", "product_id")
        .agg(F.count("quantity").alias("line_count"))
    )


def user_product_cells(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (user_id, product_id), both non-null: the sum of quantity (nulls
    ignored, 0 if all null; zero and negative quantities summed as they are).
    ``by`` names further keys of ``lines`` to keep apart."""
    return (
        lines.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(*by, "user_id", "product_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"))
    )


def basket_matrix(lines: DataFrame) -> DataFrame:
    """Cells of the basket matrix (``purchase_id, product_id, line_count``)."""
    return basket_line_counts(lines)


def user_product_matrix(lines: DataFrame) -> DataFrame:
    """Cells of the user-product matrix (``user_id, product_id, quantity``)."""
    return user_product_cells(lines)


def matrix_columns(lines: DataFrame) -> DataFrame:
    """The product ids that become wide-layout columns: every distinct non-null
    product_id among all lines, whatever their row key."""
    return lines.where(F.col("product_id").isNotNull()).select("product_id").distinct()


def _as_map(cells: DataFrame, key: str, value: str) -> DataFrame:
    return cells.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("product_id", value))).alias("cells")
    )


def basket_matrix_map(lines: DataFrame) -> DataFrame:
    """One row per purchase with a ``product_id -> line_count`` map."""
    return _as_map(basket_line_counts(lines), "purchase_id", "line_count")


def user_product_matrix_map(lines: DataFrame) -> DataFrame:
    """One row per user with a ``product_id -> quantity`` map."""
    return _as_map(user_product_cells(lines), "user_id", "quantity")


def basket_matrix_mean(lines: DataFrame, product_ids: Sequence[int] | None = None) -> DataFrame:
    """Mean of the non-null quantities per (purchase, product), for the cells
    with at least one known quantity; optionally only the listed products."""
    df = lines.where(
        F.col("purchase_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("quantity").isNotNull()
    )
    if product_ids is not None:
        df = df.where(F.col("product_id").isin([int(p) for p in product_ids]))
    return df.groupBy("purchase_id", "product_id").agg(
        F.avg("quantity").cast("double").alias("mean_quantity")
    )


def matrix_slice(lines: DataFrame, axis: str, product_ids: Sequence[int]) -> DataFrame:
    """The whole slice of a matrix on the listed product columns.

    Row keys are those with at least one line of a listed product; every row
    key gets one row per listed id, 0 where it has no line. The cells of one
    key are gathered into a map (at most ``len(product_ids)`` entries) and read
    back for every listed id, so the dense slice needs one aggregation and no
    join.
    """
    if axis not in ("purchase", "user"):
        raise ValueError("axis must be 'purchase' or 'user'")
    ids = [int(p) for p in product_ids]
    if not ids:
        raise ValueError("product_ids must not be empty")
    key = "purchase_id" if axis == "purchase" else "user_id"
    cell = F.count("quantity") if axis == "purchase" else F.coalesce(F.sum("quantity"), F.lit(0))
    cells = (
        lines.where(F.col(key).isNotNull() & F.col("product_id").isin(ids))
        .groupBy(key, "product_id")
        .agg(cell.cast("long").alias("cell"))
    )
    per_key = _as_map(cells, key, "cell")
    listed = F.array(*[F.lit(p).cast("long") for p in dict.fromkeys(ids)])
    return per_key.select(
        F.col(key).alias("row_key"), F.explode(listed).alias("product_id"), "cells"
    ).select(
        "row_key",
        "product_id",
        F.coalesce(F.element_at("cells", F.col("product_id")), F.lit(0)).cast("long").alias("cell"),
    )


def windowed_matrices(window_lines: DataFrame) -> DataFrame:
    """Both matrices over already windowed lines, in one long table
    ``matrix, row_key, product_id, value``."""
    basket = basket_line_counts(window_lines).select(
        F.lit("basket").alias("matrix"),
        F.col("purchase_id").alias("row_key"),
        "product_id",
        F.col("line_count").alias("value"),
    )
    user = user_product_cells(window_lines).select(
        F.lit("user_product").alias("matrix"),
        F.col("user_id").alias("row_key"),
        "product_id",
        F.col("quantity").alias("value"),
    )
    return basket.unionByName(user)
