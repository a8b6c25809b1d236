"""Spend per user and per (user, product name), and the platinum selections.

A purchase line is valued with the catalogue price: the line joins every user
document with its ``user_id`` and every product document with its
``product_id`` (a null id matching a null id), because the collections are
append-only and each poll of the API stores the same user or product again.
Those "bag" joins multiply a line by the number of stored copies of its user
and product.

Materialising that product of rows is what a naive plan does, and it grows
with (lines x user copies x product copies). Since a sum over a bag join
factorises,

    sum over (line, user doc, product doc) of quantity * price
      = user copies * sum over lines of quantity * (sum of product doc prices),

the aggregate plans below never build it: they pre-aggregate lines per
(user, product) on the map side, join the small per-product price sums, reduce
to one row per user, and only then join the per-user copy counts. Sums stay in
exact decimal arithmetic and are cast to double only for output.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.text import clean_address
from marketlake.sinks.files import staged

PLATINUM_THRESHOLD = Decimal("10000")
PER_PRODUCT_THRESHOLD = Decimal("5000")
MONEY = "decimal(38,2)"

# Rows of the materialised bag join that one task should produce.
ROWS_PER_TASK = 5_000_000


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def user_copies(users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of stored documents per non-null ``user_id`` (and ``by`` keys)."""
    return (
        users.where(F.col("user_id").isNotNull())
        .groupBy(*by, "user_id")
        .agg(F.count(F.lit(1)).alias("user_docs"))
    )


def product_price_sums(products: DataFrame, by_name: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Per ``product_id`` (null included, since null matches null) the sum of
    the prices of its stored documents and their number.

    With ``by_name`` the sums are per (product_id, product_name), because the
    name of one product may differ between polls; null names are dropped.
    """
    keys = [*by, "product_id", "product_name"] if by_name else [*by, "product_id"]
    df = products
    if by_name:
        df = df.where(F.col("product_name").isNotNull())
    return df.groupBy(*keys).agg(
        F.sum("price").alias("price_sum"),
        F.count(F.lit(1)).alias("product_docs"),
    )


def line_cells(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lines with a known user pre-aggregated per (user_id, product_id):
    quantity sum over non-null quantities and the number of lines."""
    return (
        lines.where(F.col("user_id").isNotNull())
        .groupBy(*by, "user_id", "product_id")
        .agg(
            F.sum("quantity").alias("quantity_sum"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def _join_products(cells: DataFrame, prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Inner join on ``product_id`` where null matches null (and on ``by``)."""
    p = prices.withColumnRenamed("product_id", "p_product_id")
    for k in by:
        p = p.withColumnRenamed(k, f"p_{k}")
    cond = cells["product_id"].eqNullSafe(p["p_product_id"])
    for k in by:
        cond = cond & (cells[k] == p[f"p_{k}"])
    return cells.join(p, cond, "inner").drop("p_product_id", *[f"p_{k}" for k in by])


def _spend(
    lines: DataFrame, users: DataFrame, products: DataFrame, by_name: bool, by: Sequence[str] = ()
) -> DataFrame:
    by = list(by)
    keys = [*by, "user_id", "product_name"] if by_name else [*by, "user_id"]
    valued = _join_products(
        line_cells(lines, by), product_price_sums(products, by_name, by), by
    ).select(
        *keys,
        # quantity_sum * price_sum is the value of all (line, product doc)
        # pairs of the cell; null when either side has no known value.
        (F.col("quantity_sum").cast("decimal(20,0)") * F.col("price_sum")).alias("v"),
    )
    if by_name:
        # Few products share a name, so summing before the shuffle would fill a task's memory and save nothing.
        valued = valued.repartition(*keys)
    per_key = valued.groupBy(*keys).agg(_money(F.sum("v")).alias("v"))
    return per_key.join(user_copies(users, by), [*by, "user_id"], "inner").select(
        *keys,
        _money(F.coalesce(F.col("v"), F.lit(0)) * F.col("user_docs").cast("decimal(20,0)")).alias(
            "total"
        ),
    )


def spend_by_user_exact(
    lines: DataFrame, users: DataFrame, products: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """``user_id, total`` with ``total`` an exact decimal, one row per user that
    has at least one line joined to a user and a product document.

    ``by`` names extra keys present on all three inputs (a run instant or a
    window), so many independent runs are computed in one job."""
    return _spend(lines, users, products, by_name=False, by=by)


def spend_by_user_product_exact(
    lines: DataFrame, users: DataFrame, products: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """``user_id, product_name, total`` in exact decimal; null names dropped and
    names compared exactly as stored, so ids sharing a name merge."""
    return _spend(lines, users, products, by_name=True, by=by)


def _as_output(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, F.col("total").cast("double").alias("total_purchase_value"))


def spend_by_user(lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Total purchase value per user over all lines, as double."""
    return _as_output(spend_by_user_exact(lines, users, products), ["user_id"])


def spend_by_user_product(lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Total purchase value per (user, product name), as double."""
    return _as_output(
        spend_by_user_product_exact(lines, users, products), ["user_id", "product_name"]
    )


def platinum_customers(
    lines: DataFrame,
    users: DataFrame,
    products: DataFrame,
    threshold: Decimal | int | str = PLATINUM_THRESHOLD,
) -> DataFrame:
    """Users whose total purchase value reaches ``threshold`` (compared in
    exact decimal, then returned as double)."""
    t = F.lit(Decimal(str(threshold))).cast(MONEY)
    return _as_output(
        spend_by_user_exact(lines, users, products).where(F.col("total") >= t), ["user_id"]
    )


def platinum_customers_per_product(
    lines: DataFrame,
    users: DataFrame,
    products: DataFrame,
    threshold: Decimal | int | str = PER_PRODUCT_THRESHOLD,
) -> DataFrame:
    """(user, product name) pairs worth at least ``threshold``, over all users."""
    t = F.lit(Decimal(str(threshold))).cast(MONEY)
    return _as_output(
        spend_by_user_product_exact(lines, users, products).where(F.col("total") >= t),
        ["user_id", "product_name"],
    )


def latest_per_key(docs: DataFrame, key: str) -> DataFrame:
    """One document per non-null ``key``: the one with the greatest ``_id``
    (compared as text). A single aggregation with ``max_by`` of the whole row,
    so it is a partial+final aggregate and never sorts a key's documents."""
    cols = [c for c in docs.columns if c != key]
    return (
        docs.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col("_id")).alias("d"))
        .select(key, *[F.col("d")[c].alias(c) for c in cols])
    )


def platinum_customers_latest_dims(
    lines: DataFrame,
    users: DataFrame,
    products: DataFrame,
    threshold: Decimal | int | str = PLATINUM_THRESHOLD,
) -> DataFrame:
    """Platinum customers against one current document per user and product,
    so a line is counted once however often its user or product was polled."""
    cur_users = latest_per_key(users.select("_id", "user_id"), "user_id")
    cur_products = latest_per_key(products.select("_id", "product_id", "price"), "product_id")
    return platinum_customers(
        lines.where(F.col("product_id").isNotNull()), cur_users, cur_products, threshold
    )


def platinum_per_product_latest_dims(
    lines: DataFrame,
    users: DataFrame,
    products: DataFrame,
    threshold: Decimal | int | str = PER_PRODUCT_THRESHOLD,
) -> DataFrame:
    """Per-product spenders against one current document per user and product."""
    cur_users = latest_per_key(users.select("_id", "user_id"), "user_id")
    cur_products = latest_per_key(
        products.select("_id", "product_id", "product_name", "price"), "product_id"
    )
    return platinum_customers_per_product(
        lines.where(F.col("product_id").isNotNull()), cur_users, cur_products, threshold
    )


def enriched_line_totals(lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """One row per purchase line that joins: how many rows it has in the bag
    join with users and products, and the sum of their line values.

    The copies are counted per key before the joins, so nothing multiplies. They
    are staged, so that the lines of the busiest user can be split among tasks.
    """
    u = staged(users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("user_copies")), "user-copies")
    p = products.groupBy(F.col("product_id").alias("p_product_id")).agg(
        F.count(F.lit(1)).alias("product_copies"), F.sum("price").alias("price_sum")
    )
    p = staged(p, "product-copies")
    joined = lines.join(u, "user_id").join(p, F.col("product_id").eqNullSafe(F.col("p_product_id")))
    value = F.col("user_copies").cast("decimal(18,0)") * (F.col("quantity").cast("decimal(10,0)") * F.col("price_sum").cast("decimal(20,2)"))
    return joined.select(
        F.col("_id").alias("line_doc_id"),
        "purchase_id",
        "user_id",
        "product_id",
        "quantity",
        "user_copies",
        "product_copies",
        (F.col("user_copies") * F.col("product_copies")).alias("joined_rows"),
        value.cast("decimal(38,2)").alias("line_value_sum"),
    )


def enriched_lines(lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Every (line, user document, product document) combination with the
    line value, the row-level form of the spend results.

    This is the one place where the bag join is materialised, because the rows
    themselves are the result. Joining users first keeps the null-user lines
    out of the product join; the product side is joined null-safe.
    """
    u = users.where(F.col("user_id").isNotNull()).select(
        F.col("_id").alias("user_doc_id"),
        F.col("user_id").alias("u_user_id"),
        clean_address("address").alias("address"),
    )
    p = products.select(
        F.col("_id").alias("product_doc_id"),
        F.col("product_id").alias("p_product_id"),
        "product_name",
        "price",
    )
    # The output is many times the input (a hot buyer's lines times its
    # copies times each product's copies), so the lines are first spread over
    # as many tasks as the output needs.
    rows = enriched_line_totals(lines, users, products).agg(F.sum("joined_rows")).first()[0] or 0
    l = (
        lines.where(F.col("user_id").isNotNull())
        .select(F.col("_id").alias("line_doc_id"), "purchase_id", "user_id", "product_id", "quantity")
        .repartition(int(rows // ROWS_PER_TASK) + 1, "line_doc_id")
    )
    joined = l.join(u, l["user_id"] == u["u_user_id"], "inner").join(
        p, F.col("product_id").eqNullSafe(F.col("p_product_id")), "inner"
    )
    return joined.select(
        "line_doc_id",
        "user_doc_id",
        "product_doc_id",
        "purchase_id",
        "user_id",
        "product_id",
        "quantity",
        "address",
        "product_name",
        "price",
        _money(F.col("quantity").cast("decimal(10,0)") * F.col("price")).alias("line_value"),
    )


def threshold_scan(
    lines: DataFrame, users: DataFrame, products: DataFrame, threshold: Decimal | int | str
) -> DataFrame:
    """Platinum customers at a caller-given threshold (exact decimal compare)."""
    return platinum_customers(lines, users, products, threshold)


def top_spenders(lines: DataFrame, users: DataFrame, products: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the highest total, ties by smaller ``user_id``.

    Each partition keeps its own best ``k`` before one small final sort, so
    no task ever holds more than ``k`` rows per partition in the final step.
    """
    spend = spend_by_user_exact(lines, users, products)
    w = Window.orderBy(F.col("total").desc(), F.col("user_id").asc())
    top = spend.orderBy(F.col("total").desc(), F.col("user_id").asc()).limit(k)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_id",
        F.col("total").cast("double").alias("total_purchase_value"),
    )


def repoll_inflation(lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Per user with lines: how many rows the bag joins make of its lines.

    joined_rows = user copies x sum over its lines of the product copies of the
    line's product (null matching null), computed from counts, not rows.
    """
    l = lines.where(F.col("user_id").isNotNull())
    per_user = l.groupBy("user_id").agg(F.count(F.lit(1)).alias("line_count"))
    per_product = _join_products(
        l.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("lines")),
        products.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_docs")),
    ).groupBy("user_id").agg(F.sum(F.col("lines") * F.col("product_docs")).alias("pairs"))
    copies = user_copies(users)
    out = (
        per_user.join(per_product, "user_id", "left")
        .join(copies, "user_id", "left")
        .select(
            "user_id",
            "line_count",
            F.coalesce(F.col("user_docs"), F.lit(0)).cast("long").alias("user_docs"),
            (F.coalesce(F.col("pairs"), F.lit(0)) * F.coalesce(F.col("user_docs"), F.lit(0)))
            .cast("long")
            .alias("joined_rows"),
        )
    )
    return out.withColumn("inflation", F.col("joined_rows") / F.col("line_count"))


def orphan_lines(lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase lines no spend result can use, with the sorted reasons.

    Key existence is checked with left joins against the distinct keys of the
    dimension collections (one row per key, far smaller than the lines). The keys are
    staged, so that the lines of the busiest user can be split among tasks.
    """
    user_keys = staged(
        users.where(F.col("user_id").isNotNull())
        .select(F.col("user_id").alias("known_user"))
        .distinct(),
        "known-users",
    )
    product_keys = staged(
        products.groupBy(F.col("product_id").alias("known_product")).agg(F.lit(True).alias("has_product")),
        "known-products",
    )
    j = lines.join(user_keys, lines["user_id"] == user_keys["known_user"], "left").join(
        product_keys, lines["product_id"].eqNullSafe(product_keys["known_product"]), "left"
    )
    reasons = F.array_sort(
        F.filter(
            F.array(
                F.when(F.col("user_id").isNull(), F.lit("null_user")),
                F.when(
                    F.col("user_id").isNotNull() & F.col("known_user").isNull(),
                    F.lit("unknown_user"),
                ),
                F.when(
                    F.col("product_id").isNull() & F.col("has_product").isNull(),
                    F.lit("null_product"),
                ),
                F.when(
                    F.col("product_id").isNotNull() & F.col("has_product").isNull(),
                    F.lit("unknown_product"),
                ),
                F.when(F.col("quantity").isNull(), F.lit("null_quantity")),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return (
        j.select("_id", "purchase_id", "user_id", "product_id", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )
