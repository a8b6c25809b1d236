"""The row-level bag join equals its SQL definition on small made-up tables."""

import duckdb

from compare import assert_same
from marketlake.operators import reference_sql, spend
from marketlake.schemas import PRODUCT_DOCS, PURCHASE_DOCS, USER_DOCS

# Made-up documents: repeated users and products, a null product id on both
# sides, a null quantity, a null price and an orphan user.
USERS = [("u1", 1, "a\\nb", None, None, None), ("u2", 1, "a b", None, None, None),
         ("u3", 2, None, None, None, None), ("u4", None, "x", None, None, None)]
PRODUCTS = [("p1", 10, "lamp", 2.5, None, None), ("p2", 10, "Lamp", 3.0, None, None),
            ("p3", None, "mystery", 1.0, None, None), ("p4", 11, "desk", None, None, None)]
LINES = [("l1", 100, 1, 10, 2), ("l2", 100, 1, 10, 2), ("l3", 101, 2, None, 5),
         ("l4", 102, 2, 11, 1), ("l5", 103, 3, 10, 1), ("l6", 104, 1, 10, None),
         ("l7", 105, None, 10, 4)]


def _frames(spark):
    from decimal import Decimal

    users = spark.createDataFrame([(i, u, a.replace("\\n", "\n") if a else a, e, s, t)
                                   for i, u, a, e, s, t in USERS], USER_DOCS)
    products = spark.createDataFrame(
        [(i, p, n, None if pr is None else Decimal(str(pr)), c, d) for i, p, n, pr, c, d in PRODUCTS],
        PRODUCT_DOCS,
    )
    lines = spark.createDataFrame([(*r, None, None, None) for r in LINES], PURCHASE_DOCS)
    return users, products, lines


def test_enriched_lines_matches_sql(spark):
    users, products, lines = _frames(spark)
    con = duckdb.connect()
    for name, df in (("user_docs", users), ("product_docs", products), ("purchase_docs", lines)):
        con.register(name, df.toPandas())
    assert_same(spend.enriched_lines(lines, users, products), con, reference_sql("enriched_lines"))


def test_factorised_spend_equals_bag_join(spark):
    users, products, lines = _frames(spark)
    bag = spend.enriched_lines(lines, users, products).groupBy("user_id").agg({"line_value": "sum"})
    want = {r[0]: float(r[1] or 0) for r in bag.collect()}
    got = {r[0]: r[1] for r in spend.spend_by_user(lines, users, products).collect()}
    assert got == want


def test_named_products_are_summed_after_their_shuffle(spark):
    """Summed before it, nearly every line would keep a row of its own in a task's memory."""
    users, products, lines = _frames(spark)
    plan = spend.spend_by_user_product(lines, users, products)._jdf.queryExecution().optimizedPlan().toString()
    shuffle = next(line for line in plan.splitlines() if "RepartitionByExpression" in line)
    assert "user_id" in shuffle and "product_name" in shuffle
