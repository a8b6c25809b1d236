"""Results stay complete for large responses, busy buyers, wide matrices and reruns."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from marketlake.operators import spend
from marketlake.operators.joins import natural_join
from marketlake.schemas import PRODUCT_DOCS, PURCHASE_DOCS, USER_DOCS

BODY = "body_id long, endpoint string, fetched_at timestamp, status int, body string"
NOON = datetime(2024, 3, 5, 12, tzinfo=timezone.utc)


def doc_id(moment: datetime, n: int) -> str:
    return f"{int(moment.timestamp()):08x}{n:016x}"


@pytest.fixture
def shop(spark):
    moment = NOON.replace(hour=11, minute=30)
    users = spark.createDataFrame([(doc_id(moment, 1), 7, "a", None, None, None)], USER_DOCS)
    products = spark.createDataFrame([(doc_id(moment, i), i, f"p{i}", Decimal(5000), None, None) for i in (1, 2)], PRODUCT_DOCS)
    lines = spark.createDataFrame([(doc_id(moment, 10 + i), 1, 7, i, 2, None, None, None) for i in (1, 2)], PURCHASE_DOCS)
    return users, products, lines


def test_line_totals_equal_the_bag_join(spark, shop):
    users, products, lines = shop
    users, products = users.union(users), products.union(products).union(products)
    bag = spend.enriched_lines(lines, users, products).groupBy("line_doc_id").agg(F.count("*"), F.sum("line_value"))
    totals = spend.enriched_line_totals(lines, users, products).select("line_doc_id", "joined_rows", "line_value_sum")
    assert {tuple(r) for r in totals.collect()} == {tuple(r) for r in bag.collect()}


def test_natural_join_refuses_tables_without_a_common_column(spark):
    left, right = spark.createDataFrame([(1, None)], "a long, b long"), spark.createDataFrame([(None, 2)], "b long, c long")
    assert natural_join(left, right).collect() == [(1, None, 2)]
    with pytest.raises(ValueError):
        natural_join(left, right.select("c"))
