"""Overlapping responses, untyped CSV and keyless matrices, on rows made up for these tests."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from marketlake.sinks import files

BODIES = "body_id long, endpoint string, fetched_at timestamp, status int, body string"
START = datetime(2024, 3, 1)


def line(purchase, product, quantity=1):
    return {"purchase_id": purchase, "user_id": 7, "product_id": product, "quantity": quantity}


def user(address, key=1):
    return {"user_id": key, "address": address}


# A basket with two equal lines, delivered three times; a user who moves and moves back.
RESPONSES = [
    ("transactions", [line(1, 5), line(2, 6)]),
    ("transactions", [line(1, 5), line(1, 5), line(2, "6")]),
    ("transactions", [line(1, 5), line(1, 5), line(3, None), line(3, None)]),
    ("users", [user("a"), user("a"), user("x", None)]),
    ("users", [user("b"), user("x", None)]),
    ("users", [user("a"), user(None)]),
    ("users", None),
]
EXPECTED = {(0, 0), (0, 1), (1, 1), (2, 2), (2, 3), (3, 0), (3, 2), (4, 0), (5, 0), (5, 1)}


def test_untyped_csv(spark, tmp_path):
    rows = [("1", "1.5", "2024-03-01T10:00:00Z", "a\n\"b\",", None), ("-2", "NA", "", "12", ""), ("NULL", "3", "nan", "na", "None")]
    path = str(tmp_path / "csv")
    files.write_csv(spark.createDataFrame(rows, "a string, b string, c string, `d.e` string, f string"), path)
    table, types = files.read_untyped_csv(spark, path)
    assert [t for _, t in table.dtypes] == ["bigint", "double", "timestamp", "string", "string"]
    assert [(r.null_count, r.row_count) for r in types.orderBy("column_pos").collect()] == [(1, 3), (1, 3), (2, 3), (0, 3), (3, 3)]
    assert table.agg(F.sum("a")).first()[0] == -1
