"""Streams survive restarts without double counting and keep late lines."""

import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from marketlake.schemas import PRODUCT_DOCS, PURCHASE_DOCS, USER_DOCS
from marketlake.sinks import keyed


def _doc_id(seconds, n):
    return "%08x" % seconds + "%016x" % n


H = 1710000000 - 1710000000 % 3600  # a whole hour
# Made-up purchase documents: two hours, one late line for the first hour.
DELIVERED = [
    [(_doc_id(H + 10, 1), 1, 7, 100, 2), (_doc_id(H + 20, 2), 1, 7, 101, 1)],
    [(_doc_id(H + 3700, 3), 2, 7, 100, 1), (_doc_id(H + 7300, 4), 3, 8, 100, 4)],
    [(_doc_id(H + 30, 5), 4, 7, 100, 3), ("legacy-1", 5, 8, 100, 1)],
]


def _land(spark, folder, rows):
    df = spark.createDataFrame(
        [(i, p, u, pr, q, None, None, None) for i, p, u, pr, q in rows], PURCHASE_DOCS
    )
    df.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def shop(spark):
    # Made up for these tests: buyer 7 is stored twice, and product 100 costs 2,500.
    users = spark.createDataFrame([("a", 7, None, None, None, None), ("b", 7, None, None, None, None), ("c", 8, None, None, None, None)], USER_DOCS)
    products = spark.createDataFrame([("d", 100, "p", Decimal(2500), None, None)], PRODUCT_DOCS)
    return users, products


def test_snapshots_keep_the_newest_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "SNAPSHOT_EVERY", 2)
    table = keyed.KeyedTable(spark, str(tmp_path / "t"), "k long, at long, v string", ["k"], "at")
    assert table.read().count() == 0
    for at, (k, v) in enumerate([(1, "a"), (2, "b"), (1, "c"), (3, "d"), (1, "e")]):
        table.load(spark.createDataFrame([(k, at, v)], table.empty.schema))
    assert sorted(map(tuple, table.read().collect())) == [(1, 4, "e"), (2, 1, "b"), (3, 3, "d")]
    assert keyed.finished(spark, table.path, "snapshot")
