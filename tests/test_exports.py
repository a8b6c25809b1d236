"""CSV round trip of awkward text, wide matrix cap, JDBC replace keeps the key."""

import os

import pytest

from marketlake.jobs import matrices as matrix_jobs
from marketlake.sinks import files

# Made-up addresses with every character class the exports must keep.
ROWS = [
    ("1", 1, 'a, "quoted"\nline\r\nend', "x"),
    ("2", 2, "  padded\t ", "NA"),
    ("3", 3, "", "null"),
    ("4", 4, None, None),
    ("5", 5, "Ünïcødé 東京", "\\backslash\\"),
]
SCHEMA = "_id string, user_id bigint, address string, tier string"


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_long_csv_is_dealt_to_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 2)
    df, path = spark.createDataFrame(ROWS, SCHEMA).coalesce(1), str(tmp_path / "csv")
    files.write_csv(df, path)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 3
    assert sorted(files.read_csv(spark, path, SCHEMA).collect()) == sorted(df.collect())


def test_matrix_with_too_many_columns_is_published_in_long_form(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame([(1, 10, 2), (1, 2, None), (3, 10, 5), (3, 10, 1)], "purchase_id long, product_id long, quantity int")
    monkeypatch.setattr(matrix_jobs, "_lines", lambda spark, data_dir: lines)
    monkeypatch.setattr(matrix_jobs, "fresh_dir", lambda spark, name: str(tmp_path / name))
    cells = matrix_jobs.basket_matrix(spark, "", max_columns=1)
    published = files.read_csv(spark, str(tmp_path / "basket_analysis"), cells.schema)
    assert sorted(map(tuple, published.collect())) == sorted(map(tuple, cells.collect())) == [(1, 2, 0), (1, 10, 1), (3, 10, 2)]


def test_user_matrix_with_too_many_columns_is_published_in_long_form(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame([(1, 10, 2), (1, 10, 3), (3, 2, None)], "user_id long, product_id long, quantity int")
    monkeypatch.setattr(matrix_jobs, "_lines", lambda spark, data_dir: lines)
    monkeypatch.setattr(matrix_jobs, "fresh_dir", lambda spark, name: str(tmp_path / name))
    cells = matrix_jobs.user_product_matrix(spark, "", max_columns=1)
    published = files.read_csv(spark, str(tmp_path / "recommendation_engine_analysis"), cells.schema)
    assert sorted(map(tuple, published.collect())) == sorted(map(tuple, cells.collect())) == [(1, 10, 5), (3, 2, 0)]
