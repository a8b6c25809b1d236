"""Similar products, product sets, time ranges and the backtest against plain computations."""

import itertools
import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa

from marketlake.functions.ids import id_window
from marketlake.operators import matrices, time_ranges
from marketlake.sources.collections import read_table

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def known_lines(spark, folder):
    return read_table(spark, folder, "purchase_docs").select("_id", "purchase_id", "user_id", "product_id", "quantity")


def test_time_ranges_equal_a_scan_of_all_lines(spark, small_dir, tmp_path):
    lines = known_lines(spark, small_dir)
    table = time_ranges.stored_cells(spark, str(tmp_path / "sums"))
    first = lines.where("hash(_id) % 3 = 0")
    time_ranges.add_lines(table, first)
    time_ranges.add_lines(table, lines.subtract(first))
    rng = random.Random(4)
    ranges = [(START + timedelta(seconds=a), START + timedelta(seconds=b)) for a, b in (sorted(rng.sample(range(30 * 86400), 2)) for _ in range(3))]
    ranges += [(START, START + timedelta(days=30)), (START + timedelta(days=5), START + timedelta(days=4))]
    found = {tuple(r) for r in time_ranges.cells_in_ranges(table, ranges).collect()}
    for number, (low, high) in enumerate(ranges, 1):
        expected = {(number, *r) for r in matrices.windowed_matrices(lines.where(id_window(low, high).contains("_id"))).collect()}
        assert {r for r in found if r[0] == number} == expected


def test_spans_cover_every_second_once():
    for first, last in ((0, 0), (5, 3), (3599, 7200), (86399, 3 * 86400), (100, 200_000), (3600, 7199)):
        seconds = [s for span, a, b in time_ranges.covering_spans(first, last) for start in range(a, b + 1, span) for s in range(start, start + span)]
        assert sorted(seconds) == list(range(first, last + 1))


def test_sums_stored_once_are_not_summed_again(spark, small_dir, tmp_path):
    table = time_ranges.stored_cells(spark, str(tmp_path / "sums"))
    lines = known_lines(spark, small_dir)
    time_ranges.add_lines(table, lines)
    once = table.read()
    assert "Aggregate" not in once._jdf.queryExecution().optimizedPlan().toString()
    assert once.select(*table.keys).distinct().count() == once.count()
    time_ranges.add_lines(table, lines)
    assert table.read().agg({"value": "sum"}).first()[0] == 2 * once.agg({"value": "sum"}).first()[0]
