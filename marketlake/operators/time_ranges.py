"""Cells of both matrices for any time range, from sums stored once.

Lines are summed by day, by hour and by second. A range then needs its whole days,
the whole hours at both ends and the seconds at the very ends, so a long range reads
few rows and every range is exact. New lines are added as one more load of sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.ids import epoch_micros, id_seconds
from marketlake.operators.matrices import basket_line_counts, user_product_cells
from marketlake.sinks.sums import SummedTable

SPANS = (86400, 3600, 1)


def stored_cells(spark: SparkSession, path: str) -> SummedTable:
    """The table of sums at ``path``: ``start`` is the first second of a span of ``span`` seconds."""
    schema = "start long, matrix string, row_key long, product_id long, value long, span int"
    return SummedTable(spark, path, schema, ["span", "start", "matrix", "row_key", "product_id"], parts=["span"])


def add_lines(table: SummedTable, lines: DataFrame, number: int | None = None) -> None:
    """Add purchase lines to the stored sums; those without a time in their id are left out."""
    spans = F.explode(F.array(*map(F.lit, SPANS))).alias("span")
    timed = lines.withColumn("s", id_seconds("_id")).where("s is not null")

    def by_span(key: str) -> DataFrame:
        # Dealt out by cell first, so that a line travels once and not once for each span.
        dealt = timed.select("s", key, "product_id", "quantity").repartition(key, "product_id")
        return dealt.select("*", spans).withColumn("start", F.expr("s - s % span"))

    keys = ["span", "start"]
    parts = [
        basket_line_counts(by_span("purchase_id"), keys).select(*keys, F.lit("basket").alias("matrix"), F.col("purchase_id").alias("row_key"), "product_id", F.col("line_count").alias("value")),
        user_product_cells(by_span("user_id"), keys).select(*keys, F.lit("user_product").alias("matrix"), F.col("user_id").alias("row_key"), "product_id", F.col("quantity").alias("value")),
    ]
    table.add(parts[0].unionByName(parts[1]), number, summed=True)


def covering_spans(first: int, last: int, spans: Sequence[int] = SPANS) -> list[tuple[int, int, int]]:
    """``(span, from, to)``: which starts of which spans make up the seconds ``first`` to ``last``."""
    if first > last:
        return []
    span, *smaller = spans
    begin, end = -(-first // span) * span, (last + 1) // span * span
    if begin >= end:
        return covering_spans(first, last, smaller)
    return [*covering_spans(first, begin - 1, smaller), (span, begin, end - span), *covering_spans(end, last, smaller)] if smaller else [(span, begin, end - span)]


def cells_in_ranges(table: SummedTable, ranges: Sequence[tuple[datetime, datetime]]) -> DataFrame:
    """Cells of both matrices for each range, both ends included; ``range_no`` counts from 1."""
    stored, found = table.read(), None
    for number, (first, last) in enumerate(ranges, 1):
        seconds = -(-epoch_micros(first) // 1_000_000), epoch_micros(last) // 1_000_000
        inside = F.lit(False)
        for span, begin, end in covering_spans(*seconds):
            inside |= (F.col("span") == span) & F.col("start").between(begin, end)
        part = stored.where(inside).groupBy("matrix", "row_key", "product_id").agg(F.sum("value").alias("value"))
        part = part.select(F.lit(number).alias("range_no"), "*")
        found = part if found is None else found.unionByName(part)
    return found
