"""The secret scan on long texts without blanks, and masking beside any other column."""

import json
import time

from pyspark.sql import functions as F

from marketlake.llm import secrets


def test_long_texts_without_blanks_take_linear_time(spark):
    # Made up for this test: compact JSON with a password in an address at its end.
    entries = {f"key{i}": {"size": i, "name": f"value{i}", "list": [i, i]} for i in range(25_000)}
    text = json.dumps(entries, separators=(",", ":")) + "postgres://app:Zx81kQpL@db.example/x"
    assert len(text) > 1_000_000
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    found = secrets.candidates(df, F.lit(None)).where("value = 'Zx81kQpL'").select("start").collect()
    assert [r.start for r in found] == [text.index("Zx81kQpL")]
    assert time.monotonic() - started < 60


def test_mask_keeps_columns_of_any_name(spark):
    # Made up for this test: a false credential beside a column with a name used inside.
    rows = [(1, 'token = "q8Zr5TnWx2Lm9Kp4"', 7), (2, None, 8), (3, "", 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, _doc long")
    masked = secrets.mask(df, secrets.scan(df)).orderBy("doc_id").collect()
    assert [tuple(r) for r in masked] == [(1, 'token = "[SECRET]"', 7), (2, None, 8), (3, "", 9)]
