"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

from marketlake.llm import phrases


def plain_collocations(rows, min_count=10, top=2000):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(fold)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = {}
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        contained = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= f[q]}
        found = []
        for p, a in candidates.items():
            if p not in contained:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out[lang, rank] = (phrase.decode(), -a, left, right, totals[lang], -score)
    return out


def found_collocations(df, **options):
    rows = phrases.collocations(df, **options).collect()
    return {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in rows}


def test_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "WAITING_SUFFIXES", 3000)
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", 10_000)
    rng = random.Random(3)
    # Made up for this test: few words, so that phrases repeat, overlap and tie, and odd texts.
    vocabulary = ["new", "York", "CITY", "é", "the", "of", "x", " ", "日本", *(f"w{i}" for i in range(12))]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "! "]
    rows = [(None, None), ("en", ""), ("en", " \n.,"), ("de", "a " * 2000), ("en", "new york city " * 9), (None, "one two three. " * 12), (None, "one two three. " * 12)]
    for _ in range(2500):
        text = "".join(rng.choice(vocabulary) + rng.choice(ends) for _ in range(rng.randint(1, 60)))
        rows.append((rng.choice(["en", "de", None]), text))
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    expected = plain_collocations(rows)
    assert len(expected) > 200
    assert found_collocations(df) == expected
    assert found_collocations(df, top=7) == plain_collocations(rows, top=7)
    assert found_collocations(df.limit(0)) == {}


def test_documents_equal_a_plain_count(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()
    found = phrases.document_phrases(spark, folder).collect()
    assert {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found} == plain_collocations(rows)


def test_scores_of_very_large_counts_are_exact(spark):
    counts = spark.createDataFrame([(10**13 + 7, 10**14 + 1, 10**13 + 9)], "a long, l long, r long")
    a, left, right = 10**13 + 7, 10**14 + 1, 10**13 + 9
    assert counts.select(phrases._score("a", "l", "r")).first()[0] == 10**6 * a * a // (left * right)
