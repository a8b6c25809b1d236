"""Periodic runs against a plain search that tries every place and period."""

from __future__ import annotations

import random

from marketlake.llm.periodic_runs import periodic_runs, run_summary

# Made up for these tests: nested, touching and overlapping repeats, and odd texts.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "a a a a a",
    "a a a a a a",
    "a A a A a A a A",
    "x " + "a b " * 4 + "c",
    ("a b " * 5 + "c ") * 6,
    "w " * 3000,
    " ".join(f"w{i % 700}" for i in range(2900)),
    " ".join(f"w{i % 16}" for i in range(64)) + " " + " ".join(f"w{i % 17}" for i in range(80)),
    "é é é é é é é é é é é é",
]


def random_text(rng: random.Random) -> str:
    """Repeats of a random period and length between random words of a small vocabulary."""
    words: list[str] = []
    for _ in range(rng.randint(1, 4)):
        words += [rng.choice("abcd") for _ in range(rng.randint(0, 12))]
        unit = [rng.choice("abcd") for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 10, 15, 16, 17, 31, 33, 40]))]
        words += (unit * 7)[: rng.randint(0, 7 * len(unit))]
    return " ".join(words)


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(6, 4 * period):
                found.setdefault((start, stop - start), period)
            start = max(start + 1, stop - period + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, *(random_text(rng) for _ in range(600))]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs(rows.repartition(3)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        assert [tuple(r) for r in found[i].runs] == runs, text
        assert found[i].collapsed == plain_collapse(words, runs)


def test_summary_names_the_most_repeated_run(spark):
    # The runs are six words "a" and five times "b c": 6 periods against 5.
    rows = spark.createDataFrame([(1, "a a a a a a x " + "b c " * 5), (2, "no run"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in run_summary(rows).collect()}
    assert (found[1].n_runs, found[1].start, found[1].length, found[1].period, found[1].exponent_milli) == (2, 0, 6, 1, 6000)
    assert (found[2].n_runs, found[2].start, found[2].exponent_milli) == (0, None, None)
    assert found[2].runs_sha256 == found[3].runs_sha256
    assert run_summary(rows.limit(0)).count() == 0
