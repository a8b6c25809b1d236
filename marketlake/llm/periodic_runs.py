"""Stretches of text that repeat themselves over and over.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, at least four periods and six words long, that no neighbouring word
extends. Looping generators, broken templates and pasted tables leave such runs.

Periods up to 8 are found by comparing the text with itself at each distance.
Longer ones are found scale by scale. For periods from ``g / 2`` to ``g``, every
place gets the hash of its next ``g`` words, which inside a run repeats after
exactly one period. Of these hashes only the minima of all windows of ``g / 2``
places are kept. A window and the one a period later have their minima a period
apart, so neighbouring equal minima give the period, and the run is extended from
there word by word. The kept places halve with every scale, so the work per word
grows only with the logarithm of the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.words import mix, slices, word_hashes

MIN_WORDS = 6
MIN_PERIODS = 4
SCANNED_PERIODS = 8

RUN = "struct<start:long,length:long,period:long>"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint64(2**64 - 1)


def _scan(words: np.ndarray, row: np.ndarray, lag: int) -> np.ndarray:
    """Start and length of all stretches in which words ``lag`` apart are equal."""
    same = np.zeros(max(len(words) - lag, 0) + 2, np.int8)
    same[1:-1] = (words[lag:] == words[:-lag]) & (row[lag:] == row[:-lag])
    edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
    runs = np.column_stack([edges[:, 0], edges[:, 1] - edges[:, 0] + lag])
    return runs[runs[:, 1] >= max(MIN_WORDS, MIN_PERIODS * lag)]


def _extremes(values: np.ndarray, width: int, pick: np.ufunc, fill: np.uint64) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``width`` values, by its first place."""
    padded = np.full(-(-(len(values) + width) // width) * width, fill, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[: len(values)], ahead[width - 1 : width - 1 + len(values)])


def _minimizers(grams: np.ndarray, width: int) -> np.ndarray:
    """Whether each place holds the minimum of some window of ``width`` places."""
    lowest = _extremes(grams, width, np.minimum, _LAST)
    before = np.concatenate([np.zeros(width - 1, np.uint64), lowest])
    return grams == _extremes(before, width, np.maximum, np.uint64(0))[: len(grams)]


def _equal_words(words: np.ndarray, left: int, right: int, count: int, step: int) -> int:
    """How many words from ``left`` and ``right`` on, in direction ``step``, are pairwise equal."""
    done, size = 0, 64
    while done < count:
        size = min(size, count - done)
        places = step * np.arange(done, done + size)
        differ = words[left + places] != words[right + places]
        if differ.any():
            return done + int(differ.argmax())
        done += size
        size *= 4
    return done


def find_runs(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """All runs of several texts: rows of (start in ``words``, length, period), in that order.

    Text ``i`` owns ``words[offsets[i]:offsets[i + 1]]``.
    """
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    found = [np.empty((0, 3), np.int64)]
    for lag in range(1, SCANNED_PERIODS + 1):
        runs = _scan(words, row, lag)
        found.append(np.column_stack([runs, np.full(len(runs), lag)]))

    place, grams, have, size = np.arange(len(words)), words, 1, 2 * SCANNED_PERIODS
    lengths = np.diff(offsets)
    while True:
        # Texts too short for a run of this scale or any longer one drop out.
        long_enough = lengths[row[place]] >= MIN_PERIODS * (size // 2 + 1)
        if not long_enough.all():
            place, grams = place[long_enough], grams[long_enough]
        if not len(place):
            break
        while have < size:
            longer = np.full(len(grams), _LAST)
            longer[:-have] = mix(grams[:-have] * _BASE + grams[have:])
            grams, have = longer, 2 * have
        whole = place + size <= offsets[1:][row[place]]
        kept = np.flatnonzero(_minimizers(np.where(whole, grams, _LAST), size // 2) & whole)
        kept = kept[np.argsort(grams[kept], kind="stable")]
        at, after = place[kept[:-1]], place[kept[1:]]
        period = after - at
        seeds = (grams[kept[:-1]] == grams[kept[1:]]) & (row[at] == row[after]) & (period > size // 2) & (period <= size)
        found.append(_extended(words, offsets, row, at[seeds], period[seeds], size))
        size *= 2

    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch found with several periods is one run with the smallest.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extended(words: np.ndarray, offsets: np.ndarray, row: np.ndarray, at: np.ndarray, period: np.ndarray, size: int) -> np.ndarray:
    """Runs around places whose next ``size`` words repeat after ``period`` words."""
    if not len(at):
        return np.empty((0, 3), np.int64)
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    # Seeds with one period whose equal words touch belong to one run.
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(period) != 0) | (np.diff(at) > size) | (row[at[1:]] != row[at[:-1]])
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(at)) - 1
    runs = []
    for first, last, lag in zip(at[heads].tolist(), at[tails].tolist(), period[heads].tolist(), strict=True):
        begin, end = offsets[row[first]], offsets[row[first] + 1]
        last += size
        start = first - _equal_words(words, first - 1, first + lag - 1, first - begin, -1)
        stop = last + lag + _equal_words(words, last, last + lag, end - last - lag, 1)
        if stop - start >= MIN_PERIODS * lag:
            runs.append((start, stop - start, lag))
    return np.array(runs, np.int64).reshape(-1, 3)


def _collapsed(text: str, drop: np.ndarray) -> str:
    words = text.encode().split()
    if drop.any():
        words = [w for w, d in zip(words, drop.tolist(), strict=True) if not d]
    return b" ".join(words).decode()


def periodic_runs(df: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (by start, then period) and ``collapsed`` for every row of ``df``.

    ``runs`` counts words from 0. ``collapsed`` is the text with one period left of
    every run and single blanks between words. Words are compared exactly as
    written. Null and blank texts have no runs and an empty ``collapsed``; repeated
    rows are treated each on its own, an empty table gives none, and other columns
    are ignored. No row leaves its partition.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column(1)):
                texts = batch.column(1).slice(begin, end - begin)
                words = word_hashes(texts, lower=False)
                runs = find_runs(words.hashes, words.offsets)
                start, length, period = runs.T
                cover = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(cover, start + period, 1)
                np.add.at(cover, start + length, -1)
                drop = np.cumsum(cover)[:-1] > 0
                bounds = np.searchsorted(start, words.offsets)
                start = start - words.offsets[np.searchsorted(words.offsets, start, side="right") - 1]
                items = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], ["start", "length", "period"])
                left = [_collapsed(t or "", drop[a:b]) for t, a, b in zip(texts.to_pylist(), words.offsets[:-1], words.offsets[1:], strict=True)]
                columns = [batch.column(0).slice(begin, end - begin), pa.ListArray.from_arrays(bounds.astype(np.int32), items), pa.array(left, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])

    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, runs array<{RUN}>, collapsed string")


def most_repeated(runs: Column) -> Column:
    """The run with the greatest length in periods; the first of equal ones, null without runs."""

    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast(RUN), better)


def run_summary(df: DataFrame) -> DataFrame:
    """Per document: the number of runs, the most repeated one, and digests of all runs and of the collapsed text."""
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(df).withColumn("top", most_repeated(F.col("runs")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
