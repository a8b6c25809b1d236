"""Phrases of two or three words that occur together more often than their parts suggest.

All phrases are counted exactly, from the suffixes of the texts: at each word begins
a suffix, of which the first three words matter. Their tree is never built whole. It
is partitioned vertically: the suffixes are dealt by their first two words to as many
groups as keep each within a budget, and every group builds its own subtrees, whose
leaves hold the totals.

Subtrees are first cut off after two words. Only branches that are frequent themselves
are then read one word further, so most of the tree is never sent. Bit maps of fixed
size tell which words and pairs are frequent; should one fill up on a very large
vocabulary, more suffixes are sent and the counts stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.staging import stage
from marketlake.llm.words import Words, mix, slices, word_hashes

MIN_COUNT = 10
TOP = 2000
# A phrase is dropped when this percentage of its occurrences lie in one longer phrase.
CONTAINED_PERCENT = 50
SCORE_SCALE = 1_000_000

PIECE_ENDS = b".,;:!?\n\v\f\r"
MAP_BITS = 26
GROUP_SUFFIXES = 2_000_000
WAITING_SUFFIXES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(PIECE_ENDS)] = 10


def _plain(column: pa.Array) -> pa.Array:
    """The texts with A-Z lower-cased and every end of a piece made a line feed."""
    column = column.cast(pa.large_string()).fill_null("")
    _, bounds, data = column.buffers()
    changed = _PLAIN[np.frombuffer(data or b"", np.uint8)]
    return pa.LargeStringArray.from_buffers(len(column), bounds, pa.py_buffer(changed), offset=column.offset)


def _language_words(texts: pa.Array, languages: np.ndarray) -> Words:
    """The words of plain texts; equal words of different languages have different hashes."""
    found = word_hashes(texts, lower=False)
    found.hashes = mix(found.hashes ^ np.repeat(languages.view(np.uint64), np.diff(found.offsets)))
    return found


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for start, stop in slices(batch.column(0)):
            part = batch.slice(start, stop - start)
            yield part, _language_words(_plain(part.column(0)), part.column(1).to_numpy())


def _texts(df: DataFrame) -> DataFrame:
    lang = F.coalesce("lang", F.lit("und"))
    return df.select("text", F.xxhash64(lang).alias("code"), lang.alias("lang"))


def word_counts(df: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``word``, ``hash`` and ``n`` of all words with at least ``min_count``
    occurrences, and one row per language with a null ``word`` that counts all its words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _batches(batches):
            hashes, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            row = np.searchsorted(words.offsets, first, side="right") - 1
            lang = batch.column(2).take(pa.array(row))
            text = pa.array([w.decode() for w in words.text(first)], pa.string())
            yield pa.RecordBatch.from_arrays([lang, text, pa.array(hashes.view(np.int64)), pa.array(n)], names=["lang", "word", "hash", "n"])
            none = pa.nulls(len(batch), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(2), none, batch.column(1), pa.array(np.diff(words.offsets))], names=["lang", "word", "hash", "n"])

    counted = _texts(df).mapInArrow(count, "lang string, word string, hash long, n long")
    return counted.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")).where(F.col("word").isNull() | (F.col("n") >= min_count))


def bit_map(hashes: DataFrame) -> np.ndarray:
    """One bit for every value of the highest ``MAP_BITS`` bits of column ``hash``, as bytes."""
    place = f"shiftrightunsigned(hash, {64 - MAP_BITS})"
    cells = hashes.groupBy(F.expr(f"shiftright({place}, 6)").alias("cell")).agg(F.expr(f"bit_or(shiftleft(1L, int({place} & 63)))").alias("bits"))
    found = cells.toArrow()
    bits = np.zeros(1 << (MAP_BITS - 6), np.int64)
    bits[found.column("cell").to_numpy()] = found.column("bits").to_numpy()
    return bits.view(np.uint8)


def marked(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each hash may be one of those that :func:`bit_map` was made from; False is certain."""
    place = hashes >> np.uint64(64 - MAP_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).view(bool)


def _joined(hashes: list[np.ndarray]) -> np.ndarray:
    """One hash for each phrase, given the hashes of its words."""
    whole = hashes[0]
    for word in hashes[1:]:
        whole = mix(whole * _BASE + word)
    return whole


def _suffixes(words: Words, frequent: np.ndarray, pairs: np.ndarray | None) -> list[np.ndarray]:
    """The first two words of every suffix; with the map ``pairs`` the first three."""
    hashes = words.hashes
    piece = np.cumsum(words.data == 10, dtype=np.int32)[words.starts] + np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    common = marked(hashes, frequent)
    together = (piece[1:] == piece[:-1]) & common[1:] & common[:-1]
    if pairs is None:
        at = np.flatnonzero(together)
        return [hashes[at], hashes[at + 1]]
    together &= marked(_joined([hashes[:-1], hashes[1:]]), pairs)
    at = np.flatnonzero(together[1:] & together[:-1])
    return [hashes[at], hashes[at + 1], hashes[at + 2]]


def _combined(waiting: list[list[np.ndarray]]) -> pa.RecordBatch:
    """Equal suffixes as one row with their number."""
    words = [np.concatenate(c) for c in zip(*waiting, strict=True)]
    order = np.argsort(_joined(words))
    words = [w[order] for w in words]
    new = np.ones(len(order), bool)
    new[1:] = np.any([w[1:] != w[:-1] for w in words], axis=0)
    heads = np.flatnonzero(new)
    n = np.diff(np.append(heads, len(order)))
    columns = {f"w{i}": pa.array(w[heads].view(np.int64)) for i, w in enumerate(words, 1)}
    return pa.RecordBatch.from_pydict(columns | {"n": pa.array(n)})


def _with_hash(pairs: DataFrame) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _joined([batch.column(i).to_numpy().view(np.uint64) for i in (0, 1)])
            yield pa.RecordBatch.from_pydict({"hash": pa.array(whole.view(np.int64))})

    return pairs.select("w1", "w2").mapInArrow(add, "hash long")


def phrase_counts(df: DataFrame, words: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of two and of three words with at least ``min_count`` occurrences.

    ``w1``, ``w2`` and ``w3`` are the hashes of the words, ``a`` counts the occurrences.
    """
    context = df.sparkSession.sparkContext
    known = words.where("word is not null")
    groups = 1 + (known.agg(F.sum("n")).first()[0] or 0) // GROUP_SUFFIXES
    frequent = context.broadcast(bit_map(known))

    def counted(names: list[str], pairs) -> DataFrame:
        def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting, size = [], 0
            for _, found in _batches(batches):
                if len(found.hashes) > 1:
                    waiting.append(_suffixes(found, frequent.value, pairs and pairs.value))
                    size += len(waiting[-1][0])
                if size >= WAITING_SUFFIXES:
                    yield _combined(waiting)
                    waiting, size = [], 0
            if size:
                yield _combined(waiting)

        found = _texts(df).mapInArrow(suffixes, ", ".join(f"{c} long" for c in [*names, "n"]))
        leaves = found.repartition(groups, "w1", "w2").groupBy(*names).agg(F.sum("n").alias("a"))
        return stage(leaves.where(F.col("a") >= min_count), "phrase-counts")

    pairs = counted(["w1", "w2"], None)
    return pairs, counted(["w1", "w2", "w3"], context.broadcast(bit_map(_with_hash(pairs))))


def _score(a: str, left: str, right: str) -> Column:
    """``floor(SCORE_SCALE * a * a / (left * right))`` in exact decimals, for counts below 10**15."""
    wide = "decimal(15,0)"
    product = f"cast(cast({a} as {wide}) * cast({a} as {wide}) as decimal(31,0))"
    return F.expr(f"(cast({SCORE_SCALE} as decimal(7,0)) * {product}) div (cast({left} as {wide}) * cast({right} as {wide}))")


def collocations(df: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language by how much more often than chance they occur.

    ``df`` needs ``text`` and ``lang`` (null: ``und``); other columns are ignored. A
    phrase lies within one piece of text between ``.,;:!?`` and line ends, A-Z count as
    a-z, and every occurrence counts, also in repeated rows. It is cut into two parts
    where that scores least: ``a`` is its own count, ``l`` and ``r`` those of its parts,
    and ``score`` the rounded-down ratio of ``a * a`` to ``l * r`` in millionths. ``n``
    counts all words of the language. Pairs of which at least half lie in one phrase of
    three words are left out. Null texts have no words; an empty table gives no phrases.
    """
    words = stage(word_counts(df, min_count), "word-counts")
    pairs, triples = phrase_counts(df, words, min_count)
    head = pairs.select("w1", "w2", F.col("a").alias("head_n"))
    tail = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("tail_n"))
    triples = stage(triples.join(head, ["w1", "w2"]).join(tail, ["w2", "w3"]), "triples")
    inside = F.expr(f"""filter(array(
        if(100 * a >= {CONTAINED_PERCENT} * head_n, struct(w1, w2), null),
        if(100 * a >= {CONTAINED_PERCENT} * tail_n, struct(w2 as w1, w3 as w2), null)), p -> p is not null)""")
    contained = triples.select(F.inline(inside)).distinct()
    alone = pairs.join(contained, ["w1", "w2"], "left_anti")

    none = F.lit(None).cast("long")
    found = alone.select("w1", none.alias("middle"), F.col("w2").alias("last"), "a", none.alias("head_n"), none.alias("tail_n")).unionByName(
        triples.select("w1", F.col("w2").alias("middle"), F.col("w3").alias("last"), "a", "head_n", "tail_n")
    )
    named = words.where("word is not null")
    for key, columns in {
        "w1": ["lang", F.col("word").alias("first_word"), F.col("n").alias("first_n")],
        "last": [F.col("word").alias("last_word"), F.col("n").alias("last_n")],
    }.items():
        found = found.join(named.select(F.col("hash").alias(key), *columns), key)
    found = found.join(named.select(F.col("hash").alias("middle"), F.col("word").alias("middle_word")), "middle", "left")

    early = F.struct(_score("a", "first_n", "coalesce(tail_n, last_n)").alias("score"), F.lit(1).alias("k"), F.col("first_n").alias("l"), F.coalesce("tail_n", "last_n").alias("r"))
    late = F.when(
        F.col("middle").isNotNull(),
        F.struct(_score("a", "head_n", "last_n").alias("score"), F.lit(2).alias("k"), F.col("head_n").alias("l"), F.col("last_n").alias("r")),
    )
    scored = found.select("lang", F.concat_ws(" ", "first_word", "middle_word", "last_word").alias("phrase"), "a", F.least(early, late).alias("cut"))
    place = F.expr("row_number() over (partition by lang order by cut.score desc, a desc, phrase)")
    best = scored.withColumn("rank", place.cast("long")).where(F.col("rank") <= top)
    totals = words.where("word is null").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of all documents, by language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
