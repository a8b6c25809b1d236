"""Language-model scores of documents by deleted interpolation.

A text is a chain of words and an end mark. The probability of a word mixes
three estimates: how often it follows the word before it, how often it occurs
at all, and an equal share for every word. The mixture weights depend on how
often the word before it occurred, and are learned by expectation-maximisation
on documents whose counts are deleted from the estimates.

All words and all pairs of neighbouring words are counted. Both tables grow
with the corpus and are never gathered in one place: each task knows the most
frequent words and pairs, and joins count all others.

Most pairs and many words occur once, and their count needs no look-up: in a text that
was learned from, what is counted nowhere else has its own occurrence, and in any other
text none. So only pairs that occur again are stored, and bit maps of fixed size tell
which words and pairs those may be. Should the maps fill up on a very large corpus, more
tokens are joined and the scores stay the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.phrases import bit_map, marked
from marketlake.llm.staging import stage
from marketlake.llm.words import Words, mix, slices, word_hashes

#: Stands for the end of a text among the hashes of words.
END = 0
EM_ROUNDS = 40
#: Words and pairs that every task knows; they save joins and change no score.
FREQUENT_WORDS = 1 << 20
FREQUENT_PAIRS = 1 << 20
HELD_KEYS = 1 << 21
SMOOTHING = 0.5
#: Parts of the texts: learned from, learned from and used for tuning, only scored.
PARTS = (0, 1, 2)
#: Pair counts are summed in one range of hashes for every so many bytes of text.
RANGE_BYTES = 1 << 23
#: Pair counts are looked up in one range of hashes for every so many tokens.
RANGE_TOKENS = 1 << 20
BLOCK_KEYS = 1 << 12
BLOCKS = "range long, part long, first long, steps binary, numbers array<binary>, size long"
BLOCK_TYPE = pa.struct({"range": pa.int64(), "part": pa.int64(), "first": pa.int64(), "steps": pa.binary(), "numbers": pa.list_(pa.binary()), "size": pa.int64()})
#: A text's number holds the number of its task above so many bits.
TASK_BITS = 40


def _sum_by_key(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[heads], np.add.reduceat(counts, heads) if len(heads) else counts


def _texts_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Words]]:
    for batch in batches:
        parts = batch.column(1).to_numpy(zero_copy_only=False)
        for part in np.unique(parts):
            column = batch.column(0).filter(pa.array(parts == part))
            for start, stop in slices(column):
                yield int(part), word_hashes(column.slice(start, stop - start))


def _emit(keys: np.ndarray, part: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(keys), 1 << 17):
        some = keys[at : at + (1 << 17)].astype(np.int64)
        columns = [some, np.full(len(some), part), counts[at : at + (1 << 17)].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "part", "n"])


def _by_part(counts: DataFrame) -> DataFrame:
    """Occurrences of each ``key`` in the estimates (``n0``), the tuning texts (``n1``) and all others (``n2``)."""
    return counts.groupBy("key").agg(
        *[F.sum(F.when(F.col("part") == part, F.col("n")).otherwise(0)).alias(f"n{part}") for part in PARTS]
    )


def tokens(words: Words) -> np.ndarray:
    """Hashes of all tokens after a leading end mark; each text closes with an end mark.

    So the token before place ``i`` of the texts is at ``i``, and the token itself at ``i + 1``.
    """
    return np.append(END, np.insert(words.hashes.view(np.int64), words.offsets[1:], END))


def pair_keys(chain: np.ndarray) -> np.ndarray:
    """One hash for every two neighbours in ``chain``."""
    chain = chain.view(np.uint64)
    return mix(mix(chain[:-1] + np.uint64(1)) + chain[1:]).view(np.int64)


def _count(keys_of: Callable[[Words], np.ndarray], emit: Callable[[np.ndarray, int, np.ndarray], Iterator[pa.RecordBatch]]) -> Callable:
    """A step that counts the keys of texts (``text``, ``part``) and hands sorted keys with their part and counts to ``emit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list] = [[] for _ in PARTS]
        for part, words in _texts_by_part(batches):
            found[part].append(np.unique(keys_of(words), return_counts=True))
            if sum(len(w[0]) for w in found[part]) > 2 * HELD_KEYS:
                found[part] = [_sum_by_key(found[part])]
                if len(found[part][0][0]) > HELD_KEYS:
                    yield from emit(found[part][0][0], part, found[part][0][1])
                    found[part] = []
        for part in PARTS:
            if found[part]:
                keys, counts = _sum_by_key(found[part])
                yield from emit(keys, part, counts)

    return run


def count_words(df: DataFrame) -> DataFrame:
    """Counts of every word of ``df`` (``text``, ``part``) and of the text end, by hash."""
    return _by_part(df.select("text", "part").mapInArrow(_count(lambda words: tokens(words)[1:], _emit), "key long, part long, n long"))


def packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 as bytes, without the leading bytes that are zero in all of them."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that :func:`packed` turned into ``data``."""
    planes = np.zeros((size, 8), np.uint8)
    planes[:, : len(data) // size] = np.frombuffer(data, np.uint8).reshape(-1, size).T
    return planes.view("<u8")[:, 0]


def _blocks(keys: np.ndarray, part: int, numbers: list[np.ndarray], shift: np.uint64) -> Iterator[pa.RecordBatch]:
    """Sorted unsigned ``keys`` as differences, with some ``numbers`` for each, in rows of ``BLOCKS`` that each lie in one range of hashes."""
    ranges = keys >> shift
    heads = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1])[: len(keys)])
    rows = []
    for start, stop in zip(heads, np.append(heads[1:], len(keys))[: len(heads)], strict=True):
        for at in range(start, stop, BLOCK_KEYS):
            some = slice(at, min(at + BLOCK_KEYS, stop))
            first = int(keys[at : at + 1].view(np.int64)[0])
            rows.append((int(ranges[at]), part, first, packed(np.diff(keys[some], prepend=keys[at])), [packed(n[some]) for n in numbers], some.stop - at))
    for at in range(0, len(rows), 256):
        columns = zip(*rows[at : at + 256], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["range", "part", "first", "steps", "numbers", "size"])


def _by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, np.ndarray, list[np.ndarray]]]]:
    """The part, keys and numbers of all blocks of one range after another."""
    current, found = None, []
    for batch in batches:
        for own, part, first, steps, numbers, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if own != current:
                if found:
                    yield found
                current, found = own, []
            keys = np.cumsum(unpacked(steps, n), dtype=np.uint64) + np.array([first]).view(np.uint64)
            found.append((part, keys, [unpacked(x, n).astype(np.int64) for x in numbers]))
    if found:
        yield found


def count_pairs(df: DataFrame) -> DataFrame:
    """Counts of every two neighbouring tokens of ``df`` (``text``, ``part``), by the hash of the pair.

    Most pairs are rare, so counting them moves nearly as many hashes as there
    are tokens. They travel sorted, as blocks of differences, and each task sums
    one range of hashes after another.
    """
    size = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shift = np.uint64(64 - max(1, (size // RANGE_BYTES).bit_length()))

    def blocks(keys: np.ndarray, part: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        # Signed order puts the upper half of the hashes first.
        half = np.searchsorted(keys, 0)
        yield from _blocks(np.roll(keys, -half).view(np.uint64), part, [np.roll(counts, -half)], shift)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _by_range(batches):
            keys, counts = np.concatenate([k for _, k, _ in found]), np.concatenate([n for _, _, (n,) in found])
            parts = np.repeat([part for part, _, _ in found], [len(k) for _, k, _ in found])
            order = np.argsort(keys)
            keys, parts, counts = keys[order], parts[order], counts[order]
            heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            columns = [keys[heads].view(np.int64), *(np.add.reduceat(np.where(parts == part, counts, 0), heads) for part in PARTS)]
            for at in range(0, len(heads), 1 << 17):
                yield pa.RecordBatch.from_arrays([pa.array(c[at : at + (1 << 17)]) for c in columns], names=["key", "n0", "n1", "n2"])

    sent = df.select("text", "part").mapInArrow(_count(lambda words: pair_keys(tokens(words)), blocks), BLOCKS)
    return sent.repartition("range").sortWithinPartitions("range").mapInArrow(merge, "key long, n0 long, n1 long, n2 long")


def repeated_pairs(counts: DataFrame) -> DataFrame:
    """The counts that a text cannot know by itself: keys learned more than once, or once and met in a text that is only scored."""
    return counts.where("n0 + n1 > 1 or n0 + n1 = 1 and n2 > 0")


def context_level(count: np.ndarray) -> np.ndarray:
    """Frequency bucket of a context: the bit length of its number of occurrences."""
    return np.ceil(np.log2(count + 1.0)).astype(np.int64)


def _context_level(count: Column) -> Column:
    return F.when(count > 0, F.length(F.bin(count))).otherwise(0)


def mixture_weights(bucket: np.ndarray, estimates: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights by context bucket of the pair, word and equal-share ``estimates`` of ``n`` deleted tokens."""
    weights = np.full((64, 3), 1 / 3)
    for _ in range(EM_ROUNDS):
        parts = weights[bucket].T * estimates
        parts *= n / parts.sum(axis=0)
        # One made-up token per estimate keeps the weights of unused buckets even.
        mass = np.stack([np.bincount(bucket, weights=p, minlength=64) for p in parts], axis=1) + 1 / 3
        weights = mass / mass.sum(axis=1, keepdims=True)
    # A context that never occurred says nothing of what follows.
    weights[0, 0] = 0
    weights[0] /= weights[0].sum()
    return weights


def _most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """``key``, ``n0`` and ``n`` of the keys above a common count, at most ``limit`` of them, sorted by key."""
    n = F.col("n0") + F.col("n1")
    sizes = counts.groupBy(n.alias("n")).count().orderBy(F.desc("n")).toPandas()
    fits = sizes["n"][sizes["count"].cumsum() <= limit]
    return counts.where(n >= int(fits.min() if len(fits) else 1 << 62)).select("key", "n0", n.alias("n")).toArrow().sort_by("key")


@dataclass
class Known:
    """What every task knows: the most frequent words and pairs, and maps of those that may have a count beyond their own text."""

    words: pa.Table
    pairs: pa.Table
    repeated_words: np.ndarray
    repeated_pairs: np.ndarray

    def look_up(self, chain: np.ndarray, column: str, own: np.ndarray) -> tuple[np.ndarray, ...]:
        """Counts in ``column`` for the tokens of ``chain`` and whether they are known, then hashes, counts and the same for its pairs.

        ``own`` is what each token adds to the counts itself, which is all there is of a word or pair found nowhere else.
        """
        keys = pair_keys(chain)
        found = []
        for hashes, table, repeated, alone in ((chain, self.words, self.repeated_words, np.append(0, own)), (keys, self.pairs, self.repeated_pairs, own)):
            count, known = _look_up(hashes, table, column)
            single = ~known & ~marked(hashes.view(np.uint64), repeated)
            found += [np.where(single, alone, count), known | single]
        return found[0], found[1], keys, found[2], found[3]


def known_counts(words: DataFrame, pairs: DataFrame) -> Known:
    """The part of the counts ``words`` and ``pairs`` that is sent to all tasks; its size has a fixed bound."""
    maps = [bit_map(counts.select(F.col("key").alias("hash"))) for counts in (repeated_pairs(words), pairs)]
    return Known(_most_frequent(words, FREQUENT_WORDS), _most_frequent(pairs, FREQUENT_PAIRS), *maps)


def _look_up(keys: np.ndarray, table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Count of each key in ``table`` and whether it is there."""
    held, counts = table["key"].to_numpy(), table[column].to_numpy()
    at = np.searchsorted(held, keys)
    known = (np.append(held, 0)[at] == keys) & (at < len(held))
    return np.where(known, np.append(counts, 0)[at], 0), known


def _add_counts(df: DataFrame, words: DataFrame, count: Column) -> DataFrame:
    """Add the ``count`` of ``before`` and ``token`` to ``n_before`` and ``n_token``, which are 0 where a task did not know it."""
    for word in ("before", "token"):
        joined = df.join(words.select(F.col("key").alias(word), count.alias("_n")), word, "left")
        df = joined.withColumn(f"n_{word}", F.col(f"n_{word}") + F.coalesce("_n", F.lit(0))).drop("_n", word)
    return df


def _tuning_pairs(df: DataFrame, words: DataFrame, pairs: DataFrame, sent: Broadcast[Known]) -> DataFrame:
    """Counts in the estimates of the tuning texts' pairs (``n_before``, ``n_token``, ``n_pair``), each for ``n`` tokens."""
    names = ["key", "before", "token", "n_before", "n_token", "n_pair", "whole", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text in _texts_by_part(batches):
            chain = tokens(text)
            # These texts add nothing to the estimates.
            count, held, keys, pair, found = sent.value.look_up(chain, "n0", np.zeros(len(chain) - 1, np.int64))
            _, at, n = np.unique(keys, return_index=True, return_counts=True)
            whole = held[:-1] & held[1:] & found
            columns = [keys, *_asked(chain, held, keys), count[:-1], count[1:], pair, whole]
            yield pa.RecordBatch.from_arrays([*(pa.array(c[at]) for c in columns), pa.array(n)], names=names)

    schema = "key long, before long, token long, n_before long, n_token long, n_pair long, whole boolean, n long"
    found = df.where("part = 1").select("text", "part").mapInArrow(run, schema)
    counts = ["n_before", "n_token", "n_pair", "n"]
    complete = stage(found.where("whole").groupBy(*counts[:3]).agg(F.sum("n").alias("n")), "tuning-counts")
    rest = _add_counts(found.where("not whole").drop("whole"), words, F.col("n0"))
    rest = rest.join(pairs.select("key", F.col("n0").alias("_n")), "key", "left").withColumn("n_pair", F.coalesce("_n", "n_pair"))
    return complete.unionByName(rest.select(*counts))


def _asked(chain: np.ndarray, known: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
    """The words before and in each place whose counts are to be joined.

    A known count needs no join. The hash of the pair, which is no word, stands
    in for it, so that frequent words never gather in one task.
    """
    return [np.where(known[:-1], keys, chain[:-1]), np.where(known[1:], keys, chain[1:])]


def train(df: DataFrame, words: DataFrame, pairs: DataFrame, sent: Broadcast[Known] | None = None) -> dict:
    """Totals and mixture weights of the model over the counts ``words`` and ``pairs`` of ``df``."""
    sums = words.agg(F.count_if(F.expr("n0 + n1 > 0")).alias("distinct"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n0", "n1")]).first()
    deleted = _tuning_pairs(df, words, pairs, sent or df.sparkSession.sparkContext.broadcast(known_counts(words, pairs)))
    # Tokens with nearly equal estimates (within a quarter of a power of two) are learned from as one, at their mean.
    near = [F.round(4 * F.log2(F.col(c) + 1.0)) for c in ("n_before", "n_pair", "n_token")]
    mean = lambda value: F.sum(F.col("n") * value) / F.sum("n")
    levels = deleted.groupBy(_context_level(F.col("n_before")).alias("bucket"), *[c.alias(f"near{i}") for i, c in enumerate(near)]).agg(
        F.sum("n").alias("n"), mean(F.col("n_pair") / F.greatest("n_before", F.lit(1))).alias("pair"), mean(F.col("n_token")).alias("token")
    )
    found = stage(levels, "tuning-levels").toPandas()
    estimates = np.stack([found["pair"].to_numpy(float), found["token"].to_numpy(float) / max(sums.n0, 1), np.full(len(found), 1 / (sums.distinct + 1))])
    weights = mixture_weights(found["bucket"].to_numpy(np.int64), estimates, found["n"].to_numpy(float))
    return {"tokens": sums.n0 + sums.n1, "distinct": sums.distinct, "weights": weights}


def log_probability(model: dict, pair: np.ndarray, before: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Log10 probability of tokens by the counts of the pair, the token before and the token."""
    by_pair, by_word, equal = model["weights"][context_level(before)].T
    return np.log10(by_pair * pair / np.maximum(before, 1) + by_word * token / max(model["tokens"], 1) + equal / (model["distinct"] + 1))


def _local_scores(df: DataFrame, learned: Column, model: dict, sent: Broadcast[Known], shift: np.uint64) -> DataFrame:
    """Scores from the counts that the tasks know, and the other tokens for joins.

    ``learned`` tells the texts that the model learned from.

    ``pairs`` holds tokens that only lack the count of their pair, as blocks of many
    texts beside one of them, and ``rare`` those that lack the count of a word. ``own``
    is the pair's count if none is stored.
    """
    schema = (
        "row long, doc_id long, n_tokens long, n_known long, base double, mixed double, "
        "pairs array<struct<range: long, part: long, first: long, steps: binary, numbers: array<binary>, size: long>>, rare array<struct<key: long, before: long, token: long, n_before: long, n_token: long, own: long>>"
    )
    names = ["row", "doc_id", "n_tokens", "n_known", "base", "mixed", "pairs", "rare"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, task, row = sent.value, TaskContext.get().partitionId(), 0
        held: list[list[np.ndarray]] = []
        ready: list = []

        def finished() -> pa.RecordBatch:
            lacking = []
            if held and (not ready[1:] or sum(len(h[0]) for h in held) >= HELD_KEYS // 2):
                lacking = [b.to_struct_array() for b in _token_blocks(task, [np.concatenate(c) for c in zip(*held, strict=True)], shift)]
                held.clear()
            lacking = pa.concat_arrays([pa.array([], BLOCK_TYPE), *lacking])
            columns = ready.pop(0)
            columns[6] = pa.ListArray.from_arrays(pa.array([0] + [len(lacking)] * len(columns[0]), pa.int32()), lacking)
            return pa.RecordBatch.from_arrays(columns, names=names)

        smooth = model["tokens"] + SMOOTHING * (model["distinct"] + 1)
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                words = word_hashes(batch.column(1).slice(start, stop - start))
                texts = stop - start
                chain = tokens(words)
                own = np.repeat(batch.column(2).slice(start, texts).to_numpy(zero_copy_only=False).astype(np.int64), np.diff(words.offsets) + 1)
                count, known, keys, pair, found = counts.look_up(chain, "n", own)
                before, token, both = count[:-1], count[1:], known[:-1] & known[1:]
                sums = np.zeros((3, len(keys) + 1))
                sums[0, 1:] = both & (token > 0)
                sums[1, 1:] = np.where(both, np.log10((token + SMOOTHING) / smooth), 0)
                sums[2, 1:] = np.where(both & found, log_probability(model, pair, before, token), 0)
                bounds = np.append(0, words.offsets[1:] + np.arange(texts) + 1)
                n, plain, mixed = np.diff(np.cumsum(sums, axis=1)[:, bounds], axis=1)

                def lists(which: np.ndarray, **columns: np.ndarray) -> pa.Array:
                    inside = pa.StructArray.from_arrays([pa.array(c[which]) for c in columns.values()], names=list(columns))
                    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(which))[bounds].astype(np.int32)), inside)

                columns = [
                    pa.array(np.arange(row, row + texts) + (task << TASK_BITS)),
                    batch.column(0).slice(start, texts),
                    pa.array(np.diff(bounds)),
                    pa.array(n.astype(np.int64)),
                    pa.array(plain),
                    pa.array(mixed),
                    None,
                    lists(~both, key=keys, **dict(zip(("before", "token"), _asked(chain, known, keys), strict=True)), n_before=before, n_token=token, own=np.where(found, pair, own)),
                ]
                which = both & ~found
                held.append([keys[which], np.repeat(np.arange(row, row + texts), np.diff(bounds))[which], before[which], token[which], own[which]])
                row += texts
                ready.append(columns)
                if ready[1:]:
                    yield finished()
        if ready:
            yield finished()

    return df.select(F.col("doc_id").cast("long"), "text", learned.alias("learned")).mapInArrow(run, schema)


def _token_blocks(part: int, columns: list[np.ndarray], shift: np.uint64) -> Iterator[pa.RecordBatch]:
    """Hashes and some numbers for each, in any order, as rows of ``BLOCKS``."""
    order = np.argsort(columns[0].view(np.uint64))
    keys, *numbers = (c[order] for c in columns)
    yield from _blocks(keys.view(np.uint64), part, numbers, shift)


def _pair_scores(blocks: DataFrame, rare: DataFrame, pairs: DataFrame, model: dict, shift: np.uint64) -> DataFrame:
    """Log10 probabilities of the tokens in ``blocks`` and ``rare``, summed as ``m`` for some tokens of a text (``row``) at a time.

    ``pairs`` holds the count ``n`` of each stored pair; ``own`` counts for all others.
    All travel as sorted blocks, like the counts of :func:`count_pairs`, and meet by
    ranges of hashes.
    """

    def in_blocks(part: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: list[list[np.ndarray]] = []
            for batch in batches:
                held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                if sum(len(h[0]) for h in held) >= HELD_KEYS // 2:
                    yield from _token_blocks(part, [np.concatenate(c) for c in zip(*held, strict=True)], shift)
                    held = []
            if held:
                yield from _token_blocks(part, [np.concatenate(c) for c in zip(*held, strict=True)], shift)

        return run

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: list[tuple[np.ndarray, np.ndarray]] = []

        def summed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in _sum_by_key(sums)], names=["row", "m"])

        for found in _by_range(batches):
            stored = [(keys, n) for part, keys, (n, *_) in found if part < 0] or [(np.empty(0, np.uint64), np.empty(0, np.int64))]
            tokens = [(keys, text + (part << TASK_BITS), *rest) for part, keys, (text, *rest) in found if part >= 0]
            if not tokens:
                continue
            held, n = (np.concatenate(c) for c in zip(*stored, strict=True))
            order = np.argsort(held)
            held, n = held[order], n[order]
            keys, rows, before, token, own = (np.concatenate(c) for c in zip(*tokens, strict=True))
            at = np.searchsorted(held, keys)
            pair = np.where((at < len(held)) & (np.append(held, np.uint64(0))[at] == keys), np.append(n, 0)[at], own)
            sums.append(_sum_by_key([(rows, log_probability(model, pair, before, token))]))
            if sum(len(x[0]) for x in sums) > 2 * HELD_KEYS:
                sums = [_sum_by_key(sums)]
                if len(sums[0][0]) > HELD_KEYS:
                    yield summed()
                    sums = []
        if sums:
            yield summed()

    # Tokens with rare words come from many tasks, so their texts' numbers are sent whole.
    sent = rare.select("key", "row", "n_before", "n_token", "own").mapInArrow(in_blocks(0), BLOCKS)
    sent = sent.unionByName(pairs.select("key", "n").mapInArrow(in_blocks(-1), BLOCKS))
    return blocks.unionByName(sent).repartition("range").sortWithinPartitions("range").mapInArrow(scores, "row long, m double")


def score(df: DataFrame, training: Column, tuning: Column) -> DataFrame:
    """Log10 probability of every text of ``df`` under a model of its training rows.

    ``df`` needs ``doc_id`` and ``text``; other columns are ignored. The model
    learns from the rows where ``training`` holds and tunes its mixture on
    those where ``tuning`` holds too. Returns ``doc_id``, ``n_tokens`` (words
    and the end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-half word frequencies) and ``score`` (the mixture).
    Both scores treat all words unseen in training as one more word. Null and
    blank texts consist of the end alone. Repeated rows are scored and counted
    as often as they occur; an empty table gives no rows.
    """
    learned = F.coalesce(training, F.lit(False))
    texts = df.select("text", F.when(~learned, 2).when(tuning, 1).otherwise(0).alias("part"))
    trained = texts.where("part < 2")
    words = stage(count_words(texts), "word-counts")
    pairs = stage(repeated_pairs(count_pairs(texts)), "pair-counts")
    sent = df.sparkSession.sparkContext.broadcast(known_counts(words, pairs))
    model = train(trained, words, pairs, sent)
    size = words.agg(F.sum(F.expr("n0 + n1 + n2"))).first()[0] or 0
    shift = np.uint64(64 - max(1, (size // RANGE_TOKENS).bit_length()))
    local = stage(_local_scores(df, learned, model, sent, shift), "word-scores")
    # Every executor holds a copy on its disk, where the joins need the room.
    sent.destroy()

    n = F.col("n0") + F.col("n1")
    rare = stage(_add_counts(local.select("row", F.inline("rare")), words, n), "rare-tokens")
    plain = F.log10((F.col("n_token") + SMOOTHING) / (model["tokens"] + SMOOTHING * (model["distinct"] + 1)))
    known_words = rare.select("row", (F.col("n_token") > 0).cast("long").alias("n"), plain.alias("p"), F.lit(0.0).alias("m"))
    mixed = _pair_scores(local.select(F.inline("pairs")), rare, pairs.select("key", n.alias("n")), model, shift)
    sums = known_words.unionByName(mixed.select("row", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("p"), "m"))
    sums = sums.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n", "p", "m")])
    return local.drop("pairs", "rare").join(sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n", F.lit(0))).alias("n_known"),
        F.lit(model["tokens"]).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("p", F.lit(0.0))).alias("base_score"),
        (F.col("mixed") + F.coalesce("m", F.lit(0.0))).alias("score"),
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of four fifths of them.

    Documents whose checksum of ``doc_id`` leaves the remainder 1 when divided
    by 5 are held out: the model never sees them.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    held_out = checksum % 5 == 1
    scores = score(documents, ~held_out, F.floor(checksum / 5) % 10 == 0)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
