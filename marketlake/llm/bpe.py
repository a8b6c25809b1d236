"""Byte-level BPE encoding and decoding of whole text columns.

Texts are cut by the split pattern of the vocabulary. The distinct pieces that
a task has not met yet are encoded together: pieces of similar length form the
rows of one padded matrix of token ids, and in every round each row merges its
leftmost pair of lowest rank. Pair ranks come from a hash table held in numpy
arrays; a merge removes one column entry per row, so the matrix is compacted to
one column less, and rows without a mergeable pair leave it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
NO_PAIR = np.int32(2**31 - 1)
MATRIX_CELLS = 1 << 17
LONG_PIECE = 256
CACHED_PIECES = 200_000
BATCH_BYTES = 1 << 22


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of their union."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        bits = max(4, int(len(pairs) * 2).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        self.mask = (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, NO_PAIR, np.int32)
        left, slot = np.arange(len(pairs)), self._slot(pairs)
        self.probes = 0
        while len(left):
            self.probes += 1
            free = self.keys[slot] == -1
            taken, winner = np.unique(slot[free], return_index=True)
            owner = left[free][winner]
            self.keys[taken], self.values[taken] = pairs[owner], merged[owner]
            stays = self.keys[slot] != pairs[left]
            left, slot = left[stays], (slot[stays] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the merged tokens, ``NO_PAIR`` where two tokens do not merge."""
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -2
        slot = self._slot(keys)
        found = np.where(self.keys[slot] == keys, self.values[slot], NO_PAIR)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1) & (keys >= 0))
        slot = slot[open_]
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slot = (slot + 1) & self.mask
            hit = self.keys[slot] == keys[open_]
            found[open_[hit]] = self.values[slot[hit]]
            more = ~hit & (self.keys[slot] != -1)
            open_, slot = open_[more], slot[more]
        return found


class PieceEncoder:
    """Merges the initial ids of many pieces; the lower a merged id, the earlier it merges."""

    def __init__(self, pairs: PairTable):
        self.pairs = pairs

    def encode(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Token ids of every piece as little-endian 32-bit integers.

        ``ids`` holds the initial ids of all pieces one after another.
        """
        out: list[bytes] = [b""] * len(lengths)
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(lengths, kind="stable")
        order = order[np.searchsorted(lengths[order], 1) :]
        short = order[: np.searchsorted(lengths[order], LONG_PIECE, side="right")]
        for i in order[len(short) :]:
            out[i] = self._encode_long(ids[starts[i] : starts[i] + lengths[i]]).astype("<i4").tobytes()
        buckets = np.ceil(np.log2(np.maximum(lengths[short], 1) / 4)).clip(0)
        for bucket in np.unique(buckets):
            rows = short[buckets == bucket]
            step = max(1, MATRIX_CELLS // int(lengths[rows].max()))
            for first in range(0, len(rows), step):
                some = rows[first : first + step]
                inside = np.arange(int(lengths[some].max())) < lengths[some][:, None]
                matrix = np.full(inside.shape, -1, np.int32)
                matrix[inside] = ids[(starts[some][:, None] + np.arange(inside.shape[1]))[inside]]
                self._encode_matrix(matrix, some, lengths[some], out)
        return out

    def _encode_matrix(self, ids: np.ndarray, rows: np.ndarray, sizes: np.ndarray, out: list[bytes]) -> None:
        width = ids.shape[1]
        ranks = self.pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(rows), width - 1)
        while len(rows):
            width = ids.shape[1]
            if width > 1:
                at = ranks.argmin(axis=1)
                best = ranks[np.arange(len(rows)), at]
                active = best != NO_PAIR
            else:
                active = np.zeros(len(rows), bool)
            done = np.flatnonzero(~active)
            if len(done):
                for row, n, line in zip(rows[done], sizes[done], ids[done].astype("<i4"), strict=True):
                    out[row] = line[:n].tobytes()
                ids, ranks, rows, sizes = ids[active], ranks[active], rows[active], sizes[active]
                if not len(rows):
                    return
                at, best = at[active], best[active]
            line = np.arange(len(rows))
            ids[line, at] = best
            keep = np.ones(ids.shape, bool)
            keep[line, at + 1] = False
            ids = ids[keep].reshape(len(rows), width - 1)
            keep = keep[:, 1:]
            ranks = ranks[keep].reshape(len(rows), width - 2)
            sizes = sizes - 1
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self.pairs.find(ids[before, at[before] - 1], best[before])
            after = np.flatnonzero(at < width - 2)
            ranks[after, at[after]] = self.pairs.find(best[after], ids[after, at[after] + 1])

    def _encode_long(self, ids: np.ndarray) -> np.ndarray:
        """One long piece. A round merges all places of its lowest pair at once.

        Merging from the left one by one gives the same ids unless a merge
        forms a neighbouring pair of still lower rank; a round stops there.
        """
        while len(ids) > 1:
            ranks = self.pairs.find(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NO_PAIR:
                break
            at = np.flatnonzero(ranks == best)
            head = np.append(True, np.diff(at) > 1)
            run_start = at[np.flatnonzero(head)[np.cumsum(head) - 1]]
            at = at[(at - run_start) % 2 == 0]
            united = np.full(len(at), best, np.int32)
            left = np.where(at > 0, ids[at - 1], -1)
            left[1:][np.diff(at) == 2] = best
            right = np.where(at + 2 < len(ids), ids[np.minimum(at + 2, len(ids) - 1)], -1)
            lower = (self.pairs.find(left, united) < best) | (self.pairs.find(united, right) < best)
            if lower.any():
                at = at[: int(lower.argmax()) + 1]
            ids = ids.copy()
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids


class Vocabulary:
    """Token bytes by rank and the pair table derived from them."""

    def __init__(self, lines: Iterable[bytes]):
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        pairs, merged = [], []
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32) | right)
                    merged.append(rank)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.encoder = PieceEncoder(PairTable(np.array(pairs, np.int64), np.array(merged, np.int32)))

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of every piece as little-endian 32-bit integers."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        return self.encoder.encode(self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], lengths)


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content.splitlines())


def read_vocabulary(path: str) -> bytes:
    """Content of a rank file (base64 token and rank a line), to be sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def _batches(column: pa.Array) -> Iterator[list[str]]:
    texts, size = [], 0
    for value in column:
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= BATCH_BYTES:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def encode(df: DataFrame, vocabulary: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replace column ``text`` by ``ids``, the byte-level BPE token ids of the text.

    Null and empty texts have no ids. A text of any length is encoded whole.
    The other columns stay; a column already named ``ids`` is replaced.
    """
    others = [c for c in df.columns if c not in (text, ids)]
    source = df.select(*others, F.col(text).alias(text))
    schema = source.select(*others, F.array().cast("array<int>").alias(ids)).schema
    sent = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, split = _vocabulary(sent.value), regex.compile(SPLIT_PATTERN).findall
        known: dict[str, bytes] = {}
        for batch in batches:
            start = 0
            for texts in _batches(batch.column(batch.num_columns - 1)):
                cut = [split(t) for t in texts]
                new = list(set().union(*cut).difference(known))
                if len(known) + len(new) > CACHED_PIECES:
                    known = {}
                    new = list(set().union(*cut))
                known.update(zip(new, words.encode_pieces([p.encode() for p in new]), strict=True))
                packed = [b"".join(map(known.__getitem__, pieces)) for pieces in cut]
                offsets = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(packed), "<i4"))
                kept = batch.slice(start, len(texts)).columns[:-1]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.ListArray.from_arrays(pa.array(offsets), values)], names=[*others, ids]
                )
                start += len(texts)

    return source.mapInArrow(run, schema)


def decode(df: DataFrame, vocabulary: bytes, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add column ``data``, the bytes that the token ids of column ``ids`` stand for.

    Null ids give null; ids outside the vocabulary are an error.
    """
    names = [c for c in df.columns if c != data]
    source = df.select(*names)
    at = names.index(ids)
    schema = source.withColumn(data, F.lit(b"")).schema
    sent = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _vocabulary(sent.value).tokens
        for batch in batches:
            column = batch.column(at)
            out = [
                None if not row.is_valid else b"".join(map(tokens.__getitem__, row.values.to_numpy(zero_copy_only=False).tolist()))
                for row in column
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], names=[*names, data])

    return source.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both.

    One row per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by commas) and ``decoded_sha256`` (of the decoded bytes).
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tokens = decode(encode(documents, vocabulary), vocabulary)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
