"""Packing of documents into training sequences along a space-filling curve.

The hashed bag of words of a document is projected to four dimensions and
placed on a Hilbert curve, so documents with a similar vocabulary lie close to
each other. Documents are range-sorted by their place on the curve, joined end
to end and cut every ``capacity`` tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.bpe import PairTable, PieceEncoder
from marketlake.llm.staging import stage
from marketlake.llm.words import Words, slices, word_hashes

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
DIMENSIONS = 4
BITS = 15
KNOWN_WORDS = 2_000_000
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of points given as rows of integers below ``2**bits``.

    Uses Skilling's transform: undo the rotations of each level from the top,
    take the Gray code, and interleave the bits of all dimensions.
    """
    x = points.astype(np.int64).T.copy()
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for axis in x:
            flip = (axis & level) != 0
            swap = np.where(flip, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(flip, below, swap)
            axis ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    gray = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        gray ^= np.where((x[-1] >> bit) & 1, (1 << bit) - 1, 0)
    x ^= gray
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def curve_keys(words: Words) -> np.ndarray:
    """Place of every text on the curve; texts without words lie at the centre."""
    counts = np.diff(words.offsets)
    points = np.empty((len(counts), DIMENSIONS))
    for d in range(DIMENSIONS):
        signs = ((words.hashes >> np.uint64(d)) & np.uint64(1)).astype(np.int64) * 2 - 1
        sums = np.concatenate([[0], np.cumsum(signs)])[words.offsets]
        points[:, d] = np.diff(sums) / np.sqrt(np.maximum(counts, 1))
    return hilbert_keys(((np.tanh(points) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64))


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordTokenizer:
    """Token ids of words between ASCII white space, equal to those of the tokenizer file.

    The tokenizer lower-cases and drops white space, so the ids of a text are
    those of its words one after another. Words of printable Latin-1 characters
    are encoded many at a time; all others go through the tokenizers library.
    """

    def __init__(self, content: str):
        self.library = Tokenizer.from_str(content)
        self.library.encode_special_tokens = True
        spec = json.loads(content)
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        united = np.array([vocab[a + b] for a, b in merges], np.int32)
        if (np.diff(united) <= 0).any():
            raise ValueError("merged tokens must be numbered in the order of their merges")
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        self.encoder = PieceEncoder(PairTable(pairs, united))
        self.inner = np.array([vocab[s] for s in byte_symbols()], np.int32)
        self.final = np.array([vocab[s + "</w>"] for s in byte_symbols()], np.int32)
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.plain = regex.compile("[\n!-~¡-¬®-ÿ]*").fullmatch
        self._forget()

    def _forget(self) -> None:
        """Empty the table of known words: sorted hashes, and where their ids lie in ``coded``."""
        self.hashes = np.empty(0, np.uint64)
        self.first = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)
        self.coded = np.empty(0, np.int32)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        joined = b"\n".join(words).decode()
        if not self.plain(joined):
            texts = joined.split("\n")
            other = [i for i, t in enumerate(texts) if not self.plain(t)]
            coded = self.library.encode_batch([texts[i] for i in other], add_special_tokens=False)
            found = {words[i]: np.array(c.ids, "<i4").tobytes() for i, c in zip(other, coded, strict=True)}
            rest = [w for w in words if w not in found]
            found.update(zip(rest, self.encode_words(rest) if rest else [], strict=True))
            return [found[w] for w in words]
        lowered = joined.lower().split("\n")
        cut = {w: self.pieces(w) for w in lowered if not w.isalpha()}
        pieces = list({w for w in lowered if w not in cut}.union(*cut.values()))
        data = [p.encode() for p in pieces]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        flat = np.frombuffer(b"".join(data), np.uint8)
        ids, last = self.inner[flat], np.cumsum(lengths) - 1
        ids[last] = self.final[flat[last]]
        known = dict(zip(pieces, self.encoder.encode(ids, lengths), strict=True))
        known.update({w: b"".join([known[p] for p in c]) for w, c in cut.items()})
        return [known[w] for w in lowered]

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        coded = self.encode_words(words)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, np.cumsum(sizes) - sizes + len(self.coded))
        self.sizes = np.insert(self.sizes, at, sizes)
        self.coded = np.append(self.coded, np.frombuffer(b"".join(coded), "<i4"))

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after another, and where each text begins."""
        hashes, sample, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        row = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[row] != hashes
        new |= row == len(self.hashes)
        if len(self.hashes) + new.sum() > KNOWN_WORDS:
            self._forget()
            new[:] = True
        if new.any():
            self._learn(hashes[new], words.text(sample[new]))
            row = np.searchsorted(self.hashes, hashes)
        row = row[place]
        sizes = self.sizes[row]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.coded[np.repeat(self.first[row] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[words.offsets]


@lru_cache(maxsize=1)
def _tokenizer(content: str) -> WordTokenizer:
    return WordTokenizer(content)


def tokenize(df: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, place on the curve and packed 16- or 32-bit token ids of each text."""
    width = 2 if max(json.loads(tokenizer)["model"]["vocab"].values()) < 1 << 16 else 4
    sent = df.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(sent.value)
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                part = batch.slice(start, stop - start)
                words = word_hashes(part.column(1))
                ids, begins = encoder.encode(words)
                ids = np.insert(ids, begins[1:], END_OF_DOCUMENT).astype(f"<u{width}")
                offsets = (begins + np.arange(len(begins))) * width
                packed = pa.Array.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer(offsets.astype("<i8")), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(curve_keys(words)), packed.cast(pa.binary()), pa.array([width] * len(part), pa.int32())],
                    names=["doc_id", "curve", "ids", "id_bytes"],
                )

    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, curve long, ids binary, id_bytes int")


def cut_sequences(pieces: list[tuple], lengths: list[int], first: int) -> Iterator[tuple]:
    """Deal ``pieces`` (doc_id, start, ids, doc_tokens) out to sequences of exactly ``lengths``."""
    waiting = iter(pieces)
    doc, start, ids, total = next(waiting)
    for sequence, length in enumerate(lengths, first):
        offset = 0
        while offset < length:
            if not len(ids):
                doc, start, ids, total = next(waiting)
            taken = ids[: length - offset]
            yield doc, start, len(taken), taken.tobytes(), total, sequence, offset
            offset, start, ids = offset + len(taken), start + len(taken), ids[len(taken) :]


def pack(df: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the texts of ``df`` (columns ``doc_id`` and ``text``) into sequences.

    Every document contributes its token ids and one closing id; null and blank
    texts contribute the closing id alone. The result has one row per piece:
    the document, the piece's place in it (``start``, ``length``), its ``ids``
    as little-endian unsigned 32-bit integers, the document's ``doc_tokens``,
    and the piece's ``sequence_id`` and ``offset`` there. All sequences are full
    but those at the end of a range partition, whose sizes are powers of two:
    no sequence needs padding. Repeated rows are packed as often as they occur,
    an empty table gives no rows, and other columns are ignored.

    Partitions are cut by curve place and ``doc_id``, so any number of equal
    texts spreads over several tasks.
    """
    tokens = stage(tokenize(df, tokenizer), "document-tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        open_, filled = [], 0

        def rows(cut: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*cut, strict=True) if cut else [[]] * len(kinds)
            names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        cut, pending = [], 0
        for batch in batches:
            for doc, ids, width in zip(*(batch.column(c) for c in ("doc_id", "ids", "id_bytes")), strict=True):
                values = np.frombuffer(ids.as_buffer(), f"<u{width.as_py()}").astype("<u4")
                open_.append((doc.as_py(), 0, values, len(values)))
                filled += len(values)
                pending += len(values)
                if filled >= capacity:
                    full = filled // capacity
                    cut.extend(cut_sequences(open_, [capacity] * full, sequence))
                    sequence, filled = sequence + full, filled % capacity
                    open_ = [(doc.as_py(), len(values) - filled, values[len(values) - filled :], len(values))] if filled else []
                if pending > 1 << 20:
                    yield rows(cut)
                    cut, pending = [], 0
        if filled:
            cut.extend(cut_sequences(open_, [1 << b for b in reversed(range(filled.bit_length())) if filled >> b & 1], sequence))
        yield rows(cut)

    ordered = tokens.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    return ordered.mapInArrow(run, PIECE_SCHEMA)


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Content of the word tokenizer's file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, one row per piece.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian unsigned
    32-bit integers.
    """
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer(tokenizer_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
