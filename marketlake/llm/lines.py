"""Removal of lines that many documents share.

Two Bloom filters of fixed size take in the line keys of all documents: the
first marks every key seen, the second every key that met its marks again.
Only keys in the second filter may repeat, so only they are shuffled to be
counted exactly. A filter that fills up on a very large corpus lets more keys
through to the exact count; the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.words import slices

FILTER_BITS = 1 << 25
CHUNK_BITS = 1 << 16
HASHES = 4
MIN_DOCUMENTS = 10
MIN_CHARS = 1


def line_keys(text: str, min_chars: int = MIN_CHARS) -> list[bytes | None]:
    """Digest of every line of ``text`` without outer white space and with A-Z lower-cased.

    Lines shorter than ``min_chars`` code points have no key.
    """
    keys: list[bytes | None] = []
    for line in text.encode().split(b"\n"):
        line = line.strip(b" \t\n\v\f\r").lower()
        short = len(line) < min_chars or (len(line) < 4 * min_chars and len(line.decode()) < min_chars)
        keys.append(None if short else hashlib.blake2b(line, digest_size=16).digest())
    return keys


def _texts(column: pa.Array) -> Iterator[str]:
    for start, stop in slices(column):
        yield from (t or "" for t in column.slice(start, stop - start).to_pylist())


def _places(keys: list[bytes]) -> np.ndarray:
    """The bits of each key, one row a key."""
    first, second = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2).T
    steps = np.arange(HASHES, dtype=np.uint64)[:, None]
    return ((first + steps * (second | np.uint64(1))) % np.uint64(FILTER_BITS)).T.astype(np.int64)


def repeat_filter(df: DataFrame, min_chars: int = MIN_CHARS) -> bytes:
    """Bits of the second Bloom filter over the line keys of column ``text``."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(FILTER_BITS, bool), np.zeros(FILTER_BITS, bool)

        def add(keys: list[bytes]) -> None:
            bits, n = np.unique(_places(keys), return_counts=True)
            twice[bits[once[bits] | (n > 1)]] = True
            once[bits] = True

        for batch in batches:
            waiting: list[bytes] = []
            for text in _texts(batch.column(0)):
                waiting.extend(k for k in dict.fromkeys(line_keys(text, min_chars)) if k)
                if len(waiting) > 1 << 16:
                    add(waiting)
                    waiting = []
            if waiting:
                add(waiting)
        chunks = np.flatnonzero(once.reshape(-1, CHUNK_BITS).any(axis=1))
        packed = [[np.packbits(f[c * CHUNK_BITS : (c + 1) * CHUNK_BITS]).tobytes() for c in chunks] for f in (once, twice)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(chunks), pa.array(packed[0], pa.binary()), pa.array(packed[1], pa.binary())], names=["chunk", "once", "twice"]
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, once, twice = None, None, None
        for batch in batches:
            for c, a, b in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
                if c == chunk:
                    once, twice = once | a, twice | b | (once & a)
                    continue
                if chunk is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([twice.tobytes()])], names=["chunk", "twice"])
                chunk, once, twice = c, a, b
        if chunk is not None:
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([twice.tobytes()])], names=["chunk", "twice"])

    parts = df.select("text").mapInArrow(mark, "chunk long, once binary, twice binary")
    merged = parts.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(merge, "chunk long, twice binary")
    bits = np.zeros((FILTER_BITS // CHUNK_BITS, CHUNK_BITS // 8), np.uint8)
    for row in merged.collect():
        bits[row.chunk] = np.frombuffer(row.twice, np.uint8)
    return bits.tobytes()


def drop_repeated_lines(
    df: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, keep_first: bool = False
) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_documents`` documents.

    ``df`` needs ``doc_id`` and ``text``; all its columns stay, with the
    remaining lines in ``text``, and ``n_lines`` (before) and ``n_dropped`` are
    added or replaced. With ``keep_first`` the document of smallest ``doc_id``
    keeps its copy. A null text counts as one empty line and stays null. Each
    row counts as a document, so repeated rows count again.
    """
    sent = df.sparkSession.sparkContext.broadcast(repeat_filter(df, min_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(sent.value, np.uint8)
        for batch in batches:
            docs, keys = [], []
            for doc, text in zip(batch.column(0).to_pylist(), _texts(batch.column(1)), strict=True):
                own = [k for k in dict.fromkeys(line_keys(text, min_chars)) if k]
                docs.extend([doc] * len(own))
                keys.extend(own)
            if keys:
                places = _places(keys)
                hit = ((bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).all(axis=1)
                batch = pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(keys, pa.binary())], names=["doc_id", "key"])
                yield batch.filter(pa.array(hit))

    found = df.select(F.col("doc_id").cast("long"), "text").mapInArrow(suspects, "doc_id long, key binary")
    repeated = found.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where(F.col("n") >= min_documents)
    drops = found.join(repeated, "key")
    if keep_first:
        drops = drops.where(F.col("doc_id") != F.col("first"))
    drops = drops.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("key").alias("_drop"))

    kept = [c for c in df.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = df.join(drops, F.col("doc_id") == F.col("_doc"), "left").select(*kept, "text", "_drop")
    schema = joined.select(*kept, "text", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, drop in zip(batch.column(len(kept)), batch.column(len(kept) + 1), strict=True):
                text = text.as_py()
                lines.append((text or "").count("\n") + 1)
                if text and drop.is_valid:
                    gone = set(drop.as_py())
                    left = [line for line, key in zip(text.split("\n"), line_keys(text, min_chars), strict=True) if key not in gone]
                    dropped.append(lines[-1] - len(left))
                    text = "\n".join(left)
                else:
                    dropped.append(0)
                texts.append(text)
            columns = [*batch.columns[: len(kept)], pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return joined.mapInArrow(rewrite, schema)


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; count them and digest what is left."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
