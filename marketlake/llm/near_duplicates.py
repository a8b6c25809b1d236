"""Near-duplicate documents by the Jaccard similarity of their word 5-grams.

Each set of 5-grams gets a MinHash signature that is cut into 32 bands, the
branches. Documents that share the start of a band are candidates. Its length is
the same for all: the longest at which a pair at the threshold is found with the
wanted probability. Candidates are then compared exactly.

Texts with equal 5-gram sets are one class from the start, so copies never
form pairs. Exact comparison works on blocks of classes and returns counts and
one edge a class, so its output grows with the documents, not with the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import components
from marketlake.llm.staging import stage
from marketlake.llm.words import shingle_hashes, slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 32
DEPTH = 8
RECALL = 0.999
BLOCK = 256
SIGNATURE_BLOCK = 2048

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Longest prefix at which some trie joins a pair of this similarity with probability ``recall``."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def least_agreement(similarity: float) -> float:
    """Share of equal slots that two signatures of this similarity reach but for five standard deviations."""
    return max(0.0, similarity - 5 * (similarity * (1 - similarity) / (TREES * DEPTH)) ** 0.5)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One byte of the smallest hash value under each of the hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    smallest = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 1024):
        np.minimum(smallest, (low[start : start + 1024] * _FACTORS + _SHIFTS).min(axis=0), out=smallest)
    return ((smallest * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for start, stop in slices(texts):
        words = word_hashes(texts.slice(start, stop - start))
        for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True):
            yield np.unique(shingle_hashes(words.hashes[a:b], SHINGLE_WORDS))


def shingle_classes(df: DataFrame) -> DataFrame:
    """``doc_id``, a digest of its set of word 5-grams, and its signature; null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, signatures = [], []
            for shingles in _shingle_sets(batch.column(1)):
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())], names=["doc_id", "class", "signature"]
            )

    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, class binary, signature binary")


def _roots(signatures: np.ndarray, least: float) -> np.ndarray:
    """First row that each row of ``signatures`` reaches over pairs that agree in this share of slots."""
    root = np.arange(len(signatures))
    for i in range(len(signatures) - 1):
        found = np.flatnonzero((signatures[i + 1 :] == signatures[i]).mean(axis=1) >= least) + i + 1
        if (root[found] != root[i]).any():
            joined = np.unique(np.append(root[found], root[i]))
            root[np.isin(root, joined)] = joined[0]
    return root


def _edges_among(loose: DataFrame, least: float) -> DataFrame:
    """Edges between rows of ``loose`` (``doc``, ``first``, ``signature``) with the same ``first`` that agree.

    Large groups are compared block against block, spread over many tasks.
    """
    groups = loose.groupBy("first").agg(F.ceil(F.count("*") / SIGNATURE_BLOCK).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    placed = loose.join(groups, "first").withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")))
    units = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "first", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "doc", "signature"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, docs, signatures = None, [], []

        def edges() -> pa.RecordBatch:
            names = np.array(docs, np.int64)
            root = _roots(np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, TREES * DEPTH), least)
            joined = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(names[joined]), pa.array(names[root[joined]])], names=["src", "dst"])

        for batch in batches:
            *keys, doc, own_signature = (column.to_pylist() for column in batch.columns)
            for own, d, s in zip(zip(*keys, strict=True), doc, own_signature, strict=True):
                if own != unit:
                    if docs:
                        yield edges()
                    unit, docs, signatures = own, [], []
                docs.append(d)
                signatures.append(s)
        if docs:
            yield edges()

    dealt = units.repartition("first", "a", "b").sortWithinPartitions("first", "a", "b", "doc")
    return dealt.mapInArrow(compare, "src long, dst long")


def candidate_edges(classes: DataFrame, length: int, similarity: float = SIMILARITY) -> DataFrame:
    """Edges that join all classes (``doc``, ``signature``) which share a branch and look similar.

    Each class is compared with the first on its branch of each trie. Two
    similar classes may both differ from that one, so all that are not clearly
    close to it are compared with each other too.
    """
    least = least_agreement(similarity)
    # If one of two similar classes agrees with the first in under half of ``least``, the other stays below ``loose``.
    loose = least / 2 + 1 - least

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = np.arange(TREES, dtype=np.uint64)
        for batch in batches:
            slots = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, TREES, DEPTH).copy()
            slots[:, :, length:] = 0
            keys = slots.view(">u8")[:, :, 0].astype(np.uint64)
            keys = (keys ^ trees * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
            docs = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), TREES)
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(keys.ravel())], names=["doc", "branch"])

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, TREES * DEPTH) for i in (2, 3))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array((a == b).mean(axis=1))], names=["doc", "first", "agreement"])

    rows = classes.select("doc", "signature").mapInArrow(branches, "doc long, branch long")
    first = rows.groupBy("branch").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1")
    edges = rows.join(first, "branch").where("doc != first").select("doc", "first").distinct()
    other = classes.select(F.col("doc").alias("first"), F.col("signature").alias("first_signature"))
    both = edges.join(classes.select("doc", "signature"), "doc").join(other, "first")
    compared = both.select("doc", "first", "signature", "first_signature").mapInArrow(agree, "doc long, first long, agreement double")
    compared = stage(compared, "branch-heads")
    among = _edges_among(compared.where(F.col("agreement") < loose).join(classes.select("doc", "signature"), "doc").select("doc", "first", "signature"), least)
    return compared.where(F.col("agreement") >= least / 2).select(F.col("doc").alias("src"), F.col("first").alias("dst")).unionByName(among)


def compare_block(docs: list[tuple[int, int, int, np.ndarray]], similarity: float, across: bool) -> Iterator[tuple[int, int, int]]:
    """Exact links among ``docs`` (doc, side, copies, 5-grams).

    Yields (doc, copies of all classes it is linked to, smallest doc reached).
    With ``across`` only pairs from different sides count.
    """
    sizes = np.array([len(d[3]) for d in docs])
    _, numbers = np.unique(np.concatenate([d[3] for d in docs]), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    side, copies = np.array([d[1] for d in docs]), np.array([d[2] for d in docs])
    present = np.zeros(int(numbers.max()) + 1, np.int64)
    links, root = np.zeros(len(docs), np.int64), np.arange(len(docs))
    for i in range(len(docs) - 1):
        own = numbers[starts[i] : starts[i] + sizes[i]]
        present[own] = 1
        shared = np.add.reduceat(present[numbers[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1])
        present[own] = 0
        # Both sides are whole numbers of 5-grams; the small term absorbs the rounding of the product.
        near = shared + 1e-9 >= similarity * (sizes[i] + sizes[i + 1 :] - shared)
        if across:
            near &= side[i + 1 :] != side[i]
        found = np.flatnonzero(near) + i + 1
        if len(found):
            links[i] += copies[found].sum()
            links[found] += copies[i]
            joined = np.unique(np.append(root[found], root[i]))
            root[np.isin(root, joined)] = joined[0]
    names = np.array([d[0] for d in docs])
    for i in np.flatnonzero(links):
        yield int(names[i]), int(links[i]), int(names[root[i]])


def exact_links(df: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Links inside each candidate component, compared exactly in blocks of about ``BLOCK`` classes.

    ``members`` holds ``node``, ``component`` and ``copies``. A component larger
    than a block is compared block against block, spread over many tasks.
    """
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = members.join(blocks, "component").select(
        F.col("node").alias("doc"), "component", "copies", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"), "blocks"
    )
    source = df.select(F.col("doc_id").cast("long").alias("doc"), "text").join(placed, "doc").select("doc", "component", "copies", "block", "blocks", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(5)):
                part = batch.slice(start, stop - start)
                sets = pa.array([s.tobytes() for s in _shingle_sets(part.column(5))], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:5], sets], names=["doc", "component", "copies", "block", "blocks", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, docs = None, []

        def links() -> pa.RecordBatch:
            found = list(compare_block(docs, similarity, unit[1] != unit[2])) if len(docs) > 1 else []
            columns = zip(*found, strict=True) if found else [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc", "links", "root"])

        for batch in batches:
            *keys, doc, side, copies = (batch.column(i).to_pylist() for i in range(6))
            for own, d, s, n, shingles in zip(zip(*keys, strict=True), doc, side, copies, batch.column(6), strict=True):
                if own != unit:
                    if docs:
                        yield links()
                    unit, docs = own, []
                docs.append((d, s, n, np.frombuffer(shingles.as_py(), np.uint64)))
        if docs:
            yield links()

    sets = source.mapInArrow(cut, "doc long, component long, copies long, block long, blocks long, shingles binary")
    units = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "doc", "block", "copies", "shingles"
    )
    dealt = units.repartition("component", "a", "b").sortWithinPartitions("component", "a", "b", "doc")
    return dealt.mapInArrow(compare, "doc long, links long, root long")


def near_duplicates(df: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Near-duplicate group of every document of ``df`` (``doc_id``, ``text``).

    Two documents are linked if their sets of word 5-grams (A-Z lower-cased)
    have at least this Jaccard similarity; a text of fewer than five words is
    one gram. Returns ``doc_id``, ``class_id`` (the smallest ``doc_id`` that
    chains of links reach), ``copy_id`` (the smallest with an equal set) and
    ``n_links``, the number of other documents it is linked to. Null and blank
    texts are linked to nothing. ``doc_id`` must be unique: a repeated row
    counts as another copy. An empty table gives no rows.
    """
    documents = stage(shingle_classes(df), "shingle-classes")
    grouped = documents.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("doc"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
    classes = stage(grouped, "classes")
    candidates = components(candidate_edges(classes, prefix_length(similarity), similarity))
    members = candidates.join(classes.select(F.col("doc").alias("node"), "copies"), "node")
    links = stage(exact_links(df, members, similarity), "exact-links")
    groups = components(links.select(F.col("doc").alias("src"), F.col("root").alias("dst")))
    counts = links.groupBy("doc").agg(F.sum("links").alias("links"))
    found = (
        classes.select("class", "doc", "copies")
        .join(counts, "doc", "left")
        .join(groups.select(F.col("node").alias("doc"), "component"), "doc", "left")
        .select("class", "doc", F.coalesce("component", "doc").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return documents.select("doc_id", "class").join(found, "class", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("doc", "doc_id").alias("copy_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents, at a similarity of 0.8 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
