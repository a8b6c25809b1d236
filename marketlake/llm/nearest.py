"""Exact nearest vectors by inner product, with columnar blocks.

Vectors are stored in blocks, one array a dimension, in the smallest integer type
that holds them. A group of query blocks meets a chunk of candidate blocks in one
task. It scores a block at a time by a matrix product and keeps only candidates
that reach a query's current k-th score, so a chunk returns ``k`` rows a query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.staging import stage

CANDIDATES = 5000
QUERIES = 512
# What one task holds of the candidates and of the queries.
CHUNK_BYTES = 128 << 20
GROUP_BYTES = 16 << 20
# Largest numbers up to which sums of integers are exact.
EXACT = {np.float32: float(1 << 24), np.float64: float(1 << 53)}


def _blocks(df: DataFrame, size: int) -> DataFrame:
    """Pack (vec_id, v) rows into blocks of vectors stored dimension by dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), size):
                ids, rows = batch.slice(start, size).columns
                lengths = rows.value_lengths().to_numpy(zero_copy_only=False)
                matrix = np.zeros((len(rows), lengths.max()), "<i8")
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
                low, high = matrix.min(initial=0), matrix.max(initial=0)
                kind = next(t for t in ("<i1", "<i2", "<i4", "<i8") if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
                columns = [[block], [ids.to_numpy().astype("<i8").tobytes()], [matrix.T.astype(kind).tobytes()], [kind]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", "ids", "vectors", "kind"])
                block += 1

    return df.select("vec_id", "v").mapInArrow(run, "block long, ids binary, vectors binary, kind string")


def _unpacked(blocks: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors (a row for each dimension) and ids of every block."""
    for ids, vectors, kind in zip(blocks["ids"], blocks["vectors"], blocks["kind"], strict=True):
        numbers = np.frombuffer(ids.as_buffer(), "<i8")
        yield np.frombuffer(vectors.as_buffer(), kind.as_py()).reshape(-1, len(numbers)), numbers


def _longest(x: np.ndarray) -> float:
    return float(np.sqrt((x.astype(np.float64) ** 2).sum(axis=0).max(initial=0)))


def best_in_blocks(
    queries: np.ndarray, query_ids: np.ndarray, blocks: Iterable[tuple[np.ndarray, np.ndarray]], k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` candidates of each query: its column in ``queries``, their ids and scores.

    Matrices have a row for each dimension. Ties go to the smaller id; the
    query's own id is never returned.
    """
    columns, found, scores = (np.empty(0, np.int64) for _ in range(3))
    lowest = np.iinfo(np.int64).min
    # Score and id of each query's k-th candidate so far.
    floor, floor_id = np.full((2, len(query_ids)), lowest)
    length = _longest(queries)
    for vectors, ids in blocks:
        width = min(len(queries), len(vectors))
        # No partial sum of a product exceeds the product of both lengths.
        largest = max(length, 1.0) * max(_longest(vectors), 1.0) * (1 + 1e-9)
        number = next((t for t, limit in EXACT.items() if largest < limit), np.int64)
        score = queries[:width].T.astype(number) @ vectors[:width].astype(number)
        reached = floor.astype(number)
        if (floor == lowest).any():
            # With the copies of one id besides k candidates, k are left when a query meets itself.
            least = len(ids) - k - np.unique(ids, return_counts=True)[1].max()
            if least > 0:
                reached = np.maximum(reached, np.partition(score, least, axis=1)[:, least])
        at, candidate = np.nonzero(score >= reached[:, None])
        other = (ids[candidate] != query_ids[at]) & ((score[at, candidate] > floor[at]) | (ids[candidate] < floor_id[at]) | (floor[at] == lowest))
        at, candidate = at[other], candidate[other]
        if not len(at):
            continue
        columns = np.concatenate([columns, at])
        found = np.concatenate([found, ids[candidate]])
        scores = np.concatenate([scores, score[at, candidate].astype(np.int64)])
        order = np.lexsort((found, -scores, columns))
        columns, found, scores = columns[order], found[order], scores[order]
        first = np.searchsorted(columns, np.arange(len(query_ids)))
        place = np.arange(len(columns)) - first[columns]
        last = place == k - 1
        floor[columns[last]], floor_id[columns[last]] = scores[last], found[last]
        columns, found, scores = columns[place < k], found[place < k], scores[place < k]
    return columns, found, scores


def best_in_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its id and the ids and scores of its best ``k`` candidates in one block."""
    columns, found, scores = best_in_blocks(queries, query_ids, [(vectors, ids)], k)
    for i, query in enumerate(query_ids):
        yield int(query), found[columns == i], scores[columns == i]


def nearest(df: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows.

    ``df`` holds ``vec_id`` and ``v``, an array of integers; missing dimensions
    of a shorter vector count as 0. Rows with a null vector or a null component
    take no part. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``. An empty table gives no rows; a
    repeated ``vec_id`` counts as one more candidate, and as a query its rows share
    one list. Every group of queries meets every chunk of candidates, and both have
    a bounded size, so no task holds more than one of each.
    """
    usable = df.where(F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull())).select(F.col("vec_id").cast("long"), F.col("v").cast("array<long>").alias("v"), is_query.alias("q"))
    cores = df.sparkSession.sparkContext.defaultParallelism
    candidates = stage(_blocks(usable, CANDIDATES), "candidate-blocks")
    queries = stage(_blocks(usable.where("q").coalesce(max(1, cores // 2)), QUERIES), "query-blocks")
    size = F.coalesce(F.sum(F.length("vectors")), F.lit(0)).alias("size")
    chunks = 1 + candidates.agg(size).first().size // CHUNK_BYTES
    sent = queries.agg(size, F.count(F.lit(1)).alias("n")).first()
    groups = max(1 + sent.size // GROUP_BYTES, min(sent.n, ceil(2 * cores / chunks)))

    def dealt(blocks: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Each block in one of ``parts``, once for each of the ``others``."""
        visits = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return blocks.withColumn(own, F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int")).select("*", visits)

    def run(asked: pa.Table, offered: pa.Table) -> pa.Table:
        parts = [np.empty((3, 0), np.int64)]
        for vectors, query_ids in _unpacked(asked):
            columns, found, scores = best_in_blocks(vectors, query_ids, _unpacked(offered), k)
            parts.append(np.stack([query_ids[columns], found, scores]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(parts, axis=1), strict=True)))

    meeting = ("query_group", "chunk")
    asked = dealt(queries, "query_group", groups, "chunk", chunks).groupBy(*meeting)
    offered = dealt(candidates, "chunk", chunks, "query_group", groups).groupBy(*meeting)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    scored = asked.cogroup(offered).applyInArrow(run, "query_id long, vec_id long, score long")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding, by integer inner product.

    Each component becomes ``floor(64 * x)``.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return nearest(embeddings.where(finite).select("vec_id", whole.alias("v")), F.col("vec_id") % 20 == 0)
