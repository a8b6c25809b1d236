"""Reading the document collections and the API response log.

A collection is an append-only set of Parquet files (one file or a folder of
part files) whose rows are documents. Reads select columns by name, so Catalyst
prunes the scan to what a job uses, and an id-time predicate is expressed as a
string range on ``_id`` so it reaches the Parquet reader as ``PushedFilters``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.ids import IdWindow
from marketlake.schemas import COLLECTION_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a named table of a data folder, keeping its declared columns.

    Extra stored columns pass through; declared ones come first in declared
    order so downstream code can rely on names and types.
    """
    df = spark.read.format(fmt).load(table_path(data_dir, name))
    schema = COLLECTION_SCHEMAS.get(name)
    if schema is None:
        return df
    declared = [f.name for f in schema.fields if f.name in df.columns]
    rest = [c for c in df.columns if c not in declared]
    return df.select(*declared, *rest)


def read_collection(
    spark: SparkSession,
    path: str,
    window: IdWindow | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a document collection, optionally under an id-time window.

    With a window, only documents whose well-formed ``_id`` carries a time in
    ``[window.lo, window.hi]`` are returned; the range part of the predicate is
    pushed to the scan. ``fmt`` and ``options`` select any Spark source, e.g. a
    document-store connector, JSON files, or Parquet with ``mergeSchema`` so the
    columns are the union of all document keys.
    """
    reader = spark.read.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load(path)
    if window is not None:
        df = df.where(window.contains("_id"))
    return df
