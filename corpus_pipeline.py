"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept and returns the
ones that it keeps, with the columns of ``documents``; the last returns the
packed pieces. Every result is written as Parquet and read again, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.lines import drop_repeated_lines
from marketlake.llm.near_duplicates import near_duplicates
from marketlake.llm.packing import pack, read_tokenizer
from marketlake.llm.quality import judge
from marketlake.llm.secrets import mask, scan
from marketlake.llm.staging import stage


def _resized(df: DataFrame) -> DataFrame:
    """``df`` with ``n_chars`` brought up to date after a change of ``text``."""
    return df.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in df.columns else df


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    verdicts = judge(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share, but for their first document.

    A document that loses all its words this way is dropped.
    """
    rest = drop_repeated_lines(docs, keep_first=True)
    emptied = (F.col("n_dropped") > 0) & ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return _resized(rest.where(~emptied).select(docs.columns))


def near_duplicate_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    kept = near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in all texts."""
    return _resized(mask(docs, scan(docs, F.col("source"))))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack(docs, read_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicate_join),
    ("secret scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
