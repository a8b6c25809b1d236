"""CSV export and import that round-trips any text, and ordered exports.

CSV follows RFC 4180: every field quoted when needed with quotes doubled, a
header row and no index column. Writer and reader keep leading and trailing
blanks, read multi-line values, tell a null (empty unquoted field) from an
empty string (``""``), and never turn text such as ``NA`` into a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.session import fresh_dir

# A quoted empty field is read as this marker and then turned back into the
# empty string, so that it is not confused with the unquoted empty null field.
EMPTY_MARK = "\u0000empty\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

ROWS_PER_FILE = 500_000

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "multiLine": "true",
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


#: Texts that files from other tools write for a missing value.
MISSING_TEXTS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

TYPE_PATTERNS = {
    "bigint": r"^-?[0-9]+$",
    "double": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$",
}


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the session's work folder and read back."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV part files.

    Files with multi-line values are read whole, each by one task, so their rows are limited.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema."""
    df = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.typeName() == "string"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_texts(spark: SparkSession, path: str, null_values: tuple[str, ...] = MISSING_TEXTS) -> DataFrame:
    """CSV with a header as text columns; empty fields and ``null_values`` are null."""
    df = spark.read.options(**{**READ_OPTIONS, "emptyValue": ""}).csv(path)
    missing = ["", *null_values]
    return df.select(*[F.when(~F.col(f"`{c}`").isin(missing), F.col(f"`{c}`")).alias(c) for c in df.columns])


def infer_types(texts: DataFrame) -> DataFrame:
    """One row per column of ``texts``: ``column_name``, ``column_pos``, ``inferred_type``,
    ``null_count`` and ``row_count``.

    The type is the first of bigint, double and timestamp that fits every
    value of the column, else string. All columns are judged in one pass.
    """

    def fits(c: str) -> list:
        value = F.col(f"`{c}`")
        return [
            F.coalesce(F.bool_and(F.when(value.isNotNull(), value.rlike(pattern) & value.try_cast(kind).isNotNull())), F.lit(False)).alias(kind)
            for kind, pattern in TYPE_PATTERNS.items()
        ]

    columns = [
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("column_pos"), *fits(c), F.count_if(F.col(f"`{c}`").isNull()).alias("null_count"))
        for i, c in enumerate(texts.columns)
    ]
    found = texts.agg(F.array(*columns).alias("c"), F.count(F.lit(1)).alias("row_count")).select(F.explode("c").alias("c"), "row_count")
    kind = F.when(F.col("c.bigint"), "bigint").when(F.col("c.double"), "double").when(F.col("c.timestamp"), "timestamp").otherwise("string")
    return found.select("c.column_name", "c.column_pos", kind.alias("inferred_type"), "c.null_count", "row_count")


def read_untyped_csv(spark: SparkSession, path: str, null_values: tuple[str, ...] = MISSING_TEXTS) -> tuple[DataFrame, DataFrame]:
    """CSV with a header but no declared schema: the typed table, and what :func:`infer_types` found."""
    texts = read_texts(spark, path, null_values)
    types = staged(infer_types(texts), "csv-types")
    kinds = {r.column_name: r.inferred_type for r in types.collect()}
    return texts.select(*[F.col(f"`{c}`").cast(kinds[c]).alias(c) for c in texts.columns]), types


def write_ordered(df: DataFrame, path: str, keys: list[str]) -> None:
    """Write ``df`` as Parquet in ascending key order: a global range-
    partitioned sort, so part ``i`` holds keys before part ``i + 1`` and each
    part is sorted; reading the parts in name order gives the key order."""
    df.orderBy(*keys).write.mode("overwrite").parquet(path)


def read_with_position(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Read an ordered export back with each row's 0-based position.

    Positions are a running count over (part file, row in file): per-file
    counts are aggregated (one row per file) and their prefix sums give each
    file's first position, so no task holds more than one file.
    """
    df = spark.read.parquet(path).withColumn("_file", F.input_file_name())
    from pyspark.sql import Window

    in_file = Window.partitionBy("_file").orderBy(*keys)
    numbered = df.withColumn("_row", F.row_number().over(in_file) - 1)
    sizes = numbered.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_file", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (
        numbered.join(offsets, "_file")
        .select((F.col("_offset") + F.col("_row")).cast("long").alias("row_pos"), *[c for c in df.columns if c != "_file"])
    )
