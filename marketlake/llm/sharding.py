"""Even shards that keep linked documents together, by balanced label propagation.

Documents start in a shard drawn from their id. In every round each document
looks where most documents of its link groups are and asks to move there; a
shard admits as many as its quota leaves room for. Groups that would fill a
good part of a shard, or several, do not take part: they are laid out whole, one
after the other. At the end the documents, these groups first and the others
ordered by shard and link group, are cut into runs of equal length, so counts
differ by one at most and only groups at a cut are divided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.staging import stage

SHARDS = 16
ROUNDS = 4
ROOM = 1.25


def ranked(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``rank``, its place from 0 in the total ``order``, and ``total``, the row count.

    Rows are range-partitioned and counted by partition, so ranks inside a
    partition only need the counts before it: one small row a partition.
    """
    parted = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    parted = stage(parted, "ranked")
    counts = parted.groupBy("_part").agg(F.count("*").alias("n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = counts.select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"), F.sum("n").over(everything).alias("total"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return parted.withColumn("_place", inside - 1).join(F.broadcast(starts), "_part").withColumn("rank", F.col("_start") + F.col("_place")).drop("_part", "_place", "_start")


def _chance(*keys: Column | str) -> Column:
    """A repeatable draw from [0, 1) for the given keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) / float(1 << 30)


def propagate(links: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Shard of every document of ``links`` (``doc``, ``link``) after label propagation.

    Only one row a shard reaches the driver in a round.
    """
    labels = stage(links.select("doc").distinct().withColumn("shard", F.pmod(F.xxhash64("doc"), F.lit(shards)).cast("int")), "shard-labels")
    for turn in range(rounds):
        placed = links.join(labels, "doc")
        votes = placed.groupBy("link", "shard").agg(F.count("*").alias("n"))
        best = votes.groupBy("link").agg(F.max(F.struct("n", "shard")).alias("best"), F.sum("n").alias("size")).where("size > 1")
        wishes = links.join(best, "link").groupBy("doc").agg(F.max(F.struct("best.n", "best.shard", "link", "size")).alias("wish"))
        wanted = stage(labels.join(wishes, "doc", "left").select("doc", "shard", F.coalesce("wish.shard", "shard").alias("next"), "wish.link", "wish.size"), "shard-wishes")
        moving = F.col("next") != F.col("shard")
        stays = {r.shard: r.n for r in wanted.where(~moving).groupBy("shard").agg(F.count("*").alias("n")).collect()}
        asks = {r.next: r.n for r in wanted.where(moving).groupBy("next").agg(F.count("*").alias("n")).collect()}
        if not asks:
            break
        quota = ROOM * (sum(stays.values()) + sum(asks.values())) / shards
        admitted = F.lit(0.0)
        for shard, n in asks.items():
            admitted = F.when(F.col("next") == shard, min(1.0, max(0.0, quota - stays.get(shard, 0)) / n)).otherwise(admitted)
        # Groups move as a whole unless they would fill a good part of a shard.
        draw = F.when(F.col("size") > quota / 4, _chance("doc", F.lit(turn))).otherwise(_chance("link", F.lit(turn)))
        labels = stage(wanted.select("doc", F.when(moving & (draw < admitted), F.col("next")).otherwise(F.col("shard")).alias("shard")), "shard-labels")
    return labels


def assign_shards(df: DataFrame, link: Column, shards: int = SHARDS) -> DataFrame:
    """Put the rows of ``df`` (``doc_id``, ``text``) into shards of equal row counts.

    Rows with an equal, non-null ``link`` are linked. Returns ``doc_id``,
    ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard`` and
    ``slot``, the row's place in its shard from 0. Null texts count as empty.
    Repeated rows are placed as often as they occur; an empty table gives no
    rows.
    """
    data = F.coalesce("text", F.lit(""))
    documents = stage(
        df.select(F.col("doc_id").cast("long"), (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data.cast("binary")).alias("text_crc32"), link.alias("link")),
        "shard-documents",
    )
    # Fewer than four groups a shard can be this large.
    sizes = documents.where("link is not null").groupBy("link").agg(F.count("*").alias("n"))
    large = stage(sizes.where(F.col("n") * 4 * shards > documents.count()).select("link", F.lit(True).alias("large")), "large-groups")
    documents = documents.join(F.broadcast(large), "link", "left")
    labels = propagate(documents.where("link is not null and large is null").select(F.col("doc_id").alias("doc"), "link"), shards)
    label = F.when(F.col("large"), -1).otherwise(F.coalesce("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")))
    placed = documents.join(labels, documents.doc_id == labels.doc, "left").select("doc_id", "size", "text_crc32", "link", label.alias("label"))
    in_order = ranked(placed, "label", "link", "doc_id")
    shard = F.expr(f"rank * {shards} div total").cast("int")
    return in_order.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.expr(f"(shard * total + {shards - 1}) div {shards}")).cast("long").alias("slot")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents out to 16 shards of equal row counts; equal texts are linked."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    shards = assign_shards(documents, F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
