"""Every user's total spend while users, products and purchases all keep arriving.

A total is ``stored documents of the user x sum over lines of quantity x prices of
the product``, so each new document of any of the three kinds may change totals of
the past. Nothing is computed anew for that. With lines ``L`` and prices ``P`` known
and ``dL`` and ``dP`` new, the sum over all pairs grows by::

    dL x (P + dP)  +  L x dP

Both parts join only what a batch brought with what is stored. Quantities, prices
and copies are kept as sums by day, and a pair counts from the later of its two
days, so the totals at every midnight come out the same in whatever order and in
whatever batches the documents arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.ids import id_seconds
from marketlake.operators.spend import MONEY, PLATINUM_THRESHOLD
from marketlake.sinks.sums import SummedTable

DAY = 86400
TRIGGER_INTERVAL = "5 minutes"


class LiveSpend:
    """The stored sums under ``root`` and the totals that follow from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.copies = SummedTable(spark, f"{root}/users", "user_id long, day long, copies long", ["user_id", "day"])
        self.prices = SummedTable(spark, f"{root}/prices", f"product_id long, day long, price {MONEY}, docs long", ["product_id", "day"])
        self.lines = SummedTable(
            spark, f"{root}/lines", "product_id long, user_id long, day long, quantity long, lines long", ["product_id", "user_id", "day"]
        )
        self.values = SummedTable(spark, f"{root}/values", f"user_id long, day long, value {MONEY}, pairs long", ["user_id", "day"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            one = F.lit(1).cast("long")
            self.copies.add(batch.where("kind = 'user' and user_id is not null").select("user_id", "day", one.alias("copies")), batch_id)
            self.prices.add(batch.where("kind = 'product'").select("product_id", "day", F.col("price").cast(MONEY), one.alias("docs")), batch_id)
            sold = batch.where("kind = 'line' and user_id is not null")
            self.lines.add(sold.select("product_id", "user_id", "day", F.col("quantity").cast("long"), one.alias("lines")), batch_id)
        finally:
            batch.unpersist()
        new = _pairs(self.lines.load(batch_id), self.prices.read(batch_id + 1))
        repriced = _pairs(self.lines.read(batch_id), self.prices.load(batch_id))
        self.values.add(new.unionByName(repriced), batch_id)

    def changes(self) -> DataFrame:
        """``user_id``, ``day`` and exact ``total`` at the end of each day on which the total
        changed or the user's first line met its user and product."""
        known = self.values.read().withColumn("copies", F.lit(0).cast("long")).unionByName(
            self.copies.read().select("user_id", "day", F.lit(None).cast(MONEY).alias("value"), F.lit(0).cast("long").alias("pairs"), "copies")
        )
        daily = known.groupBy("user_id", "day").agg(F.sum("value").cast(MONEY).alias("value"), F.sum("pairs").alias("pairs"), F.sum("copies").alias("copies"))
        by_day = Window.partitionBy("user_id").orderBy("day")
        so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
        value, pairs, copies = (F.sum(c).over(so_far) for c in ("value", "pairs", "copies"))
        total = (F.coalesce(value, F.lit(0)).cast(MONEY) * copies.cast("decimal(20,0)")).cast(MONEY)
        totals = daily.select("user_id", "day", F.when((pairs > 0) & (copies > 0), total).alias("total")).where("total is not null")
        return totals.withColumn("before", F.lag("total").over(by_day)).where("before is null or before != total").drop("before")

    def totals(self) -> DataFrame:
        """The current total of every user, as the batch job computes it over all documents so far."""
        value = self.values.read().groupBy("user_id").agg(F.sum("value").cast(MONEY).alias("value"))
        copies = self.copies.read().groupBy("user_id").agg(F.sum("copies").cast("decimal(20,0)").alias("copies"))
        total = (F.coalesce("value", F.lit(0)).cast(MONEY) * F.col("copies")).cast(MONEY)
        return value.join(copies, "user_id").select("user_id", total.cast("double").alias("total_purchase_value"))


def _pairs(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Value and number of all pairs of a line and a price of its product, by user and the later day."""
    prices = prices.select(F.col("product_id").alias("priced_id"), F.col("day").alias("priced_day"), "price", "docs")
    joined = lines.join(prices, F.col("product_id").eqNullSafe(F.col("priced_id")))
    value = F.col("quantity").cast("decimal(18,0)") * F.col("price").cast("decimal(20,2)")
    return joined.select("user_id", F.greatest("day", "priced_day").alias("day"), value.cast(MONEY).alias("value"), (F.col("lines") * F.col("docs")).alias("pairs"))


def start_live_spend(
    users: DataFrame, products: DataFrame, lines: DataFrame, root: str, trigger: str | None = TRIGGER_INTERVAL
) -> tuple[StreamingQuery, LiveSpend]:
    """Keep totals under ``root`` up to date with three streams of documents.

    Documents without a time in their id are left out. With ``trigger`` None the
    query ends once it has read everything there is.
    """
    s = id_seconds("_id")

    def timed(docs: DataFrame, kind: str, *columns: str) -> DataFrame:
        every = {"user_id": "long", "product_id": "long", "quantity": "int", "price": "decimal(18,2)"}
        return docs.where(s.isNotNull()).select(
            F.lit(kind).alias("kind"),
            F.floor(s / DAY).cast("long").alias("day"),
            *((F.col(c) if c in columns else F.lit(None)).cast(t).alias(c) for c, t in every.items()),
        )

    documents = timed(users, "user", "user_id").unionByName(timed(products, "product", "product_id", "price"))
    documents = documents.unionByName(timed(lines, "line", "user_id", "product_id", "quantity"))
    table = LiveSpend(lines.sparkSession, root)
    writer = documents.writeStream.foreachBatch(table).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start(), table


def spend_at_midnights(table: LiveSpend, threshold=PLATINUM_THRESHOLD) -> DataFrame:
    """The totals at each midnight (UTC) that differ from those at the midnight before."""
    return table.changes().select(
        F.timestamp_seconds((F.col("day") + 1) * DAY).alias("as_of"),
        "user_id",
        F.col("total").cast("double").alias("total_purchase_value"),
        (F.col("total") >= F.lit(threshold)).alias("is_platinum"),
    )
