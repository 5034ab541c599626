"""Repeatable fake change logs, generated as column expressions over ``spark.range``.

Every random choice is a hash of ``(seed, field, id)``, so the rows depend only
on the parameters and the seed, never on partitioning or the number of
executors, and any size is generated in parallel without a driver loop.
Choices that depend on other tables (a producer's catalogue, a purchase's
item) are equi-joins on drawn indexes, never cross joins.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronolake.schemas import MONEY, PRODUCT_ITEM, PURCHASE, PURCHASE_EXTRA_INFO

# Final statuses, and the status events each one goes through, in order.
STATUSES = ["INICIADA", "APROVADA", "CANCELADA", "REEMBOLSADA"]
LIFECYCLES = {
    "INICIADA": ["INICIADA"],
    "APROVADA": ["INICIADA", "APROVADA"],
    "CANCELADA": ["INICIADA", "CANCELADA"],
    "REEMBOLSADA": ["INICIADA", "APROVADA", "REEMBOLSADA"],
}
# Statuses whose events carry the release date.
PAID_STATUSES = ["APROVADA", "REEMBOLSADA"]
# Weights of a release 0, 1, 2, 3, 4 and 5 days after the order.
RELEASE_LAG_WEIGHTS = [80, 10, 5, 2, 2, 1]
SUBSIDIARIES = ["nacional", "internacional"]

ITEM_START = dt.datetime(2020, 1, 1)
ITEM_END = dt.datetime(2023, 1, 1)
ORDER_START = dt.date(2021, 1, 1)
ORDER_END = dt.date(2021, 12, 13)
MAX_BUYER = 999_999
PARTITIONS = 11
PRODUCTS = 20
# Parts in which the items of one product are numbered.
ITEM_PARTS = 512
MAX_QUANTITY = 10
MIN_PRICE_CENTS, MAX_PRICE_CENTS = 100, 250_000
GAP_HOURS = (12, 72)


def draw(seed: int, field: str, *ids: Column | str, n: int | Column) -> Column:
    """A value in ``[0, n)`` from a hash of the seed, the field name and the ids."""
    parts = [F.lit(seed), F.lit(field), *[F.col(i) if isinstance(i, str) else i for i in ids]]
    bound = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(F.xxhash64(*parts), bound.cast("long"))


def _ntz(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def product_items(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``n`` items, one event each: ids 1..n and uniformly drawn attributes."""
    span_minutes = int((ITEM_END - ITEM_START).total_seconds() // 60)
    base = spark.range(1, n + 1).withColumnRenamed("id", "prod_item_id")
    cents = MIN_PRICE_CENTS + draw(seed, "price", "prod_item_id", n=MAX_PRICE_CENTS - MIN_PRICE_CENTS + 1)
    ts = F.timestamp_add("MINUTE", draw(seed, "time", "prod_item_id", n=span_minutes), _ntz(ITEM_START))
    out = base.select(
        F.col("prod_item_id").cast("long"),
        draw(seed, "partition", "prod_item_id", n=PARTITIONS).alias("prod_item_partition"),
        (1 + draw(seed, "product", "prod_item_id", n=PRODUCTS)).alias("product_id"),
        (1 + draw(seed, "quantity", "prod_item_id", n=MAX_QUANTITY)).alias("item_quantity"),
        (cents.cast("decimal(20,0)") / 100).cast(MONEY).alias("purchase_value"),
        ts.alias("transaction_datetime"),
    ).withColumn("transaction_date", F.to_date("transaction_datetime"))
    return out.select(*PRODUCT_ITEM.fieldNames())


def producer_catalogues(items: DataFrame, producers: int, seed: int) -> DataFrame:
    """Each producer 1..``producers`` gets 3 to 5 distinct products present in ``items``, one item each.

    Products are indexed 0..D-1. A producer takes ``k`` of them as
    ``(start + j * step) mod D`` for ``j < k`` with ``step`` coprime to D, which
    gives ``k`` distinct products without pairing producers with every product.
    Raises when fewer than three distinct products exist.
    """
    spark = items.sparkSession
    products = items.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    d = products.count()
    if d < 3:
        raise ValueError(f"a catalogue needs at least 3 distinct products, found {d}")
    steps = [s for s in range(1, d + 1) if math.gcd(s, d) == 1]
    indexed = products.withColumn("_idx", F.row_number().over(Window.orderBy("product_id")) - 1)
    k_max = min(5, d)
    base = spark.range(1, producers + 1).withColumnRenamed("id", "producer_id")
    k = F.least(F.lit(3) + draw(seed, "catalogue_size", "producer_id", n=3), F.lit(k_max))
    start = draw(seed, "catalogue_start", "producer_id", n=d)
    step = F.element_at(F.array(*[F.lit(s) for s in steps]), (draw(seed, "catalogue_step", "producer_id", n=len(steps)) + 1).cast("int"))
    slots = base.select(
        "producer_id",
        F.posexplode(F.array_repeat(F.lit(0), k.cast("int"))).alias("_j", "_unused"),
        start.alias("_start"),
        step.alias("_step"),
    ).select("producer_id", F.pmod(F.col("_start") + F.col("_j") * F.col("_step"), F.lit(d)).alias("_idx"))
    chosen = slots.join(indexed, "_idx").select("producer_id", "product_id")

    # There are few products, so their items are numbered in parts: the number
    # within the part, after the items of the product's earlier parts.
    in_part = Window.partitionBy("product_id", "_part").orderBy("prod_item_id", "prod_item_partition")
    candidates = items.where(F.col("product_id").isNotNull()).select(
        "product_id", "prod_item_id", "prod_item_partition", "item_quantity", "purchase_value"
    ).withColumn("_part", F.pmod(F.xxhash64("prod_item_id", "prod_item_partition"), F.lit(ITEM_PARTS)))
    earlier = Window.partitionBy("product_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = candidates.groupBy("product_id", "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "product_id", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    candidates = candidates.withColumn("_at", F.row_number().over(in_part) - 1).join(parts, ["product_id", "_part"])
    candidates = candidates.withColumn("_pick", F.col("_before") + F.col("_at"))
    counts = candidates.groupBy("product_id").agg(F.count(F.lit(1)).alias("_c"))
    picked = chosen.join(counts, "product_id").withColumn(
        "_pick", draw(seed, "catalogue_item", "producer_id", "product_id", n=F.col("_c"))
    )
    return picked.join(candidates, ["product_id", "_pick"]).select(
        "producer_id", "product_id", "prod_item_id", "prod_item_partition", "item_quantity", "purchase_value"
    )


def _release_lag(seed: int) -> Column:
    roll = draw(seed, "release_lag", "purchase_id", n=sum(RELEASE_LAG_WEIGHTS))
    lag, cumulative = None, 0
    for days, weight in enumerate(RELEASE_LAG_WEIGHTS):
        cumulative += weight
        lag = F.when(roll < cumulative, days) if lag is None else lag.when(roll < cumulative, days)
    return lag.otherwise(len(RELEASE_LAG_WEIGHTS) - 1)


def purchases(spark: SparkSession, n: int, catalogues: DataFrame, producers: int, seed: int) -> DataFrame:
    """``n`` purchases, each of an item from a uniformly drawn producer's catalogue."""
    by_producer = Window.partitionBy("producer_id").orderBy("product_id")
    slots = catalogues.withColumn("_slot", F.row_number().over(by_producer) - 1)
    sizes = catalogues.groupBy("producer_id").agg(F.count(F.lit(1)).alias("_k"))
    order_days = (ORDER_END - ORDER_START).days + 1
    base = spark.range(1, n + 1).withColumnRenamed("id", "purchase_id").select(
        F.col("purchase_id").cast("long"),
        (1 + draw(seed, "producer", "purchase_id", n=producers)).alias("producer_id"),
    )
    with_slot = base.join(sizes, "producer_id").withColumn("_slot", draw(seed, "item", "purchase_id", n=F.col("_k")))
    chosen = with_slot.join(slots, ["producer_id", "_slot"])
    order_date = F.date_add(F.lit(ORDER_START), draw(seed, "order_date", "purchase_id", n=order_days).cast("int"))
    status = F.element_at(F.array(*[F.lit(s) for s in STATUSES]), (draw(seed, "status", "purchase_id", n=4) + 1).cast("int"))
    out = chosen.select(
        "purchase_id",
        draw(seed, "purchase_partition", "purchase_id", n=PARTITIONS).alias("purchase_partition"),
        (1 + draw(seed, "buyer", "purchase_id", n=MAX_BUYER)).alias("buyer_id"),
        "prod_item_id",
        "prod_item_partition",
        order_date.alias("order_date"),
        "producer_id",
        (F.col("purchase_value") * F.col("item_quantity")).cast(MONEY).alias("purchase_total_value"),
        status.alias("purchase_status"),
        _release_lag(seed).alias("_lag"),
        draw(seed, "minute", "purchase_id", n=24 * 60).alias("_minute"),
    )
    out = out.withColumn(
        "release_date",
        F.when(F.col("purchase_status") != "CANCELADA", F.date_add("order_date", F.col("_lag").cast("int"))),
    ).withColumn(
        "transaction_datetime",
        F.timestamp_add("MINUTE", F.col("_minute"), F.col("order_date").cast("timestamp_ntz")),
    ).withColumn("transaction_date", F.to_date("transaction_datetime"))
    return out.select(*PURCHASE.fieldNames())


def status_events(purchases_df: DataFrame, seed: int) -> DataFrame:
    """Expand each purchase into its lifecycle events, 12 to 72 whole hours apart."""
    flows = F.create_map(
        *[x for status, flow in LIFECYCLES.items() for x in (F.lit(status), F.array(*[F.lit(s) for s in flow]))]
    )
    lo, hi = GAP_HOURS
    exploded = purchases_df.select(
        "*", F.posexplode(F.element_at(flows, F.col("purchase_status"))).alias("_pos", "_event")
    )
    hours = F.when(
        F.col("_pos") > 0,
        F.aggregate(
            F.sequence(F.lit(1), F.col("_pos")),
            F.lit(0).cast("long"),
            lambda acc, i: acc + lo + F.pmod(F.xxhash64(F.lit(seed), F.lit("gap"), F.col("purchase_id"), i), F.lit(hi - lo + 1)),
        ),
    ).otherwise(F.lit(0).cast("long"))
    ts = F.timestamp_add("HOUR", hours, F.col("transaction_datetime"))
    out = exploded.select(
        "purchase_id",
        "purchase_partition",
        "buyer_id",
        "prod_item_id",
        "prod_item_partition",
        "order_date",
        F.when(F.col("_event").isin(PAID_STATUSES), F.col("release_date")).alias("release_date"),
        "producer_id",
        "purchase_total_value",
        F.col("_event").alias("purchase_status"),
        ts.alias("transaction_datetime"),
    ).withColumn("transaction_date", F.to_date("transaction_datetime"))
    return out.select(*PURCHASE.fieldNames())


def extra_info(purchases_df: DataFrame, seed: int) -> DataFrame:
    """One subsidiary event per purchase, 0 to 4 days after the order."""
    offset = draw(seed, "extra_time", "purchase_id", n=5 * 24 * 60)
    subsidiary = F.element_at(F.array(*[F.lit(s) for s in SUBSIDIARIES]), (draw(seed, "subsidiary", "purchase_id", n=2) + 1).cast("int"))
    out = purchases_df.select(
        "purchase_id",
        "purchase_partition",
        subsidiary.alias("subsidiary"),
        F.timestamp_add("MINUTE", offset, F.col("order_date").cast("timestamp_ntz")).alias("transaction_datetime"),
    ).withColumn("transaction_date", F.to_date("transaction_datetime"))
    return out.select(*PURCHASE_EXTRA_INFO.fieldNames())
