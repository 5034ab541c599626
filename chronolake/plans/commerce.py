"""Business reports over the history and the logs: GMV, rankings and product counts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronolake.functions.temporal import valid_on
from chronolake.schemas import DIFF_MONEY, SUM_MONEY

CURRENT_VIEW = "v_gmv_current"

CURRENT_VIEW_COLUMNS = [
    "purchase_id",
    "buyer_id",
    "producer_id",
    "product_id",
    "subsidiary",
    "purchase_status",
    "order_date",
    "release_date",
    "purchase_total_value",
    "item_quantity",
    "purchase_value",
]


def paid(df: DataFrame) -> DataFrame:
    """Paid means a release date is set; the status is ignored, so refunds count."""
    return df.where(F.col("release_date").isNotNull())


def gmv_current(history: DataFrame) -> DataFrame:
    """Current, paid versions with ``valid_from`` as ``effective_since``."""
    return paid(history.where(F.col("is_current"))).select(
        *CURRENT_VIEW_COLUMNS, F.col("valid_from").alias("effective_since")
    )


def publish_current_view(spark: SparkSession, history: DataFrame, name: str = CURRENT_VIEW) -> DataFrame:
    """Register the current view under ``name`` and return it as read through the view."""
    gmv_current(history).createOrReplaceTempView(name)
    return spark.table(name)


def money_sum(column: str = "purchase_total_value") -> Column:
    """Exact decimal sum, NULLs ignored, NULL over nothing."""
    return F.sum(column).cast(SUM_MONEY)


def daily_gmv(versions: DataFrame) -> DataFrame:
    """GMV and distinct purchases per release date and subsidiary, newest date first.

    ``versions`` are paid versions, one per purchase (the current view or the
    versions valid on a date). Subsidiary groups are exact text; NULL is a group.
    """
    return (
        versions.groupBy(F.col("release_date").alias("gmv_date"), "subsidiary")
        .agg(money_sum().alias("gmv"), F.count_distinct("purchase_id").alias("qty_purchases"))
        .orderBy(F.col("gmv_date").desc_nulls_last(), F.col("subsidiary").asc_nulls_first())
    )


def buyer_repeat_rate(current: DataFrame) -> DataFrame:
    """Per release month, how many buyers there were and which share bought more than once.

    ``current`` has one row per paid purchase. Purchases without a buyer are left out.
    """
    month = F.trunc("release_date", "month").alias("month")
    buyers = current.where(F.col("buyer_id").isNotNull()).groupBy(month, "buyer_id").agg(F.count("*").alias("purchases"))
    repeats = F.count_if(F.col("purchases") > 1)
    return buyers.groupBy("month").agg(
        F.count("*").alias("buyers"), repeats.alias("repeat_buyers"), (repeats / F.count("*")).alias("repeat_rate")
    )


def gmv_of_states(states: dict[str, DataFrame], start: dt.date, end: dt.date) -> DataFrame:
    """Paid GMV of orders in ``[start, end]`` in each labelled purchase state."""
    parts = [
        paid(state.where(F.col("order_date").between(F.lit(start), F.lit(end))))
        .agg(money_sum().alias("gmv"))
        .select(F.lit(label).alias("momento"), "gmv")
        for label, state in states.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def gmv_restatement(history: DataFrame, day: dt.date) -> DataFrame:
    """Per order date: paid GMV known on ``day``, known now, and the difference."""
    known = valid_on(day)
    relevant = paid(history.where(known | F.col("is_current")))
    return relevant.groupBy("order_date").agg(
        F.sum(F.when(known, F.col("purchase_total_value"))).cast(SUM_MONEY).alias("gmv_as_of"),
        F.sum(F.when(F.col("is_current"), F.col("purchase_total_value"))).cast(SUM_MONEY).alias("gmv_now"),
    ).withColumn(
        "restated",
        (F.coalesce("gmv_now", F.lit(0)) - F.coalesce("gmv_as_of", F.lit(0))).cast(DIFF_MONEY),
    )


def paid_revenue_by_producer(purchases: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Paid revenue per producer for orders in ``[start, end)``; rows are summed as given."""
    kept = paid(purchases.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))))
    return kept.groupBy("producer_id").agg(money_sum().alias("total_value"))


def top_producers(purchases: DataFrame, start: dt.date, end: dt.date, k: int = 50) -> DataFrame:
    """The ``k`` producers with the most paid revenue; ties to the smaller id.

    ``orderBy`` + ``limit`` plans as a top-k (``TakeOrderedAndProject``), so no
    full sort happens.
    """
    return (
        paid_revenue_by_producer(purchases, start, end)
        .orderBy(F.col("total_value").desc_nulls_last(), F.col("producer_id").asc_nulls_last())
        .limit(k)
    )


def top_n_per_group(df: DataFrame, group: str, value: str, tie: str, n: int) -> DataFrame:
    """The ``n`` rows of each group with the largest ``value``; ties to the smaller ``tie``.

    Spark inserts a group limit before the shuffle, so each task forwards at
    most ``n`` rows per group.
    """
    ranked = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_last(), F.col(tie).asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(ranked)).where(F.col("_rn") <= n).drop("_rn")


def top_products_per_producer(purchases: DataFrame, items: DataFrame, n: int = 2) -> DataFrame:
    """Each producer's ``n`` best products by paid revenue over purchase-item pairs.

    Every pair of a paid purchase row and an item row with the same key counts
    the purchase's value once, so repeated item events multiply it. The pairs
    are never built: per item key, purchases are summed per producer and item
    rows counted per product, both map-side combined, and the two small
    aggregates are joined, giving each (producer, product) the exact sum of
    ``value x item rows``. A popular item therefore costs one row per producer
    and product, not one per pair.
    """
    key = ["prod_item_id", "prod_item_partition"]
    sold = (
        paid(purchases)
        .where(F.col("prod_item_id").isNotNull() & F.col("prod_item_partition").isNotNull())
        .groupBy(*key, "producer_id")
        .agg(F.sum("purchase_total_value").alias("_value"))
    )
    offered = (
        items.where(F.col("prod_item_id").isNotNull() & F.col("prod_item_partition").isNotNull())
        .groupBy(*key, "product_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    pairs = sold.join(offered, key).select(
        "producer_id", "product_id", (F.col("_value") * F.col("_rows")).alias("purchase_total_value")
    )
    return rank_products(pairs, n)


def rank_products(pairs: DataFrame, n: int = 2) -> DataFrame:
    """Group (producer, product) revenue and keep the top ``n`` products per producer."""
    revenue = pairs.groupBy("producer_id", "product_id").agg(money_sum().alias("total_revenue"))
    return top_n_per_group(revenue, "producer_id", "total_revenue", "product_id", n).orderBy(
        F.col("producer_id").asc_nulls_last(), F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()
    )


def top_products_from_state(state: DataFrame, n: int = 2) -> DataFrame:
    """Top products per producer over one enriched row per purchase with a matched item.

    ``state`` carries the ``_item_matched`` flag of :func:`join_state`.
    """
    matched = paid(state).where(F.col("_item_matched"))
    return rank_products(matched.select("producer_id", "product_id", "purchase_total_value"), n)


def distinct_products(items: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL product ids."""
    return items.agg(F.count_distinct("product_id").alias("distinct_products"))


def revenue_log_vs_snapshot(log_revenue: DataFrame, snapshot_revenue: DataFrame) -> DataFrame:
    """Per producer: revenue summed over the raw log, over one row per purchase, and the excess."""
    a = log_revenue.select(F.col("producer_id").alias("_a_id"), F.col("total_value").alias("log_total"))
    b = snapshot_revenue.select(F.col("producer_id").alias("_b_id"), F.col("total_value").alias("snapshot_total"))
    joined = a.join(b, a._a_id.eqNullSafe(b._b_id), "full")
    return joined.select(
        F.coalesce("_a_id", "_b_id").alias("producer_id"),
        "log_total",
        "snapshot_total",
        (F.coalesce("log_total", F.lit(0)) - F.coalesce("snapshot_total", F.lit(0))).cast(DIFF_MONEY).alias("excess"),
    )


def producer_restatement(history: DataFrame, day: dt.date) -> DataFrame:
    """Per producer: paid GMV as known on ``day``, as known now, and the restated difference."""
    known = valid_on(day)
    relevant = paid(history.where(known | F.col("is_current")))
    return relevant.groupBy("producer_id").agg(
        F.sum(F.when(known, F.col("purchase_total_value"))).cast(SUM_MONEY).alias("gmv_as_of"),
        F.sum(F.when(F.col("is_current"), F.col("purchase_total_value"))).cast(SUM_MONEY).alias("gmv_now"),
    ).withColumn(
        "restated",
        (F.coalesce("gmv_now", F.lit(0)) - F.coalesce("gmv_as_of", F.lit(0))).cast(DIFF_MONEY),
    )


def also_bought(view: DataFrame, k: int = 10) -> DataFrame:
    """For each product the ``k`` others that most of its buyers also bought.

    ``view`` has buyer_id and product_id, one row per purchase; ids below 1 and
    NULL are left out. Buying again adds nothing. Pairs are counted in the task
    that joins them before they are shuffled, and a buyer of very many products
    is split over several tasks by adaptive execution. Ties go to the smaller
    product.
    """
    bought = view.where("buyer_id >= 1 and product_id >= 1").select("buyer_id", "product_id").distinct()
    # The hash as a second key has both sides shuffled for the join itself, which lets it be split.
    own = bought.withColumn("_deal", F.xxhash64("buyer_id"))
    other = own.withColumnRenamed("product_id", "other_product_id")
    pairs = own.join(other, ["buyer_id", "_deal"]).where("product_id <> other_product_id")
    shared = pairs.groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("shared_buyers"))
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_buyers"), "other_product_id")
    return (
        shared.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .join(buyers, "product_id")
        .select("product_id", "rank", "other_product_id", "shared_buyers", "buyers", (F.col("shared_buyers") / F.col("buyers")).alias("share"))
    )
