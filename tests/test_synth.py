"""The generator: ranges, lifecycles, catalogues, and independence from layout."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chronolake.operators import quality
from chronolake.sources.tables import read_table
from chronolake.synth import generate as G


def test_items_ranges_and_repeatability(spark):
    items = G.product_items(spark, 1000, 7)
    stats = items.agg(
        F.count("*"), F.count_distinct("prod_item_id"), F.min("prod_item_partition"), F.max("prod_item_partition"),
        F.min("product_id"), F.max("product_id"), F.min("item_quantity"), F.max("item_quantity"),
        F.min("purchase_value"), F.max("purchase_value"), F.min("transaction_datetime"), F.max("transaction_datetime"),
    ).first()
    assert stats[0] == stats[1] == 1000
    assert (stats[2], stats[3], stats[4], stats[5], stats[6], stats[7]) == (0, 10, 1, 20, 1, 10)
    assert 1 <= stats[8] and stats[9] <= 2500
    assert dt.datetime(2020, 1, 1) <= stats[10] and stats[11] < dt.datetime(2023, 1, 1)
    a = sorted(map(tuple, G.product_items(spark, 1000, 7).repartition(5).collect()))
    assert a == sorted(map(tuple, items.collect()))
    assert a != sorted(map(tuple, G.product_items(spark, 1000, 8).collect()))


def test_catalogues_have_three_to_five_distinct_products(spark):
    items = G.product_items(spark, 100, 7)
    cat = G.producer_catalogues(items, 100, 7)
    sizes = [r["count"] for r in cat.groupBy("producer_id").count().collect()]
    assert len(sizes) == 100 and min(sizes) >= 3 and max(sizes) <= 5
    assert cat.groupBy("producer_id", "product_id").count().where("count > 1").count() == 0
    joined = cat.join(items, ["prod_item_id", "prod_item_partition", "product_id"])
    assert joined.count() == cat.count()


def test_catalogues_choose_among_all_items_of_a_product(spark):
    items = G.product_items(spark, 60, 7)
    cat = G.producer_catalogues(items, 5000, 7)
    assert cat.select("prod_item_id", "prod_item_partition").distinct().count() == 60
    per_producer = cat.groupBy("producer_id").count().agg(F.min("count")).first()[0]
    assert per_producer >= 3


def test_catalogues_need_three_products(spark):
    items = G.product_items(spark, 100, 7).withColumn("product_id", F.pmod("prod_item_id", F.lit(2)))
    with pytest.raises(ValueError):
        G.producer_catalogues(items, 10, 7)


def test_purchases_and_events(spark, small):
    items = G.product_items(spark, 100, 7)
    cat = G.producer_catalogues(items, 100, 7)
    purchases = G.purchases(spark, 1000, cat, 100, 7).cache()
    assert purchases.select("purchase_id").distinct().count() == 1000
    bad_total = purchases.join(cat, ["producer_id", "prod_item_id", "prod_item_partition"]).where(
        F.col("purchase_total_value") != (F.col("purchase_value") * F.col("item_quantity")).cast("decimal(18,2)")
    )
    assert bad_total.count() == 0
    assert purchases.where((F.col("purchase_status") == "CANCELADA") & F.col("release_date").isNotNull()).count() == 0
    lag = purchases.select(F.datediff("release_date", "order_date").alias("d")).where("d is not null")
    assert lag.agg(F.min("d"), F.max("d")).first() == (0, 5)
    events = G.status_events(purchases, 7)
    per = {r.purchase_status: r["count"] for r in purchases.groupBy("purchase_status").count().collect()}
    expected = per.get("INICIADA", 0) + 2 * per.get("APROVADA", 0) + 2 * per.get("CANCELADA", 0) + 3 * per.get("REEMBOLSADA", 0)
    assert events.count() == expected
    extra = G.extra_info(purchases, 7)
    rules = quality.load_rules(read_table(spark, small, "quality_rule"), ("purchase_extra_info",))
    assert quality.passed(quality.run_suites({"purchase_extra_info": extra}, rules))
