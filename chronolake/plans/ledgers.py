"""Reports on how the recorded past changed: field changes, booked adjustments, drift and price checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolake.operators.snapshot import latest_ordering
from chronolake.operators.state import same_item
from chronolake.plans.commerce import paid
from chronolake.schemas import DIFF_MONEY, LOG_KEYS, SUM_MONEY, TRACKED_COLUMNS


def field_changes(history: DataFrame) -> DataFrame:
    """One row per version and tracked column that differs from the purchase's version before."""
    by_purchase = Window.partitionBy("purchase_id").orderBy("valid_from")
    compared = (
        history.select("purchase_id", "valid_from", F.struct(*TRACKED_COLUMNS).alias("_new"))
        .withColumn("_old", F.lag("_new").over(by_purchase))
        .where(F.col("_old").isNotNull())
    )

    def change(column: str) -> Column:
        old, new = F.col(f"_old.{column}"), F.col(f"_new.{column}")
        values = [F.lit(column).alias("column_name"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value")]
        return F.when(~old.eqNullSafe(new), F.struct(*values))

    changes = F.array_compact(F.array(*[change(c) for c in TRACKED_COLUMNS]))
    return compared.select("purchase_id", F.col("valid_from").alias("change_date"), F.explode(changes).alias("_change")).select(
        "purchase_id", "change_date", "_change.*"
    )


def gmv_adjustments(history: DataFrame) -> DataFrame:
    """Paid GMV by release month and subsidiary, booked in the months in which it became known.

    A version is booked in the month it starts and taken back in the month it
    ends, so later loads never touch the rows of earlier booked months.
    """
    entries = F.array(
        F.struct(F.col("valid_from").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("valid_to").alias("day"), F.lit(-1).alias("sign")),
    )
    booked = paid(history).select(
        F.trunc("release_date", "month").alias("gmv_month"),
        "subsidiary",
        F.coalesce("purchase_total_value", F.lit(0)).alias("value"),
        F.inline(entries),
    )
    return (
        booked.where(F.col("day").isNotNull())
        .groupBy("gmv_month", "subsidiary", F.trunc("day", "month").alias("booked_month"))
        .agg(F.sum(F.col("value") * F.col("sign")).cast(SUM_MONEY).alias("booked"), F.sum("sign").cast("long").alias("purchases"))
    )


def rebuild_drift(received: DataFrame, rebuilt: DataFrame, dates: DataFrame) -> DataFrame:
    """Per applied date, known GMV in two histories and the purchases that differ between them.

    Both histories are turned into what changes on each date; the values on a
    date are running totals over the calendar. No version is repeated per date.
    """
    sides = ("received", "rebuilt")
    rows = received.withColumn("_side", F.lit(sides[0])).unionByName(rebuilt.withColumn("_side", F.lit(sides[1])))
    in_order = Window.partitionBy("purchase_id").orderBy("valid_from")
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def state(side: str) -> Column:
        return F.last(F.when(F.col("_side") == side, F.struct(*TRACKED_COLUMNS)), ignorenulls=True).over(so_far)

    compared = rows.select(
        "_side",
        "valid_from",
        "valid_to",
        F.when(F.col("release_date").isNotNull(), F.col("purchase_total_value")).alias("_value"),
        (~state(sides[0]).eqNullSafe(state(sides[1]))).cast("int").alias("_differs"),
        F.lead("valid_from").over(in_order).alias("_next"),
    )

    def entry(day: str, sign: int, differs: Column) -> Column:
        return F.struct(F.col(day).alias("day"), F.lit(sign).alias("sign"), differs.alias("differs"))

    entries = F.array(entry("valid_from", 1, F.col("_differs")), entry("valid_to", -1, F.lit(0)), entry("_next", 0, -F.col("_differs")))
    totals = [F.sum("differs").alias("differs")]
    for side in sides:
        value = F.when(F.col("_side") == side, F.col("_value"))
        totals += [F.sum(value * F.col("sign")).alias(side), F.sum(F.when(value.isNotNull(), F.col("sign"))).alias(f"n_{side}")]
    daily = compared.select("_side", "_value", F.inline(entries)).where(F.col("day").isNotNull()).groupBy("day").agg(*totals)

    # One row per applied date: the calendar bounds this window, not the data.
    until = Window.orderBy("ref_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def known(side: str) -> Column:
        return F.when(F.sum(f"n_{side}").over(until) > 0, F.sum(side).over(until)).cast(SUM_MONEY).alias(f"gmv_{side}")

    changed = F.coalesce(F.sum("differs").over(until), F.lit(0)).cast("long").alias("changed_purchases")
    return (
        dates.join(daily, dates["ref_date"] == daily["day"], "left")
        .select("ref_date", known(sides[0]), known(sides[1]), changed)
        .select(
            "ref_date",
            "gmv_received",
            "gmv_rebuilt",
            (F.coalesce("gmv_rebuilt", F.lit(0)) - F.coalesce("gmv_received", F.lit(0))).cast(DIFF_MONEY).alias("drift"),
            "changed_purchases",
        )
    )


def value_differences(purchase: DataFrame, items: DataFrame) -> DataFrame:
    """Purchases whose total is not price times quantity of their item as it stood at the first event."""
    latest = purchase.groupBy("purchase_id").agg(
        F.max(latest_ordering(purchase.columns, LOG_KEYS["purchase"])).alias("_latest"),
        F.min("transaction_datetime").alias("ordered_at"),
    ).select("purchase_id", "_latest.prod_item_id", "_latest.prod_item_partition", "ordered_at", "_latest.purchase_total_value")

    keys = LOG_KEYS["product_item"]
    by_item = Window.partitionBy(*keys).orderBy("_from")
    offers = (
        items.groupBy(*keys, F.col("transaction_datetime").alias("_from"))
        .agg(F.max(latest_ordering(items.columns, keys)).alias("_item"))
        .select(
            F.col(keys[0]).alias("_i_id"),
            F.col(keys[1]).alias("_i_part"),
            "_from",
            F.lead("_from").over(by_item).alias("_to"),
            (F.col("_item.purchase_value") * F.col("_item.item_quantity")).cast("decimal(38,2)").alias("expected_value"),
        )
    )
    in_force = (F.col("_from") <= F.col("ordered_at")) & (F.col("_to").isNull() | (F.col("_to") > F.col("ordered_at")))
    total, expected = F.col("purchase_total_value"), F.col("expected_value")
    return (
        latest.join(offers, same_item(latest, offers) & in_force, "left")
        .where(~total.eqNullSafe(expected))
        .select(*latest.columns, "expected_value", (total - expected).cast("decimal(38,2)").alias("difference"))
    )
