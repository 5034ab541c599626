"""The enriched state of every purchase on a date: three snapshots joined."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.functions.fingerprint import row_hash
from chronolake.operators.snapshot import snapshot
from chronolake.schemas import LOG_KEYS, PURCHASE_STATE

STATE_COLUMNS = PURCHASE_STATE.fieldNames()


def same_item(purchases: DataFrame, items: DataFrame) -> Column:
    """The join of purchases to their item, given as ``_i_id`` and ``_i_part``.

    Items come out of an aggregate on their key, and Spark would join them as
    they are clustered. It splits the purchases of a popular item over several
    tasks only where both sides are shuffled for the join itself; the hash as a
    third key asks for that.
    """
    return (
        (F.xxhash64(purchases.prod_item_id, purchases.prod_item_partition) == F.xxhash64(items._i_id, items._i_part))
        & (purchases.prod_item_id == items._i_id)
        & (purchases.prod_item_partition == items._i_part)
    )


def equal_within(a: Column, b: Column) -> Column:
    """``a == b`` as a condition on rows that a join has already brought together by their id.

    An equality would become a further join key, and Spark would shuffle rows
    that are clustered by the id alone once more.
    """
    return a.between(b, b)


def used_by() -> Column:
    """The purchase that item values go back to.

    A value even without an id: otherwise Spark would leave out rows without one
    on this way only, and read and shuffle the purchases once more for it.
    """
    return F.coalesce("purchase_id", F.lit(-(2**63)))


def join_state(purchases: DataFrame, items: DataFrame, extra: DataFrame, match_flags: bool = False) -> DataFrame:
    """Enrich one row per purchase with its item and its subsidiary.

    ``purchases`` drives both left joins: a missing item or subsidiary, or a
    NULL key part, leaves NULLs, and items or extra info without a purchase
    produce nothing. Purchases stay clustered on their id: only their item keys
    are shuffled to the items, where adaptive execution splits the partitions of
    popular ones, and the item values come back. ``match_flags`` adds ``_item_matched`` and
    ``_extra_matched``, true where the join found a row.
    """
    x = extra.select(
        F.col("purchase_id").alias("_x_id"),
        F.col("purchase_partition").alias("_x_part"),
        "subsidiary",
    )
    i = items.select(
        F.col("prod_item_id").alias("_i_id"),
        F.col("prod_item_partition").alias("_i_part"),
        "product_id",
        "item_quantity",
        "purchase_value",
        F.lit(True).alias("_item_matched"),
    )
    x = x.withColumn("_extra_matched", F.lit(True))
    with_extra = purchases.join(
        x,
        (purchases.purchase_id == x._x_id) & equal_within(purchases.purchase_partition, x._x_part),
        "left",
    )
    used = purchases.select("purchase_id", *LOG_KEYS["product_item"])
    known = used.join(i, same_item(used, i)).select(
        used_by().alias("_u_id"), "product_id", "item_quantity", "purchase_value", "_item_matched"
    )
    joined = with_extra.join(known, with_extra.purchase_id == known._u_id, "left")
    if match_flags:
        return joined.select(
            *STATE_COLUMNS,
            F.coalesce("_item_matched", F.lit(False)).alias("_item_matched"),
            F.coalesce("_extra_matched", F.lit(False)).alias("_extra_matched"),
        )
    return joined.select(*STATE_COLUMNS)


def purchase_state(
    purchase: DataFrame,
    product_item: DataFrame,
    extra_info: DataFrame,
    ref_date: dt.date | None,
    match_flags: bool = False,
) -> DataFrame:
    """One row per purchase as known on ``ref_date`` (all rows when ``None``)."""
    return join_state(
        snapshot(purchase, LOG_KEYS["purchase"], ref_date),
        snapshot(product_item, LOG_KEYS["product_item"], ref_date),
        snapshot(extra_info, LOG_KEYS["purchase_extra_info"], ref_date),
        match_flags,
    )


def with_row_hash(state: DataFrame) -> DataFrame:
    """Add ``row_hash``, the fingerprint of the ten tracked columns."""
    return state.withColumn("row_hash", row_hash())
