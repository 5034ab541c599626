"""Audits of the change logs and the history: orphans, late rows, repeats, late subsidiaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolake.functions.text import folded
from chronolake.operators.snapshot import latest_ordering


def items_per_product(item_snapshot: DataFrame) -> DataFrame:
    """Per product: the ascending distinct item ids and the number of item keys.

    ``collect_set`` combines map-side, so each task ships one partial set per
    product; the final list is the output row itself.
    """
    return item_snapshot.groupBy("product_id").agg(
        F.array_sort(F.collect_set("prod_item_id")).alias("prod_item_ids"),
        F.count(F.lit(1)).cast("long").alias("item_count"),
    )


def orphan_references(purchases: DataFrame, items: DataFrame, extra: DataFrame) -> DataFrame:
    """Purchases without an item or a subsidiary, and subsidiary rows without a purchase.

    Anti joins on the full keys; a NULL key part never matches.
    """
    p = purchases.select("purchase_id", "purchase_partition", "prod_item_id", "prod_item_partition")
    i = items.select(F.col("prod_item_id").alias("_i_id"), F.col("prod_item_partition").alias("_i_part"))
    x = extra.select(F.col("purchase_id").alias("_x_id"), F.col("purchase_partition").alias("_x_part"))
    missing_item = p.join(
        i, (p.prod_item_id == i._i_id) & (p.prod_item_partition == i._i_part), "left_anti"
    ).withColumn("reason", F.lit("missing_item"))
    missing_extra = p.join(
        x, (p.purchase_id == x._x_id) & (p.purchase_partition == x._x_part), "left_anti"
    ).withColumn("reason", F.lit("missing_extra_info"))
    pk = p.select(F.col("purchase_id").alias("_p_id"), F.col("purchase_partition").alias("_p_part"))
    orphan = (
        x.join(pk, (x._x_id == pk._p_id) & (x._x_part == pk._p_part), "left_anti")
        .select(
            F.col("_x_id").alias("purchase_id"),
            F.col("_x_part").alias("purchase_partition"),
            F.lit(None).cast("long").alias("prod_item_id"),
            F.lit(None).cast("long").alias("prod_item_partition"),
        )
        .withColumn("reason", F.lit("orphan_extra_info"))
    )
    cols = ["reason", "purchase_id", "purchase_partition", "prod_item_id", "prod_item_partition"]
    return missing_item.select(*cols).unionByName(missing_extra.select(*cols)).unionByName(orphan.select(*cols))


def late_rows(log: DataFrame, name: str) -> DataFrame:
    """Per load date: rows loaded after their event date, and the largest lag in days."""
    lag = F.datediff("transaction_date", F.to_date("transaction_datetime"))
    return (
        log.select("transaction_date", lag.alias("_lag"))
        .where(F.col("_lag") > 0)
        .groupBy("transaction_date")
        .agg(F.count(F.lit(1)).cast("long").alias("late_rows"), F.max("_lag").cast("int").alias("max_lag_days"))
        .select(F.lit(name).alias("log"), "transaction_date", "late_rows", "max_lag_days")
    )


def duplicate_events(log: DataFrame, name: str) -> DataFrame:
    """Verbatim repeats and timestamp-only resends of one log, as one row.

    Two aggregations: distinct rows with their multiplicity, then groups of
    distinct rows equal but for the two event-time columns.
    """
    cols = log.columns
    payload = [c for c in cols if c not in ("transaction_datetime", "transaction_date")]
    distinct_rows = log.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    resend_groups = distinct_rows.groupBy(*payload).agg(
        F.count(F.lit(1)).alias("_k"), F.sum("_copies").alias("_total")
    )
    return resend_groups.agg(
        F.lit(name).alias("log"),
        F.coalesce(F.sum("_total"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum(F.col("_total") - F.col("_k")), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long").alias("resent_rows"),
    )


def late_subsidiary_versions(history: DataFrame) -> DataFrame:
    """Purchases whose first version had no subsidiary and a later one has it, with the delay."""
    first = Window.partitionBy("purchase_id")
    v = history.select(
        "purchase_id",
        "valid_from",
        "subsidiary",
        F.min("valid_from").over(first).alias("_first_from"),
    )
    firsts = v.where(F.col("valid_from") == F.col("_first_from")).where(F.col("subsidiary").isNull())
    filled = (
        v.where(F.col("subsidiary").isNotNull())
        .groupBy("purchase_id")
        .agg(F.min_by(F.struct("valid_from", "subsidiary"), F.col("valid_from")).alias("_f"))
    )
    return firsts.join(filled, "purchase_id").select(
        "purchase_id",
        F.col("_first_from").alias("first_valid_from"),
        F.col("_f.valid_from").alias("filled_from"),
        F.col("_f.subsidiary").alias("subsidiary"),
        F.datediff(F.col("_f.valid_from"), F.col("_first_from")).cast("int").alias("delay_days"),
    )


def subsidiary_delay_distribution(late: DataFrame) -> DataFrame:
    """How many purchases got their subsidiary after each number of days (from late_subsidiary_versions)."""
    return late.groupBy("delay_days").agg(F.count(F.lit(1)).cast("long").alias("purchases"))


# The first letter of each status, and the lifecycles that a purchase can have, a question
# mark standing for any status. Neighbouring equal statuses are one step.
STATUS_LETTERS = {"INICIADA": "I", "APROVADA": "A", "CANCELADA": "C", "REEMBOLSADA": "R"}
LIFECYCLES = "^[I?]+([A?]+[R?]*|[C?]+)?$"


def impossible_lifecycles(purchase: DataFrame) -> DataFrame:
    """Purchases whose statuses, oldest first, are no lifecycle whatever unknown ones stand for.

    One row per purchase with its ``statuses``, whether its latest row is
    ``paid``, and that row's total. Repeated rows count once. A purchase has a
    handful of distinct rows, so they are gathered in one list.
    """
    order = latest_ordering(purchase.columns, ["purchase_id"])
    events = purchase.groupBy("purchase_id").agg(F.sort_array(F.array_distinct(F.collect_set(order))).alias("_events"))
    known = F.create_map(*[F.lit(x) for status in STATUS_LETTERS for x in (status, status)])
    statuses = F.transform("_events", lambda e: F.try_element_at(known, F.coalesce(folded(e["purchase_status"]), F.lit(""))))
    letters = F.create_map(*[F.lit(x) for pair in STATUS_LETTERS.items() for x in pair])
    path = F.array_join(F.transform("statuses", lambda s: F.when(s.isNull(), F.lit("?")).otherwise(F.try_element_at(letters, F.coalesce(s, F.lit(""))))), "")
    latest = F.element_at("_events", -1)
    return (
        events.withColumn("statuses", statuses)
        .where(~path.rlike(LIFECYCLES))
        .select(
            "purchase_id",
            "statuses",
            latest["release_date"].isNotNull().alias("paid"),
            latest["purchase_total_value"].alias("purchase_total_value"),
        )
    )
