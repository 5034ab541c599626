"""Type 2 history operators: classify, fan out, merge, time travel and change traces."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolake.functions.fingerprint import row_hash
from chronolake.functions.temporal import valid_on
from chronolake.schemas import HISTORY_COLUMNS
from chronolake.session import materialize

NEW, CHANGED, UNCHANGED = "NEW", "CHANGED", "UNCHANGED"
CLOSE, OPEN = "CLOSE", "OPEN"


class OutOfOrderMerge(ValueError):
    """Raised when a date not after the last applied one would change the history."""


def classify_changes(state: DataFrame, history: DataFrame, ref_date: dt.date) -> DataFrame:
    """Label every purchase state NEW, CHANGED or UNCHANGED against the version valid on ``ref_date``.

    The history side contributes only key and fingerprint, so the join moves
    two longs per version. Output: the state columns, ``row_hash`` and
    ``change_type``.
    """
    valid = history.where(valid_on(ref_date)).select(
        F.col("purchase_id").alias("_h_id"), F.col("row_hash").alias("_h_hash")
    )
    hashed = state.withColumn("row_hash", row_hash())
    joined = hashed.join(valid, hashed.purchase_id == valid._h_id, "left")
    change = (
        F.when(F.col("_h_id").isNull(), F.lit(NEW))
        .when(F.col("_h_hash") != F.col("row_hash"), F.lit(CHANGED))
        .otherwise(F.lit(UNCHANGED))
    )
    return joined.withColumn("change_type", change).drop("_h_id", "_h_hash")


def merge_actions(classified: DataFrame) -> DataFrame:
    """CHANGED gives CLOSE and OPEN, NEW gives OPEN, UNCHANGED gives nothing.

    One ``explode`` over a per-row array instead of a union of two filtered
    branches, so the classified input is read once.
    """
    actions = (
        F.when(F.col("change_type") == CHANGED, F.array(F.lit(CLOSE), F.lit(OPEN)))
        .when(F.col("change_type") == NEW, F.array(F.lit(OPEN)))
        .otherwise(F.array().cast("array<string>"))
    )
    return classified.withColumn("merge_action", F.explode(actions))


def apply_actions(history: DataFrame, actions: DataFrame, ref_date: dt.date, few_closed: bool = False) -> DataFrame:
    """Close the current version of every CLOSE key and append every OPEN row.

    ``few_closed`` tells that the CLOSE keys fit into the memory of every task.
    They are sent there, and the rows of ``history`` stay where they lie.
    """
    day = F.lit(ref_date)
    closing = (
        actions.where(F.col("merge_action") == CLOSE)
        .select(F.col("purchase_id").alias("_c_id"))
        .distinct()
    )
    if few_closed:
        closing = F.broadcast(closing)
    marked = history.join(closing, history.purchase_id == closing._c_id, "left")
    hit = F.col("_c_id").isNotNull() & F.col("is_current")
    closed = marked.select(
        *[
            F.when(hit, day).otherwise(F.col("valid_to")).alias("valid_to")
            if c == "valid_to"
            else F.when(hit, F.lit(False)).otherwise(F.col("is_current")).alias("is_current")
            if c == "is_current"
            else F.col(c)
            for c in HISTORY_COLUMNS
        ]
    )
    opened = actions.where(F.col("merge_action") == OPEN).select(
        *[
            day.alias("valid_from")
            if c == "valid_from"
            else F.lit(None).cast("date").alias("valid_to")
            if c == "valid_to"
            else F.lit(True).alias("is_current")
            if c == "is_current"
            else F.col(c)
            for c in HISTORY_COLUMNS
        ]
    )
    return closed.unionByName(opened)


def last_applied_date(history: DataFrame) -> dt.date | None:
    """The greatest ``valid_from`` of a history (None when empty)."""
    return history.agg(F.max("valid_from")).first()[0]


def scd2_merge(
    history: DataFrame,
    state: DataFrame,
    ref_date: dt.date,
    on_out_of_order: str = "error",
) -> DataFrame:
    """Merge the purchase states of ``ref_date`` into ``history``; returns the new history.

    ``on_out_of_order="error"`` raises :class:`OutOfOrderMerge` when
    ``ref_date`` is not after the history's last applied date and the merge
    would change anything; repeating the last date on unchanged input is a
    no-op either way. ``"allow"`` applies the merge regardless: CLOSE hits the
    current version, which can leave inverted intervals, overlaps, two current
    versions or repeated keys.
    """
    if on_out_of_order not in ("error", "allow"):
        raise ValueError("on_out_of_order must be 'error' or 'allow'")
    # Written once: closing, opening and the check of the order all read them.
    actions = materialize(history.sparkSession, merge_actions(classify_changes(state, history, ref_date)), "merge-actions")
    if on_out_of_order == "error":
        last = last_applied_date(history)
        if last is not None and ref_date <= last and not actions.isEmpty():
            raise OutOfOrderMerge(f"{ref_date} is not after the last applied date {last}")
    return apply_actions(history, actions, ref_date)


def as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """Time travel: the versions valid on ``day``."""
    return history.where(valid_on(day))


def current(history: DataFrame) -> DataFrame:
    """The open versions."""
    return history.where(F.col("is_current"))


def entity_history(history: DataFrame, purchase_id: int) -> DataFrame:
    """All versions of one purchase, oldest first."""
    return history.where(F.col("purchase_id") == F.lit(purchase_id)).orderBy(F.col("valid_from").asc_nulls_last())


def daily_changes(history: DataFrame) -> DataFrame:
    """Per date: versions opened, first versions among them, and versions closed.

    Both interval ends are exploded into one event stream and counted in a
    single aggregation; NULL ends close nothing.
    """
    first_from = Window.partitionBy("purchase_id")
    with_first = history.select(
        "valid_from",
        "valid_to",
        (F.col("valid_from") == F.min("valid_from").over(first_from)).alias("_is_first"),
    )
    events = with_first.select(
        F.explode(
            F.array(
                F.struct(F.col("valid_from").alias("d"), F.lit(1).alias("o"), F.col("_is_first").cast("int").alias("f"), F.lit(0).alias("c")),
                F.struct(F.col("valid_to").alias("d"), F.lit(0).alias("o"), F.lit(0).alias("f"), F.lit(1).alias("c")),
            )
        ).alias("e")
    ).where(F.col("e.d").isNotNull())
    return events.groupBy(F.col("e.d").alias("change_date")).agg(
        F.sum("e.o").cast("long").alias("opened"),
        F.sum("e.f").cast("long").alias("first_versions"),
        F.sum("e.c").cast("long").alias("closed"),
    )


def run_change_summary(history: DataFrame, dates: DataFrame) -> DataFrame:
    """Per applied date: purchases classified NEW, CHANGED and UNCHANGED when it was merged.

    Derived from the history alone: NEW on ``d`` are first versions opened on
    ``d``, CHANGED are versions closed on ``d``, and UNCHANGED are the other
    purchases already known by ``d`` (a running count over the dates).
    """
    changes = daily_changes(history)
    per_date = dates.join(changes, dates.ref_date == changes.change_date, "left").select(
        "ref_date",
        F.coalesce("first_versions", F.lit(0)).cast("long").alias("new_count"),
        F.coalesce("closed", F.lit(0)).cast("long").alias("changed_count"),
    )
    running = Window.orderBy("ref_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_date.select(
        "ref_date",
        "new_count",
        "changed_count",
        (F.sum("new_count").over(running) - F.col("new_count") - F.col("changed_count")).cast("long").alias("unchanged_count"),
    )
