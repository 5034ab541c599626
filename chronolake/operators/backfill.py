"""Build the whole type 2 purchase history over a run calendar in one job.

Merging the applied dates one by one would rescan the logs once per date and
grow the plan with every date. Instead the history is derived from change
points:

1. Every log row moves to its *effective date*, the first applied date on or
   after its load date (rows loaded after the last applied date never count).
2. Per entity key and effective date the best row is kept, and a running
   maximum over the effective dates gives the
   row that wins on each date. Only the dates where the winner changes are
   kept, as half-open intervals ``[start, end)``. A row with a later load date
   but an older event time therefore never wins.
3. Each purchase interval is cut where the latest row of its subsidiary key or
   of its item key changes. A purchase seen before its item or its subsidiary
   first gets NULLs there.
4. Per purchase, segments whose ten tracked columns equal the previous
   segment's are dropped and ``valid_to`` is the next version's start.

Items are shuffled by their key. Only the item keys of the purchases travel to
them, and the item values back. Purchases and subsidiaries are shuffled once,
and all steps that follow keep that clustering: by hashed ids, or, for a history
to be stored, by ranges of ids and together with the item values. The rows of a purchase after step 2 are bounded by the number of applied dates,
whatever the number of raw events. Joins to popular items are left to adaptive
skew handling, which splits the purchase side of an oversized partition.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronolake.functions.fingerprint import row_hash, tracked_struct
from chronolake.functions.temporal import applied_dates
from chronolake.operators.snapshot import latest_ordering
from chronolake.operators.state import equal_within, same_item, used_by
from chronolake.schemas import HISTORY_COLUMNS, LOG_KEYS, LOG_SCHEMAS
from chronolake.session import materialize


NO_END = dt.date(9999, 12, 31)

_ITEM_VALUES = ["product_id", "item_quantity", "purchase_value"]
_PURCHASE_VALUES = [
    "purchase_partition",
    "buyer_id",
    "prod_item_id",
    "prod_item_partition",
    "order_date",
    "release_date",
    "producer_id",
    "purchase_total_value",
    "purchase_status",
    "transaction_datetime",
    "transaction_date",
]


class EffectiveDates:
    """Maps a load date to the first applied date on or after it."""

    def __init__(self, dates: DataFrame):
        self.dates = dates
        first, last = dates.agg(F.min("ref_date"), F.max("ref_date")).first()
        self.first = first
        self.last = last
        if first is None:
            self.day_map = None
            return
        ordered = Window.orderBy("ref_date")
        # One row per calendar day after the first applied date, so the map is
        # bounded by the calendar's span in days (3.7 million for all dates of
        # four-digit years), not by the data, and can be sent to every task.
        self.day_map = F.broadcast(
            dates.withColumn("_prev", F.lag("ref_date").over(ordered))
            .where(F.col("_prev").isNotNull())
            .select(
                F.explode(F.sequence(F.date_add("_prev", 1), F.col("ref_date"))).alias("_day"),
                F.col("ref_date").alias("_eff"),
            )
        )

    def tag(self, log: DataFrame, date_col: str = "transaction_date") -> DataFrame:
        """Add ``eff_date`` and drop rows loaded after the last applied date."""
        if self.first is None:
            return log.where(F.lit(False)).withColumn("eff_date", F.col(date_col))
        bounded = log.where(F.col(date_col) <= F.lit(self.last))
        tagged = bounded.join(self.day_map, F.col(date_col) == F.col("_day"), "left")
        eff = F.coalesce(
            F.col("_eff"),
            F.when(F.col(date_col) <= F.lit(self.first), F.lit(self.first)),
        )
        return tagged.withColumn("eff_date", eff).drop("_day", "_eff")


def key_intervals(tagged: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Intervals ``[_start, _end)`` over which one row of a key is the latest.

    ``tagged`` carries ``eff_date``. Output columns: the keys, ``_start``,
    ``_end`` (NULL when open), ``_first`` (true on a key's first interval) and
    ``columns`` taken from the winning row.
    """
    ordering = latest_ordering([c for c in tagged.columns if c != "eff_date"], keys)
    changes = winner_intervals(tagged.select(*keys, "eff_date", ordering.alias("_row")), keys)
    return changes.select(*keys, "_start", "_end", "_first", *[F.col(f"_row.{c}").alias(c) for c in columns])


def winner_intervals(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The intervals of :func:`key_intervals` for rows given as their ordering struct ``_row``."""
    per_date = rows.groupBy(*keys, "eff_date").agg(F.max("_row").alias("_best"))
    by_key = Window.partitionBy(*keys).orderBy("eff_date")
    running = per_date.withColumn(
        "_run", F.max("_best").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("_prev", F.lag("_run").over(by_key))
    changes = running.where(F.col("_prev").isNull() | ~F.col("_run").eqNullSafe(F.col("_prev")))
    return changes.select(
        *keys,
        F.col("eff_date").alias("_start"),
        F.lead("eff_date").over(by_key).alias("_end"),
        F.col("_prev").isNull().alias("_first"),
        F.col("_run").alias("_row"),
    )


def log_intervals(log: DataFrame, name: str, eff: EffectiveDates) -> DataFrame:
    """The rows of a log that are the latest of their key, each with the loads ``[_start, _end)`` over which it is."""
    keys = LOG_KEYS[name]
    columns = [c for c in LOG_SCHEMAS[name].fieldNames() if c not in keys]
    # Clustered by the first part of the key alone.
    return key_intervals(eff.tag(log.repartition(keys[0])), keys, columns)


# Where a row gathered by purchase comes from.
OF_PURCHASE, OF_EXTRA, OF_ITEM, OF_VERSION = 0, 1, 2, 3
_GATHERED_KEYS = ["purchase_id", "_log", "_id", "_part"]

# What a version keeps of the load that opened it.
_OPENED = ["valid_from", "purchase_partition", "transaction_date", "transaction_datetime"]


def purchase_intervals(
    purchase: DataFrame, item_intervals: DataFrame, extra_info: DataFrame, eff: EffectiveDates, current: DataFrame | None = None
) -> DataFrame:
    """The intervals of every purchase, of its subsidiaries and of the items it ever had, gathered by ranges of ids.

    All of them travel once, together. ``_log`` tells what a row is about, and the row itself
    is in the field ``p``, ``x``, ``i`` or ``v`` of ``_row``.

    ``current`` are the current versions of a history that the first date of ``eff``
    left, to be continued. The logs then need no rows older than the latest of each key
    on that date. A current version has all values of the purchase's latest rows. So
    only what those rows don't tell travels with it: when it was opened, and its item
    values, which then needn't come from the item itself until they change.
    """
    counts_from = "known_date" if "known_date" in purchase.columns else "transaction_date"
    p = eff.tag(purchase, counts_from).drop("known_date")
    x = eff.tag(extra_info)
    i = item_intervals.select(
        F.col("prod_item_id").alias("_i_id"),
        F.col("prod_item_partition").alias("_i_part"),
        "_start",
        "_end",
        F.struct("_start", *_ITEM_VALUES).alias("i"),
    )

    def items_of(rows: DataFrame) -> DataFrame:
        return rows.groupBy("purchase_id", *LOG_KEYS["product_item"]).agg(F.min("eff_date").alias("_from"))

    # One narrow row per purchase and item goes to the items; their values come back to the purchase.
    asked = F.col("_end").isNull() | (F.col("_end") > F.col("_from"))
    if current is None:
        used = items_of(p)
    else:
        first = F.lit(eff.first)
        known = p.where(F.col("eff_date") == first).select("purchase_id", *LOG_KEYS["product_item"], F.col("eff_date").alias("_from"))
        used = known.unionByName(items_of(p.where(F.col("eff_date") > first)))
        asked = asked & ((F.col("_from") > first) | (F.col("_start") > first))
    of_items = used.join(i, same_item(used, i) & asked)
    ordering = {
        name: latest_ordering([c for c in frame.columns if c != "eff_date"], LOG_KEYS[log])
        for name, frame, log in (("p", p, "purchase"), ("x", x, "purchase_extra_info"))
    }
    parts = [
        p.select("purchase_id", F.lit(OF_PURCHASE).alias("_log"), "eff_date", ordering["p"].alias("p")),
        x.select(
            "purchase_id", F.lit(OF_EXTRA).alias("_log"), F.col("purchase_partition").alias("_part"), "eff_date", ordering["x"].alias("x")
        ),
        of_items.select(
            "purchase_id",
            F.lit(OF_ITEM).alias("_log"),
            F.col("_i_id").alias("_id"),
            F.col("_i_part").alias("_part"),
            F.col("_start").alias("eff_date"),
            "i",
        ),
    ]
    fields = ["p", "x", "i"]
    if current is not None:
        opened = F.struct(*_OPENED, *_ITEM_VALUES).alias("v")
        parts.append(current.select("purchase_id", F.lit(OF_VERSION).alias("_log"), F.lit(eff.first).alias("eff_date"), opened))
        fields.append("v")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    gathered = rows.repartitionByRange("purchase_id")
    return winner_intervals(gathered.select(*_GATHERED_KEYS, "eff_date", F.struct(*fields).alias("_row")), _GATHERED_KEYS)


def gathered_rows(intervals: DataFrame, name: str) -> DataFrame:
    """The intervals of the purchase or the subsidiary log out of :func:`purchase_intervals`, as :func:`log_intervals` gives them."""
    log, field = {"purchase": (OF_PURCHASE, "p"), "purchase_extra_info": (OF_EXTRA, "x")}[name]
    keys = {"purchase_id": F.col("purchase_id"), "purchase_partition": F.col("_part")}
    return intervals.where(F.col("_log") == log).select(
        *[keys[c].alias(c) for c in LOG_KEYS[name]],
        "_start",
        "_end",
        "_first",
        *[F.col(f"_row.{field}.{c}").alias(c) for c in LOG_SCHEMAS[name].fieldNames() if c not in LOG_KEYS[name]],
    )


def state_segments(
    purchase: DataFrame, product_item: DataFrame, extra_info: DataFrame, dates: DataFrame, by_range: bool = False
) -> DataFrame:
    """Every change point of every purchase state over the applied ``dates``.

    One row per purchase and segment start (an applied date), with the state
    valid from there: the purchase columns, the item values and the subsidiary.
    Consecutive segments may hold equal tracked values. Purchase rows count from
    their ``known_date`` if they have that column, else from their load date.

    ``by_range`` is for a history to be stored by ranges of ids. Otherwise ids are
    hashed, as joins on them expect, and each log is shuffled by itself: histories
    that are compared then share the shuffles of the logs they have in common.
    """
    eff = EffectiveDates(dates)
    items = log_intervals(product_item, "product_item", eff)
    if by_range:
        return segments(purchase_intervals(purchase, items, extra_info, eff))
    counts_from = "known_date" if "known_date" in purchase.columns else "transaction_date"
    purchases = key_intervals(
        eff.tag(purchase.repartition("purchase_id"), counts_from).drop("known_date"), LOG_KEYS["purchase"], _PURCHASE_VALUES
    )
    return join_intervals(purchases, items, log_intervals(extra_info, "purchase_extra_info", eff))


def segments(intervals: DataFrame, since: dt.date | None = None) -> DataFrame:
    """Cut the intervals of purchases where their item or their subsidiary changes; see :func:`state_segments`.

    If current versions are among the intervals, ``since`` is the date that left them.
    The segments that repeat them then have them in the column ``_opened``.
    """
    version = [] if since is None else ["_v"]

    def rows_of(log: int, *columns: Column) -> Column:
        return F.collect_list(F.when(F.col("_log") == log, F.struct("_start", *columns)))

    # Each list is bounded by the applied dates, whatever the number of raw events.
    known = intervals.groupBy("purchase_id").agg(
        rows_of(OF_PURCHASE, F.col("_end"), F.col("_row.p").alias("row")).alias("_ps"),
        rows_of(OF_EXTRA, F.col("_part"), F.col("_row.x.subsidiary").alias("subsidiary")).alias("_xs"),
        rows_of(OF_ITEM, F.col("_id"), F.col("_part"), F.col("_row.i").alias("row")).alias("_is"),
        *[F.max("_row.v").alias(c) for c in version],
    )
    p = known.select("purchase_id", F.explode("_ps").alias("_p"), "_xs", "_is", *version).select(
        "purchase_id",
        "_p",
        *version,
        F.filter("_xs", lambda x: x["_part"] == F.col("_p.row.purchase_partition")).alias("_xs"),
        F.filter(
            "_is", lambda i: (i["_id"] == F.col("_p.row.prod_item_id")) & (i["_part"] == F.col("_p.row.prod_item_partition"))
        ).alias("_is"),
    )
    within = F.filter(
        F.concat(F.col("_xs._start"), F.col("_is._start")),
        lambda day: (day > F.col("_p._start")) & (F.col("_p._end").isNull() | (day < F.col("_p._end"))),
    )
    cut = p.withColumn("valid_from", F.explode(F.array_distinct(F.concat(F.array("_p._start"), within))))

    def latest(column: str) -> Column:
        # A key has one row per start, so the greatest struct is the one that started last.
        return F.array_max(F.filter(column, lambda row: row["_start"] <= F.col("valid_from")))

    def item(column: str) -> Column:
        found = F.col(f"_i.row.{column}")
        if since is None:
            return found.alias(column)
        # The item values of a purchase row that was known by then came with the version, unless they changed later.
        stored = F.when(F.col("_i").isNull() & (F.col("_known_from") == F.lit(since)), F.col(f"_v.{column}"))
        return F.coalesce(found, stored).alias(column)

    valid = cut.select(
        "purchase_id",
        "valid_from",
        F.col("_p.row").alias("_p"),
        F.col("_p._start").alias("_known_from"),
        latest("_xs").alias("_x"),
        latest("_is").alias("_i"),
        *version,
    )
    return valid.select(
        "purchase_id",
        "valid_from",
        "_p.purchase_partition",
        "_p.buyer_id",
        "_p.producer_id",
        item("product_id"),
        "_x.subsidiary",
        "_p.purchase_status",
        "_p.order_date",
        "_p.release_date",
        "_p.purchase_total_value",
        item("item_quantity"),
        item("purchase_value"),
        "_p.transaction_date",
        "_p.transaction_datetime",
        *[F.when(F.col("valid_from") == F.lit(since), F.col(c)).alias("_opened") for c in version],
    )


def with_null_prelude(intervals: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Prepend to every key an interval from minus infinity with NULL values.

    The prelude is emitted next to each key's first interval by one
    ``explode``, so the intervals are computed once rather than once per
    branch of a union.
    """
    own = F.struct(F.col("_start").alias("s"), F.col("_end").alias("e"), F.lit(False).alias("n"))
    prelude = F.struct(F.lit(None).cast("date").alias("s"), F.col("_start").alias("e"), F.lit(True).alias("n"))
    rows = intervals.select(
        *keys,
        *columns,
        F.explode(F.when(F.col("_first"), F.array(prelude, own)).otherwise(F.array(own))).alias("_iv"),
    )
    return rows.select(
        *keys,
        F.col("_iv.s").alias("_start"),
        F.col("_iv.e").alias("_end"),
        *[F.when(~F.col("_iv.n"), F.col(c)).alias(c) for c in columns],
    )


def _overlaps(start_a: Column, end_a: Column, start_b: Column, end_b: Column) -> Column:
    """Half-open overlap; a NULL start is minus infinity, a NULL end plus infinity."""
    return (start_b.isNull() | end_a.isNull() | (start_b < end_a)) & (
        end_b.isNull() | start_a.isNull() | (end_b > start_a)
    )


def join_intervals(p_int: DataFrame, items: DataFrame, extra: DataFrame) -> DataFrame:
    """Cut the intervals of purchases by those of their items and subsidiaries; see :func:`state_segments`."""
    i_int = with_null_prelude(items, LOG_KEYS["product_item"], _ITEM_VALUES)
    x_int = with_null_prelude(extra, LOG_KEYS["purchase_extra_info"], ["subsidiary"])
    p = p_int.select("purchase_id", "_start", "_end", *_PURCHASE_VALUES)
    x = x_int.select(
        F.col("purchase_id").alias("_x_id"),
        F.col("purchase_partition").alias("_x_part"),
        F.col("_start").alias("_x_start"),
        F.col("_end").alias("_x_end"),
        "subsidiary",
    )
    px = p.join(
        x,
        (p.purchase_id == x._x_id)
        & equal_within(p.purchase_partition, x._x_part)
        & _overlaps(p._start, p._end, x._x_start, x._x_end),
        "left",
    ).select(
        "purchase_id",
        F.greatest("_start", "_x_start").alias("_start"),
        F.least("_end", "_x_end").alias("_end"),
        "subsidiary",
        *_PURCHASE_VALUES,
    )

    i = i_int.select(
        F.col("prod_item_id").alias("_i_id"),
        F.col("prod_item_partition").alias("_i_part"),
        F.col("_start").alias("_i_start"),
        F.col("_end").alias("_i_end"),
        *_ITEM_VALUES,
    )
    # One narrow row per purchase and item goes to the items; their values come back to the purchase.
    used = p_int.groupBy("purchase_id", *LOG_KEYS["product_item"]).agg(
        F.min("_start").alias("_from"), F.max(F.coalesce("_end", F.lit(NO_END))).alias("_until")
    )
    known = used.join(i, same_item(used, i) & _overlaps(used._from, used._until, i._i_start, i._i_end)).select(
        used_by().alias("_u_id"), *i.columns
    )
    pxi = px.join(
        known,
        (px.purchase_id == known._u_id)
        & equal_within(px.prod_item_id, known._i_id)
        & equal_within(px.prod_item_partition, known._i_part)
        & _overlaps(px._start, px._end, known._i_start, known._i_end),
        "left",
    )
    return pxi.select(
        "purchase_id",
        F.greatest("_start", "_i_start").alias("valid_from"),
        "purchase_partition",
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
        "transaction_date",
        "transaction_datetime",
    )


def versions_from_segments(segments: DataFrame) -> DataFrame:
    """Collapse equal consecutive segments into versions and close each interval.

    A version that repeats one stored before, in the column ``_opened``, stays as that one was opened.
    """
    by_purchase = Window.partitionBy("purchase_id").orderBy("valid_from")
    marked = segments.withColumn("_t", tracked_struct()).withColumn("_prev_t", F.lag("_t").over(by_purchase))
    versions = marked.where(F.col("_prev_t").isNull() | ~F.col("_t").eqNullSafe(F.col("_prev_t")))
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(by_purchase))
    if "_opened" in segments.columns:
        known = F.col("_opened").isNotNull()
        versions = versions.withColumns({c: F.when(known, F.col(f"_opened.{c}")).otherwise(F.col(c)) for c in _OPENED})
    return versions.select(
        *[
            F.col(c)
            if c not in ("row_hash", "is_current")
            else (row_hash() if c == "row_hash" else F.col("valid_to").isNull())
            .alias(c)
            for c in HISTORY_COLUMNS
        ]
    )


def backfill(
    purchase: DataFrame,
    product_item: DataFrame,
    extra_info: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """The history that merging every applied date of ``calendar`` in order would give."""
    return backfill_over_dates(purchase, product_item, extra_info, applied_dates(calendar))


def backfill_over_dates(
    purchase: DataFrame,
    product_item: DataFrame,
    extra_info: DataFrame,
    dates: DataFrame,
    by_range: bool = False,
) -> DataFrame:
    """The history over an explicit set of ascending load dates (column ``ref_date``).

    ``by_range`` lays it out by ranges of purchase ids, as a history store keeps it.
    """
    return versions_from_segments(state_segments(purchase, product_item, extra_info, dates, by_range))


def fill_dates(history: DataFrame, logs: dict[str, DataFrame], dates: DataFrame) -> DataFrame:
    """``history``, built over ``dates``, as if every day from the first to the last of them had been loaded.

    A log row makes a difference only if it was loaded on a skipped day: its
    change then shows on that day, not on the next load. So only purchases with
    such a row, of their own, of their subsidiary or of an item they ever had,
    are built again. The others keep their versions.
    """
    first, last = dates.agg(F.min("ref_date"), F.max("ref_date")).first()
    if first is None:
        return history
    days = history.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("ref_date"))
    skipped = F.broadcast(days.join(dates, "ref_date", "left_anti").withColumnRenamed("ref_date", "transaction_date"))
    purchase, items, extra = logs["purchase"], logs["product_item"], logs["purchase_extra_info"]
    item_key = LOG_KEYS["product_item"]
    changed_items = items.join(skipped, "transaction_date", "left_semi").select(*item_key).distinct()
    touched = (
        purchase.join(skipped, "transaction_date", "left_semi")
        .select("purchase_id")
        .unionByName(extra.join(skipped, "transaction_date", "left_semi").select("purchase_id"))
        .unionByName(purchase.join(changed_items, item_key, "left_semi").select("purchase_id"))
        .distinct()
    )
    # Written once: the history and two logs are each compared with it.
    touched = materialize(history.sparkSession, touched, "touched-purchases")
    rebuilt = backfill_over_dates(
        purchase.join(touched, "purchase_id", "left_semi"), items, extra.join(touched, "purchase_id", "left_semi"), days
    )
    return history.join(touched, "purchase_id", "left_anti").select(*HISTORY_COLUMNS).unionByName(rebuilt)
