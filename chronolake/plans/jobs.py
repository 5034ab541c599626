"""Ready-to-run jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet table per name (purchase, product_item,
purchase_extra_info, landed_csv_line, run_calendar, quality_rule). Keyword
parameters carry the dates and sizes of each report, with the defaults the
reports are usually run with. Jobs that write tables put them in a fresh
folder below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.functions.temporal import applied_dates
from chronolake.operators import integrity, quality, scd2
from chronolake.operators.backfill import backfill_over_dates, fill_dates
from chronolake.operators.cleaning import clean_log
from chronolake.operators.erasure import erase_buyers
from chronolake.operators.receipts import with_known_date
from chronolake.operators.snapshot import snapshot
from chronolake.operators.state import purchase_state
from chronolake.functions.fingerprint import row_hash
from chronolake.plans import audits, commerce, ledgers
from chronolake.plans.loads import merge_dates, publish_merged, replay_calendar
from chronolake.schemas import HISTORY_COLUMNS, LOG_KEYS, LOG_SCHEMAS, SUM_MONEY
from chronolake.session import fresh_dir, materialize
from chronolake.sources.history_store import HistoryStore
from chronolake.sources.tables import read_table

SNAPSHOT_DATE = dt.date(2021, 6, 30)
MERGE_DATE = dt.date(2022, 6, 15)
BACKDATED_DATE = dt.date(2021, 9, 15)
AS_OF_DATE = dt.date(2021, 10, 1)
ARCHIVED_DATE = dt.date(2021, 12, 31)
AUDITED_PURCHASE = 3000000001
YEAR_START, YEAR_END = dt.date(2021, 1, 1), dt.date(2022, 1, 1)


# -- helpers --------------------------------------------------------------------


def _logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in quality.SOURCE_TABLES}


def _last_run_date(spark: SparkSession, root: str) -> dt.date:
    """The greatest ``ref_date`` of the run calendar."""
    return read_table(spark, root, "run_calendar").agg(F.max("ref_date")).first()[0]


def _history(spark: SparkSession, root: str, before: dt.date | None = None, by_range: bool = False) -> DataFrame:
    """The backfilled history over the applied dates (only those before ``before`` if given)."""
    logs = _logs(spark, root)
    dates = applied_dates(read_table(spark, root, "run_calendar"))
    if before is not None:
        dates = dates.where(F.col("ref_date") < F.lit(before))
    return backfill_over_dates(logs["purchase"], logs["product_item"], logs["purchase_extra_info"], dates, by_range)


def _stored_history(spark: SparkSession, root: str, before: dt.date | None = None) -> DataFrame:
    return materialize(spark, _history(spark, root, before), "history").select(*HISTORY_COLUMNS)


def _state(spark: SparkSession, root: str, ref_date: dt.date | None, match_flags: bool = False) -> DataFrame:
    logs = _logs(spark, root)
    return purchase_state(logs["purchase"], logs["product_item"], logs["purchase_extra_info"], ref_date, match_flags)


def _state_known_on(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """What the history shows on ``day`` (now when ``None``): the state of the last applied date up to it."""
    dates = applied_dates(read_table(spark, root, "run_calendar"))
    if day is not None:
        dates = dates.where(F.col("ref_date") <= F.lit(day))
    last = dates.agg(F.max("ref_date")).first()[0]
    return _state(spark, root, last).where(F.lit(last is not None))


def _history_as_received(spark: SparkSession, root: str) -> DataFrame:
    logs = _logs(spark, root)
    known = with_known_date(logs["purchase"], read_table(spark, root, "purchase_receipt"))
    dates = applied_dates(read_table(spark, root, "run_calendar"))
    return backfill_over_dates(known, logs["product_item"], logs["purchase_extra_info"], dates)


# -- snapshots and states -------------------------------------------------------


def purchase_snapshot(spark: SparkSession, root: str, ref_date: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Latest purchase event per purchase among events loaded up to ``ref_date``."""
    return snapshot(read_table(spark, root, "purchase"), LOG_KEYS["purchase"], ref_date)


def product_item_snapshot(spark: SparkSession, root: str, ref_date: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Latest item event per item key among events loaded up to ``ref_date``."""
    return snapshot(read_table(spark, root, "product_item"), LOG_KEYS["product_item"], ref_date)


def extra_info_snapshot(spark: SparkSession, root: str, ref_date: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Latest subsidiary event per purchase key among events loaded up to ``ref_date``."""
    return snapshot(read_table(spark, root, "purchase_extra_info"), LOG_KEYS["purchase_extra_info"], ref_date)


def purchase_state_report(spark: SparkSession, root: str, ref_date: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """One enriched row per purchase as known on ``ref_date``."""
    return _state(spark, root, ref_date)


def row_fingerprints(spark: SparkSession, root: str, ref_date: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """The 64-bit fingerprint of the tracked columns of every purchase state."""
    return _state(spark, root, ref_date).select("purchase_id", row_hash().alias("row_hash"))


def items_per_product(spark: SparkSession, root: str) -> DataFrame:
    """The items of each product in the item snapshot of the last run date."""
    day = _last_run_date(spark, root)
    return audits.items_per_product(snapshot(read_table(spark, root, "product_item"), LOG_KEYS["product_item"], day))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Missing items and subsidiaries of purchases, and subsidiaries of unknown purchases, on the last run date."""
    day = _last_run_date(spark, root)
    logs = _logs(spark, root)
    return audits.orphan_references(
        snapshot(logs["purchase"], LOG_KEYS["purchase"], day),
        snapshot(logs["product_item"], LOG_KEYS["product_item"], day),
        snapshot(logs["purchase_extra_info"], LOG_KEYS["purchase_extra_info"], day),
    )


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each log loaded on a later date than their event, per load date."""
    logs = _logs(spark, root)
    parts = [audits.late_rows(logs[name], name) for name in quality.SOURCE_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Verbatim repeats and timestamp-only resends in each change log."""
    logs = _logs(spark, root)
    parts = [audits.duplicate_events(logs[name], name) for name in quality.SOURCE_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct non-NULL products in the item log."""
    return commerce.distinct_products(read_table(spark, root, "product_item"))


# -- history --------------------------------------------------------------------


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Build the whole type 2 history over the run calendar, write it, and read it back."""
    return _stored_history(spark, root)


def history_as_received(spark: SparkSession, root: str) -> DataFrame:
    """The history in which each load sees only the purchase events received before it started."""
    return materialize(spark, _history_as_received(spark, root), "history-as-received").select(*HISTORY_COLUMNS)


def rebuild_drift_by_date(spark: SparkSession, root: str) -> DataFrame:
    """How far a plain rebuild would rewrite what was known on each applied date."""
    dates = applied_dates(read_table(spark, root, "run_calendar"))
    return ledgers.rebuild_drift(_history_as_received(spark, root), _history(spark, root), dates)


def field_change_trail(spark: SparkSession, root: str) -> DataFrame:
    """Every changed field of every purchase, with its date and both values."""
    return ledgers.field_changes(_history(spark, root))


def classify_changes(spark: SparkSession, root: str, ref_date: dt.date = MERGE_DATE) -> DataFrame:
    """NEW, CHANGED or UNCHANGED per purchase on ``ref_date`` against the history of the earlier dates."""
    history = _history(spark, root, before=ref_date)
    return scd2.classify_changes(_state(spark, root, ref_date), history, ref_date).select("purchase_id", "change_type")


def merge_actions(spark: SparkSession, root: str, ref_date: dt.date = MERGE_DATE) -> DataFrame:
    """The CLOSE and OPEN actions of merging ``ref_date``."""
    history = _history(spark, root, before=ref_date)
    classified = scd2.classify_changes(_state(spark, root, ref_date), history, ref_date)
    return scd2.merge_actions(classified).select("purchase_id", "change_type", "merge_action")


def scd2_merge(spark: SparkSession, root: str, ref_date: dt.date = MERGE_DATE) -> DataFrame:
    """Merge ``ref_date`` into the history of the earlier applied dates."""
    history = _stored_history(spark, root, before=ref_date)
    return scd2.scd2_merge(history, _state(spark, root, ref_date), ref_date)


def scd2_rerun_noop(spark: SparkSession, root: str) -> DataFrame:
    """Merge the last applied date again into the full history; the result equals the history."""
    history = _stored_history(spark, root)
    last = applied_dates(read_table(spark, root, "run_calendar")).agg(F.max("ref_date")).first()[0]
    return scd2.scd2_merge(history, _state(spark, root, last), last)


def scd2_out_of_order_allow(spark: SparkSession, root: str, ref_date: dt.date = BACKDATED_DATE) -> DataFrame:
    """Merge an earlier date after later ones with the ordering guard off."""
    history = _stored_history(spark, root)
    return scd2.scd2_merge(history, _state(spark, root, ref_date), ref_date, on_out_of_order="allow")


def as_of_versions(spark: SparkSession, root: str, day: dt.date = AS_OF_DATE) -> DataFrame:
    """The version of every purchase valid on ``day``."""
    return scd2.as_of(_history(spark, root), day)


def entity_history(spark: SparkSession, root: str, purchase_id: int = AUDITED_PURCHASE) -> DataFrame:
    """All versions of one purchase in time order."""
    return scd2.entity_history(_history(spark, root), purchase_id).select(
        "purchase_id", "valid_from", "valid_to", "is_current", "buyer_id", "release_date", "purchase_total_value"
    )


def daily_changes(spark: SparkSession, root: str) -> DataFrame:
    """Versions opened, first versions and versions closed per date."""
    return scd2.daily_changes(_history(spark, root))


def run_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """NEW, CHANGED and UNCHANGED counts per applied date."""
    dates = applied_dates(read_table(spark, root, "run_calendar"))
    return scd2.run_change_summary(_history(spark, root), dates)


def late_subsidiary_versions(spark: SparkSession, root: str) -> DataFrame:
    """Purchases whose subsidiary arrived after their first version."""
    return audits.late_subsidiary_versions(_history(spark, root))


def duplicate_history_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (purchase, valid_from) keys of the out-of-order merge result."""
    return integrity.duplicate_keys(scd2_out_of_order_allow(spark, root))


def scd2_integrity_violations(spark: SparkSession, root: str) -> DataFrame:
    """Broken version chains of the out-of-order merge result."""
    return integrity.chain_violations(scd2_out_of_order_allow(spark, root))


# -- GMV ------------------------------------------------------------------------


def _published_store(spark: SparkSession, root: str) -> HistoryStore:
    store = HistoryStore(spark, fresh_dir(spark, "published-history"))
    store.publish(store.write_table(_history(spark, root, by_range=True), laid_out=True), label="backfill")
    return store


def current_gmv_view(spark: SparkSession, root: str) -> DataFrame:
    """Publish the history and register the current, paid view over it; return the view."""
    return commerce.publish_current_view(spark, _published_store(spark, root).latest())


def daily_gmv_by_subsidiary(spark: SparkSession, root: str) -> DataFrame:
    """Daily GMV by subsidiary over the current view of the published history."""
    commerce.publish_current_view(spark, _published_store(spark, root).latest())
    return commerce.daily_gmv(spark.table(commerce.CURRENT_VIEW))


def buyer_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's buyers with more than one paid purchase in that month."""
    return commerce.buyer_repeat_rate(commerce.paid(_state_known_on(spark, root)))


def gmv_adjustment_ledger(spark: SparkSession, root: str) -> DataFrame:
    """GMV booked by the month it became known, later corrections as adjustments."""
    return ledgers.gmv_adjustments(_history(spark, root))


def purchase_value_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Purchases whose total differs from price times quantity of their item when they were ordered."""
    return ledgers.value_differences(read_table(spark, root, "purchase"), read_table(spark, root, "product_item"))


def daily_gmv_as_of(spark: SparkSession, root: str, day: dt.date = AS_OF_DATE) -> DataFrame:
    """Daily GMV by subsidiary as known on ``day``."""
    return commerce.daily_gmv(commerce.paid(_state_known_on(spark, root, day)))


def gmv_as_of_report(
    spark: SparkSession,
    root: str,
    start: dt.date = dt.date(2021, 1, 1),
    end: dt.date = dt.date(2021, 1, 31),
    as_of: dt.date = dt.date(2021, 3, 31),
) -> DataFrame:
    """Paid GMV of an order period as known on ``as_of`` and as known now."""
    labels = {f"em {as_of.strftime('%d/%m/%Y')}": as_of, "hoje": None}
    return commerce.gmv_of_states({label: _state_known_on(spark, root, day) for label, day in labels.items()}, start, end)


def gmv_restatement_by_order_date(spark: SparkSession, root: str, day: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Per order date: paid GMV known on ``day``, now, and the restatement."""
    return commerce.gmv_restatement(_history(spark, root), day)


def producer_gmv_restatement(spark: SparkSession, root: str, day: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Per producer: paid GMV known on ``day``, known now, and the restatement a statement would need."""
    return commerce.producer_restatement(_history(spark, root), day)


def subsidiary_delay_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of purchases per delay in days between their first version and their subsidiary's arrival."""
    return audits.subsidiary_delay_distribution(audits.late_subsidiary_versions(_history(spark, root)))


def top_producers_2021(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Top producers by paid 2021 revenue summed over the raw purchase log."""
    return commerce.top_producers(read_table(spark, root, "purchase"), YEAR_START, YEAR_END, k)


def top_producers_snapshot(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Top producers by paid 2021 revenue over the latest state of each purchase."""
    latest = purchase_snapshot(spark, root, _last_run_date(spark, root))
    return commerce.top_producers(latest, YEAR_START, YEAR_END, k)


def top_products_per_producer(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Each producer's best products by paid revenue over the raw logs."""
    return commerce.top_products_per_producer(
        read_table(spark, root, "purchase"), read_table(spark, root, "product_item"), n
    )


def top_products_per_producer_snapshot(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Each producer's best products by paid revenue over the latest enriched states."""
    return commerce.top_products_from_state(_state(spark, root, _last_run_date(spark, root), match_flags=True), n)


def revenue_log_vs_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per producer: paid 2021 revenue over the raw log against one row per purchase."""
    log = commerce.paid_revenue_by_producer(read_table(spark, root, "purchase"), YEAR_START, YEAR_END)
    latest = purchase_snapshot(spark, root, _last_run_date(spark, root))
    return commerce.revenue_log_vs_snapshot(log, commerce.paid_revenue_by_producer(latest, YEAR_START, YEAR_END))


# -- quality --------------------------------------------------------------------


def source_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The source suites on the three logs, every log checked."""
    rules = quality.load_rules(read_table(spark, root, "quality_rule"), quality.SOURCE_TABLES)
    return quality.run_suites(_logs(spark, root), rules)


def history_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The history suite on the backfilled history."""
    rules = quality.load_rules(read_table(spark, root, "quality_rule"), (quality.HISTORY_TABLE,))
    return quality.run_suites({quality.HISTORY_TABLE: _history(spark, root)}, rules)


def validate_tables(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Verdict per selected table and overall (an unknown name selects all four); writes the report."""
    from chronolake import cli

    every = (*quality.SOURCE_TABLES, quality.HISTORY_TABLE)
    chosen = tuple(tables) if tables and all(t in every for t in tables) else every
    rules = quality.load_rules(read_table(spark, root, "quality_rule"), chosen)
    logs = _logs(spark, root)
    frames = {name: logs[name] for name in chosen if name in logs}
    if quality.HISTORY_TABLE in chosen:
        frames[quality.HISTORY_TABLE] = _history(spark, root)
    results = quality.run_suites(frames, rules)
    path = fresh_dir(spark, "validation")
    cli.write_report(results, f"{path}/rules")
    verdicts = quality.table_verdicts(spark.read.parquet(f"{path}/rules/parquet"))
    cli.write_report(verdicts, f"{path}/tables")
    return spark.read.parquet(f"{path}/tables/parquet")


def rule_violation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Log rows breaking each column rule of the source suites."""
    rules = quality.load_rules(read_table(spark, root, "quality_rule"), quality.SOURCE_TABLES)
    logs = _logs(spark, root)
    parts = [quality.violation_rows(logs[name], name, rules) for name in quality.SOURCE_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def status_lifecycle_audit(spark: SparkSession, root: str) -> DataFrame:
    """Purchases whose recorded statuses cannot be a real lifecycle."""
    return audits.impossible_lifecycles(read_table(spark, root, "purchase"))


def also_bought_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each product the ten others that most of its buyers also bought, over current paid purchases."""
    return commerce.also_bought(commerce.paid(_state_known_on(spark, root)), k)


# -- loads ----------------------------------------------------------------------


def _replay(spark: SparkSession, root: str):
    store = HistoryStore(spark, fresh_dir(spark, "scheduled-history"))
    return replay_calendar(
        spark,
        _logs(spark, root),
        read_table(spark, root, "run_calendar"),
        read_table(spark, root, "quality_rule"),
        store,
    )


def scheduled_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Replay the run calendar with both gates; the final published history."""
    return _replay(spark, root).history


def run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every scheduled run with the versions it opened and closed."""
    return _replay(spark, root).outcomes


def rule_results_log(spark: SparkSession, root: str) -> DataFrame:
    """Rule results of every applied run, appended per run under the run id next to the history."""
    return _replay(spark, root).rule_results


def quality_report_across_runs(spark: SparkSession, root: str) -> DataFrame:
    """Rules evaluated and failed, and the pass rate, per run and table."""
    results = _replay(spark, root).rule_results
    return results.groupBy("run_id", "table_name").agg(
        F.first("ref_date").alias("ref_date"),
        F.count(F.lit(1)).cast("long").alias("rules_evaluated"),
        F.count_if(~F.col("success")).cast("long").alias("rules_failed"),
    ).withColumn(
        "pass_rate",
        F.try_divide(F.col("rules_evaluated") - F.col("rules_failed"), F.col("rules_evaluated")).cast("double"),
    )


def cli_daily_load(spark: SparkSession, root: str, ref_date: dt.date | None = MERGE_DATE) -> DataFrame:
    """Load one date (yesterday when ``None``) on top of the history of the earlier dates.

    The starting history is published first; the load then runs as the command
    line does (first failing log stops it, report only on success).
    """
    from chronolake import cli

    day = ref_date or (dt.date.today() - dt.timedelta(days=1))
    store = HistoryStore(spark, fresh_dir(spark, "cli-history"))
    store.publish(store.write_table(_history(spark, root, before=day, by_range=True), laid_out=True), label="start")
    cli.load_date(spark, root, store, day)
    return store.latest()


def resume_history_load(
    spark: SparkSession, root: str, archived: dt.date = ARCHIVED_DATE, loads: int = 2
) -> DataFrame:
    """Go on loading after the log rows up to ``archived`` are gone; the final published history.

    The history up to then is published with the latest row of each log key.
    The later dates are merged in ``loads`` steps, each of which reads only what
    the step before published and the log rows loaded since.
    """
    store = HistoryStore(spark, fresh_dir(spark, "resumed-history"))
    logs = _logs(spark, root)
    dates = [r["ref_date"] for r in applied_dates(read_table(spark, root, "run_calendar")).orderBy("ref_date").collect()]
    early = [day for day in dates if day <= archived]
    if early:
        publish_merged(store, merge_dates(spark, logs, store, early), last=early[-1])
        logs = {name: log.where(F.col("transaction_date") > F.lit(archived)) for name, log in logs.items()}
    late = dates[len(early) :]
    for start in range(0, len(late), max(1, -(-len(late) // loads))):
        step = late[start : start + max(1, -(-len(late) // loads))]
        publish_merged(store, merge_dates(spark, logs, store, step), last=step[-1])
    return store.latest()


def fill_skipped_dates(spark: SparkSession, root: str) -> DataFrame:
    """Load the dates that the calendar skipped into the published history; the completed history.

    Only purchases that a skipped date can change are built again.
    """
    store = HistoryStore(spark, fresh_dir(spark, "filled-history"))
    store.publish(store.write_table(_history(spark, root, by_range=True), laid_out=True), label="scheduled loads")
    logs = _logs(spark, root)
    filled = fill_dates(store.latest(), logs, applied_dates(read_table(spark, root, "run_calendar")))
    store.publish(store.write_table(filled), label="with skipped dates")
    return store.latest()


def clean_change_logs(spark: SparkSession, root: str) -> DataFrame:
    """Write the three logs cleaned by the rule catalogue, and the rows set aside; the clean purchase log."""
    rules = quality.load_rules(read_table(spark, root, "quality_rule"))
    out = fresh_dir(spark, "clean-logs")
    for name, log in _logs(spark, root).items():
        clean, aside = clean_log(log, name, rules)
        clean.write.parquet(f"{out}/{name}")
        aside.write.parquet(f"{out}/quarantine/{name}")
    return spark.read.schema(LOG_SCHEMAS["purchase"]).parquet(f"{out}/purchase")


def buyer_erasure(spark: SparkSession, root: str, first: int = 1, last: int = 100) -> DataFrame:
    """Erase the buyers from ``first`` to ``last`` from the stored purchase log and the history; the new history.

    New copies are complete before the history is switched to them. Then the
    older ones, which still hold the ids, are removed.
    """
    from chronolake.sources import log_files

    buyers = spark.range(first, last + 1).withColumnRenamed("id", "buyer_id")
    stored = log_files.VersionedLog(spark, fresh_dir(spark, "purchase-log"), "purchase")
    stored.replace(read_table(spark, root, "purchase"))
    store = HistoryStore(spark, fresh_dir(spark, "erased-history"))
    store.publish(store.write_table(_history(spark, root, by_range=True), laid_out=True), label="before the erasure")

    erased = store.write_table(erase_buyers(store.latest(), buyers), laid_out=True)
    stored.replace(erase_buyers(stored.read(), buyers))
    store.publish(erased, label="after the erasure")
    stored.remove_older()
    store.remove_older()
    return store.latest()


def history_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the history as one version per applied date and read the newest back.

    The history is written once; each applied date becomes a published
    version showing the history as it stood after that date's load.
    """
    store = HistoryStore(spark, fresh_dir(spark, "published-history"))
    table = store.write_table(_history(spark, root, by_range=True), laid_out=True)
    dates = applied_dates(read_table(spark, root, "run_calendar"))
    store.publish_series(table, [r.ref_date for r in dates.orderBy("ref_date").collect()])
    return store.latest()


# -- approximate reports -------------------------------------------------------


def _approx_count(column: str) -> Column:
    """Approximate distinct count with an error of about 0.7%.

    The sketch lists the values of a small group, which keeps it small and its
    count exact; only large groups fill a register table.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, 14)).cast("double")


def approx_daily_gmv(spark: SparkSession, root: str) -> DataFrame:
    """Daily GMV with an approximate count of distinct purchases."""
    view = commerce.paid(_state_known_on(spark, root))
    return view.groupBy(F.col("release_date").alias("gmv_date"), "subsidiary").agg(
        F.sum("purchase_total_value").cast(SUM_MONEY).alias("gmv"),
        _approx_count("purchase_id").alias("approx_qty_purchases"),
    )


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct products (HyperLogLog++, 0.5% error)."""
    return read_table(spark, root, "product_item").agg(
        F.approx_count_distinct("product_id", 0.005).cast("double").alias("approx_distinct_products")
    )


def approx_distinct_buyers_per_producer(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers and exact paid purchases per producer in the current view."""
    view = commerce.paid(_state_known_on(spark, root))
    return view.groupBy("producer_id").agg(
        _approx_count("buyer_id").alias("approx_buyers"),
        F.count(F.lit(1)).cast("long").alias("paid_purchases"),
    )


def approx_top_producers(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Top producers by paid 2021 revenue with floating-point sums (map-side combined)."""
    purchases = commerce.paid(
        read_table(spark, root, "purchase").where(
            (F.col("order_date") >= F.lit(YEAR_START)) & (F.col("order_date") < F.lit(YEAR_END))
        )
    )
    totals = purchases.groupBy("producer_id").agg(
        F.sum(F.col("purchase_total_value").cast("double")).alias("approx_total_value")
    )
    return totals.orderBy(F.col("approx_total_value").desc_nulls_last(), F.col("producer_id").asc_nulls_last()).limit(k)


# -- landed files and log storage ----------------------------------------------


def _ingest_landed(spark: SparkSession, root: str, log: str) -> DataFrame:
    """Parse the landed lines of ``log`` once; write the typed log and the quarantine."""
    from chronolake.sources import landed_csv

    lines = read_table(spark, root, "landed_csv_line")
    parsed = landed_csv.parse_lines(lines, log).persist()
    out = fresh_dir(spark, f"landed-{log}")
    parsed.where("_ok").select("file_name", "line_number", *landed_csv.LOG_SCHEMAS[log].fieldNames()).write.parquet(
        f"{out}/typed"
    )
    parsed.where(~F.col("_ok")).select(
        "file_name", "line_number", F.lit(log).alias("log"), "line", "reason"
    ).write.parquet(f"{out}/quarantine")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/typed")


def csv_log_ingest_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Typed purchase rows of the landed purchase files; bad lines go to a quarantine table."""
    return _ingest_landed(spark, root, "purchase")


def csv_log_ingest_product_item(spark: SparkSession, root: str) -> DataFrame:
    """Typed item rows of the landed item files; bad lines go to a quarantine table."""
    return _ingest_landed(spark, root, "product_item")


def csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that are neither blank nor a header and fail parsing, with the reason."""
    from chronolake.sources import landed_csv

    return landed_csv.quarantine(read_table(spark, root, "landed_csv_line"))


def partitioned_log_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the three logs partitioned by load date; report the rows of every written partition."""
    from chronolake.sources import log_files

    out = fresh_dir(spark, "partitioned-logs")
    parts = []
    for name, log in _logs(spark, root).items():
        log_files.write_partitioned_log(log, f"{out}/{name}")
        parts.append(log_files.partition_counts(log_files.read_partitioned_log(spark, f"{out}/{name}", name), name))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def csv_export_logs(spark: SparkSession, root: str) -> DataFrame:
    """Export the three logs as CSV folders; return the purchase files read back."""
    from chronolake.sources import log_files

    out = fresh_dir(spark, "csv-export")
    for name, log in _logs(spark, root).items():
        log_files.write_log_csv(log, f"{out}/{name}")
    return log_files.read_log_csv(spark, f"{out}/purchase", "purchase")
