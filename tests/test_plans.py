"""Plan shape: no Python in the hot path, filters reach the scan, snapshots combine map-side."""

from __future__ import annotations

import datetime as dt

import pytest

from chronolake.functions.temporal import applied_dates
from chronolake.operators.backfill import backfill_over_dates, fill_dates
from chronolake.plans import jobs
from chronolake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [jobs.purchase_snapshot, jobs.history_backfill, jobs.daily_gmv_by_subsidiary, jobs.top_products_per_producer, jobs.rule_violation_rows],
)
def test_no_python_udfs(spark, small, job):
    plan = _plan(job(spark, small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_snapshot_cut_off_is_pushed_to_the_scan(spark, small):
    plan = _plan(jobs.purchase_snapshot(spark, small, dt.date(2021, 6, 30)))
    assert "PushedFilters: [IsNotNull(transaction_date), LessThanOrEqual(transaction_date,2021-06-30)]" in plan


def test_snapshot_aggregates_partially_before_the_shuffle(spark, small):
    plan = _plan(jobs.purchase_snapshot(spark, small))
    assert plan.count("partial_max") >= 1


def test_top_k_has_no_full_sort(spark, small):
    plan = _plan(jobs.top_producers_2021(spark, small))
    assert "TakeOrderedAndProject" in plan


def test_purchases_of_a_popular_item_are_split(spark, data_root):
    settings = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        state = jobs.purchase_state_report(spark, f"{data_root}/sf0.01")
        state.collect()
        assert "skew=true" in _plan(state)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def fixed_plans(spark):
    """Plans as for large tables: nothing is sent to every task unless the code asks for it."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _logs_and_dates(spark, root):
    logs = {name: read_table(spark, root, name) for name in ("purchase", "product_item", "purchase_extra_info")}
    return logs, applied_dates(read_table(spark, root, "run_calendar"))


def test_history_shuffles_each_log_once(spark, small, fixed_plans):
    logs, dates = _logs_and_dates(spark, small)
    plan = _plan(backfill_over_dates(*logs.values(), dates))
    # Three logs; the item keys of the purchases and the items to each other; the item values back.
    assert plan.count("- Exchange hashpartitioning") == 6


def test_a_history_to_be_stored_is_not_shuffled_again_for_its_ranges(spark, small, fixed_plans):
    logs, dates = _logs_and_dates(spark, small)
    plan = _plan(backfill_over_dates(*logs.values(), dates, by_range=True))
    # Items; the item keys of the purchases; both to each other; then purchases, subsidiaries and item values together.
    assert plan.count("- Exchange hashpartitioning") == 4
    assert plan.count("- Exchange rangepartitioning(purchase_id") == 1


def test_skipped_dates_find_the_purchases_to_rebuild_once(spark, small):
    logs, dates = _logs_and_dates(spark, small)
    history = jobs.history_backfill(spark, small)
    assert "touched-purchases" in _plan(fill_dates(history, logs, dates))


def test_a_merge_compares_the_state_with_the_history_once(spark, small):
    assert "purchase.parquet" not in _plan(jobs.scd2_merge(spark, small))
