"""Every report with a plain-SQL statement gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import pytest

from chronolake.plans import jobs, report_sql
from tests.conftest import duck_for
from tests.helpers import assert_same_bag, spark_rows

CASES = {
    "purchase_snapshot": (jobs.purchase_snapshot, report_sql.PURCHASE_SNAPSHOT_SQL),
    "product_item_snapshot": (jobs.product_item_snapshot, report_sql.PRODUCT_ITEM_SNAPSHOT_SQL),
    "extra_info_snapshot": (jobs.extra_info_snapshot, report_sql.EXTRA_INFO_SNAPSHOT_SQL),
    "purchase_state": (jobs.purchase_state_report, report_sql.PURCHASE_STATE_SQL),
    "items_per_product": (jobs.items_per_product, report_sql.ITEMS_PER_PRODUCT_SQL),
    "orphan_references": (jobs.orphan_references, report_sql.ORPHAN_REFERENCES_SQL),
    "late_arrival_report": (jobs.late_arrival_report, report_sql.LATE_ARRIVAL_REPORT_SQL),
    "duplicate_event_report": (jobs.duplicate_event_report, report_sql.DUPLICATE_EVENT_REPORT_SQL),
    "distinct_products": (jobs.distinct_products, report_sql.DISTINCT_PRODUCTS_SQL),
    "classify_changes": (jobs.classify_changes, report_sql.CLASSIFY_CHANGES_SQL),
    "merge_actions": (jobs.merge_actions, report_sql.MERGE_ACTIONS_SQL),
    "entity_history": (jobs.entity_history, report_sql.ENTITY_HISTORY_SQL),
    "daily_changes": (jobs.daily_changes, report_sql.DAILY_CHANGES_SQL),
    "run_change_summary": (jobs.run_change_summary, report_sql.RUN_CHANGE_SUMMARY_SQL),
    "late_subsidiary_versions": (jobs.late_subsidiary_versions, report_sql.LATE_SUBSIDIARY_VERSIONS_SQL),
    "current_gmv_view": (jobs.current_gmv_view, report_sql.CURRENT_GMV_VIEW_SQL),
    "daily_gmv_by_subsidiary": (jobs.daily_gmv_by_subsidiary, report_sql.DAILY_GMV_BY_SUBSIDIARY_SQL),
    "daily_gmv_as_of": (jobs.daily_gmv_as_of, report_sql.DAILY_GMV_AS_OF_SQL),
    "gmv_as_of_report": (jobs.gmv_as_of_report, report_sql.GMV_AS_OF_REPORT_SQL),
    "gmv_restatement_by_order_date": (jobs.gmv_restatement_by_order_date, report_sql.GMV_RESTATEMENT_BY_ORDER_DATE_SQL),
    "top_producers_2021": (jobs.top_producers_2021, report_sql.TOP_PRODUCERS_2021_SQL),
    "top_producers_snapshot": (jobs.top_producers_snapshot, report_sql.TOP_PRODUCERS_SNAPSHOT_SQL),
    "top_products_per_producer": (jobs.top_products_per_producer, report_sql.TOP_PRODUCTS_PER_PRODUCER_SQL),
    "top_products_per_producer_snapshot": (
        jobs.top_products_per_producer_snapshot,
        report_sql.TOP_PRODUCTS_PER_PRODUCER_SNAPSHOT_SQL,
    ),
    "revenue_log_vs_snapshot": (jobs.revenue_log_vs_snapshot, report_sql.REVENUE_LOG_VS_SNAPSHOT_SQL),
    "field_change_trail": (jobs.field_change_trail, report_sql.FIELD_CHANGE_TRAIL_SQL),
    "gmv_adjustment_ledger": (jobs.gmv_adjustment_ledger, report_sql.GMV_ADJUSTMENT_LEDGER_SQL),
    "history_as_received": (
        lambda spark, root: jobs.history_as_received(spark, root).drop("row_hash"),
        report_sql.HISTORY_AS_RECEIVED_SQL,
    ),
    "rebuild_drift_by_date": (jobs.rebuild_drift_by_date, report_sql.REBUILD_DRIFT_BY_DATE_SQL),
    "purchase_value_reconciliation": (jobs.purchase_value_reconciliation, report_sql.PURCHASE_VALUE_RECONCILIATION_SQL),
    "producer_gmv_restatement": (jobs.producer_gmv_restatement, report_sql.PRODUCER_GMV_RESTATEMENT_SQL),
    "subsidiary_delay_distribution": (jobs.subsidiary_delay_distribution, report_sql.SUBSIDIARY_DELAY_DISTRIBUTION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    root = f"{data_root}/{folder}"
    df = job(spark, root)
    expected = duck_for(root).execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall()
    assert_same_bag(spark_rows(df), expected)


def test_ordered_reports_keep_their_order(spark, small, duck_small):
    df = jobs.daily_gmv_by_subsidiary(spark, small)
    got = [(r.gmv_date, r.subsidiary) for r in df.collect()]
    want = duck_small.execute(
        f"SELECT gmv_date, subsidiary FROM ({report_sql.DAILY_GMV_BY_SUBSIDIARY_SQL})"
    ).fetchall()
    assert got == [tuple(r) for r in want]
