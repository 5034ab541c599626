"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from chronolake.plans import commerce, jobs


def test_distinct_products_within_two_percent(spark, small):
    exact = jobs.distinct_products(spark, small).first()[0]
    approx = jobs.approx_distinct_products(spark, small).first()[0]
    assert abs(approx - exact) <= 0.02 * exact


def test_daily_gmv_groups_and_counts(spark, small):
    exact = {(r.gmv_date, r.subsidiary): r for r in jobs.daily_gmv_by_subsidiary(spark, small).collect()}
    approx = {(r.gmv_date, r.subsidiary): r for r in jobs.approx_daily_gmv(spark, small).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        assert approx[key].gmv == row.gmv
        assert abs(approx[key].approx_qty_purchases - row.qty_purchases) <= 0.05 * row.qty_purchases


def test_buyers_per_producer(spark, small):
    view = commerce.gmv_current(jobs._history(spark, small))
    exact = {r.producer_id: r for r in view.groupBy("producer_id").agg(F.count_distinct("buyer_id").alias("b"), F.count("*").alias("n")).collect()}
    for r in jobs.approx_distinct_buyers_per_producer(spark, small).collect():
        assert abs(r.approx_buyers - exact[r.producer_id].b) <= 0.05 * exact[r.producer_id].b
        assert r.paid_purchases == exact[r.producer_id].n


def test_top_producers_band(spark, small):
    exact = {r.producer_id: float(r.total_value) for r in jobs.top_producers_2021(spark, small, k=10_000).collect() if r.total_value is not None}
    t = sorted(exact.values(), reverse=True)[min(49, len(exact) - 1)]
    got = {r.producer_id: r.approx_total_value for r in jobs.approx_top_producers(spark, small).collect()}
    assert len(got) <= 50
    for pid, value in got.items():
        assert abs(value - exact[pid]) <= 0.01 * exact[pid]
        assert exact[pid] >= 0.98 * t
    assert all(pid in got for pid, v in exact.items() if v > 1.02 * t)
