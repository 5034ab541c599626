"""Loads that go on from stored rows, and skipped dates loaded later, equal one build from complete logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chronolake.operators.backfill import backfill, backfill_over_dates
from chronolake.plans import jobs
from chronolake.sources.tables import read_logs, read_table
from tests.helpers import assert_same_bag, spark_rows


@pytest.mark.parametrize(("archived", "loads"), [(dt.date(2021, 12, 31), 2), (dt.date(2021, 3, 14), 5), (dt.date(2020, 1, 1), 1)])
def test_resumed_loads_equal_the_backfill(spark, small, archived, loads):
    expected = backfill(*read_logs(spark, small), read_table(spark, small, "run_calendar"))
    assert_same_bag(spark_rows(jobs.resume_history_load(spark, small, archived, loads)), spark_rows(expected))


def test_filled_history_equals_a_build_over_every_day(spark, small):
    first, last = read_table(spark, small, "run_calendar").agg(F.min("ref_date"), F.max("ref_date")).first()
    days = spark.createDataFrame([(first + dt.timedelta(k),) for k in range((last - first).days + 1)], "ref_date date")
    expected = backfill_over_dates(*read_logs(spark, small), days)
    assert_same_bag(spark_rows(jobs.fill_skipped_dates(spark, small)), spark_rows(expected))
