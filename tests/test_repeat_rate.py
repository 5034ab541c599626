"""Monthly repeat buyers against a plain count."""

from __future__ import annotations

import datetime as dt

from chronolake.plans.commerce import buyer_repeat_rate


def test_buyers_count_once_a_month_and_missing_buyers_not_at_all(spark):
    day = dt.date
    rows = [(1, day(2021, 1, 1)), (1, day(2021, 1, 31)), (0, day(2021, 1, 5)), (1, day(2021, 2, 1)), (None, day(2021, 3, 1))]
    found = buyer_repeat_rate(spark.createDataFrame(rows, "buyer_id long, release_date date")).collect()
    assert sorted(map(tuple, found)) == [(day(2021, 1, 1), 2, 1, 0.5), (day(2021, 2, 1), 1, 0, 0.0)]
