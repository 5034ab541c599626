"""The streamed GMV report equals the batch report after every micro-batch, replays and tidying included."""

from __future__ import annotations

import random
from decimal import Decimal

from chronolake.operators.state import purchase_state
from chronolake.plans import commerce
from chronolake.streaming import reports
from tests.helpers import assert_same_bag, spark_rows
from tests.test_backfill import D, extra_row, item_row, logs, purchase_row


def test_report_follows_each_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reports, "TIDY_EVERY", 2)
    rng = random.Random(5)
    report = reports.DailyGmv(spark, str(tmp_path / "report"))
    assert report.read().count() == 0
    seen: tuple[list, list, list] = ([], [], [])
    for batch_id in range(4):
        # Load dates come in any order, so some rows are older than what is known.
        day = lambda: D(2023, 1, rng.randrange(1, 9))
        purchases = [
            purchase_row(
                rng.choice([1, 2, 3, None]),
                day(),
                release_date=rng.choice([None, D(2023, 1, 1), D(2023, 1, 2)]),
                purchase_total_value=rng.choice([None, Decimal("5.00"), Decimal("7.50")]),
            )
            for _ in range(0 if batch_id == 2 else 4)
        ]
        batch = (purchases, [item_row(100, day())], [extra_row(rng.choice([1, 2, 3]), day(), rng.choice(["nacional", "internacional", None]))])
        for rows, new in zip(seen, batch):
            rows.extend(new)
        arrived = dict(zip(("purchase", "product_item", "purchase_extra_info"), logs(spark, *batch)))
        report.apply(arrived, batch_id)
        if batch_id >= 2:
            # As after a restart by a new process.
            report = reports.DailyGmv(spark, str(tmp_path / "report"))
            report.apply(arrived, batch_id)
        expected = commerce.daily_gmv(commerce.paid(purchase_state(*logs(spark, *seen), None)))
        assert_same_bag(spark_rows(report.read()), spark_rows(expected))
