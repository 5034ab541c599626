"""The one-pass history equals the date-by-date definition and the golden cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chronolake.functions.temporal import applied_dates
from chronolake.operators import scd2
from chronolake.operators.backfill import backfill, backfill_over_dates
from chronolake.operators.history_sql import HISTORY_BY_DATE_SQL
from chronolake.operators.state import purchase_state
from chronolake.schemas import GMV_HIST, PRODUCT_ITEM, PURCHASE, PURCHASE_EXTRA_INFO, RUN_CALENDAR
from chronolake.sources.tables import read_logs, read_table
from tests.conftest import duck_for
from tests.helpers import assert_same_bag, spark_rows

D = dt.date


def purchase_row(pid, day, ts_hour=12, **kw):
    row = dict(
        purchase_id=pid, purchase_partition=1, buyer_id=10, prod_item_id=100, prod_item_partition=1,
        order_date=D(2023, 1, 20), release_date=None, producer_id=7, purchase_total_value=Decimal("50.00"),
        purchase_status="APROVADA", transaction_datetime=dt.datetime.combine(day, dt.time(ts_hour)),
        transaction_date=day,
    )
    row.update(kw)
    return tuple(row[c] for c in PURCHASE.fieldNames())


def item_row(iid, day, value="10.00", qty=1, product=5, part=1):
    return (iid, part, product, qty, Decimal(value), dt.datetime.combine(day, dt.time(12)), day)


def extra_row(pid, day, subsidiary, part=1):
    return (pid, part, subsidiary, dt.datetime.combine(day, dt.time(12)), day)


def calendar(spark, dates):
    return spark.createDataFrame([(i + 1, d, 1) for i, d in enumerate(dates)], RUN_CALENDAR)


def logs(spark, purchases, items=(), extras=()):
    return (
        spark.createDataFrame(list(purchases), PURCHASE),
        spark.createDataFrame(list(items), PRODUCT_ITEM),
        spark.createDataFrame(list(extras), PURCHASE_EXTRA_INFO),
    )


def merged_date_by_date(spark, p, i, x, dates):
    history = spark.createDataFrame([], GMV_HIST)
    for day in dates:
        history = scd2.scd2_merge(history, purchase_state(p, i, x, day), day)
        history = spark.createDataFrame(history.collect(), GMV_HIST)
    return history


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_equals_date_by_date_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    p, i, x = read_logs(spark, root)
    history = backfill(p, i, x, read_table(spark, root, "run_calendar"))
    columns = [c for c in history.columns if c != "row_hash"]
    expected = duck_for(root).execute(f"SELECT {', '.join(columns)} FROM ({HISTORY_BY_DATE_SQL})").fetchall()
    assert_same_bag(spark_rows(history, columns), expected)


def test_golden_purchase_55(spark):
    dates = [D(2023, 1, 20), D(2023, 2, 5), D(2023, 4, 10), D(2023, 7, 15)]
    p, i, x = logs(
        spark,
        [
            purchase_row(55, dates[0], buyer_id=15947),
            purchase_row(55, dates[1], buyer_id=160001),
            purchase_row(55, dates[2], buyer_id=160001, purchase_total_value=Decimal("80.00")),
            purchase_row(55, dates[3], buyer_id=160001, purchase_total_value=Decimal("80.00"), release_date=D(2023, 3, 1)),
        ],
    )
    history = backfill(p, i, x, calendar(spark, dates)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.is_current, r.buyer_id, r.release_date, r.purchase_total_value) for r in history] == [
        (dates[0], dates[1], False, 15947, None, Decimal("50.00")),
        (dates[1], dates[2], False, 160001, None, Decimal("50.00")),
        (dates[2], dates[3], False, 160001, None, Decimal("80.00")),
        (dates[3], None, True, 160001, D(2023, 3, 1), Decimal("80.00")),
    ]


def test_calendar_with_fewer_dates_collapses_changes(spark):
    p, i, x = logs(
        spark,
        [purchase_row(55, D(2023, 1, 20)), purchase_row(55, D(2023, 2, 5), buyer_id=11), purchase_row(55, D(2023, 7, 15), buyer_id=12)],
    )
    history = backfill(p, i, x, calendar(spark, [D(2023, 1, 20), D(2023, 7, 15)]))
    assert sorted((r.valid_from, r.buyer_id) for r in history.collect()) == [(D(2023, 1, 20), 10), (D(2023, 7, 15), 12)]


def test_later_dated_event_with_older_timestamp_never_wins(spark):
    p, i, x = logs(
        spark,
        [
            purchase_row(1, D(2023, 1, 20), ts_hour=12, buyer_id=1),
            purchase_row(1, D(2023, 2, 5), ts_hour=12, buyer_id=2, transaction_datetime=dt.datetime(2023, 1, 19, 8)),
        ],
    )
    history = backfill(p, i, x, calendar(spark, [D(2023, 1, 20), D(2023, 2, 5)])).collect()
    assert [(r.buyer_id, r.valid_to) for r in history] == [(1, None)]


def test_late_subsidiary_and_shared_item_price_change(spark):
    days = [D(2023, 1, 1), D(2023, 1, 4), D(2023, 2, 1)]
    p, i, x = logs(
        spark,
        [purchase_row(1, days[0]), purchase_row(2, days[0], purchase_partition=2)],
        [item_row(100, days[0], "10.00"), item_row(100, days[2], "12.00")],
        [extra_row(1, days[1], "nacional"), extra_row(2, days[1], "nacional", part=9)],
    )
    history = backfill(p, i, x, calendar(spark, days))
    got = sorted((r.purchase_id, r.valid_from, r.subsidiary, r.purchase_value) for r in history.collect())
    assert got == [
        (1, days[0], None, Decimal("10.00")),
        (1, days[1], "nacional", Decimal("10.00")),
        (1, days[2], "nacional", Decimal("12.00")),
        (2, days[0], None, Decimal("10.00")),
        (2, days[2], None, Decimal("12.00")),
    ]


def test_resend_with_only_a_new_timestamp_opens_nothing(spark):
    days = [D(2023, 1, 1), D(2023, 1, 2)]
    p, i, x = logs(spark, [purchase_row(1, days[0]), purchase_row(1, days[1], ts_hour=9)])
    history = backfill(p, i, x, calendar(spark, days)).collect()
    assert len(history) == 1 and history[0].transaction_date == days[0]


def test_state_returning_to_old_values_is_a_new_version(spark):
    days = [D(2023, 1, 1), D(2023, 1, 2), D(2023, 1, 3)]
    values = ["50.00", "80.00", "50.00"]
    p, i, x = logs(spark, [purchase_row(1, d, purchase_total_value=Decimal(v)) for d, v in zip(days, values)])
    history = backfill(p, i, x, calendar(spark, days)).orderBy("valid_from").collect()
    assert [str(r.purchase_total_value) for r in history] == values
    assert history[0].row_hash == history[2].row_hash != history[1].row_hash


def test_backfill_equals_repeated_merges(spark, small):
    p, i, x = read_logs(spark, small)
    dates = [r.ref_date for r in applied_dates(read_table(spark, small, "run_calendar")).orderBy("ref_date").collect()]
    chosen = dates[::40] + [dates[-1]]
    dates_df = spark.createDataFrame([(d,) for d in chosen], "ref_date date")
    one_pass = backfill_over_dates(p, i, x, dates_df)
    assert_same_bag(spark_rows(one_pass), spark_rows(merged_date_by_date(spark, p, i, x, chosen)))


def test_input_order_and_layout_do_not_matter(spark, small):
    p, i, x = read_logs(spark, small)
    cal = read_table(spark, small, "run_calendar")
    base = backfill(p, i, x, cal)
    shuffled = backfill(p.repartition(7).orderBy(F.rand(3)), i.repartition(3), x.repartition(5), cal)
    assert_same_bag(spark_rows(base), spark_rows(shuffled))
