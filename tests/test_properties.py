"""Properties of the history build on random small logs and on the shared tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chronolake.functions.temporal import applied_dates
from chronolake.operators import scd2
from chronolake.operators.backfill import backfill, backfill_over_dates
from chronolake.operators.history_sql import HISTORY_BY_DATE_SQL
from chronolake.schemas import PRODUCT_ITEM, PURCHASE, PURCHASE_EXTRA_INFO, RUN_CALENDAR
from chronolake.sources.tables import read_logs, read_table
from tests.helpers import assert_same_bag, spark_rows

BASE = dt.date(2023, 1, 1)
# Small domains on purpose, so that ties, repeats and changing keys are common.
day = st.integers(0, 6).map(lambda n: BASE + dt.timedelta(days=n))
hour = st.integers(0, 2)
small = st.one_of(st.none(), st.integers(1, 2))


@st.composite
def logs(draw):
    purchases = []
    for pid in range(1, draw(st.integers(1, 3)) + 1):
        for _ in range(draw(st.integers(1, 4))):
            d = draw(day)
            event = dt.datetime.combine(d - dt.timedelta(days=draw(st.integers(0, 2))), dt.time(draw(hour)))
            purchases.append((
                pid, draw(small), draw(small), draw(st.sampled_from([None, 10, 11])), draw(st.sampled_from([None, 1])),
                BASE, draw(st.one_of(st.none(), day)), draw(small), draw(st.sampled_from([None, Decimal("5.00"), Decimal("7.50")])),
                draw(st.sampled_from(["INICIADA", "APROVADA", " APROVADA", None])), event, d,
            ))
    items = []
    for iid in (10, 11):
        for _ in range(draw(st.integers(0, 3))):
            d = draw(day)
            items.append((iid, draw(st.sampled_from([1, None])), draw(small), draw(small), draw(st.sampled_from([Decimal("1.00"), Decimal("2.00")])),
                          dt.datetime.combine(d, dt.time(draw(hour))), d))
    extras = []
    for pid in range(1, 4):
        for _ in range(draw(st.integers(0, 2))):
            d = draw(day)
            extras.append((pid, draw(small), draw(st.sampled_from(["nacional", "internacional", None, "Nacional"])),
                           dt.datetime.combine(d, dt.time(draw(hour))), d))
    dates = sorted(draw(st.lists(day, min_size=1, max_size=5, unique=True)))
    return purchases, items, extras, dates


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(logs())
def test_one_pass_history_matches_the_definition_on_random_logs(spark, generated):
    purchases, items, extras, dates = generated
    p = spark.createDataFrame(purchases, PURCHASE)
    i = spark.createDataFrame(items, PRODUCT_ITEM)
    x = spark.createDataFrame(extras, PURCHASE_EXTRA_INFO)
    cal = spark.createDataFrame([(k + 1, d, 1) for k, d in enumerate(dates)], RUN_CALENDAR)
    history = backfill(p, i, x, cal)
    columns = [c for c in history.columns if c != "row_hash"]
    con = duckdb.connect()
    for name, df in (("purchase", p), ("product_item", i), ("purchase_extra_info", x), ("run_calendar", cal)):
        con.register(f"{name}_frame", df.toPandas() if df.count() else spark.createDataFrame([], df.schema).toPandas())
        schema = ", ".join(f"CAST({f.name} AS {_duck_type(f.dataType)}) AS {f.name}" for f in df.schema.fields)
        con.execute(f"CREATE VIEW {name} AS SELECT {schema} FROM {name}_frame")
    expected = con.execute(f"SELECT {', '.join(columns)} FROM ({HISTORY_BY_DATE_SQL})").fetchall()
    assert_same_bag(spark_rows(history, columns), expected)


def _duck_type(data_type) -> str:
    name = data_type.simpleString()
    return {"bigint": "BIGINT", "int": "INTEGER", "date": "DATE", "timestamp_ntz": "TIMESTAMP", "string": "VARCHAR"}.get(
        name, name.upper()
    )


def test_later_loads_never_change_an_earlier_as_of_answer(spark, data_root):
    root = f"{data_root}/sf0.001"
    p, i, x = read_logs(spark, root)
    dates = [r.ref_date for r in applied_dates(read_table(spark, root, "run_calendar")).orderBy("ref_date").collect()]
    cut = dates[len(dates) // 2]
    early = backfill_over_dates(p, i, x, spark.createDataFrame([(d,) for d in dates if d <= cut], "ref_date date"))
    full = backfill(p, i, x, read_table(spark, root, "run_calendar"))
    for probe in (dates[len(dates) // 4], cut):
        drop_end = [c for c in early.columns if c not in ("valid_to", "is_current")]
        assert_same_bag(spark_rows(scd2.as_of(early, probe), drop_end), spark_rows(scd2.as_of(full, probe), drop_end))
