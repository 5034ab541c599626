"""Single-date merges: classification, the ordering guard, the unguarded result and chain checks."""

from __future__ import annotations


import pytest

from chronolake.operators import integrity, scd2
from chronolake.operators.backfill import backfill
from chronolake.operators.state import purchase_state
from tests.test_backfill import D, calendar, logs, purchase_row


def golden_logs(spark):
    days = [D(2023, 1, 20), D(2023, 4, 10), D(2023, 7, 15)]
    p, i, x = logs(
        spark,
        [
            purchase_row(55, days[0], buyer_id=1),
            purchase_row(55, days[1], buyer_id=2),
            purchase_row(55, days[2], buyer_id=3),
        ],
    )
    return days, p, i, x


def test_rerun_of_last_date_is_a_noop(spark):
    days, p, i, x = golden_logs(spark)
    history = backfill(p, i, x, calendar(spark, days)).cache()
    again = scd2.scd2_merge(history, purchase_state(p, i, x, days[-1]), days[-1])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, history.collect()))


def test_backdated_change_is_rejected_by_default(spark):
    days, p, i, x = golden_logs(spark)
    history = backfill(p, i, x, calendar(spark, [days[0], days[2]]))
    with pytest.raises(scd2.OutOfOrderMerge):
        scd2.scd2_merge(history, purchase_state(p, i, x, days[1]), days[1])


def test_backdated_change_with_guard_off_inverts_an_interval(spark):
    days, p, i, x = golden_logs(spark)
    history = backfill(p, i, x, calendar(spark, [days[0], days[2]]))
    merged = scd2.scd2_merge(history, purchase_state(p, i, x, days[1]), days[1], on_out_of_order="allow")
    rows = sorted((r.valid_from, r.valid_to, r.is_current) for r in merged.collect())
    assert rows == [(days[0], days[2], False), (days[1], None, True), (days[2], days[1], False)]
    violations = {(r.valid_from, r.violation) for r in integrity.chain_violations(merged).collect()}
    assert (days[2], "inverted") in violations


def test_earlier_date_merged_last_gives_two_current_rows(spark):
    days, p, i, x = golden_logs(spark)
    history = backfill(p, i, x, calendar(spark, [days[2]]))
    merged = scd2.scd2_merge(history, purchase_state(p, i, x, days[0]), days[0], on_out_of_order="allow")
    assert sum(r.is_current for r in merged.collect()) == 2


def test_repeated_date_after_new_event_duplicates_a_key(spark):
    days, p, i, x = golden_logs(spark)
    history = backfill(p, i, x, calendar(spark, [days[2]]))
    later = logs(spark, [purchase_row(55, days[2], ts_hour=20, buyer_id=9)])[0]
    state = purchase_state(p.unionByName(later), i, x, days[2])
    merged = scd2.scd2_merge(history, state, days[2], on_out_of_order="allow")
    dups = integrity.duplicate_keys(merged).collect()
    assert [(r.purchase_id, r.valid_from, r.qtd) for r in dups] == [(55, days[2], 2)]
    assert {r.violation for r in integrity.chain_violations(merged).collect()} >= {"empty"}


def test_value_moving_between_nullable_columns_is_a_change(spark):
    day = D(2023, 1, 1)
    p, i, x = logs(spark, [purchase_row(1, day, buyer_id=5, producer_id=None)])
    history = backfill(p, i, x, calendar(spark, [day]))
    moved = logs(spark, [purchase_row(1, D(2023, 1, 2), buyer_id=None, producer_id=5)])[0]
    state = purchase_state(moved, i, x, D(2023, 1, 2))
    kinds = [r.change_type for r in scd2.classify_changes(state, history, D(2023, 1, 2)).collect()]
    assert kinds == ["CHANGED"]


def test_merge_actions_fan_out(spark):
    day = D(2023, 1, 2)
    rows = spark.createDataFrame(
        [(1, "NEW"), (2, "CHANGED"), (3, "UNCHANGED")], "purchase_id long, change_type string"
    )
    got = sorted((r.purchase_id, r.merge_action) for r in scd2.merge_actions(rows).collect())
    assert got == [(1, "OPEN"), (2, "CLOSE"), (2, "OPEN")]


def test_as_of_on_a_closing_date_returns_the_successor(spark):
    days, p, i, x = golden_logs(spark)
    history = backfill(p, i, x, calendar(spark, days))
    assert [r.buyer_id for r in scd2.as_of(history, days[1]).collect()] == [2]
    assert scd2.as_of(history, D(2023, 1, 1)).count() == 0


def test_correct_history_has_no_violations(spark, small):
    from chronolake.sources.tables import read_logs, read_table

    p, i, x = read_logs(spark, small)
    history = backfill(p, i, x, read_table(spark, small, "run_calendar"))
    assert integrity.chain_violations(history).count() == 0
    assert integrity.duplicate_keys(history).count() == 0
