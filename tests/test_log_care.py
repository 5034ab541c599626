"""Cleaning, erasure, lifecycle audit and recommendations against plain definitions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import defaultdict
from decimal import Decimal
from itertools import product

from chronolake.operators import quality
from chronolake.operators.cleaning import clean_log
from chronolake.operators.erasure import erase_buyers
from chronolake.operators.state import with_row_hash
from chronolake.plans import audits, commerce, jobs
from chronolake.schemas import PURCHASE, QUALITY_RULE
from chronolake.sources.log_files import VersionedLog
from chronolake.sources.tables import read_table
from tests.helpers import assert_same_bag, spark_rows
from tests.test_backfill import D, purchase_row

STATUSES = ["INICIADA", "APROVADA", "CANCELADA", "REEMBOLSADA"]


def test_cleaning_conforms_blanks_and_sets_aside(spark):
    day = D(2023, 1, 1)
    one, most = Decimal("1.00"), Decimal("0.95")
    rules = quality.load_rules(
        spark.createDataFrame(
            [
                (1, "purchase", "row_count_between", None, "1", None, None, one),
                (2, "purchase", "not_null", "order_date", None, None, None, one),
                (3, "purchase", "between", "purchase_total_value", "0", None, None, one),
                (4, "purchase", "between", "buyer_id", "1", None, None, most),
                (5, "purchase", "in_set", "purchase_status", None, None, STATUSES, most),
                (6, "product_item", "not_null", "product_id", None, None, None, one),
            ],
            QUALITY_RULE,
        )
    )
    rows = [
        purchase_row(1, day, purchase_status="\u00a0aprovada\t"),
        purchase_row(1, day),
        purchase_row(2, day, purchase_status="\u0131niciada"),
        purchase_row(3, day, buyer_id=0, purchase_status=None),
        purchase_row(4, day, order_date=None, purchase_total_value=Decimal("-1.00"), purchase_status=" aprovada"),
        purchase_row(5, day, purchase_total_value=None),
    ]
    clean, aside = clean_log(spark.createDataFrame(rows, PURCHASE), "purchase", rules)
    expected = [
        purchase_row(1, day),
        purchase_row(2, day, purchase_status=None),
        purchase_row(3, day, buyer_id=None, purchase_status=None),
        purchase_row(5, day, purchase_total_value=None),
    ]
    assert_same_bag(spark_rows(clean), expected)
    assert_same_bag(spark_rows(aside), [(*rows[4], [2, 3])])


def test_cleaned_purchases_pass_the_column_rules(spark, small):
    rules = quality.load_rules(read_table(spark, small, "quality_rule"), ("purchase",))
    results = quality.evaluate(jobs.clean_change_logs(spark, small), rules).collect()
    assert results and all(r.unexpected_count == 0 for r in results)


def test_lifecycles_equal_every_reading_of_unknown_statuses(spark):
    allowed = {("INICIADA",), ("INICIADA", "APROVADA"), ("INICIADA", "CANCELADA"), ("INICIADA", "APROVADA", "REEMBOLSADA")}
    rng = random.Random(1)
    written = {s: s for s in STATUSES} | {" iniciada\u3000": "INICIADA", "Aprovada": "APROVADA", "other": None, None: None}
    rows, expected = [], {}
    for pid in range(1, 160):
        statuses = [rng.choice(["INICIADA", *written]) for _ in range(rng.randrange(1, 5))]
        for k, status in enumerate(statuses):
            row = purchase_row(pid, D(2023, 1, 1 + k), purchase_status=status, release_date=D(2023, 2, 1) if k == 2 else None)
            rows += [row] * rng.randrange(1, 3)
        known = [written[s] for s in statuses]
        readings = product(*[[s] if s else STATUSES for s in known])
        steps = {tuple(s for k, s in enumerate(r) if k == 0 or r[k - 1] != s) for r in readings}
        if not steps & allowed:
            expected[pid] = (known, len(statuses) == 3)
    rng.shuffle(rows)
    found = audits.impossible_lifecycles(spark.createDataFrame(rows, PURCHASE)).collect()
    assert {r.purchase_id: (r.statuses, r.paid) for r in found} == expected and len(expected) > 20


def test_also_bought_counts_shared_buyers(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 0, *range(1, 40)]), rng.choice([None, 0, *range(1, 25)])) for _ in range(500)]
    buyers = defaultdict(set)
    for buyer, item in rows:
        if buyer and item:
            buyers[item].add(buyer)
    expected = []
    for item, own in buyers.items():
        shared = sorted((-len(own & theirs), other) for other, theirs in buyers.items() if other != item and own & theirs)
        expected += [(item, k, other, -n, len(own), -n / len(own)) for k, (n, other) in enumerate(shared[:10], 1)]
    assert_same_bag(spark_rows(commerce.also_bought(spark.createDataFrame(rows, "buyer_id long, product_id long"))), expected)


def test_erased_buyers_leave_everything_else(spark, small):
    before = {(r.purchase_id, r.valid_from): r for r in jobs._history(spark, small).collect()}
    buyers = sorted({r.buyer_id for r in before.values() if r.buyer_id})[:20]
    erased = jobs.buyer_erasure(spark, small, buyers[0], buyers[-1])
    after = {(r.purchase_id, r.valid_from): r for r in erased.collect()}
    hashes = {(r.purchase_id, r.valid_from): r.row_hash for r in with_row_hash(erased.drop("row_hash")).collect()}
    assert after.keys() == before.keys()
    changed = 0
    for key, row in after.items():
        old = before[key].asDict()
        if old["buyer_id"] is not None and buyers[0] <= old["buyer_id"] <= buyers[-1]:
            changed += 1
            old |= {"buyer_id": None, "row_hash": hashes[key]}
        assert row.asDict() == old
    assert changed
    again = erase_buyers(erased, spark.createDataFrame([(b,) for b in buyers], "buyer_id long"))
    assert_same_bag(spark_rows(again), spark_rows(erased))
