"""Quality rules: semantics on built inputs and agreement with a direct count on real tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from chronolake.operators import quality
from chronolake.operators.quality import Rule
from chronolake.sources.tables import read_table


def _one(spark, values, rule, dtype="long"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return quality.evaluate(df, [rule]).collect()[0]


def test_not_null_tolerance_is_exact(spark):
    rule = Rule(1, "t", "not_null", "c", mostly=Decimal("0.90"))
    assert _one(spark, [None] * 10 + [1] * 90, rule).success
    res = _one(spark, [None] * 11 + [1] * 89, rule)
    assert not res.success and res.unexpected_count == 11 and res.missing_count == 11


def test_share_at_the_boundary_passes(spark):
    rule = Rule(1, "t", "between", "c", min_value="1", mostly=Decimal("0.93"))
    assert _one(spark, [0] * 7 + [5] * 93, rule).success


def test_all_null_column(spark):
    values = [None] * 5
    assert _one(spark, values, Rule(1, "t", "between", "c", min_value="1")).success
    assert _one(spark, values, Rule(2, "t", "in_set", "c", value_set=("a",)), "string").success
    assert not _one(spark, values, Rule(3, "t", "not_null", "c")).success


def test_date_bounds_and_sets(spark):
    import datetime as dt

    res = _one(spark, [dt.date(2019, 12, 31), dt.date(2020, 1, 1)], Rule(1, "t", "between", "c", min_value="2020-01-01"), "date")
    assert res.unexpected_count == 1
    res = _one(spark, ["nacional", "Nacional", " nacional"], Rule(2, "t", "in_set", "c", value_set=("nacional",)), "string")
    assert res.unexpected_count == 2
    res = _one(spark, [True, False, None], Rule(3, "t", "in_set", "c", value_set=("true", "false")), "boolean")
    assert res.unexpected_count == 0 and res.element_count == 3


def test_row_count_on_empty_table_fails(spark):
    res = _one(spark, [], Rule(1, "t", "row_count_between", None, min_value="1"))
    assert not res.success and res.unexpected_count == 1 and res.element_count == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_suite_counts_match_direct_counts(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rules = quality.load_rules(read_table(spark, root, "quality_rule"), quality.SOURCE_TABLES)
    results = {r.rule_id: r for r in quality.run_suites({t: read_table(spark, root, t) for t in quality.SOURCE_TABLES}, rules).collect()}
    assert len(results) == len(rules) == 29
    for rule in rules:
        pdf = read_table(spark, root, rule.table_name).toPandas()
        res = results[rule.rule_id]
        assert res.element_count == len(pdf)
        if rule.rule != "row_count_between" and rule.column_name is None:
            assert not res.success
        elif rule.rule == "not_null":
            assert res.unexpected_count == pdf[rule.column_name].isna().sum()
        elif rule.rule == "between":
            col = pdf[rule.column_name].dropna()
            low = type(col.iloc[0])(rule.min_value) if len(col) and not hasattr(col.iloc[0], "year") else None
            if low is not None:
                assert res.unexpected_count == (col < low).sum()
        elif rule.rule == "in_set":
            col = pdf[rule.column_name].dropna()
            assert res.unexpected_count == (~col.isin(rule.value_set)).sum()


def test_odd_data_fails_the_source_gate(spark, data_root):
    root = f"{data_root}/odd"
    rules = quality.load_rules(read_table(spark, root, "quality_rule"), quality.SOURCE_TABLES)
    results = quality.run_suites({t: read_table(spark, root, t) for t in quality.SOURCE_TABLES}, rules)
    assert not quality.passed(results)


def test_violation_rows_match_unexpected_counts(spark, small):
    rules = quality.load_rules(read_table(spark, small, "quality_rule"), quality.SOURCE_TABLES)
    tables = {t: read_table(spark, small, t) for t in quality.SOURCE_TABLES}
    results = {r.rule_id: r.unexpected_count for r in quality.run_suites(tables, rules).collect()}
    rows = None
    for name, df in tables.items():
        part = quality.violation_rows(df, name, rules)
        rows = part if rows is None else rows.unionByName(part)
    counts = {r.rule_id: r["count"] for r in rows.groupBy("rule_id").count().collect()}
    for rule in rules:
        if rule.rule != "row_count_between":
            assert counts.get(rule.rule_id, 0) == results[rule.rule_id]
