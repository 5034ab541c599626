"""Declarative data-quality rules compiled to Spark aggregates.

A rule catalogue is a small table (one row per rule). Each table's rules are
compiled into aggregate expressions and evaluated in a single scan of the
table; the one-row result is unpivoted into one row per rule. Tolerances are
compared exactly in decimal arithmetic: a rule passes when
``measured - unexpected >= mostly * measured``, or when nothing is measured.

Rule kinds:

* ``row_count_between``: the row count lies within the inclusive bounds.
* ``not_null``: every row is measured, NULLs are unexpected.
* ``between``: non-NULL values are measured; bounds are inclusive text read
  as the column's type (a number or an ISO date), a NULL bound is open.
* ``in_set``: non-NULL values are measured and compared as exact text
  (booleans as ``true``/``false``).

A column rule that names no column of the table cannot be measured; it is
reported with every row unexpected and fails, so a broken catalogue entry
blocks a gate instead of passing silently.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.schemas import RULE_RESULT

ROW_COUNT, NOT_NULL, BETWEEN, IN_SET = "row_count_between", "not_null", "between", "in_set"

# Identity columns reported next to a violating row, per log.
ENTITY_COLUMNS = {
    "purchase": ("purchase_id", "purchase_partition"),
    "product_item": ("prod_item_id", "prod_item_partition"),
    "purchase_extra_info": ("purchase_id", "purchase_partition"),
}

SOURCE_TABLES = ("purchase", "product_item", "purchase_extra_info")
HISTORY_TABLE = "gmv_hist"


@dataclass(frozen=True)
class Rule:
    rule_id: int
    table_name: str
    rule: str
    column_name: str | None = None
    min_value: str | None = None
    max_value: str | None = None
    value_set: tuple[str, ...] | None = None
    mostly: decimal.Decimal = decimal.Decimal("1.00")


def load_rules(catalogue: DataFrame, tables: tuple[str, ...] | None = None) -> list[Rule]:
    """Read the rule catalogue (a few dozen rows of configuration) into rule objects."""
    if tables is not None:
        catalogue = catalogue.where(F.col("table_name").isin(list(tables)))
    rows = catalogue.orderBy("rule_id").collect()
    return [
        Rule(
            rule_id=r.rule_id,
            table_name=r.table_name,
            rule=r.rule,
            column_name=r.column_name,
            min_value=r.min_value,
            max_value=r.max_value,
            value_set=tuple(r.value_set) if r.value_set is not None else None,
            mostly=r.mostly if r.mostly is not None else decimal.Decimal("1.00"),
        )
        for r in rows
    ]


def _bound(value: str, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit(value).cast(data_type)
    return F.lit(value).cast(T.DecimalType(38, 9))


def breaks(rule: Rule, schema: T.StructType) -> Column:
    """True on a row whose value breaks a column rule (NULL-safe, never NULL)."""
    col = F.col(rule.column_name)
    if rule.rule == NOT_NULL:
        return col.isNull()
    if rule.rule == BETWEEN:
        data_type = schema[rule.column_name].dataType
        cond = F.lit(False)
        if rule.min_value is not None:
            cond = cond | (col < _bound(rule.min_value, data_type))
        if rule.max_value is not None:
            cond = cond | (col > _bound(rule.max_value, data_type))
        return col.isNotNull() & cond
    if rule.rule == IN_SET:
        allowed = list(rule.value_set or ())
        return col.isNotNull() & ~col.cast("string").isin(allowed)
    raise ValueError(f"unknown column rule {rule.rule!r}")


def _measurable(rule: Rule, schema: T.StructType) -> bool:
    return rule.rule != ROW_COUNT and rule.column_name in schema.fieldNames()


def counters(rules: list[Rule], schema: T.StructType, count: Callable[[Column], Column] = F.count_if) -> list[Column]:
    """The aggregates that the results of ``rules`` follow from: rows and, per rule, NULLs, unexpected and measured values.

    Those of two sets of rows add up to those of both. ``count`` aggregates a condition.
    """
    columns = [count(F.lit(True)).alias("n")]
    for k, rule in enumerate(rules):
        if _measurable(rule, schema):
            missing = F.col(rule.column_name).isNull()
            measured = F.lit(True) if rule.rule == NOT_NULL else ~missing
            columns += [count(missing).alias(f"z{k}"), count(breaks(rule, schema)).alias(f"u{k}"), count(measured).alias(f"m{k}")]
    return columns


def judged(rules: list[Rule], schema: T.StructType) -> Column:
    """An array with the result of each rule, from the columns that :func:`counters` gave."""
    n, zero = F.col("n"), F.lit(0).cast("long")
    found = []
    for k, rule in enumerate(rules):
        mostly = F.lit(rule.mostly).cast(T.DecimalType(3, 2))
        if rule.rule == ROW_COUNT:
            success = F.lit(True)
            if rule.min_value is not None:
                success = success & (n >= F.lit(rule.min_value).cast("long"))
            if rule.max_value is not None:
                success = success & (n <= F.lit(rule.max_value).cast("long"))
            missing, unexpected = zero, F.when(success, 0).otherwise(1).cast("long")
        elif not _measurable(rule, schema):
            missing, unexpected, success = zero, n, F.lit(False)
        else:
            missing, unexpected, measured = F.col(f"z{k}"), F.col(f"u{k}"), F.col(f"m{k}")
            success = (measured == 0) | ((measured - unexpected).cast(T.DecimalType(20, 0)) >= mostly * measured)
        found.append(
            F.struct(
                F.lit(rule.rule_id).cast("long").alias("rule_id"),
                F.lit(rule.table_name).alias("table_name"),
                F.lit(rule.rule).alias("rule"),
                F.lit(rule.column_name).cast("string").alias("column_name"),
                n.alias("element_count"),
                missing.alias("missing_count"),
                unexpected.alias("unexpected_count"),
                mostly.alias("mostly"),
                success.alias("success"),
            )
        )
    return F.array(*found)


def evaluate(table: DataFrame, rules: list[Rule]) -> DataFrame:
    """Evaluate ``rules`` on ``table`` in one scan; one result row per rule."""
    if not rules:
        return table.sparkSession.createDataFrame([], RULE_RESULT)
    return table.agg(*counters(rules, table.schema)).select(F.inline(judged(rules, table.schema)))


def run_suites(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Evaluate each table's rules; all tables are checked even when one fails."""
    results = None
    for name, table in tables.items():
        mine = [r for r in rules if r.table_name == name]
        if not mine:
            continue
        part = evaluate(table, mine)
        results = part if results is None else results.unionByName(part)
    if results is None:
        return next(iter(tables.values())).sparkSession.createDataFrame([], RULE_RESULT)
    return results


def passed(results: DataFrame) -> bool:
    """True when every rule result succeeded (an empty result passes)."""
    return results.where(~F.col("success")).isEmpty()


def table_verdicts(results: DataFrame) -> DataFrame:
    """Per table: rules evaluated and failed, and whether it passed; plus an ALL row."""
    per_table = results.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("long").alias("rules_evaluated"),
        F.count_if(~F.col("success")).cast("long").alias("rules_failed"),
    )
    overall = results.agg(
        F.lit("ALL").alias("table_name"),
        F.count(F.lit(1)).cast("long").alias("rules_evaluated"),
        F.count_if(~F.col("success")).cast("long").alias("rules_failed"),
    )
    return per_table.unionByName(overall).withColumn("success", F.col("rules_failed") == 0)


def violation_rows(table: DataFrame, table_name: str, rules: list[Rule]) -> DataFrame:
    """Every row breaking a column rule, one output row per row and rule, in one scan.

    Each row carries an array with one entry per broken rule, which is then
    exploded; verbatim repeats give repeated output rows.
    """
    entity_id, entity_part = ENTITY_COLUMNS[table_name]
    column_rules = [
        r
        for r in rules
        if r.table_name == table_name and r.rule != ROW_COUNT and r.column_name in table.schema.fieldNames()
    ]
    if not column_rules:
        return table.sparkSession.createDataFrame(
            [],
            "rule_id bigint, table_name string, column_name string, entity_id bigint, "
            "entity_partition bigint, transaction_datetime timestamp_ntz, bad_value string",
        )
    hits = F.array(
        *[
            F.when(
                breaks(r, table.schema),
                F.struct(
                    F.lit(r.rule_id).cast("long").alias("rule_id"),
                    F.lit(r.column_name).alias("column_name"),
                    (F.lit(None) if r.rule == NOT_NULL else F.col(r.column_name)).cast("string").alias("bad_value"),
                ),
            )
            for r in column_rules
        ]
    )
    exploded = table.select(
        F.col(entity_id).alias("entity_id"),
        F.col(entity_part).alias("entity_partition"),
        "transaction_datetime",
        F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("_h"),
    )
    return exploded.select(
        F.col("_h.rule_id").alias("rule_id"),
        F.lit(table_name).alias("table_name"),
        F.col("_h.column_name").alias("column_name"),
        "entity_id",
        "entity_partition",
        "transaction_datetime",
        F.col("_h.bad_value").alias("bad_value"),
    )
