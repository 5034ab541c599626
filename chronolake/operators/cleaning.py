"""Clean a change log by the rule catalogue: conform, blank, set aside, and keep each event once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.functions.text import conformed
from chronolake.operators.quality import IN_SET, Rule, breaks


def clean_log(log: DataFrame, name: str, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """(clean rows, rows set aside) of the log ``name``; every row of ``log`` counts in one of them.

    A text outside its column's set is first replaced by the allowed value that
    it equals but for case and white space at its ends. Rules are judged on
    these rows. A rule that tolerates no fault (``mostly`` 1) sets the row aside
    as it was stored, with ``rule_ids``, the rules it breaks that way. A value
    that breaks any other rule becomes NULL. Clean rows that are equal in all
    columns appear once. Rules without a column are left out.
    """
    own = [r for r in rules if r.table_name == name and r.column_name in log.columns]
    sets = {r.column_name: list(r.value_set or ()) for r in own if r.rule == IN_SET}
    marked = log.select(
        F.struct(*log.columns).alias("_stored"),
        *[conformed(F.col(c), sets[c]).alias(c) if c in sets and log.schema[c].dataType.typeName() == "string" else F.col(c) for c in log.columns],
    )

    def faults(strict: bool) -> dict[Rule, Column]:
        return {r: breaks(r, log.schema) for r in own if (r.mostly == 1) == strict}

    broken = F.array(*[F.when(fault, F.lit(r.rule_id).cast("long")) for r, fault in faults(True).items()]).cast("array<bigint>")
    blank = {c: F.lit(False) for c in log.columns}
    for rule, fault in faults(False).items():
        blank[rule.column_name] = blank[rule.column_name] | fault
    judged = marked.select(
        "_stored",
        F.array_compact(broken).alias("rule_ids"),
        *[F.when(~blank[c], F.col(c)).alias(c) for c in log.columns],
    )
    clean = judged.where(F.size("rule_ids") == 0).select(*log.columns).distinct()
    return clean, judged.where(F.size("rule_ids") > 0).select("_stored.*", "rule_ids")
