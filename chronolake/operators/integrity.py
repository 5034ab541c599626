"""Structural checks of a type 2 history: repeated keys and broken version chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def duplicate_keys(history: DataFrame) -> DataFrame:
    """``(purchase_id, valid_from)`` pairs occurring more than once, with their count ``qtd``."""
    return (
        history.groupBy("purchase_id", "valid_from")
        .agg(F.count(F.lit(1)).cast("long").alias("qtd"))
        .where(F.col("qtd") > 1)
    )


def chain_violations(history: DataFrame) -> DataFrame:
    """One row per version and violation of the interval chain of its purchase.

    Versions are ordered by ``valid_from``, then ``valid_to`` with NULL last;
    the successor is the next version in that order. A correct history gives
    no rows.
    """
    ordered = Window.partitionBy("purchase_id").orderBy(
        F.col("valid_from").asc_nulls_last(), F.col("valid_to").asc_nulls_last()
    )
    v = history.select("purchase_id", "valid_from", "valid_to", "is_current").withColumn(
        "_next_from", F.lead("valid_from").over(ordered)
    ).withColumn("_has_next", F.lead(F.lit(1)).over(ordered).isNotNull())
    to, frm, nxt, cur, has_next = (
        F.col("valid_to"),
        F.col("valid_from"),
        F.col("_next_from"),
        F.col("is_current"),
        F.col("_has_next"),
    )
    checks = [
        ("inverted", to.isNotNull() & (to < frm)),
        ("empty", to.isNotNull() & (to == frm)),
        ("overlap", has_next & (to.isNull() | (to > nxt))),
        ("gap", has_next & to.isNotNull() & (to < nxt)),
        ("current_not_last", has_next & cur),
        ("last_not_current", ~has_next & ~F.coalesce(cur, F.lit(False))),
        ("current_with_end", cur & to.isNotNull()),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return v.select(
        "purchase_id",
        "valid_from",
        "valid_to",
        F.explode(F.filter(flags, lambda f: f.isNotNull())).alias("violation"),
    )
