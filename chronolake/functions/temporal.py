"""Interval predicates and the run calendar's applied dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def valid_on(day: dt.date | Column, valid_from: str = "valid_from", valid_to: str = "valid_to") -> Column:
    """Half-open validity: ``valid_from <= day < valid_to``, a NULL end being open."""
    d = day if isinstance(day, Column) else F.lit(day)
    return (F.col(valid_from) <= d) & (F.col(valid_to).isNull() | (F.col(valid_to) > d))


def applied_runs(calendar: DataFrame) -> DataFrame:
    """Runs whose ``ref_date`` is later than every earlier run's, in ``run_id`` order.

    Retries and backdated reruns are dropped; what is left is the ascending list
    of dates a history is built over. The calendar holds one row per run (a few
    per day at most), so the single ordered window over it stays small.
    """
    earlier = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        calendar.select("run_id", "ref_date")
        .withColumn("_prev_max", F.max("ref_date").over(earlier))
        .where(F.col("_prev_max").isNull() | (F.col("ref_date") > F.col("_prev_max")))
        .select("run_id", "ref_date")
    )


def applied_dates(calendar: DataFrame) -> DataFrame:
    """The applied dates alone, one row each, as column ``ref_date``."""
    return applied_runs(calendar).select("ref_date")
