"""Latest event per key of an append-only change log (the snapshot of a log on a date)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_FIRST = ("transaction_datetime", "transaction_date")


def latest_ordering(columns: list[str], keys: list[str]) -> Column:
    """The struct whose maximum picks the winning event of a key.

    Fields: event time, then load date, then every other column in table order.
    Struct comparison is field by field with NULL lowest and strings by code
    point, so the winner is a pure function of the set of rows: input order,
    verbatim repeats and layout never change it.
    """
    rest = [c for c in columns if c not in ORDER_FIRST and c not in keys]
    return F.struct(*[F.col(c) for c in (*ORDER_FIRST, *rest)])


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ordering struct.

    A grouped ``max`` rather than ``row_number`` over a window: the aggregate
    combines map-side, so a key holding a large share of the rows never has to
    sit in one task's sort buffer.
    """
    columns = log.columns
    picked = log.groupBy(*keys).agg(F.max(latest_ordering(columns, keys)).alias("_latest"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in columns])


def snapshot(
    log: DataFrame,
    keys: list[str],
    ref_date: dt.date | None = None,
    date_col: str = "transaction_date",
) -> DataFrame:
    """Latest event per key among events loaded up to ``ref_date`` (inclusive).

    The cut-off is a plain comparison on the load date, so it reaches the
    Parquet scan as a pushed filter (and prunes partitions of a table laid out
    by load date). ``ref_date=None`` takes every row.
    """
    if ref_date is not None:
        log = log.where(F.col(date_col) <= F.lit(ref_date))
    return latest_per_key(log, keys)
