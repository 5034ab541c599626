"""Comparison helpers: rows as normalised, hashable tuples compared as bags."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def norm(value):
    if value is None:
        return None
    if isinstance(value, float) and value != value:
        return None
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return f"{value:.2f}"
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "tolist"):
        return norm(value.tolist())
    return value


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same_bag(spark_rows, other_rows):
    a, b = bag(spark_rows), bag(other_rows)
    only_a, only_b = a - b, b - a
    assert not only_a and not only_b, (
        f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:3]}; "
        f"{sum(only_b.values())} rows only in the expected result, e.g. {list(only_b)[:3]}"
    )


def spark_rows(df, columns=None):
    if columns is not None:
        df = df.select(*columns)
    return [tuple(r) for r in df.collect()]
