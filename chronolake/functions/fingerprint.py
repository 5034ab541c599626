"""Null-tolerant 64-bit fingerprint of the tracked columns of a purchase state."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronolake.schemas import PURCHASE_STATE, TRACKED_COLUMNS

_TYPES = {field.name: field.dataType for field in PURCHASE_STATE.fields}


def row_hash(columns: list[str] | None = None) -> Column:
    """``xxhash64`` over each tracked value followed by its null flag.

    ``xxhash64`` skips NULL inputs, so without the flags ``(5, NULL)`` and
    ``(NULL, 5)`` would collide. Each value is cast to its declared type first,
    because an ``int`` and a ``long`` of equal value hash differently. The hash
    is a pure function of the values: the same on every run and layout.
    """
    parts: list[Column] = []
    for name in columns or TRACKED_COLUMNS:
        value = F.col(name).cast(_TYPES[name])
        parts.extend([value, value.isNull()])
    return F.xxhash64(*parts)


def tracked_struct(columns: list[str] | None = None) -> Column:
    """The tracked values as one struct, for exact null-safe comparisons."""
    return F.struct(*[F.col(c) for c in (columns or TRACKED_COLUMNS)])
