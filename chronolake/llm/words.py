"""Words as runs of ASCII letters and digits and of any character beyond ASCII, and runs of equal elements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cases A-Z and turns every other ASCII character but letters and digits into a blank.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def ascii_words(text: str) -> list[bytes]:
    """The words of ``text`` in order, in UTF-8, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


def common_length(a: Column, b: Column) -> Column:
    """Number of elements that two arrays have in common from their start."""
    shorter = F.least(F.size(a), F.size(b))
    equal = F.zip_with(F.slice(a, F.lit(1), shorter), F.slice(b, F.lit(1), shorter), lambda x, y: x == y)
    differs = F.array_position(equal, False)
    return F.when(differs > 0, differs - 1).otherwise(shorter).cast("int")
