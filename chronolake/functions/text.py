"""Text values as people type them, against the words a column may hold."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode defines it, at either end.
_ENDS = r"(?U)^\s+|\s+\z"


def folded(text: Column) -> Column:
    """``text`` without white space at its ends and with a-z in upper case; other letters stay."""
    return F.translate(F.regexp_replace(text, _ENDS, ""), ascii_lowercase, ascii_uppercase)


def conformed(text: Column, allowed: list[str]) -> Column:
    """The one allowed value that ``text`` equals but for ASCII case and white space at its ends, else ``text``.

    Allowed values stay as they are, also where another one folds alike.
    """
    result = text
    words = {word: folded(F.lit(word)) for word in allowed}
    for word, own in words.items():
        alike = sum(((other == folded(text)).cast("int") for other in words.values()), F.lit(0))
        result = F.when(~text.isin(allowed) & (own == folded(text)) & (alike == 1), F.lit(word)).otherwise(result)
    return result
