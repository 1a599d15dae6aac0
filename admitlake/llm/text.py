"""Column expressions over text that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word: a run of characters other than space and the controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
_WHITE = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")
