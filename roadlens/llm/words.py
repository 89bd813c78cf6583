"""Words of a text as DataFrame expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that separate words; every other character belongs to one.
SEPARATORS = " \t\n\x0b\x0c\r"


def spaced(text: Column) -> Column:
    """The text with a space for every separator; NULL counts as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), SEPARATORS[1:], F.coalesce(text, F.lit("")))


def word_array(text: Column) -> Column:
    """All words in order, repeats included."""
    return F.array_remove(F.split(spaced(text), " "), "")


def word_count(text: Column) -> Column:
    return F.size(word_array(text)).cast("long")
