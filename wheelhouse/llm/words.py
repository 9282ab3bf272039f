"""Words of a text as Spark columns: maximal runs of characters other than
space and the control characters tab to carriage return."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTROLS = "\t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null or blank text.

    Splitting at one plain character is several times faster than at a pattern.
    """
    flat = F.coalesce(text, F.lit(""))
    for c in CONTROLS:
        flat = F.replace(flat, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(flat, " "), "")


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, inside one expression."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
