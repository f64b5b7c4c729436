"""Word rules shared by the operators, as Spark expressions.

A word is a longest run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. Null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def trimmed(text: Column) -> Column:
    """Text without blanks at either end; null becomes empty."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))


def word_array(text: Column) -> Column:
    inner = trimmed(text)
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"[{BLANKS}]+"))


def word_count(text: Column) -> Column:
    """Number of words, without keeping them."""
    inner = trimmed(text)
    return F.when(inner == "", F.lit(0)).otherwise(F.size(F.split(inner, f"[{BLANKS}]+"))).cast("long")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row.

    An expression used inside another array function's lambda is otherwise
    computed again for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
