"""Column expressions over whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space; everything else belongs to words.
SPACE = " \\t-\\r"


def split_words(text: Column) -> Column:
    """The white-space-separated words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def characters_left(text: Column, pattern: str) -> Column:
    """How many characters remain once matches of ``pattern`` are removed."""
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where the body's own lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
