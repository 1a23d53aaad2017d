"""Column expressions shared by the operators that run on built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Without this, an expression used inside a lambda is computed again for every
    element that the lambda sees.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text, cut at ASCII white space; none if it is null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITESPACE), "")


def positions(count: Column) -> Column:
    """0 to count - 1; empty if count is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))).otherwise(
        F.array().cast("array<int>"))
