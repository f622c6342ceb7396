"""Evaluate an expensive value once inside a larger expression.

When a filter is pushed below the projection that derives a column, Catalyst
substitutes the column's full expression at every reference.  A predicate
that reads a parsed body or a token list several times would then parse or
tokenize it several times per row.  ``bind`` passes the value to a lambda, so
it is computed once and the lambda reads it by name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)
