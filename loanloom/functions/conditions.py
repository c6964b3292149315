"""Predicates over a variable number of columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to the scan."""
    return all_of(F.col(name).isNotNull() for name in columns)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression so that downstream filters reference its result instead of inlining it.

    During predicate pushdown, Spark inlines a column's expression everywhere the filter references
    it. It does not push a filter below the generator that produces the column.
    """
    return F.explode(F.array(expr))
