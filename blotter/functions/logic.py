"""Helpers for combining boolean column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, nullif, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN from ordered ``(condition, value)`` pairs, falling back to ``default``."""
    (condition, value), *remaining_cases = cases
    result = when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result.otherwise(default)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or null if there are none."""
    names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(names, lit(""))
