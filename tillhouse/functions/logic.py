"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def first_match(cases: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first true condition, or `default`. Null conditions are treated as false."""
    (label, condition), *remaining_cases = cases.items()
    result = when(condition, label)
    for label, condition in remaining_cases:
        result = result.when(condition, label)
    return result.otherwise(default)
