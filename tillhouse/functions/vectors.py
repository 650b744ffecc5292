"""Vector operations on array columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    from_json,
    get,
    lit,
    shiftright,
    size,
    sort_array,
    zip_with,
)


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length. Values reach the JVM in one call, and changing them needs no new codegen."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def month_array_literal(months: Iterable[tuple[int, int]]) -> Column:
    """Build an array literal of structs with `year` and `month` fields."""
    entries = [{"year": year, "month": month} for year, month in months]
    return array_literal(entries, "struct<year: short, month: short>")


def array_sum(array_col: Column | str) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)


def squared_distance(a: Column | str, b: Column | str) -> Column:
    return array_sum(zip_with(a, b, lambda x, y: (x - y) * (x - y)))


def lower_median(array_col: str) -> Column:
    """Return the median of an array, using the lower middle value if its length is even."""
    return get(sort_array(array_col), shiftright(size(array_col) - 1, 1))
