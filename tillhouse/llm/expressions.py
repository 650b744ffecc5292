"""Column expressions shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    element_at,
    flatten,
    lit,
    make_valid_utf8,
    sequence,
    size,
    sqrt,
    transform,
    zip_with,
)


def sanitised_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8("text"), lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, so Spark does not recompute it per element in array functions."""
    return transform(array(value), lambda evaluated: func(evaluated))[0]


def prefix_sums(values: Column) -> Column:
    """Return the exclusive prefix sums of an integer array, followed by the total.

    Each append copies the accumulator, so a long array is scanned in about sqrt(n) blocks of sqrt(n) elements.
    """

    def scan(numbers: Column, initial: Column) -> Column:
        return aggregate(
            numbers,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def scan_in_blocks(numbers: Column) -> Column:
        zero = lit(0).cast("long")
        block_size = sqrt(size(numbers)).cast("int") + 16
        starts = sequence(lit(1), size(numbers) + 1, block_size)
        block_sums = transform(
            starts,
            lambda start: aggregate(
                F.slice(numbers, start, block_size), zero, lambda acc, x: acc + x
            ),
        )
        offsets = scan(F.slice(block_sums, 1, size(starts) - 1), zero)
        blocks = zip_with(
            starts,
            offsets,
            lambda start, offset: scan(F.slice(numbers, start, block_size - 1), offset),
        )
        return flatten(blocks)

    return evaluate_once(values, scan_in_blocks)
