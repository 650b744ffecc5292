"""Gap-free surrogate keys without a global window.

Rows are tagged with their partition id and position, then materialized so that later retries cannot change those
values. A row's key is its position in its partition plus the row count of all preceding partitions.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.functions.vectors import array_literal
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.size import single_partition_if_small

_BLOCK, _PLACE = "_block", "_place"


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum key in `df`, or 0 if it is empty."""
    return single_partition_if_small(df).agg(F.max(key)).first()[0] or 0


def with_partition_positions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort within partitions and add each row's partition id and position for `assign_numbers_from_positions`.

    Materialize the result before using it.
    """
    position_cols = {
        _BLOCK: spark_partition_id(),
        _PLACE: monotonically_increasing_id(),
    }
    return df.sortWithinPartitions(*order_by).withColumns(position_cols)


def count_partition_rows(
    positioned_df: DataFrame,
    group_cols: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> list[Row]:
    """Collect the first position, row count (`size`) and `extra_aggs`, grouped by partition and `group_cols`.

    `positioned_df` is the materialized output of `with_partition_positions`.
    """
    aggs = [F.min(_PLACE).alias(_PLACE), count("*").alias("size"), *extra_aggs]
    return (
        single_partition_if_small(positioned_df)
        .groupBy(_BLOCK, *group_cols)
        .agg(*aggs)
        .collect()
    )


def assign_numbers_from_positions(
    positioned_df: DataFrame,
    output_col: str,
    after: int,
    partition_counts: Iterable[Row] | None = None,
) -> DataFrame:
    """Add consecutive numbers starting at `after` + 1 to the materialized output of `with_partition_positions`.

    Pass `partition_counts` to reuse a result of `count_partition_rows`. The rows may have been filtered on the first
    sort column, since their positions remain contiguous.
    """
    partition_counts = (
        count_partition_rows(positioned_df)
        if partition_counts is None
        else partition_counts
    )
    partitions = sorted(
        (row[_BLOCK], row[_PLACE], row.size) for row in partition_counts
    )
    offsets = [0] * (partitions[-1][0] + 1 if partitions else 0)
    last_number = after
    for partition_id, first_position, row_count in partitions:
        offsets[partition_id] = last_number + 1 - first_position
        last_number += row_count
    offset = get(array_literal(offsets, "bigint"), col(_BLOCK))
    return positioned_df.withColumn(output_col, col(_PLACE) + offset).drop(
        _BLOCK, _PLACE
    )


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int
) -> DataFrame:
    """Add consecutive numbers starting at `after` + 1, ordered by `order_by`, which must uniquely identify a row."""
    return assign_numbers_from_positions(
        checkpoint(
            with_partition_positions(df.repartitionByRange(*order_by), order_by)
        ),
        output_col,
        after,
    )
