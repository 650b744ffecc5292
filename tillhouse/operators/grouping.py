"""Repartitioning for high-cardinality aggregations, which have nearly as many groups as rows.

Spark runs a partial aggregation before the shuffle, using a hash table with one entry per group. With very small
groups this barely reduces the data, and the hash table grows with the task's input. It is better to repartition first,
with a partition count based on the row count.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from tillhouse.sources.size import is_broadcastable

ROWS_PER_TASK = 500_000


def estimate_partition_count(df: DataFrame) -> int | None:
    """Return the partition count for grouping `df`, or None if one suffices. May run a count, so pass a cheap plan."""
    required_partitions = (
        1 if is_broadcastable(df) else ceil(df.count() / ROWS_PER_TASK)
    )
    return (
        max(required_partitions, df.sparkSession.sparkContext.defaultParallelism)
        if required_partitions > 1
        else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition `df` by `keys` so grouping by them needs no further shuffle. No-op if `num_partitions` is None."""
    return df if num_partitions is None else df.repartition(num_partitions, *keys)
