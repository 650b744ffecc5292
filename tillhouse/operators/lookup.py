"""Skew-aware joins and per-key operations."""

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.operators.grouping import repartition_by_keys
from tillhouse.sources.scratch import materialize
from tillhouse.sources.size import (
    get_broadcast_threshold,
    is_broadcastable,
    get_source_bytes,
)

SAMPLE_FRACTION = 0.01
MIN_SAMPLE_COUNT = 20

# Size in bytes of one (key, group id) pair. A table larger than GROUPING_SIZE_FACTOR times the broadcast threshold
# is assumed to have too many pairs to broadcast.
KEY_AND_GROUP_BYTES = 16
GROUPING_SIZE_FACTOR = 50

_SALT = "_salt"
_HOT_KEY = "_hot_key"
_WAYS = "_ways"
_GROUP = "_group"


class KeyDistribution:
    """Detects hot keys in a table and provides operations that handle the skew.

    A key is hot when it would fill more than half of an average shuffle partition. Its rows are salted by input
    partition id, which also spreads exact duplicates and is deterministic across task retries. Hot keys are
    detected by sampling; they affect only partitioning, never the result.

    `origin` is a DataFrame that is cheap to read the keys from, typically the source scan of the DataFrames passed
    to the methods. It must contain every key that they contain.
    """

    def __init__(self, origin: DataFrame, key: str):
        self._origin = origin
        self._key = key

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Inner or left join to a table with unique keys. Keeps any salt so `mark_first` can reuse the shuffle."""
        threshold = get_broadcast_threshold(df.sparkSession)
        batch_bytes = get_source_bytes(self._origin)
        lookup_bytes = get_source_bytes(lookup_df)
        if batch_bytes <= threshold and batch_bytes < lookup_bytes:
            matched_df = lookup_df.join(
                broadcast(self._origin.select(self._key)), self._key, "left_semi"
            )
            return df.join(broadcast(matched_df), self._key, how)
        if lookup_bytes <= threshold:
            return df.join(broadcast(lookup_df), self._key, how)
        if self._hot_keys.num_rows == 0:
            return df.join(lookup_df, self._key, how)
        replicated_df = self._with_ways(lookup_df).withColumn(
            _SALT, explode(sequence(lit(0), col(_WAYS) - 1))
        )
        return self._salted(df).join(replicated_df.drop(_WAYS), [self._key, _SALT], how)

    def mark_first(
        self, df: DataFrame, order_by: Sequence[Column | str], output_col: str
    ) -> DataFrame:
        """Keep all rows and add `output_col`, true for exactly one row per non-null key: the first by `order_by`."""

        def is_first_in_group(*group_cols: Column | str) -> Column:
            row_number = F.row_number().over(
                Window.partitionBy(self._key, *group_cols).orderBy(*order_by)
            )
            return col(self._key).isNotNull() & (row_number == 1)

        hot_keys = self._hot_keys[_HOT_KEY]
        if len(hot_keys) == 0:
            return df.withColumn(output_col, is_first_in_group())
        flagged_df = self._salted(df).withColumn(output_col, is_first_in_group(_SALT))
        if len(hot_keys) > hot_keys.null_count:
            # Only the first rows of a key's salt buckets are shuffled to one task; the rest stay in their buckets.
            final_bucket = when(col(output_col), -1).otherwise(col(_SALT))
            flagged_df = flagged_df.withColumn(
                output_col, col(output_col) & is_first_in_group(final_bucket)
            )
        return flagged_df.drop(_SALT)

    def repeats(self, num_partitions: int | None) -> DataFrame:
        """Return the duplicate keys in `origin` with their `count`. See `repartition_by_keys` for `num_partitions`."""
        keys_df = self._origin.select(self._key)
        is_duplicate = col("count") > 1
        if num_partitions is None or self._hot_keys.num_rows == 0:
            return (
                repartition_by_keys(keys_df, [self._key], num_partitions)
                .groupBy(self._key)
                .count()
                .filter(is_duplicate)
            )
        partial_counts_df = (
            repartition_by_keys(
                self._salted(keys_df), [self._key, _SALT], num_partitions
            )
            .groupBy(self._key, _SALT)
            .count()
        )
        candidates_df = self._with_ways(partial_counts_df).filter(
            is_duplicate | (col(_WAYS) > 1)
        )
        return (
            candidates_df.groupBy(self._key)
            .agg(F.sum("count").alias("count"))
            .filter(is_duplicate)
        )

    @cached_property
    def _hot_keys(self) -> pa.Table:
        """Hot keys and their salt bucket counts. There are fewer hot keys than twice the shuffle partition count."""
        if is_broadcastable(self._origin):
            return pa.table({_HOT_KEY: [], _WAYS: []})
        max_salt_buckets = 2 * int(
            self._origin.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sample_df = self._origin.select(col(self._key).alias(_HOT_KEY)).sample(
            SAMPLE_FRACTION, seed=1
        )
        key_counts_df = sample_df.groupBy(_HOT_KEY).count()
        key_fraction = col("count") / key_counts_df.agg(F.sum("count")).scalar()
        return (
            key_counts_df.filter(col("count") >= MIN_SAMPLE_COUNT)
            .select(
                _HOT_KEY, ceil(key_fraction * max_salt_buckets).cast("int").alias(_WAYS)
            )
            .filter(col(_WAYS) > 1)
            .toArrow()
        )

    def _with_ways(self, df: DataFrame) -> DataFrame:
        hot_keys_df = df.sparkSession.createDataFrame(self._hot_keys)
        joined_df = df.join(
            broadcast(hot_keys_df), col(self._key).eqNullSafe(col(_HOT_KEY)), "left"
        )
        return joined_df.withColumn(_WAYS, coalesce(_WAYS, lit(1))).drop(_HOT_KEY)

    def _salted(self, df: DataFrame) -> DataFrame:
        if _SALT in df.columns:
            return df
        return (
            self._with_ways(df)
            .withColumn(_SALT, spark_partition_id() % col(_WAYS))
            .drop(_WAYS)
        )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join `df` to `lookup_df`, which must have one row per key.

    The join strategy depends on each side's source file size relative to `spark.sql.autoBroadcastJoinThreshold`:

    - a small lookup table is broadcast;
    - for a small batch, a semi join on its keys filters the lookup table, which is scanned but not shuffled;
    - otherwise both sides are shuffled, with hot keys salted (see `KeyDistribution`, which also describes `origin`).
      Pre-filtering the lookup table is left to Spark's runtime filters.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return (
        KeyDistribution(df if origin is None else origin, key)
        .join(df, lookup_df, how)
        .drop(_SALT)
    )


def try_broadcast_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame | None:
    """Join like `lookup` without shuffling `df`, or return None if the lookup table is too large to broadcast.

    File size is a poor estimate for the few attributes that a report selects. A larger table is therefore split into
    its distinct attribute groups and a mapping from integer key to group id. Both are measured, and broadcast if
    they fit.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    lookup_bytes = get_source_bytes(lookup_df)
    if lookup_bytes <= threshold:
        return df.join(broadcast(lookup_df), key, how)
    if lookup_bytes > GROUPING_SIZE_FACTOR * threshold:
        return None
    attribute_cols = [name for name in lookup_df.columns if name != key]
    attributes_json = to_json(struct(*attribute_cols))
    groups_df = lookup_df.groupBy(*attribute_cols).count()
    group_id = xxhash64(attributes_json).alias(_GROUP)
    sizes = groups_df.agg(
        KEY_AND_GROUP_BYTES * F.sum("count"), F.sum(octet_length(attributes_json))
    ).first()
    if any(size and size > threshold for size in sizes):
        return None
    mapped_df = df.join(broadcast(lookup_df.select(key, group_id)), key, how)
    return mapped_df.join(
        broadcast(groups_df.select(group_id, *attribute_cols)), _GROUP, how
    ).drop(_GROUP)


def mark_orphans(
    df: DataFrame, parent_df: DataFrame, key: str, output_col: str, origin: DataFrame
) -> DataFrame:
    """Add `output_col`, which is true where a row's key is null or missing from `parent_df`.

    For a large parent table, an anti join on the distinct keys finds the missing ones first. There are normally few
    enough to broadcast, which avoids shuffling `df`.
    """
    if is_broadcastable(parent_df):
        parent_keys_df = parent_df.select(key, lit(False).alias(output_col))
        return lookup(df, parent_keys_df, key, "left").fillna(True, output_col)
    missing_keys_df = materialize(
        origin.select(key).distinct().join(parent_df, key, "left_anti")
    )
    flagged_df = lookup(
        df, missing_keys_df.withColumn(output_col, lit(True)), key, "left", origin
    )
    return flagged_df.withColumn(output_col, coalesce(output_col, col(key).isNull()))
