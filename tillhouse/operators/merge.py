"""Transformations for merging changes into an existing table. None of them writes to storage."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With `fill_missing`, missing columns are set to null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`.

    Spark applies the limit before the shuffle as well, so a hot key shuffles only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_nth", row_number).filter(col("_nth") == 1).drop("_nth")


def overwrite_columns(
    target_df: DataFrame, updates_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Update only `columns` in the rows matched on `key`, even where the new value is null. Keys must be unique."""
    packed_df = updates_df.select(key, struct(*columns).alias("_change"))
    update_exprs = {
        name: expr(f"if(_change IS NULL, `{name}`, _change.`{name}`)")
        for name in columns
    }
    return (
        target_df.join(packed_df, key, "left")
        .withColumns(update_exprs)
        .select(target_df.columns)
    )


def has_changes(
    target_df: DataFrame, updates_df: DataFrame, key: str, columns: Sequence[str]
) -> bool:
    """Return whether any row of `updates_df` differs from its target row in `columns`."""
    return (
        not updates_df.select(key, *columns)
        .subtract(target_df.select(key, *columns))
        .isEmpty()
    )


def add_totals(
    totals_df: DataFrame, deltas_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `deltas_df` to an aggregate table in which every non-key column is a sum."""
    sums = [
        F.sum(name).cast(sql_type).alias(name)
        for name, sql_type in totals_df.dtypes
        if name not in keys
    ]
    return totals_df.unionByName(deltas_df).groupBy(*keys).agg(*sums)
