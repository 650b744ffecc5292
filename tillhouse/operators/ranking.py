"""Global ranks and cumulative sums without a single-partition sort of the table.

Rows are first grouped by value. The distinct values are split into narrow logarithmic bands, and each band is
aggregated independently. Only the band totals go to a single partition, and the value's data type bounds their number:
under 50,000 for decimal(22,2). The bands depend only on the values, so the operators stay lazy and can back a view.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    lit,
    log1p,
    signum,
)

BANDS_PER_LOG_UNIT = 512

_LEVEL = "_level"
_WEIGHT = "_weight"
_BAND = "_band"
_CARRIED = "_carried"


def _compute_cumulative_weights(
    df: DataFrame, value_col: str, weight: Column
) -> DataFrame:
    """Return each distinct non-null value with its weight, that of higher values (`above`) and the `overall` total."""
    value = col(_LEVEL)
    band = (signum(value) * log1p(F.abs(value)) * BANDS_PER_LOG_UNIT).cast("int")
    non_null_df = df.filter(col(value_col).isNotNull())
    weights_df = (
        non_null_df.groupBy(col(value_col).alias(_LEVEL))
        .agg(weight.alias(_WEIGHT))
        .withColumn(_BAND, band)
    )
    descending_window = Window.orderBy(desc(_BAND))
    bands_df = (
        weights_df.groupBy(_BAND)
        .agg(F.sum(_WEIGHT).alias(_WEIGHT))
        .select(
            _BAND,
            (F.sum(_WEIGHT).over(descending_window) - col(_WEIGHT)).alias(_CARRIED),
            F.sum(_WEIGHT)
            .over(
                descending_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
            .alias("overall"),
        )
    )
    weight_above_in_band = F.sum(_WEIGHT).over(
        Window.partitionBy(_BAND).orderBy(value.desc())
    ) - col(_WEIGHT)
    return weights_df.join(broadcast(bands_df), _BAND).select(
        _LEVEL,
        _WEIGHT,
        (col(_CARRIED) + weight_above_in_band).alias("above"),
        "overall",
    )


def _join_cumulative_weights(
    df: DataFrame, value_col: str, weights_df: DataFrame
) -> DataFrame:
    """Join the weights to `df`. Both sides are shuffled, so AQE can split partitions that are skewed by ties."""
    return df.join(weights_df, col(value_col) == col(_LEVEL)).drop(_LEVEL)


def dense_rank_by(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add the dense rank of a numeric column, starting at 1 for the highest value, with nulls last.

    Nulls may be a large share of the rows, so they bypass the join and are ranked separately.
    """
    ranks_df = _compute_cumulative_weights(df, value_col, lit(1)).select(
        _LEVEL, (col("above") + 1).alias(output_col)
    )
    null_rank = df.agg(count_distinct(value_col) + 1).scalar()
    return _join_cumulative_weights(df, value_col, ranks_df).union(
        df.filter(col(value_col).isNull()).withColumn(output_col, null_rank)
    )


def with_descending_cumulative_sums(df: DataFrame, value_col: str) -> DataFrame:
    """Add descending cumulative sums of `value_col`, dropping rows where it is null.

    `above` sums strictly higher values, `through` also includes the row and its ties, and `overall` is the total.
    """
    sums_df = (
        _compute_cumulative_weights(df, value_col, F.sum(value_col))
        .withColumn("through", col("above") + col(_WEIGHT))
        .drop(_WEIGHT)
    )
    return _join_cumulative_weights(df, value_col, sums_df)
