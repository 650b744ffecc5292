"""Time-series window helpers, intended for rows already aggregated by day, month or year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag
from pyspark.sql.window import WindowSpec

from tillhouse.functions.money import MONEY_TYPE


def prior_year(amount_col: str, keys: Sequence[str], year_col: str = "year") -> Column:
    """Return the amount for the same keys exactly one year earlier, or null. Never falls back to an older year.

    A range frame avoids a self-join, which would compute the table twice.
    """
    prior_year_window = (
        Window.partitionBy(*keys)
        .orderBy(col(year_col).cast("int"))
        .rangeBetween(-1, -1)
    )
    return F.sum(amount_col).over(prior_year_window).cast(MONEY_TYPE)


def trailing_window(
    keys: Sequence[str], period_index: Column, length: int
) -> WindowSpec:
    """Return a range window over the current period and the previous `length` - 1, some of which may have no rows."""
    return Window.partitionBy(*keys).orderBy(period_index).rangeBetween(1 - length, 0)


def with_streak_ids(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add `stretch`, which numbers each key's runs of consecutive equal values in `value_col` (gaps and islands)."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    has_changed = ~col(value_col).eqNullSafe(lag(value_col).over(window))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("stretch", has_changed).withColumn(
        "stretch", count_if("stretch").over(cumulative_window)
    )
