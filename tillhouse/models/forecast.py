"""Monthly revenue forecasts per category, based on seasonality and trend."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    regr_slope,
    signum,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.money import safe_divide
from tillhouse.functions.times import month_index
from tillhouse.functions.vectors import month_array_literal
from tillhouse.reports.star import aggregate_sales
from tillhouse.schema import Tables
from tillhouse.sources.scratch import checkpoint

log = logging.getLogger(__name__)

HOLDOUT_MONTHS = 12
TREND_DAMPING = 0.9

_CATEGORY_MONTH_KEYS = ["category", "year", "month"]


def backtest(tables: Tables, held_out: int = HOLDOUT_MONTHS) -> DataFrame:
    """Forecast the last `held_out` trading months from earlier months only, alongside actuals and a flat baseline.

    Logs the total absolute error of both the forecast and the baseline.
    """
    aggregated_df = aggregate_sales(
        tables, date=["year", "month"], product=["category"]
    )
    monthly_df = checkpoint(
        aggregated_df.select(*_CATEGORY_MONTH_KEYS, col("revenue_aud").alias("revenue"))
    )
    months = sorted(map(tuple, monthly_df.select("year", "month").distinct().collect()))
    training_months = months[:-held_out]
    holdout_months = months[-held_out:]

    history_df = monthly_df.filter(
        array_contains(month_array_literal(training_months), struct("year", "month"))
    )
    results_df = checkpoint(
        forecast_revenue(history_df, training_months, holdout_months)
        .join(monthly_df, _CATEGORY_MONTH_KEYS, "left")
        .select(
            *_CATEGORY_MONTH_KEYS,
            zeroifnull("revenue").alias("actual_revenue"),
            "baseline_revenue",
            "forecast_revenue"
        )
    )
    absolute_errors = [
        F.sum(F.abs(col(name) - col("actual_revenue")))
        for name in ("forecast_revenue", "baseline_revenue")
    ]
    log.info(
        "Total absolute error: forecast %s, baseline %s",
        *results_df.agg(*absolute_errors).first()
    )
    return results_df


def forecast_revenue(
    history_df: DataFrame,
    training_months: list[tuple[int, int]],
    forecast_months: list[tuple[int, int]],
) -> DataFrame:
    """Forecast each category's `revenue` for `forecast_months` from `training_months`, both (year, month) pairs.

    Missing training revenue counts as 0. The seasonal component is the category's mean revenue per calendar month,
    and a year's level is its revenue relative to that component. The forecast is the seasonal component times the
    latest level, adjusted for trend. The trend is the smaller of the long-run and latest year-over-year changes, so
    a one-off level shift is not extrapolated.
    """
    categories_df = history_df.select("category").distinct()
    cutoff_month_index = (
        training_months[-1][0] * 12 + training_months[-1][1] if training_months else 0
    )
    year_offset = ceil((month_index() - cutoff_month_index) / 12)
    category_months_df = (
        categories_df.select(
            "category", inline(month_array_literal(training_months + forecast_months))
        )
        .join(history_df, _CATEGORY_MONTH_KEYS, "left")
        .withColumn(
            "is_past",
            array_contains(
                month_array_literal(training_months), struct("year", "month")
            ),
        )
        .withColumns(
            {
                "revenue": when(col("is_past"), zeroifnull("revenue")),
                "years_on": year_offset,
            }
        )
        .repartition("category")
    )
    category_window = Window.partitionBy("category")
    year_window = Window.partitionBy("category", "years_on")
    baseline = safe_divide(
        F.sum("revenue").over(category_window), lit(len(training_months))
    )
    seasonal_mean = avg(col("revenue").cast("double")).over(
        Window.partitionBy("category", "month")
    )
    seasonal_total = F.sum(when(col("is_past"), col("season"))).over(year_window)
    levels_df = (
        category_months_df.withColumn("baseline_revenue", baseline)
        .withColumn("season", coalesce(seasonal_mean, "baseline_revenue"))
        .withColumn(
            "level",
            when(
                seasonal_total > 0, F.sum("revenue").over(year_window) / seasonal_total
            ),
        )
    )

    def get_level(offset: int) -> Column:
        return F.max(when(col("years_on") == offset, col("level"))).over(
            category_window
        )

    long_run_trend = regr_slope("level", "years_on").over(category_window)
    latest_trend = get_level(0) - get_level(-1)
    trend = when(
        long_run_trend * latest_trend > 0,
        signum(latest_trend) * least(F.abs(long_run_trend), F.abs(latest_trend)),
    ).otherwise(0.0)
    level = coalesce(get_level(0), lit(1.0)) + TREND_DAMPING * trend * col("years_on")
    predicted = greatest(col("season"), lit(0.0)) * greatest(level, lit(0.0))
    return (
        levels_df.withColumn("forecast_revenue", predicted)
        .filter(~col("is_past"))
        .select(*_CATEGORY_MONTH_KEYS, "baseline_revenue", "forecast_revenue")
    )
