"""Trend reports: seasonality, peak periods and rolling metrics.

Windows run over daily or monthly aggregates, so their partition sizes are bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_date, when

from tillhouse.functions.logic import first_match
from tillhouse.functions.money import MONEY_TYPE, growth_percent, safe_divide
from tillhouse.functions.times import month_index
from tillhouse.operators.periods import prior_year, trailing_window
from tillhouse.reports.star import (
    mean_per_sale,
    filter_sales_by_calendar,
    aggregate_sales,
)
from tillhouse.schema import Tables


def seasonality(tables: Tables) -> DataFrame:
    """Aggregate sales by month, day type, category and channel.

    The rolling average covers three report rows, and a month can have up to four. See `rolling_monthly_revenue` for
    an average over calendar months.
    """
    flag_columns = ["is_public_holiday", "is_weekend", "is_eofy_month"]
    date_columns = ["year", "month", "month_name", "season", *flag_columns]
    base_window = Window.partitionBy("category", "channel").orderBy(
        "year", "month", *flag_columns, "month_name", "season"
    )
    window = base_window.rowsBetween(-2, 0)
    return aggregate_sales(
        tables,
        ["revenue_aud", "quantity"],
        date=date_columns,
        product=["category"],
        by=["channel"],
    ).select(
        *date_columns,
        "category",
        "channel",
        "transactions",
        "revenue_aud",
        mean_per_sale("revenue_aud").alias("avg_basket_size"),
        col("quantity").alias("units_sold"),
        safe_divide(F.sum("revenue_aud").over(window), count("*").over(window)).alias(
            "rolling_3m_avg_revenue"
        ),
    )


def rolling_monthly_revenue(tables: Tables) -> DataFrame:
    """Return rolling average revenue over three calendar months by category and channel.

    Months with no sales are excluded from the average.
    """
    window = trailing_window(["category", "channel"], month_index(), 3)
    month_count = count("*").over(window)
    return aggregate_sales(
        tables, date=["year", "month"], product=["category"], by=["channel"]
    ).select(
        "category",
        "channel",
        "year",
        "month",
        "revenue_aud",
        month_count.cast("int").alias("months_present"),
        safe_divide(F.sum("revenue_aud").over(window), month_count).alias(
            "rolling_3m_avg_revenue"
        ),
    )


def rolling_daily_revenue(tables: Tables) -> DataFrame:
    """Return daily and trailing 30-day revenue by store and category for each day with sales."""
    window = trailing_window(["store_id", "category"], unix_date("full_date"), 30)
    return aggregate_sales(
        tables, date=["full_date"], store=["store_id"], product=["category"]
    ).select(
        "store_id",
        "category",
        "full_date",
        "revenue_aud",
        F.sum("revenue_aud").over(window).cast(MONEY_TYPE).alias("rolling_30d_revenue"),
        count("*").over(window).cast("int").alias("trading_days"),
    )


def eofy_vs_prior_year(tables: Tables) -> DataFrame:
    """Compare revenue in the last month of the financial year with the prior year, by category and state."""
    eofy_sales_df = filter_sales_by_calendar(tables, "is_eofy_month")
    yearly_df = aggregate_sales(
        tables,
        date=["year"],
        store=["state"],
        product=["category"],
        sales=eofy_sales_df,
    )
    return yearly_df.withColumn(
        "prior", prior_year("revenue_aud", ["category", "state"])
    ).select(
        "year",
        "category",
        "state",
        "transactions",
        col("revenue_aud").alias("eofy_revenue"),
        col("prior").alias("prior_eofy_revenue"),
        (col("revenue_aud") - col("prior")).cast(MONEY_TYPE).alias("revenue_variance"),
        growth_percent("revenue_aud", "prior").alias("revenue_growth_pct"),
    )


def peak_trading_uplift(tables: Tables) -> DataFrame:
    """Return each peak period's uplift in revenue per calendar day over that year's non-peak days, by category."""
    month = col("month")
    peak_conditions = {
        "boxing_day": (month == 12) & (col("day") == 26),
        "christmas": month == 12,
        "eofy": month == 6,
        "back_to_school": month.isin(1, 2),
    }
    period = first_match(peak_conditions, default="ordinary").alias("period")
    day_counts_df = (
        tables["dim_date"].groupBy("year", period).agg(count("*").alias("day_count"))
    )
    baseline = when(col("period") == "ordinary", struct("revenue_aud", "day_count"))
    period_totals_df = (
        aggregate_sales(tables, date=["year", period], product=["category"])
        .join(day_counts_df, ["year", "period"])
        .withColumn(
            "ordinary", F.max(baseline).over(Window.partitionBy("year", "category"))
        )
    )
    # Cross-multiply to compare the two daily rates without rounding either.
    uplift = growth_percent(
        col("revenue_aud") * col("ordinary.day_count"),
        col("ordinary.revenue_aud") * col("day_count"),
    )
    return period_totals_df.select(
        "year",
        "category",
        "period",
        "day_count",
        "revenue_aud",
        safe_divide("revenue_aud", "day_count").alias("revenue_per_day"),
        uplift.alias("uplift_pct"),
    )
