"""Store reports: sales, floor space productivity and growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    nullifzero,
    struct,
    transform,
    trunc,
    when,
    year,
    zeroifnull,
)

from tillhouse.functions.money import MONEY_TYPE, growth_percent, safe_divide, total
from tillhouse.functions.times import financial_year_start
from tillhouse.functions.vectors import lower_median
from tillhouse.operators.periods import prior_year
from tillhouse.reports.star import (
    gross_margin,
    mean_per_sale,
    aggregate_sales,
    join_sales_to_dimensions,
    aggregate_totals,
)
from tillhouse.schema import Tables


def store_performance(tables: Tables) -> DataFrame:
    """Return sales, margin and revenue per square metre by store and financial year.

    A store with no sales gets one row with a null year. The year is also null for sales with no match in `dim_date`.
    """
    sales_df = join_sales_to_dimensions(tables, date=["financial_year"], how="left")
    yearly_df = aggregate_totals(
        sales_df,
        ["store_key", "financial_year"],
        ["quantity", "revenue_aud", "gross_profit_aud"],
    )
    store_columns = [
        "store_id",
        "store_name",
        "city",
        "state",
        "store_type",
        "floor_area_sqm",
        "open_date",
    ]
    all_stores_df = tables["dim_store"].join(yearly_df, "store_key", "left")
    return all_stores_df.select(
        *store_columns,
        "financial_year",
        zeroifnull("transactions").alias("total_transactions"),
        col("quantity").alias("total_units_sold"),
        col("revenue_aud").alias("total_revenue_aud"),
        col("gross_profit_aud").alias("total_gross_profit_aud"),
        safe_divide("revenue_aud", "floor_area_sqm").alias("revenue_per_sqm"),
        mean_per_sale("revenue_aud").alias("avg_transaction_value"),
        gross_margin().alias("gross_margin_pct"),
    )


def revenue_per_sqm(tables: Tables) -> DataFrame:
    """Return revenue per square metre by financial year, state and store type.

    Revenue from stores without a positive floor area is reported separately.
    """
    store_columns = ["state", "store_type", "floor_area_sqm"]
    has_floor_area = zeroifnull("floor_area_sqm") > 0
    return (
        aggregate_sales(
            tables, date=["financial_year"], store=store_columns, by=["store_key"]
        )
        .groupBy("financial_year", "state", "store_type")
        .agg(
            count_if(has_floor_area).alias("store_count"),
            F.sum(when(has_floor_area, col("floor_area_sqm")).otherwise(0)).alias(
                "floor_area_sqm"
            ),
            total("revenue_aud", where=has_floor_area).alias("revenue_aud"),
            total("revenue_aud", where=~has_floor_area).alias("unmeasured_revenue_aud"),
        )
        .withColumn("revenue_per_sqm", safe_divide("revenue_aud", "floor_area_sqm"))
    )


def financial_year_to_date(tables: Tables) -> DataFrame:
    """Compare each store's financial year-to-date revenue with the same period of the prior year.

    Each monthly row is duplicated with a 12-month offset, so the prior-year total is complete even when a month has
    sales in only one of the two years.
    """
    exploded_df = (
        aggregate_sales(
            tables,
            date=[trunc("full_date", "month").alias("month_start")],
            store=["store_id"],
        )
        .withColumn("shift", explode(lit([0, 12])))
        .select(
            "store_id",
            add_months("month_start", "shift").alias("month_start"),
            "revenue_aud",
            "shift",
        )
        .withColumn("opening_year", financial_year_start("month_start"))
    )
    ytd_window = Window.partitionBy("store_id", "opening_year").orderBy("month_start")
    running_totals = {
        name: F.sum(when(col("shift") == shift, col("revenue_aud")))
        .over(ytd_window)
        .cast(MONEY_TYPE)
        for name, shift in (("ytd_revenue", 0), ("prior_ytd_revenue", 12))
    }
    return (
        exploded_df.withColumns(running_totals)
        .filter(col("shift") == 0)
        .drop("shift", "opening_year")
        .withColumn(
            "ytd_growth_pct", growth_percent("ytd_revenue", "prior_ytd_revenue")
        )
    )


def like_for_like_growth(tables: Tables) -> DataFrame:
    """Return year-over-year growth by state, using only store-months that also had sales in the prior year."""
    is_comparable = col("prior").isNotNull()
    return (
        aggregate_sales(
            tables, date=["year", "month"], store=["state"], by=["store_key"]
        )
        .withColumn("prior", prior_year("revenue_aud", ["store_key", "month"]))
        .groupBy("year", "state")
        .agg(
            total("revenue_aud").alias("total_revenue"),
            count_distinct(when(is_comparable, col("store_key"))).alias(
                "comparable_stores"
            ),
            total("revenue_aud", where=is_comparable).alias("comparable_revenue"),
            total("prior").alias("prior_comparable_revenue"),
        )
        .withColumn(
            "growth_pct",
            growth_percent("comparable_revenue", "prior_comparable_revenue"),
        )
    )


def store_day_outliers(tables: Tables, mad_threshold: int = 5) -> DataFrame:
    """Find outliers in each store's daily revenue using the median absolute deviation (MAD).

    A day is an outlier if its revenue is more than `mad_threshold` MADs from the store's median for the year.
    Spark's percentile functions convert to double, so medians are taken from a sorted array instead. The array holds
    at most 366 values per store and year.
    """
    median = col("median_revenue")
    mad = col("median_deviation")
    yearly_stats_df = (
        aggregate_sales(tables, date=["full_date"], store=["store_id"])
        .groupBy("store_id", year("full_date"))
        .agg(collect_list(struct("full_date", "revenue_aud")).alias("days"))
        .withColumn("median_revenue", lower_median("days.revenue_aud"))
        .withColumn(
            "distances",
            transform("days.revenue_aud", lambda revenue: F.abs(revenue - median)),
        )
        .withColumn("median_deviation", lower_median("distances").cast(MONEY_TYPE))
    )
    return (
        yearly_stats_df.select("store_id", inline("days"), median, mad)
        .filter(F.abs(col("revenue_aud") - median) > mad_threshold * nullifzero(mad))
        .withColumn(
            "direction", when(col("revenue_aud") > median, "high").otherwise("low")
        )
    )
