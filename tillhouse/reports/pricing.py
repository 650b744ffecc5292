"""Pricing reports: price history, the revenue bridge and the impact of staged price changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.money import MONEY_TYPE, catalogue_margin, safe_divide, total
from tillhouse.loading.audits import join_resent_rows
from tillhouse.operators.periods import with_streak_ids
from tillhouse.reports.star import get_sales_with_age, aggregate_sales, aggregate_totals
from tillhouse.schema import PRODUCT_FEED, Tables


def price_history(tables: Tables) -> DataFrame:
    """Return the periods of consecutive selling days in which a product's most common price was unchanged.

    Two aggregations reduce the data to one row per product and day before it is partitioned by product.
    """
    transactions = F.sum("transactions").alias("transactions")
    daily_prices = (
        aggregate_sales(
            tables, [], date=["full_date"], by=["product_key", "unit_price_aud"]
        )
        .groupBy("product_key", "full_date")
        .agg(
            max_by("unit_price_aud", struct("transactions", "unit_price_aud")).alias(
                "price"
            ),
            transactions,
        )
    )
    price_periods = (
        with_streak_ids(daily_prices, ["product_key"], ["full_date"], "price")
        .groupBy("product_key", "stretch", "price")
        .agg(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            transactions,
        )
    )
    product_window = Window.partitionBy("product_key").orderBy("first_date")
    return price_periods.join(
        tables["dim_product"].select("product_key", "product_id"), "product_key"
    ).select(
        "product_id",
        "first_date",
        "last_date",
        col("price").alias("unit_price_aud"),
        lag("price").over(product_window).alias("previous_price_aud"),
        "transactions",
        lead("price").over(product_window).isNull().alias("is_current"),
    )


def revenue_bridge(tables: Tables) -> DataFrame:
    """Split each category's year-over-year revenue change into price, volume and range effects.

    For a product with positive units in both years, the volume effect is the change in units at the prior year's mean
    price, and the remainder is the price effect. Any other product counts as launched or discontinued, and its change
    is a range effect. The three sum exactly to the total change. A category needs sales in both years to get a row.
    """
    is_current_year = col("shift") == 0
    # Duplicate each year as the next year's prior period, so that discontinued products also get a row.
    product_yoy = (
        aggregate_sales(
            tables, ["quantity", "revenue_aud"], date=["year"], by=["product_key"]
        )
        .join(tables["dim_product"].select("product_key", "category"), "product_key")
        .withColumn("shift", explode(lit([0, 1])))
        .groupBy("product_key", "category", (col("year") + col("shift")).alias("year"))
        .agg(
            F.sum(when(is_current_year, col("quantity"))).alias("units"),
            F.sum(when(~is_current_year, col("quantity"))).alias("prior_units"),
            total("revenue_aud", where=is_current_year).alias("revenue"),
            total("revenue_aud", where=~is_current_year).alias("prior"),
        )
    )
    is_continuing = least(zeroifnull("units"), zeroifnull("prior_units")) > 0
    revenue_change = col("revenue") - col("prior")
    volume_effect = safe_divide(
        (col("units") - col("prior_units")) * col("prior"), "prior_units"
    )
    return (
        product_yoy.groupBy("year", "category")
        .agg(
            total("prior").alias("prior_year_revenue"),
            total(revenue_change - volume_effect, where=is_continuing).alias(
                "price_effect_aud"
            ),
            total(volume_effect, where=is_continuing).alias("volume_effect_aud"),
            total(revenue_change, where=~is_continuing).alias("range_effect_aud"),
            total("revenue").alias("revenue_aud"),
            (least(count("units"), count("prior_units")) > 0).alias("sold_in_both"),
        )
        .filter("sold_in_both")
        .drop("sold_in_both")
        .withColumn("year", col("year").cast("smallint"))
    )


def price_change_impact(tables: Tables, lookback_days: int = 365) -> DataFrame:
    """Return the prices and costs that the next product load will overwrite, with their revenue and profit impact.

    The impact uses the units sold in the `lookback_days` up to the latest sale and assumes constant demand.
    The load keeps no history, so this is the last chance to catch a misplaced decimal point.
    """
    price_change = col("sent.unit_price_aud") - col("stored.unit_price_aud")
    cost_change = col("sent.unit_cost_aud") - col("stored.unit_cost_aud")
    changed_products = join_resent_rows(tables, PRODUCT_FEED).filter(
        (price_change != 0) | (cost_change != 0)
    )
    demand = aggregate_totals(
        get_sales_with_age(tables, lookback_days), ["product_key"], ["quantity"]
    )
    units = zeroifnull("quantity")
    return changed_products.join(
        demand, col("stored.product_key") == col("product_key"), "left"
    ).select(
        "stored.product_id",
        "stored.unit_price_aud",
        col("sent.unit_price_aud").alias("new_price_aud"),
        "stored.unit_cost_aud",
        col("sent.unit_cost_aud").alias("new_cost_aud"),
        catalogue_margin("stored.unit_price_aud", "stored.unit_cost_aud").alias(
            "margin_pct"
        ),
        catalogue_margin("sent.unit_price_aud", "sent.unit_cost_aud").alias(
            "new_margin_pct"
        ),
        units.alias("recent_units"),
        (units * price_change).cast(MONEY_TYPE).alias("revenue_change_aud"),
        (units * (price_change - cost_change))
        .cast(MONEY_TYPE)
        .alias("profit_change_aud"),
    )
