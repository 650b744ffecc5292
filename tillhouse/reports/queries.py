"""Entry points that run each report against a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import (
    estimates,
    pricing,
    products,
    publishing,
    sales,
    stores,
    suppliers,
    trends,
)
from tillhouse.sources.snapshot import Snapshot


def sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by date, store, product, channel and payment attributes."""
    return sales.sales_monthly(Snapshot(spark, data_dir))


def sales_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue by category and state with the prior year."""
    return sales.sales_yoy(Snapshot(spark, data_dir))


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales KPIs at five grains."""
    return sales.sales_kpis(Snapshot(spark, data_dir))


def channel_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue shares of channels and payment methods by financial year."""
    return sales.channel_payment_mix(Snapshot(spark, data_dir))


def discount_band_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and margin by category and discount band."""
    return sales.discount_band_margin(Snapshot(spark, data_dir))


def gst_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recorded GST with the GST expected from revenue, by quarter and state."""
    return sales.gst_by_quarter(Snapshot(spark, data_dir))


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by month and day type, with a three-row rolling mean."""
    return trends.seasonality(Snapshot(spark, data_dir))


def rolling_3_calendar_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling mean of monthly revenue over three calendar months by category and channel."""
    return trends.rolling_monthly_revenue(Snapshot(spark, data_dir))


def rolling_30d_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 30-day revenue by store and category."""
    return trends.rolling_daily_revenue(Snapshot(spark, data_dir))


def eofy_vs_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue in the last month of the financial year with the prior year."""
    return trends.eofy_vs_prior_year(Snapshot(spark, data_dir))


def peak_trading_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uplift in daily revenue at Christmas, Boxing Day, financial year end and back to school."""
    return trends.peak_trading_uplift(Snapshot(spark, data_dir))


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's sales, margin and floor space productivity by financial year."""
    return stores.store_performance(Snapshot(spark, data_dir))


def revenue_per_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per square metre by state and store type."""
    return stores.revenue_per_sqm(Snapshot(spark, data_dir))


def financial_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's financial year-to-date revenue with the prior year."""
    return stores.financial_year_to_date(Snapshot(spark, data_dir))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growth by state, excluding the effect of store openings and closures."""
    return stores.like_for_like_growth(Snapshot(spark, data_dir))


def store_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers in each store's daily revenue."""
    return stores.store_day_outliers(Snapshot(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's lifetime sales, margins, supplier and revenue rank."""
    return products.product_performance(Snapshot(spark, data_dir))


def top_bottom_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten products by revenue for each category and financial year."""
    return products.top_bottom_products(Snapshot(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.revenue_pareto(Snapshot(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's year-over-year revenue change into price, volume and range effects."""
    return pricing.revenue_bridge(Snapshot(spark, data_dir))


def dormant_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that are active but not selling, or inactive but selling."""
    return products.dormant_products(Snapshot(spark, data_dir))


def selling_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price history from its sales."""
    return pricing.price_history(Snapshot(spark, data_dir))


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the impact of staged price and cost changes from the trailing year's demand."""
    return pricing.price_change_impact(Snapshot(spark, data_dir))


def supplier_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's volume, margin, risk category and lead-time band."""
    return suppliers.supplier_analysis(Snapshot(spark, data_dir))


def supply_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate suppliers, products and cost of sales by risk category and lead-time band."""
    return suppliers.supply_risk_matrix(Snapshot(spark, data_dir))


def supplier_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost-weighted supplier risk by category and financial year."""
    return suppliers.supplier_risk_score(Snapshot(spark, data_dir))


def supplier_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's returned units, refunds and return rate by financial year."""
    return suppliers.supplier_returns(Snapshot(spark, data_dir))


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder point of each selling product from its demand and its supplier's lead time."""
    return suppliers.reorder_points(Snapshot(spark, data_dir))


def approx_products_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products sold per store, per state and overall."""
    return estimates.products_sold(Snapshot(spark, data_dir))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of basket value by category and channel."""
    return estimates.basket_quantiles(Snapshot(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that appear in roughly 0.5% or more of a channel's sales."""
    return estimates.frequent_products(Snapshot(spark, data_dir)["fact_sales"])


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of each store's sales."""
    return estimates.audit_sample(Snapshot(spark, data_dir)["fact_sales"])


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven report views and return their row counts and control totals for reconciliation."""
    publishing.publish_views(Snapshot(spark, data_dir))
    return publishing.compute_control_totals(spark)


def sales_flat_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export denormalized sales to monthly partitions in a working copy, and read them back."""
    warehouse = Snapshot(spark, data_dir).working_copy()
    publishing.export_sales(warehouse)
    return warehouse[publishing.EXTRACT_TABLE]
