"""Supplier reports: volume, margin, risk, returns and reorder points."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from tillhouse.functions.logic import first_match
from tillhouse.functions.money import MONEY_TYPE, percent, safe_divide, total
from tillhouse.reports.star import (
    get_sales_with_age,
    gross_margin,
    aggregate_sales,
    aggregate_totals,
    with_supplier,
)
from tillhouse.schema import Tables

# Minimum reliability score for each risk category, and maximum lead time in days for each band.
# All other values, including null, default to the highest risk category or the longest band.
RISK_THRESHOLDS = {"Low Risk": Decimal("0.95"), "Medium Risk": Decimal("0.85")}
HIGHEST_RISK_CATEGORY = "High Risk"
LEAD_TIME_THRESHOLDS = {"Fast (<= 14 days)": 14, "Standard (15-30 days)": 30}
LONGEST_LEAD_TIME_BAND = "Long Lead (> 30 days)"

# Safety stock z-score for a 95% cycle service level.
SERVICE_FACTOR = 1.645


def supplier_analysis(tables: Tables) -> DataFrame:
    """Return volume, margin, risk category and lead-time band per supplier, including those with no products."""
    measures = ["quantity", "cost_aud", "gross_profit_aud", "revenue_aud"]
    supplier_totals_df = (
        with_supplier(tables["dim_product"], tables, ["supplier_key"], "inner")
        .join(
            aggregate_sales(tables, measures, by=["product_key"]), "product_key", "left"
        )
        .groupBy("supplier_key")
        .agg(
            count("*").alias("product_count"),
            *(F.sum(name).alias(name) for name in measures)
        )
    )
    risk_conditions = {
        name: col("reliability_score") >= min_score
        for name, min_score in RISK_THRESHOLDS.items()
    }
    band_conditions = {
        name: col("lead_time_days") <= max_days
        for name, max_days in LEAD_TIME_THRESHOLDS.items()
    }
    all_suppliers_df = tables["dim_supplier"].join(
        supplier_totals_df, "supplier_key", "left"
    )
    return all_suppliers_df.select(
        "supplier_id",
        "supplier_name",
        "country",
        "category",
        "lead_time_days",
        "reliability_score",
        "payment_terms_days",
        "is_preferred",
        zeroifnull("product_count").alias("product_count"),
        col("quantity").alias("total_units_ordered"),
        col("cost_aud").cast(MONEY_TYPE).alias("total_cost_aud"),
        gross_margin().alias("avg_margin_pct"),
        first_match(risk_conditions, HIGHEST_RISK_CATEGORY).alias("risk_category"),
        first_match(band_conditions, LONGEST_LEAD_TIME_BAND).alias("lead_time_band"),
    )


def supply_risk_matrix(tables: Tables) -> DataFrame:
    """Aggregate suppliers, products and cost of sales by risk category and lead-time band (at most nine rows)."""
    matrix_df = (
        supplier_analysis(tables)
        .groupBy("risk_category", "lead_time_band")
        .agg(
            count("*").alias("supplier_count"),
            count_if("is_preferred").alias("preferred_count"),
            F.sum("product_count").alias("product_count"),
            total("total_cost_aud").alias("total_cost_aud"),
            safe_divide(F.sum("lead_time_days"), count("lead_time_days")).alias(
                "avg_lead_time_days"
            ),
        )
    )
    overall_cost = F.sum("total_cost_aud").over(Window.partitionBy())
    return matrix_df.withColumn(
        "cost_share_pct", percent("total_cost_aud", overall_cost)
    )


def supplier_risk_score(tables: Tables) -> DataFrame:
    """Return mean supplier risk (1 - reliability score) by category and financial year, weighted by cost of sales."""
    costs_df = aggregate_sales(
        tables,
        ["cost_aud"],
        date=["financial_year"],
        product=["category", "supplier_id"],
    )
    has_score = col("reliability_score").isNotNull()
    cost_at_risk = F.sum(col("cost_aud") * (1 - col("reliability_score")))
    return (
        with_supplier(costs_df, tables, ["supplier_key", "reliability_score"])
        .groupBy("financial_year", "category")
        .agg(
            count_distinct(when(has_score, col("supplier_key"))).alias(
                "supplier_count"
            ),
            total("cost_aud", where=has_score).alias("scored_cost_aud"),
            total("cost_aud", where=~has_score).alias("unscored_cost_aud"),
            safe_divide(
                cost_at_risk, total("cost_aud", where=has_score), places=4
            ).alias("risk_score"),
        )
    )


def supplier_returns(tables: Tables) -> DataFrame:
    """Aggregate product returns by supplier and financial year. A return is a sale with a negative quantity."""
    units = col("quantity").cast("bigint")
    measures = {
        "units_sold": greatest(units, lit(0)),
        "units_returned": greatest(-units, lit(0)),
        "refunded_aud": when(units < 0, -col("revenue_aud")).otherwise(0),
    }
    sales_df = tables["fact_sales"].withColumns(measures)
    totals_df = aggregate_sales(
        tables,
        list(measures),
        date=["financial_year"],
        product=["supplier_id"],
        sales=sales_df,
    )
    matched_df = with_supplier(
        totals_df,
        tables,
        [col("supplier_id").alias("stored_id"), "supplier_name"],
        "inner",
    )
    return (
        aggregate_totals(
            matched_df, ["stored_id", "supplier_name", "financial_year"], list(measures)
        )
        .withColumnRenamed("stored_id", "supplier_id")
        .withColumn("return_rate_pct", percent("units_returned", "units_sold"))
    )


def reorder_points(tables: Tables, recent_days: int = 90) -> DataFrame:
    """Calculate the reorder point for each active product sold in the `recent_days` up to the latest sale.

    The reorder point is mean demand over the supplier's lead time plus safety stock. Safety stock is based on the
    variance of daily demand, including days with no sales. Both are null if the lead time is null or negative.
    """
    demand_df = (
        get_sales_with_age(tables, recent_days)
        .groupBy("product_key", "age")
        .agg(F.sum("quantity").cast("decimal(18,0)").alias("units"))
        .groupBy("product_key")
        .agg(
            F.sum("units").alias("units"),
            F.sum(col("units") * col("units")).alias("squares"),
        )
    )
    units = col("units")
    variance = (col("squares") * recent_days - units * units).cast(
        "double"
    ) / recent_days**2
    lead_time = when(col("lead_time_days") >= 0, col("lead_time_days"))
    safety_stock = ceil(SERVICE_FACTOR * sqrt(variance * lead_time))
    products_df = with_supplier(
        tables["dim_product"].filter("is_active"),
        tables,
        ["supplier_name", "lead_time_days"],
    )
    return products_df.join(demand_df, "product_key").select(
        "product_id",
        "supplier_name",
        "lead_time_days",
        safe_divide(units, lit(recent_days)).alias("units_per_day"),
        safety_stock.alias("safety_stock"),
        (ceil(units * lead_time / recent_days).cast("bigint") + safety_stock).alias(
            "reorder_point"
        ),
    )
