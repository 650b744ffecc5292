"""Sales reports by month, channel, discount and tax period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tillhouse.functions.logic import first_match
from tillhouse.functions.money import (
    MONEY_TYPE,
    derived_measures,
    growth_percent,
    percent,
    total,
)
from tillhouse.operators.grouping import estimate_partition_count
from tillhouse.operators.periods import prior_year
from tillhouse.reports.star import (
    explode_by_grain,
    coarsen_dimension_keys,
    gross_margin,
    mean_per_sale,
    aggregate_sales,
    join_sales_to_dimensions,
    aggregate_totals,
)
from tillhouse.schema import DIM_DATE, DIM_STORE, Tables

_PROFIT_COLUMNS = ["revenue_aud", "gross_profit_aud"]


def sales_monthly(tables: Tables) -> DataFrame:
    """Return volumes, amounts and margin by month, location, product line, channel and payment method."""
    date_cols = ["year", "month", "month_name", "financial_year", "quarter", "season"]
    store_cols = ["state", "city", "store_type"]
    product_cols = ["category", "subcategory", "brand"]
    sale_cols = ["channel", "payment_method"]
    money_cols = ["revenue_aud", "cost_aud", "gross_profit_aud", "gst_aud"]
    measures = ["quantity", *money_cols, "discount_pct", "net_unit_price"]
    sales = coarsen_dimension_keys(
        coarsen_dimension_keys(tables["fact_sales"], tables, DIM_DATE, date_cols),
        tables,
        DIM_STORE,
        store_cols,
    )
    group_keys = ["date_key", "store_key", *sale_cols]
    num_partitions = estimate_partition_count(tables["fact_sales"])
    totals = aggregate_sales(
        tables,
        measures,
        product=product_cols,
        by=group_keys,
        sales=sales,
        tasks=num_partitions,
    )
    enriched = totals.join(tables["dim_date"], "date_key").join(
        tables["dim_store"], "store_key"
    )
    return enriched.select(
        *date_cols,
        *store_cols,
        *product_cols,
        *sale_cols,
        col("transactions").alias("transaction_count"),
        col("quantity").alias("units_sold"),
        *(col(name).alias(f"total_{name}") for name in money_cols),
        mean_per_sale("discount_pct").alias("avg_discount_pct"),
        mean_per_sale("net_unit_price").alias("avg_selling_price"),
        gross_margin().alias("gross_margin_pct"),
    )


def sales_yoy(tables: Tables) -> DataFrame:
    """Compare each month's revenue by category and state with the same month of the prior year."""
    date_cols = ["year", "month", "month_name"]
    monthly_totals = aggregate_sales(
        tables, _PROFIT_COLUMNS, date=date_cols, store=["state"], product=["category"]
    )
    return monthly_totals.withColumn(
        "prior", prior_year("revenue_aud", ["month", "category", "state"])
    ).select(
        *date_cols,
        "category",
        "state",
        col("revenue_aud").alias("current_revenue"),
        col("prior").alias("prior_year_revenue"),
        (col("revenue_aud") - col("prior")).cast(MONEY_TYPE).alias("revenue_variance"),
        growth_percent("revenue_aud", "prior").alias("revenue_growth_pct"),
        col("gross_profit_aud").alias("current_gp"),
        col("transactions").alias("current_transactions"),
    )


def sales_kpis(tables: Tables) -> DataFrame:
    """Return yearly revenue, margin, basket size and growth, in total and by month, category, state and channel.

    Sales are aggregated once at the finest grain, and only those totals are rolled up to the five grains.
    """
    base_totals = aggregate_sales(
        tables,
        _PROFIT_COLUMNS,
        date=["year", "month_name"],
        store=["state"],
        product=["category"],
        by=["channel"],
    )
    grains = explode_by_grain(
        {
            "month": "month_name",
            "category": "category",
            "state": "state",
            "channel": "channel",
        }
    )
    group_keys = ["year", "grain", "member"]
    grain_totals = aggregate_totals(
        base_totals.select("*", grains), group_keys, _PROFIT_COLUMNS
    )
    return grain_totals.withColumn(
        "prior_year_revenue", prior_year("revenue_aud", ["grain", "member"])
    ).select(
        *group_keys,
        "transactions",
        "revenue_aud",
        gross_margin().alias("gross_margin_pct"),
        mean_per_sale("revenue_aud").alias("avg_basket_size"),
        "prior_year_revenue",
        growth_percent("revenue_aud", "prior_year_revenue").alias("revenue_growth_pct"),
    )


def channel_payment_mix(tables: Tables) -> DataFrame:
    """Return each channel's share of financial year revenue, and each payment method's share of its channel."""
    year_revenue = F.sum("revenue_aud").over(Window.partitionBy("financial_year"))
    channel_revenue = F.sum("revenue_aud").over(
        Window.partitionBy("financial_year", "channel")
    )
    return aggregate_sales(
        tables, date=["financial_year"], by=["channel", "payment_method"]
    ).withColumns(
        {
            "avg_basket_size": mean_per_sale("revenue_aud"),
            "share_of_channel_pct": percent("revenue_aud", channel_revenue),
            "channel_share_pct": percent(channel_revenue, year_revenue),
        }
    )


def discount_band_margin(tables: Tables) -> DataFrame:
    """Return units, discount amount and margin by category and discount band."""
    discount = col("discount_pct")
    band = first_match(
        {
            "invalid": ~discount.between(0, 100),
            "none": discount == 0,
            "low": discount <= 10,
            "medium": discount <= 25,
        },
        default="deep",
    )
    discount_amount = col("quantity") * (col("unit_price_aud") - col("net_unit_price"))
    sales = tables["fact_sales"].withColumns(
        {"band": band, "discount_given_aud": discount_amount}
    )
    measures = ["quantity", "discount_given_aud", *_PROFIT_COLUMNS]
    return aggregate_sales(
        tables, measures, product=["category"], by=["band"], sales=sales
    ).select(
        "category",
        "band",
        "transactions",
        col("quantity").alias("units_sold"),
        "revenue_aud",
        "discount_given_aud",
        mean_per_sale("quantity").alias("units_per_sale"),
        gross_margin().alias("gross_margin_pct"),
    )


def gst_by_quarter(tables: Tables) -> DataFrame:
    """Return GST collected, refunded and expected by quarter and state, including sales with no date or store match."""
    gst = col("gst_aud")
    return (
        join_sales_to_dimensions(
            tables, date=["year", "quarter"], store=["state"], how="left"
        )
        .withColumn("expected", derived_measures()["gst_aud"])
        .groupBy("year", "quarter", "state")
        .agg(
            total("revenue_aud").alias("revenue_aud"),
            total(gst, where=gst > 0).alias("gst_collected"),
            total(gst, where=gst < 0).alias("gst_refunded"),
            total(gst).alias("gst_net"),
            total("expected").alias("gst_expected"),
            count_if(gst != col("expected")).alias("mismatched_sales"),
        )
    )
