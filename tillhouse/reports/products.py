"""Product reports: lifetime sales, rankings and dormancy.

The catalogue grows with the business and sales may be heavily skewed towards one product. Sales are therefore
aggregated by product before they are joined, and no report sorts the whole catalogue in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    explode,
    lit,
    when,
    zeroifnull,
)

from tillhouse.functions.logic import first_match
from tillhouse.functions.money import (
    MONEY_TYPE,
    catalogue_margin,
    exact_sum,
    narrow_percent,
)
from tillhouse.operators.ranking import with_descending_cumulative_sums, dense_rank_by
from tillhouse.reports.star import (
    get_sales_with_age,
    gross_margin,
    mean_per_sale,
    aggregate_sales,
    with_supplier,
)
from tillhouse.schema import Tables
from tillhouse.sources.scratch import checkpoint

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def catalogue(products: DataFrame) -> DataFrame:
    """Add `margin_pct` to the product dimension after the price. It is computed on read, so it is never stale."""
    margin_index = products.columns.index("unit_price_aud") + 1
    margin = catalogue_margin().alias("margin_pct")
    return products.select(
        *products.columns[:margin_index], margin, *products.columns[margin_index:]
    )


def product_performance(tables: Tables, lazy: bool = False) -> DataFrame:
    """Return each product's lifetime sales, margins, supplier and revenue rank. Unsold products share the last rank.

    The ranking reads the product totals twice, so they are checkpointed unless `lazy` is set, as views require.
    """
    product_totals = (
        tables["fact_sales"]
        .groupBy("product_key")
        .agg(
            count("*").alias("transactions"),
            F.sum("quantity").alias("quantity"),
            *(
                exact_sum(name).alias(name)
                for name in ("revenue_aud", "gross_profit_aud", "discount_pct")
            ),
            F.min("net_unit_price").alias("min_selling_price"),
            F.max("net_unit_price").alias("max_selling_price"),
        )
    )
    product_cols = [
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "brand",
        "unit_cost_aud",
        "unit_price_aud",
    ]
    supplier_cols = ["supplier_name", "country", "lead_time_days", "reliability_score"]
    metrics = (
        with_supplier(tables["dim_product"], tables, supplier_cols)
        .join(product_totals, "product_key", "left")
        .select(
            *product_cols,
            catalogue_margin().alias("catalogue_margin_pct"),
            "country_of_origin",
            *supplier_cols,
            zeroifnull("transactions").alias("total_transactions"),
            col("quantity").alias("total_units_sold"),
            col("revenue_aud").alias("total_revenue_aud"),
            col("gross_profit_aud").alias("total_gross_profit_aud"),
            gross_margin().alias("actual_margin_pct"),
            mean_per_sale("discount_pct").alias("avg_discount_pct"),
            "min_selling_price",
            "max_selling_price",
        )
        .withColumnRenamed("country", "supplier_country")
    )
    return dense_rank_by(
        metrics if lazy else checkpoint(metrics), "total_revenue_aud", "revenue_rank"
    )


def top_bottom_products(tables: Tables, max_rank: int = 10) -> DataFrame:
    """Return the top and bottom products by revenue for each category and financial year, including ties.

    Spark applies the rank limit within each partition before the shuffle, so no task receives an entire category.
    """
    rank_keys = ["financial_year", "category", "side"]
    sort_key = when(col("side") == "top", -col("revenue_aud")).otherwise(
        col("revenue_aud")
    )
    return (
        aggregate_sales(
            tables,
            ["quantity", "revenue_aud"],
            date=["financial_year"],
            by=["product_key"],
        )
        .join(tables["dim_product"], "product_key")
        .withColumn("side", explode(lit(["top", "bottom"])))
        .withColumn(
            "revenue_rank",
            dense_rank().over(Window.partitionBy(*rank_keys).orderBy(sort_key)),
        )
        .filter(col("revenue_rank") <= max_rank)
        .select(
            *rank_keys,
            "revenue_rank",
            "product_id",
            "product_name",
            "quantity",
            "revenue_aud",
        )
        .withColumnRenamed("quantity", "units_sold")
    )


def revenue_pareto(tables: Tables) -> DataFrame:
    """Classify each product with positive revenue as A, B or C by cumulative revenue share, highest revenue first."""
    revenues = (
        aggregate_sales(tables, by=["product_key"])
        .filter(col("revenue_aud") > 0)
        .join(tables["dim_product"], "product_key")
        .select("product_id", "category", "revenue_aud")
    )
    class_rules = {
        name: col("above") * 100 < col("overall") * limit
        for name, limit in ABC_THRESHOLDS.items()
    }
    return with_descending_cumulative_sums(checkpoint(revenues), "revenue_aud").select(
        *revenues.columns,
        col("through").cast(MONEY_TYPE).alias("cumulative_revenue"),
        narrow_percent("through", "overall").alias("cumulative_pct"),
        first_match(class_rules, default="C").alias("abc_class"),
    )


def dormant_products(tables: Tables, lookback_days: int = 90) -> DataFrame:
    """Return products whose active flag disagrees with their sales in the `lookback_days` up to the latest sale."""
    sales_activity = (
        get_sales_with_age(tables)
        .groupBy("product_key")
        .agg(
            F.max("full_date").alias("last_sold"),
            F.min("age").alias("idle_days"),
            count_if(col("age") < lookback_days).alias("recent_sales"),
        )
    )
    is_active = col("is_active")
    recent_sales = zeroifnull("recent_sales")
    finding_rules = {
        "never_sold": is_active & col("last_sold").isNull(),
        "dormant": is_active & (recent_sales == 0),
        "inactive_selling": ~is_active & (recent_sales > 0),
    }
    return (
        tables["dim_product"]
        .join(sales_activity, "product_key", "left")
        .withColumns(
            {"finding": first_match(finding_rules), "recent_sales": recent_sales}
        )
        .filter(col("finding").isNotNull())
        .select(
            "product_id",
            "category",
            "finding",
            "last_sold",
            "idle_days",
            "recent_sales",
        )
    )
