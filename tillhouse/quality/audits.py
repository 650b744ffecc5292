"""Pre-load validation, and audits that identify the rows, dates and keys behind a failed check."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    unix_date,
    when,
    year,
    zeroifnull,
)

from tillhouse.functions.logic import any_of, first_match
from tillhouse.functions.money import (
    MONEY_TYPE,
    catalogue_margin,
    derived_measures,
    percent,
    total,
)
from tillhouse.functions.text import normalise_key
from tillhouse.functions.times import date_key
from tillhouse.loading.reading import cast_to_warehouse_schema
from tillhouse.operators.constraints import violations
from tillhouse.operators.merge import union_all
from tillhouse.quality.checks import NO_MARGIN, SALES_CHECKS, evaluate_checks
from tillhouse.reports.star import (
    filter_sales_by_date_ranges,
    aggregate_sales,
    join_sales_to_dimensions,
    aggregate_totals,
    with_supplier,
)
from tillhouse.schema import INSERTED_AT, SALES_FEED, STAR_TABLES, Tables
from tillhouse.sources.scratch import materialize

# Inclusive upper bound of each delay bucket, in days from sale to load.
DELAY_BANDS = {"next_day": 1, "within_week": 7, "within_month": 31}


def check_staged_sales(tables: Tables) -> DataFrame:
    """Run the sales checks on staging, where nulls and duplicates can occur. Business IDs replace surrogate keys."""
    product_key = normalise_key("product_id").alias("product_key")
    staged = cast_to_warehouse_schema(tables["stg_sales"], SALES_FEED).select(
        "*", product_key, col("store_id").alias("store_key")
    )
    check_inputs = {
        "fact_sales": staged,
        "dim_date": tables["dim_date"],
        "dim_product": tables["dim_product"].select(product_key),
    }
    results = evaluate_checks(check_inputs, SALES_CHECKS)
    return results.select(
        "check_no", "check_name", "status", "records_checked", "records_failed"
    )


def count_constraint_violations(tables: Tables) -> DataFrame:
    """Count the stored rows that violate each constraint. Loads add none, but imported tables may contain some."""
    return union_all(
        violations(tables[table.name], table, tables).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in STAR_TABLES
    )


def find_measure_mismatches(sales: DataFrame) -> DataFrame:
    """Return stored measures that do not exactly match the values recomputed from the sale's other columns."""
    derived = derived_measures()
    comparisons = [
        struct(
            lit(name).alias("measure"),
            col(name).cast(MONEY_TYPE).alias("stored"),
            value.alias("derived"),
        )
        for name, value in derived.items()
    ]
    mismatched_sales = sales.filter(
        any_of(col(name) != value for name, value in derived.items())
    )
    measures = mismatched_sales.select(
        "sale_key", "sale_id", inline(array(*comparisons))
    )
    return measures.filter(col("stored") != col("derived")).select(
        "sale_key",
        "measure",
        "sale_id",
        col("stored").alias("stored_value"),
        col("derived").alias("derived_value"),
        (col("stored") - col("derived")).cast(MONEY_TYPE).alias("difference"),
    )


def find_orphan_keys(tables: Tables) -> DataFrame:
    """Return orphan key values across the star schema's four relationships, with the affected revenue."""
    sales = join_sales_to_dimensions(
        tables, date=["full_date"], store=["store_id"], how="left"
    )
    date_store_orphans = (
        aggregate_totals(
            sales.filter("full_date IS NULL OR store_id IS NULL"),
            ["date_key", "full_date", "store_key", "store_id"],
        )
        .selectExpr(
            "*",
            "stack(2, 'sale_date', date_key, full_date IS NULL, 'sale_store', store_key, store_id IS NULL)"
            " AS (link, used_key, is_missing)",
        )
        .filter("is_missing")
        .selectExpr(
            "link",
            "string(used_key) AS missing_value",
            "transactions AS child_rows",
            "revenue_aud",
        )
    )
    # Pre-aggregate sales by product. A single full outer join then finds both missing products and missing suppliers.
    is_unknown_product = col("product_id").isNull()
    product_supplier_orphans = (
        aggregate_sales(tables, by=["product_key"])
        .join(
            with_supplier(tables["dim_product"], tables, ["supplier_key"]),
            "product_key",
            "full",
        )
        .filter("supplier_key IS NULL")
        .select(
            when(is_unknown_product, "sale_product").otherwise("product_supplier"),
            when(is_unknown_product, col("product_key").cast("string")).otherwise(
                normalise_key("supplier_id")
            ),
            when(is_unknown_product, col("transactions")).otherwise(1),
            "revenue_aud",
        )
    )
    return (
        date_store_orphans.union(product_supplier_orphans)
        .groupBy("link", "missing_value")
        .agg(
            F.sum("child_rows").alias("child_rows"),
            total("revenue_aud").alias("revenue_aud"),
        )
    )


def calendar_gaps(tables: Tables) -> DataFrame:
    """Return ranges of missing or duplicate dates in the date dimension, with totals for the affected sales."""
    dates = tables["dim_date"].select("full_date")
    min_date = F.min("full_date")
    max_date = F.max("full_date")
    date_spine = dates.agg(sequence(min_date, max_date).alias("days")).select(
        explode("days")
    )
    problem_dates = (
        dates.union(date_spine)
        .groupBy("full_date")
        .agg((count("*") - 1).alias("rows"))
        .filter(col("rows") != 1)
        .select(
            "full_date",
            when(col("rows") == 0, "missing").otherwise("repeated").alias("problem"),
        )
    )
    row_number = F.row_number().over(Window.partitionBy("problem").orderBy("full_date"))
    date_ranges = materialize(
        problem_dates.withColumn("stretch", unix_date("full_date") - row_number)
        .groupBy("problem", "stretch")
        .agg(
            min_date.alias("first_date"),
            max_date.alias("last_date"),
            count("*").alias("day_count"),
        )
    )
    affected_sales = filter_sales_by_date_ranges(
        tables,
        date_ranges.select(date_key("first_date"), date_key("last_date")).collect(),
    )
    # Add the year as an equi-join key so that the range join can run as a hash join.
    ranges_by_year = date_ranges.withColumn(
        "year", explode(sequence(year("first_date"), year("last_date")))
    )
    in_range = col("date_key").between(date_key("first_date"), date_key("last_date"))
    return (
        ranges_by_year.join(
            aggregate_totals(affected_sales, ["date_key"]),
            expr("date_key div 10000 = year") & in_range,
            "left",
        )
        .groupBy("first_date", "last_date", "problem", "day_count")
        .agg(
            zeroifnull(F.sum("transactions")).alias("sale_count"),
            total("revenue_aud").alias("revenue_aud"),
        )
    )


def find_loss_making_products(tables: Tables) -> DataFrame:
    """Return products priced at or below cost, with the actual losses on their sales."""
    is_loss = (col("quantity") > 0) & (col("gross_profit_aud") < 0)
    loss_columns = {
        "loss_sales": is_loss.cast("int"),
        "loss_aud": when(is_loss, col("gross_profit_aud")),
    }
    product_totals = aggregate_totals(
        tables["fact_sales"].withColumns(loss_columns),
        ["product_key"],
        list(loss_columns),
    )
    products = tables["dim_product"].filter(NO_MARGIN.fail_if)
    return products.join(product_totals, "product_key", "left").select(
        "product_id",
        "product_name",
        "unit_cost_aud",
        "unit_price_aud",
        "is_active",
        catalogue_margin().alias("margin_pct"),
        *(zeroifnull(name).alias(name) for name in ("transactions", *loss_columns)),
    )


def summarize_load_delays(tables: Tables) -> DataFrame:
    """Aggregate sales by month and load delay, showing how long late-arriving data changes each month's totals."""
    delay_days = datediff(col(INSERTED_AT).cast("date"), "full_date")
    delay_bucket = first_match(
        {name: delay_days <= max_days for name, max_days in DELAY_BANDS.items()},
        default="later",
    )
    sales = join_sales_to_dimensions(
        tables, date=["full_date", "year", "month"]
    ).withColumn("delay", delay_bucket)
    month_total = F.sum("transactions").over(Window.partitionBy("year", "month"))
    return aggregate_totals(sales, ["year", "month", "delay"]).withColumn(
        "share_of_month_pct", percent("transactions", month_total)
    )
