"""Publish the warehouse for dashboards, as SQL views or as a denormalized extract partitioned by month."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.money import MONEY_TYPE
from tillhouse.functions.times import format_year_month
from tillhouse.operators.lookup import lookup
from tillhouse.operators.merge import union_all
from tillhouse.quality.history import latest_results
from tillhouse.reports import views
from tillhouse.reports.products import catalogue, product_performance
from tillhouse.reports.sales import sales_monthly, sales_yoy
from tillhouse.reports.star import join_sales_to_dimensions, with_supplier
from tillhouse.reports.stores import store_performance
from tillhouse.reports.suppliers import supplier_analysis
from tillhouse.reports.trends import seasonality
from tillhouse.schema import DIM_DATE, DIM_PRODUCT, DIM_STORE, REPORT, Table, Tables
from tillhouse.session import create_literal_dataframe, run_concurrently
from tillhouse.sources.layers import SQL_NAMES, register_table_views
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.warehouse import Version, Warehouse

EXTRACT_TABLE = "sales_extract"


class ReportView(NamedTuple):
    """A report's function, its SQL definition, its control total column and any dimensions that a sale must match."""

    report: Callable[[Tables], DataFrame]
    definition: str
    control_column: str
    needs: tuple[Table, ...] = ()


_SALES_DIMENSIONS = (DIM_DATE, DIM_PRODUCT, DIM_STORE)

VIEWS = {
    "vw_sales_monthly": ReportView(
        sales_monthly, views.SALES_MONTHLY, "total_revenue_aud", _SALES_DIMENSIONS
    ),
    "vw_sales_yoy": ReportView(
        sales_yoy, views.SALES_YOY, "current_revenue", _SALES_DIMENSIONS
    ),
    "vw_product_performance": ReportView(
        partial(product_performance, lazy=True),
        views.PRODUCT_PERFORMANCE,
        "total_revenue_aud",
        (DIM_PRODUCT,),
    ),
    "vw_store_performance": ReportView(
        store_performance, views.STORE_PERFORMANCE, "total_revenue_aud", (DIM_STORE,)
    ),
    "vw_seasonality": ReportView(
        seasonality, views.SEASONALITY, "revenue_aud", (DIM_DATE, DIM_PRODUCT)
    ),
    "vw_supplier_analysis": ReportView(
        supplier_analysis, views.SUPPLIER_ANALYSIS, "total_cost_aud"
    ),
    "vw_dq_latest_results": ReportView(
        lambda tables: latest_results(tables["dq_log"]),
        views.DQ_LATEST_RESULTS,
        "records_failed",
    ),
}


def publish_layers(spark: SparkSession, warehouse_dir: str) -> None:
    """Register a warehouse in the catalog: its tables under `staging` and `dw`, and the seven reports under `report`.

    All are views that store no data. They reflect each later step of any job that uses the same catalog. A
    catalog exposes one warehouse at a time.
    """
    snapshot = Snapshot(spark, warehouse_dir)
    register_table_views(spark, snapshot.folder, snapshot.folders)
    for name, view in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {REPORT}.{name} AS {view.definition}")


def layer_totals(spark: SparkSession) -> DataFrame:
    """Query the current row count of each catalog view, plus a control total for the sales fact and the reports."""
    control_cols = dict.fromkeys(SQL_NAMES, "NULL") | {"dw.fact_sales": "revenue_aud"}
    control_cols |= {
        f"{REPORT}.{name}": view.control_column for name, view in VIEWS.items()
    }

    def query_totals(name: str, column: str) -> tuple:
        return (
            name,
            *spark.sql(
                f"SELECT count(*), sum(CAST({column} AS {MONEY_TYPE})) FROM {name}"
            ).first(),
        )

    results = run_concurrently(
        spark,
        [partial(query_totals, name, column) for name, column in control_cols.items()],
    )
    return create_literal_dataframe(
        spark, results, f"sql_name string, rows bigint, total {MONEY_TYPE}"
    )


def publish_tables(version: Version) -> None:
    """Register every table of a warehouse version as a temporary view with the same name."""
    for name in version.tables:
        (
            catalogue(version[name]) if name == "dim_product" else version[name]
        ).createOrReplaceTempView(name)


def publish_views(tables: Tables) -> None:
    """Create or replace the seven reports as session-scoped temporary views over the given tables.

    They store no rows, and keep reading the tables as of this call. See `publish_layers` for views that stay current.
    """
    for name, view in VIEWS.items():
        view.report(tables).createOrReplaceTempView(name)


def compute_control_totals(spark: SparkSession) -> DataFrame:
    """Return each published view's row count and control total. The revenue totals match unless sales are orphaned."""
    return union_all(
        spark.table(name).agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            F.sum(col(view.control_column).cast(MONEY_TYPE))
            .cast(MONEY_TYPE)
            .alias("control_total"),
        )
        for name, view in VIEWS.items()
    )


def denormalize_sales(tables: Tables) -> DataFrame:
    """Return every sale with its date, store, product and supplier attributes, which are null where unmatched."""
    date_cols = ["full_date", "year", "month", "financial_year"]
    store_cols = ["store_id", "state"]
    product_cols = ["product_id", "category", "brand", "supplier_name"]
    products = with_supplier(tables["dim_product"], tables, ["supplier_name"]).select(
        "product_key", *product_cols
    )
    sales = lookup(
        join_sales_to_dimensions(tables, date_cols, store_cols, how="left"),
        products,
        "product_key",
        "left",
        tables["fact_sales"],
    )
    measures = ["quantity", "revenue_aud", "gross_profit_aud", "gst_aud"]
    return sales.select(
        "sale_key",
        "sale_id",
        *date_cols,
        *store_cols,
        *product_cols,
        "channel",
        "payment_method",
        *measures,
    )


def export_sales(warehouse: Warehouse) -> list[str]:
    """Overwrite `sales_extract` with denormalized sales and return its folders: one per month, one for null dates."""
    with warehouse.step() as step:
        sales = denormalize_sales(step)
        extract_table = Table.shaped_like(sales, EXTRACT_TABLE, REPORT)
        step.create(extract_table)
        step.replace_by_period(extract_table, sales, format_year_month())
        return step.folders(EXTRACT_TABLE)
