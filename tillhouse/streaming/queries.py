"""Streaming queries over a snapshot. Each processes all available data in a working copy and returns the result."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import total
from tillhouse.functions.text import normalise_key
from tillhouse.loading.reading import parse_staged_value
from tillhouse.operators.numbering import get_max_key
from tillhouse.schema import PRODUCT_FEED, SALES_FEED, Feed
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import loads, monitors, revenue
from tillhouse.streaming.runner import read_staged


def _catch_up_warehouse(
    snapshot: Snapshot,
    feed: Feed,
    start: Callable[[Warehouse, DataFrame], StreamingQuery],
) -> Warehouse:
    warehouse = snapshot.working_copy()
    start(
        warehouse,
        read_staged(snapshot.spark, feed, snapshot.pattern(feed.staging.name)),
    ).awaitTermination()
    return warehouse


def stream_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered sales files into the raw layer and return totals per file."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy()
    with snapshot.delivery([SALES_FEED]) as delivery_dir:
        loads.ingest_files(warehouse, delivery_dir).awaitTermination()
    return (
        warehouse[loads.get_raw_table(SALES_FEED).name]
        .groupBy("file_name")
        .agg(
            count("*").alias("record_count"),
            count_if(parse_staged_value(SALES_FEED, "sale_id").isNull()).alias(
                "missing_ids"
            ),
            total(parse_staged_value(SALES_FEED, "revenue_aud")).alias("revenue_aud"),
        )
    )


def stream_load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged sales into the fact table in arrival order and return the appended rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy()
    loads.backfill_sales(warehouse, snapshot["stg_sales"], f"{warehouse.root}/inbox")
    appended_df = warehouse["fact_sales"].filter(
        col("sale_key") > get_max_key(snapshot["fact_sales"], "sale_key")
    )
    return appended_df.drop(
        "channel",
        "unit_price_aud",
        "net_unit_price",
        "payment_method",
        "dw_insert_datetime",
    )


def stream_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged product stream into `dim_product` and return the full dimension."""
    snapshot = Snapshot(spark, data_dir)
    return _catch_up_warehouse(snapshot, PRODUCT_FEED, loads.upsert_products)[
        "dim_product"
    ].select(
        "product_key",
        normalise_key("product_id").alias("product_id"),
        "product_name",
        "supplier_id",
        "unit_cost_aud",
        "unit_price_aud",
        "weight_kg",
        "is_active",
        (
            col("product_key") > get_max_key(snapshot["dim_product"], "product_key")
        ).alias("is_new"),
    )


def stream_daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store from the deduplicated sales feed."""
    warehouse = _catch_up_warehouse(
        Snapshot(spark, data_dir), SALES_FEED, revenue.daily_store_revenue
    )
    return warehouse[revenue.DAILY_STORE_REVENUE.name]


def stream_rolling_30d_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 30-day revenue per state from the sales feed."""
    warehouse = _catch_up_warehouse(
        Snapshot(spark, data_dir), SALES_FEED, revenue.rolling_state_revenue
    )
    return warehouse[revenue.ROLLING_STATE_REVENUE.name]


def stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly data quality metrics for incoming sales."""
    warehouse = _catch_up_warehouse(
        Snapshot(spark, data_dir), SALES_FEED, monitors.hourly_quality
    )
    return warehouse[monitors.HOURLY_QUALITY.name]


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's upload sessions and the inactivity gaps between them."""
    warehouse = _catch_up_warehouse(
        Snapshot(spark, data_dir), SALES_FEED, monitors.upload_sessions
    )
    return warehouse[monitors.UPLOAD_SESSIONS.name]
