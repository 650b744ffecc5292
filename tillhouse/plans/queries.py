"""Warehouse-level jobs on a snapshot directory. Each uses a working copy and leaves the snapshot unchanged."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import now
from tillhouse.loading.ingest import refresh_staging
from tillhouse.loading.lineage import LINEAGE
from tillhouse.plans.cleansing import cleanse_and_load
from tillhouse.plans.corrections import apply_corrections
from tillhouse.plans.deploy import rebuild, row_counts
from tillhouse.plans.end_to_end import run_end_to_end
from tillhouse.plans.recovery import simulate_restart, retry_quarantine
from tillhouse.plans.strict import strict_load
from tillhouse.plans.summary import (
    MONTHLY_SUMMARY,
    refresh_summary,
    report_restatements,
)
from tillhouse.plans.transform import load_all, load_feeds, transform
from tillhouse.reports.publishing import layer_totals, publish_layers
from tillhouse.schema import (
    ARRIVED_AT,
    DATE_FEED,
    FEEDS,
    INSERTED_AT,
    PRODUCT_FEED,
    SALES_FEED,
    STORE_FEED,
)
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.warehouse import Warehouse


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load the delivery, run the data quality checks and report the final row counts."""
    snapshot = Snapshot(spark, data_dir)
    with snapshot.delivery(FEEDS) as delivery_dir:
        return run_end_to_end(spark, delivery_dir, snapshot.working_copy().root)


def warehouse_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five loads from staging, and report the rows affected."""
    return transform(Snapshot(spark, data_dir).working_copy())


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy an empty warehouse and run its initial load."""
    return rebuild(
        Warehouse(spark, new_scratch_path(spark, "warehouse")),
        Snapshot(spark, data_dir),
    )


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume a load, and return daily metrics to verify that no sale is lost or duplicated."""
    return simulate_restart(Snapshot(spark, data_dir).working_copy())


def warehouse_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batch only if it has no constraint violations."""
    return strict_load(Snapshot(spark, data_dir).working_copy())


def cleanse_staged_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate and cast the staged rows into the clean layer, then commit it with the strict load."""
    return cleanse_and_load(Snapshot(spark, data_dir).working_copy())


def delivery_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery and return each record's lineage: source file and line, outcome and warehouse row."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy()
    with snapshot.delivery(FEEDS) as delivery_dir:
        refresh_staging(warehouse, delivery_dir)
    load_all(warehouse, lineage=True)
    return warehouse[LINEAGE.name].drop(ARRIVED_AT)


def live_sql_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three layers in SQL once, and compare row counts and totals before and after loading the delivery."""
    snapshot = Snapshot(spark, data_dir)
    warehouse_dir = snapshot.working_copy().root
    publish_layers(spark, warehouse_dir)
    before_df = layer_totals(spark).toDF("sql_name", "rows_before", "total_before")
    with snapshot.delivery(FEEDS) as delivery_dir:
        run_end_to_end(spark, delivery_dir, warehouse_dir)
    after_df = layer_totals(spark).toDF("sql_name", "rows_after", "total_after")
    return before_df.join(after_df, "sql_name").select(
        "sql_name", "rows_before", "rows_after", "total_before", "total_after"
    )


def apply_sale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post a reversal and a replacement entry for each existing sale that was resent with different values."""
    return apply_corrections(Snapshot(spark, data_dir).working_copy()).drop(INSERTED_AT)


def replay_rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate late-arriving dimensions by loading the sales first, then retry the quarantined sales."""
    warehouse = Snapshot(spark, data_dir).working_copy()
    at = now(spark)
    for feeds in ([SALES_FEED], [DATE_FEED, PRODUCT_FEED, STORE_FEED]):
        with warehouse.step() as step:
            load_feeds(step, feeds, at)
    return retry_quarantine(warehouse, at)


def monthly_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly summary before and after loading the staged sales, and report the restated values."""
    warehouse = Snapshot(spark, data_dir).working_copy()
    refresh_summary(warehouse)
    before_df = warehouse[MONTHLY_SUMMARY.name]
    with warehouse.step() as step:
        load_feeds(step, [SALES_FEED], now(spark))
    refresh_summary(warehouse)
    return report_restatements(before_df, warehouse[MONTHLY_SUMMARY.name])


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every staging and warehouse table."""
    return row_counts(Snapshot(spark, data_dir))
