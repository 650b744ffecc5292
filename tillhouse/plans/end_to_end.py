"""The main entry point: stage a delivery of CSV files, load the warehouse and run the data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, substring_index

from tillhouse.functions.times import now
from tillhouse.loading.ingest import refresh_staging
from tillhouse.plans.deploy import deploy, row_counts
from tillhouse.plans.transform import load_all
from tillhouse.quality.checks import PASS
from tillhouse.quality.suite import run_checks
from tillhouse.schema import FEEDS
from tillhouse.session import create_literal_dataframe
from tillhouse.sources.warehouse import Warehouse


def run_end_to_end(
    spark: SparkSession,
    delivery_dir: str,
    warehouse_dir: str,
    at: datetime | None = None,
) -> DataFrame:
    """Load the CSV files in `delivery_dir` into the warehouse at `warehouse_dir`, creating it if needed.

    Returns each table's staged row count, final row count and check results. A failed check doesn't stop the run. An
    exception rolls back the current step and propagates; committed steps are kept, and the run is safe to retry.
    """
    at = at or now(spark)
    warehouse = Warehouse(spark, warehouse_dir)
    deploy(warehouse)
    staging_result = refresh_staging(warehouse, delivery_dir, at=at)
    load_all(warehouse, at)
    check_summary_df = (
        run_checks(warehouse, at=at)
        .groupBy(substring_index("table_name", ".", -1).alias("table_name"))
        .agg(
            count("*").alias("checks_run"),
            count_if(col("status") != PASS).alias("checks_not_passed"),
            F.sum("records_failed").alias("records_failed"),
        )
    )
    staged_counts = {
        feed.target.name: staging_result.row_counts[feed.name] for feed in FEEDS
    }
    return (
        create_literal_dataframe(
            spark, staged_counts.items(), "table_name string, staged_rows bigint"
        )
        .join(row_counts(warehouse.current(), staged_counts), "table_name")
        .join(check_summary_df, "table_name", "left")
        .fillna(0)
    )
