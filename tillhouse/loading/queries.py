"""Ingest and load jobs that run on a snapshot directory. Jobs that write use a working copy and return their output."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, count, lit, substring_index

from tillhouse.functions.times import now
from tillhouse.loading import audits, preparation
from tillhouse.loading.batch import load_staged
from tillhouse.loading.calendar import PLANNING_HORIZON, build_missing_dates
from tillhouse.loading.ingest import (
    HEADER_CHECKS,
    ColumnBinder,
    refresh_staging,
    refresh_staging_checked,
)
from tillhouse.loading.reading import parse_staged_value
from tillhouse.loading.screening import MATCH_ID_COLUMN, rejects, classify_staged_rows
from tillhouse.operators.merge import union_all
from tillhouse.reports.products import catalogue
from tillhouse.schema import (
    ARRIVED_AT,
    DATE_FEED,
    FEEDS,
    PRODUCT_FEED,
    SALES_FEED,
    STORE_FEED,
    SUPPLIER_FEED,
    Feed,
)
from tillhouse.sources.delivery import Delivery
from tillhouse.sources.snapshot import Snapshot


def _count_null_cells(feed: Feed) -> Column:
    """Return an aggregate expression that counts nulls across the feed's staged text columns."""
    return count("*") * len(feed.columns) - sum(count(name) for name in feed.columns)


def staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the five staging tables from the delivery and return their row counts before and after."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy()
    with snapshot.delivery(FEEDS) as delivery_dir:
        refresh_result = refresh_staging(warehouse, delivery_dir)
    return union_all(
        warehouse[feed.staging.name]
        .agg(
            count("*").alias("rows_after"), _count_null_cells(feed).alias("null_cells")
        )
        .select(
            lit(feed.staging.name).alias("table_name"),
            snapshot[feed.staging.name].agg(count("*")).scalar().alias("rows_before"),
            lit(refresh_result.file_counts[feed.name])
            .cast("bigint")
            .alias("file_count"),
            "rows_after",
            "null_cells",
        )
        for feed in FEEDS
    )


def _stage_sales(
    spark: SparkSession, data_dir: str, binding: ColumnBinder
) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy()
    with snapshot.delivery([SALES_FEED]) as delivery_dir:
        refresh_staging(warehouse, delivery_dir, [SALES_FEED], binding)
    file_basename = substring_index("file_name", "/", -1).alias("file_name")
    return warehouse["stg_sales"].select(file_basename, *SALES_FEED.columns)


def csv_ingest_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the sales files, selecting the declared columns by header name."""
    return _stage_sales(spark, data_dir, Delivery.by_declared_names)


def csv_ingest_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the sales files, mapping columns by position as a bulk load does."""
    return _stage_sales(spark, data_dir, Delivery.by_position)


def csv_ingest_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the files whose headers match the staging schema and return the validation result for every file."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy()
    with snapshot.delivery(FEEDS) as delivery_dir:
        refresh_staging_checked(warehouse, delivery_dir)
    file_stats_df = union_all(
        warehouse[feed.staging.name]
        .groupBy(lit(feed.name).alias("feed"), "file_name")
        .agg(
            count("*").alias("rows_loaded"), _count_null_cells(feed).alias("null_cells")
        )
        for feed in FEEDS
    )
    return (
        warehouse[HEADER_CHECKS.name]
        .join(file_stats_df, ["feed", "file_name"], "left")
        .fillna(0)
    )


def column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage sales and products with defaults for missing columns and return the value counts per file."""
    feeds = [SALES_FEED, PRODUCT_FEED]
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.working_copy()
    with snapshot.delivery(feeds) as delivery_dir:
        refresh_staging(
            warehouse,
            delivery_dir,
            feeds,
            partial(Delivery.by_declared_names, defaults=True),
        )
    values_df = union_all(
        warehouse[feed.staging.name].select(
            lit(feed.name).alias("feed"),
            "file_name",
            parse_staged_value(feed, field.name).cast("string").alias("value"),
            lit(field.name).alias("column_name"),
            array_contains("defaulted_columns", field.name).alias("defaulted"),
        )
        for feed in feeds
        for field in feed.fields
        if field.default is not None
    )
    return values_df.groupBy(values_df.columns).agg(count("*").alias("record_count"))


def _load_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    with Snapshot(spark, data_dir).working_copy().step() as txn:
        return load_staged(txn, feed, now(spark)).written


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged dates and return the full date dimension."""
    return _load_feed(spark, data_dir, DATE_FEED)


def load_dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged suppliers and return the full dimension."""
    return _load_feed(spark, data_dir, SUPPLIER_FEED)


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged products and return the full dimension with catalogue margins."""
    return catalogue(_load_feed(spark, data_dir, PRODUCT_FEED))


def load_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged stores and return the full dimension."""
    return _load_feed(spark, data_dir, STORE_FEED)


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new staged sales to the fact table and return the appended rows."""
    return _load_feed(spark, data_dir, SALES_FEED)


def sales_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the staged sales that the load rejects and return them with their rejection reasons."""
    with Snapshot(spark, data_dir).working_copy().step() as txn:
        return txn.append(
            SALES_FEED.quarantine,
            rejects(
                classify_staged_rows(SALES_FEED, txn["stg_sales"], txn), SALES_FEED
            ),
        )


def deduplicate_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged sales by ID and report which IDs had conflicting values."""
    with Snapshot(spark, data_dir).working_copy().step() as txn:
        deduplicated_df = txn.replace(
            SALES_FEED.staging, preparation.deduplicate(txn["stg_sales"], SALES_FEED)
        )
    output_columns = [
        "date_id",
        "product_id",
        "store_id",
        "quantity",
        "revenue_aud",
        ARRIVED_AT,
    ]
    return deduplicated_df.select(
        col(MATCH_ID_COLUMN).alias("sale_id"),
        *output_columns,
        "copies",
        "versions",
        "last_load_datetime"
    )


def assign_sale_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, contiguous surrogate keys to new sale IDs, preserving existing keys."""
    tables = Snapshot(spark, data_dir)
    return preparation.assign_keys(
        tables["stg_sales"], tables["fact_sales"], SALES_FEED
    )


def fold_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each staged label variant to the canonical spelling used in reports."""
    tables = Snapshot(spark, data_dir)
    return union_all(
        preparation.build_label_mapping(
            tables[feed.staging.name], tables[feed.target.name], feed
        )
        for feed in FEEDS
    )


def feed_cast_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, unparseable and over-length values in each staged column."""
    tables = Snapshot(spark, data_dir)
    return union_all(
        audits.profile_casts(tables[feed.staging.name], feed) for feed in FEEDS
    )


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each load and count the rows it would insert, update or reject, by reason."""
    return audits.preview_load(Snapshot(spark, data_dir))


def sales_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's incoming sales against their load outcomes."""
    return audits.compute_control_totals(Snapshot(spark, data_dir))


def ignored_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes in the dimension feeds that the upserts do not apply."""
    tables = Snapshot(spark, data_dir)
    return union_all(
        audits.find_ignored_changes(tables, feed) for feed in FEEDS if feed.overwrites
    )


def ignored_sale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List previously loaded sales that were resent with different values."""
    return audits.find_ignored_corrections(Snapshot(spark, data_dir))


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the rows that fill gaps in the date dimension and extend it to cover twenty financial years."""
    return build_missing_dates(Snapshot(spark, data_dir)["dim_date"], *PLANNING_HORIZON)
