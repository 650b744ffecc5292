"""The clean layer between raw staging and the warehouse: typed, validated and deduplicated by id."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, lit, when

from tillhouse.functions.logic import first_match
from tillhouse.functions.money import exact_sum
from tillhouse.loading.reading import (
    is_valid,
    normalize_staged_id,
    cast_to_warehouse_schema,
    cast_to_staging_schema,
)
from tillhouse.loading.screening import MATCH_ID_COLUMN, deduplication_order
from tillhouse.operators.lookup import KeyDistribution
from tillhouse.operators.merge import union_all
from tillhouse.plans.strict import strict_load
from tillhouse.schema import FACT_SALES, FEEDS, Feed, Tables
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Transaction, Warehouse

INVALID, SURPLUS = "invalid", "surplus"


def cleanse(warehouse: Warehouse) -> None:
    """Split each staging table into `clean_<feed>` and `discarded_<feed>`, leaving the staging table unchanged.

    Among an id's valid rows, the one that the load would select is kept and the duplicates are discarded as
    `surplus`. The result does not depend on what is already loaded in the warehouse.
    """
    with warehouse.step() as step:
        run_concurrently(
            warehouse.spark,
            [partial(_split_clean_and_discarded, step, feed) for feed in FEEDS],
        )


def cleanse_and_load(warehouse: Warehouse, at: datetime | None = None) -> DataFrame:
    """Build the clean layer, load it with `strict_load` and return summary metrics for the written tables."""
    cleanse(warehouse)
    clean_tables = {
        feed.staging.name: cast_to_staging_schema(warehouse[feed.clean.name], feed)
        for feed in FEEDS
    }
    load_results_df = strict_load(warehouse, at, clean_tables).select(
        "table_name", "committed", "rows_after"
    )
    current_tables = warehouse.current()
    revenue = current_tables[FACT_SALES.name].agg(exact_sum("revenue_aud")).scalar()
    return (
        union_all(_summarize_cleansing(current_tables, feed) for feed in FEEDS)
        .join(load_results_df, "table_name")
        .withColumn(
            "revenue_after", when(col("table_name") == FACT_SALES.name, revenue)
        )
    )


def _split_clean_and_discarded(step: Transaction, feed: Feed) -> None:
    staged_df = step[feed.staging.name].select(
        *feed.staging.columns, normalize_staged_id(feed).alias(MATCH_ID_COLUMN)
    )
    validated_df = staged_df.withColumn("is_valid", is_valid(feed))
    flagged_df = KeyDistribution(staged_df, MATCH_ID_COLUMN).mark_first(
        validated_df, [desc("is_valid"), *deduplication_order(feed)], "is_chosen"
    )
    reason = first_match({INVALID: ~col("is_valid"), SURPLUS: ~col("is_chosen")})
    classified_df = step.scratch.store(
        flagged_df.select(reason.alias("reason"), *feed.staging.columns)
    )
    step.replace(
        feed.clean,
        cast_to_warehouse_schema(classified_df.filter("reason IS NULL"), feed).select(
            feed.clean.columns
        ),
    )
    step.replace(feed.discarded, classified_df.filter("reason IS NOT NULL"))


def _summarize_cleansing(tables: Tables, feed: Feed) -> DataFrame:
    outcomes_df = (
        tables[feed.discarded.name]
        .select("reason")
        .union(tables[feed.clean.name].select(lit("clean")))
    )
    counts = [
        count_if(col("reason") == outcome).alias(f"{outcome}_rows")
        for outcome in (INVALID, SURPLUS, "clean")
    ]
    staged_count = tables[feed.staging.name].agg(count("*")).scalar()
    return outcomes_df.agg(*counts).select(
        lit(feed.target.name).alias("table_name"),
        staged_count.alias("staged_rows"),
        "*",
    )
