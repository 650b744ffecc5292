"""Load recovery: retry quarantined sales and simulate a restart after a failure."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, zeroifnull

from tillhouse.functions.money import total
from tillhouse.functions.text import normalise_key
from tillhouse.functions.times import now
from tillhouse.loading.batch import StagedBatch
from tillhouse.loading.reading import cast_to_warehouse_schema
from tillhouse.loading.screening import (
    INSERTED,
    SETTLED,
    quarantine_partition,
    unknown_parent_reason,
)
from tillhouse.operators.lookup import mark_orphans
from tillhouse.operators.merge import union_all
from tillhouse.operators.numbering import get_max_key
from tillhouse.plans.transform import load_all, load_feeds
from tillhouse.schema import (
    DIM_PRODUCT,
    DIM_STORE,
    DIMENSION_FEEDS,
    FACT_SALES,
    SALES_FEED,
    STAGING,
    Table,
    Tables,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

RETRYABLE_REASONS = [unknown_parent_reason(parent) for parent in FACT_SALES.parents]


def retry_quarantine(warehouse: Warehouse, at: datetime | None = None) -> DataFrame:
    """Retry the sales quarantined for a late-arriving product, store or date, and return those that now load.

    They are also recorded in `recovered_sales`. Rows that still fail stay in quarantine with their current reason.
    """
    quarantine = SALES_FEED.quarantine
    at = at or now(warehouse.spark)
    with warehouse.step() as step:
        if quarantine.name not in step:
            step.create(quarantine)
        pending_partitions = step.folders_by_period(quarantine.name).keys() - {SETTLED}
        pending_df = step.periods(quarantine.name, pending_partitions)
        is_retryable = col("reason").isin(RETRYABLE_REASONS)
        batch = StagedBatch(
            step,
            SALES_FEED,
            pending_df.filter(is_retryable).withColumnRenamed("reason", "first_reason"),
        )
        recovered_df = cast_to_warehouse_schema(
            batch.rows(INSERTED), SALES_FEED
        ).select(
            normalise_key("sale_id").alias("sale_id"),
            "first_reason",
            "date_key",
            normalise_key("product_id").alias("product_id"),
            normalise_key("store_id").alias("store_id"),
            "quantity",
            "revenue_aud",
        )
        remaining_df = pending_df.filter(~is_retryable).unionByName(batch.rejects())
        write_tasks = [
            lambda: step.append(
                Table.shaped_like(recovered_df, "recovered_sales", STAGING),
                recovered_df,
            ),
            lambda: step.append_by_period(
                quarantine,
                remaining_df,
                quarantine_partition(),
                replacing=pending_partitions,
            ),
            lambda: batch.load(at, quarantine=False),
        ]
        return run_concurrently(warehouse.spark, write_tasks)[0]


class _SimulatedFailure(Exception):
    """Raised to abort a load before it commits during a restart simulation."""


def simulate_restart(warehouse: Warehouse) -> DataFrame:
    """Interrupt a load, resume it, rerun it and return the result of `check_daily_integrity`.

    The failure is injected at the worst point: the dimensions are committed, and the new sales are written but not
    yet committed.
    """
    tables_before = warehouse.current()
    at = now(warehouse.spark)
    with warehouse.step() as step:
        load_feeds(step, DIMENSION_FEEDS, at)
    with suppress(_SimulatedFailure), warehouse.step() as step:
        load_feeds(step, [SALES_FEED], at)
        raise _SimulatedFailure
    reopened_warehouse = Warehouse(warehouse.spark, warehouse.root)
    load_all(reopened_warehouse, resume=True)
    load_all(reopened_warehouse)
    return check_daily_integrity(tables_before, reopened_warehouse.current())


def check_daily_integrity(tables_before: Tables, tables_after: Tables) -> DataFrame:
    """Return daily metrics for detecting sales that a load lost, duplicated or orphaned from their product or store."""
    sales_df = tables_after[FACT_SALES.name]
    new_sales_df = origin = sales_df.filter(
        col("sale_key") > get_max_key(tables_before[FACT_SALES.name], "sale_key")
    )
    for parent in (DIM_STORE, DIM_PRODUCT):
        new_sales_df = mark_orphans(
            new_sales_df,
            tables_after[parent.name],
            parent.key,
            f"not_in_{parent.name}",
            origin,
        )
    is_orphan = col("not_in_dim_store") | col("not_in_dim_product")
    # Separate aggregations shuffle one narrow column each; combining the distinct counts would triple the row count.
    metric_dfs = [
        sales_df.groupBy("date_key").agg(
            count("*").alias("sale_count"), total("revenue_aud").alias("revenue_aud")
        ),
        sales_df.groupBy("date_key").agg(
            count_distinct(normalise_key("sale_id")).alias("distinct_ids")
        ),
        sales_df.groupBy("date_key").agg(
            count_distinct("sale_key").alias("distinct_keys")
        ),
        new_sales_df.groupBy("date_key").agg(
            count("*").alias("new_sales"), count_if(is_orphan).alias("new_orphans")
        ),
    ]
    metric_cols = [
        "sale_count",
        "new_sales",
        "distinct_ids",
        "distinct_keys",
        "revenue_aud",
        "new_orphans",
    ]
    combined_df = union_all(metric_dfs, fill_missing=True)
    return combined_df.groupBy("date_key").agg(
        *(zeroifnull(F.max(name)).alias(name) for name in metric_cols)
    )
