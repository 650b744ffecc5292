"""Streaming revenue aggregations. Resent sales are deduplicated, and late-arriving sales update past daily totals."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import MONEY_TYPE
from tillhouse.loading.reading import is_valid, normalize_staged_id
from tillhouse.operators.constraints import normalize_stored_id
from tillhouse.operators.lookup import lookup
from tillhouse.operators.merge import add_totals
from tillhouse.schema import DIM_STORE, REPORT, SALES_FEED, STAGING, Table
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.streaming.runner import start_table_update_query

ROLLING_WINDOW_DAYS = 30

# Each batch adds a folder to every month partition it writes to. A month is compacted at this many folders.
MAX_FOLDERS_PER_MONTH = 32

DAILY_STORE_REVENUE = Table.plain(
    "daily_store_revenue",
    REPORT,
    store_id="string",
    date_key="bigint",
    entries="bigint",
    units_sold="bigint",
    revenue_aud=MONEY_TYPE,
)
ROLLING_STATE_REVENUE = Table.plain(
    "rolling_state_revenue",
    REPORT,
    state="string",
    end_date="date",
    entries="bigint",
    rolling_30d_revenue=MONEY_TYPE,
)


def daily_store_revenue(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates `daily_store_revenue` with totals per store and day, including unknown store IDs."""

    def compute_deltas(_: Transaction, sales_df: DataFrame) -> DataFrame:
        return sales_df.groupBy("store_id", "date_key").agg(
            count("*"), F.sum("quantity"), F.sum("revenue_aud")
        )

    dedup_columns = ["sale_id", "store_id", "date_key", "quantity", "revenue_aud"]
    return _start_incremental_aggregation(
        warehouse, DAILY_STORE_REVENUE, staged, dedup_columns, compute_deltas, every
    )


def rolling_state_revenue(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates `rolling_state_revenue` with trailing 30-day revenue per state and `dim_date` day.

    Sales are pre-aggregated by day, then each daily total is added to the 30 windows that contain it.
    """

    def compute_deltas(txn: Transaction, sales_df: DataFrame) -> DataFrame:
        dim_date_df = txn["dim_date"]
        agg_exprs = [count("*").alias("entries"), F.sum("revenue_aud").alias("revenue")]
        return (
            sales_df.groupBy("store_id", "date_key")
            .agg(*agg_exprs)
            .join(
                txn[DIM_STORE.name].select(
                    normalize_stored_id(DIM_STORE).alias("store_id"), "state"
                ),
                "store_id",
            )
            .join(dim_date_df.select("date_key", "full_date"), "date_key")
            .groupBy("state", "full_date")
            .agg(F.sum("entries").alias("entries"), F.sum("revenue").alias("revenue"))
            .withColumn(
                "end_date",
                explode(
                    sequence(
                        "full_date", date_add("full_date", ROLLING_WINDOW_DAYS - 1)
                    )
                ),
            )
            .join(
                dim_date_df.select(col("full_date").alias("end_date")),
                "end_date",
                "left_semi",
            )
            .select("state", "end_date", "entries", "revenue")
        )

    dedup_columns = ["sale_id", "store_id", "date_key", "revenue_aud"]
    return _start_incremental_aggregation(
        warehouse, ROLLING_STATE_REVENUE, staged, dedup_columns, compute_deltas, every
    )


def _start_incremental_aggregation(
    warehouse: Warehouse,
    table: Table,
    staged: DataFrame,
    dedup_columns: Sequence[str],
    compute_deltas: Callable[[Transaction, DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Start a query that merges the deltas from each micro-batch's new sales into `table`.

    `table` must have two key columns followed by additive measures. Valid rows are deduplicated on the normalized
    values of `dedup_columns`. The stream itself is stateless: previously seen rows are stored in `seen_<table>`,
    which is committed in the same transaction as the totals.
    """

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        deltas_df = compute_deltas(
            txn, _insert_new_entries(txn, f"seen_{table.name}", batch)
        ).toDF(*table.columns)
        txn.replace(table, add_totals(txn[table.name], deltas_df, table.columns[:2]))

    valid_df = staged.filter(is_valid(SALES_FEED)).select(
        *(normalize_staged_id(SALES_FEED, name).alias(name) for name in dedup_columns)
    )
    return start_table_update_query(
        warehouse,
        table,
        valid_df.filter(col("store_id").isNotNull()),
        merge_batch,
        every=every,
    )


def _insert_new_entries(txn: Transaction, name: str, batch: DataFrame) -> DataFrame:
    """Insert and return the distinct rows not yet in table `name`, reading only the batch's month partitions."""
    # A two-digit year bounds the number of partitions, even when date keys are invalid.
    month_expr = expr("format_string('%04d', pmod(date_key div 100, 10000))")
    new_df = txn.scratch.store(batch.distinct())
    seen_table = Table.shaped_like(new_df, name, STAGING)
    folder_counts = txn.folders_by_period(name)
    months_to_read = (
        {
            month
            for (month,) in new_df.select(month_expr).distinct().collect()
            if month in folder_counts
        }
        if folder_counts
        else set()
    )
    if months_to_read:
        join_key = struct(*seen_table.columns).alias("entry")
        seen_df = txn.periods(name, months_to_read).select(
            join_key, lit(True).alias("is_known")
        )
        unmatched_df = lookup(new_df.select(join_key), seen_df, "entry", "left").filter(
            "is_known IS NULL"
        )
        new_df = txn.scratch.store(unmatched_df.select("entry.*"))
    months_to_compact = {
        month
        for month in months_to_read
        if folder_counts[month] >= MAX_FOLDERS_PER_MONTH
    }
    output_df = (
        new_df.union(txn.periods(name, months_to_compact))
        if months_to_compact
        else new_df
    )
    txn.append_by_period(
        seen_table,
        output_df.withColumn("month", month_expr).hint("rebalance", "month"),
        col("month"),
        months_to_compact,
    )
    return new_df
