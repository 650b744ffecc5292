"""Streaming monitors for the sales feed: hourly data quality and gaps in store uploads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    datediff,
    expr,
    hour,
    lag,
    lit,
    make_dt_interval,
    session_window,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.logic import any_of
from tillhouse.functions.times import MICROS_PER_SECOND, micros_between
from tillhouse.loading.reading import (
    is_valid,
    normalize_staged_id,
    cast_to_warehouse_schema,
)
from tillhouse.operators.constraints import normalize_stored_id
from tillhouse.operators.lookup import lookup
from tillhouse.operators.merge import add_totals
from tillhouse.quality.checks import (
    INVALID_DISCOUNT,
    INVALID_QUANTITY,
    FAIL,
    NEGATIVE_REVENUE,
    PASS,
)
from tillhouse.schema import ARRIVED_AT, DIM_PRODUCT, REPORT, SALES_FEED, Table
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.streaming.runner import start_table_update_query

LATE_AFTER_DAYS = 7
SESSION_GAP = "30 minutes"

# Maps each quality metric to the SQL condition it counts. An hour fails if any of these counts is non-zero.
_QUALITY_ISSUE_CONDITIONS = {
    "invalid_rows": "NOT is_valid",
    "unknown_dates": "full_date IS NULL",
    "unknown_products": "product_key IS NULL",
    "negative_revenue": NEGATIVE_REVENUE.fail_if,
    "bad_quantity": INVALID_QUANTITY.fail_if,
    "bad_discount": INVALID_DISCOUNT.fail_if,
}

HOURLY_QUALITY = Table.plain(
    "hourly_quality",
    REPORT,
    hour_start="timestamp_ntz",
    **dict.fromkeys(["row_count", *_QUALITY_ISSUE_CONDITIONS, "late_rows"], "bigint"),
    status="string",
)
UPLOAD_SESSIONS = Table.plain(
    "upload_sessions",
    REPORT,
    store_id="string",
    started_at="timestamp_ntz",
    ended_at="timestamp_ntz",
    row_count="bigint",
    silence_seconds="bigint",
)


def hourly_quality(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `hourly_quality` with counts of invalid and late sales per arrival hour.

    The counts are additive, so the table is the only state needed. Each micro-batch joins to the current dimensions.
    """

    def update_counts(txn: Transaction, batch_df: DataFrame) -> None:
        flagged_df = batch_df.withColumns(
            {
                "is_valid": is_valid(SALES_FEED),
                "product": normalize_staged_id(SALES_FEED, "product_id"),
            }
        )
        sales_df = cast_to_warehouse_schema(flagged_df, SALES_FEED)
        products_df = txn[DIM_PRODUCT.name].select(
            normalize_stored_id(DIM_PRODUCT).alias("product"), "product_key"
        )
        dated_sales_df = lookup(
            sales_df,
            txn["dim_date"].select("date_key", "full_date"),
            "date_key",
            "left",
        )
        arrived_at = col(ARRIVED_AT)
        hour_start = arrived_at.cast("date").cast("timestamp_ntz") + make_dt_interval(
            hours=hour(arrived_at)
        )
        deltas_df = (
            lookup(dated_sales_df, products_df, "product", "left", sales_df)
            .groupBy(hour_start.alias("hour_start"))
            .agg(
                count("*").alias("row_count"),
                *(
                    count_if(expr(condition)).alias(name)
                    for name, condition in _QUALITY_ISSUE_CONDITIONS.items()
                ),
                count_if(
                    datediff(arrived_at.cast("date"), "full_date") > LATE_AFTER_DAYS
                ).alias("late_rows"),
            )
        )
        totals_df = add_totals(
            txn[HOURLY_QUALITY.name].drop("status"), deltas_df, ["hour_start"]
        )
        status = when(
            any_of(col(name) > 0 for name in _QUALITY_ISSUE_CONDITIONS), FAIL
        ).otherwise(PASS)
        txn.replace(HOURLY_QUALITY, totals_df.withColumn("status", status))

    return start_table_update_query(
        warehouse, HOURLY_QUALITY, staged, update_counts, every=every
    )


def upload_sessions(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `upload_sessions` with each store's upload session windows and the idle time before each.

    A late row can merge two old sessions, so all sessions stay in state. A store has at most 48 a day at any volume.
    """
    sessions_df = (
        staged.select(
            normalize_staged_id(SALES_FEED, "store_id").alias("store_id"), ARRIVED_AT
        )
        .filter(col("store_id").isNotNull())
        .groupBy("store_id", session_window(ARRIVED_AT, SESSION_GAP))
        .agg(
            F.min(ARRIVED_AT).alias("started_at"),
            F.max(ARRIVED_AT).alias("ended_at"),
            count("*").alias("row_count"),
        )
    )

    def write_sessions(txn: Transaction, all_sessions_df: DataFrame) -> None:
        previous_end = lag("ended_at").over(
            Window.partitionBy("store_id").orderBy("started_at")
        )
        gap_seconds = call_function(
            "div",
            micros_between(previous_end, col("started_at")),
            lit(MICROS_PER_SECOND),
        )
        txn.replace(
            UPLOAD_SESSIONS,
            all_sessions_df.withColumn("silence_seconds", gap_seconds).select(
                UPLOAD_SESSIONS.columns
            ),
        )

    return start_table_update_query(
        warehouse, UPLOAD_SESSIONS, sessions_df, write_sessions, "complete", every
    )
