"""Streaming loads: CSV files into the raw layer, sales into the fact table and products into their dimension."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import now, timestamp_literal
from tillhouse.loading.batch import StagedBatch
from tillhouse.loading.reading import (
    is_valid,
    normalize_staged_id,
    cast_to_warehouse_schema,
)
from tillhouse.loading.screening import MATCH_ID_COLUMN, STORED_KEY, UPDATED
from tillhouse.operators.labels import normalize_labels, vocabulary
from tillhouse.operators.merge import overwrite_columns
from tillhouse.operators.numbering import get_max_key
from tillhouse.plans.summary import invalidate_summary
from tillhouse.schema import (
    ARRIVED_AT,
    DIM_PRODUCT,
    FACT_SALES,
    PRODUCT_FEED,
    SALES_FEED,
    SOURCE_LINE_COLUMNS,
    STAGING,
    Feed,
    Field,
    Table,
)
from tillhouse.session import create_literal_dataframe
from tillhouse.sources.delivery import Delivery, file_pattern, read_lines
from tillhouse.sources.filesystem import escape_glob
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.streaming.runner import (
    replay_in_arrival_order,
    create_file_stream_reader,
    start_table_update_query,
    read_staged,
)

log = logging.getLogger(__name__)

LATE_BATCHES = Table.plain(
    "late_batches",
    STAGING,
    loaded_at="timestamp_ntz",
    late_rows="bigint",
    oldest_arrival="timestamp_ntz",
    newest_loaded_before="timestamp_ntz",
)

_SALES_WATERMARK = "newest_streamed_sale"
_PRODUCT_VERSIONS = "product_versions"


def get_raw_table(feed: Feed) -> Table:
    """Return a feed's raw table definition: its columns as strings, plus source file, line number and load time."""
    source_line_fields = map(Field, SOURCE_LINE_COLUMNS, ("string", "bigint"))
    return Table(
        f"raw_{feed.name}", STAGING, (*source_line_fields, *feed.staging.fields)
    )


def ingest_files(
    warehouse: Warehouse,
    folder: str,
    feed: Feed = SALES_FEED,
    every: str | None = None,
    load: bool = False,
) -> StreamingQuery:
    """Append the records of each new CSV file in `folder` to the feed's raw table. Files must arrive atomically.

    With `load`, the same transaction also loads the records into the feed's warehouse table.
    """
    raw_table = get_raw_table(feed)

    def ingest_batch(txn: Transaction, batch_df: DataFrame) -> None:
        loaded_at = now(txn.spark)
        records_df = Delivery(folder, {feed: batch_df}, txn.scratch).by_declared_names(
            feed
        )
        raw_df = txn.append(
            raw_table, records_df.withColumn(ARRIVED_AT, timestamp_literal(loaded_at))
        )
        if load:
            StagedBatch(txn, feed, raw_df.select(feed.staging.columns)).load(loaded_at)

    lines_df = read_lines(
        create_file_stream_reader(warehouse.spark), file_pattern(folder, feed)
    )
    return start_table_update_query(
        warehouse, raw_table, lines_df, ingest_batch, every=every
    )


def load_sales(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load each micro-batch of staged sales using the batch load rules, keeping the first loadable row per ID.

    Rows are deduplicated against the fact table, so duplicates are detected however late they arrive. Stored sales are
    immutable, so a row can be dropped in favour of a newer one from an earlier batch. A batch containing rows no newer
    than those already loaded is therefore logged as a warning and recorded in `late_batches`.
    """

    def load_batch(txn: Transaction, batch_df: DataFrame) -> None:
        loaded_at = now(txn.spark)
        _report_late_rows(txn, batch_df, loaded_at)
        StagedBatch(txn, SALES_FEED, batch_df).load(loaded_at)

    return start_table_update_query(
        warehouse, FACT_SALES, staged, load_batch, every=every
    )


def backfill_sales(
    warehouse: Warehouse,
    backlog_df: DataFrame,
    landing_folder: str,
    num_slices: int = 2,
) -> None:
    """Replay staged sales through `load_sales` in arrival order, restarting the stream for each slice."""
    for _ in replay_in_arrival_order(backlog_df, landing_folder, num_slices):
        staged_df = read_staged(
            warehouse.spark,
            SALES_FEED,
            escape_glob(landing_folder),
            bytes_per_batch=None,
        )
        load_sales(warehouse, staged_df).awaitTermination()


def upsert_products(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert rows into the product dimension as if in timestamp order, even when they arrive out of order.

    The earliest and latest valid rows for each ID are appended to `product_versions`. The latest supplies the columns
    that an upsert overwrites. The earliest supplies the insert-only columns of products inserted by this stream.
    """
    feed = PRODUCT_FEED

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        if _PRODUCT_VERSIONS not in txn.marks:
            txn.marks[_PRODUCT_VERSIONS] = get_max_key(
                txn[DIM_PRODUCT.name], DIM_PRODUCT.key
            )
        versions_df = _get_changed_versions(txn, batch_df.filter(is_valid(feed)))
        merged_df = versions_df.select(
            *(
                f"last.{name}" if name in feed.overwrites else f"first.{name}"
                for name in feed.staging.columns
            ),
            "has_new_first",
        )
        invalid_df = batch_df.filter(~is_valid(feed))
        staged_batch = StagedBatch(
            txn, feed, merged_df.unionByName(invalid_df, allowMissingColumns=True)
        )
        is_inserted_by_stream = col(STORED_KEY) > txn.marks[_PRODUCT_VERSIONS]
        revised_df = _apply_late_product_rows(
            txn,
            staged_batch.rows(UPDATED).filter(
                col("has_new_first") & is_inserted_by_stream
            ),
        )
        staged_batch.load(now(txn.spark), revised=revised_df)

    return start_table_update_query(
        warehouse, DIM_PRODUCT, staged, upsert_batch, every=every
    )


def _report_late_rows(
    txn: Transaction, batch_df: DataFrame, loaded_at: datetime
) -> None:
    """Log and record the batch if it has rows at or before the high-water mark, then advance the mark."""
    high_water_mark = datetime.fromisoformat(
        txn.marks.get(_SALES_WATERMARK, datetime.min.isoformat())
    )
    is_late = col(ARRIVED_AT) <= timestamp_literal(high_water_mark)
    min_arrived_at, max_arrived_at, late_count = batch_df.agg(
        F.min(ARRIVED_AT), F.max(ARRIVED_AT), count_if(is_late)
    ).first()
    if late_count:
        log.warning(
            "%d sales stamped from %s came after sales stamped up to %s",
            late_count,
            min_arrived_at,
            high_water_mark,
        )
        txn.append(
            LATE_BATCHES,
            create_literal_dataframe(
                txn.spark,
                [(loaded_at, late_count, min_arrived_at, high_water_mark)],
                LATE_BATCHES.ddl,
            ),
        )
    txn.marks[_SALES_WATERMARK] = max(
        high_water_mark, max_arrived_at or high_water_mark
    ).isoformat()


def _get_changed_versions(txn: Transaction, valid_df: DataFrame) -> DataFrame:
    """Return the `first` and `last` rows seen so far for each ID in `valid_df`, with a `has_new_first` flag.

    Only IDs whose first or last row changed are appended to `product_versions`.
    """
    row_struct = struct(*PRODUCT_FEED.arrival_order)
    candidates_df = valid_df.select(
        normalize_staged_id(PRODUCT_FEED), row_struct, row_struct, lit(True)
    ).toDF(MATCH_ID_COLUMN, "first", "last", "is_new")
    if _PRODUCT_VERSIONS in txn:
        existing_df = txn[_PRODUCT_VERSIONS].join(
            candidates_df.select(MATCH_ID_COLUMN).distinct(),
            MATCH_ID_COLUMN,
            "left_semi",
        )
        candidates_df = candidates_df.union(
            existing_df.select(MATCH_ID_COLUMN, "first", "last", lit(False))
        )
    earliest = F.min(struct("first", "is_new"))
    latest = F.max(struct("last", expr("NOT is_new AS is_known")))
    versions_df = txn.scratch.store(
        candidates_df.groupBy(MATCH_ID_COLUMN).agg(
            earliest["first"].alias("first"),
            latest["last"].alias("last"),
            earliest["is_new"].alias("has_new_first"),
            (~latest["is_known"]).alias("has_new_last"),
        )
    )
    changed_df = versions_df.filter("has_new_first OR has_new_last").select(
        MATCH_ID_COLUMN, "first", "last"
    )
    txn.append(Table.shaped_like(changed_df, _PRODUCT_VERSIONS, STAGING), changed_df)
    return versions_df


def _apply_late_product_rows(txn: Transaction, late_df: DataFrame) -> DataFrame | None:
    """Return the products with insert-only columns corrected from older late-arriving rows, or None if there are none."""
    if late_df.isEmpty():
        return None
    invalidate_summary(txn)
    products_df = txn[DIM_PRODUCT.name]
    updates_df = cast_to_warehouse_schema(late_df, PRODUCT_FEED).withColumnRenamed(
        STORED_KEY, DIM_PRODUCT.key
    )
    vocabulary_df = txn.scratch.hold(
        vocabulary(products_df, updates_df, DIM_PRODUCT.labels)
    )
    updates_df = normalize_labels(updates_df, vocabulary_df, DIM_PRODUCT.labels)
    return overwrite_columns(
        products_df, updates_df, DIM_PRODUCT.key, PRODUCT_FEED.columns[1:]
    )
