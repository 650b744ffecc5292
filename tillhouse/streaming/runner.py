"""Read staged files as a stream and apply each micro-batch to a warehouse exactly once."""

from collections.abc import Callable, Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillhouse.functions.times import timestamp_literal
from tillhouse.schema import ARRIVED_AT, Feed, Table
from tillhouse.session import default_settings
from tillhouse.sources.warehouse import Transaction, Warehouse

BYTES_PER_BATCH = 64 * 2**30

# By default, Spark ignores a new file whose modification time is over a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"

# Streaming defaults, used unless the Spark session overrides them. RocksDB keeps non-expiring state off the heap,
# and merging session windows before the shuffle reduces the rows shuffled for high-volume stores.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def create_file_stream_reader(
    spark: SparkSession, bytes_per_batch: int | None = BYTES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that processes each file once, with an optional micro-batch size limit."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


def read_staged(
    spark: SparkSession,
    feed: Feed,
    path: str,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream staged Parquet files from a directory or glob pattern."""
    return (
        create_file_stream_reader(spark, bytes_per_batch)
        .schema(feed.staging.ddl)
        .parquet(path, recursiveFileLookup=True)
    )


def start_table_update_query(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    apply_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates `table` by calling `apply_batch` in one transaction per micro-batch.

    The batch ID is committed with the batch's changes, so a committed batch replayed after a failure is skipped.
    `every` is the trigger interval, such as "1 minute". By default, the query processes all available data and stops.
    """
    progress_key = f"stream_{table.name}"
    with warehouse.step() as txn:
        if table.name not in txn:
            txn.create(table)
        checkpoint_id = txn.marks.setdefault(
            progress_key, {"checkpoint": uuid4().hex, "batch": -1}
        )["checkpoint"]

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.step() as txn:
            if batch_id > txn.marks[progress_key]["batch"]:
                apply_batch(txn, batch_df)
                txn.marks[progress_key]["batch"] = batch_id
            else:
                # Force evaluation with a no-op write: Spark saves a batch's state only if the batch is computed.
                batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option(
            "checkpointLocation",
            f"{warehouse.root}/checkpoints/{table.name}/{checkpoint_id}",
        )
    )
    # A query copies the session config at startup, so the defaults only need to apply while it starts.
    with default_settings(stream_df.sparkSession, STREAM_SETTINGS):
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()


def replay_in_arrival_order(
    staged_df: DataFrame, landing_dir: str, num_intervals: int
) -> Iterator[None]:
    """Write a backlog to `landing_dir` in equal arrival-time intervals, oldest first, yielding after each write.

    Rows with the same timestamp are written together. A stream that processes all available data at each yield
    sees the rows in arrival order.
    """
    min_ts, max_ts = staged_df.agg(F.min(ARRIVED_AT), F.max(ARRIVED_AT)).first()
    if min_ts is None:
        return
    remaining_df = staged_df
    for interval_num in range(1, num_intervals + 1):
        is_within_cutoff = col(ARRIVED_AT) <= timestamp_literal(
            min_ts + (max_ts - min_ts) * interval_num // num_intervals
        )
        remaining_df.filter(is_within_cutoff).write.parquet(
            f"{landing_dir}/{uuid4().hex}"
        )
        remaining_df = staged_df.filter(~is_within_cutoff)
        yield
