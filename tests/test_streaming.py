"""Check that streams match batch results when edge-case rows arrive in several micro-batches with two injected failures."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    PREVIOUS_LOAD_TIME,
    to_csv_text,
    make_dimensions,
    make_product,
    make_sale,
    staged,
    write_table,
)
from tests.comparison import assert_matches_sql, rows
from tillhouse.functions.text import normalise_key
from tillhouse.operators.numbering import get_max_key
from tillhouse.schema import PRODUCT_FEED, SALES_FEED, TABLES
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import loads, monitors, revenue
from tillhouse.streaming.runner import STREAM_SETTINGS, read_staged


@pytest.fixture
def warehouse(spark, awkward_dir, tmp_path) -> Warehouse:
    return Snapshot(spark, awkward_dir).working_copy(str(tmp_path / "warehouse"))


@pytest.fixture
def inbox(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("inbox")


@pytest.fixture
def run_with_failures(monkeypatch):
    """Run a stream three times: failing just before a commit, failing just after it, then to completion."""

    def run(start_query) -> None:
        original_publish = Warehouse._publish
        for fail_after_commit in (False, True):

            def failing_publish(*args, fail_after_commit=fail_after_commit):
                if fail_after_commit:
                    original_publish(*args)
                raise OSError("killed")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="killed"
            ):
                patch.setattr(Warehouse, "_publish", failing_publish)
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def stream_in_waves(spark, warehouse, inbox, run_with_failures):
    def stream_batches(job, feed, batches) -> None:
        def start_query():
            return job(
                Warehouse(spark, warehouse.root), read_staged(spark, feed, str(inbox))
            )

        for index, batch in enumerate(batches):
            write_table(inbox / f"{index}.parquet", feed.staging, batch)
            if index == 1:
                run_with_failures(start_query)
            else:
                start_query().awaitTermination()

    return stream_batches


def make_shuffled_batches(feed) -> list[list[dict]]:
    staged_rows = generate_edge_case_tables()[feed.staging.name]
    random.Random(1).shuffle(staged_rows)
    return [staged_rows[start::3] for start in range(3)]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (revenue.daily_store_revenue, "stream_daily_store_revenue"),
        (revenue.rolling_state_revenue, "stream_rolling_30d_revenue"),
        (monitors.hourly_quality, "stream_dq_monitor"),
        (monitors.upload_sessions, "stream_upload_sessions"),
    ],
)
def test_totals_do_not_depend_on_order_batching_or_failures(
    spark, stream_in_waves, warehouse, awkward_dir, job, sql
):
    stream_in_waves(job, SALES_FEED, make_shuffled_batches(SALES_FEED))
    assert_matches_sql(warehouse[job.__name__], sql, awkward_dir)
    assert not any(spark.conf.get(name, None) for name in STREAM_SETTINGS)


@pytest.mark.parametrize("empty", ["dim_date", "dim_store"])
def test_entries_are_marked_seen_even_when_dropped_by_empty_dimension(
    spark, warehouse_of, inbox, empty
):
    warehouse = warehouse_of(**make_dimensions())
    with warehouse.step() as txn:
        txn.create(TABLES[empty])
    write_table(
        inbox / "1.parquet", SALES_FEED.staging, [staged(SALES_FEED, make_sale(1))]
    )
    query = revenue.rolling_state_revenue(
        warehouse, read_staged(spark, SALES_FEED, str(inbox))
    )
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators == []
        and warehouse["seen_rolling_state_revenue"].count() == 1
    )
    assert rows(warehouse["rolling_state_revenue"]) == []


def test_seen_entries_are_partitioned_by_month_and_compacted_at_folder_limit(
    spark, warehouse_of, inbox, monkeypatch
):
    monkeypatch.setattr(revenue, "MAX_FOLDERS_PER_MONTH", 2)
    warehouse = warehouse_of()
    batches = [
        [make_sale(1), make_sale(9, date_key=20230505)],
        [make_sale(1), make_sale(2)],
        [make_sale(1), make_sale(2), make_sale(3)],
    ]
    for index, batch in enumerate(batches):
        write_table(
            inbox / f"{index}.parquet",
            SALES_FEED.staging,
            [staged(SALES_FEED, row) for row in batch],
        )
    revenue.daily_store_revenue(
        warehouse, read_staged(spark, SALES_FEED, str(inbox), 1)
    ).awaitTermination()
    assert rows(warehouse["daily_store_revenue"], "date_key", "entries") == [
        (20230505, 1),
        (20240101, 3),
    ]
    assert (
        max(warehouse.current().folders_by_period("seen_daily_store_revenue").values())
        <= 2
    )
    assert (
        warehouse.current().periods("seen_daily_store_revenue", {"2401"}).count() == 3
    )


def test_late_batch_is_reported_and_still_loaded(stream_in_waves, warehouse, caplog):
    newer = staged(SALES_FEED, make_sale(9_001))
    older = staged(SALES_FEED, make_sale(9_002), load_datetime=PREVIOUS_LOAD_TIME)
    initial_count = warehouse["fact_sales"].count()
    stream_in_waves(loads.load_sales, SALES_FEED, [[newer], [older]])
    assert rows(warehouse["late_batches"].drop("loaded_at")) == [
        (1, PREVIOUS_LOAD_TIME, newer["load_datetime"])
    ]
    assert "came after sales" in caplog.text
    assert (
        warehouse["fact_sales"].count() + warehouse["rejected_sales"].count()
        == initial_count + 2
    )


def test_product_upsert_does_not_depend_on_arrival_order(
    stream_in_waves, warehouse, awkward_dir
):
    existing_df = warehouse["dim_product"]
    stream_in_waves(
        loads.upsert_products, PRODUCT_FEED, make_shuffled_batches(PRODUCT_FEED)
    )
    merged_df = warehouse["dim_product"]
    is_new = merged_df.product_key > get_max_key(existing_df, "product_key")
    actual_df = merged_df.withColumns(
        {"product_id": normalise_key("product_id"), "is_new": is_new}
    )
    ignored_columns = ["product_key", "dw_insert_datetime", *PRODUCT_FEED.target.labels]
    assert_matches_sql(actual_df, "upserted_products", awkward_dir, ignored_columns)
    assert rows(merged_df.filter(~is_new), "product_key", "product_id") == rows(
        existing_df, "product_key", "product_id"
    )
    assert len(set(rows(merged_df, "product_key"))) == merged_df.count()
    assert set(rows(warehouse["rejected_product"], "reason")) == {
        ("invalid_value",),
        ("missing_id",),
    }


def test_late_arriving_first_version_updates_new_product_but_keeps_its_key(
    stream_in_waves, warehouse
):
    newer = staged(
        PRODUCT_FEED, make_product(700, product_name="Newer", category="Games")
    )
    older = newer | {
        "product_name": "Older",
        "category": "GAMES",
        "weight_kg": "9",
        "load_datetime": PREVIOUS_LOAD_TIME,
    }
    next_key = 1 + max(
        get_max_key(warehouse[name], "product_key")
        for name in ("dim_product", "fact_sales")
    )
    stream_in_waves(
        loads.upsert_products,
        PRODUCT_FEED,
        [[newer], [staged(PRODUCT_FEED, make_product(600)), older]],
    )
    product_df = warehouse["dim_product"].filter("product_id = 'P700'")
    assert rows(product_df, "product_key", "product_name", "category", "weight_kg") == [
        (next_key, "Newer", "Games", "9.00")
    ]


def test_sales_load_exactly_once_and_remaining_rows_are_quarantined(
    stream_in_waves, warehouse, awkward_dir
):
    staged_rows = generate_edge_case_tables()["stg_sales"]
    load_times = sorted({row["load_datetime"] for row in staged_rows})
    batches = [
        [
            row
            for row in staged_rows
            if load_times.index(row["load_datetime"]) * 3 // len(load_times) == n
        ]
        for n in range(3)
    ]
    max_key = get_max_key(warehouse["fact_sales"], "sale_key")
    stream_in_waves(loads.load_sales, SALES_FEED, batches)
    appended_df = warehouse["fact_sales"].filter(f"sale_key > {max_key}")
    ignored_columns = [
        "sale_key",
        "channel",
        "unit_price_aud",
        "net_unit_price",
        "payment_method",
        "dw_insert_datetime",
    ]
    assert_matches_sql(appended_df, "streamed_sales", awkward_dir, ignored_columns)
    assert rows(appended_df, "sale_key") == [
        (max_key + 1 + n,) for n in range(appended_df.count())
    ]
    assert (
        appended_df.count() + warehouse["rejected_sales"].count() == len(staged_rows)
        and "late_batches" not in warehouse
    )


def test_each_file_is_ingested_once_using_its_own_header_regardless_of_age(
    warehouse, inbox, run_with_failures
):
    (inbox / "sales_1.csv").write_text("sale_id,channel\nA,Web\nA,Web\n")
    loads.ingest_files(warehouse, str(inbox)).awaitTermination()
    (inbox / "sales_2.csv").write_text("channel,sale_id\nApp,B\n")
    os.utime(inbox / "sales_2.csv", (0, 0))
    (inbox / "product_1.csv").write_text("sale_id\nC\n")
    run_with_failures(lambda: loads.ingest_files(warehouse, str(inbox)))
    assert rows(warehouse["raw_sales"], "file_name", "sale_id", "channel") == [
        ("sales_1.csv", "A", "Web"),
        ("sales_1.csv", "A", "Web"),
        ("sales_2.csv", "B", "App"),
    ]


def test_files_can_be_ingested_and_loaded_in_one_transaction(
    warehouse_of, inbox, run_with_failures
):
    warehouse = warehouse_of(**make_dimensions())
    staged_rows = [staged(SALES_FEED, make_sale(key)) for key in (1, 2, 3)]
    (inbox / "sales_1.csv").write_text(to_csv_text(SALES_FEED, staged_rows[:2]))
    loads.ingest_files(warehouse, str(inbox), load=True).awaitTermination()
    (inbox / "sales_2.csv").write_text(to_csv_text(SALES_FEED, staged_rows[1:]))
    run_with_failures(lambda: loads.ingest_files(warehouse, str(inbox), load=True))
    assert rows(warehouse["fact_sales"], "sale_key", "sale_id") == [
        (1, "T1"),
        (2, "T2"),
        (3, "T3"),
    ]
    assert rows(warehouse["rejected_sales"], "sale_id", "reason") == [
        ("T2", "already_loaded")
    ]
    assert warehouse["raw_sales"].count() == 4


def test_concurrent_streams_share_one_warehouse(spark, warehouse, inbox, awkward_dir):
    jobs = (revenue.daily_store_revenue, monitors.hourly_quality)
    queries = [
        job(
            warehouse,
            read_staged(spark, SALES_FEED, str(inbox)),
            every="100 milliseconds",
        )
        for job in jobs
    ]
    try:
        for index, batch in enumerate(make_shuffled_batches(SALES_FEED)):
            write_table(inbox / "_incomplete", SALES_FEED.staging, batch)
            (inbox / "_incomplete").rename(inbox / f"{index}.parquet")
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_matches_sql(
        warehouse["daily_store_revenue"], "stream_daily_store_revenue", awkward_dir
    )
    assert_matches_sql(warehouse["hourly_quality"], "stream_dq_monitor", awkward_dir)
