"""Tests for the jobs that track individual records: corrections, the clean layer and lineage."""

from collections import Counter

from tests.builders import (
    PREVIOUS_LOAD_TIME,
    RUN_TIME,
    to_csv_text,
    day,
    make_dimensions,
    make_product,
    make_sale,
    staged,
    store,
)
from tests.comparison import connect_duckdb, rows
from tillhouse.crosscheck import statement
from tillhouse.loading.ingest import refresh_staging
from tillhouse.plans.cleansing import cleanse_and_load
from tillhouse.plans.corrections import apply_corrections
from tillhouse.plans.queries import delivery_lineage
from tillhouse.plans.transform import load_all
from tillhouse.schema import DATE_FEED, FEEDS, PRODUCT_FEED, SALES_FEED, STORE_FEED
from tillhouse.sources.snapshot import Snapshot

ENTRY_COLUMNS = [
    "sale_key",
    "sale_id",
    "original_sale_key",
    "entry",
    "product_key",
    "channel",
    "quantity",
    "revenue_aud",
]


def test_later_correction_reverses_current_replacement(warehouse_of, snapshot_of):
    resent_sales = [
        staged(SALES_FEED, make_sale(1, quantity=2, channel="Web")),
        staged(SALES_FEED, make_sale(9, sale_id="adj-7 ")),
    ]
    warehouse = warehouse_of(
        **make_dimensions(),
        fact_sales=[make_sale(1, product_key=99), make_sale(4)],
        stg_sales=resent_sales
    )
    assert rows(apply_corrections(warehouse), *ENTRY_COLUMNS) == [
        (5, "ADJ-8", 1, "reversal", 99, "Counter", -1, "-10.00"),
        (6, "ADJ-9", 1, "replacement", 99, "Counter", 2, "10.00"),
    ]
    tables_after_first_run = warehouse.current().tables
    assert (
        rows(apply_corrections(warehouse)) == []
        and warehouse.current().tables == tables_after_first_run
    )

    with warehouse.step() as step:
        step.replace(
            SALES_FEED.staging,
            snapshot_of(stg_sales=[staged(SALES_FEED, make_sale(1))])["stg_sales"],
        )
    assert rows(apply_corrections(warehouse), *ENTRY_COLUMNS) == [
        (7, "ADJ-10", 1, "reversal", 99, "Counter", -2, "-10.00"),
        (8, "ADJ-11", 1, "replacement", 99, "Counter", 1, "10.00"),
    ]
    assert rows(warehouse["fact_sales"].selectExpr("count(*)", "sum(quantity)")) == [
        (6, 2)
    ]


def test_rejected_correction_is_recorded_once_without_fallback_to_earlier_row(
    warehouse_of,
):
    earlier_sale = staged(
        SALES_FEED, make_sale(1, quantity=2), load_datetime=PREVIOUS_LOAD_TIME
    )
    resent_sales = [
        earlier_sale,
        staged(SALES_FEED, make_sale(1, date_key=20300101)),
        staged(SALES_FEED, make_sale(2)),
    ]
    warehouse = warehouse_of(
        **make_dimensions(),
        fact_sales=[make_sale(1), make_sale(2, quantity=-(2**31))],
        stg_sales=resent_sales
    )
    assert (
        rows(apply_corrections(warehouse)) == rows(apply_corrections(warehouse)) == []
    )
    rejected_df = warehouse["refused_corrections"]
    assert rows(rejected_df, "sale_id", "reason") == [
        ("T1", "unknown_date"),
        ("T2", "irreversible"),
    ]


def test_clean_layer_deduplicates_independently_of_warehouse_state(warehouse_of):
    earliest_sale = staged(
        SALES_FEED, make_sale(1, store_key=9), load_datetime=PREVIOUS_LOAD_TIME
    )
    sales = [
        earliest_sale,
        staged(SALES_FEED, make_sale(1)),
        staged(SALES_FEED, make_sale(2), revenue_aud=" +.5"),
    ]
    products = [
        staged(PRODUCT_FEED, make_product(1), unit_price_aud=price)
        for price in ("11", "12", "x")
    ]
    warehouse = warehouse_of(**make_dimensions(), stg_sales=sales, stg_product=products)
    raw_rows = rows(warehouse["stg_sales"])
    metrics = rows(cleanse_and_load(warehouse))
    assert metrics[1] == ("dim_product", 3, 1, 1, 1, True, 1, None)
    assert metrics[4] == ("fact_sales", 3, 0, 1, 2, True, 1, "0.50")
    assert rows(warehouse["clean_sales"], "sale_id", "store_id", "quantity") == [
        ("T1", "S9", 1),
        ("T2", "S1", 1),
    ]
    assert rows(warehouse["discarded_product"], "reason", "unit_price_aud") == [
        ("invalid", "x"),
        ("surplus", "11"),
    ]
    assert rows(warehouse["dim_product"], "unit_price_aud", "is_active") == [
        ("12.00", True)
    ]
    assert rows(warehouse["stg_sales"]) == raw_rows


def test_loads_only_first_duplicate_by_file_and_line(warehouse_of, tmp_path):
    sale_1, sale_2 = (staged(SALES_FEED, make_sale(key)) for key in (1, 2))
    files = {
        "sales_b.csv": to_csv_text(
            SALES_FEED, [sale_1, sale_2 | {"sale_id": "t5 ", "quantity": "x"}]
        ),
        "sales_a.csv": to_csv_text(
            SALES_FEED, [sale_2 | {"sale_id": " "}, sale_1, sale_1]
        ).replace("\n", "\n\n", 1),
        "store.csv": to_csv_text(
            STORE_FEED, [staged(STORE_FEED, store(key)) for key in (1, 1, 7)]
        ),
        "date.csv": to_csv_text(
            DATE_FEED, [staged(DATE_FEED, day(20240102), date_id="+20240102")]
        ),
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    warehouse = warehouse_of(**make_dimensions(), fact_sales=[make_sale(5)])
    refresh_staging(warehouse, str(tmp_path), at=RUN_TIME)
    load_all(warehouse, lineage=True)
    assert rows(warehouse["lineage"].drop("load_datetime")) == [
        ("date", "date.csv", 2, "+20240102", "inserted", 20240102),
        ("sales", "sales_a.csv", 3, None, "invalid", None),
        ("sales", "sales_a.csv", 4, "T1", "inserted", 6),
        ("sales", "sales_a.csv", 5, "T1", "skipped", None),
        ("sales", "sales_b.csv", 2, "T1", "skipped", None),
        ("sales", "sales_b.csv", 3, "T5", "invalid", None),
        ("store", "store.csv", 2, "S1", "updated", 1),
        ("store", "store.csv", 3, "S1", "skipped", None),
        ("store", "store.csv", 4, "S7", "inserted", 2),
    ]


def test_lineage_covers_all_archived_records_and_inserted_rows(spark, awkward_dir):
    lineage = rows(delivery_lineage(spark, awkward_dir))
    with connect_duckdb(awkward_dir) as connection:
        records = connection.sql(
            "SELECT feed, file_name, row_number() OVER (PARTITION BY feed, file_name ORDER BY line_no) AS place"
            " FROM feed_lines QUALIFY place > 1 AND line_text <> '' AND feed = lower(feed)"
        ).fetchall()
        row_counts = {
            name: count
            for name, _, count, *_ in connection.sql(
                statement("warehouse_end_to_end")
            ).fetchall()
        }
    assert [row[:3] for row in lineage] == sorted(records)
    initial_snapshot = Snapshot(spark, awkward_dir)
    inserted_counts = Counter(
        {
            feed.name: row_counts[feed.target.name]
            - initial_snapshot[feed.target.name].count()
            for feed in FEEDS
        }
    )
    assert (
        Counter(
            feed
            for feed, _ in {(row[0], row[5]) for row in lineage if row[4] == "inserted"}
        )
        == inserted_counts
    )
