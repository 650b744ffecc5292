import re
from datetime import date, timedelta

import pytest

from tests.builders import (
    ARRIVAL_TIME,
    PREVIOUS_LOAD_TIME,
    RUN_TIME,
    day,
    make_dimensions,
    make_product,
    make_sale,
    staged,
    store,
    make_supplier,
)
from tests.comparison import assert_matches_sql, get_final_plan, rows
from tillhouse.loading import known_ids
from tillhouse.loading.batch import LoadResult, load_staged
from tillhouse.loading.calendar import build_date_dimension
from tillhouse.loading.screening import classify_staged_rows
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.operators.numbering import get_max_key
from tillhouse.plans.upkeep import compact
from tillhouse.schema import (
    DATE_FEED,
    FACT_SALES,
    PRODUCT_FEED,
    SALES_FEED,
    STORE_FEED,
    SUPPLIER_FEED,
    Feed,
)
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.warehouse import Warehouse

LATER_ARRIVAL_TIME = ARRIVAL_TIME + timedelta(seconds=1)


def load(warehouse: Warehouse, feed: Feed) -> LoadResult:
    with warehouse.step() as step:
        return load_staged(step, feed, RUN_TIME)


@pytest.fixture
def stage(snapshot_of):
    """Return a function that overwrites a warehouse's sales staging table."""

    def overwrite_staged_sales(warehouse: Warehouse, sales: list[dict]) -> None:
        with warehouse.step() as step:
            step.create(
                SALES_FEED.staging, snapshot_of(stg_sales=sales).folders("stg_sales")
            )

    return overwrite_staged_sales


def test_product_upsert_updates_price_and_preserves_category_key_and_insert_time(
    warehouse_of,
):
    updated_product = staged(
        PRODUCT_FEED,
        make_product(7),
        product_id="p7 ",
        unit_price_aud="12",
        category="Games",
        is_active=None,
    )
    new_product = staged(PRODUCT_FEED, make_product(1))
    warehouse = warehouse_of(
        dim_product=[make_product(3), make_product(7)],
        stg_product=[updated_product, new_product],
    )
    result = load(warehouse, PRODUCT_FEED)
    columns = [
        "product_key",
        "product_id",
        "unit_price_aud",
        "category",
        "is_active",
        "dw_insert_datetime",
    ]
    assert rows(warehouse["dim_product"], *columns) == [
        (3, "P3", "10.00", "Toys", True, PREVIOUS_LOAD_TIME),
        (7, "P7", "12.00", "Toys", False, PREVIOUS_LOAD_TIME),
        (8, "P1", "10.00", "Toys", True, RUN_TIME),
    ]
    assert rows(result.written, "product_key", "action") == [
        (3, "kept"),
        (7, "updated"),
        (8, "inserted"),
    ]


def test_product_load_rejects_unparseable_cost_but_nulls_unparseable_weight(
    warehouse_of,
):
    staged_rows = [
        staged(PRODUCT_FEED, make_product(1), unit_cost_aud="abc"),
        staged(PRODUCT_FEED, make_product(2), weight_kg="abc"),
    ]
    warehouse = warehouse_of(stg_product=staged_rows)
    load(warehouse, PRODUCT_FEED)
    assert rows(warehouse["dim_product"], "product_key", "product_id", "weight_kg") == [
        (1, "P2", None)
    ]
    assert rows(warehouse["rejected_product"], "reason", "unit_cost_aud") == [
        ("invalid_value", "abc")
    ]


def test_supplier_load_keeps_latest_valid_row_even_with_null_score(warehouse_of):
    staged_rows = [
        staged(SUPPLIER_FEED, make_supplier(1), supplier_name="Z, but early"),
        staged(
            SUPPLIER_FEED,
            make_supplier(1),
            supplier_name="A",
            load_datetime=LATER_ARRIVAL_TIME,
        ),
        staged(
            SUPPLIER_FEED,
            make_supplier(1),
            supplier_name="B",
            load_datetime=LATER_ARRIVAL_TIME,
            reliability_score="high",
        ),
        staged(
            SUPPLIER_FEED,
            make_supplier(1),
            supplier_name="C" * 201,
            load_datetime=LATER_ARRIVAL_TIME,
        ),
    ]
    warehouse = warehouse_of(dim_supplier=[make_supplier(1)], stg_supplier=staged_rows)
    assert load(warehouse, SUPPLIER_FEED).outcomes == {
        "updated": 1,
        "duplicate": 2,
        "invalid_value": 1,
    }
    assert rows(warehouse["dim_supplier"], "supplier_name", "reliability_score") == [
        ("B", None)
    ]


def test_date_load_is_insert_only_and_keeps_earliest_row(warehouse_of):
    staged_rows = [
        staged(DATE_FEED, day(20240101), season="Monsoon"),
        staged(DATE_FEED, day(20240102), season="SUMMER", date_id=" +20240102"),
        staged(
            DATE_FEED, day(20240102), season="Autumn", load_datetime=LATER_ARRIVAL_TIME
        ),
        staged(DATE_FEED, day(20240103), date_id="TOTAL"),
    ]
    warehouse = warehouse_of(dim_date=[day(20240101)], stg_date=staged_rows)
    assert load(warehouse, DATE_FEED).outcomes == {
        "already_loaded": 1,
        "inserted": 1,
        "duplicate": 1,
        "missing_id": 1,
    }
    assert rows(warehouse["dim_date"], "date_key", "season") == [
        (20240101, "Summer"),
        (20240102, "Summer"),
    ]


def test_sales_are_inserted_or_quarantined_with_first_matching_reason(warehouse_of):
    overrides_by_reason = {
        "missing_id": {"sale_id": " ", "quantity": "x"},
        "already_loaded": {"sale_id": "t5 ", "quantity": "x"},
        "invalid_value": {"revenue_aud": "1e2", "product_id": "?"},
        "unknown_product": {"product_id": " P1", "store_id": None},
        "unknown_store": {"store_id": "S" * 30, "date_id": "1"},
        "unknown_date": {"date_id": "20240102"},
        "duplicate": {
            "product_id": "p1 ",
            "channel": "COUNTER",
            "quantity": "2",
            "load_datetime": LATER_ARRIVAL_TIME,
        },
    }
    valid_row = staged(
        SALES_FEED,
        make_sale(6),
        product_id="p1 ",
        channel="COUNTER",
        revenue_aud="-1.005",
        load_datetime=LATER_ARRIVAL_TIME,
    )
    invalid_rows = {
        reason: staged(SALES_FEED, make_sale(6), **overrides)
        for reason, overrides in overrides_by_reason.items()
    }
    warehouse = warehouse_of(
        **make_dimensions(),
        fact_sales=[make_sale(5)],
        stg_sales=[*invalid_rows.values(), valid_row],
    )
    written_df = load(warehouse, SALES_FEED).written
    columns = ["sale_key", "sale_id", "product_key", "channel", "revenue_aud"]
    assert rows(written_df, *columns) == [(6, "T6", 1, "Counter", "-1.01")]
    assert rows(warehouse["rejected_sales"]) == sorted(
        (reason, *row.values()) for reason, row in invalid_rows.items()
    )
    assert warehouse["fact_sales"].count() == 2


def test_sales_load_is_idempotent(warehouse_of):
    warehouse = warehouse_of(
        **make_dimensions(), stg_sales=[staged(SALES_FEED, make_sale(1))] * 2
    )
    assert load(warehouse, SALES_FEED).outcomes == {"inserted": 1, "duplicate": 1}
    tables_after_first_load = warehouse.current().tables
    assert load(warehouse, SALES_FEED).outcomes == {"already_loaded": 2}
    assert warehouse.current().tables == tables_after_first_load


def test_incremental_loads_continue_key_sequence_and_reuse_canonical_labels(
    warehouse_of, stage
):
    warehouse = warehouse_of(
        **make_dimensions(),
        fact_sales=[make_sale(7, channel="Web"), make_sale(3, payment_method=None)],
    )
    for sale_number, channel in enumerate(["app", "WEB", "APP"], start=20):
        stage(warehouse, [staged(SALES_FEED, make_sale(sale_number, channel=channel))])
        load(warehouse, SALES_FEED)
        compact(warehouse, FACT_SALES)
    assert rows(warehouse["fact_sales"], "sale_key", "channel")[2:] == [
        (8, "app"),
        (9, "Web"),
        (10, "app"),
    ]
    outline_rows = rows(
        warehouse["outline_fact_sales"], "channel", "payment_method", "sale_key"
    )
    assert outline_rows == [
        ("Counter", None, 3),
        ("Web", "Cash", 9),
        ("app", "Cash", 8),
    ]


@pytest.mark.parametrize(("area", "is_rewritten"), [("100", False), (None, True)])
def test_dimension_is_rewritten_only_when_values_change(
    warehouse_of, area, is_rewritten
):
    staged_store = staged(STORE_FEED, store(1), floor_area_sqm=area, city="Ignored")
    warehouse = warehouse_of(dim_store=[store(1), store(2)], stg_store=[staged_store])
    paths_before = warehouse.current().folders("dim_store")
    assert rows(load(warehouse, STORE_FEED).written, "store_key", "action") == [
        (1, "updated"),
        (2, "kept"),
    ]
    assert (warehouse.current().folders("dim_store") != paths_before) == is_rewritten
    assert rows(warehouse["rejected_store"]) == []


def test_new_product_does_not_reuse_orphaned_foreign_key(warehouse_of):
    new_product = staged(PRODUCT_FEED, make_product(77))
    warehouse = warehouse_of(
        **make_dimensions(),
        fact_sales=[make_sale(1, product_key=2)],
        stg_product=[new_product],
    )
    assert rows(load(warehouse, PRODUCT_FEED).written, "product_key", "product_id") == [
        (1, "P1"),
        (3, "P77"),
    ]


def test_rejects_are_retained_for_batches_differing_only_in_null_position(
    warehouse_of, stage
):
    warehouse = warehouse_of(**make_dimensions())
    for ids in (
        {"product_id": "P1", "store_id": None},
        {"product_id": None, "store_id": "P1"},
    ):
        stage(warehouse, [staged(SALES_FEED, make_sale(1), **ids)])
        load(warehouse, SALES_FEED)
    assert rows(warehouse["rejected_sales"], "reason") == [
        ("unknown_product",),
        ("unknown_store",),
    ]


def test_large_loads_join_existing_ids_without_shuffling_them(
    snapshot_of, stage, tmp_path, no_broadcast, monkeypatch
):
    monkeypatch.setattr(known_ids, "MAX_FOLDERS", 2)
    warehouse = snapshot_of(
        **make_dimensions(), fact_sales=[make_sale(1, sale_id="t1 ")]
    ).working_copy(str(tmp_path / "a [b]"))
    for batch_size in (2, 3, 4):
        stage(
            warehouse,
            [staged(SALES_FEED, make_sale(key)) for key in range(1, batch_size + 1)],
        )
        assert load(warehouse, SALES_FEED).outcomes == {
            "already_loaded": batch_size - 1,
            "inserted": 1,
        }

    plan_lines = get_final_plan(
        classify_staged_rows(SALES_FEED, warehouse["stg_sales"], warehouse.current())
    ).splitlines()
    (scan_index,) = (
        index for index, line in enumerate(plan_lines) if "Bucketed: true" in line
    )
    downstream_operator = next(
        line
        for line in reversed(plan_lines[:scan_index])
        if re.search("Join|Exchange|Sort", line)
    )
    assert "ShuffledHashJoin" in downstream_operator and not any(
        "sale_key" in line for line in plan_lines
    )

    with warehouse.step() as step:
        step.append(FACT_SALES, snapshot_of(fact_sales=[make_sale(9)])["fact_sales"])
    stage(warehouse, [staged(SALES_FEED, make_sale(9))])
    assert rows(
        classify_staged_rows(SALES_FEED, warehouse["stg_sales"], warehouse.current()),
        "outcome",
    ) == [("already_loaded",)]


def test_dimension_with_duplicate_ids_is_not_written(warehouse_of):
    warehouse = warehouse_of(
        dim_store=[store(1), store(2, store_id="s1")],
        stg_store=[staged(STORE_FEED, store(3))],
    )
    tables_before = warehouse.current().tables
    with pytest.raises(ConstraintViolation, match="unique on store_id"):
        load(warehouse, STORE_FEED)
    assert warehouse.current().tables == tables_before


def test_salted_load_of_skewed_duplicates_matches_reference_sql(
    snapshot_of, no_broadcast, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    staged_rows = [
        staged(SALES_FEED, make_sale(n if n % 3 else 1, product_key=1 + n % 7 // 5))
        for n in range(2, 12_000)
    ]
    staged_rows += [staged(SALES_FEED, make_sale(0), sale_id=None)] * 4_000
    snapshot = snapshot_of(
        **make_dimensions(),
        fact_sales=[make_sale(4), make_sale(100)],
        stg_sales=staged_rows,
    )
    warehouse = snapshot.working_copy()
    with warehouse.step() as step:
        step.replace(SALES_FEED.staging, step["stg_sales"].repartition(8))
    written_df = load(warehouse, SALES_FEED).written
    assert_matches_sql(
        written_df,
        "inserted_sales",
        snapshot.folder,
        ["sale_key", "dw_insert_datetime"],
    )
    assert_matches_sql(
        warehouse["rejected_sales"], "sales_load_rejects", snapshot.folder
    )
    assert rows(written_df, "sale_key") == [
        (key,) for key in range(101, 101 + written_df.count())
    ]


def test_write_task_failures_leave_no_gaps_or_duplicates(
    spark, awkward_dir, no_broadcast, dying_tasks
):
    warehouse = Snapshot(spark, awkward_dir).working_copy()
    max_key = get_max_key(warehouse["fact_sales"], "sale_key")
    written_df = load(warehouse, SALES_FEED).written
    assert_matches_sql(
        written_df, "inserted_sales", awkward_dir, ["sale_key", "dw_insert_datetime"]
    )
    assert_matches_sql(warehouse["rejected_sales"], "sales_load_rejects", awkward_dir)
    assert rows(written_df, "sale_key") == [
        (max_key + 1 + n,) for n in range(written_df.count())
    ]


def test_date_dimension_matches_python_across_year_boundaries(spark):
    date_rows = build_date_dimension(
        spark, date(1999, 6, 1), date(2001, 1, 31), holidays=[(4, 25)]
    ).collect()
    assert len(date_rows) == 611
    for row in date_rows:
        assert row.asDict() == day(
            row.date_key, is_public_holiday=row.date_key % 10_000 == 425
        )
