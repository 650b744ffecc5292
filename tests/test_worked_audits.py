"""Test quality reports and load audits against hand-calculated results, covering boundaries, ties and nulls."""

from datetime import date, datetime, timedelta

import pytest

from tests.builders import (
    ARRIVAL_TIME,
    PREVIOUS_LOAD_TIME,
    make_dimensions,
    make_log_entry,
    make_product,
    make_sale,
    staged,
    store,
    make_supplier,
)
from tests.comparison import rows
from tillhouse.loading import queries as loading
from tillhouse.quality import queries as quality
from tillhouse.schema import PRODUCT_FEED, SALES_FEED, STORE_FEED, SUPPLIER_FEED

LATER_ARRIVAL_TIME = ARRIVAL_TIME + timedelta(days=1)


@pytest.fixture
def audit(spark, snapshot_of):
    return lambda query, **tables: rows(
        query(spark, snapshot_of(**make_dimensions() | tables).folder)
    )


def make_staged_sale(key: int, **overrides) -> dict:
    return staged(SALES_FEED, make_sale(key), **overrides)


def test_dq_run_summary_rounds_duration_down(audit):
    start = datetime(2024, 1, 1, 2, 0, 0, 999_999)
    log = [
        make_log_entry(1, status="pass ", records_failed=None, run_datetime=start),
        make_log_entry(
            2,
            status="Warn",
            records_failed=-1,
            run_datetime=start + timedelta(microseconds=1_999),
        ),
        make_log_entry(3, status=" FAIL", records_failed=5, run_datetime=start),
        make_log_entry(4, run_id=2, status="FAIL", records_failed=None),
    ]
    assert audit(quality.dq_run_summary, dq_log=log) == [
        (1, "2024-01-01 02:00:00", 1, 3, 1, 0, 1, "33.33", 4),
        (2, "2023-12-31 02:00:00", 0, 1, 0, 1, 0, "0.00", 0),
    ]


def test_failure_percent_is_zero_for_month_without_checked_records(audit):
    january = datetime(2024, 1, 1)
    log = [
        make_log_entry(1, records_checked=800, records_failed=-1),
        make_log_entry(2, status="pass ", records_checked=None, records_failed=None),
        make_log_entry(3, status="WARN", records_checked=0),
        make_log_entry(
            4, status="FAIL", records_checked=-5, records_failed=3, run_datetime=january
        ),
    ]
    assert [row[2:] for row in audit(quality.dq_pass_rate, dq_log=log)] == [
        (date(2023, 12, 1), 3, 2, "66.67", 800, -1, "-0.13"),
        (date(2024, 1, 1), 1, 0, "0.00", -5, 3, "0.00"),
    ]


def test_staged_nulls_fail_only_first_four_checks(audit):
    unparseable_values = dict.fromkeys(
        ["date_id", "quantity", "revenue_aud", "discount_pct"], "x"
    )
    batch = [
        make_staged_sale(1, revenue_aud="0", discount_pct="100", product_id="p1 "),
        make_staged_sale(1, sale_id="t1 ", revenue_aud="-0.005"),
        make_staged_sale(1, quantity="0", discount_pct="100.004"),
        make_staged_sale(2, sale_id=None, product_id=None, **unparseable_values),
        make_staged_sale(3, sale_id=" ", date_id="20240102"),
    ]
    assert [
        (row[0], *row[2:]) for row in audit(quality.dq_staged_sales, stg_sales=batch)
    ] == [
        (1, "FAIL", 5, 2),
        (2, "FAIL", 5, 2),
        (3, "FAIL", 5, 2),
        (4, "FAIL", 5, 1),
        (5, "FAIL", 5, 1),
        (6, "FAIL", 5, 1),
        (7, "PASS", 5, 0),
    ]


def test_measure_audit_recomputes_from_stored_values_to_the_cent(audit):
    refund = make_sale(
        3,
        quantity=-1,
        revenue_aud="-10.05",
        cost_aud=-6,
        gross_profit_aud="-4.05",
        gst_aud=-1,
    )
    sales = [make_sale(1, discount_pct="0.05"), make_sale(2, discount_pct=150), refund]
    assert audit(quality.sale_measure_audit, fact_sales=sales) == [
        (2, "net_unit_price", "T2", "10.00", "-5.00", "15.00"),
        (3, "gst_aud", "T3", "-1.00", "-1.01", "0.01"),
        (3, "revenue_aud", "T3", "-10.05", "-10.00", "-0.05"),
    ]


def test_orphan_references_include_each_unmatched_foreign_key_and_null_suppliers(audit):
    products = [
        make_product(key, supplier_id=supplier_id)
        for key, supplier_id in enumerate(["m1 ", " m1", " M1 ", None], 1)
    ]
    sales = [
        make_sale(1),
        make_sale(2, date_key=-1, product_key=9, store_key=8),
        make_sale(3, product_key=2),
        make_sale(4, store_key=8),
    ]
    assert audit(quality.orphan_references, dim_product=products, fact_sales=sales) == [
        ("product_supplier", None, 1, "0.00"),
        ("product_supplier", " M1", 2, "10.00"),
        ("sale_date", "-1", 1, "10.00"),
        ("sale_product", "9", 1, "10.00"),
        ("sale_store", "8", 2, "20.00"),
    ]


def test_product_is_loss_making_when_cost_is_at_least_price(audit):
    cost_price_pairs = [
        ("10", "10"),
        ("9.99", "10"),
        ("1", "0"),
        ("110", "10"),
        ("4", "3"),
    ]
    products = [
        make_product(key, unit_cost_aud=cost, unit_price_aud=price)
        for key, (cost, price) in enumerate(cost_price_pairs, 1)
    ]
    sales = [
        make_sale(1, gross_profit_aud=-2),
        make_sale(2, gross_profit_aud=0),
        make_sale(3, gross_profit_aud=-7, quantity=-1),
    ]
    actual = audit(quality.loss_making_products, dim_product=products, fact_sales=sales)
    assert [(row[0], *row[5:]) for row in actual] == [
        ("P1", "0.00", 3, 1, "-2.00"),
        ("P3", None, 0, 0, "0.00"),
        ("P4", None, 0, 0, "0.00"),
        ("P5", "-33.33", 0, 0, "0.00"),
    ]


def test_load_delay_bands_use_calendar_days_and_inclusive_bounds(audit):
    end_of_day = datetime(2024, 1, 1, 23, 59)
    sales = [
        make_sale(days, dw_insert_datetime=end_of_day + timedelta(days))
        for days in (1, 2, 7, 8, 31, 32)
    ]
    assert audit(
        quality.sales_load_delays, fact_sales=[*sales, make_sale(99, date_key=0)]
    ) == [
        (2024, 1, "later", 1, "10.00", "16.67"),
        (2024, 1, "next_day", 1, "10.00", "16.67"),
        (2024, 1, "within_month", 2, "20.00", "33.33"),
        (2024, 1, "within_week", 2, "20.00", "33.33"),
    ]


def test_deduplication_keeps_earliest_row_with_nulls_first(audit):
    duplicates = [
        make_staged_sale(1),
        make_staged_sale(1, sale_id="t1 "),
        make_staged_sale(1, quantity=None),
        make_staged_sale(1, date_id=None, load_datetime=LATER_ARRIVAL_TIME),
    ]
    other_sales = [make_staged_sale(2, sale_id=" t1"), make_staged_sale(3, sale_id=" ")]
    assert audit(
        loading.deduplicate_staged_sales, stg_sales=duplicates + other_sales
    ) == [
        (" T1", "20240101", "P1", "S1", "1", "10.00", ARRIVAL_TIME, 1, 1, ARRIVAL_TIME),
        (
            "T1",
            "20240101",
            "P1",
            "S1",
            None,
            "10.00",
            ARRIVAL_TIME,
            4,
            3,
            LATER_ARRIVAL_TIME,
        ),
    ]


def test_new_surrogate_keys_start_after_max_key_in_code_point_order(audit):
    batch = [
        make_staged_sale(1, sale_id=sale_id, quantity="x")
        for sale_id in ("é", "z", "Z ", " b", "t7 ", "", None)
    ]
    assert audit(
        loading.assign_sale_keys,
        fact_sales=[make_sale(7), make_sale(20)],
        stg_sales=batch,
    ) == [
        (" B", 21, True),
        ("T7", 7, False),
        ("Z", 22, True),
        ("É", 23, True),
    ]


def test_cast_profile_distinguishes_blank_unparseable_and_overlong_values(audit):
    values = [
        ("N😀H  ", "2147483647", "n "),
        ("NORTH", "2147483648", "yes"),
        ("  ", "1.0", ""),
        (None, " -3 ", " Y"),
    ]
    batch = [
        staged(
            STORE_FEED,
            store(1, postcode=None),
            state=state,
            floor_area_sqm=area,
            is_active=flag,
        )
        for state, area, flag in values
    ]
    profile = audit(loading.feed_cast_profile, stg_store=batch)
    assert len(profile) == 57 and profile[0] == ("stg_date", "date", 0, 0, 0, 0, None)
    checked_columns = ("floor_area_sqm", "is_active", "postcode", "state")
    assert [
        row[1:]
        for row in profile
        if row[0] == "stg_store" and row[1] in checked_columns
    ] == [
        ("floor_area_sqm", 4, 0, 2, 0, 10),
        ("is_active", 4, 1, 2, 0, 3),
        ("postcode", 4, 4, 0, 0, None),
        ("state", 4, 2, 0, 1, 5),
    ]


def test_dry_run_validates_each_feed_against_current_tables(audit):
    stores = [staged(STORE_FEED, store(key)) for key in (1, 2, 2)] + [
        staged(STORE_FEED, store(3), city=" ")
    ]
    batch = [
        make_staged_sale(1),
        make_staged_sale(2, store_id="S2"),
        make_staged_sale(3, sale_id=None),
        make_staged_sale(4),
    ]
    assert audit(
        loading.load_metrics,
        fact_sales=[make_sale(1)],
        stg_store=stores,
        stg_sales=batch,
    ) == [
        *(
            ("dim_store", outcome, 1)
            for outcome in ("duplicate", "inserted", "invalid_value", "updated")
        ),
        *(
            ("fact_sales", outcome, 1)
            for outcome in ("already_loaded", "inserted", "missing_id", "unknown_store")
        ),
    ]


def test_control_totals_include_every_row_per_arrival_date(audit):
    batch = [
        make_staged_sale(1, revenue_aud="1.005"),
        make_staged_sale(2, revenue_aud="$5"),
        make_staged_sale(3, revenue_aud=None),
    ]
    assert audit(
        loading.sales_control_totals,
        stg_sales=[*batch, make_staged_sale(1, load_datetime=LATER_ARRIVAL_TIME)],
    ) == [
        (ARRIVAL_TIME.date(), "inserted", 1, "1.01", 0, "33.33"),
        (ARRIVAL_TIME.date(), "invalid_value", 2, "0.00", 2, "66.67"),
        (LATER_ARRIVAL_TIME.date(), "duplicate", 1, "10.00", 0, "100.00"),
    ]


def test_ignored_dimension_changes_exclude_formatting_differences(audit):
    products = [
        staged(
            PRODUCT_FEED,
            make_product(1),
            category="Outdated",
            load_datetime=PREVIOUS_LOAD_TIME,
        ),
        staged(
            PRODUCT_FEED,
            make_product(1),
            product_id="p1",
            category="TOYS ",
            weight_kg=".5",
            brand="",
            is_active="N",
        ),
        staged(PRODUCT_FEED, make_product(2), category="Games"),
    ]
    suppliers = [
        staged(
            SUPPLIER_FEED,
            make_supplier(1),
            lead_time_days="+021",
            contract_start="soon",
        )
    ]
    assert audit(
        loading.ignored_dimension_changes, stg_product=products, stg_supplier=suppliers
    ) == [
        ("dim_product", "P1", "brand", "Breeze", None),
        ("dim_supplier", "M1", "contract_start", "2020-01-01", None),
        ("dim_supplier", "M1", "lead_time_days", "20", "21"),
    ]


def test_ignored_sale_corrections_report_latest_valid_row_if_values_differ(audit):
    batch = [
        make_staged_sale(
            1,
            sale_id="t1 ",
            gst_aud="2",
            quantity="3",
            date_id="20240102",
            revenue_aud="9.5",
        ),
        make_staged_sale(1, quantity="x", load_datetime=LATER_ARRIVAL_TIME),
        make_staged_sale(2, quantity="9"),
        make_staged_sale(
            2, revenue_aud="10", channel="Web", load_datetime=LATER_ARRIVAL_TIME
        ),
    ]
    assert audit(
        loading.ignored_sale_corrections,
        fact_sales=[make_sale(1), make_sale(2)],
        stg_sales=batch,
    ) == [(1, "T1", "date_key,quantity,revenue_aud,gst_aud", 2, "-0.50", ARRIVAL_TIME)]
