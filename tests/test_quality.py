import logging
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import (
    PREVIOUS_LOAD_TIME,
    RUN_TIME,
    day,
    make_dimensions,
    make_log_entry,
    make_product,
    make_sale,
    staged,
    store,
    make_supplier,
)
from tests.comparison import get_final_plan, rows
from tillhouse.quality.audits import calendar_gaps
from tillhouse.quality.checks import (
    WARN,
    Check,
    ForeignKeyRule,
    RowRule,
    evaluate_checks,
    find_failed_rows,
)
from tillhouse.quality.coverage import find_trading_gaps, reconcile_views
from tillhouse.quality.dictionary import data_dictionary
from tillhouse.quality.drift import measure_sales_drift
from tillhouse.quality.drill import (
    STANDARD_FAULTS,
    run_fault_injection,
    build_faulty_rows,
)
from tillhouse.quality.history import failure_streaks, latest_results, recent_summary
from tillhouse.quality.suite import run_checks
from tillhouse.reports.publishing import publish_views, compute_control_totals
from tillhouse.schema import DIM_STORE, FACT_SALES, SALES_FEED
from tillhouse.sources.scratch import get_checkpoint_folder
from tillhouse.sources.snapshot import Snapshot

OUTCOME_COLUMNS = ["check_no", "status", "records_checked", "records_failed"]


def test_boundary_values_pass_all_checks(snapshot_of):
    suppliers = [
        make_supplier(n, reliability_score=score)
        for n, score in enumerate(["0", "1", None])
    ]
    sales = [make_sale(1, revenue_aud="0"), make_sale(2, discount_pct="100")]
    tables = snapshot_of(
        **make_dimensions() | {"dim_supplier": suppliers}, fact_sales=sales
    )
    assert rows(evaluate_checks(tables), "status") == [("PASS",)] * 10


def test_every_check_detects_invalid_rows(snapshot_of):
    tables = snapshot_of(
        dim_date=[day(20240101), day(20240102), day(20240104)],
        dim_supplier=[
            make_supplier(1, reliability_score="1.01"),
            make_supplier(2, reliability_score="-0.01"),
        ],
        dim_product=[make_product(1, unit_cost_aud="10.00"), make_product(2)],
        fact_sales=[
            make_sale(1, quantity=None, revenue_aud=None),
            make_sale(2, sale_id="t1 ", product_key=9, discount_pct="-0.01"),
            make_sale(3, sale_id="T1", date_key=20240103, discount_pct="100.01"),
            make_sale(4, product_key=None, revenue_aud="-0.01", quantity=0),
        ],
    )
    assert rows(evaluate_checks(tables), *OUTCOME_COLUMNS) == [
        (1, "FAIL", 4, 2),
        (2, "FAIL", 4, 1),
        (3, "FAIL", 4, 1),
        (4, "FAIL", 4, 2),
        (5, "FAIL", 4, 1),
        (6, "FAIL", 4, 1),
        (7, "FAIL", 4, 2),
        (8, "WARN", 2, 1),
        (9, "FAIL", 4, 1),
        (10, "FAIL", 2, 2),
    ]


def test_sales_checks_scan_fact_table_twice(snapshot_of):
    plan = get_final_plan(
        evaluate_checks(snapshot_of(**make_dimensions(), fact_sales=[make_sale(1)]))
    )
    assert (
        sum("FileScan" in line and "sale_id" in line for line in plan.splitlines()) == 2
    )


def test_supports_custom_checks(snapshot_of):
    checks = [
        Check(1, "Known store", FACT_SALES, "REF_INTEGRITY", ForeignKeyRule(DIM_STORE)),
        Check(
            2, "Bulk order", FACT_SALES, "BUSINESS_RULE", RowRule("quantity > 99"), WARN
        ),
    ]
    tables = snapshot_of(
        **make_dimensions(),
        fact_sales=[make_sale(1), make_sale(2, store_key=9, quantity=100)],
    )
    assert rows(evaluate_checks(tables, checks), *OUTCOME_COLUMNS) == [
        (1, "FAIL", 2, 1),
        (2, "WARN", 2, 1),
    ]
    assert rows(
        find_failed_rows(tables, FACT_SALES, checks), "sale_key", "check_no"
    ) == [(2, 1), (2, 2)]


def test_each_run_is_fully_logged_and_becomes_latest_despite_clock_skew(
    warehouse_of, caplog
):
    caplog.set_level(logging.INFO, "tillhouse")
    existing_entry = make_log_entry(40, run_id=7)
    warehouse = warehouse_of(
        **make_dimensions(),
        fact_sales=[make_sale(1, quantity=0)],
        dq_log=[existing_entry],
    )
    run_checks(warehouse, at=RUN_TIME)
    run_checks(warehouse, at=PREVIOUS_LOAD_TIME)
    log_df = warehouse["dq_log"]
    assert rows(log_df)[0] == tuple(existing_entry.values())
    assert rows(log_df, "log_id", "run_id")[1:] == [
        (41 + n, 8 + n // 10) for n in range(20)
    ]
    assert (
        rows(latest_results(log_df), "run_datetime")
        == [(RUN_TIME + timedelta(microseconds=1),)] * 10
    )
    assert "Quality run 9: 9 PASS, 1 FAIL, 0 WARN" in caplog.text


def test_fault_injection_fails_only_injected_rows_and_leaves_tables_unchanged(
    warehouse_of,
):
    warehouse = warehouse_of(
        **make_dimensions(), fact_sales=[make_sale(key * 3) for key in range(100, 400)]
    )
    before = warehouse.current()
    results = (
        run_fault_injection(before)
        .select("status", "records_checked", "records_failed", "failed_before")
        .collect()
    )
    assert sorted(results[:7]) == [("PASS", 1, 0, 0)] * 3 + [("PASS", 400, 0, 0)] * 4
    assert results[7:] == [
        ("FAIL", 400, injected_count, 0) for injected_count in (20, 50, 30)
    ]
    assert warehouse.current().tables == before.tables


def test_faulty_rows_from_small_table_get_new_ids_and_keys(snapshot_of):
    tables = snapshot_of(fact_sales=[make_sale(9, quantity=4), make_sale(5)])
    faulty_df = build_faulty_rows(tables["fact_sales"], FACT_SALES, STANDARD_FAULTS)
    quantities = dict(rows(faulty_df, "sale_id", "quantity"))
    assert quantities == {
        "BAD1": 1,
        "BAD2": 4,
        "DSC1": 1,
        "DSC2": 4,
        "ZQT1": 0,
        "ZQT2": 0,
    }
    keys = {key for (key,) in rows(faulty_df, "sale_key")}
    assert len(keys) == 6 and min(keys) > 9


def test_recent_summary_window_bounds_are_inclusive(snapshot_of):
    window_end = datetime(2024, 1, 1, 0, 0, 20)
    offsets = [(1, -10_000_001), (1, -10_000_000), (2, -1), (1, 0), (2, 1)]
    log_entries = [
        make_log_entry(
            n, run_id=run_id, run_datetime=window_end + timedelta(microseconds=offset)
        )
        for n, (run_id, offset) in enumerate(offsets)
    ]
    summary_df = recent_summary(snapshot_of(dq_log=log_entries)["dq_log"])
    assert rows(summary_df, "run_id", "pass_count", "foreign_rows", "missed_rows") == [
        (1, 3, 1, 1),
        (2, 3, 1, 0),
    ]


def test_failure_streak_ends_at_next_pass(snapshot_of):
    statuses = ["PASS", "FAIL", "WARN", "pass ", "FAIL"]
    log_entries = [
        make_log_entry(n, status=status, run_datetime=datetime(2024, 1, n))
        for n, status in enumerate(statuses, start=1)
    ]
    streaks_df = failure_streaks(snapshot_of(dq_log=log_entries)["dq_log"])
    assert rows(streaks_df, "first_log_id", "run_count", "cleared_at") == [
        (2, 2, datetime(2024, 1, 4)),
        (5, 1, None),
    ]


def test_calendar_gap_across_year_end_counts_every_date_key_in_range(snapshot_of):
    sales = [
        make_sale(n, date_key=key)
        for n, key in enumerate([20231230, 20231231, 20231340, 20240101])
    ]
    gaps_df = calendar_gaps(
        snapshot_of(dim_date=[day(20231230), day(20240102)], fact_sales=sales)
    )
    assert rows(gaps_df, "problem", "day_count", "sale_count", "revenue_aud") == [
        ("missing", 2, 3, "30.00")
    ]


def test_reconciliation_matches_published_view_totals(spark, awkward_dir):
    tables = Snapshot(spark, awkward_dir)
    publish_views(tables)
    reconciled_rows = reconcile_views(tables).collect()
    control_totals = {
        view.view_name: view.control_total
        for view in compute_control_totals(spark).collect()
    }
    assert len(reconciled_rows) == 5
    for view_name, stored_total, reported_total, *dropped_amounts in reconciled_rows:
        assert (
            reported_total
            == control_totals[view_name]
            == stored_total - sum(dropped_amounts)
            != stored_total
        )


def test_trading_gap_requires_improbable_run_of_dim_date_days_without_sales(
    snapshot_of,
):
    sales = [
        make_sale(key, date_key=[20240101, 20240103, 20240110][key % 3])
        for key in range(9)
    ]
    calendar = [day(key) for key in range(20240101, 20240131) if key != 20240106]
    tables = snapshot_of(**make_dimensions() | {"dim_date": calendar}, fact_sales=sales)
    assert rows(find_trading_gaps(tables)) == [
        ("S1", date(2024, 1, 4), date(2024, 1, 9), 5, "5.00", "50.00", "0.020011")
    ]


def test_only_injected_outages_are_gaps_in_random_seasonal_sales(snapshot_of):
    rng = random.Random(3)
    date_keys = [int(f"{date(2022, 1, 1) + timedelta(n):%Y%m%d}") for n in range(1_461)]
    seasonal_weights = [0.05 if key // 100 % 100 == 7 else 1 for key in date_keys]
    outages = {(3, 202303), (11, 202410)}
    samples = (
        (rng.randint(1, 20), key)
        for key in rng.choices(date_keys, seasonal_weights, k=50_000)
    )
    sales = [
        make_sale(n, store_key=store_key, date_key=date_key)
        for n, (store_key, date_key) in enumerate(samples)
        if (store_key, date_key // 100) not in outages
    ]
    tables = snapshot_of(
        dim_date=list(map(day, date_keys)),
        dim_store=list(map(store, range(1, 21))),
        fact_sales=sales,
    )
    gaps = rows(find_trading_gaps(tables))
    assert [
        (store_id, f"{start + (end - start) / 2:%Y%m}")
        for store_id, start, end, *_ in gaps
    ] == [
        ("S11", "202410"),
        ("S3", "202303"),
    ]


def test_quality_run_on_large_tables_cleans_up_scratch_data(
    spark, warehouse_of, no_broadcast
):
    warehouse = warehouse_of(
        **make_dimensions(), fact_sales=[make_sale(1, product_key=9)]
    )
    checkpoint_folder = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    paths_before = set(checkpoint_folder.glob("*/*"))
    assert rows(run_checks(warehouse).filter("status = 'FAIL'"), "check_no") == [(4,)]
    assert set(checkpoint_folder.glob("*/*")) <= paths_before


def test_drift_flags_revenue_in_cents_but_ignores_label_case_and_whitespace(
    snapshot_of,
):
    incoming_sales = [
        make_sale(1, revenue_aud=1000),
        *(make_sale(key, channel="COUNTER ") for key in range(3)),
    ]
    tables = snapshot_of(
        fact_sales=[make_sale(1), make_sale(2)],
        stg_sales=[staged(SALES_FEED, row) for row in incoming_sales],
    )
    drift_df = measure_sales_drift(tables)
    assert rows(drift_df.filter("shift_pct > 0")) == [
        ("revenue_aud", "25.00", "WARN", 1, "8", "100.00", "75.00")
    ]
    assert drift_df.filter("status = 'PASS'").count() == 6


def test_data_dictionary_reports_declared_column_roles(snapshot_of):
    dictionary_df = data_dictionary(
        snapshot_of(fact_sales=[make_sale(9), make_sale(10, payment_method=None)]),
        [FACT_SALES],
    )
    entries_by_column = {
        entry[0]: entry[1:] for entry in rows(dictionary_df.drop("table_name"))
    }
    assert entries_by_column["sale_key"] == (
        "bigint",
        "primary_key",
        True,
        None,
        2,
        0,
        "9",
        "10",
    )
    assert entries_by_column["sale_id"] == (
        "string",
        "business_id",
        True,
        20,
        2,
        0,
        "T10",
        "T9",
    )
    assert entries_by_column["payment_method"] == (
        "string",
        "label",
        False,
        50,
        2,
        1,
        "Cash",
        "Cash",
    )
    assert [entries_by_column[name][1] for name in ("store_key", "quantity")] == [
        "foreign_key",
        "value",
    ]
