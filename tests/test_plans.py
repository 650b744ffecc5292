import pytest

from tests.builders import (
    RUN_TIME,
    to_csv_text,
    day,
    make_dimensions,
    make_product,
    make_sale,
    staged,
    make_staged_batch,
    store,
)
from tests.comparison import rows
from tillhouse.plans.deploy import deploy, rebuild, row_counts
from tillhouse.plans.end_to_end import run_end_to_end
from tillhouse.plans.recovery import check_daily_integrity, retry_quarantine
from tillhouse.plans.strict import strict_load
from tillhouse.plans.summary import refresh_summary, report_restatements
from tillhouse.plans.transform import transform
from tillhouse.plans.upkeep import list_unreferenced_folders
from tillhouse.schema import FEEDS, PRODUCT_FEED, SALES_FEED, STAR_TABLES, STORE_FEED
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.warehouse import Transaction, Warehouse


def collect_star_schema_rows(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {table.name: rows(warehouse[table.name]) for table in STAR_TABLES}


@pytest.fixture
def delivery(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("delivery")
    batch = make_staged_batch() | {
        "stg_sales": [
            staged(SALES_FEED, make_sale(n, quantity=n - 1)) for n in (1, 2, 2)
        ]
    }
    for feed in FEEDS:
        (folder / f"{feed.target.name}.csv").write_text(
            to_csv_text(feed, batch[feed.staging.name])
        )
    return str(folder)


@pytest.fixture
def fail_after_writing(monkeypatch):
    """Make the next write to the given table fail after its files are written."""

    def inject_failure(table_name: str) -> None:
        original_write = Transaction._write

        def failing_write(txn, table, *args, **kwargs):
            written = original_write(txn, table, *args, **kwargs)
            if table.name == table_name:
                monkeypatch.undo()
                raise OSError("storage went away")
            return written

        monkeypatch.setattr(Transaction, "_write", failing_write)

    return inject_failure


def test_end_to_end_builds_warehouse_and_rerun_only_appends_to_dq_log(
    spark, delivery, tmp_path
):
    first_result = rows(run_end_to_end(spark, delivery, str(tmp_path)))
    assert first_result == [
        ("dim_date", 1, 1, 1, 0, 0),
        ("dim_product", 1, 1, 1, 0, 0),
        ("dim_store", 1, 1, 0, 0, 0),
        ("dim_supplier", 1, 1, 1, 0, 0),
        ("fact_sales", 3, 2, 7, 1, 1),
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    loaded_rows = collect_star_schema_rows(warehouse)
    assert rows(run_end_to_end(spark, delivery, str(tmp_path))) == first_result
    assert collect_star_schema_rows(warehouse) == loaded_rows
    assert rows(warehouse["rejected_sales"], "reason") == [("duplicate",)]
    assert rows(warehouse["dq_log"].groupBy("run_id").count()) == [(1, 10), (2, 10)]


def test_error_rolls_back_open_transaction_and_keeps_earlier_commits(
    spark, delivery, tmp_path, fail_after_writing
):
    fail_after_writing("fact_sales")
    with pytest.raises(OSError, match="storage went away"):
        run_end_to_end(spark, delivery, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    counts = dict(rows(row_counts(warehouse)))
    assert [
        counts[name] for name in ("stg_sales", "dim_product", "fact_sales", "dq_log")
    ] == [3, 1, 0, 0]
    assert (
        "rejected_sales" not in warehouse and list_unreferenced_folders(warehouse) == []
    )


@pytest.mark.parametrize(
    ("stopped_at", "loads_left"), [("dim_product", 5), ("fact_sales", 1)]
)
def test_resumed_load_matches_uninterrupted_load(
    spark, warehouse_of, fail_after_writing, stopped_at, loads_left
):
    baseline, interrupted = (
        warehouse_of(**make_staged_batch(), fact_sales=[make_sale(9)]) for _ in range(2)
    )
    transform(baseline, RUN_TIME)
    fail_after_writing(stopped_at)
    with pytest.raises(OSError):
        transform(interrupted, RUN_TIME)
    assert (
        transform(Warehouse(spark, interrupted.root), RUN_TIME, resume=True).count()
        == loads_left
    )
    assert collect_star_schema_rows(interrupted) == collect_star_schema_rows(baseline)


def test_rerunning_completed_load_modifies_no_tables(spark, awkward_dir):
    warehouse = Snapshot(spark, awkward_dir).working_copy()
    transform(warehouse)
    tables_before_rerun = warehouse.current().tables
    assert set(rows(transform(warehouse), "inserted")) == {(0,)}
    assert warehouse.current().tables == tables_before_rerun


def test_integrity_report_shows_duplicate_and_orphaned_sales(snapshot_of):
    existing_orphan = make_sale(1, store_key=9)
    before = snapshot_of(fact_sales=[existing_orphan])
    after = snapshot_of(
        **make_dimensions(),
        fact_sales=[
            existing_orphan,
            make_sale(2, sale_id="t1"),
            make_sale(2, product_key=9),
        ],
    )
    assert rows(check_daily_integrity(before, after)) == [
        (20240101, 3, 2, 2, 2, "30.00", 1)
    ]


def test_deploy_keeps_existing_tables_and_rebuild_replaces_them(
    warehouse_of, snapshot_of
):
    warehouse = warehouse_of(**make_dimensions(), fact_sales=[make_sale(41)])
    deploy(warehouse)
    assert rows(warehouse["fact_sales"], "sale_key") == [(41,)]
    assert rows(rebuild(warehouse, snapshot_of(**make_staged_batch())))[-2:] == [
        ("dq_log", 0, None, None, None),
        ("fact_sales", 1, 1, 1, "10.00"),
    ]


def test_strict_load_accepts_clean_batch(warehouse_of):
    skipped_products = [
        staged(PRODUCT_FEED, make_product(2), unit_cost_aud="x"),
        staged(PRODUCT_FEED, make_product(3), product_id=""),
    ]
    batch = make_staged_batch()
    batch["stg_product"] += skipped_products
    batch["stg_sales"] += [
        staged(SALES_FEED, make_sale(2, store_key=9)),
        *[staged(SALES_FEED, make_sale(9), quantity="x")] * 2,
    ]
    strict, lenient = (
        warehouse_of(**batch, fact_sales=[make_sale(9)]) for _ in range(2)
    )
    assert rows(strict_load(strict, RUN_TIME))[-1] == ("fact_sales", 2, 0, 0, True, 2)
    transform(lenient, RUN_TIME)
    assert collect_star_schema_rows(strict) == collect_star_schema_rows(lenient)


def test_constraint_violation_aborts_strict_load_for_all_tables(warehouse_of):
    batch = make_staged_batch()
    batch["stg_sales"] += [
        staged(SALES_FEED, make_sale(1), revenue_aud="abc"),
        staged(SALES_FEED, make_sale(2)),
    ]
    warehouse = warehouse_of(**batch)
    assert rows(strict_load(warehouse))[-1] == ("fact_sales", 3, 1, 1, False, 0)
    assert not any(collect_star_schema_rows(warehouse).values())
    assert rows(
        warehouse["violations_sales"], "constraint", "column_name", "revenue_aud"
    ) == [
        ("not_null", "revenue_aud", "abc"),
        ("unique", "sale_id", "10.00"),
        ("unique", "sale_id", "abc"),
    ]


def test_strict_load_commits_nothing_when_last_write_fails(
    warehouse_of, fail_after_writing
):
    warehouse = warehouse_of(**make_staged_batch())
    fail_after_writing("fact_sales")
    with pytest.raises(OSError):
        strict_load(warehouse)
    assert not any(collect_star_schema_rows(warehouse).values())


def test_retry_loads_quarantined_sales_with_late_arriving_dimensions(
    warehouse_of, snapshot_of
):
    early_sales = [
        make_sale(1, store_key=2),
        make_sale(2, store_key=2, date_key=20300101),
        make_sale(3, channel=None),
    ]
    warehouse = warehouse_of(
        **make_dimensions(), stg_sales=[staged(SALES_FEED, row) for row in early_sales]
    )
    transform(warehouse)
    with warehouse.step() as txn:
        txn.replace(
            STORE_FEED.staging,
            snapshot_of(stg_store=[staged(STORE_FEED, store(2))])["stg_store"],
        )
        txn.create(SALES_FEED.staging)
    transform(warehouse)

    settled_files = (
        warehouse.current().periods("rejected_sales", {"settled"}).inputFiles()
    )
    assert rows(retry_quarantine(warehouse), "sale_id", "first_reason") == [
        ("T1", "unknown_store")
    ]
    assert rows(retry_quarantine(warehouse)) == []
    assert rows(warehouse["fact_sales"], "sale_id", "store_key") == [("T1", 2)]
    assert rows(warehouse["rejected_sales"], "sale_id", "reason") == [
        ("T2", "unknown_date"),
        ("T3", "invalid_value"),
    ]
    assert settled_files and set(settled_files) <= set(
        warehouse["rejected_sales"].inputFiles()
    )


def test_summary_refresh_rewrites_only_months_with_new_sales(warehouse_of):
    date_keys = [20240101, 20240201, 20240301]
    warehouse = warehouse_of(
        **make_dimensions() | {"dim_date": [day(key) for key in date_keys]},
        fact_sales=[
            make_sale(1, date_key=date_keys[0]),
            make_sale(2, date_key=date_keys[1]),
        ],
        stg_sales=[
            staged(SALES_FEED, make_sale(3, date_key=date_keys[1])),
            staged(SALES_FEED, make_sale(4, date_key=date_keys[2])),
        ],
    )
    refresh_summary(warehouse)
    before = warehouse.current()
    transform(warehouse)
    refresh_summary(warehouse)
    after = warehouse.current()
    restatements_df = report_restatements(
        before["monthly_summary"], after["monthly_summary"]
    )
    assert rows(restatements_df.drop("year", "store_id", "category")) == [
        (1, 1, "10.00", 0, "10.00", False),
        (2, 2, "20.00", 1, "10.00", True),
        (3, 1, "10.00", 1, None, False),
    ]
    unchanged_folders = set(before.folders("monthly_summary")) & set(
        after.folders("monthly_summary")
    )
    assert [folder[-7:] for folder in unchanged_folders] == ["2024-01"]

    refresh_summary(warehouse)
    assert warehouse.current().tables == after.tables
    refresh_summary(warehouse, rebuild=True)
    assert rows(warehouse["monthly_summary"]) == rows(after["monthly_summary"])


def test_summary_refresh_backfills_sales_with_late_arriving_dimensions(
    spark, sample_dir
):
    warehouse = Snapshot(spark, sample_dir).working_copy()
    refresh_summary(warehouse)
    initial_unmatched_count = warehouse["unmatched_sales"].count()
    transform(warehouse)
    refresh_summary(warehouse)
    refreshed_rows = rows(warehouse["monthly_summary"])
    assert warehouse["unmatched_sales"].count() < initial_unmatched_count
    refresh_summary(warehouse, rebuild=True)
    assert rows(warehouse["monthly_summary"]) == refreshed_rows


def test_loading_small_tables_triggers_few_spark_jobs(spark, sample_dir):
    warehouse = Snapshot(spark, sample_dir).working_copy()
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "counted load")
    try:
        transform(warehouse)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 5 < len(sc.statusTracker().getJobIdsForGroup("counted load")) <= 55
