"""Report tests with hand-calculated expected values. `test_against_sql` covers the reports' full results."""

import pytest

from tests.builders import (
    day,
    make_dimensions,
    make_product,
    make_sale,
    staged,
    store,
    make_supplier,
)
from tests.comparison import rows
from tillhouse.reports import (
    pricing,
    products,
    publishing,
    sales,
    stores,
    suppliers,
    trends,
)
from tillhouse.reports.star import filter_sales_by_calendar
from tillhouse.schema import DIM_DATE, PRODUCT_FEED


@pytest.fixture
def takings(snapshot_of):
    """Return a factory that builds a snapshot with one sale per day from a date key to revenue mapping."""

    def build_snapshot(revenue_by_date: dict[int, int]):
        sale_rows = [
            make_sale(key, date_key=key, revenue_aud=revenue)
            for key, revenue in revenue_by_date.items()
        ]
        return snapshot_of(
            **make_dimensions() | {"dim_date": [day(key) for key in revenue_by_date]},
            fact_sales=sale_rows,
        )

    return build_snapshot


def test_average_price_is_unweighted_and_rounds_half_up(snapshot_of):
    tables = snapshot_of(
        **make_dimensions(),
        fact_sales=[make_sale(1), make_sale(2, quantity=9, net_unit_price="10.01")],
    )
    report_df = sales.sales_monthly(tables)
    assert rows(report_df, "transaction_count", "units_sold", "avg_selling_price") == [
        (2, 10, "10.01")
    ]


def test_yoy_growth_is_null_without_prior_year_and_flips_sign_for_negative_prior(
    takings,
):
    report_df = sales.sales_yoy(takings({20210104: 10, 20230104: -20, 20240104: 30}))
    assert rows(report_df, "year", "prior_year_revenue", "revenue_growth_pct") == [
        (2021, None, None),
        (2023, None, None),
        (2024, "-20.00", "-250.00"),
    ]


def test_seasonality_uses_row_window_and_rolling_revenue_uses_month_range(takings):
    tables = takings({20240105: 10, 20240106: 20, 20240201: 30, 20240501: 70})
    row_window_avgs = rows(
        trends.seasonality(tables), "month", "is_weekend", "rolling_3m_avg_revenue"
    )
    assert [avg for _, _, avg in row_window_avgs] == [
        "10.00",
        "15.00",
        "20.00",
        "40.00",
    ]
    month_window_avgs = rows(
        trends.rolling_monthly_revenue(tables), "month", "rolling_3m_avg_revenue"
    )
    assert month_window_avgs == [(1, "30.00"), (2, "30.00"), (5, "70.00")]


def test_rolling_30d_window_covers_current_and_29_preceding_days(takings):
    report_df = trends.rolling_daily_revenue(
        takings({20231215: 1, 20240113: 10, 20240114: 100})
    )
    assert [
        revenue for _, revenue in rows(report_df, "full_date", "rolling_30d_revenue")
    ] == ["1.00", "11.00", "110.00"]


def test_prior_ytd_revenue_is_reported_when_its_last_month_has_no_sales(takings):
    report_df = stores.financial_year_to_date(
        takings({20220701: 1, 20221001: 2, 20230630: 4, 20230901: 8})
    )
    assert rows(report_df, "ytd_revenue", "prior_ytd_revenue")[2:] == [
        ("7.00", None),
        ("8.00", "1.00"),
    ]


def test_tied_products_share_rank_and_abc_class_and_unsold_products_rank_last(
    snapshot_of,
):
    sale_rows = [
        make_sale(key, product_key=key, revenue_aud=revenue)
        for key, revenue in enumerate([40, 40, 15, 5])
    ]
    tables = snapshot_of(
        dim_product=[make_product(key) for key in range(5)], fact_sales=sale_rows
    )
    ranks = rows(products.product_performance(tables), "product_id", "revenue_rank")
    assert [rank for _, rank in ranks] == [1, 1, 2, 3, 4]
    assert rows(
        products.revenue_pareto(tables), "product_id", "cumulative_pct", "abc_class"
    ) == [
        ("P0", "80.00", "A"),
        ("P1", "80.00", "A"),
        ("P2", "95.00", "B"),
        ("P3", "100.00", "C"),
    ]


def test_revenue_bridge_reconciles_prior_year_to_current_year(snapshot_of):
    sale_rows = [
        make_sale(1, date_key=20230101, quantity=10, revenue_aud=100),
        make_sale(2, quantity=12, revenue_aud=132),
        make_sale(3, date_key=20230101, product_key=2, revenue_aud=7),
        make_sale(4, product_key=3, revenue_aud=2),
    ]
    product_rows = [make_product(key) for key in (1, 2, 3)]
    tables = snapshot_of(
        dim_date=[day(20230101), day(20240101)],
        dim_product=product_rows,
        fact_sales=sale_rows,
    )
    assert rows(pricing.revenue_bridge(tables)) == [
        (2024, "Toys", "107.00", "12.00", "20.00", "-5.00", "134.00")
    ]


def test_safety_stock_is_zero_for_steady_demand_and_positive_with_zero_sales_days(
    takings,
):
    tables = takings({20240101: 10, 20240102: 10})
    columns = ["units_per_day", "safety_stock", "reorder_point"]
    assert rows(suppliers.reorder_points(tables, recent_days=2), *columns) == [
        ("1.00", 0, 20)
    ]
    assert rows(suppliers.reorder_points(tables, recent_days=4), *columns) == [
        ("0.50", 4, 14)
    ]


def test_store_performance_includes_stores_without_floor_area_or_sales(snapshot_of):
    store_rows = [store(1, floor_area_sqm=0), store(2)]
    report_df = stores.store_performance(
        snapshot_of(
            dim_date=[day(20240101)], dim_store=store_rows, fact_sales=[make_sale(1)]
        )
    )
    assert rows(
        report_df, "store_id", "financial_year", "total_transactions", "revenue_per_sqm"
    ) == [
        ("S1", "FY2023/24", 1, None),
        ("S2", None, 0, None),
    ]


def test_supplier_band_thresholds_are_inclusive_and_null_gets_worst_band(snapshot_of):
    cases = zip(["0.95", "0.94", "0.85", "0.84", None], [14, 15, 30, 31, None])
    supplier_rows = [
        make_supplier(n, reliability_score=score, lead_time_days=days)
        for n, (score, days) in enumerate(cases)
    ]
    report_rows = rows(
        suppliers.supplier_analysis(snapshot_of(dim_supplier=supplier_rows))
    )
    assert [(risk.split()[0], band.split()[0]) for *_, risk, band in report_rows] == [
        ("Low", "Fast"),
        ("Medium", "Standard"),
        ("Medium", "Standard"),
        ("High", "Long"),
        ("High", "Long"),
    ]


def test_published_views_agree_on_revenue_and_read_only_snapshot_files(spark, takings):
    publishing.publish_views(takings({20240101: 1}))
    tables = takings({20230104: 25, 20240104: 30})
    publishing.publish_views(tables)
    totals = dict(
        rows(publishing.compute_control_totals(spark), "view_name", "control_total")
    )
    assert (
        totals.pop("vw_dq_latest_results") is None
        and totals.pop("vw_supplier_analysis") == "12.00"
    )
    assert list(totals.values()) == ["55.00"] * 5
    for view in publishing.VIEWS:
        files = spark.table(view).inputFiles()
        assert files and all(
            tables.folder.removeprefix("file:") in file for file in files
        )


def test_export_partitions_by_month_and_overwrites_previous_export(warehouse_of):
    sale_rows = [
        make_sale(n, date_key=key) for n, key in enumerate([20231231, 20240101, 7])
    ]
    warehouse = warehouse_of(
        dim_date=[day(20231231), day(20240101)], fact_sales=sale_rows
    )
    folders = publishing.export_sales(warehouse)
    assert [folder.rpartition("=")[2] for folder in folders] == [
        "2023-12",
        "2024-01",
        "undated",
    ]
    with warehouse.step() as txn:
        txn.create(DIM_DATE)
    assert len(publishing.export_sales(warehouse)) == 1
    assert rows(warehouse["sales_extract"], "sale_key", "year") == [
        (0, None),
        (1, None),
        (2, None),
    ]


def test_price_change_impact_uses_trailing_year_units(snapshot_of):
    date_keys = [20230101, 20230102, 20240101]
    product_updates = [
        make_product(1, unit_price_aud="12", unit_cost_aud="6.50"),
        make_product(2),
        make_product(3, unit_cost_aud="11"),
    ]
    tables = snapshot_of(
        dim_date=[day(key) for key in date_keys],
        dim_product=[make_product(1), make_product(2), make_product(3)],
        stg_product=[
            staged(PRODUCT_FEED, row) for row in (*product_updates, make_product(4))
        ],
        fact_sales=[
            *(make_sale(key, date_key=key, quantity=5) for key in date_keys),
            make_sale(1, quantity=-1),
        ],
    )
    columns = [
        "product_id",
        "new_margin_pct",
        "recent_units",
        "revenue_change_aud",
        "profit_change_aud",
    ]
    assert rows(pricing.price_change_impact(tables), *columns) == [
        ("P1", "45.83", 10, "20.00", "15.00"),
        ("P3", "-10.00", 0, "0.00", "0.00"),
    ]


def test_supplier_returns_join_on_normalised_supplier_id(snapshot_of):
    tables = snapshot_of(
        **make_dimensions()
        | {
            "dim_product": [
                make_product(1),
                make_product(2, supplier_id="m1 "),
                make_product(3, supplier_id=None),
            ]
        },
        fact_sales=[
            make_sale(1, quantity=8),
            make_sale(2, product_key=2, quantity=-1, revenue_aud=-10),
            make_sale(3, product_key=3),
        ],
    )
    assert rows(suppliers.supplier_returns(tables)) == [
        ("M1", "Maker 1", "FY2023/24", 2, 8, 1, "10.00", "12.50")
    ]


def test_calendar_filter_excludes_non_matching_dates_within_range(takings):
    tables = takings(
        dict.fromkeys([20240130, 20240131, 20240201, 20240202, 20240203], 1)
    )
    assert rows(filter_sales_by_calendar(tables, "day <> 2"), "date_key") == [
        (20240130,),
        (20240131,),
        (20240201,),
        (20240203,),
    ]
    assert rows(filter_sales_by_calendar(tables, "year = 1999")) == []
