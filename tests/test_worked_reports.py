"""Test reports against hand-calculated results, covering boundaries, ties and nulls."""

from datetime import date

import pytest

from tests.builders import (
    day,
    make_dimensions,
    make_product,
    make_sale,
    store,
    make_supplier,
)
from tests.comparison import rows
from tillhouse.models.queries import discount_response
from tillhouse.reports import queries


@pytest.fixture
def report(spark, snapshot_of):
    """Run a report on the given sales. By default, dim_date contains all their date keys except 0."""

    def run_report(query, sales: list[dict], **tables) -> list[tuple]:
        sales = [make_sale(key, **overrides) for key, overrides in enumerate(sales, 1)]
        date_rows = [day(key) for key in {row["date_key"] for row in sales} if key]
        return rows(
            query(
                spark,
                snapshot_of(
                    **make_dimensions() | {"dim_date": date_rows} | tables,
                    fact_sales=sales
                ).folder,
            )
        )

    return run_report


def make_sale_overrides(date_key: int, revenue: int | str, **overrides) -> dict:
    return {"date_key": date_key, "revenue_aud": revenue} | overrides


def test_kpis_compute_ratios_from_totals_and_compare_only_with_prior_year(report):
    sales = [
        make_sale_overrides(20210101, 0),
        make_sale_overrides(20230101, 8),
        make_sale_overrides(20240101, 10),
        make_sale_overrides(20240201, "20.01", channel="Web"),
    ]
    actual = report(
        queries.sales_kpis, [*sales, make_sale_overrides(20240101, 99, store_key=9)]
    )
    annual_kpis = (2, "30.01", "26.66", "15.01", "8.00", "275.13")
    assert [row[1:] for row in actual if row[0] == 2024] == [
        ("category", "Toys", *annual_kpis),
        ("channel", "Counter", 1, "10.00", "40.00", "10.00", "8.00", "25.00"),
        ("channel", "Web", 1, "20.01", "19.99", "20.01", None, None),
        ("month", "February", 1, "20.01", "19.99", "20.01", None, None),
        ("month", "January", 1, "10.00", "40.00", "10.00", "8.00", "25.00"),
        ("state", "NTH", *annual_kpis),
        ("total", "ALL", *annual_kpis),
    ]
    assert [row for row in actual if row[1] == "total"][:2] == [
        (2021, "total", "ALL", 1, "0.00", None, "0.00", None, None),
        (2023, "total", "ALL", 1, "8.00", "50.00", "8.00", None, None),
    ]


def test_payment_share_can_exceed_100_with_refunds_and_is_null_for_zero_revenue_channel(
    report,
):
    sales = [
        make_sale_overrides(20240630, 30),
        make_sale_overrides(20240630, -10, payment_method=None),
        make_sale_overrides(20240630, 40, channel="Web"),
    ]
    assert report(
        queries.channel_payment_mix,
        [*sales, make_sale_overrides(20240701, 0), make_sale_overrides(0, 5)],
    ) == [
        ("FY2023/24", "Counter", None, 1, "-10.00", "-10.00", "-50.00", "33.33"),
        ("FY2023/24", "Counter", "Cash", 1, "30.00", "30.00", "150.00", "33.33"),
        ("FY2023/24", "Web", "Cash", 1, "40.00", "40.00", "100.00", "66.67"),
        ("FY2024/25", "Counter", "Cash", 1, "0.00", "0.00", None, None),
    ]


def test_discount_bands_have_inclusive_upper_bounds(report):
    sales = [
        {"discount_pct": pct}
        for pct in ("-0.01", "100.01", "0.01", "10.01", "25", "25.01", "100")
    ]
    sales += [
        {"revenue_aud": 0},
        {"discount_pct": 10, "quantity": 2, "net_unit_price": 9, "revenue_aud": 18},
    ]
    assert [row[1:] for row in report(queries.discount_band_margin, sales)] == [
        ("deep", 2, 2, "20.00", "0.00", "1.00", "40.00"),
        ("invalid", 2, 2, "20.00", "0.00", "1.00", "40.00"),
        ("low", 2, 3, "28.00", "2.00", "1.50", "28.57"),
        ("medium", 2, 2, "20.00", "0.00", "1.00", "40.00"),
        ("none", 1, 1, "0.00", "0.00", "1.00", None),
    ]


def test_expected_gst_is_rounded_per_sale_and_orphans_are_grouped_under_null(report):
    revenue_tax_pairs = [("0.05", "0.01"), ("0.05", "0"), ("-0.15", "-0.02")]
    sales = [
        *(
            make_sale_overrides(20240331, revenue, gst_aud=tax)
            for revenue, tax in revenue_tax_pairs
        ),
        make_sale_overrides(0, 10, store_key=9),
    ]
    assert report(queries.gst_by_quarter, sales) == [
        (None, None, None, "10.00", "1.00", "0.00", "1.00", "1.00", 0),
        (2024, "Q1", "NTH", "-0.05", "0.01", "-0.02", "-0.01", "0.00", 1),
    ]


def test_eofy_growth_uses_only_prior_june_and_flips_sign_for_negative_baseline(report):
    sales = [
        make_sale_overrides(20210630, 5),
        make_sale_overrides(20230601, -20),
        make_sale_overrides(20240630, 10),
        make_sale_overrides(20240701, 99),
        make_sale_overrides(20220531, 99),
    ]
    assert report(queries.eofy_vs_prior_year, sales) == [
        (2021, "Toys", "NTH", 1, "5.00", None, None, None),
        (2023, "Toys", "NTH", 1, "-20.00", None, None, None),
        (2024, "Toys", "NTH", 1, "10.00", "-20.00", "30.00", "-150.00"),
    ]


def test_uplift_counts_days_without_sales_and_uses_unrounded_rates(report):
    sales = [
        make_sale_overrides(20240301, 10),
        make_sale_overrides(20241226, 10),
        make_sale_overrides(20241227, 10),
        make_sale_overrides(20240229, 1),
        make_sale_overrides(20230630, 7),
    ]
    date_rows = [
        day(key)
        for key in (*(row["date_key"] for row in sales), 20240302, 20240303, 20241225)
    ]
    assert report(queries.peak_trading_uplift, sales, dim_date=date_rows) == [
        (2023, "Toys", "eofy", 1, "7.00", "7.00", None),
        (2024, "Toys", "back_to_school", 1, "1.00", "1.00", "-70.00"),
        (2024, "Toys", "boxing_day", 1, "10.00", "10.00", "200.00"),
        (2024, "Toys", "christmas", 2, "10.00", "5.00", "50.00"),
        (2024, "Toys", "ordinary", 3, "10.00", "3.33", "0.00"),
    ]


def test_revenue_per_sqm_counts_area_once_per_store_with_sales(report):
    stores = [
        store(1),
        store(2, floor_area_sqm=300),
        store(3, floor_area_sqm=0),
        store(5),
    ]
    stores.append(store(4, floor_area_sqm=None, store_type=None))
    assert report(
        queries.revenue_per_sqm,
        [{"store_key": key} for key in (1, 1, 2, 3, 4)],
        dim_store=stores,
    ) == [
        ("FY2023/24", "NTH", None, 0, 0, "0.00", "10.00", None),
        ("FY2023/24", "NTH", "Mall", 2, 400, "30.00", "10.00", "0.08"),
    ]


def test_like_for_like_growth_compares_only_store_months_with_sales_in_both_years(
    report,
):
    sales = [
        make_sale_overrides(20230105, 8),
        make_sale_overrides(20230205, 50),
        make_sale_overrides(20240120, 10),
        make_sale_overrides(20240305, 70),
    ]
    sales.append(make_sale_overrides(20240205, 100, store_key=2))
    assert report(
        queries.like_for_like_growth, sales, dim_store=[store(1), store(2)]
    ) == [
        (2023, "NTH", "58.00", 0, "0.00", "0.00", None),
        (2024, "NTH", "180.00", 1, "10.00", "8.00", "25.00"),
    ]


def test_outliers_exceed_five_median_absolute_deviations_from_lower_median(report):
    daily_revenues = ["89.99", 99, 100, 100, 102, 103, 110, "110.01"]
    sales = [
        make_sale_overrides(key, revenue)
        for key, revenue in enumerate(daily_revenues, 20240101)
    ]
    zero_mad_sales = [
        make_sale_overrides(20230101, 5),
        make_sale_overrides(20230102, 5),
        make_sale_overrides(20230103, 900),
    ]
    assert report(queries.store_day_outliers, sales + zero_mad_sales) == [
        ("S1", date(2024, 1, 1), "89.99", "100.00", "2.00", "low"),
        ("S1", date(2024, 1, 8), "110.01", "100.00", "2.00", "high"),
    ]


def test_product_ranking_keeps_ties_at_rank_ten_and_excludes_unsold_products(report):
    sales = [
        make_sale_overrides(20240101, revenue, product_key=key)
        for key, revenue in enumerate([*range(1, 12), 2], 1)
    ]
    actual = report(
        queries.top_bottom_products,
        sales,
        dim_product=[make_product(key) for key in range(1, 14)],
    )
    assert len(actual) == 22
    assert [row[2:5] for row in actual if row[3] in (1, 2, 10)] == [
        ("bottom", 1, "P1"),
        ("bottom", 2, "P12"),
        ("bottom", 2, "P2"),
        ("bottom", 10, "P10"),
        ("top", 1, "P11"),
        ("top", 2, "P10"),
        ("top", 10, "P12"),
        ("top", 10, "P2"),
    ]


def test_product_is_dormant_if_last_sold_at_least_90_days_before_latest_sale(report):
    products = [make_product(key, is_active=key <= 3) for key in range(1, 7)]
    date_key_by_product = {
        9: 20240331,
        1: 20240102,
        2: 20240101,
        4: 20240102,
        5: 20240101,
    }
    sales = [
        make_sale_overrides(key, 10, product_key=product_key)
        for product_key, key in date_key_by_product.items()
    ]
    sales.append(make_sale_overrides(20241231, -10, product_key=3, quantity=-1))
    assert report(queries.dormant_products, sales, dim_product=products) == [
        ("P2", "Toys", "dormant", date(2024, 1, 1), 90, 0),
        ("P3", "Toys", "never_sold", None, None, 0),
        ("P4", "Toys", "inactive_selling", date(2024, 1, 2), 89, 1),
    ]


def test_price_history_uses_daily_mode_and_breaks_ties_by_highest_price(report):
    prices_by_date = {
        20240101: [10, 10, 99],
        20240105: [10],
        20240106: [10, 12],
        20240107: [10],
    }
    sales = [
        make_sale_overrides(key, 1, unit_price_aud=price)
        for key, daily_prices in prices_by_date.items()
        for price in daily_prices
    ]
    assert report(queries.selling_price_history, sales) == [
        ("P1", date(2024, 1, 1), date(2024, 1, 5), "10.00", None, 4, False),
        ("P1", date(2024, 1, 6), date(2024, 1, 6), "12.00", "10.00", 2, False),
        ("P1", date(2024, 1, 7), date(2024, 1, 7), "10.00", "12.00", 1, True),
    ]


def test_risk_matrix_counts_each_supplier_once_and_treats_nulls_as_worst_case(report):
    suppliers = [
        make_supplier(
            1, reliability_score="0.95", lead_time_days=14, is_preferred=True
        ),
        make_supplier(2, reliability_score="1.20", lead_time_days=3),
        make_supplier(3, reliability_score="0.85", lead_time_days=30),
        make_supplier(4, reliability_score=None, lead_time_days=None),
    ]
    products = [
        make_product(1),
        make_product(2),
        make_product(3, supplier_id="m3 "),
        make_product(4, supplier_id="M9"),
    ]
    sales = [{"product_key": key} for key in (1, 1, 3, 4)]
    assert report(
        queries.supply_risk_matrix, sales, dim_supplier=suppliers, dim_product=products
    ) == [
        ("High Risk", "Long Lead (> 30 days)", 1, 0, 0, "0.00", None, "0.00"),
        ("Low Risk", "Fast (<= 14 days)", 2, 1, 2, "12.00", "8.50", "66.67"),
        ("Medium Risk", "Standard (15-30 days)", 1, 0, 1, "6.00", "30.00", "33.33"),
    ]


def test_risk_score_is_cost_weighted_and_reports_unscored_sales_separately(report):
    suppliers = [
        make_supplier(1),
        make_supplier(2, reliability_score="1.10"),
        make_supplier(3, reliability_score=None),
    ]
    products = [
        make_product(key, supplier_id=supplier_id)
        for key, supplier_id in enumerate(["M1", "m1 ", "M2", "M3", None], 1)
    ]
    sales = [
        *({"product_key": key} for key in range(1, 6)),
        make_sale_overrides(20240701, 10, product_key=4),
    ]
    assert report(
        queries.supplier_risk_score, sales, dim_supplier=suppliers, dim_product=products
    ) == [
        ("FY2023/24", "Toys", 2, "18.00", "12.00", "0.0333"),
        ("FY2024/25", "Toys", 0, "0.00", "6.00", None),
    ]


def test_discount_regression_requires_nonzero_discount_variance(report):
    points = {
        1: [(0, 1), (10, 4), (20, 4), (101, 9), (5, 0)],
        2: [(5, 1), (5, 2)],
        3: [(0, 2), (100, 2)],
    }
    sales = [
        {"product_key": key, "discount_pct": x, "quantity": y}
        for key in points
        for x, y in points[key]
    ]
    products = [make_product(key, subcategory=str(key)) for key in points]
    assert [
        row[1:] for row in report(discount_response, sales, dim_product=products)
    ] == [
        ("1", 3, pytest.approx(1.5), pytest.approx(0.15), pytest.approx(0.75)),
        ("2", 2, None, None, None),
        ("3", 2, 2.0, 0.0, None),
    ]
