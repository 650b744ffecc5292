"""Tests for the staging, dw and report SQL layers."""

import re
from decimal import Decimal
from functools import partial

import pytest

from tests.builders import (
    to_csv_text,
    day,
    make_dimensions,
    make_product,
    make_sale,
    staged,
)
from tests.comparison import assert_matches_sql, get_final_plan, rows
from tillhouse.plans.queries import live_sql_layers
from tillhouse.reports.publishing import VIEWS, publish_layers
from tillhouse.schema import DATE_FEED, FACT_SALES, SALES_FEED
from tillhouse.session import run_concurrently


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_report_views_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    publish_layers(spark, data_dir)
    reports = {
        name.removeprefix("vw_"): spark.table(f"report.{name}") for name in VIEWS
    }
    run_concurrently(
        spark,
        [
            partial(assert_matches_sql, view_df, name, data_dir)
            for name, view_df in reports.items()
        ],
    )


@pytest.mark.parametrize("name", ["sales_monthly", "sales_yoy", "seasonality"])
def test_monthly_views_aggregate_once_without_wide_grouping_keys(
    spark, awkward_dir, no_broadcast, name
):
    publish_layers(spark, awkward_dir)
    view_df = spark.table(f"report.vw_{name}")
    (grouping_keys,) = re.findall(
        r"HashAggregate\(keys=\[([^\]]*)\], functions=\[partial_",
        get_final_plan(view_df),
    )
    assert not re.search("product_key|city|brand", grouping_keys)
    assert_matches_sql(view_df, name, awkward_dir)


def test_monthly_view_distinguishes_labels_that_collide_when_concatenated(
    spark, snapshot_of
):
    label_pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "b"),
        ("ab", ""),
        ("A", "b"),
        ("a", "b"),
    ]
    products = [
        make_product(key, subcategory=subcategory, brand=brand)
        for key, (subcategory, brand) in enumerate(label_pairs)
    ]
    sales = [make_sale(key, product_key=key) for key in range(len(label_pairs))]
    publish_layers(
        spark,
        snapshot_of(
            **make_dimensions() | {"dim_product": products}, fact_sales=sales
        ).folder,
    )
    actual = rows(
        spark.table("report.vw_sales_monthly"),
        "subcategory",
        "brand",
        "transaction_count",
    )
    assert actual == [
        (None, "a", 1),
        ("A", "b", 1),
        ("a", None, 1),
        ("a", "", 1),
        ("a", "b", 2),
        ("ab", "", 1),
    ]


def test_published_views_reflect_later_loads(spark, snapshot_of):
    records_by_feed = {
        DATE_FEED: [staged(DATE_FEED, day(20240202))],
        SALES_FEED: [staged(SALES_FEED, make_sale(3, quantity=0))] * 2,
    }
    lines = [
        {
            "file_name": "new.csv",
            "feed": feed.name,
            "line_no": line_no,
            "line_text": line,
        }
        for feed, records in records_by_feed.items()
        for line_no, line in enumerate(to_csv_text(feed, records).splitlines())
    ]
    snapshot = snapshot_of(
        **make_dimensions(),
        fact_sales=[make_sale(1), make_sale(2, date_key=20240202)],
        feed_lines=lines,
    )
    metrics = {
        name: tuple(values)
        for name, *values in rows(live_sql_layers(spark, snapshot.folder))
    }
    assert len(metrics) == 18
    assert metrics["staging.fact_sales"] == (0, 2, None, None)
    assert metrics["dw.dim_date"] == (1, 2, None, None)
    assert metrics["dw.fact_sales"] == (2, 3, "20.00", "30.00")
    assert metrics["report.vw_sales_monthly"] == (1, 2, "10.00", "30.00")
    assert metrics["report.vw_dq_latest_results"] == (0, 10, None, "32.00")
    assert spark.sql("SELECT margin_pct FROM dw.dim_product").first()[0] == Decimal(40)


def test_views_refresh_only_when_published_warehouse_commits(
    spark, snapshot_of, tmp_path
):
    warehouse = snapshot_of(fact_sales=[make_sale(1)]).working_copy(
        str(tmp_path / "ware house's [1]")
    )
    publish_layers(spark, warehouse.root)
    with warehouse.current().working_copy().step() as step:
        step.create(FACT_SALES)
    with warehouse.step() as step:
        for key in (2, 3):
            step.append(
                FACT_SALES, snapshot_of(fact_sales=[make_sale(key)])["fact_sales"]
            )
        assert rows(spark.table("dw.fact_sales"), "sale_key") == [(1,)]
    assert rows(spark.table("dw.fact_sales"), "sale_key") == [(1,), (2,), (3,)]
