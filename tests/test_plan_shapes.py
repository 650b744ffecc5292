"""Tests for physical plans when the product dimension and fact table are too large to broadcast."""

import re

import pytest
from pyspark.sql.functions import expr

from tests.comparison import assert_matches_sql, get_final_plan
from tillhouse.catalog import QUERIES
from tillhouse.schema import DIM_PRODUCT
from tillhouse.sources.size import get_source_bytes
from tillhouse.sources.snapshot import Snapshot

ONE_PASS_REPORTS = [
    "sales_monthly",
    "sales_yoy",
    "sales_kpis",
    "seasonality",
    "rolling_30d_revenue",
    "financial_year_to_date",
    "store_performance",
    "supplier_analysis",
    "supplier_risk_score",
    "top_bottom_products",
    "selling_price_history",
    "revenue_bridge",
    "calendar_gaps",
    "supplier_returns",
    "store_trading_gaps",
]


@pytest.fixture(autouse=True)
def large_catalogue(spark, sample_dir, configure):
    tables = Snapshot(spark, sample_dir)
    assert get_source_bytes(tables["dim_date"]) < get_source_bytes(
        tables["dim_product"]
    )
    configure(
        "spark.sql.autoBroadcastJoinThreshold", get_source_bytes(tables["dim_date"])
    )
    configure("spark.sql.maxMetadataStringLength", 1000)


def find_fact_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "fact_sales" in line
    ]


@pytest.mark.parametrize("name", ONE_PASS_REPORTS)
def test_report_uses_single_column_pruned_fact_scan_and_stays_parallel(
    spark, sample_dir, name
):
    report_df = QUERIES[name](spark, sample_dir)
    plan = get_final_plan(report_df)
    (scan,) = find_fact_scans(plan)
    assert "sale_id" not in scan
    assert not re.search(
        r"Cartesian|NestedLoop|Python|windowspecdefinition\((specified|\S+ (ASC|DESC))",
        plan,
    )
    assert_matches_sql(report_df, name, sample_dir)


def test_large_product_dimension_avoids_product_shuffle_when_keys_fit_broadcast(
    spark, sample_dir, configure
):
    warehouse = Snapshot(spark, sample_dir).working_copy()
    with warehouse.step() as step:
        replicated_df = step["dim_product"].withColumn(
            "copy", expr("explode(sequence(0, 99))")
        )
        rekeyed_df = replicated_df.withColumn(
            "product_key", expr("product_key + 1000000 * copy")
        )
        step.replace(
            DIM_PRODUCT,
            rekeyed_df.withColumn("product_name", expr("md5(string(product_key))")),
        )
    configure(
        "spark.sql.autoBroadcastJoinThreshold",
        get_source_bytes(warehouse["dim_product"]) // 2,
    )
    for name in ("sales_monthly", "sales_yoy", "approx_basket_quantiles"):
        assert not re.search(
            r"hashpartitioning\([^)]*product_key",
            get_final_plan(QUERIES[name](spark, warehouse.root)),
        )


@pytest.mark.parametrize("name", ["sales_monthly", "sales_yoy", "discount_response"])
def test_sales_are_aggregated_before_product_join_when_broadcast_is_disabled(
    spark, sample_dir, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_final_plan(QUERIES[name](spark, sample_dir))
    assert re.search(
        r"(?s)Join \[product_key.*HashAggregate\(keys=\[[^\]]*product_key", plan
    )


def test_monthly_report_scales_partitions_to_row_count(
    spark, sample_dir, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    sales_count = Snapshot(spark, sample_dir)["fact_sales"].count()
    monkeypatch.setattr(
        "tillhouse.operators.grouping.ROWS_PER_TASK", sales_count // 20 + 1
    )
    report_df = QUERIES["sales_monthly"](spark, sample_dir)
    plan = get_final_plan(report_df)
    num_partitions = str(max(20, spark.sparkContext.defaultParallelism))
    assert (
        re.findall(
            r"partial_sum.*\n.*ShuffleQueryStage.*\n.*, (\d+)\), REPARTITION_BY_NUM",
            plan,
        )
        == [num_partitions] * 2
    )
    assert (
        re.findall(r"hashpartitioning\(product_key#\w+, (\d+)\)", plan)
        == [num_partitions] * 2
    )
    assert_matches_sql(report_df, "sales_monthly", sample_dir)


def test_top_products_apply_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_final_plan(QUERIES["top_bottom_products"](spark, sample_dir)),
    )


def test_dq_failed_rows_does_not_shuffle_sales(spark, sample_dir):
    assert "Exchange hashpartitioning" not in get_final_plan(
        QUERIES["dq_failed_rows"](spark, sample_dir)
    )


def test_filters_are_pushed_down_to_parquet_scans(spark, sample_dir):
    assert "GreaterThan(quantity,0)" in get_final_plan(
        QUERIES["discount_response"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    ["eofy_vs_prior_year", "reorder_points", "price_change_impact", "calendar_gaps"],
)
def test_date_range_filter_is_pushed_down_to_fact_scan(spark, sample_dir, name):
    (scan,) = find_fact_scans(get_final_plan(QUERIES[name](spark, sample_dir)))
    assert "GreaterThanOrEqual(date_key,20" in scan.partition("PushedFilters")[2]


def test_monthly_report_excludes_date_and_store_labels_from_grouping_keys(
    spark, sample_dir
):
    plan = get_final_plan(QUERIES["sales_monthly"](spark, sample_dir))
    grouping_keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)", plan)
    assert grouping_keys and not re.search("month_name|city", "".join(grouping_keys))
