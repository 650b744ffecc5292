"""Compare sketches and samples with exact results, using enough synthetic sales to force approximation."""

from math import ceil, sqrt

import numpy as np
import pytest

from tests.builders import day, make_product, store, write_snapshot
from tests.comparison import rows
from tillhouse.reports.estimates import (
    audit_sample,
    basket_quantiles,
    frequent_products,
    products_sold,
)
from tillhouse.reports.star import join_sales_to_dimensions
from tillhouse.sources.snapshot import Snapshot


@pytest.fixture(scope="module", params=["many", "awkward", "none"])
def tables(request, spark, tmp_path_factory, awkward_dir, empty_dir):
    if request.param != "many":
        return Snapshot(spark, awkward_dir if request.param == "awkward" else empty_dir)
    dimensions = {
        "dim_date": [day(20240101)],
        "dim_product": [make_product(key) for key in range(60)],
        "dim_store": [store(key, state=f"S{key % 2}") for key in range(5)],
    }
    snapshot = Snapshot(
        spark, write_snapshot(tmp_path_factory.mktemp("estimates"), **dimensions)
    )
    sales_df = spark.range(0, 400_000, 1, 12).selectExpr(
        "id AS sale_key",
        "string(id) AS sale_id",
        "20240101L AS date_key",
        "if(id % 3 = 0, bigint(sqrt(pmod(hash(id), 3600))), pmod(hash(id, 1), 150000)) AS product_key",
        "least(id % 7, 4) AS store_key",
        "if(id % 5 = 0, 'Web', 'Counter') AS channel",
        "cast(pmod(hash(id, 2), 5000000) / 100 - 99 AS decimal(12,2)) AS revenue_aud",
    )
    return {name: snapshot[name] for name in dimensions} | {"fact_sales": sales_df}


def test_distinct_product_counts_are_within_five_percent(tables):
    sales = (
        join_sales_to_dimensions(
            tables, date=["financial_year"], store=["store_id", "state"]
        )
        .toPandas()
        .assign(total="ALL")
    )
    expected = {
        (year, grain, member): (len(group), group.product_key.nunique())
        for grain, column in {
            "store": "store_id",
            "state": "state",
            "total": "total",
        }.items()
        for (year, member), group in sales.groupby(["financial_year", column])
    }
    actual = {row[:3]: row[3:] for row in rows(products_sold(tables))}
    assert actual.keys() == expected.keys()
    for key, (sale_count, product_count) in expected.items():
        assert actual[key] == (sale_count, pytest.approx(product_count, rel=0.05))


def test_quantiles_are_group_values_within_rank_tolerance(tables):
    sales = join_sales_to_dimensions(
        tables, date=["financial_year"], product=["category"]
    ).toPandas()
    groups = dict(
        list(sales.groupby(["financial_year", "category", "channel"]).revenue_aud)
    )
    actual = basket_quantiles(tables).collect()
    assert {row[:3] for row in actual} == groups.keys()
    for row in actual:
        values = np.sort(groups[row[:3]])
        assert (row.transactions, row.min_revenue, row.max_revenue) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in (
            (0.5, row.p50_revenue),
            (0.9, row.p90_revenue),
            (0.99, row.p99_revenue),
        ):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.002 * len(values) + 1
            )


def test_frequent_products_includes_all_heavy_hitters_and_excludes_rare_products(
    tables,
):
    sales = tables["fact_sales"].select("channel", "product_key").toPandas()
    channel_totals = sales.groupby("channel").size().to_dict()
    actual = {row[:2]: row[2:] for row in rows(frequent_products(tables["fact_sales"]))}
    for (channel, key), count in sales.value_counts().items():
        total = channel_totals[channel]
        if (channel, key) in actual:
            assert count >= 0.004 * total and actual[channel, key] == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count < 0.005 * total


def test_audit_sample_has_exact_size_and_is_uniform_and_deterministic(tables):
    sample = audit_sample(tables["fact_sales"]).toPandas()
    sales = tables["fact_sales"].select("sale_key", "store_key").toPandas()
    assert sample.sale_key.is_unique
    for store_key, keys in sales.groupby("store_key").sale_key:
        store_sample = sample[sample.store_key == store_key]
        assert (
            len(store_sample) == ceil(len(keys) / 100)
            and store_sample.sale_key.isin(keys).all()
        )
        assert set(zip(store_sample.stratum_size, store_sample.sample_size)) == {
            (len(keys), len(store_sample))
        }
        assert (store_sample.sale_key < keys.median()).mean() == pytest.approx(
            0.5, abs=2 / sqrt(len(store_sample))
        )
    repartitioned_sample = audit_sample(tables["fact_sales"].repartition(5)).toPandas()
    assert set(repartitioned_sample.sale_key) == set(sample.sale_key)
