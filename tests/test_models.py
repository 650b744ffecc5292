"""Validate the models against brute-force implementations, their defining equations, or held-out data."""

import logging
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tests.builders import day, make_dimensions, make_product, make_sale, store
from tests.comparison import connect_duckdb, rows
from tillhouse.models.anomalies import anomaly_scores
from tillhouse.models.baseline import seasonal_baseline
from tillhouse.models.demand import ALPHAS, discount_response, smoothed_demand
from tillhouse.models.forecast import backtest
from tillhouse.models.segments import store_segments
from tillhouse.sources.snapshot import Snapshot

MONTHS = [
    year * 10_000 + month * 100 + 1
    for year in range(2021, 2025)
    for month in range(1, 13)
]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def tables(request, spark) -> Snapshot:
    return Snapshot(spark, request.getfixturevalue(request.param))


def read_sales_as_pandas(
    tables: Snapshot, *dimensions: str, where: str = "true"
) -> pd.DataFrame:
    joins = "".join(f" JOIN dim_{name} USING ({name}_key)" for name in dimensions)
    with connect_duckdb(tables.folder) as connection:
        return connection.sql(f"FROM fact_sales{joins} WHERE {where}").df()


@pytest.mark.parametrize(
    "model",
    [
        seasonal_baseline,
        store_segments,
        backtest,
        smoothed_demand,
        discount_response,
        anomaly_scores,
    ],
)
def test_model_handles_empty_and_single_row_input(snapshot_of, model):
    assert rows(model(snapshot_of(**make_dimensions()))) == []
    assert len(
        rows(model(snapshot_of(**make_dimensions(), fact_sales=[make_sale(1)])))
    ) == (model is not backtest)


def test_baseline_matches_iterative_proportional_fitting(tables):
    counts = (
        read_sales_as_pandas(tables, "date", "store")
        .groupby(["store_id", "year", "month"])
        .size()
    )
    store_codes, month_codes = (
        pd.factorize(counts.index.droplevel(levels))[0]
        for levels in (["year", "month"], "store_id")
    )
    expected = np.ones(len(counts))
    for codes in [store_codes, month_codes] * 500:
        expected *= (np.bincount(codes, counts) / np.bincount(codes, expected))[codes]
    result = (
        seasonal_baseline(tables).toPandas().set_index(counts.index.names).sort_index()
    )
    assert result.transactions.to_dict() == counts.to_dict()
    assert result.expected_transactions.to_numpy() == pytest.approx(expected, rel=1e-8)
    assert result.performance_ratio.to_numpy() == pytest.approx(
        counts.to_numpy() / expected, rel=1e-8
    )


def test_baseline_fits_exactly_when_stores_overlap_by_at_most_one_month(snapshot_of):
    rng = random.Random(2)
    store_month_counts = {
        (key, MONTHS[key + offset]): rng.choice([1, 3, 900])
        for key in (*range(9), 20)
        for offset in (0, 1)
    }
    transactions = [
        (key, month)
        for (key, month), count in store_month_counts.items()
        for _ in range(count)
    ]
    tables = snapshot_of(
        dim_date=[day(key) for key in MONTHS],
        dim_store=[store(key) for key in range(21)],
        fact_sales=[
            make_sale(n, store_key=key, date_key=month)
            for n, (key, month) in enumerate(transactions)
        ],
    )
    assert seasonal_baseline(
        tables
    ).toPandas().performance_ratio.tolist() == pytest.approx([1.0] * 20, rel=1e-8)


def test_stores_are_assigned_to_nearest_centroid(tables, configure):
    sales = read_sales_as_pandas(tables, "product", "store")
    profiles = pd.crosstab(sales.store_id, sales.category, normalize="index")
    result = store_segments(tables).toPandas().set_index("store_id").sort_index()
    centroids = profiles.groupby(result.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert result.transactions.to_dict() == sales.groupby("store_id").size().to_dict()
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (distances.argmin(axis=1) + 1 == result.segment).all()
    assert result.distance.to_numpy() == pytest.approx(distances.min(axis=1), abs=1e-12)
    assert (
        sales.groupby(sales.store_id.map(result.segment))
        .store_key.min()
        .is_monotonic_increasing
    )

    configure("spark.sql.adaptive.enabled", False)
    assert (
        store_segments(tables)
        .toPandas()
        .set_index("store_id")
        .sort_index()
        .equals(result)
    )


def test_segment_count_does_not_exceed_distinct_profile_count(snapshot_of):
    products_by_store = {
        5: [1, 2, 2],
        6: [1],
        7: [1, 1, 2, 2, 2, 2],
        8: [1, 1],
        9: [2, 1, 2],
    }
    transactions = [
        (key, product_key)
        for key, product_keys in products_by_store.items()
        for product_key in product_keys
    ]
    tables = snapshot_of(
        dim_product=[make_product(1), make_product(2, category="Games")],
        dim_store=[store(key) for key in products_by_store],
        fact_sales=[
            make_sale(n, store_key=key, product_key=product_key)
            for n, (key, product_key) in enumerate(transactions)
        ],
    )
    assert [
        segment for _, segment in rows(store_segments(tables), "store_id", "segment")
    ] == [1, 2, 1, 2, 1]


def test_backtest_covers_all_holdout_months_for_each_training_category(tables):
    sales = read_sales_as_pandas(tables, "date", "product")
    monthly_revenue = sales.pivot_table(
        "revenue_aud", "category", ["year", "month"], "sum"
    )
    monthly_revenue = monthly_revenue[
        monthly_revenue.iloc[:, :-12].notna().any(axis=1)
    ].fillna(0)
    result = backtest(tables).toPandas().sort_values(["category", "year", "month"])
    assert result.actual_revenue.astype(float).to_numpy() == pytest.approx(
        monthly_revenue.iloc[:, -12:].to_numpy().ravel()
    )
    baselines = monthly_revenue.iloc[:, :-12].mean(axis=1).repeat(12).to_numpy()
    assert result.baseline_revenue.astype(float).to_numpy() == pytest.approx(
        baselines, abs=0.0051
    )
    assert result.forecast_revenue.between(0, np.inf, inclusive="left").all()


def test_forecast_outperforms_baseline_without_data_leakage(spark, sample_dir, caplog):
    caplog.set_level(logging.INFO, "tillhouse")
    tables = Snapshot(spark, sample_dir)
    result = (
        backtest(tables)
        .toPandas()
        .set_index(["category", "year", "month"])
        .sort_index()
        .astype(float)
    )
    errors = result.sub(result.actual_revenue, axis=0).abs().sum()
    assert (
        errors.forecast_revenue < 0.7 * errors.baseline_revenue
        and "Total absolute error" in caplog.text
    )

    perturbed_revenue = expr(
        "cast(if(date_key >= 20250101, 3, 1) * revenue_aud AS decimal(12,2))"
    )
    perturbed_tables = {name: tables[name] for name in ("dim_date", "dim_product")}
    perturbed_tables["fact_sales"] = tables["fact_sales"].withColumn(
        "revenue_aud", perturbed_revenue
    )
    perturbed_result = (
        backtest(perturbed_tables).toPandas().sort_values(result.index.names)
    )
    assert perturbed_result.forecast_revenue.tolist() == pytest.approx(
        result.forecast_revenue.tolist(), rel=1e-12
    )


@pytest.mark.parametrize(
    "levels", [(10, 11, 12, 13), (10, 30, 30, 30), (13, 12, 11, 10)]
)
def test_forecast_extrapolates_trends_but_not_level_shifts(snapshot_of, levels):
    sales = [
        make_sale(n, date_key=key, revenue_aud=levels[n // 12] * (1 + n % 12))
        for n, key in enumerate(MONTHS)
    ]
    result_df = backtest(
        snapshot_of(
            dim_date=[day(key) for key in MONTHS],
            dim_product=[make_product(1)],
            fact_sales=sales,
        )
    )
    actual, forecast = zip(
        *result_df.select(
            col("actual_revenue").cast("double"), "forecast_revenue"
        ).collect()
    )
    assert forecast == pytest.approx(actual, rel=0.02)


def test_exponential_smoothing_matches_python_reference(tables):
    def smooth(series: list[int], alpha: float) -> tuple[float, float]:
        level, squared_errors = series[0], []
        for value in series[1:]:
            squared_errors.append((value - level) ** 2)
            level += alpha * (value - level)
        return (
            sum(squared_errors) / len(squared_errors) if squared_errors else 0
        ), level

    sales = read_sales_as_pandas(
        tables, "date", "product", where="quantity > 0"
    ).astype({"quantity": "int64"})
    monthly_units = sales.pivot_table(
        "quantity", "product_id", ["year", "month"], "sum", fill_value=0
    )
    forecasts = smoothed_demand(tables).collect()
    assert sorted(row.product_id for row in forecasts) == list(monthly_units.index)
    for row in forecasts:
        series = np.trim_zeros(monthly_units.loc[row.product_id].tolist(), "f")
        assert row.month_count == len(series)
        assert (row.mean_squared_error, row.forecast_units) == pytest.approx(
            smooth(series, row.alpha)
        )
        assert row.mean_squared_error == pytest.approx(
            min(smooth(series, alpha)[0] for alpha in ALPHAS)
        )


def test_discount_regression_matches_numpy_least_squares(tables):
    sales = read_sales_as_pandas(
        tables, "product", where="quantity > 0 AND discount_pct BETWEEN 0 AND 100"
    )
    fits_by_group = {row[:2]: row[2:] for row in discount_response(tables).collect()}
    groups = sales.groupby(["category", "subcategory"])
    assert fits_by_group.keys() == groups.groups.keys()
    for key, group in groups:
        slope = intercept = r_squared = None
        if group.discount_pct.nunique() > 1:
            slope, intercept = np.polyfit(group.discount_pct, group.quantity, 1)
            if group.quantity.nunique() > 1:
                r_squared = np.corrcoef(group.discount_pct, group.quantity)[0, 1] ** 2
        assert fits_by_group[key] == pytest.approx(
            (len(group), intercept, slope, r_squared)
        )


def test_regression_requires_discount_variance_and_r_squared_requires_quantity_variance(
    snapshot_of,
):
    sales = [
        make_sale(1, discount_pct="0.10"),
        make_sale(2, discount_pct="0.10", quantity=5),
    ]
    sales += [
        make_sale(3, product_key=2, quantity=3),
        make_sale(4, product_key=2, quantity=3, discount_pct="10"),
    ]
    tables = snapshot_of(
        dim_product=[make_product(1), make_product(2, subcategory="Yo-yos")],
        fact_sales=sales,
    )
    assert [row[3:] for row in rows(discount_response(tables))] == [
        (None, None, None),
        (3.0, 0.0, None),
    ]


def test_every_sale_has_finite_anomaly_score(tables):
    scores = anomaly_scores(tables).toPandas()
    assert sorted(scores.sale_key) == sorted(read_sales_as_pandas(tables).sale_key)
    assert np.isfinite(scores.anomaly_score).all()


def test_detects_injected_anomalies_that_pass_rule_based_checks(spark, sample_dir):
    snapshot = Snapshot(spark, sample_dir)
    # Synthetic anomalies, each affecting 1 in 500 sales: a price entered in cents and a cost ten times too high.
    anomaly_exprs = {
        "unit_price_aud": expr("unit_price_aud * if(sale_key % 500 = 1, 100, 1)"),
        "cost_aud": expr("cost_aud * if(sale_key % 500 = 2, 10, 1)"),
    }
    tables = {name: snapshot[name] for name in snapshot.tables} | {
        "fact_sales": snapshot["fact_sales"].withColumns(anomaly_exprs)
    }
    scores = anomaly_scores(tables).toPandas()
    expected_signal = (scores.sale_key % 500).map({1: "price", 2: "unit_cost"})
    assert (scores.is_suspect & (scores.main_signal == expected_signal))[
        expected_signal.notna()
    ].mean() > 0.9
    assert scores.is_suspect[expected_signal.isna()].mean() < 0.03
