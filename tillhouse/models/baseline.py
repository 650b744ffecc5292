"""Seasonal baseline that separates store size from seasonality, allowing for store openings and closures.

A store's expected monthly sales are its total sales, allocated across its trading months in proportion to the month
factors. The factors are fitted so that expected and actual sales match in every month. This maximizes a concave
likelihood, so Newton's method converges in a few iterations, even when stores barely overlap in time and iterative
proportional fitting would need thousands.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    nvl2,
    posexplode,
    struct,
    transform,
    zip_with,
)

from tillhouse.functions.vectors import array_literal, array_sum, month_array_literal
from tillhouse.reports.star import aggregate_sales
from tillhouse.schema import Tables
from tillhouse.sources.scratch import checkpoint

# Newton's method converges quadratically, so a final step of this size leaves an error of about 1e-10.
TOLERANCE = 1e-5
MAX_ITERATIONS = 200


def seasonal_baseline(tables: Tables) -> DataFrame:
    """Return actual and expected transaction counts, and their ratio, per store and month."""
    transactions_by_month = map_from_entries(
        collect_list(struct(struct("year", "month"), "transactions"))
    )
    stores_df = checkpoint(
        aggregate_sales(tables, [], date=["year", "month"], store=["store_id"])
        .groupBy("store_id")
        .agg(transactions_by_month.alias("sales"), F.sum("transactions").alias("total"))
    )
    monthly_stats = sorted(
        stores_df.select(explode("sales"))
        .groupBy("key")
        .agg(F.sum("value"), avg("value"))
        .collect()
    )
    months = month_array_literal(month for month, _, _ in monthly_stats)
    series_df = stores_df.withColumn(
        "sales", transform(months, lambda month: col("sales")[month])
    )
    factors = _fit_month_factors(
        series_df,
        actual=np.array([row[1] for row in monthly_stats]),
        guess=np.array([row[2] for row in monthly_stats]),
    )

    month = months[col("index")]
    transactions = col("sales")[col("index")]
    return _compute_expected_sales(series_df, factors).select(
        "store_id",
        month["year"].alias("year"),
        month["month"].alias("month"),
        transactions.alias("transactions"),
        col("expected").alias("expected_transactions"),
        (transactions / col("expected")).alias("performance_ratio"),
    )


def _compute_expected_sales(series_df: DataFrame, factors: np.ndarray) -> DataFrame:
    """Return one row per store and trading month `index`, with `expected` sales and the store's month `weights`."""
    weights = zip_with(
        "sales",
        array_literal(factors.tolist(), "double"),
        lambda sales, factor: nvl2(sales, factor, lit(0.0)),
    )
    return (
        series_df.withColumn("weights", weights)
        .withColumn("all_weight", array_sum("weights"))
        .select("*", posexplode("weights").alias("index", "weight"))
        .filter(col("weight") > 0)
        .withColumn("expected", col("total") * col("weight") / col("all_weight"))
    )


def _fit_month_factors(
    series_df: DataFrame, actual: np.ndarray, guess: np.ndarray
) -> np.ndarray:
    """Fit the month factors. Each iteration sums a month-by-month matrix across stores; its row sums are `expected`."""
    if guess.size == 0:
        return guess
    matrix_row_agg = Summarizer.sum(
        array_to_vector(col("weights")), col("expected") / col("all_weight")
    )
    factors = guess
    for _ in range(MAX_ITERATIONS):
        matrix_rows = dict(
            _compute_expected_sales(series_df, factors)
            .groupBy("index")
            .agg(matrix_row_agg)
            .collect()
        )
        overlap_matrix = np.array(
            [matrix_rows[index].toArray() for index in range(len(actual))]
        )
        expected = overlap_matrix.sum(axis=1)
        # The factors are only identified up to scale, so add a small ridge term to make the matrix non-singular.
        step = np.linalg.solve(
            np.diag(expected * (1 + 1e-10)) - overlap_matrix, actual - expected
        )
        step_size = np.ptp(step)
        if step_size < TOLERANCE:
            return factors * np.exp(step)
        # Damp large steps so that the likelihood increases on every iteration.
        factors = factors * np.exp(step * np.log1p(step_size) / step_size)
    raise ArithmeticError(
        f"The month factors did not converge in {MAX_ITERATIONS} passes."
    )
