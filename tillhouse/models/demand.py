"""Unit demand models: next-month forecasts per product and demand response to discounts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    struct,
    try_divide,
    try_multiply,
)

from tillhouse.reports.star import aggregate_sales
from tillhouse.schema import Tables
from tillhouse.sources.scratch import checkpoint

ALPHAS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def smoothed_demand(tables: Tables) -> DataFrame:
    """Fit simple exponential smoothing to each product's monthly units, and forecast the next month.

    Each series runs from the product's first sale to the last month with any sales, with its gaps filled with 0.
    """
    period_column = (col("year").cast("bigint") * 2**16 + col("month")).alias("period")
    sales_df = tables["fact_sales"].filter(col("quantity") > 0)
    series_df = checkpoint(
        aggregate_sales(
            tables,
            ["quantity"],
            date=[period_column],
            by=["product_key"],
            sales=sales_df,
        )
        .groupBy("product_key")
        .agg(collect_list(struct("period", "quantity")).alias("sold"))
        .join(tables["dim_product"].select("product_key", "product_id"), "product_key")
    )
    periods = sorted(
        period
        for (period,) in series_df.select(explode("sold.period")).distinct().collect()
    )
    return series_df.select(
        "product_id", _make_smoother(periods, ALPHAS)("sold").alias("fit")
    ).select("product_id", "fit.*")


def _make_smoother(
    periods: list[int], alphas: tuple[float, ...]
) -> Callable[[str], Column]:
    """Build an Arrow UDF that fits exponential smoothing month by month, vectorized across products and alphas."""

    @arrow_udf(
        "month_count int, alpha double, mean_squared_error double, forecast_units double"
    )
    def fit(monthly_sales: pa.Array) -> pa.Array:
        entries = monthly_sales.flatten()
        product_idx = np.arange(len(monthly_sales))
        units = np.zeros((len(periods), len(monthly_sales)))
        month_idx = np.searchsorted(periods, entries.field("period").to_numpy())
        units[
            month_idx, np.repeat(product_idx, monthly_sales.value_lengths().to_numpy())
        ] = entries.field("quantity").to_numpy()

        first_sale_idx = (units > 0).argmax(axis=0)
        alpha_grid = np.array(alphas)
        level = np.tile(units[first_sale_idx, product_idx], (len(alphas), 1))
        squared_errors = np.zeros_like(level)
        for month, observed in enumerate(units):
            error = np.where(month > first_sale_idx, observed - level, 0.0)
            squared_errors += error**2
            level += alpha_grid[:, None] * error

        best_alpha_idx = squared_errors.argmin(axis=0)
        month_count = len(periods) - first_sale_idx
        mean_squared_error = squared_errors[best_alpha_idx, product_idx] / np.maximum(
            month_count - 1, 1
        )
        return pa.StructArray.from_arrays(
            [
                month_count.astype("int32"),
                alpha_grid[best_alpha_idx],
                mean_squared_error,
                level[best_alpha_idx, product_idx],
            ],
            names=["month_count", "alpha", "mean_squared_error", "forecast_units"],
        )

    return fit


def discount_response(tables: Tables) -> DataFrame:
    """Fit an OLS regression of quantity on discount per subcategory; `slope` is extra units per percentage point.

    The fit is null when discount is constant, and `r_squared` is null when quantity is constant. The regression uses
    sums of squares and cross-products, which are exact and can be pre-aggregated per product before the dimension join.
    """
    x = (col("discount_pct") * 100).cast("bigint")
    y = col("quantity").cast("bigint")
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    sums_df = (
        tables["fact_sales"]
        .filter((col("quantity") > 0) & col("discount_pct").between(0, 100))
        .groupBy("product_key")
        .agg(
            count("*").alias("n"),
            *(
                F.sum(term.cast("decimal(28,0)")).alias(name)
                for name, term in terms.items()
            )
        )
        .join(tables["dim_product"], "product_key")
        .groupBy("category", "subcategory")
        .agg(*(F.sum(name).alias(name) for name in ("n", *terms)))
    )
    xx, xy, yy = (_scaled_covariance(*pair) for pair in ("xx", "xy", "yy"))
    slope = try_divide(xy, xx)
    return sums_df.select(
        "category",
        "subcategory",
        col("n").alias("transactions"),
        ((col("y") - slope * col("x")) / col("n")).alias("intercept"),
        (100 * slope).alias("slope"),
        (slope * try_divide(xy, yy)).alias("r_squared"),
    )


def _scaled_covariance(a: str, b: str) -> Column:
    """Return the covariance times n squared, using exact decimal arithmetic unless it overflows 38 digits."""
    exact = try_multiply("n", a + b) - try_multiply(a, b)
    approximate = col(a + b).cast("double") * col("n") - col(a).cast("double") * col(b)
    return coalesce(exact.cast("double"), approximate)
