"""Anomaly scoring of each sale against the baselines for its product and for its store and calendar month."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    log1p,
    signum,
    sqrt,
    struct,
    var_pop,
)

from tillhouse.operators.lookup import lookup
from tillhouse.reports.star import join_sales_to_dimensions
from tillhouse.schema import Tables
from tillhouse.sources.scratch import materialize

ANOMALY_THRESHOLD = 5.0

# Shrinkage weight of the pooled peer variance, as an equivalent number of the group's own sales.
PEER_WEIGHT = 10

# Variance floor, so that small changes in a near-constant signal do not produce extreme scores.
MIN_VARIANCE = 0.05**2

PRODUCT_SIGNALS = {
    "price": "double(unit_price_aud)",
    "quantity": "double(quantity)",
    "unit_cost": "double(cost_aud) / if(quantity = 0, 1, quantity)",
}
STORE_SIGNALS = {
    "discount": "double(discount_pct) / 100",
    "basket": "double(revenue_aud)",
}


def anomaly_scores(tables: Tables) -> DataFrame:
    """Return each sale's five signal deviations, the combined `anomaly_score` and its top contributor, `main_signal`.

    Signals are compared on a log scale. Deviations are leave-one-out z-scores, so an outlier cannot mask itself by
    shifting its own baseline. The variance of a small group is shrunk toward the pooled variance of its category or
    store type. Keys with no matching dimension row are treated as ordinary groups.
    """
    signals = {
        name: expr(value) for name, value in (PRODUCT_SIGNALS | STORE_SIGNALS).items()
    }
    id_columns = ["sale_key", "sale_id", "product_key", "store_key"]
    sales_df = join_sales_to_dimensions(
        tables, date=["month"], store=["store_type"], how="left"
    ).select(
        *id_columns,
        struct("store_key", "store_type", "month").alias("store_month"),
        *(
            (signum(value) * log1p(F.abs(value))).alias(name)
            for name, value in signals.items()
        ),
    )
    categories_df = tables["dim_product"].select(
        "product_key", col("category").alias("peers")
    )
    product_moments_df = _compute_moments(
        sales_df, "product_key", PRODUCT_SIGNALS
    ).join(categories_df, "product_key", "left")
    store_moments_df = _compute_moments(
        sales_df, "store_month", STORE_SIGNALS
    ).withColumn("peers", col("store_month.store_type"))

    scored_df = _with_deviations(
        sales_df, sales_df, store_moments_df, "store_month", STORE_SIGNALS
    )
    scored_df = _with_deviations(
        scored_df, sales_df, product_moments_df, "product_key", PRODUCT_SIGNALS
    )
    deviations = {name: col(f"{name}_deviation") for name in signals}
    max_deviation = greatest(
        *(
            struct(F.abs(value), lit(name).alias("name"))
            for name, value in deviations.items()
        )
    )
    return scored_df.select(
        *id_columns,
        *deviations.values(),
        sqrt(sum(value * value for value in deviations.values())).alias(
            "anomaly_score"
        ),
        max_deviation["name"].alias("main_signal"),
    ).withColumn("is_suspect", col("anomaly_score") > ANOMALY_THRESHOLD)


def _compute_moments(
    sales_df: DataFrame, group_key: str, signals: Collection[str]
) -> DataFrame:
    """Compute the row count and each signal's mean and sum of squared deviations per group."""
    means = [avg(name).alias(f"{name}_mean") for name in signals]
    sums_of_squares = [
        (var_pop(name) * count("*")).alias(f"{name}_squares") for name in signals
    ]
    return sales_df.groupBy(group_key).agg(
        count("*").alias("size"), *means, *sums_of_squares
    )


def _with_deviations(
    sales_df: DataFrame,
    source_df: DataFrame,
    moments_df: DataFrame,
    group_key: str,
    signals: Collection[str],
) -> DataFrame:
    """Add each signal's standardized deviation, using the group moments and the variance pooled by `peers`."""
    groups_df = materialize(moments_df.fillna("", "peers"))
    degrees_of_freedom = greatest(F.sum(col("size") - 1), lit(1))
    pooled_variances = [
        (F.sum(f"{name}_squares") / degrees_of_freedom).alias(f"{name}_peer_variance")
        for name in signals
    ]
    baselines_df = lookup(
        groups_df,
        materialize(groups_df.groupBy("peers").agg(*pooled_variances)),
        "peers",
    )
    deviations = {
        f"{name}_deviation": _standardized_deviation(name) for name in signals
    }
    return (
        lookup(sales_df, baselines_df, group_key, origin=source_df)
        .withColumns(deviations)
        .select(*sales_df.columns, *deviations)
    )


def _standardized_deviation(signal: str) -> Column:
    """Return the leave-one-out residual divided by its standard error, or 0 if the group has no other sales."""
    group_size = col("size")
    residual = col(signal) - col(f"{signal}_mean")
    leave_one_out_factor = group_size / greatest(group_size - 1, lit(1))
    leave_one_out_sse = greatest(
        col(f"{signal}_squares") - leave_one_out_factor * residual * residual, lit(0.0)
    )
    variance = (leave_one_out_sse + PEER_WEIGHT * col(f"{signal}_peer_variance")) / (
        group_size - 2 + PEER_WEIGHT
    )
    return residual * sqrt(leave_one_out_factor / greatest(variance, lit(MIN_VARIANCE)))
