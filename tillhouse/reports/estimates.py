"""Approximate aggregates and samples that use fixed memory instead of shuffling or sorting every sale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tillhouse.operators.lookup import lookup
from tillhouse.reports.star import explode_by_grain, join_sales_to_dimensions
from tillhouse.schema import Tables
from tillhouse.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# The maximum rank error of a quantile is the row count divided by this value.
QUANTILE_ACCURACY = 2_000

# A frequent-items sketch of this size has a count error of at most 0.05% of the rows.
TRACKED_ITEMS = 6_000
SKETCH_GROUPS = 256

SAMPLE_BUCKETS = 2**16


def products_sold(tables: Tables) -> DataFrame:
    """Estimate the number of distinct products sold per store, per state and overall, by financial year.

    One HyperLogLog sketch is built per store and year, then merged for the coarser grains.
    """
    store_sketches = (
        join_sales_to_dimensions(
            tables, date=["financial_year"], store=["store_id", "state"]
        )
        .groupBy("financial_year", "store_id", "state")
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg("product_key", HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    return (
        store_sketches.select(
            "*", explode_by_grain({"store": "store_id", "state": "state"})
        )
        .groupBy("financial_year", "grain", "member")
        .agg(
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("products_sold"),
        )
    )


def basket_quantiles(tables: Tables) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of revenue per sale by financial year, category and channel."""
    quantiles = percentile_approx("revenue_aud", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        join_sales_to_dimensions(tables, date=["financial_year"], product=["category"])
        .groupBy("financial_year", "category", "channel")
        .agg(
            count("*").alias("transactions"),
            F.min("revenue_aud").alias("min_revenue"),
            *(
                quantiles[index].alias(f"{name}_revenue")
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
            F.max("revenue_aud").alias("max_revenue"),
        )
    )


def frequent_products(sales: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the products estimated to appear in at least `min_share` of a channel's sales.

    The sketches are merged in two stages, so that no task receives one from every input partition.
    """
    estimated_counts = (
        sales.withColumn("group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("channel", "group")
        .agg(
            count("*").alias("sales"),
            expr(f"approx_top_k_accumulate(product_key, {TRACKED_ITEMS}) AS sketch"),
        )
        .groupBy("channel")
        .agg(
            F.sum("sales").alias("channel_sales"),
            expr(f"approx_top_k_combine(sketch, {TRACKED_ITEMS}) AS sketch"),
        )
        .selectExpr(
            "channel",
            "channel_sales",
            f"inline(approx_top_k_estimate(sketch, {TRACKED_ITEMS}))",
        )
    )
    return estimated_counts.filter(
        col("count") >= min_share * col("channel_sales")
    ).select(
        "channel",
        col("item").alias("product_key"),
        col("count").alias("estimated_sales"),
        "channel_sales",
    )


def audit_sample(sales: DataFrame, one_in_n: int = 100, seed: int = 0) -> DataFrame:
    """Return a stratified sample of exactly 1 / `one_in_n` of each store's sales, rounded up, by lowest key hash.

    A histogram of the hashes gives each store's cutoff bucket, so roughly only the sampled rows are shuffled, and
    they are ranked per bucket rather than per store. Hashes beyond twice the sampling fraction share one overflow
    bucket, which keeps the histogram small; only small stores ever sample from it.
    """
    sale_hash = xxhash64(lit(seed), "sale_key")
    bucket = least(
        pmod(sale_hash, lit(SAMPLE_BUCKETS)), lit(2 * SAMPLE_BUCKETS // one_in_n)
    )
    bucketed = sales.select(
        "sale_key",
        "sale_id",
        "store_key",
        "date_key",
        "revenue_aud",
        bucket.alias("bucket"),
    )
    store_window = Window.partitionBy("store_key")
    histogram = (
        bucketed.groupBy("store_key", "bucket")
        .count()
        .withColumn("through", F.sum("count").over(store_window.orderBy("bucket")))
        .withColumn("stratum_size", F.sum("count").over(store_window))
        .withColumn(
            "sample_size", expr(f"(stratum_size + {one_in_n - 1}) div {one_in_n}")
        )
        .withColumn(
            "still_needed", col("sample_size") - (col("through") - col("count"))
        )
    )
    cutoffs = histogram.filter(col("still_needed").between(1, col("count"))).select(
        "store_key",
        col("bucket").alias("last_bucket"),
        "still_needed",
        "stratum_size",
        "sample_size",
    )
    bucket_window = Window.partitionBy("store_key", "bucket").orderBy(
        sale_hash, "sale_key"
    )
    return (
        lookup(bucketed, materialize(cutoffs), "store_key")
        .filter(col("bucket") <= col("last_bucket"))
        .withColumn("nth", row_number().over(bucket_window))
        .filter(
            (col("bucket") < col("last_bucket")) | (col("nth") <= col("still_needed"))
        )
        .select(*bucketed.columns[:-1], "stratum_size", "sample_size")
    )
