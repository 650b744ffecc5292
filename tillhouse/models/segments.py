"""K-means clustering of stores by category mix.

K-means is implemented here because MLlib's results depend on partitioning and may include empty clusters. This version
samples initial centroids by hash and computes means with decimal arithmetic, so the segments are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    explode,
    lit,
    log,
    map_from_entries,
    map_keys,
    min_by,
    pmod,
    sqrt,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.vectors import array_literal, squared_distance
from tillhouse.reports.star import aggregate_sales
from tillhouse.schema import Tables
from tillhouse.sources.scratch import checkpoint

MAX_ITERATIONS = 1_000

# Squared distances below this threshold are treated as floating-point error.
SQUARED_DISTANCE_TOLERANCE = 1e-24

Centroids = list[list[float]]


def store_segments(tables: Tables, segments: int = 4) -> DataFrame:
    """Return the segment and distance to its centroid for each store with sales.

    Segments are numbered by their lowest store key. Fewer are returned only if there are too few distinct profiles.
    """
    profiles_df = _profiles(tables)
    centroids: Centroids = []
    for _ in range(MAX_ITERATIONS):
        while len(centroids) < segments and (
            new_centroid := _sample_initial_centroid(profiles_df, centroids)
        ):
            centroids.append(new_centroid)
        previous_centroids = centroids
        centroids = _compute_centroids(profiles_df, centroids)
        if centroids == previous_centroids:
            return _assign_nearest_centroid(profiles_df, centroids).select(
                "store_id",
                "transactions",
                "segment",
                sqrt(array_min("distances")).alias("distance"),
            )
    raise ArithmeticError(f"The segments did not settle in {MAX_ITERATIONS} passes.")


def _profiles(tables: Tables) -> DataFrame:
    """Build each store's `profile`, a feature vector of the share of its transactions in each category."""
    counts_df = aggregate_sales(
        tables, [], store=["store_id"], product=["category"], by=["store_key"]
    )
    stores_df = checkpoint(
        counts_df.groupBy("store_key", "store_id").agg(
            F.sum("transactions").alias("transactions"),
            map_from_entries(collect_list(struct("category", "transactions"))).alias(
                "sales"
            ),
        )
    )
    categories = sorted(
        category
        for (category,) in stores_df.select(explode(map_keys("sales")))
        .distinct()
        .collect()
    )
    category_shares = transform(
        array_literal(categories, "string"),
        lambda category: zeroifnull(col("sales")[category]) / col("transactions"),
    )
    return stores_df.withColumn("profile", category_shares)


def _squared_distances(centroids: Centroids) -> Column:
    return transform(
        array_literal(centroids, "array<double>"),
        lambda centroid: squared_distance("profile", centroid),
    )


def _assign_nearest_centroid(profiles_df: DataFrame, centroids: Centroids) -> DataFrame:
    nearest_segment = array_position("distances", array_min("distances")).cast("int")
    return profiles_df.withColumn(
        "distances", _squared_distances(centroids)
    ).withColumn("segment", nearest_segment)


def _sample_initial_centroid(
    profiles_df: DataFrame, centroids: Centroids
) -> list[float] | None:
    """Sample a profile with probability proportional to its squared distance from the nearest centroid (k-means++)."""
    weight = array_min(_squared_distances(centroids)) if centroids else lit(1.0)
    uniform = (
        pmod(xxhash64("store_key", lit(len(centroids))), lit(2**52)) + 0.5
    ) / 2**52
    sampling_key = struct(-log(uniform) / weight, "store_key")
    return (
        profiles_df.filter(weight > SQUARED_DISTANCE_TOLERANCE)
        .agg(min_by("profile", sampling_key))
        .first()[0]
    )


def _compute_centroids(profiles_df: DataFrame, centroids: Centroids) -> Centroids:
    """Recompute each centroid as the mean profile of its cluster, ordered by the cluster's lowest store key."""
    if not centroids:
        return []
    mean_profile = array(
        *(
            avg(col("profile")[i].cast("decimal(20,18)"))
            for i in range(len(centroids[0]))
        )
    )
    clusters_df = (
        _assign_nearest_centroid(profiles_df, centroids)
        .groupBy("segment")
        .agg(F.min("store_key"), mean_profile.cast("array<double>"))
    )
    return [
        centroid
        for _, _, centroid in sorted(
            clusters_df.collect(), key=lambda cluster: cluster[1]
        )
    ]
