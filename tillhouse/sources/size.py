"""Check whether a DataFrame is small enough to broadcast without scanning it."""

from pyspark.sql import DataFrame, SparkSession


def get_source_bytes(df: DataFrame) -> int:
    """Return the total input size of `df` in bytes. Unlike the planner's estimate, this ignores filter selectivity."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within the broadcast threshold."""
    return get_source_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def single_partition_if_small(df: DataFrame, threshold_ratio: float = 1.0) -> DataFrame:
    """Coalesce `df` to one partition if its input size is at most `threshold_ratio` times the broadcast threshold.

    Aggregations and windows over a single partition avoid a shuffle, which would dominate the cost on small inputs.
    """
    return (
        df.coalesce(1)
        if get_source_bytes(df)
        <= threshold_ratio * get_broadcast_threshold(df.sparkSession)
        else df
    )
