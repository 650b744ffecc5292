"""Entry points that run the models on a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import anomalies, baseline, demand, forecast, segments
from tillhouse.sources.snapshot import Snapshot


def store_seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected transaction count per store and month, given store size and seasonality."""
    return baseline.seasonal_baseline(Snapshot(spark, data_dir))


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by category mix."""
    return segments.store_segments(Snapshot(spark, data_dir))


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the monthly category revenue forecast on the latest twelve months."""
    return forecast.backtest(Snapshot(spark, data_dir))


def product_demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's unit demand for every product with sales, for use in replenishment."""
    return demand.smoothed_demand(Snapshot(spark, data_dir))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the additional units sold per percentage point of discount in each subcategory."""
    return demand.discount_response(Snapshot(spark, data_dir))


def sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each sale relative to its product and store."""
    return anomalies.anomaly_scores(Snapshot(spark, data_dir))
