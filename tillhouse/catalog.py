"""Registry of queries by name. Each takes a SparkSession and a snapshot directory, and returns a DataFrame."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from tillhouse.loading import queries as loading
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (plans, loading, quality, reports, streaming, models)
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
