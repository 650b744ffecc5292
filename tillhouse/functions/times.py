"""Date and `timestamp_ntz` helpers. Only `now` depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, dayofmonth, format_string, lit, month, when, year

MICROS_PER_SECOND = 1_000_000
FINANCIAL_YEAR_FIRST_MONTH = 7


def now(spark: SparkSession) -> datetime:
    """Return the current time in the session time zone. Called once per run so all its rows share one timestamp."""
    return spark.sql("VALUES (localtimestamp())").first()[0]


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`. The timestamps have no time zone, so DST is ignored."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return (
        year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
    ).cast("bigint")


def month_index(year_col: str = "year", month_col: str = "month") -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return col(year_col).cast("int") * 12 + col(month_col)


def format_year_month(year_col: str = "year", month_col: str = "month") -> Column:
    """Format a year and month as YYYY-MM, or `undated` if the year is null."""
    return when(
        col(year_col).isNotNull(), format_string("%04d-%02d", year_col, month_col)
    ).otherwise("undated")


def financial_year_start(date_col: Column | str) -> Column:
    """Return the calendar year in which the date's financial year starts."""
    return year(date_col) - (month(date_col) < FINANCIAL_YEAR_FIRST_MONTH).cast("int")
