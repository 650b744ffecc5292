"""Reports on the data quality log, which grows by one row per check per run regardless of warehouse size."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    substring_index,
    trunc,
    when,
    zeroifnull,
)

from tillhouse.functions.money import failure_percent, narrow_percent
from tillhouse.functions.text import normalise_key
from tillhouse.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    timestamp_literal,
)
from tillhouse.quality.checks import FAIL, PASS, WARN

_STATUS_COUNTS = {"pass_count": PASS, "fail_count": FAIL, "warn_count": WARN}
_CHECK_KEYS = ["table_name", "check_name"]


def _has_status(status: str) -> Column:
    return normalise_key("status") == status


def _status_counts() -> list[Column]:
    return [
        count_if(_has_status(status)).alias(name)
        for name, status in _STATUS_COUNTS.items()
    ]


def _sum_or_zero(column_name: str) -> Column:
    return zeroifnull(F.sum(column_name)).alias(column_name)


def latest_results(dq_log: DataFrame) -> DataFrame:
    """Return the log rows with the latest timestamp, along with their failure percentages."""
    return dq_log.filter(
        col("run_datetime") == dq_log.agg(F.max("run_datetime")).scalar()
    ).select(
        "check_name",
        "table_name",
        "check_type",
        "status",
        "records_checked",
        "records_failed",
        failure_percent("records_failed", "records_checked")
        .try_cast("decimal(5,2)")
        .alias("failure_pct"),
        "details",
        "run_datetime",
    )


def run_summary(dq_log: DataFrame) -> DataFrame:
    """Return each run's start time, duration, status counts and failed record count, including incomplete runs."""
    started_at = F.min("run_datetime")
    finished_at = F.max("run_datetime")
    return dq_log.groupBy("run_id").agg(
        substring_index(started_at.cast("string"), ".", 1).alias("started"),
        call_function("div", micros_between(started_at, finished_at), lit(1000)).alias(
            "duration_ms"
        ),
        count("*").alias("check_count"),
        *_status_counts(),
        narrow_percent(count_if(_has_status(PASS)), count("*")).alias("pass_rate_pct"),
        _sum_or_zero("records_failed"),
    )


def recent_summary(dq_log: DataFrame, lookback_seconds: int = 10) -> DataFrame:
    """Count the statuses logged in a lookback window ending at each run's last timestamp.

    `foreign_rows` counts rows from other runs inside the window, and `missed_rows` counts the run's rows outside it.
    To avoid a range join, timestamps are bucketed by the lookback length and each entry is replicated into the next
    bucket. A window's counts are then the difference between two running totals within one bucket.
    """
    lookback_micros = lookback_seconds * MICROS_PER_SECOND
    count_columns = [*_STATUS_COUNTS, "row_count"]
    epoch_micros = micros_between(
        timestamp_literal(datetime(1970, 1, 1)), col("run_datetime")
    ).alias("micros")
    entries = dq_log.groupBy("run_id", "run_datetime", epoch_micros).agg(
        *_status_counts(), count("*").alias("row_count")
    )
    run_window = Window.partitionBy("run_id")
    with_run_stats = entries.withColumns(
        {
            "end": F.max("micros").over(run_window),
            "run_rows": F.sum("row_count").over(run_window),
        }
    )
    rows_before_lookback = when(
        col("micros") < col("end") - lookback_micros, col("row_count")
    ).otherwise(0)
    bucket_id = call_function(
        "div",
        col("micros") - pmod("micros", lit(lookback_micros)),
        lit(lookback_micros),
    )
    bucketed = with_run_stats.withColumn(
        "missed_rows", F.sum(rows_before_lookback).over(run_window)
    ).withColumn("slot", explode(array(bucket_id, bucket_id + 1)))
    bucket_window = Window.partitionBy("slot").orderBy("micros")
    pre_lookback_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, -lookback_micros - 1
    )
    rolling_counts = bucketed.withColumns(
        {
            name: F.sum(name).over(bucket_window)
            - zeroifnull(F.sum(name).over(pre_lookback_window))
            for name in count_columns
        }
    )
    return rolling_counts.filter(
        (col("slot") == bucket_id) & (col("micros") == col("end"))
    ).select(
        "run_id",
        col("run_datetime").alias("finished_at"),
        *_STATUS_COUNTS,
        (col("row_count") - col("run_rows") + col("missed_rows")).alias("foreign_rows"),
        "missed_rows",
    )


def pass_rate(dq_log: DataFrame) -> DataFrame:
    """Return each check's monthly pass rate and failed record count."""
    month_start = trunc(col("run_datetime").cast("date"), "month").alias("month_start")
    pass_count = count_if(_has_status(PASS))
    monthly = dq_log.groupBy(*_CHECK_KEYS, month_start).agg(
        count("*").alias("times_run"),
        pass_count.alias("times_passed"),
        narrow_percent(pass_count, count("*")).alias("pass_rate_pct"),
        _sum_or_zero("records_checked"),
        _sum_or_zero("records_failed"),
    )
    return monthly.withColumn(
        "failure_pct", failure_percent("records_failed", "records_checked")
    )


def failure_streaks(dq_log: DataFrame) -> DataFrame:
    """Group each check's consecutive non-passing runs into incidents, with the time each incident cleared.

    This is a gaps-and-islands grouping: a streak and the pass that ends it share the same count of prior passes. That
    count is computed within each day and offset by earlier daily totals, so no task holds a check's full history.
    """
    is_pass = _has_status(PASS)
    run_at = col("run_datetime")
    day_keys = [*_CHECK_KEYS, "day"]
    entries = dq_log.withColumn("day", run_at.cast("date"))
    passes_before_day = F.sum("passes").over(
        Window.partitionBy(*_CHECK_KEYS).orderBy("day")
    ) - col("passes")
    daily_offsets = (
        entries.groupBy(*day_keys)
        .agg(count_if(is_pass).alias("passes"))
        .select(*day_keys, passes_before_day.alias("carried"))
    )
    prior_passes_in_day = count_if(is_pass).over(
        Window.partitionBy(*day_keys).orderBy(run_at, "log_id")
    ) - is_pass.cast("int")
    return (
        entries.join(daily_offsets, day_keys)
        .withColumn("passes_before", col("carried") + prior_passes_in_day)
        .groupBy(*_CHECK_KEYS, "passes_before")
        .agg(
            min_by("log_id", struct(run_at, "log_id")).alias("first_log_id"),
            F.min(run_at).alias("started_at"),
            F.max(when(~is_pass, run_at)).alias("last_seen_at"),
            count_if(~is_pass).alias("run_count"),
            F.max(when(~is_pass, col("records_failed"))).alias("peak_failed"),
            F.max(when(is_pass, run_at)).alias("cleared_at"),
        )
        .filter(col("run_count") > 0)
        .select(
            "first_log_id",
            *_CHECK_KEYS,
            "started_at",
            "last_seen_at",
            "run_count",
            "peak_failed",
            "cleared_at",
        )
    )
