"""Run data quality checks on a warehouse and log the results."""

import logging
from collections import Counter
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import now
from tillhouse.quality.checks import (
    FAIL,
    PASS,
    STANDARD_CHECKS,
    WARN,
    Check,
    evaluate_checks,
)
from tillhouse.schema import DQ_LOG
from tillhouse.session import create_literal_dataframe, run_concurrently
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_checks(
    warehouse: Warehouse,
    checks: Sequence[Check] = STANDARD_CHECKS,
    at: datetime | None = None,
) -> DataFrame:
    """Evaluate the checks, append one row per check to `dq_log`, and return the results. Failed checks do not raise.

    The rows share a new run ID and a single timestamp. Timestamps are strictly increasing across runs, even under
    clock skew, so the latest results always belong to exactly one run.
    """
    spark = warehouse.spark
    with warehouse.step() as step:
        results_df = evaluate_checks(step, checks)
        log_max_df = step[DQ_LOG.name].agg(
            F.max("log_id"), F.max("run_id"), F.max("run_datetime")
        )
        results, [(last_log_id, last_run_id, last_run_at)] = run_concurrently(
            spark, [results_df.collect, log_max_df.collect]
        )
        results.sort(key=lambda result: result.check_no)
        run_id = (last_run_id or 0) + 1
        at = max(
            at or now(spark), (last_run_at or datetime.min) + timedelta(microseconds=1)
        )
        entries = [
            (log_id, run_id, *(result[name] for name in DQ_LOG.columns[2:-1]), at)
            for log_id, result in enumerate(results, start=(last_log_id or 0) + 1)
        ]
        step.append(
            DQ_LOG, create_literal_dataframe(spark, entries, DQ_LOG.ddl).coalesce(1)
        )
    status_counts = Counter(result.status for result in results)
    log.info(
        "Quality run %d: %d PASS, %d FAIL, %d WARN",
        run_id,
        status_counts[PASS],
        status_counts[FAIL],
        status_counts[WARN],
    )
    return create_literal_dataframe(spark, results, results_df.schema)
