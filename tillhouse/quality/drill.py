"""Verify that the quality checks detect bad data by injecting known faults into a copy of the warehouse."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat, desc, expr, lit, row_number

from tillhouse.operators.merge import union_all
from tillhouse.operators.numbering import get_max_key
from tillhouse.quality.checks import STANDARD_CHECKS, Check, evaluate_checks
from tillhouse.quality.history import latest_results
from tillhouse.quality.suite import run_checks
from tillhouse.schema import DQ_LOG, FACT_SALES, Table
from tillhouse.sources.warehouse import Version


@dataclass(frozen=True)
class Fault:
    """Copies of the `count` rows with the lowest keys, with IDs starting at `prefix`1 and per-column SQL `overrides`."""

    prefix: str
    count: int
    overrides: Mapping[str, str]


# One fault for each of the three business rules on sales.
STANDARD_FAULTS = (
    Fault("BAD", 50, {"revenue_aud": "-revenue_aud"}),
    Fault("ZQT", 30, {"quantity": "0"}),
    Fault("DSC", 20, {"discount_pct": "150"}),
)


def build_faulty_rows(
    df: DataFrame, table: Table, faults: Sequence[Fault]
) -> DataFrame:
    """Build the rows to inject for `faults`, with new keys. Columns without an override are copied unchanged."""
    source_rows = df.orderBy(table.key).limit(max(fault.count for fault in faults))
    numbered = source_rows.withColumn(
        "nth", row_number().over(Window.orderBy(table.key))
    )
    faulty_dfs = []
    next_key = get_max_key(df, table.key) + col("nth")
    for fault in faults:
        overrides = {
            name: expr(expression).cast(table.field(name).type)
            for name, expression in fault.overrides.items()
        }
        key_columns = {
            table.key: next_key,
            table.business_id: concat(lit(fault.prefix), "nth"),
        }
        faulty_dfs.append(
            numbered.filter(col("nth") <= fault.count).withColumns(
                overrides | key_columns
            )
        )
        next_key += fault.count
    return union_all(faulty_dfs).select(table.columns)


def run_fault_injection(
    tables: Version,
    faults: Sequence[Fault] = STANDARD_FAULTS,
    checks: Sequence[Check] = STANDARD_CHECKS,
) -> DataFrame:
    """Return each check's logged result after injection, with its baseline failure count. `tables` is not modified."""
    baseline = evaluate_checks(tables, checks).select(
        "check_name", col("records_failed").alias("failed_before")
    )
    working_copy = tables.working_copy()
    with working_copy.step() as step:
        step.append(
            FACT_SALES, build_faulty_rows(step[FACT_SALES.name], FACT_SALES, faults)
        )
    run_checks(working_copy, checks)
    return (
        latest_results(working_copy[DQ_LOG.name])
        .join(baseline, "check_name")
        .select(
            "check_name",
            "status",
            "records_checked",
            "records_failed",
            "failed_before",
            "failure_pct",
        )
        .orderBy(desc("status"), "check_name")
    )
