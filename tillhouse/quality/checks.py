"""Define data quality checks and evaluate them against any set of tables.

A table's row-level and foreign key checks share a single pass. A uniqueness check shuffles only its own column.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.logic import any_of
from tillhouse.functions.text import normalise_key
from tillhouse.operators.lookup import mark_orphans
from tillhouse.operators.merge import union_all
from tillhouse.schema import (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SUPPLIER,
    FACT_SALES,
    Table,
    Tables,
)

PASS, FAIL, WARN = "PASS", "FAIL", "WARN"


@dataclass(frozen=True)
class RowRule:
    """A row fails if the SQL predicate is true. A predicate that evaluates to null passes."""

    fail_if: str


@dataclass(frozen=True)
class ForeignKeyRule:
    """A row fails if its foreign key is null or has no match in the parent table."""

    table: Table

    @property
    def fail_if(self) -> str:
        return f"_not_in_{self.table.name}"


@dataclass(frozen=True)
class UniqueRule:
    """Each duplicated value counts as one failure. Null is treated as a value."""

    column: str


@dataclass(frozen=True)
class DateCoverageRule:
    """The row count must equal the days in the table's date range. Excess rows give a negative failure count."""

    column: str


@dataclass(frozen=True)
class Check:
    """A rule applied to a table, with its log metadata. `severity` is the status reported on any failure."""

    number: int
    name: str
    table: Table
    kind: str
    rule: RowRule | ForeignKeyRule | UniqueRule | DateCoverageRule
    severity: str = FAIL


CRITICAL_COLUMNS = (
    "sale_id",
    "date_key",
    "product_key",
    "store_key",
    "revenue_aud",
    "quantity",
)

NULL_IN_CRITICAL_COLUMNS = RowRule(
    " OR ".join(f"{name} IS NULL" for name in CRITICAL_COLUMNS)
)
NEGATIVE_REVENUE = RowRule("revenue_aud < 0")
INVALID_QUANTITY = RowRule("quantity <= 0")
INVALID_DISCOUNT = RowRule("discount_pct NOT BETWEEN 0 AND 100")
NO_MARGIN = RowRule("unit_cost_aud >= unit_price_aud")
INVALID_RELIABILITY = RowRule("reliability_score NOT BETWEEN 0 AND 1")

# The standard suite. Existing logs and dashboards depend on these check names and types.
STANDARD_CHECKS = (
    Check(
        1,
        "NULL check on critical columns",
        FACT_SALES,
        "NULL_CHECK",
        NULL_IN_CRITICAL_COLUMNS,
    ),
    Check(2, "Duplicate sale_id check", FACT_SALES, "DUPLICATE", UniqueRule("sale_id")),
    Check(
        3,
        "Orphan date_key check",
        FACT_SALES,
        "REF_INTEGRITY",
        ForeignKeyRule(DIM_DATE),
    ),
    Check(
        4,
        "Orphan product_key check",
        FACT_SALES,
        "REF_INTEGRITY",
        ForeignKeyRule(DIM_PRODUCT),
    ),
    Check(5, "Negative revenue check", FACT_SALES, "BUSINESS_RULE", NEGATIVE_REVENUE),
    Check(
        6, "Zero/negative quantity check", FACT_SALES, "BUSINESS_RULE", INVALID_QUANTITY
    ),
    Check(7, "Discount % range check", FACT_SALES, "BUSINESS_RULE", INVALID_DISCOUNT),
    Check(
        8, "Cost < Price check", DIM_PRODUCT, "BUSINESS_RULE", NO_MARGIN, severity=WARN
    ),
    Check(
        9,
        "Date dimension completeness",
        DIM_DATE,
        "ROW_COUNT",
        DateCoverageRule("full_date"),
    ),
    Check(
        10,
        "Supplier reliability score range",
        DIM_SUPPLIER,
        "BUSINESS_RULE",
        INVALID_RELIABILITY,
    ),
)
SALES_CHECKS = tuple(check for check in STANDARD_CHECKS if check.table == FACT_SALES)


def evaluate_checks(
    tables: Tables, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Return one row per check with its status and its checked and failed record counts."""
    results = []
    for table in dict.fromkeys(check.table for check in checks):
        if row_checks := _get_row_checks(checks, table):
            result_structs = [
                _build_result_struct(
                    check,
                    count("*"),
                    count_if(expr(check.rule.fail_if)),
                    lit(_describe_rule(check.rule)),
                )
                for check in row_checks
            ]
            results.append(
                _with_orphans_marked(tables, table, row_checks).agg(
                    array(*result_structs).alias("results")
                )
            )
    for check in checks:
        if isinstance(check.rule, UniqueRule):
            results.append(_check_uniqueness(tables[check.table.name], check))
        elif isinstance(check.rule, DateCoverageRule):
            results.append(_check_date_coverage(tables[check.table.name], check))
    return union_all(results).select(inline("results"))


def find_failed_rows(
    tables: Tables, table: Table, checks: Sequence[Check] = STANDARD_CHECKS
) -> DataFrame:
    """Return each failing row once per failed row-level check, tagged with that check's `check_no`."""
    row_checks = _get_row_checks(checks, table)
    conditions = {check.number: expr(check.rule.fail_if) for check in row_checks}
    check_numbers = array(
        *(when(condition, number) for number, condition in conditions.items())
    )
    failed_rows = _with_orphans_marked(tables, table, row_checks).filter(
        any_of(conditions.values())
    )
    return failed_rows.select(
        *tables[table.name].columns, explode(check_numbers).alias("check_no")
    ).dropna(subset="check_no")


def _get_row_checks(checks: Sequence[Check], table: Table) -> list[Check]:
    """Return the row-level checks for `table`, including foreign key checks."""
    return [
        check
        for check in checks
        if check.table == table and isinstance(check.rule, RowRule | ForeignKeyRule)
    ]


def _with_orphans_marked(
    tables: Tables, table: Table, checks: Sequence[Check]
) -> DataFrame:
    """Return the table with the orphan flag column that each foreign key rule's `fail_if` references."""
    df = source_df = tables[table.name]
    for rule in dict.fromkeys(
        check.rule for check in checks if isinstance(check.rule, ForeignKeyRule)
    ):
        df = mark_orphans(
            df, tables[rule.table.name], rule.table.key, rule.fail_if, source_df
        )
    return df


def _describe_rule(rule: RowRule | ForeignKeyRule) -> str:
    if isinstance(rule, ForeignKeyRule):
        return f"Fails where {rule.table.key} has no row in {rule.table.name}"
    return f"Fails where {rule.fail_if}"


def _build_result_struct(
    check: Check, checked_count: Column, failed_count: Column, details: Column
) -> Column:
    return struct(
        lit(check.number).alias("check_no"),
        lit(check.name).alias("check_name"),
        lit(f"{check.table.layer}.{check.table.name}").alias("table_name"),
        lit(check.kind).alias("check_type"),
        when(failed_count == 0, PASS).otherwise(check.severity).alias("status"),
        checked_count.alias("records_checked"),
        failed_count.alias("records_failed"),
        details.alias("details"),
    )


def _check_uniqueness(df: DataFrame, check: Check) -> DataFrame:
    details = lit(f"Counts the values of {check.rule.column} that occur more than once")
    result = _build_result_struct(
        check, zeroifnull(F.sum("count")), count_if(col("count") > 1), details
    )
    return (
        df.groupBy(normalise_key(check.rule.column))
        .count()
        .agg(array(result).alias("results"))
    )


def _check_date_coverage(df: DataFrame, check: Check) -> DataFrame:
    expected_days = (
        datediff(F.max(check.rule.column), F.min(check.rule.column)).cast("bigint") + 1
    )
    details = concat(
        count("*"), lit(" rows cover a span of "), expected_days, lit(" days")
    )
    return df.agg(
        array(
            _build_result_struct(
                check, expected_days, expected_days - count("*"), details
            )
        ).alias("results")
    )
