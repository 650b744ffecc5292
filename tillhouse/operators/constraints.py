"""Validation of not-null, maximum length, unique and foreign key constraints, none of which Parquet enforces."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.text import normalise_key
from tillhouse.operators.grouping import estimate_partition_count
from tillhouse.operators.lookup import KeyDistribution
from tillhouse.operators.merge import union_all
from tillhouse.schema import Field, Table, Tables


class ConstraintViolation(ValueError):
    """Raised when rows violate the target table's constraints."""


class RowConstraint(NamedTuple):
    """A row-level constraint. `broken_if` is a SQL predicate that is true for violations and never null."""

    kind: str
    column: str
    broken_if: str


def normalize_stored_id(table: Table) -> Column:
    """Normalize a table's business ID for matching."""
    is_string = table.field(table.business_id).type == "string"
    return normalise_key(table.business_id) if is_string else col(table.business_id)


def build_row_constraints(field_exprs: Mapping[Field, str]) -> list[RowConstraint]:
    """Build not-null and maximum length constraints, given the SQL expression for each field's value."""
    constraints = []
    for field, value_sql in field_exprs.items():
        if field.required:
            constraints.append(
                RowConstraint("not_null", field.name, f"{value_sql} IS NULL")
            )
        if field.max_length is not None:
            exceeds_max_length = f"(length({value_sql}) > {field.max_length}) IS TRUE"
            constraints.append(
                RowConstraint("max_length", field.name, exceeds_max_length)
            )
    return constraints


def find_violating_rows(
    df: DataFrame, constraints: Sequence[RowConstraint]
) -> DataFrame:
    """Return each row once per constraint it violates, adding `constraint` and `column_name` columns."""
    stack_args = ", ".join(
        f"'{kind}', '{column}', {predicate}" for kind, column, predicate in constraints
    )
    return (
        df.filter(" OR ".join(constraint.broken_if for constraint in constraints))
        .selectExpr(
            "*",
            f"stack({len(constraints)}, {stack_args}) AS (`constraint`, column_name, _broken)",
        )
        .filter("_broken")
        .drop("_broken")
    )


def count_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Count rows with a duplicate primary key or business ID. Each check shuffles only its key column."""
    unique_keys = {("primary_key", table.key): col(table.key)}
    if table.business_id not in (None, table.key):
        unique_keys["unique", table.business_id] = normalize_stored_id(table)
    num_partitions = estimate_partition_count(df)
    return union_all(
        KeyDistribution(
            df.select(key_expr.alias("value")).filter("value IS NOT NULL"), "value"
        )
        .repeats(num_partitions)
        .groupBy(lit(kind).alias("constraint"), lit(column).alias("column_name"))
        .agg(F.sum("count").alias("row_count"))
        for (kind, column), key_expr in unique_keys.items()
    )


def violations(df: DataFrame, table: Table, parent_tables: Tables) -> DataFrame:
    """Return the `row_count` for each violated `constraint` and `column_name` of a table."""
    violating_df = find_violating_rows(
        df, build_row_constraints({field: f"`{field.name}`" for field in table.fields})
    )
    row_violations_df = violating_df.groupBy("constraint", "column_name").agg(
        F.count("*").alias("row_count")
    )
    foreign_key_violations = [
        df.filter(col(parent.key).isNotNull())
        .groupBy(parent.key)
        .count()
        .join(parent_tables[parent.name], parent.key, "left_anti")
        .groupBy(
            lit("foreign_key").alias("constraint"), lit(parent.key).alias("column_name")
        )
        .agg(F.sum("count").alias("row_count"))
        for parent in table.parents
    ]
    return union_all(
        [row_violations_df, count_duplicate_keys(df, table), *foreign_key_violations]
    )


def raise_on_violations(violations_df: DataFrame, table: Table) -> None:
    """Raise `ConstraintViolation` if the result of `violations` or `count_duplicate_keys` is not empty."""
    if violation_rows := sorted(violations_df.collect()):
        details = "; ".join(
            f"{count} rows break {constraint} on {column}"
            for constraint, column, count in violation_rows
        )
        raise ConstraintViolation(f"{table.name}: {details}")
