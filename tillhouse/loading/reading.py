"""Parsing and validation of raw text columns in staging tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, upper

from tillhouse.functions.text import parse_column, parse_column_sql
from tillhouse.operators.constraints import RowConstraint, build_row_constraints
from tillhouse.schema import ARRIVED_AT, Feed, Field


def parse_staged_value(feed: Feed, column_name: str) -> Column:
    """Parse a staged column to its warehouse type. Blank or unparseable values become null."""
    field = feed.field(column_name)
    return parse_column(field.name, field.type)


def normalize_staged_id(feed: Feed, column_name: str | None = None) -> Column:
    """Normalize `column_name` (default: the business ID) for matching. Blank or unparseable values become null."""
    field = feed.field(column_name or feed.target.business_id)
    value = parse_column(field.name, field.type)
    return upper(value) if field.type == "string" else value


def get_staged_constraints(feed: Feed) -> list[RowConstraint]:
    """Return the target's constraints for staged rows. Lookup-only IDs have none, and booleans always parse."""
    constrained_fields = [
        field
        for field in feed.fields
        if field.stored_name in feed.target.columns and field.type != "boolean"
    ]
    return build_row_constraints(
        {
            field: parse_column_sql(field.name, field.type)
            for field in constrained_fields
        }
    )


def is_valid(feed: Feed) -> Column:
    """Return whether every required column parses and no string exceeds its maximum length."""
    return ~expr(
        " OR ".join(constraint.broken_if for constraint in get_staged_constraints(feed))
    )


def cast_to_warehouse_schema(staged_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast and rename the feed's columns to the warehouse schema, passing other columns through unchanged."""
    replaced_columns = {*feed.columns, *(field.stored_name for field in feed.fields)}
    cast_exprs = [
        f"{parse_column_sql(field.name, field.type)} AS {field.stored_name}"
        for field in feed.fields
    ]
    return staged_df.selectExpr(
        *cast_exprs,
        *(f"`{name}`" for name in staged_df.columns if name not in replaced_columns),
    )


def cast_to_staging_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Serialize typed rows to staging strings that parse back to the same values."""

    def to_string_expr(field: Field) -> str:
        value_sql = (
            f"if({field.stored_name}, 'Y', 'N')"
            if field.type == "boolean"
            else f"string({field.stored_name})"
        )
        return f"{value_sql} AS `{field.name}`"

    return df.selectExpr(*map(to_string_expr, feed.fields), ARRIVED_AT)


def latest_first_order(feed: Feed) -> list[Column]:
    """Return sort expressions for the feed's arrival order, descending."""
    return [desc(name) for name in feed.arrival_order]
