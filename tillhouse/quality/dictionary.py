"""Data dictionary combining each warehouse column's schema definition with profiling statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline

from tillhouse.operators.merge import union_all
from tillhouse.schema import DQ_LOG, STAR_TABLES, Field, Table, Tables


def data_dictionary(
    tables: Tables, table_definitions: Sequence[Table] = (*STAR_TABLES, DQ_LOG)
) -> DataFrame:
    """Return one row per column with its type, role, constraints, null count and range. Scans each table once."""
    entries = union_all(
        tables[table.name].agg(
            array(*(_build_column_entry(table, field) for field in table.fields)).alias(
                "entries"
            )
        )
        for table in table_definitions
    )
    return entries.select(inline("entries"))


def _build_column_entry(table: Table, field: Field) -> Column:
    return expr(f"""struct(
            '{table.name}' AS table_name,
            '{field.name}' AS column_name,
            '{field.type}' AS data_type,
            '{_get_column_role(table, field)}' AS role,
            {field.required} AS required,
            int({field.max_length or "NULL"}) AS max_length,
            count(*) AS row_count,
            count(*) - count(`{field.name}`) AS null_count,
            string(min(`{field.name}`)) AS min_value,
            string(max(`{field.name}`)) AS max_value
        )""")


def _get_column_role(table: Table, field: Field) -> str:
    roles = {parent.key: "foreign_key" for parent in table.parents}
    roles |= {table.business_id: "business_id", table.key: "primary_key"}
    return roles.get(field.name, "label" if field.is_label else "value")
