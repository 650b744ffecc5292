"""Normalise strings for comparison and parse staged strings into typed values.

Spark's casts accept formats that feeds do not allow (`1e2` as a decimal, `2024-01` as a date), so each value's format
is validated before casting. Nothing here depends on the session's ANSI mode.

The parsing rules are SQL strings because they are applied to dozens of columns. A string reaches the JVM in one
Py4J call, whereas building the equivalent `Column` takes hundreds.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, format_string, raise_error, rtrim, upper, when

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_TYPE_PATTERNS = {
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def normalise_key(column: Column | str) -> Column:
    """Normalise an ID or label for comparison by uppercasing it and trimming trailing spaces."""
    return upper(rtrim(column))


def parse_column_sql(col_name: str, sql_type: str = "string") -> str:
    """Return a SQL expression that parses a string column as `sql_type`.

    Trailing spaces are trimmed, and blank, malformed and overflowing values become null. Booleans are never null:
    Y or y is true and anything else is false.
    """
    if sql_type == "string":
        return f"if(rtrim(`{col_name}`) <> '', rtrim(`{col_name}`), NULL)"
    if sql_type == "boolean":
        return f"(upper(rtrim(`{col_name}`)) <=> 'Y')"
    pattern = _TYPE_PATTERNS[sql_type.partition("(")[0]]
    return rf"if(`{col_name}` RLIKE r'\A *{pattern} *\z', try_cast(`{col_name}` AS {sql_type}), NULL)"


def is_unparseable_sql(col_name: str, sql_type: str) -> str:
    """Return a SQL predicate for non-blank values that cannot be parsed as `sql_type`. Booleans must be Y or N."""
    if sql_type == "boolean":
        return f"(upper(rtrim(`{col_name}`)) NOT IN ('Y', 'N', '')) IS TRUE"
    return f"({parse_column_sql(col_name)} IS NOT NULL AND {parse_column_sql(col_name, sql_type)} IS NULL)"


def parse_column(
    col_name: str, sql_type: str = "string", strict: bool = False
) -> Column:
    """Parse a string column using `parse_column_sql`. If `strict`, an unparseable value fails the query."""
    parsed = expr(parse_column_sql(col_name, sql_type))
    if not strict:
        return parsed
    error = raise_error(
        format_string(f"Cannot read {col_name} as {sql_type}: %s", col_name)
    )
    return when(expr(is_unparseable_sql(col_name, sql_type)), error).otherwise(parsed)
