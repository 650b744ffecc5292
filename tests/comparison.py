"""Helpers for comparing DataFrames with expected rows and with each query's reference SQL."""

from collections import Counter
from collections.abc import Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.crosscheck import statement

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first. Decimals are cast to strings to keep expected values short."""
    frame = frame.select(*columns) if columns else frame
    decimal_casts = {
        name: frame[name].cast("string")
        for name, dtype in frame.dtypes
        if dtype.startswith("decimal")
    }
    records = map(tuple, frame.withColumns(decimal_casts).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for path in Path(folder.removeprefix("file:")).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(
    frame: DataFrame, name: str, folder: str, unstated: Sequence[str] = ()
) -> None:
    """Assert that schema and rows match the reference SQL. Ignore column order if the SQL omits `unstated` columns."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(statement(name))
        types = [str(dtype).lower() for dtype in expected.types]
        if unstated:
            assert sorted(frame.columns) == sorted([*expected.columns, *unstated])
            frame = frame.select(expected.columns)
        assert frame.dtypes == [
            (column, _SPARK_TYPES.get(dtype, dtype))
            for column, dtype in zip(expected.columns, types)
        ]
        expected_rows = Counter(expected.fetchall())
        actual_rows = Counter(map(tuple, frame.collect()))
    missing, unexpected = (
        sorted(diff.elements(), key=repr)[:3]
        for diff in (expected_rows - actual_rows, actual_rows - expected_rows)
    )
    assert missing == unexpected == [], folder


def get_final_plan(frame: DataFrame) -> str:
    """Run a query and return the final physical plan chosen by adaptive query execution (AQE)."""
    frame.collect()
    with redirect_stdout(StringIO()) as output:
        frame.explain()
    return output.getvalue().partition("\n+- == Initial Plan ==")[0]
