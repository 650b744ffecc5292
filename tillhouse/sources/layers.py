"""A warehouse's tables by name in SQL, such as `dw.fact_sales`.

Each name is a view in the session's catalog over the table's current folders. The catalog notes which warehouse it
shows, and every step of that warehouse points the views of the tables it changed at their new folders.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tillhouse.functions.money import percent_sql
from tillhouse.schema import (
    DIM_PRODUCT,
    DQ_LOG,
    FEEDS,
    LAYERS,
    STAGING,
    STAR_TABLES,
    WAREHOUSE,
    Table,
)
from tillhouse.sources.filesystem import build_glob_patterns

FolderResolver = Callable[[str], Sequence[str]]

# Staging views are named after their target tables.
SQL_NAMES = {
    **{f"{STAGING}.{feed.target.name}": feed.staging for feed in FEEDS},
    **{f"{WAREHOUSE}.{table.name}": table for table in (*STAR_TABLES, DQ_LOG)},
}


def register_table_views(
    spark: SparkSession, root: str, get_folders: FolderResolver
) -> None:
    """Create any missing layer schemas and register views that track the warehouse at `root`."""
    for layer in LAYERS:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
    spark.sql(f"COMMENT ON SCHEMA {WAREHOUSE} IS :root", {"root": root})
    for view_name, table in SQL_NAMES.items():
        _create_or_replace_view(spark, view_name, table, get_folders(table.name))


def refresh_table_views(
    spark: SparkSession,
    root: str,
    get_old_folders: FolderResolver,
    get_new_folders: FolderResolver,
) -> None:
    """Refresh the views of changed tables if the warehouse at `root` is the one registered in the catalog."""
    stale_views = {
        view_name: table
        for view_name, table in SQL_NAMES.items()
        if get_old_folders(table.name) != get_new_folders(table.name)
    }
    if (
        stale_views
        and spark.catalog.databaseExists(WAREHOUSE)
        and spark.catalog.getDatabase(WAREHOUSE).description == root
    ):
        for view_name, table in stale_views.items():
            _create_or_replace_view(
                spark, view_name, table, get_new_folders(table.name)
            )


def _create_or_replace_view(
    spark: SparkSession, view_name: str, table: Table, folders: Sequence[str]
) -> None:
    typed_nulls = ", ".join(
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    paths = (pattern.replace("`", "``") for pattern in build_glob_patterns(folders))
    subqueries = [
        f"SELECT {typed_nulls} WHERE false",
        *(f"SELECT {', '.join(table.columns)} FROM parquet.`{p}`" for p in paths),
    ]
    columns = table.columns
    if table == DIM_PRODUCT:
        margin_expr = percent_sql("unit_price_aud - unit_cost_aud", "unit_price_aud")
        columns.insert(
            columns.index("unit_price_aud") + 1,
            f"try_cast({margin_expr} AS decimal(5,2)) AS margin_pct",
        )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT {', '.join(columns)} FROM ({' UNION ALL '.join(subqueries)})"
    )
