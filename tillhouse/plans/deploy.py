"""Warehouse deployment, full rebuilds and table row counts."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.functions.money import MONEY_TYPE
from tillhouse.operators.merge import union_all
from tillhouse.plans.transform import load_all
from tillhouse.schema import (
    DQ_LOG,
    FACT_SALES,
    LAYERS,
    STAGING_TABLES,
    STAR_TABLES,
    TABLES,
    Tables,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse


def deploy(warehouse: Warehouse, reset: bool = False) -> None:
    """Create the layers and the eleven tables if they don't exist. With `reset`, drop all existing tables first."""
    for layer in LAYERS:
        warehouse.files.make_folder(f"{warehouse.root}/{layer}")
    with warehouse.step() as step:
        if reset:
            step.tables.clear()
            step.marks.clear()
        for table in TABLES.values():
            if table.name not in step:
                step.create(table)


def rebuild(warehouse: Warehouse, staging: Tables) -> DataFrame:
    """Reset the warehouse, run a full load from five staging tables and return each table's row count and key range."""
    deploy(warehouse, reset=True)
    with warehouse.step() as step:
        write_tasks = [
            partial(step.replace, table, staging[table.name].select(table.columns))
            for table in STAGING_TABLES
        ]
        run_concurrently(warehouse.spark, write_tasks)
    load_all(warehouse)
    current_tables = warehouse.current()
    return union_all(
        current_tables[table.name].agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(table.key).alias("min_key"),
            F.max(table.key).alias("max_key"),
            (F.sum("revenue_aud") if table == FACT_SALES else lit(None))
            .cast(MONEY_TYPE)
            .alias("revenue_aud"),
        )
        for table in (*STAR_TABLES, DQ_LOG)
    )


def row_counts(tables: Tables, table_names: Iterable[str] = TABLES) -> DataFrame:
    """Return the row count of each table."""
    row_count = count("*").alias("row_count")
    return union_all(
        tables[name].agg(lit(name).alias("table_name"), row_count)
        for name in table_names
    )
