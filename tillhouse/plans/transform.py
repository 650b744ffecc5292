"""Load the four dimensions and the sales fact table from staging into the star schema."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.functions.times import now
from tillhouse.loading.batch import LoadResult, is_loaded, load_staged
from tillhouse.operators.merge import union_all
from tillhouse.schema import DIMENSION_FEEDS, SALES_FEED, STAR_TABLES, Feed, Tables
from tillhouse.session import create_literal_dataframe, run_concurrently
from tillhouse.sources.size import single_partition_if_small
from tillhouse.sources.warehouse import Transaction, Warehouse

_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, staged_rows bigint, inserted bigint, updated bigint, skipped bigint, "
    "rows_after bigint"
)


def load_feeds(
    step: Transaction,
    feeds: Sequence[Feed],
    loaded_at: datetime,
    staging: Tables | None = None,
    lineage: bool = False,
) -> list[LoadResult]:
    """Load independent feeds concurrently. See `load_staged`."""
    return run_concurrently(
        step.spark,
        [
            partial(load_staged, step, feed, loaded_at, staging, lineage)
            for feed in feeds
        ],
    )


def load_all(
    warehouse: Warehouse,
    loaded_at: datetime | None = None,
    resume: bool = False,
    lineage: bool = False,
) -> list[LoadResult]:
    """Load the four dimensions in one transaction, then the sales in another.

    An interrupted run is safe to retry: committed keys are stable and no sale is loaded twice. With `resume`, loads
    that already completed for the current staging tables are skipped. With `lineage`, one row per staged record is
    appended to the lineage table; the records must have been staged from a delivery.
    """
    loaded_at = loaded_at or now(warehouse.spark)
    results: list[LoadResult] = []
    for feeds in (DIMENSION_FEEDS, [SALES_FEED]):
        with warehouse.step() as step:
            pending_feeds = [
                feed for feed in feeds if not (resume and is_loaded(step, feed))
            ]
            results += load_feeds(step, pending_feeds, loaded_at, lineage=lineage)
    return results


def transform(
    warehouse: Warehouse,
    loaded_at: datetime | None = None,
    resume: bool = False,
    lineage: bool = False,
) -> DataFrame:
    """Run `load_all` and return each load's metrics with its target table's row counts before and after."""
    versions = {"before": warehouse.current()}
    results = load_all(warehouse, loaded_at, resume, lineage)
    versions["after"] = warehouse.current()
    counts_df = union_all(
        single_partition_if_small(tables[table.name]).agg(
            lit(table.name).alias("name"), lit(phase).alias("when"), F.count("*")
        )
        for phase, tables in versions.items()
        for table in STAR_TABLES
    )
    counts = {(name, phase): count for name, phase, count in counts_df.collect()}

    def build_report_row(result: LoadResult) -> tuple:
        name = result.feed.target.name
        return (
            name,
            counts[name, "before"],
            result.staged,
            result.inserted,
            result.updated,
            result.skipped,
            counts[name, "after"],
        )

    return create_literal_dataframe(
        warehouse.spark, map(build_report_row, results), _REPORT_SCHEMA
    )
