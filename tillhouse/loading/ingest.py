"""Overwrite the staging tables with the records from a delivery."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.times import now, timestamp_literal
from tillhouse.operators.merge import union_all
from tillhouse.schema import ARRIVED_AT, FEEDS, STAGING, Feed, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.delivery import Delivery
from tillhouse.sources.size import single_partition_if_small
from tillhouse.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

ColumnBinder = Callable[[Delivery, Feed], DataFrame]

HEADER_CHECKS = Table.plain(
    "header_checks",
    STAGING,
    feed="string",
    file_name="string",
    accepted="boolean",
    unknown_columns="int",
    absent_columns="int",
)


@dataclass(frozen=True)
class StagingResult:
    """File and staged row counts for each feed, plus any errors if the delivery was validated."""

    file_counts: dict[str, int]
    row_counts: dict[str, int]
    errors: tuple[str, ...] = ()

    @property
    def missing_feeds(self) -> list[str]:
        return [name for name, count in self.file_counts.items() if count == 0]


def refresh_staging(
    warehouse: Warehouse,
    source_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    binding: ColumnBinder = Delivery.by_declared_names,
    at: datetime | None = None,
    line_end: str | None = None,
) -> StagingResult:
    """Atomically overwrite the staging tables of `feeds`. A feed with no files gets a warning and an empty table.

    All rows share one load timestamp and keep their source file and line.
    """
    with warehouse.step() as step, Delivery.open(
        source_dir, feeds, step.scratch, line_end
    ) as delivery:
        result = _stage_feeds(step, delivery, feeds, binding, at)
    for name in result.missing_feeds:
        log.warning(
            "No file of feed %s in %s; its staging table is now empty", name, source_dir
        )
    return result


def refresh_staging_checked(
    warehouse: Warehouse,
    source_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    at: datetime | None = None,
) -> StagingResult:
    """Stage only files whose headers match the staging schema. Report rejected files and missing feeds as errors.

    Each file's validation result is written to the `header_checks` table.
    """
    with warehouse.step() as step, Delivery.open(
        source_dir, feeds, step.scratch
    ) as delivery:
        checks_per_file = (
            union_all(
                delivery.header_verdicts(feed).select(HEADER_CHECKS.columns)
                for feed in feeds
            )
            .groupBy("feed", "file_name")
            .agg(F.min("accepted"), F.max("unknown_columns"), F.max("absent_columns"))
        )
        header_checks = step.replace(
            HEADER_CHECKS, checks_per_file.toDF(*HEADER_CHECKS.columns)
        )
        result = _stage_feeds(step, delivery, feeds, Delivery.by_accepted_headers, at)
    rejected_by_feed = (
        header_checks.filter(~col("accepted"))
        .groupBy("feed")
        .agg(F.count("*"), F.min("file_name"))
        .collect()
    )
    errors = [
        f"No file of feed {name} in {source_dir}" for name in result.missing_feeds
    ]
    errors += [
        f"Refused {count} file(s) of feed {name}, such as {example}"
        for name, count, example in sorted(rejected_by_feed)
    ]
    for error in errors:
        log.error(error)
    return replace(result, errors=tuple(errors))


def _stage_feeds(
    step: Transaction,
    delivery: Delivery,
    feeds: Sequence[Feed],
    binding: ColumnBinder,
    at: datetime | None,
) -> StagingResult:
    arrived_at = timestamp_literal(at or now(step.spark))

    def stage_feed(feed: Feed) -> tuple[str, int]:
        records = binding(delivery, feed).withColumn(ARRIVED_AT, arrived_at)
        row_count = single_partition_if_small(
            step.replace(
                Table.shaped_like(records, feed.staging.name, STAGING), records
            )
        ).count()
        log.info("%s: %d rows staged", feed.staging.name, row_count)
        return feed.name, row_count

    row_counts = dict(
        run_concurrently(step.spark, [partial(stage_feed, feed) for feed in feeds])
    )
    return StagingResult(
        {feed.name: delivery.file_count(feed) for feed in feeds}, row_counts
    )
