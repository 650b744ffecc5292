"""The all-or-nothing load: a single constraint violation rejects the whole batch."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.functions.times import now
from tillhouse.loading.reading import (
    is_valid,
    get_staged_constraints,
    normalize_staged_id,
    parse_staged_value,
)
from tillhouse.loading.screening import MATCH_ID_COLUMN
from tillhouse.operators.constraints import (
    RowConstraint,
    find_violating_rows,
    normalize_stored_id,
)
from tillhouse.operators.lookup import lookup
from tillhouse.plans.deploy import row_counts
from tillhouse.plans.transform import load_feeds
from tillhouse.schema import (
    DIMENSION_FEEDS,
    FEEDS,
    PRODUCT_FEED,
    SALES_FEED,
    Feed,
    Tables,
)
from tillhouse.session import create_literal_dataframe, run_concurrently
from tillhouse.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Rows where one of these columns is null or unparseable are skipped, like rows without an id, rather than rejected.
_SKIP_IF_NULL_COLUMNS = {PRODUCT_FEED.name: ("unit_cost_aud", "unit_price_aud")}

_FINDINGS_SCHEMA = "table_name string, candidate_rows bigint, invalid_rows bigint, repeated_ids bigint, committed boolean"


def strict_load(
    warehouse: Warehouse, at: datetime | None = None, staging: Tables | None = None
) -> DataFrame:
    """Load all five feeds in one transaction if there are no invalid rows or duplicate ids; otherwise load nothing.

    Returns the validation results per table in both cases. A feed's violating rows are saved to `violations_<feed>`.
    Reads the warehouse's own staging tables unless `staging` is given.
    """
    spark = warehouse.spark
    at = at or now(spark)
    with warehouse.step() as step:
        results = run_concurrently(
            spark,
            [partial(_validate_feed, step, staging or step, feed) for feed in FEEDS],
        )
        failed_tables = [
            name
            for name, _, invalid_count, duplicate_id_count in results
            if invalid_count or duplicate_id_count
        ]
        if failed_tables:
            log.error(
                "The staged batch breaks constraints of %s; nothing was loaded",
                ", ".join(failed_tables),
            )
        else:
            load_feeds(step, DIMENSION_FEEDS, at, staging)
            load_feeds(step, [SALES_FEED], at, staging)
    counts_df = row_counts(warehouse.current(), [feed.target.name for feed in FEEDS])
    return create_literal_dataframe(
        spark, [(*result, not failed_tables) for result in results], _FINDINGS_SCHEMA
    ).join(counts_df.withColumnRenamed("row_count", "rows_after"), "table_name")


def _validate_feed(
    step: Transaction, staging: Tables, feed: Feed
) -> tuple[str, int, int, int]:
    """Count a feed's candidate rows, invalid rows and duplicate ids, and save the violating rows."""
    target = feed.target
    staged_df = (
        staging[feed.staging.name]
        .withColumn(MATCH_ID_COLUMN, normalize_staged_id(feed))
        .filter(col(MATCH_ID_COLUMN).isNotNull())
    )
    for name in _SKIP_IF_NULL_COLUMNS.get(feed.name, ()):
        staged_df = staged_df.filter(parse_staged_value(feed, name).isNotNull())
    id_counts_df = staged_df.groupBy(MATCH_ID_COLUMN).agg(
        count("*").alias("copies"), count_if(~is_valid(feed)).alias("invalid")
    )
    if not feed.overwrites:
        existing_ids_df = step[target.name].select(
            normalize_stored_id(target).alias(MATCH_ID_COLUMN),
            lit(True).alias("is_stored"),
        )
        id_counts_df = lookup(
            id_counts_df, existing_ids_df, MATCH_ID_COLUMN, "left", staged_df
        ).filter(col("is_stored").isNull())
    candidates_df = step.scratch.store(
        id_counts_df.select(MATCH_ID_COLUMN, "copies", "invalid")
    )
    is_duplicate = col("copies") > 1
    candidate_count, invalid_count, duplicate_id_count = candidates_df.agg(
        F.sum("copies"), F.sum("invalid"), count_if(is_duplicate)
    ).first()

    if invalid_count or duplicate_id_count:
        violating_df = lookup(
            staged_df,
            candidates_df.filter(is_duplicate | (col("invalid") > 0)),
            MATCH_ID_COLUMN,
        )
        constraints = [
            *get_staged_constraints(feed),
            RowConstraint("unique", feed.columns[0], "copies > 1"),
        ]
        step.replace(
            feed.violations,
            find_violating_rows(violating_df, constraints).select(
                feed.violations.columns
            ),
        )
    else:
        step.create(feed.violations)
    return target.name, candidate_count or 0, invalid_count or 0, duplicate_id_count
