"""Record-level lineage from source file and line to load outcome."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, upper, when

from tillhouse.functions.logic import first_match
from tillhouse.functions.text import parse_column
from tillhouse.loading.reading import is_valid, normalize_staged_id
from tillhouse.loading.screening import INSERTED, OUTCOME, STORED_KEY, UPDATED
from tillhouse.schema import SOURCE_LINE_COLUMNS, STAGING, Feed, Table

LINEAGE = Table.plain(
    "lineage",
    STAGING,
    feed="string",
    file_name="string",
    line_position="bigint",
    record_id="string",
    outcome="string",
    warehouse_key="bigint",
    load_datetime="timestamp_ntz",
)


def build_lineage(classified: DataFrame, feed: Feed) -> DataFrame:
    """Build a `lineage` row for each classified record. Records being inserted must already have their keys.

    The outcome is inserted, updated, invalid or skipped. Only inserted and updated records have a `warehouse_key`.
    """
    target = feed.target
    is_inserted = col(OUTCOME) == INSERTED
    is_updated = col(OUTCOME) == UPDATED
    outcome = first_match(
        {INSERTED: is_inserted, UPDATED: is_updated, "invalid": ~is_valid(feed)},
        default="skipped",
    )
    warehouse_key = when(
        is_inserted,
        col(target.key) if target.has_surrogate_key else normalize_staged_id(feed),
    )
    if feed.overwrites:
        warehouse_key = warehouse_key.when(is_updated, col(STORED_KEY))
    record_id = upper(parse_column(feed.columns[0]))
    lineage = classified.select(
        lit(feed.name),
        *SOURCE_LINE_COLUMNS,
        record_id,
        outcome,
        warehouse_key,
        "load_datetime"
    )
    return lineage.toDF(*LINEAGE.columns)
