"""Classification of staged rows by load outcome. The same rules apply to all five feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lit, when

from tillhouse.functions.logic import first_match
from tillhouse.loading.known_ids import MATCH_ID_COLUMN, lookup_stored_ids
from tillhouse.loading.reading import is_valid, latest_first_order, normalize_staged_id
from tillhouse.operators.constraints import normalize_stored_id
from tillhouse.operators.lookup import KeyDistribution, lookup
from tillhouse.schema import SOURCE_LINE_COLUMNS, Feed, Table, Tables
from tillhouse.sources.size import is_broadcastable
from tillhouse.sources.warehouse import Transaction

STORED_KEY, OUTCOME = "stored_key", "outcome"

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
MISSING_ID = "missing_id"
ALREADY_LOADED = "already_loaded"
INVALID_VALUE = "invalid_value"
DUPLICATE = "duplicate"

# Quarantine partitions: rows waiting for a late-arriving dimension row, and all other rejects.
WAITING, SETTLED = "waiting", "settled"


def unknown_parent_reason(parent: Table) -> str:
    """Return the rejection reason for a foreign key with no match in `parent`, such as `unknown_store`."""
    return "unknown_" + parent.name.removeprefix("dim_")


def deduplication_order(feed: Feed) -> list[Column | str]:
    """Return the sort order for deduplicating by ID: earliest first for insert-only feeds, latest first for upserts."""
    return latest_first_order(feed) if feed.overwrites else feed.arrival_order


def classify_staged_rows(feed: Feed, staged_df: DataFrame, tables: Tables) -> DataFrame:
    """Return every staged row with its `outcome`: inserted, updated, or the first rejection reason that applies.

    One loadable row is selected per ID, by `deduplication_order` and then by source file and line if available; the
    rest are duplicates. Also adds `match_id`, the parent tables' keys and, for upserts, `stored_key`.

    The batch is shuffled once by ID. The join to stored IDs and the deduplication share that partitioning.
    """
    target = feed.target
    parents_by_join_key = {f"_{parent.name}": parent for parent in target.parents}
    parent_ids = {
        name: normalize_staged_id(feed, parent.business_id)
        for name, parent in parents_by_join_key.items()
    }
    df = source_df = staged_df.withColumns(
        {
            MATCH_ID_COLUMN: normalize_staged_id(feed),
            "_valid": is_valid(feed),
            **parent_ids,
        }
    )
    for name, parent in parents_by_join_key.items():
        df = lookup(
            df,
            tables[parent.name].select(
                normalize_stored_id(parent).alias(name), parent.key
            ),
            name,
            "left",
            source_df,
        )

    id_distribution = KeyDistribution(source_df, MATCH_ID_COLUMN)
    stored_ids_df = _get_stored_ids(feed, source_df, tables).withColumn(
        "_stored", lit(True)
    )
    is_stored = col("_stored").isNotNull()
    rejection_reason = first_match(
        {
            MISSING_ID: col(MATCH_ID_COLUMN).isNull(),
            ALREADY_LOADED: lit(False) if feed.overwrites else is_stored,
            INVALID_VALUE: ~col("_valid"),
            **{
                unknown_parent_reason(parent): col(parent.key).isNull()
                for parent in target.parents
            },
        }
    )
    df = id_distribution.join(df, stored_ids_df, "left").withColumn(
        "_problem", rejection_reason
    )
    tiebreak_columns = [
        name for name in SOURCE_LINE_COLUMNS if name in staged_df.columns
    ]
    df = id_distribution.mark_first(
        df,
        [asc_nulls_first("_problem"), *deduplication_order(feed), *tiebreak_columns],
        "_chosen",
    )
    outcome = coalesce(
        "_problem",
        first_match({DUPLICATE: ~col("_chosen"), UPDATED: is_stored}, INSERTED),
    )
    return df.withColumn(OUTCOME, outcome).drop(
        "_valid", "_stored", "_problem", "_chosen", *parents_by_join_key
    )


def rejects(classified_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rejected rows in the feed's quarantine schema: the unchanged staging columns and a `reason`."""
    rejected_df = classified_df.filter(~col(OUTCOME).isin(INSERTED, UPDATED))
    return rejected_df.select(col(OUTCOME).alias("reason"), *feed.staging.columns)


def quarantine_partition() -> Column:
    """Return a rejected row's quarantine partition. Retries read and rewrite only the `WAITING` partition."""
    return when(col("reason").startswith("unknown_"), WAITING).otherwise(SETTLED)


def _get_stored_ids(feed: Feed, batch_df: DataFrame, tables: Tables) -> DataFrame:
    """Return the stored IDs (at least those present in the batch), with their keys for upsert feeds."""
    target = feed.target
    matched_ids_df = (
        None
        if is_broadcastable(batch_df)
        else lookup_stored_ids(tables, target, batch_df)
    )
    if matched_ids_df is not None:
        return (
            tables.scratch.store(matched_ids_df)
            if isinstance(tables, Transaction)
            else matched_ids_df
        )
    stored_key = [col(target.key).alias(STORED_KEY)] if feed.overwrites else []
    return tables[target.name].select(
        normalize_stored_id(target).alias(MATCH_ID_COLUMN), *stored_key
    )
