"""Find which ids in a large batch already exist in an append-only table, without shuffling the table.

The normalised ids are copied to a bucketed index table, `ids_<table>`. A lookup then shuffles only the batch's distinct
ids, to match the index's buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.operators.constraints import normalize_stored_id
from tillhouse.schema import STAGING, Table, Tables
from tillhouse.sources import buckets
from tillhouse.sources.size import get_source_bytes
from tillhouse.sources.warehouse import Transaction, Version

MATCH_ID_COLUMN = "match_id"

# Use one bucket per this many bytes of table data, capped at Spark's default maximum bucket count.
BYTES_PER_BUCKET = 256 << 20
MAX_BUCKETS = 100_000

# Rebucket the index once the table has grown by this factor, and compact it once it has MAX_FOLDERS folders.
BUCKET_GROWTH_FACTOR = 4
MAX_FOLDERS = 64


def refresh_id_index(step: Transaction, table: Table, batch: DataFrame) -> None:
    """Index the ids of rows appended since the last call, sizing the bucket count for the table plus `batch`.

    The first call shuffles all of the table's ids. Later calls are incremental and rely on keys always increasing.
    """
    index, rows = _index(table), step[table.name]
    marker = step.marks.get(index.name)
    folders = step.folders(index.name)
    if marker and marker["of"] == step.edition(table.name):
        return
    required_buckets = min(
        (get_source_bytes(rows) + get_source_bytes(batch)) // BYTES_PER_BUCKET,
        MAX_BUCKETS,
    )
    if marker is None or required_buckets >= BUCKET_GROWTH_FACTOR * marker["buckets"]:
        marker = {
            "buckets": max(
                required_buckets, step.spark.sparkContext.defaultParallelism
            ),
            "highest": None,
        }
        folders = []
    new_rows = _filter_after_key(rows, table, marker["highest"])
    ids = new_rows.select(normalize_stored_id(table).alias(MATCH_ID_COLUMN))
    if len(folders) >= MAX_FOLDERS:
        ids, folders = ids.union(step[index.name]), []
    step.create(index, folders)
    step.append_bucketed(index, ids, marker["buckets"])
    high_watermark = new_rows.agg(
        coalesce(F.max(table.key), lit(marker["highest"]))
    ).first()[0]
    step.marks[index.name] = {
        "of": step.edition(table.name),
        "buckets": marker["buckets"],
        "highest": high_watermark,
    }


def lookup_stored_ids(tables: Tables, table: Table, ids: DataFrame) -> DataFrame | None:
    """Return distinct stored ids, including at least all matches for `ids`, or None if the table has no id index."""
    index = _index(table)
    if not isinstance(tables, Version) or index.name not in tables.marks:
        return None
    marker = tables.marks[index.name]
    # A shuffle hash join with the batch as the build side avoids sorting the buckets.
    batch_ids = (
        ids.select(MATCH_ID_COLUMN)
        .distinct()
        .repartition(marker["buckets"], MATCH_ID_COLUMN)
        .hint("shuffle_hash")
    )
    matched_ids = buckets.read(
        tables.spark, index, tables.folders(index.name), marker["buckets"]
    ).join(batch_ids, MATCH_ID_COLUMN)
    if marker["of"] == tables.edition(table.name):
        return matched_ids
    return matched_ids.union(
        _filter_after_key(tables[table.name], table, marker["highest"]).select(
            normalize_stored_id(table)
        )
    )


def _index(table: Table) -> Table:
    return Table.plain(f"ids_{table.name}", STAGING, **{MATCH_ID_COLUMN: "string"})


def _filter_after_key(rows: DataFrame, table: Table, key: int | None) -> DataFrame:
    return rows if key is None else rows.filter(col(table.key) > key)
