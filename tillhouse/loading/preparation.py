"""Prepare a staged batch for loading: deduplicate by id, assign surrogate keys and normalise labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from tillhouse.functions.text import parse_column
from tillhouse.loading.reading import normalize_staged_id
from tillhouse.loading.screening import MATCH_ID_COLUMN
from tillhouse.operators.constraints import normalize_stored_id
from tillhouse.operators.labels import label_key, unpivot_labels, vocabulary
from tillhouse.operators.lookup import lookup
from tillhouse.operators.numbering import get_max_key, assign_row_numbers
from tillhouse.schema import ARRIVED_AT, Feed
from tillhouse.sources.scratch import checkpoint


def deduplicate(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return the first raw row per id, with its `match_id`, row count (`copies`) and count of distinct `versions`.

    Both aggregations combine map-side before their shuffle, so skewed ids and heavy duplication cannot overload a task.
    """
    per_id = (
        staged.withColumn(MATCH_ID_COLUMN, normalize_staged_id(feed))
        .filter(col(MATCH_ID_COLUMN).isNotNull())
        .groupBy(MATCH_ID_COLUMN)
        .agg(
            F.min(struct(*feed.arrival_order)).alias("first"),
            count("*").alias("copies"),
            count_distinct(struct(*feed.columns[1:])).alias("versions"),
            F.max(ARRIVED_AT).alias("last_load_datetime"),
        )
    )
    return per_id.select(
        MATCH_ID_COLUMN, "first.*", "copies", "versions", "last_load_datetime"
    )


def assign_keys(staged: DataFrame, stored: DataFrame, feed: Feed) -> DataFrame:
    """Map each staged id to a surrogate key. Existing ids keep their key, and new ids get the next keys in id order."""
    target = feed.target
    id_column = target.business_id
    key_column = target.key
    staged_ids = staged.select(normalize_staged_id(feed).alias(id_column)).filter(
        col(id_column).isNotNull()
    )
    stored_keys = stored.select(
        normalize_stored_id(target).alias(id_column), key_column
    )
    joined = checkpoint(
        lookup(staged_ids.distinct(), stored_keys, id_column, "left", staged_ids)
    )
    new_keys = assign_row_numbers(
        joined.filter(col(key_column).isNull()).drop(key_column),
        [id_column],
        key_column,
        get_max_key(stored, key_column),
    )
    existing_keys = joined.filter(col(key_column).isNotNull())
    return existing_keys.withColumn("is_new", lit(False)).unionByName(
        new_keys.withColumn("is_new", lit(True))
    )


def build_label_mapping(staged: DataFrame, stored: DataFrame, feed: Feed) -> DataFrame:
    """Return each label spelling in a staged batch, with its row count and canonical form."""
    label_columns = feed.target.labels
    staged_labels = staged.select(
        *(parse_column(name).alias(name) for name in label_columns)
    )
    counts = (
        unpivot_labels(staged_labels, label_columns)
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("staged_rows"))
    )
    return (
        counts.withColumn("label_key", label_key("column_name", "spelling"))
        .join(vocabulary(stored, staged_labels, label_columns), "label_key")
        .select(
            lit(feed.target.name).alias("table_name"),
            "column_name",
            "spelling",
            "folded",
            "is_known",
            "staged_rows",
        )
    )
