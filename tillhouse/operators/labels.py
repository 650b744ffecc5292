"""Normalization of label variants to a canonical spelling, so that reports can group by plain strings."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, from_json, lit

from tillhouse.functions.text import normalise_key
from tillhouse.operators.lookup import lookup
from tillhouse.sources.size import single_partition_if_small


def unpivot_labels(df: DataFrame, label_columns: Sequence[str]) -> DataFrame:
    """Unpivot non-null label values into `column_name` and `spelling` rows, keeping the other columns."""
    id_columns = [name for name in df.columns if name not in label_columns]
    return df.unpivot(
        id_columns, list(label_columns), "column_name", "spelling"
    ).filter("spelling IS NOT NULL")


def label_key(column_name: Column | str, spelling: Column | str) -> Column:
    """Build the join key shared by equivalent spellings within a column."""
    return concat(column_name, lit("="), normalise_key(spelling))


def vocabulary(
    stored_df: DataFrame, incoming_df: DataFrame, label_columns: Sequence[str]
) -> DataFrame:
    """Map each incoming `label_key` to its canonical spelling, `folded`.

    This is the minimum stored spelling if the label `is_known`, otherwise the minimum incoming spelling.
    """
    stored_labels_df = stored_df.select(*label_columns, lit(True).alias("is_known"))
    incoming_labels_df = incoming_df.select(
        *label_columns, lit(False).alias("is_known")
    )
    # Label combinations have low cardinality, so deduplicate before any other processing.
    return (
        unpivot_labels(
            single_partition_if_small(
                stored_labels_df.union(incoming_labels_df)
            ).distinct(),
            label_columns,
        )
        .groupBy(label_key("column_name", "spelling").alias("label_key"))
        .agg(
            expr(
                "coalesce(min(spelling) FILTER (WHERE is_known), min(spelling)) AS folded"
            ),
            expr("bool_or(is_known) AS is_known"),
            expr("bool_or(NOT is_known) AS is_offered"),
        )
        .filter("is_offered")
        .drop("is_offered")
    )


def normalize_labels(
    df: DataFrame, vocabulary_df: DataFrame, label_columns: Sequence[str]
) -> DataFrame:
    """Replace labels with their canonical spellings. Materialize `vocabulary_df` first so its size can be checked."""
    source_df = df
    mapping_df = vocabulary_df.select("label_key", "folded")
    if vocabulary_df.isLocal():
        spelling_map = from_json(
            lit(json.dumps(dict(mapping_df.collect()))), "map<string, string>"
        )
        return df.withColumns(
            {name: spelling_map[label_key(lit(name), name)] for name in label_columns}
        )
    for name in label_columns:
        join_key = label_key(lit(name), name).alias("label_key")
        df = lookup(
            df.select("*", join_key),
            mapping_df,
            "label_key",
            "left",
            source_df.select(join_key),
        )
        df = df.drop("label_key", name).withColumnRenamed("folded", name)
    return df
