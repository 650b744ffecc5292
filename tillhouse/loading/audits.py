"""Read-only audits that preview the load of a staged batch and report what it would silently ignore."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.money import MONEY_TYPE, narrow_percent, total
from tillhouse.functions.text import normalise_key, parse_column_sql, is_unparseable_sql
from tillhouse.loading.reading import (
    is_valid,
    latest_first_order,
    normalize_staged_id,
    parse_staged_value,
    cast_to_warehouse_schema,
)
from tillhouse.loading.screening import MATCH_ID_COLUMN, OUTCOME, classify_staged_rows
from tillhouse.operators.constraints import normalize_stored_id
from tillhouse.operators.lookup import lookup
from tillhouse.operators.merge import first_per_key, union_all
from tillhouse.schema import ARRIVED_AT, FEEDS, SALES_FEED, Feed, Field, Tables

# The columns that a sale correction can change: the date and the amounts.
SALE_VALUE_COLUMNS = [
    field.stored_name for field in SALES_FEED.fields if field.type != "string"
]


def profile_casts(staged: DataFrame, feed: Feed) -> DataFrame:
    """Count the blank, unparseable and over-length values in each column of a feed, in a single table scan."""

    def profile_field(field: Field) -> Column:
        too_long_sql = (
            f"length({parse_column_sql(field.name)}) > {field.max_length}"
            if field.max_length
            else "false"
        )
        return expr(f"""struct(
                '{field.name}' AS column_name,
                count(*) AS row_count,
                count(*) - count({parse_column_sql(field.name)}) AS blank_count,
                count_if({is_unparseable_sql(field.name, field.type)}) AS unreadable_count,
                count_if({too_long_sql}) AS too_long_count,
                max(length(`{field.name}`)) AS max_length
            )""")

    profiles = staged.agg(array(*map(profile_field, feed.fields)).alias("profiles"))
    return profiles.select(
        lit(feed.staging.name).alias("table_name"), inline("profiles")
    )


def preview_load(tables: Tables, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Count staged rows by outcome, as if each feed were loaded on its own into the current tables."""
    return union_all(
        classify_staged_rows(feed, tables[feed.staging.name], tables)
        .groupBy(lit(feed.target.name).alias("table_name"), OUTCOME)
        .agg(count("*").alias("row_count"))
        for feed in feeds
    )


def compute_control_totals(tables: Tables) -> DataFrame:
    """Return staged sales row counts and revenue by arrival date and outcome, for reconciliation."""
    classified = classify_staged_rows(SALES_FEED, tables["stg_sales"], tables)
    daily_totals = (
        classified.withColumn("revenue", parse_staged_value(SALES_FEED, "revenue_aud"))
        .groupBy(col(ARRIVED_AT).cast("date").alias("arrival_date"), OUTCOME)
        .agg(
            count("*").alias("row_count"),
            total("revenue").alias("revenue_aud"),
            count_if(col("revenue").isNull()).alias("unpriced_rows"),
        )
    )
    daily_row_count = F.sum("row_count").over(Window.partitionBy("arrival_date"))
    return daily_totals.withColumn(
        "share_of_day_pct", narrow_percent("row_count", daily_row_count)
    )


def join_resent_rows(tables: Tables, feed: Feed) -> DataFrame:
    """Join each `stored` row to the latest valid staged row for its id (`sent`), cast to the warehouse schema."""
    staged = tables[feed.staging.name].withColumn(
        MATCH_ID_COLUMN, normalize_staged_id(feed)
    )
    valid = staged.filter(is_valid(feed))
    latest = cast_to_warehouse_schema(
        first_per_key(valid, [MATCH_ID_COLUMN], latest_first_order(feed)), feed
    ).select(MATCH_ID_COLUMN, struct("*").alias("sent"))
    stored = tables[feed.target.name].select(
        normalize_stored_id(feed.target).alias(MATCH_ID_COLUMN),
        struct("*").alias("stored"),
    )
    return lookup(latest, stored, MATCH_ID_COLUMN, origin=staged)


def find_ignored_changes(tables: Tables, feed: Feed) -> DataFrame:
    """Return staged values that differ from the stored ones in columns that the upsert never overwrites."""

    def compare_field(field: Field) -> Column:
        stored = col(f"stored.{field.name}")
        staged = col(f"sent.{field.name}")
        is_equal = (
            normalise_key(stored).eqNullSafe(normalise_key(staged))
            if field.type == "string"
            else stored.eqNullSafe(staged)
        )
        return struct(
            lit(field.name).alias("column_name"),
            stored.cast("string").alias("stored_value"),
            staged.cast("string").alias("staged_value"),
            is_equal.alias("same"),
        )

    insert_only_fields = [
        field for field in feed.fields[1:] if field.name not in feed.overwrites
    ]
    compared = join_resent_rows(tables, feed).select(
        lit(feed.target.name).alias("table_name"),
        col(f"stored.{feed.target.business_id}").alias("business_id"),
        inline(array(*map(compare_field, insert_only_fields))),
    )
    return compared.filter(~col("same")).drop("same")


def find_ignored_corrections(tables: Tables) -> DataFrame:
    """Return stored sales that were resent with a different date or amounts, which the append-only load ignores."""
    changed_columns = [
        when(col(f"sent.{name}") != col(f"stored.{name}"), name)
        for name in SALE_VALUE_COLUMNS
    ]
    compared = join_resent_rows(tables, SALES_FEED).select(
        "stored.sale_key",
        "stored.sale_id",
        concat_ws(",", *changed_columns).alias("changed_columns"),
        (col("sent.quantity").cast("bigint") - col("stored.quantity")).alias(
            "quantity_change"
        ),
        (col("sent.revenue_aud") - col("stored.revenue_aud"))
        .cast(MONEY_TYPE)
        .alias("revenue_change"),
        col(f"sent.{ARRIVED_AT}").alias("resent_at"),
    )
    return compared.filter(col("changed_columns") != "")
