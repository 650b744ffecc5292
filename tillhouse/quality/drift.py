"""Detect distribution drift between a staged batch and stored sales, catching errors that row-level checks miss.

A till that sends cents instead of dollars, or a renamed channel, produces valid rows but shifts a distribution.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    log2,
    signum,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.money import percent
from tillhouse.functions.text import normalise_key
from tillhouse.loading.reading import is_valid, cast_to_warehouse_schema
from tillhouse.operators.merge import union_all
from tillhouse.quality.checks import PASS, WARN
from tillhouse.schema import SALES_FEED, Tables
from tillhouse.sources.scratch import checkpoint

LABEL_COLUMNS = ("channel", "payment_method")
AMOUNT_COLUMNS = (
    "quantity",
    "unit_price_aud",
    "discount_pct",
    "revenue_aud",
    "gross_profit_aud",
)

MAX_SHIFT_PCT = 10


def measure_sales_drift(
    tables: Tables, max_shift_pct: int = MAX_SHIFT_PCT
) -> DataFrame:
    """Measure per-column distribution drift between valid staged sales and stored sales.

    Each categorical value has its own bucket, and amounts use power-of-two buckets. `shift_pct` is the total variation
    distance: the share of the batch that would have to change bucket to match. `unseen_rows` counts staged rows in
    buckets with no stored sales, and `band` is the bucket whose share changed most. If either dataset is empty, the
    shift is null and the check passes.
    """
    staged = cast_to_warehouse_schema(
        tables["stg_sales"].filter(is_valid(SALES_FEED)), SALES_FEED
    )
    datasets = {"stored": tables["fact_sales"], "staged": staged}
    bucket_counts = checkpoint(
        union_all(
            (_count_rows_per_band(sales, name) for name, sales in datasets.items()),
            fill_missing=True,
        )
        .groupBy("column_name", "band")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in datasets))
    )
    # Each row is counted once per column, so any one column gives the row count of both datasets.
    totals = (
        bucket_counts.filter(col("column_name") == LABEL_COLUMNS[0])
        .agg(F.sum("stored"), F.sum("staged"))
        .first()
    )
    stored_total, staged_total = (lit(total).cast("decimal(15,0)") for total in totals)
    # Cross-multiply to compare the two proportions without rounding.
    distance = F.abs(col("stored") * staged_total - col("staged") * stored_total)
    max_drift_bucket = F.max(struct(distance, "band", "stored", "staged"))
    shift_pct = percent(F.sum(distance), stored_total * staged_total * 2)
    return bucket_counts.groupBy("column_name").agg(
        shift_pct.alias("shift_pct"),
        when(shift_pct > max_shift_pct, WARN).otherwise(PASS).alias("status"),
        F.sum(when(col("stored") == 0, col("staged")).otherwise(0)).alias(
            "unseen_rows"
        ),
        max_drift_bucket["band"].alias("band"),
        percent(max_drift_bucket["stored"], stored_total).alias("stored_share_pct"),
        percent(max_drift_bucket["staged"], staged_total).alias("staged_share_pct"),
    )


def _count_rows_per_band(sales: DataFrame, count_column: str) -> DataFrame:
    """Return partial row counts by `column_name` and `band`. Aggregates before unpivoting to avoid row explosion."""
    buckets = [
        *(normalise_key(name).alias(name) for name in LABEL_COLUMNS),
        *(_amount_band(name).alias(name) for name in AMOUNT_COLUMNS),
    ]
    combination_counts = sales.groupBy(*buckets).agg(count("*").alias(count_column))
    string_buckets = combination_counts.withColumns(
        {name: col(name).cast("string") for name in AMOUNT_COLUMNS}
    )
    return string_buckets.unpivot(
        count_column, [*LABEL_COLUMNS, *AMOUNT_COLUMNS], "column_name", "band"
    )


def _amount_band(column_name: str) -> Column:
    """Round an amount towards zero to 0 or a signed power of two. Adding 0.5 avoids rounding errors in `log2`."""
    truncated = col(column_name).cast("bigint")
    return (signum(truncated) * F.pow(2, floor(log2(F.abs(truncated) + 0.5)))).cast(
        "bigint"
    )
