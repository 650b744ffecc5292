"""Incrementally maintained monthly sales summary that avoids re-aggregating the full fact table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from tillhouse.functions.logic import any_of
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.functions.times import format_year_month
from tillhouse.operators.lookup import mark_orphans
from tillhouse.operators.merge import add_totals
from tillhouse.reports.star import aggregate_sales, aggregate_totals
from tillhouse.schema import FACT_SALES, REPORT, STAGING, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Transaction, Warehouse

MONTHLY_SUMMARY = Table.plain(
    "monthly_summary",
    REPORT,
    year="smallint",
    month="smallint",
    store_id="string",
    category="string",
    transactions="bigint",
    revenue_aud=MONEY_TYPE,
)
_GROUP_KEYS = MONTHLY_SUMMARY.columns[:4]

# Aggregated sales that are held out of the summary until their missing dimension rows arrive.
UNMATCHED_SALES = Table.plain(
    "unmatched_sales",
    STAGING,
    **{parent.key: "bigint" for parent in FACT_SALES.parents},
    transactions="bigint",
    revenue_aud=MONEY_TYPE,
)


def refresh_summary(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Refresh the summary to match a full rebuild, rewriting only the months that gain sales.

    Processes sales loaded since the last refresh, plus older sales resolved by late-arriving date, product or store
    rows. New sales have higher keys than existing ones, so Parquet statistics let the scan skip older files.
    """
    with warehouse.step() as step:
        watermark = None if rebuild else step.marks.get(MONTHLY_SUMMARY.name)
        source_versions = [
            step.edition(table.name) for table in (FACT_SALES, *FACT_SALES.parents)
        ]
        if watermark is None or UNMATCHED_SALES.name not in step:
            watermark = {"highest": None}
            step.create(MONTHLY_SUMMARY)
            step.create(UNMATCHED_SALES)
        elif watermark["of"] == source_versions:
            return
        new_sales = step[FACT_SALES.name]
        if watermark["highest"] is not None:
            new_sales = new_sales.filter(col("sale_key") > watermark["highest"])
        pending = new_sales.withColumn("transactions", lit(1)).select(
            UNMATCHED_SALES.columns
        )
        pending = pending.union(step[UNMATCHED_SALES.name])
        max_key_df = new_sales.agg(
            coalesce(F.max("sale_key"), lit(watermark["highest"]))
        )
        jobs = [
            max_key_df.first,
            partial(_merge_matched_sales, step, pending),
            partial(_save_unmatched_sales, step, pending),
        ]
        step.marks[MONTHLY_SUMMARY.name] = {
            "of": source_versions,
            "highest": run_concurrently(step.spark, jobs)[0][0],
        }


def invalidate_summary(step: Transaction) -> None:
    """Force a full rebuild on the next refresh. Call this when attributes that the summary groups by change."""
    step.marks.pop(MONTHLY_SUMMARY.name, None)


def _merge_matched_sales(step: Transaction, sales: DataFrame) -> None:
    totals = aggregate_sales(
        step,
        date=["year", "month"],
        store=["store_id"],
        product=["category"],
        sales=sales,
    )
    deltas = step.scratch.store(totals)
    if months := {
        month for (month,) in deltas.select(format_year_month()).distinct().collect()
    }:
        updated = add_totals(
            step.periods(MONTHLY_SUMMARY.name, months), deltas, _GROUP_KEYS
        )
        step.replace_by_period(MONTHLY_SUMMARY, updated, format_year_month())


def _save_unmatched_sales(step: Transaction, sales: DataFrame) -> None:
    flagged = sales
    for parent in FACT_SALES.parents:
        flagged = mark_orphans(
            flagged, step[parent.name], parent.key, f"not_in_{parent.name}", sales
        )
    unmatched = flagged.filter(
        any_of(col(f"not_in_{parent.name}") for parent in FACT_SALES.parents)
    )
    step.replace(
        UNMATCHED_SALES,
        aggregate_totals(unmatched, [parent.key for parent in FACT_SALES.parents]),
    )


def report_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the refreshed summary with each row's added transactions, previous revenue and restatement flag."""
    previous = before.select(
        *_GROUP_KEYS,
        col("transactions").alias("previous_transactions"),
        col("revenue_aud").alias("previous_revenue_aud"),
    )
    added_transactions = col("transactions") - zeroifnull("previous_transactions")
    return after.join(previous, _GROUP_KEYS, "left").select(
        *MONTHLY_SUMMARY.columns,
        added_transactions.alias("added_transactions"),
        "previous_revenue_aud",
        (col("previous_transactions").isNotNull() & (added_transactions > 0)).alias(
            "restated"
        ),
    )
