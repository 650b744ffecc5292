"""Ledger-style sale corrections: append a reversal and a replacement entry, leaving the original row unchanged."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    expr,
    inline,
    lit,
    regexp_extract,
    struct,
)

from tillhouse.functions.logic import any_of, first_match
from tillhouse.functions.text import normalise_key
from tillhouse.functions.times import now, timestamp_literal
from tillhouse.loading.audits import SALE_VALUE_COLUMNS, join_resent_rows
from tillhouse.loading.outline import refresh_table_summary
from tillhouse.operators.constraints import raise_on_violations, violations
from tillhouse.operators.merge import first_per_key
from tillhouse.operators.numbering import (
    assign_numbers_from_positions,
    with_partition_positions,
)
from tillhouse.schema import (
    ARRIVED_AT,
    FACT_SALES,
    INSERTED_AT,
    SALES_FEED,
    STAGING,
    WAREHOUSE,
    Field,
    Table,
    key,
)
from tillhouse.sources.warehouse import Transaction, Warehouse

REVERSAL, REPLACEMENT = "reversal", "replacement"

# The measures that a reversal negates.
SIGNED_MEASURES = ("quantity", "revenue_aud", "cost_aud", "gross_profit_aud", "gst_aud")

# A correction entry's id is this prefix followed by a sequence number.
ID_PREFIX = "ADJ-"

CORRECTIONS = Table(
    "sale_corrections",
    WAREHOUSE,
    (
        key("sale_key"),
        key("original_sale_key"),
        Field("entry", "string"),
        *map(FACT_SALES.field, SALE_VALUE_COLUMNS),
    ),
)
REJECTED_CORRECTIONS_TABLE = "refused_corrections"


def apply_corrections(warehouse: Warehouse, at: datetime | None = None) -> DataFrame:
    """Post two entries for each existing sale whose latest valid staged row has a different date or amounts.

    The reversal negates the sale's current values, taken from its latest replacement if it was corrected before. The
    replacement has the resent date and amounts. Both keep the product, store, channel and payment method.
    `sale_corrections` links each entry to its original sale. A correction with an unknown date, or whose reversal
    would overflow, goes to `refused_corrections` instead. Returns the new entries; a rerun produces none.
    """
    at = at or now(warehouse.spark)
    with warehouse.step() as step:
        if CORRECTIONS.name not in step:
            step.create(CORRECTIONS)
        pending_df = step.scratch.store(
            with_partition_positions(
                _find_pending_corrections(step), ["reason", "original_sale_key"]
            )
        )
        _save_rejected_corrections(step, pending_df.filter("reason IS NOT NULL"))
        accepted_df = pending_df.filter("reason IS NULL")
        appended_df, links_df = step[FACT_SALES.name].limit(0), step[
            CORRECTIONS.name
        ].limit(0)
        if not accepted_df.isEmpty():
            entries_df = step.scratch.store(
                _build_correction_entries(step, accepted_df, at)
            )
            # Skip foreign key checks: a reversal inherits the original sale's violations, such as an unknown product.
            raise_on_violations(
                violations(entries_df, replace(FACT_SALES, parents=()), step),
                FACT_SALES,
            )
            appended_df = step.append(
                FACT_SALES,
                entries_df.select(FACT_SALES.columns).sortWithinPartitions("date_key"),
            )
            links_df = step.append(CORRECTIONS, entries_df.select(CORRECTIONS.columns))
    result_df = links_df.select("sale_key", "original_sale_key", "entry").join(
        appended_df, "sale_key"
    )
    return result_df.select("original_sale_key", "entry", *FACT_SALES.columns)


def _find_pending_corrections(step: Transaction) -> DataFrame:
    """Return `stored` sales whose current values (`standing`) differ from those `sent`, with any rejection `reason`."""
    replacements_df = step[CORRECTIONS.name].filter(col("entry") == REPLACEMENT)
    latest_df = first_per_key(
        replacements_df, ["original_sale_key"], [desc("sale_key")]
    )
    corrected_df = latest_df.select(
        "original_sale_key", struct(*SALE_VALUE_COLUMNS).alias("standing")
    )
    resent_df = join_resent_rows(step, SALES_FEED).selectExpr(
        "stored", "sent", "stored.sale_key AS original_sale_key"
    )
    changed_df = (
        resent_df.join(corrected_df, "original_sale_key", "left")
        .withColumn(
            "standing",
            coalesce(
                "standing", struct(*(f"stored.{name}" for name in SALE_VALUE_COLUMNS))
            ),
        )
        .filter(
            any_of(
                col(f"sent.{name}") != col(f"standing.{name}")
                for name in SALE_VALUE_COLUMNS
            )
        )
    )
    with_dates_df = changed_df.join(
        step["dim_date"], col("sent.date_key") == col("date_key"), "left"
    )
    rejection_rules = {
        "unknown_date": col("full_date").isNull(),
        "irreversible": col("standing.quantity") == -(2**31),
    }
    return with_dates_df.select(
        "original_sale_key",
        "stored",
        "standing",
        "sent",
        first_match(rejection_rules).alias("reason"),
    )


def _save_rejected_corrections(step: Transaction, rejected_df: DataFrame) -> None:
    resent_cols = [
        f"sent.{name}" for name in ("sale_id", *SALE_VALUE_COLUMNS, ARRIVED_AT)
    ]
    output_df = rejected_df.select("reason", "original_sale_key", *resent_cols)
    if REJECTED_CORRECTIONS_TABLE in step:
        output_df = output_df.subtract(step[REJECTED_CORRECTIONS_TABLE])
    if REJECTED_CORRECTIONS_TABLE not in step or not output_df.isEmpty():
        step.append(
            Table.shaped_like(output_df, REJECTED_CORRECTIONS_TABLE, STAGING), output_df
        )


def _build_correction_entries(
    step: Transaction, accepted_df: DataFrame, at: datetime
) -> DataFrame:
    def build_entry(
        entry_type: str,
        entry_number: Column,
        source_col: str,
        negated_cols: tuple[str, ...] = (),
    ) -> Column:
        value_exprs = [
            f"{'-' if name in negated_cols else ''}{source_col}.{name} AS {name}"
            for name in SALE_VALUE_COLUMNS
        ]
        return struct(
            lit(entry_type).alias("entry"),
            entry_number.alias("number"),
            *map(expr, value_exprs),
        )

    replacement_number = 2 * col("nth")
    entry_pair = array(
        build_entry(REVERSAL, replacement_number - 1, "standing", SIGNED_MEASURES),
        build_entry(REPLACEMENT, replacement_number, "sent"),
    )
    inherited_cols = [
        f"stored.{name}"
        for name in ("product_key", "store_key", "channel", "payment_method")
    ]
    generated_cols = {
        "sale_key": col("number")
        + refresh_table_summary(step, FACT_SALES).highest["sale_key"],
        "sale_id": concat(lit(ID_PREFIX), col("number") + _get_max_entry_number(step)),
        INSERTED_AT: timestamp_literal(at),
    }
    numbered_df = assign_numbers_from_positions(accepted_df, "nth", after=0)
    return numbered_df.select(
        "original_sale_key", *inherited_cols, inline(entry_pair)
    ).withColumns(generated_cols)


def _get_max_entry_number(step: Transaction) -> int:
    """Return the highest sequence number following `ID_PREFIX` in any stored or staged sale id, or 0 if none."""
    ids_df = (
        step[FACT_SALES.name]
        .select("sale_id")
        .union(step[SALES_FEED.staging.name].select("sale_id"))
    )
    entry_number = regexp_extract(
        normalise_key("sale_id"), f"^{ID_PREFIX}([0-9]{{1,15}})$", 1
    ).try_cast("bigint")
    return ids_df.agg(F.max(entry_number)).first()[0] or 0
