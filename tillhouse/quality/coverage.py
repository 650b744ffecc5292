"""Detect revenue missing from reports: sales dropped by joins and sales that appear never to have been ingested."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    exp,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.functions.logic import first_match
from tillhouse.functions.money import safe_divide, total
from tillhouse.operators.lookup import mark_orphans
from tillhouse.reports.publishing import VIEWS, ReportView
from tillhouse.reports.star import aggregate_sales, aggregate_totals
from tillhouse.schema import FACT_SALES, Tables

# Significance level: with no missing uploads, about one run in twenty reports a false positive.
MAX_P_VALUE = 0.05


def reconcile_views(tables: Tables) -> DataFrame:
    """For each revenue view, split stored revenue into the amount reported and that dropped per missing dimension.

    This explains why the views' totals differ. A dropped sale is attributed to the first of the view's dimensions with
    no matching row, so the amounts sum to the stored total. All views are reconciled in a single pass over the sales.
    """
    sales = source_df = tables[FACT_SALES.name]
    for parent in FACT_SALES.parents:
        sales = mark_orphans(
            sales, tables[parent.name], parent.key, f"not_in_{parent.name}", source_df
        )
    orphan_flags = [f"not_in_{parent.name}" for parent in FACT_SALES.parents]

    def build_reconciliation(name: str, view: ReportView) -> Column:
        match_status = first_match(
            {
                f"not_in_{table.name}": col(f"not_in_{table.name}")
                for table in view.needs
            },
            "reported",
        )
        subtotals = [
            total("revenue_aud", where=match_status == status).alias(f"{status}_aud")
            for status in ("reported", *orphan_flags)
        ]
        return struct(
            lit(name).alias("view_name"),
            total("revenue_aud").alias("stored_aud"),
            *subtotals,
        )

    reconciliations = array(
        *(
            build_reconciliation(name, view)
            for name, view in VIEWS.items()
            if view.needs
        )
    )
    return (
        aggregate_totals(sales, orphan_flags)
        .agg(reconciliations.alias("views"))
        .select(inline("views"))
    )


def find_trading_gaps(tables: Tables, max_p_value: float = MAX_P_VALUE) -> DataFrame:
    """Return statistically significant gaps in each store's daily sales, which suggest a missing upload or a closure.

    Each store is checked from its first sale to its last, on dates present in the date dimension. Its expected sales
    are proportional to the other stores' daily sales with add-one smoothing, which accounts for seasonality and
    holidays. Under a Poisson model, a date range with n expected sales is empty with probability e^-n, and every
    selling day of every open store counts as a trial. `chance` is the p-value: the probability of such a gap in at
    least one trial. The windows run over daily aggregates, so the numbers of dates and stores bound their size.
    """
    store_window = Window.partitionBy("store_id")
    date_window = Window.partitionBy("full_date")
    day_before_next_sale = coalesce(
        date_sub(lead("sold_on").over(store_window.orderBy("sold_on")), 1), "sold_on"
    )
    is_gap_day = col("full_date") > col("sold_on")
    sale_count, revenue = (
        when(is_gap_day, 0).otherwise(col(name))
        for name in ("transactions", "revenue_aud")
    )
    store_days = (
        aggregate_sales(
            tables, date=[col("full_date").alias("sold_on")], store=["store_id"]
        )
        .withColumn("until", day_before_next_sale)
        .withColumn("full_date", explode(sequence("sold_on", "until")))
        .join(tables["dim_date"], "full_date", "left_semi")
        .withColumns(
            {
                "weight": F.sum(sale_count).over(date_window) - sale_count + 1,
                "open_stores": count("*").over(date_window),
            }
        )
    )
    store_totals = {
        "all_weight": F.sum("weight").over(store_window),
        "all_sales": F.sum(sale_count).over(store_window).cast("decimal(19,0)"),
        "all_revenue": F.sum(revenue).over(store_window),
        "selling_days": count_if(~is_gap_day).over(store_window),
    }
    gap_weight = F.sum("weight")
    expected_sales = col("all_sales").cast("double") * gap_weight / col("all_weight")
    trial_count = col("selling_days") * F.max("open_stores")
    return (
        store_days.withColumns(store_totals)
        .filter(is_gap_day)
        .groupBy("store_id", "sold_on", *store_totals)
        .agg(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            count("*").alias("day_count"),
            safe_divide(col("all_sales") * gap_weight, "all_weight").alias(
                "expected_sales"
            ),
            safe_divide(col("all_revenue") * gap_weight, "all_weight").alias(
                "expected_revenue_aud"
            ),
            (1 - exp(-trial_count * exp(-expected_sales)))
            .cast("decimal(7,6)")
            .alias("chance"),
        )
        .filter(col("chance") <= max_p_value)
        .drop("sold_on", *store_totals)
    )
