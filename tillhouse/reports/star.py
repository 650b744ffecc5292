"""Star schema helpers shared by the reports: dimension joins, aggregations and common ratios."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, unix_date

from tillhouse.functions.money import exact_sum, percent, safe_divide
from tillhouse.functions.text import normalise_key
from tillhouse.operators.grouping import repartition_by_keys
from tillhouse.operators.lookup import lookup, try_broadcast_lookup
from tillhouse.schema import DIM_DATE, DIM_PRODUCT, DIM_STORE, FACT_SALES, Table, Tables

Columns = Sequence[Column | str]

# Initial size in days and growth factor of the window that searches back from the calendar's end for the latest sale.
FIRST_SEARCH_DAYS, SEARCH_GROWTH = 64, 3


def filter_sales_by_date_ranges(
    tables: Tables, ranges: Iterable[tuple[int, int]]
) -> DataFrame:
    """Return the sales whose date key is in any of the inclusive ranges. Unlike lists, ranges let Parquet skip data."""
    conditions = [f"date_key >= {start} AND date_key <= {end}" for start, end in ranges]
    return tables[FACT_SALES.name].filter(" OR ".join(conditions) or "false")


def filter_sales_by_calendar(tables: Tables, condition: Column | str) -> DataFrame:
    """Return the sales whose date dimension row satisfies `condition`."""
    date_keys = tables[DIM_DATE.name].filter(condition).select("date_key").collect()
    return filter_sales_by_date_ranges(
        tables, _find_consecutive_ranges({key for (key,) in date_keys})
    )


def _find_consecutive_ranges(keys: Collection[int]) -> Iterable[tuple[int, int]]:
    return zip(
        *(
            sorted(key for key in keys if key + offset not in keys)
            for offset in (-1, 1)
        ),
        strict=True,
    )


def join_sales_to_dimensions(
    tables: Tables,
    date: Columns = (),
    store: Columns = (),
    product: Columns = (),
    how: str = "inner",
    sales: DataFrame | None = None,
) -> DataFrame:
    """Join the fact table, or the given `sales`, to each dimension from which columns are requested.

    Products are joined last: they are the only dimension that can be too large to broadcast, and may need a shuffle.
    """
    df = source_df = tables[FACT_SALES.name] if sales is None else sales
    for dimension, columns in (
        (DIM_DATE, date),
        (DIM_STORE, store),
        (DIM_PRODUCT, product),
    ):
        if columns:
            dimension_df = tables[dimension.name].select(dimension.key, *columns)
            broadcast_joined = try_broadcast_lookup(
                df, dimension_df, dimension.key, how
            )
            df = (
                lookup(df, dimension_df, dimension.key, how, source_df)
                if broadcast_joined is None
                else broadcast_joined
            )
    return df


def get_sales_with_age(tables: Tables, lookback_days: int | None = None) -> DataFrame:
    """Return the dated sales with a positive quantity, adding their `age` in days relative to the latest such sale.

    If `lookback_days` is set, only sales with an age below it are read.
    """
    age = lit(_find_latest_selling_day(tables)) - unix_date("full_date")
    sales = (
        tables[FACT_SALES.name]
        if lookback_days is None
        else filter_sales_by_calendar(tables, age < lookback_days)
    )
    return join_sales_to_dimensions(
        tables, date=["full_date"], sales=sales.filter(col("quantity") > 0)
    ).withColumn("age", age)


def _find_latest_selling_day(tables: Tables) -> int | None:
    """Find the latest sale's epoch day, searching back from the end of the calendar to avoid scanning earlier years."""
    epoch_day_by_key = dict(
        tables[DIM_DATE.name].select("date_key", unix_date("full_date")).collect()
    )
    remaining_keys = sorted(epoch_day_by_key, key=epoch_day_by_key.get)
    search_days = FIRST_SEARCH_DAYS
    while remaining_keys:
        sales = filter_sales_by_date_ranges(
            tables, _find_consecutive_ranges(set(remaining_keys[-search_days:]))
        ).filter(col("quantity") > 0)
        if sale_date_keys := sales.select("date_key").distinct().collect():
            return max(epoch_day_by_key[key] for (key,) in sale_date_keys)
        remaining_keys = remaining_keys[:-search_days]
        search_days = search_days * SEARCH_GROWTH
    return None


def aggregate_sales(
    tables: Tables,
    measures: Sequence[str] = ("revenue_aud",),
    *,
    date: Columns = (),
    store: Sequence[str] = (),
    product: Sequence[str] = (),
    by: Sequence[str] = (),
    sales: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Count `transactions` and sum `measures`, grouped by the given dimension columns and the fact columns in `by`.

    If the product dimension is too large to broadcast, sales are pre-aggregated by product before the join. This
    avoids skew, as each product then has one row per combination of the other keys.

    If there are nearly as many groups as sales, set `tasks` to the number of partitions for each shuffle (see
    `estimate_partition_count`).
    """
    other_keys = [
        *(tables[DIM_DATE.name].select(*date).columns if date else []),
        *store,
        *by,
    ]
    df = join_sales_to_dimensions(tables, date, store, sales=sales)
    if not product:
        return aggregate_totals(df, other_keys, measures, tasks)
    product_df = tables[DIM_PRODUCT.name].select(DIM_PRODUCT.key, *product)
    enriched = try_broadcast_lookup(df, product_df, DIM_PRODUCT.key)
    if enriched is None:
        product_totals = aggregate_totals(
            df, [*other_keys, DIM_PRODUCT.key], measures, tasks
        )
        enriched = repartition_by_keys(product_totals, [DIM_PRODUCT.key], tasks).join(
            product_df, DIM_PRODUCT.key
        )
    return aggregate_totals(enriched, [*other_keys, *product], measures, tasks)


def coarsen_dimension_keys(
    sales: DataFrame, tables: Tables, dimension: Table, columns: Sequence[str]
) -> DataFrame:
    """Replace each sale's date or store key with the minimum key of the dimension rows that match it on `columns`.

    Grouping by that key and looking the columns up afterwards keeps the dimension attributes out of the shuffle.
    """
    key = dimension.key
    key_mapping = tables[dimension.name].select(
        key, F.min(key).over(Window.partitionBy(*columns)).alias("_lowest")
    )
    return lookup(sales, key_mapping, key).drop(key).withColumnRenamed("_lowest", key)


def aggregate_totals(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = ("revenue_aud",),
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate raw or pre-aggregated sales by `keys` into `transactions` and `measures`, which keep their names."""
    dtypes = dict(df.dtypes)
    count = F.sum("transactions") if "transactions" in dtypes else F.count("*")
    sums = [
        (exact_sum if dtypes[name].startswith("decimal") else F.sum)(name).alias(name)
        for name in measures
    ]
    return (
        repartition_by_keys(df, keys, tasks)
        .groupBy(*keys)
        .agg(count.alias("transactions"), *sums)
    )


def with_supplier(
    df: DataFrame, tables: Tables, columns: Columns, how: str = "left"
) -> DataFrame:
    """Add supplier columns by joining on the business key `supplier_id`. Referential integrity isn't enforced."""
    join_key = normalise_key("supplier_id").alias("_supplier")
    suppliers = tables["dim_supplier"].select(join_key, *columns)
    return lookup(df.select("*", join_key), suppliers, "_supplier", how).drop(
        "_supplier"
    )


def mean_per_sale(measure: str) -> Column:
    """Return the mean of `measure` per transaction, for a row produced by `aggregate_totals`."""
    return safe_divide(measure, "transactions")


def gross_margin() -> Column:
    """Return gross profit as a percentage of revenue, for a row produced by `aggregate_totals`."""
    return percent("gross_profit_aud", "revenue_aud")


def explode_by_grain(grain_cols: Mapping[str, str]) -> Column:
    """Explode a row into one row per `grain` with that column's value as `member`, plus a total row with member ALL."""
    stack_args = [
        arg for grain, column in grain_cols.items() for arg in (lit(grain), col(column))
    ]
    return stack(lit(len(grain_cols) + 1), lit("total"), lit("ALL"), *stack_args).alias(
        "grain", "member"
    )
