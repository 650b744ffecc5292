"""Generate the date dimension, with a July to June financial year and Southern Hemisphere seasons."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    format_string,
    get,
    lit,
    quarter,
    weekday,
    weekofyear,
    year,
)

from tillhouse.functions.times import (
    FINANCIAL_YEAR_FIRST_MONTH,
    date_key,
    financial_year_start,
)
from tillhouse.schema import DIM_DATE

# National holidays with a fixed date, as (month, day). They aren't moved when they fall on a weekend.
PUBLIC_HOLIDAYS = ((1, 1), (1, 26), (4, 25), (12, 25), (12, 26))

# Three months each, starting with December.
SEASONS = ["Summer", "Autumn", "Winter", "Spring"]

PLANNING_HORIZON = (date(2015, 7, 1), date(2035, 6, 30))


def build_date_dimension(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    holidays: Collection[tuple[int, int]] = PUBLIC_HOLIDAYS,
) -> DataFrame:
    """Build a `dim_date` row for every day from `start_date` to `end_date`, inclusive."""
    days = spark.range((end_date - start_date).days + 1).select(
        date_add(lit(start_date), col("id").cast("int")).alias("d")
    )
    month = F.month("d")
    fy_start_year = financial_year_start("d")
    column_exprs = {
        "date_key": date_key("d"),
        "full_date": col("d"),
        "day": dayofmonth("d"),
        "month": month,
        "month_name": date_format("d", "MMMM"),
        "quarter": format_string("Q%d", quarter("d")),
        "year": year("d"),
        "financial_year": format_string(
            "FY%d/%02d", fy_start_year, (fy_start_year + 1) % 100
        ),
        "week_of_year": weekofyear("d"),
        "day_of_week": date_format("d", "EEEE"),
        "is_weekend": weekday("d") >= 5,
        "is_public_holiday": (date_key("d") % 10_000).isin(
            [month * 100 + day for month, day in holidays]
        ),
        "is_eofy_month": month % 12 + 1 == FINANCIAL_YEAR_FIRST_MONTH,
        "season": get(lit(SEASONS), (month % 12 / 3).cast("int")),
    }
    return days.select(
        *(
            column_exprs[field.name].cast(field.type).alias(field.name)
            for field in DIM_DATE.fields
        )
    )


def build_missing_dates(
    existing_dates: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build the `dim_date` rows from `start_date` to `end_date` that are missing from `existing_dates`."""
    all_dates = build_date_dimension(existing_dates.sparkSession, start_date, end_date)
    return all_dates.join(
        existing_dates.select("full_date"), "full_date", "left_anti"
    ).select(DIM_DATE.columns)
