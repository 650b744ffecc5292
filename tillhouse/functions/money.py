"""Exact decimal arithmetic. Monetary values never use doubles, and each division rounds once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, zeroifnull

MONEY_TYPE = "decimal(22,2)"
CENT = Decimal("0.01")
GST_RATE = Decimal("0.10")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def safe_divide(
    dividend: Column | str, divisor: Column | str, places: int = 2
) -> Column:
    """Divide decimals or integers and round to `places` (at most six). Return null on a zero divisor or overflow.

    Spark's decimal division and `avg` already round their result, so rounding again can cause a double-rounding
    error. Division at maximum precision always has scale six. Scaling the divisor so that the sixth decimal place
    lines up with the requested one ensures the result is rounded only once.
    """
    scale_factor = lit(Decimal(10 ** (6 - places)))
    scaled_quotient = try_divide(
        _to_column(dividend).cast("decimal(38,6)"), _to_column(divisor) * scale_factor
    )
    return (scaled_quotient * scale_factor).try_cast(f"decimal(22,{places})")


def safe_divide_sql(dividend: str, divisor: str) -> str:
    """Return the SQL equivalent of `safe_divide` to two decimal places, for use in views."""
    return f"try_cast(try_divide(CAST({dividend} AS decimal(38,6)), ({divisor}) * 10000BD) * 10000BD AS {MONEY_TYPE})"


def percent_sql(numerator: str, denominator: str) -> str:
    """Return the SQL equivalent of `percent`, for use in views."""
    return safe_divide_sql(f"({numerator}) * 100BD", denominator)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded to two decimal places."""
    return safe_divide(_to_column(numerator) * lit(Decimal(100)), denominator)


def narrow_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """A percentage as decimal(5,2), or null where it doesn't fit."""
    return percent(numerator, denominator).try_cast("decimal(5,2)")


def growth_percent(current: Column | str, prior: Column | str) -> Column:
    """Return the percentage change from `prior` to `current`. A negative `prior` flips the sign."""
    return percent(_to_column(current) - _to_column(prior), prior)


def failure_percent(failed_count: Column | str, checked_count: Column | str) -> Column:
    """Return the percentage of checked records that failed, or 0 if none were checked."""
    return when(
        _to_column(checked_count) > 0, percent(failed_count, checked_count)
    ).otherwise(0)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum a monetary column over the rows matching `where`. Return 0 if there are none."""
    filtered_amount = (
        _to_column(amount) if where is None else when(where, _to_column(amount))
    )
    return zeroifnull(exact_sum(filtered_amount)).cast(MONEY_TYPE)


def exact_sum(amount: Column | str) -> Column:
    """Sum a monetary column as decimal(22,2), widening narrower inputs first. Return null if there are no values."""
    return F.sum(_to_column(amount).cast(MONEY_TYPE)).cast(MONEY_TYPE)


def catalogue_margin(
    price_col: str = "unit_price_aud", cost_col: str = "unit_cost_aud"
) -> Column:
    """Return margin as a percentage of price, or null if the price is 0 or a very high cost causes overflow."""
    return narrow_percent(col(price_col) - col(cost_col), price_col)


def derived_measures(tax_rate: Decimal = GST_RATE) -> dict[str, Column]:
    """Return the expected values of four sale measures, each derived from other stored columns. Prices exclude tax."""
    expressions = {
        "net_unit_price": col("unit_price_aud")
        * (100 - col("discount_pct"))
        * lit(CENT),
        "revenue_aud": col("net_unit_price") * col("quantity"),
        "gross_profit_aud": col("revenue_aud") - col("cost_aud"),
        "gst_aud": col("revenue_aud") * lit(tax_rate),
    }
    return {name: expr.cast(MONEY_TYPE) for name, expr in expressions.items()}
