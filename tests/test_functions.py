from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tillhouse.functions.logic import first_match
from tillhouse.functions.money import (
    catalogue_margin,
    exact_sum,
    failure_percent,
    safe_divide,
)
from tillhouse.functions.text import normalise_key, parse_column
from tillhouse.functions.times import (
    micros_between,
    timestamp_literal,
    format_year_month,
)
from tillhouse.session import create_literal_dataframe

PARSE_CASES = {
    "string": {
        "a ": "a",
        " a": " a",
        "a\t": "a\t",
        "NULL": "NULL",
        "  ": None,
        "": None,
        None: None,
    },
    "boolean": {
        "Y": True,
        "y ": True,
        " Y": False,
        "Yes": False,
        "N": False,
        "": False,
        None: False,
    },
    "smallint": {"32767": 32767, "-32768": -32768, "32768": None},
    "int": {
        " +007 ": 7,
        "-1": -1,
        "1.0": None,
        "1e2": None,
        "+-1": None,
        "1\n": None,
        "\t1": None,
        "٣": None,
    },
    "decimal(5,2)": {
        ".5": Decimal("0.50"),
        "5.": Decimal("5.00"),
        " 0.005": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.00" + "4" * 60: Decimal("0.00"),
        "999.994": Decimal("999.99"),
        **dict.fromkeys(["999.995", ".", "1e2", "1,000", "$1", "NaN", "1.2.3"]),
    },
    "date": {
        " 2024-02-29 ": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-01",
                "2024-1-1",
                "20240131",
                "2024-01-01 10:00",
                "0000-01-01",
            ]
        ),
    },
}


def evaluate(spark, values, schema, column) -> list:
    return [
        value
        for (value,) in create_literal_dataframe(spark, values, schema)
        .select(column)
        .collect()
    ]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("sql_type", PARSE_CASES)
def test_parse_column_validates_format_regardless_of_ansi_mode(
    spark, configure, sql_type, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    cases = PARSE_CASES[sql_type]
    assert (
        dict(
            zip(
                cases,
                evaluate(spark, zip(cases), "v string", parse_column("v", sql_type)),
            )
        )
        == cases
    )


def test_strict_parsing_allows_blanks_and_raises_on_invalid_values(spark):
    strict_expr = parse_column("v", "int", strict=True)
    assert evaluate(spark, [("1",), (" ",), (None,)], "v string", strict_expr) == [
        1,
        None,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="Cannot read v as int: two"):
        evaluate(spark, [("two",)], "v string", strict_expr)


def test_normalise_key_only_uppercases_and_trims_trailing_spaces(spark):
    keys = evaluate(
        spark,
        zip(["sku1  ", " sku1", "skü1", "sku1\t"]),
        "v string",
        normalise_key("v"),
    )
    assert keys == ["SKU1", " SKU1", "SKÜ1", "SKU1\t"]


cents = st.integers(-(10**15), 10**15) | st.integers(-300, 300)


@settings(max_examples=25, deadline=None, database=None)
@given(st.lists(st.tuples(cents, cents), min_size=20))
@example(
    [
        (1, 200),
        (-1, 200),
        (1, -200),
        (1, 201),
        (5, 0),
        (5 * 10**18 - 1, 10**21),
        (10**20, 3),
    ]
)
def test_safe_divide_rounds_once_half_away_from_zero(spark, pairs):
    def reference_divide(dividend: int, divisor: int) -> Decimal | None:
        if divisor == 0:
            return None
        hundredths = floor(abs(Fraction(100 * dividend, divisor)) + Fraction(1, 2))
        return Decimal(hundredths if dividend * divisor > 0 else -hundredths) / 100

    amounts = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs]
    actual = evaluate(
        spark, amounts, "a decimal(22,2), b decimal(22,2)", safe_divide("a", "b")
    )
    assert actual == [reference_divide(*pair) for pair in pairs]


def test_catalogue_margin_is_null_on_zero_price_or_overflow(spark):
    prices = [(80, 60), (0, 5), (1, 11), (9, 9)]
    assert evaluate(
        spark, prices, "unit_price_aud int, unit_cost_aud int", catalogue_margin()
    ) == [25, None, None, 0]


def test_failure_percent_is_zero_when_nothing_was_checked(spark):
    counts = [(1, 3), (5, 0), (5, None), (5, -1), (None, 3)]
    assert evaluate(spark, counts, "f long, c long", failure_percent("f", "c")) == [
        Decimal("33.33"),
        0,
        0,
        0,
        None,
    ]


def test_failure_percent_handles_large_counts_and_is_null_on_overflow(spark):
    counts = [(2**61, 2**62), (2**62, 1)]
    assert evaluate(spark, counts, "f long, c long", failure_percent("f", "c")) == [
        50,
        None,
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_sums_are_exact_when_cents_exceed_int64(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    amounts_df = spark.range(10_000_001).selectExpr(
        "cast(if(id = 0, -0.01, 9999999999.99) AS decimal(12,2)) AS v"
    )
    assert amounts_df.agg(exact_sum("v")).first()[0] == Decimal("99999999999899999.99")


def test_first_match_returns_default_for_null(spark):
    band = first_match({"low": col("v") <= 1, "high": col("v") <= 9}, default="other")
    assert evaluate(spark, zip([1, 2, 10, None]), "v int", band) == [
        "low",
        "high",
        "other",
        "other",
    ]


def test_timestamps_ignore_daylight_saving(spark):
    dst_gap_time = datetime(2024, 10, 6, 2, 30, 0, 1)
    elapsed = micros_between(
        timestamp_literal(datetime(2024, 10, 6, 1, 30)),
        timestamp_literal(datetime(2024, 10, 6, 3, 30)),
    )
    assert tuple(
        spark.range(1).select(timestamp_literal(dst_gap_time), elapsed).first()
    ) == (dst_gap_time, 7_200_000_000)


def test_format_year_month_returns_sortable_labels(spark):
    assert evaluate(
        spark, [(2024, 3), (None, None)], "year short, month short", format_year_month()
    ) == ["2024-03", "undated"]
