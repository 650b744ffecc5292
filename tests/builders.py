"""Builders for synthetic test rows, with sensible defaults for every column that a test doesn't override."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.schema import ARRIVED_AT, FEEDS, TABLES, Feed, Table
from tillhouse.sources.archive import FEED_LINES

PREVIOUS_LOAD_TIME = datetime(2023, 12, 31, 2, 0)
ARRIVAL_TIME = datetime(2024, 2, 1, 9, 0)
RUN_TIME = datetime(2024, 2, 2, 3, 4, 5, 678901)

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (4, 5, 10, 12)
    },
}


def day(key: int, **changes) -> dict:
    full_date = date(key // 10_000, key // 100 % 100, key % 100)
    fy_start_year = full_date.year - (full_date.month < 7)
    return {
        "date_key": key,
        "full_date": full_date,
        "day": full_date.day,
        "month": full_date.month,
        "month_name": f"{full_date:%B}",
        "quarter": f"Q{(full_date.month + 2) // 3}",
        "year": full_date.year,
        "financial_year": f"FY{fy_start_year}/{(fy_start_year + 1) % 100:02d}",
        "week_of_year": full_date.isocalendar().week,
        "day_of_week": f"{full_date:%A}",
        "is_weekend": full_date.weekday() > 4,
        "is_public_holiday": False,
        "is_eofy_month": full_date.month == 6,
        "season": ["Summer", "Autumn", "Winter", "Spring"][full_date.month % 12 // 3],
    } | changes


def make_supplier(key: int, **changes) -> dict:
    return {
        "supplier_key": key,
        "supplier_id": f"M{key}",
        "supplier_name": f"Maker {key}",
        "country": "Veloria",
        "category": "Wholesale",
        "lead_time_days": 20,
        "reliability_score": "0.90",
        "contract_start": date(2020, 1, 1),
        "payment_terms_days": 30,
        "is_preferred": False,
        "dw_insert_datetime": PREVIOUS_LOAD_TIME,
    } | changes


def make_product(key: int, **changes) -> dict:
    return {
        "product_key": key,
        "product_id": f"P{key}",
        "product_name": f"Product {key}",
        "category": "Toys",
        "subcategory": "Kites",
        "brand": "Breeze",
        "supplier_id": "M1",
        "unit_cost_aud": "6.00",
        "unit_price_aud": "10.00",
        "weight_kg": "0.50",
        "country_of_origin": "Veloria",
        "is_active": True,
        "dw_insert_datetime": PREVIOUS_LOAD_TIME,
    } | changes


def store(key: int, **changes) -> dict:
    return {
        "store_key": key,
        "store_id": f"S{key}",
        "store_name": f"Store {key}",
        "city": "Harbourton",
        "state": "NTH",
        "postcode": "0800",
        "store_type": "Mall",
        "open_date": date(2020, 1, 1),
        "floor_area_sqm": 100,
        "is_active": True,
        "dw_insert_datetime": PREVIOUS_LOAD_TIME,
    } | changes


def make_sale(key: int, **changes) -> dict:
    return {
        "sale_key": key,
        "sale_id": f"T{key}",
        "date_key": 20240101,
        "product_key": 1,
        "store_key": 1,
        "channel": "Counter",
        "quantity": 1,
        "unit_price_aud": "10.00",
        "discount_pct": "0.00",
        "net_unit_price": "10.00",
        "revenue_aud": "10.00",
        "cost_aud": "6.00",
        "gross_profit_aud": "4.00",
        "gst_aud": "1.00",
        "payment_method": "Cash",
        "dw_insert_datetime": PREVIOUS_LOAD_TIME,
    } | changes


def make_log_entry(key: int, **changes) -> dict:
    return {
        "log_id": key,
        "run_id": 1,
        "check_name": "Some check",
        "table_name": "dw.fact_sales",
        "check_type": "BUSINESS_RULE",
        "status": "PASS",
        "records_checked": 10,
        "records_failed": 0,
        "details": None,
        "run_datetime": PREVIOUS_LOAD_TIME,
    } | changes


def make_dimensions() -> dict[str, list[dict]]:
    """Return the dimension rows that a default sale depends on."""
    return {
        "dim_date": [day(20240101)],
        "dim_supplier": [make_supplier(1)],
        "dim_product": [make_product(1)],
        "dim_store": [store(1)],
    }


def staged(feed: Feed, row: dict, **raw_values) -> dict:
    """Convert a warehouse row to its feed's staging format, applying `raw_values` as verbatim overrides."""
    values = {
        "product_id": f"P{row.get('product_key')}",
        "store_id": f"S{row.get('store_key')}",
    } | row

    def to_text(value) -> str | None:
        return (
            "NY"[value]
            if isinstance(value, bool)
            else None if value is None else str(value)
        )

    return (
        {field.name: to_text(values[field.stored_name]) for field in feed.fields}
        | {ARRIVED_AT: ARRIVAL_TIME}
        | raw_values
    )


def make_staged_batch() -> dict[str, list[dict]]:
    """Return staging tables with one valid row each: a default sale and its dimensions."""
    warehouse_rows = make_dimensions() | {"fact_sales": [make_sale(1)]}
    return {
        feed.staging.name: [
            staged(feed, row) for row in warehouse_rows[feed.target.name]
        ]
        for feed in FEEDS
    }


def to_csv_text(feed: Feed, rows: list[dict]) -> str:
    """Serialise staged rows as unquoted CSV text with a header."""
    lines = [
        feed.columns,
        *([row[name] or "" for name in feed.columns] for row in rows),
    ]
    return "".join(",".join(line) + "\n" for line in lines)


def write_table(path: Path, table: Table, rows: list[dict]) -> None:
    def build_column(name: str, sql_type: str) -> pa.Array:
        values = [row[name] for row in rows]
        if sql_type.startswith("decimal"):
            values = [None if value is None else Decimal(value) for value in values]
        return pa.array(values, _ARROW_TYPES[sql_type])

    pq.write_table(
        pa.table(
            {field.name: build_column(field.name, field.type) for field in table.fields}
        ),
        path,
    )


def write_snapshot(folder: Path, **rows: list[dict]) -> str:
    for table in (*TABLES.values(), FEED_LINES):
        write_table(folder / f"{table.name}.parquet", table, rows.get(table.name, []))
    return str(folder)
