"""A small synthetic snapshot covering the edge cases that the schemas allow. Its text is deliberately corrupted."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from tests.builders import (
    day,
    make_log_entry,
    make_product,
    make_sale,
    staged,
    store,
    make_supplier,
)
from tillhouse.schema import (
    ARRIVED_AT,
    DATE_FEED,
    PRODUCT_FEED,
    SALES_FEED,
    STORE_FEED,
    SUPPLIER_FEED,
    Feed,
)

# Half an hour before daylight saving time starts in the test session's time zone.
START = datetime(2024, 10, 6, 1, 30)

EDGE_CASE_AMOUNTS = [
    "0.00",
    "0.01",
    "-0.05",
    "10.00",
    "10.00",
    "10.01",
    "-10.00",
    "33.35",
    "999.99",
    "99999999.99",
]
DIRTY_VALUES = [
    None,
    "",
    "  ",
    "x",
    "1e2",
    "1,5",
    ".",
    "-",
    "5.",
    ".5",
    "+7",
    " 8 ",
    "0.005",
    "2024-02-30",
]
DIRTY_VALUES += ["NULL", "y ", "Yes", "99999999999", "32768", "٣", "\t1"]
DIRTY_VALUES += ["é" * 21, "𝒳" * 20, 'say "hi", twice', "back\\slash", "x" * 201]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice
    date_keys = [
        int(f"{date(2021, 12, 20) + timedelta(n):%Y%m%d}")
        for n in range(1150)
        if n % 365 < 20 or n % 29 == 0
    ]

    def pick_variant(*labels: str | None) -> str | None:
        label = pick(labels)
        return label and pick(
            [label, label, label, label, label.upper(), label.lower(), label + " "]
        )

    def generate_date(key: int) -> dict:
        inconsistencies = [
            {"month_name": "Smarch"},
            {"full_date": date(2022, 1, 3)},
            {"month": 13},
            {"is_eofy_month": True},
        ]
        return day(
            key,
            **pick(
                [{}] * 12
                + inconsistencies
                + [{"is_public_holiday": True}, {"season": "SUMMER"}]
            ),
        )

    def generate_supplier(key: int) -> dict:
        return make_supplier(
            key,
            supplier_id=pick_variant(f"M{key}"),
            country=pick_variant("Téravie", "Teravie", None),
            lead_time_days=pick([None, -1, 14, 15, 30, 31]),
            reliability_score=pick(
                [None, "-0.01", "0.84", "0.85", "0.95", "1.01", "99.99"]
            ),
            is_preferred=pick([True, False]),
        )

    def generate_product(key: int) -> dict:
        return make_product(
            key,
            product_id=pick_variant(f"P{key}"),
            product_name=f"Product {rng.randrange(99)}",
            category=pick_variant("Toys", "Café", "ALL"),
            subcategory=pick(["Kites", "Cups"]),
            brand=pick_variant(f"Brand {key // 8}", None),
            supplier_id=pick_variant(
                f"M{rng.randrange(12)}", f"M{rng.randrange(6)}", " M1", "", None
            ),
            unit_cost_aud=pick(EDGE_CASE_AMOUNTS),
            unit_price_aud=pick(EDGE_CASE_AMOUNTS),
            weight_kg=pick([None, "0.50", "999.99"]),
            is_active=pick([True, True, False]),
        )

    def generate_store(key: int) -> dict:
        return store(
            key,
            store_id=pick_variant(f"S{key}"),
            city=pick_variant(f"Town {key // 3}"),
            state=pick_variant("Nt", "So"),
            store_type=pick_variant("Mall", None),
            floor_area_sqm=pick([None, 0, -5, 3, 700, 2**31 - 1]),
        )

    def generate_sale(key: int) -> dict:
        amount_columns = [
            "net_unit_price",
            "revenue_aud",
            "cost_aud",
            "gross_profit_aud",
            "gst_aud",
        ]
        return make_sale(
            key,
            sale_id=pick_variant(f"Té{key}"),
            date_key=pick(date_keys + [20220231, 0]),
            product_key=pick([1, rng.randrange(12), rng.randrange(45)]),
            store_key=rng.randrange(1, 10),
            channel=pick_variant("Web", "Counter", f"Stall {key // 450}"),
            quantity=pick([1, 1, 2, 3, 0, -1, 2**31 - 1]),
            unit_price_aud=pick(["10.00", "10.00", pick(EDGE_CASE_AMOUNTS)]),
            discount_pct=pick(
                [
                    "0",
                    "0",
                    "0.01",
                    "10",
                    "25",
                    "25.01",
                    "100",
                    "100.01",
                    "-0.01",
                    "-999.99",
                ]
            ),
            payment_method=pick_variant("Cash", None),
            **{name: pick(EDGE_CASE_AMOUNTS) for name in amount_columns},
        )

    def to_dirty_staged_row(feed: Feed, row: dict) -> dict:
        delay = timedelta(
            minutes=30 * rng.randrange(12),
            microseconds=pick([0, 0, 1, 999_999]),
            days=pick([0, 0, 90]),
        )
        dirty_fields = {
            name: pick(DIRTY_VALUES) for name in feed.columns if rng.random() < 0.03
        }
        return staged(feed, row, **dirty_fields, **{ARRIVED_AT: START + delay})

    def generate_batches() -> dict[Feed, list[dict]]:
        sale_keys = (
            pick([1000, rng.randrange(800, 1300), rng.randrange(800, 1300)])
            for _ in range(900)
        )
        rows = {
            DATE_FEED: [generate_date(pick(date_keys)) for _ in range(250)],
            SUPPLIER_FEED: [generate_supplier(rng.randrange(14)) for _ in range(30)],
            PRODUCT_FEED: [generate_product(rng.randrange(50)) for _ in range(120)],
            STORE_FEED: [generate_store(rng.randrange(11)) for _ in range(30)],
            SALES_FEED: [generate_sale(key) for key in sale_keys],
        }
        staged_rows = {
            feed: [to_dirty_staged_row(feed, row) for row in batch]
            for feed, batch in rows.items()
        }
        return {
            feed: batch + rng.choices(batch, k=len(batch) // 10)
            for feed, batch in staged_rows.items()
        }

    def generate_log_entry(key: int) -> dict:
        return make_log_entry(
            key,
            run_id=pick([key // 6, key // 6, rng.randrange(20)]),
            check_name=pick(["One", "one", "Two"]),
            status=pick_variant("Pass", "Pass", "Fail", "Warn", "Skipped", " PASS"),
            records_checked=pick([None, 0, -3, 1, 3, 800]),
            records_failed=pick([None, 0, -1, 1, 10, 5000]),
            run_datetime=START
            + timedelta(
                key // 100 * 40, key // 6 * 5 + 1750, microseconds=pick([0, 0, 1])
            ),
        )

    return {
        "dim_date": [generate_date(key) for key in date_keys if rng.random() < 0.9],
        "dim_supplier": [generate_supplier(key) for key in range(1, 10)],
        "dim_product": [generate_product(key) for key in (*range(1, 40), 47, 48, 49)],
        "dim_store": [generate_store(key) for key in (*range(1, 8), 20)],
        "fact_sales": [generate_sale(key) for key in range(-3, 900) if key % 50],
        "dq_log": [generate_log_entry(key) for key in range(1, 150)],
        **{feed.staging.name: rows for feed, rows in generate_batches().items()},
        "feed_lines": [
            line
            for feed, rows in generate_batches().items()
            for line in _generate_archived_files(feed, rows, rng)
        ]
        + [
            {
                "file_name": "other.csv",
                "feed": "Sales",
                "line_no": n,
                "line_text": "sale_id",
            }
            for n in (1, 2)
        ],
    }


def _generate_archived_files(
    feed: Feed, rows: list[dict], rng: random.Random
) -> list[dict]:
    """Split a feed's rows across CSV files with varied headers, quoting styles and malformed lines."""
    columns = feed.columns
    headers = {
        "plain": columns,
        "quoted 100% é+": columns,
        "reordered": rng.sample(columns, len(columns)),
        "short": [
            name
            for name in columns
            if name not in ("discount_pct", "is_active", "season")
        ],
        "extra": ["till, no", *columns, ""],
        "cased": [*columns[:-1], columns[-1].upper() + " "],
    }
    lines = [
        {
            "file_name": f"_{feed.name}=none.csv",
            "feed": feed.name,
            "line_no": 1,
            "line_text": ",".join(columns),
        }
    ]
    for index, (variant, header) in enumerate(headers.items()):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            quoting=(
                csv.QUOTE_ALL if variant.startswith("quoted") else csv.QUOTE_MINIMAL
            ),
        )
        writer.writerow(header)
        for row in rows[index :: len(headers)]:
            fields = [row.get(name.lower().strip()) for name in header]
            writer.writerow(
                rng.choice(
                    [fields] * 20
                    + [fields[:3], [*fields, "surplus"], [], [" "], ["#1", "2"]]
                )
            )
        for line_index, line in enumerate(buffer.getvalue().splitlines()):
            name = f"{feed.name} {variant}.csv"
            lines.append(
                {
                    "file_name": name,
                    "feed": feed.name,
                    "line_no": line_index * 5000 - 7,
                    "line_text": line,
                }
            )
    return rng.sample(lines, len(lines))
