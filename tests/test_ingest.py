import csv
import gzip
import io
import random
import time
from functools import partial
from pathlib import Path

import pytest

from tests.builders import RUN_TIME, to_csv_text, make_sale, staged
from tests.comparison import rows
from tillhouse.loading.ingest import refresh_staging, refresh_staging_checked
from tillhouse.loading.queries import csv_ingest_declared
from tillhouse.schema import SALES_FEED, STORE_FEED
from tillhouse.session import create_literal_dataframe
from tillhouse.sources.archive import FEED_LINES, unpack_files
from tillhouse.sources.delivery import Delivery
from tillhouse.sources.scratch import ScratchSpace
from tillhouse.sources.snapshot import Snapshot


@pytest.fixture
def deliver(tmp_path):
    def write_files(files: dict[str, str]) -> str:
        for name, text in files.items():
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name).write_bytes(
                gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
            )
        return str(tmp_path)

    return write_files


@pytest.fixture
def warehouse(warehouse_of):
    return warehouse_of(stg_sales=[staged(SALES_FEED, make_sale(1))])


def test_each_file_is_parsed_using_its_own_header(warehouse, deliver):
    delivery_dir = deliver(
        {
            "fact_sales.csv": "\ufeffsale_id,channel\r\nA,Web\r\n\r\nB\r\nC,App,surplus",
            "sales_2.csv": 'till,"channel",sale_id\n1,"a ""b"", c\\",D\n2,"", E \n',
            "sales/late.csv.gz": "sale_id,Channel\nNULL,Web\n \nsale_id,Channel\n",
            "sales_notes.txt": "sale_id\nnot a feed file\n",
        }
    )
    result = refresh_staging(warehouse, delivery_dir, [SALES_FEED], at=RUN_TIME)
    assert rows(warehouse["stg_sales"], "file_name", "sale_id", "channel") == [
        ("fact_sales.csv", "A", "Web"),
        ("fact_sales.csv", "B", None),
        ("fact_sales.csv", "C", "App"),
        ("sales/late.csv.gz", " ", None),
        ("sales/late.csv.gz", "NULL", None),
        ("sales/late.csv.gz", "sale_id", None),
        ("sales_2.csv", " E ", None),
        ("sales_2.csv", "D", 'a "b", c\\'),
    ]
    assert set(rows(warehouse["stg_sales"], "quantity", "load_datetime")) == {
        (None, RUN_TIME)
    }
    assert (result.file_counts, result.row_counts) == ({"sales": 3}, {"sales": 8})


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_writer_output_round_trips(warehouse, deliver, quoting):
    # Generate random fields from characters that CSV parsers often mishandle.
    rng = random.Random(5)
    records = [
        ["".join(rng.choices('aé"",\\ #\t\0', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(5_000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([SALES_FEED.columns[:3], *records])
    refresh_staging(warehouse, deliver({"sales.csv": buffer.getvalue()}), [SALES_FEED])
    assert rows(warehouse["stg_sales"].fillna(""), *SALES_FEED.columns[:3]) == sorted(
        map(tuple, records)
    )


def test_oversized_line_drops_only_extra_fields(warehouse, deliver):
    commas = "," * 30_000
    delivery_dir = deliver(
        {
            "sales.csv": f'sale_id,channel\nA,Web{commas}\n"B""{commas}",App{commas}\n"C{commas}"\n'
        }
    )
    refresh_staging(warehouse, delivery_dir, [SALES_FEED])
    expected = [("A", "Web"), (f'B"{commas}', "App"), (f"C{commas}", None)]
    assert rows(warehouse["stg_sales"], "sale_id", "channel") == expected


def test_large_file_is_split_across_tasks(warehouse, deliver, configure):
    configure("spark.sql.files.maxPartitionBytes", 4096)
    delivery_dir = deliver(
        {
            "sales.csv": "quantity,sale_id\n"
            + "".join(f"{n},T{n}\n" for n in range(3_000))
        }
    )
    refresh_staging(warehouse, delivery_dir, [SALES_FEED])
    assert rows(warehouse["stg_sales"], "line_position", "sale_id") == [
        (n + 2, f"T{n}") for n in range(3_000)
    ]
    assert (
        warehouse["stg_sales"]
        .filter("sale_id <> 'T' || quantity OR quantity IS NULL")
        .isEmpty()
    )
    assert len(warehouse["stg_sales"].inputFiles()) > 4


def test_wide_file_does_not_slow_ingestion_of_other_files(warehouse, deliver):
    def time_refresh(delivery_dir: str) -> float:
        start = time.perf_counter()
        refresh_staging(warehouse, delivery_dir, [SALES_FEED])
        return time.perf_counter() - start

    delivery_dir = deliver(
        {
            "sales.csv": to_csv_text(
                SALES_FEED, [staged(SALES_FEED, make_sale(1))] * 60_000
            )
        }
    )
    baseline_seconds = time_refresh(delivery_dir)
    deliver(
        {
            "sales_wide.csv": "".join(f"c{n}," for n in range(2_000))
            + "sale_id\n"
            + "," * 2_000
            + "W\n"
        }
    )
    assert any(time_refresh(delivery_dir) < 2 * baseline_seconds for _ in range(3))
    assert rows(warehouse["stg_sales"].groupBy("sale_id").count()) == [
        ("T1", 60_000),
        ("W", 1),
    ]


def test_writes_only_one_row_per_split_to_scratch(spark, deliver):
    delivery_dir = deliver({"sales.csv": "sale_id\n" + "A\n" * 1_000})
    with ScratchSpace(spark) as scratch, Delivery.open(
        delivery_dir, [SALES_FEED], scratch
    ) as delivery:
        assert delivery.by_declared_names(SALES_FEED).count() == 1_000
        assert (
            spark.read.parquet(scratch.new_path().rpartition("/")[0] + "/*").count()
            == 1
        )


def test_same_named_files_in_different_directories_are_distinct(warehouse, deliver):
    delivery_dir = deliver(
        {"sales/jul/s.csv": "sale_id\nA\nB\n", "sales/aug/s.csv": "sale_id,till\nC,1\n"}
    )
    assert refresh_staging_checked(
        warehouse, delivery_dir, [SALES_FEED]
    ).file_counts == {"sales": 2}
    header_checks = rows(warehouse["header_checks"], "file_name", "accepted")
    assert header_checks == [("sales/aug/s.csv", False), ("sales/jul/s.csv", True)]


def test_missing_feed_warns_and_leaves_staging_table_empty(warehouse, deliver, caplog):
    refresh_staging(
        warehouse,
        deliver({"dim_store.csv": "store_id\nS1\n"}),
        [STORE_FEED, SALES_FEED],
    )
    assert (warehouse["stg_store"].count(), warehouse["stg_sales"].count()) == (1, 0)
    assert "No file of feed sales" in caplog.text


def test_positional_parsing_ignores_headers_and_quoting(warehouse, deliver):
    delivery_dir = deliver({"sales.csv": 'date_id|sale_id~"A|1"||S,1~~B'})
    refresh_staging(
        warehouse,
        delivery_dir,
        [SALES_FEED],
        partial(Delivery.by_position, separator="|"),
        line_end="~",
    )
    assert rows(warehouse["stg_sales"], *SALES_FEED.columns[:4]) == [
        ('"A', '1"', None, "S,1"),
        ("B", None, None, None),
    ]


def test_header_validation_rejects_unknown_and_duplicate_columns(warehouse, deliver):
    delivery_dir = deliver(
        {
            "sales_a.csv": "SALE_ID \nA\n",
            "sales_b.csv": "sale_id,till\nB,1\n",
            "sales_c.csv": "sale_id,Sale_Id\nC,C\n",
        }
    )
    result = refresh_staging_checked(warehouse, delivery_dir, [STORE_FEED, SALES_FEED])
    assert rows(warehouse["stg_sales"], "sale_id") == [("A",)]
    assert rows(warehouse["header_checks"].drop("feed")) == [
        ("sales_a.csv", True, 0, 13),
        ("sales_b.csv", False, 1, 13),
        ("sales_c.csv", False, 0, 13),
    ]
    assert result.errors == (
        f"No file of feed store in {delivery_dir}",
        "Refused 2 file(s) of feed sales, such as sales_b.csv",
    )


def test_defaults_fill_omitted_columns_but_not_empty_values(warehouse, deliver):
    delivery_dir = deliver(
        {
            "sales_a.csv": "sale_id\nA\n",
            "sales_b.csv": "sale_id,discount_pct\nB,\nC\nD,5\n",
        }
    )
    refresh_staging(
        warehouse,
        delivery_dir,
        [SALES_FEED],
        partial(Delivery.by_declared_names, defaults=True),
    )
    assert rows(
        warehouse["stg_sales"], "sale_id", "discount_pct", "defaulted_columns"
    ) == [
        ("A", "0", ["discount_pct"]),
        ("B", None, []),
        ("C", None, []),
        ("D", "5", []),
    ]


def test_archived_file_restored_in_parts_is_read_as_single_file(
    spark, warehouse, tmp_path
):
    texts = ["channel,sale_id", *(f"Web,T{n}" for n in range(9))]
    lines = [("jul/big 1%.csv", "sales", n, text) for n, text in enumerate(texts, 36)]
    unpack_files(
        create_literal_dataframe(spark, lines, FEED_LINES.ddl),
        str(tmp_path / "delivery"),
        lines_per_part=4,
    )
    result = refresh_staging(warehouse, str(tmp_path / "delivery"), [SALES_FEED])
    assert len(list(tmp_path.rglob("*.txt"))) == 3 and result.file_counts == {
        "sales": 1
    }
    restored_rows = rows(
        warehouse["stg_sales"], "file_name", "line_position", "sale_id"
    )
    assert restored_rows == [("jul/big 1%.csv", n + 2, f"T{n}") for n in range(9)]


def test_cleanup_removes_restored_files_but_preserves_delivery_directory(
    spark, awkward_dir, deliver
):
    with Snapshot(spark, awkward_dir).delivery([SALES_FEED]) as delivery_dir:
        restored_dir = Path(delivery_dir.removeprefix("file:"))
        assert any(restored_dir.rglob("*.txt"))
    assert not restored_dir.exists()

    export_dir = deliver({"delivery/sales.csv": "sale_id\nA\n"})
    assert rows(csv_ingest_declared(spark, export_dir), "file_name", "sale_id") == [
        ("sales.csv", "A")
    ]
    assert Path(export_dir, "delivery/sales.csv").exists()
