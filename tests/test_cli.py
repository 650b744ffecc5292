import pytest

from tests.builders import (
    to_csv_text,
    make_sale,
    staged,
    make_staged_batch,
    write_table,
)
from tests.comparison import rows
from tillhouse.cli import main
from tillhouse.schema import FEEDS, SALES_FEED
from tillhouse.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("spark")


def test_end_to_end_from_csv_to_sql_views(spark, tmp_path, capsys):
    for feed in FEEDS:
        (tmp_path / f"{feed.target.name}.csv").write_text(
            to_csv_text(feed, make_staged_batch()[feed.staging.name])
        )
    root = str(tmp_path / "warehouse")
    output = str(tmp_path / "result")
    assert main(["run", root, str(tmp_path)]) == 0
    assert (
        main(["summarise", root])
        == main(["export", root])
        == main(["compact", root, "fact_sales"])
        == 0
    )
    assert (
        main(
            [
                "sql",
                root,
                "SELECT year, current_revenue FROM vw_sales_yoy JOIN monthly_summary USING (year)",
            ]
        )
        == 0
    )
    assert "|2024|10.00" in capsys.readouterr().out
    assert main(["sql", root, "SELECT margin_pct FROM dim_product"]) == 0
    assert "|40.00" in capsys.readouterr().out
    assert main(["query", root, "stream_daily_store_revenue", "--output", output]) == 0
    assert rows(spark.read.parquet(output)) == [("S1", 20240101, 1, 1, "10.00")]


def test_rejected_input_returns_nonzero_exit_code(snapshot_of, tmp_path):
    root = str(tmp_path / "warehouse")
    assert (
        main(
            [
                "deploy",
                root,
                "--adopt",
                snapshot_of(stg_sales=[staged(SALES_FEED, make_sale(1))] * 2).folder,
            ]
        )
        == 0
    )
    assert main(["load", root, "--strict"]) == 1
    assert main(["stage", root, str(tmp_path), "--by", "checked-headers"]) == 1
    assert (
        main(["load", root, "--strict"])
        == main(["retry", root])
        == main(["check", root])
        == 0
    )


def test_stream_processes_available_data_and_stops(spark, tmp_path, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    write_table(
        tmp_path / "1.parquet", SALES_FEED.staging, [staged(SALES_FEED, make_sale(1))]
    )
    assert main(["stream", root, "upload-sessions", str(tmp_path)]) == 0
    assert rows(Warehouse(spark, root)["upload_sessions"], "store_id", "row_count") == [
        ("S1", 1)
    ]


def test_land_in_new_warehouse_quarantines_sales_with_missing_dimensions(
    spark, tmp_path, tmp_path_factory
):
    root = str(tmp_path_factory.mktemp("warehouse"))
    (tmp_path / "sales.csv").write_text(
        to_csv_text(SALES_FEED, [staged(SALES_FEED, make_sale(1))])
    )
    assert (
        main(["land", root, str(tmp_path), "--load"])
        == main(["compact", root, "rejected_sales"])
        == 0
    )
    assert rows(Warehouse(spark, root)["rejected_sales"], "sale_id", "reason") == [
        ("T1", "unknown_product")
    ]
