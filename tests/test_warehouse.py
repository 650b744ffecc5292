from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tests.comparison import rows
from tillhouse.plans.upkeep import compact, list_unreferenced_folders
from tillhouse.schema import STAGING, WAREHOUSE, Table
from tillhouse.sources.scratch import ScratchSpace, get_checkpoint_folder
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.warehouse import ConcurrentWriteError, Warehouse

LEFT, RIGHT = (Table.plain(name, WAREHOUSE, id="bigint") for name in ("left", "right"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path / "ware house [1]"))
    with warehouse.step() as txn:
        txn.replace(LEFT, spark.range(1))
    return warehouse


def test_writes_are_visible_to_readers_only_after_commit(spark, warehouse):
    before = warehouse.current()
    with warehouse.step() as txn:
        txn.replace(LEFT, txn["left"].selectExpr("id + 5 AS id"))
        txn.append(RIGHT, txn["left"])
        assert rows(warehouse["left"]) == [(0,)] and "right" not in warehouse
    reopened = Warehouse(spark, warehouse.root)
    assert rows(reopened["left"]) == rows(reopened["right"]) == [(5,)]
    assert rows(before["left"]) == [(0,)]


def test_failed_transaction_is_fully_rolled_back(spark, warehouse):
    with pytest.raises(KeyboardInterrupt), warehouse.step() as txn:
        txn.append(LEFT, spark.range(3))
        txn.marks["progress"] = 1
        raise KeyboardInterrupt
    assert rows(warehouse["left"]) == [(0,)]
    assert (
        warehouse.current().marks == {} and list_unreferenced_folders(warehouse) == []
    )


def test_concurrent_write_conflict_raises_and_rolls_back(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), Warehouse(
        spark, warehouse.root
    ).step() as stale_txn:
        stale_txn.append(LEFT, spark.range(1, 2))
        stale_txn.append(RIGHT, spark.range(1))
        with warehouse.step() as concurrent_txn:
            concurrent_txn.append(LEFT, spark.range(2, 3))
    assert rows(warehouse["left"]) == [(0,), (2,)]
    assert "right" not in warehouse and list_unreferenced_folders(warehouse) == []


def test_replace_by_period_preserves_other_partitions(spark, warehouse):
    partition_expr = (col("id") / 10).cast("int")
    for ids_df in (spark.range(8, 12), spark.range(19, 21)):
        with warehouse.step() as txn:
            txn.replace_by_period(RIGHT, ids_df, partition_expr)
    assert rows(warehouse["right"]) == [(8,), (9,), (19,), (20,)]
    assert rows(warehouse.current().periods("right", {"1", "7"})) == [(19,)]


def test_working_copy_shares_files_but_isolates_changes(spark, warehouse):
    working_copy = Snapshot(spark, warehouse.root).working_copy()
    assert working_copy["left"].inputFiles() == warehouse["left"].inputFiles()
    with working_copy.step() as txn:
        txn.create(LEFT)
    assert rows(working_copy["left"]) == [] and rows(warehouse["left"]) == [(0,)]


def test_working_copy_does_not_overwrite_non_empty_warehouse(snapshot_of, warehouse):
    with pytest.raises(FileExistsError):
        snapshot_of().working_copy(warehouse.root)
    assert list(warehouse.current().tables) == ["left"]


@pytest.mark.parametrize("layer", [WAREHOUSE, STAGING])
def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(
    spark, warehouse, layer
):
    with warehouse.step() as txn:
        txn.append(LEFT, spark.range(1, 3))
    before = warehouse.current()
    compact(warehouse, replace(LEFT, layer=layer))
    assert rows(warehouse["left"]) == rows(before["left"]) == [(0,), (1,), (2,)]
    assert len(warehouse["left"].inputFiles()) == 1
    assert list_unreferenced_folders(warehouse) == sorted(before.folders("left"))


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        assert scratch.hold(spark.range(3), max_local_rows=3).inputFiles() == []
        stored_df = scratch.hold(spark.range(4), max_local_rows=3)
        file = Path(stored_df.inputFiles()[0].removeprefix("file://"))
        assert stored_df.count() == 4 and file.is_relative_to(
            get_checkpoint_folder(spark).removeprefix("file:")
        )
    assert not file.exists()


def test_cluster_requires_configured_checkpoint_folder():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=sc))
