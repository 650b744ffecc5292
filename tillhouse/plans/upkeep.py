"""Warehouse maintenance: small-file compaction and detection of unreferenced folders."""

from tillhouse.schema import LAYERS, WAREHOUSE, Table
from tillhouse.sources.warehouse import PERIOD_COLUMN, Warehouse


def compact(warehouse: Warehouse, table: Table) -> None:
    """Rewrite a table to compact the small files left by repeated appends.

    Keyed tables are sorted so that each file covers one date or key range. Raw tables have no key and are rebalanced.
    """
    with warehouse.step() as step:
        df = step[table.name]
        is_keyed = table.layer == WAREHOUSE
        step.replace(
            table,
            (
                df.orderBy(*table.clustering, table.key)
                if is_keyed
                else df.hint("rebalance")
            ),
        )


def list_unreferenced_folders(warehouse: Warehouse) -> list[str]:
    """List data folders that no current table references: old versions and uncommitted output from killed jobs.

    Nothing is deleted. An operator must decide whether a running job, a reader or a working copy still needs them.
    """
    current = warehouse.current()
    referenced = {
        folder.partition(f"/{PERIOD_COLUMN}=")[0]
        for name in current.tables
        for folder in current.folders(name)
    }
    layer_dirs = [f"{warehouse.root}/{layer}" for layer in LAYERS]
    table_dirs = [
        f"{layer_dir}/{name}"
        for layer_dir in layer_dirs
        for name in warehouse.files.names(layer_dir)
    ]
    return sorted(
        {
            f"{table_dir}/{name}"
            for table_dir in table_dirs
            for name in warehouse.files.names(table_dir)
        }
        - referenced
    )
