"""Read-only table snapshots for queries."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillhouse.schema import TABLES, Feed
from tillhouse.sources.archive import FEED_LINES, unpack_files
from tillhouse.sources.filesystem import build_glob_patterns
from tillhouse.sources.scratch import ScratchSpace
from tillhouse.sources.warehouse import Version, Warehouse


class Snapshot(Version):
    """The current version of the warehouse in `folder`, falling back to the tables exported there.

    An export has one Parquet file or folder per table, such as `fact_sales.parquet`. An unstaged delivery is stored
    either in a `delivery` folder next to the tables or in the `feed_lines` archive table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        warehouse = Warehouse(spark, str(folder))
        self.folder = warehouse.root
        export_paths = {
            table: f"{self.folder}/{table.name}.parquet"
            for table in (*TABLES.values(), FEED_LINES)
        }
        exported_tables = {
            table.name: {"schema": table.ddl, "folders": [path]}
            for table, path in export_paths.items()
            if warehouse.files.exists(path)
        }
        current_version = warehouse.current()
        super().__init__(
            spark, current_version.tables or exported_tables, current_version.marks
        )

    def pattern(self, name: str) -> str:
        """Return a glob pattern for a staging table. Streams need a glob to read a single file or a missing path."""
        (pattern,) = build_glob_patterns(
            self.folders(name) or [f"{self.folder}/{name}.parquet"]
        )
        return pattern

    @contextmanager
    def delivery(self, feeds: Iterable[Feed]) -> Iterator[str]:
        """Yield the delivery's CSV folder. Archived files are unpacked to a scratch folder that is deleted on exit."""
        if FEED_LINES.name not in self:
            yield f"{self.folder}/delivery"
            return
        lines_df = self[FEED_LINES.name]
        with ScratchSpace(self.spark) as scratch:
            folder = scratch.new_path()
            unpack_files(
                lines_df.filter(lines_df.feed.isin([feed.name for feed in feeds])),
                folder,
            )
            yield folder
