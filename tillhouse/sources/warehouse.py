"""Parquet tables with atomic multi-table commits.

A load reads the table it replaces, may modify several tables and can be killed at any point, so overwriting in place
is unsafe. Instead, data is always written to a new folder, and a small versioned manifest lists the folders that
make up each table. Changes become visible to readers only when the next manifest is committed.
"""

import json
import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from threading import Lock, RLock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.schema import Table
from tillhouse.session import create_literal_dataframe
from tillhouse.sources import buckets, layers
from tillhouse.sources.filesystem import FileSystem, escape_glob
from tillhouse.sources.scratch import ScratchSpace, new_scratch_path

PERIOD_COLUMN = "period"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed while a transaction was open. The transaction was rolled back and can be retried."""


def _parse_period(folder: str) -> str:
    return folder.rpartition(f"/{PERIOD_COLUMN}=")[2]


class Version:
    """A snapshot of the tables listed in one manifest, isolated from later loads.

    `marks` holds job progress markers, which are committed atomically with the data they describe.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, dict], marks: dict):
        self.spark = spark
        self.tables = tables
        self.marks = marks
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.folders(name))

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, for tools that read Parquet directly."""
        return list(self.tables[name]["folders"]) if name in self else []

    def edition(self, name: str) -> str:
        """Return a version token that changes whenever the table is appended to or replaced."""
        return "".join(self.folders(name)[-1:])

    def periods(self, name: str, periods: Collection[str]) -> DataFrame:
        """Read only the given partitions of a table partitioned by period."""
        return self._read(
            name,
            [
                folder
                for folder in self.folders(name)
                if _parse_period(folder) in periods
            ],
        )

    def folders_by_period(self, name: str) -> Counter[str]:
        """Count the folders in each period. An unpartitioned folder counts as its own period."""
        return Counter(map(_parse_period, self.folders(name)))

    def working_copy(self, root: str | None = None) -> "Warehouse":
        """Create a warehouse as a shallow clone of this version, sharing its data files instead of copying them.

        A `root` that already holds data is rejected, as its summaries and progress markers would not match the clone.
        """
        clone = Warehouse(self.spark, root or new_scratch_path(self.spark, "warehouse"))
        with clone.step() as txn:
            if any(map(txn.folders, txn.tables)):
                raise FileExistsError(f"The warehouse {clone.root} already holds data")
            txn.tables.update(deepcopy(self.tables))
        return clone

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read a table's folders. They are immutable, so the DataFrame is reused to avoid listing files again."""
        schema = self.tables[name]["schema"]
        if not folders:
            return create_literal_dataframe(self.spark, [], schema)
        cache_key = (schema, *folders)
        if cache_key not in self._opened:
            reader = self.spark.read.schema(schema)
            self._opened[cache_key] = reader.parquet(
                *map(escape_glob, folders), recursiveFileLookup=True
            )
        return self._opened[cache_key]


class Transaction(Version):
    """A set of changes committed atomically. Uncommitted writes are visible only within the transaction.

    Its jobs may run concurrently. Jobs that read and then replace the same table must hold `lock`.
    """

    def __init__(self, base_version: Version, root: str, scratch: ScratchSpace):
        super().__init__(
            base_version.spark,
            deepcopy(base_version.tables),
            deepcopy(base_version.marks),
        )
        self.scratch = scratch
        self.lock = Lock()
        self.written: list[str] = []
        self._root = root

    def create(self, table: Table, folders: Sequence[str] = ()) -> None:
        """Register a table that is either empty or backed by existing Parquet data, which is never modified."""
        self.tables[table.name] = {"schema": table.ddl, "folders": list(folders)}

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read back the written rows, including any columns outside its schema."""
        return self._write(table, df, keep=False)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to the table, creating it if needed, and read back the written rows."""
        return self._write(table, df, keep=True)

    def append_bucketed(self, table: Table, df: DataFrame, num_buckets: int) -> None:
        """Append `df` bucketed by the table's key, to be read with `buckets.read`."""
        folder = self._new_folder(table)
        buckets.write(df, folder, table.key, num_buckets)
        self._add(table, [folder])

    def append_by_period(
        self,
        table: Table,
        df: DataFrame,
        period: Column,
        replacing: Collection[str] = (),
    ) -> None:
        """Append `df` partitioned by `period`, dropping the existing folders of the periods in `replacing`."""
        new_folders = self._write_periods(
            table, df.select(*table.columns, period.alias(PERIOD_COLUMN))
        )
        self.create(
            table,
            [
                path
                for path in self.folders(table.name)
                if _parse_period(path) not in replacing
            ]
            + new_folders,
        )

    def replace_by_period(self, table: Table, df: DataFrame, period: Column) -> None:
        """Overwrite the `period` partitions present in `df` and keep the others (dynamic partition overwrite).

        The rebalance hint writes a small partition as one file and splits a large one across tasks.
        """
        new_folders = self._write_periods(
            table,
            df.select(*table.columns, period.alias(PERIOD_COLUMN)).hint(
                "rebalance", PERIOD_COLUMN
            ),
        )
        latest_by_period = {
            _parse_period(path): path for path in self.folders(table.name) + new_folders
        }
        self.create(
            table, [latest_by_period[name] for name in sorted(latest_by_period)]
        )

    def _write(self, table: Table, df: DataFrame, keep: bool) -> DataFrame:
        folder = self._new_folder(table)
        df.write.parquet(folder)
        (self._add if keep else self.create)(table, [folder])
        return self.spark.read.schema(df.schema).parquet(escape_glob(folder))

    def _write_periods(self, table: Table, df: DataFrame) -> list[str]:
        folder = self._new_folder(table)
        df.write.partitionBy(PERIOD_COLUMN).parquet(folder)
        names = FileSystem(self.spark, folder).names(folder)
        return [
            f"{folder}/{name}" for name in names if name.startswith(f"{PERIOD_COLUMN}=")
        ]

    def _add(self, table: Table, folders: Sequence[str]) -> None:
        self.tables.setdefault(table.name, {"schema": table.ddl, "folders": []})[
            "folders"
        ].extend(folders)

    def _new_folder(self, table: Table) -> str:
        folder = f"{self._root}/{table.layer}/{table.name}/{uuid4().hex}"
        self.written.append(folder)
        return folder


class Warehouse:
    """The tables stored under one root folder. `warehouse[name]` reads a table's latest committed version.

    Only one writer is supported at a time. Transactions from jobs that share this instance, such as streams, are
    serialized. A transaction that conflicts with any other writer's commit fails with `ConcurrentWriteError`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.absolute(root)
        manifest_matches = (
            re.fullmatch(r"(\d+)\.json", name)
            for name in self.files.names(f"{self.root}/manifests")
        )
        self._turn = RLock()
        self._number = max(
            (int(match[1]) for match in manifest_matches if match), default=0
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.current()[name]

    def __contains__(self, name: str) -> bool:
        return name in self.current()

    def current(self) -> Version:
        """Return the latest committed version. Reuse it throughout a report that needs a consistent snapshot."""
        return self._version(self._newest())

    @contextmanager
    def step(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit. On error, roll back by deleting the folders it wrote."""
        with self._turn, ScratchSpace(self.spark) as scratch:
            version_number = self._newest()
            base_version = self._version(version_number)
            txn = Transaction(base_version, self.root, scratch)
            try:
                yield txn
            except BaseException:
                self._discard(txn)
                raise
            if (txn.tables, txn.marks) != (base_version.tables, base_version.marks):
                self._publish(txn, version_number + 1)
                layers.refresh_table_views(
                    self.spark, self.root, base_version.folders, txn.folders
                )

    def _publish(self, txn: Transaction, version_number: int) -> None:
        manifest = json.dumps(
            {"tables": txn.tables, "marks": txn.marks}, indent=1, sort_keys=True
        )
        try:
            self.files.publish_text(self._manifest_path(version_number), manifest)
        except FileExistsError:
            self._discard(txn)
            raise ConcurrentWriteError(self.root) from None

    def _discard(self, txn: Transaction) -> None:
        for folder in txn.written:
            self.files.remove(folder)

    def _newest(self) -> int:
        version_number = self._number
        while self.files.exists(self._manifest_path(version_number + 1)):
            version_number += 1
        self._number = version_number
        return version_number

    def _version(self, version_number: int) -> Version:
        if version_number == 0:
            return Version(self.spark, {}, {})
        return Version(
            self.spark,
            **json.loads(self.files.read_text(self._manifest_path(version_number))),
        )

    def _manifest_path(self, version_number: int) -> str:
        return f"{self.root}/manifests/{version_number:010d}.json"
