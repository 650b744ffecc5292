import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from tests.awkward import generate_edge_case_tables
from tests.builders import write_snapshot
from tillhouse.session import build_session
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparison")

# Use all cores and allow two attempts per task.
MASTER = "local[*,2]"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # A time zone with daylight saving exposes accidental time zone conversions of TIMESTAMP_NTZ values.
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "20",
    }
    session = build_session(MASTER, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configure) -> None:
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def dying_tasks(spark, monkeypatch) -> None:
    """Simulate executor loss by failing each write task's first attempt after it has emitted its rows."""
    if spark.sparkContext.master != MASTER:
        pytest.skip("Spark was started before these tests, and may not retry tasks")
    original_write = DataFrame.write

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(
        DataFrame,
        "write",
        property(
            lambda df: original_write.fget(df.mapInArrow(fail_first_attempt, df.schema))
        ),
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def snapshot_of(spark, tmp_path_factory) -> Callable[..., Snapshot]:
    """Build a snapshot from rows keyed by table name; unspecified tables are empty."""
    return lambda **tables: Snapshot(
        spark, write_snapshot(tmp_path_factory.mktemp("snapshot"), **tables)
    )


@pytest.fixture
def warehouse_of(snapshot_of, tmp_path_factory) -> Callable[..., Warehouse]:
    """Build a warehouse from rows keyed by table name; unspecified tables are empty."""
    return lambda **tables: snapshot_of(**tables).working_copy(
        root=str(tmp_path_factory.mktemp("warehouse"))
    )
