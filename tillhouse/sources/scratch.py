"""Working files in the shared folder named by `spark.checkpoint.dir`, where they outlive any executor."""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import create_literal_dataframe
from tillhouse.sources.filesystem import FileSystem, escape_glob
from tillhouse.sources.size import is_broadcastable

MAX_LOCAL_ROWS = 2_000
MAX_MATERIALIZED_ROWS = 50_000


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be set except in local mode, which defaults to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/tillhouse/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, max_local_rows: int = MAX_MATERIALIZED_ROWS
) -> DataFrame:
    """Materialize `df` for lazy downstream reads without leaving a scratch table behind.

    Results of up to `max_local_rows` rows are embedded in the plan, where their size is known. Larger ones are checkpointed.
    """
    head = df.limit(max_local_rows + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(head, df.schema)
        if len(head) <= max_local_rows
        else checkpoint(df)
    )


class ScratchSpace:
    """A folder of intermediate tables.

    Unlike a checkpoint, a stored table supports column pruning and has a known size. When used as a context manager,
    the folder is deleted on exit; otherwise it is kept for the lazy DataFrames that read from it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def new_path(self) -> str:
        """Return a unique path under the scratch folder."""
        return f"{self._folder}/{uuid4().hex}"

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and return a DataFrame over the written files."""
        path = self.new_path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))

    def hold(self, df: DataFrame, max_local_rows: int = MAX_LOCAL_ROWS) -> DataFrame:
        """Like `store`, but embed the result in the plan to avoid a write when both it and its input are small."""
        if is_broadcastable(df):
            head = df.limit(max_local_rows + 1).collect()
            if len(head) <= max_local_rows:
                return create_literal_dataframe(self.spark, head, df.schema)
        return self.store(df)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        FileSystem(self.spark, self._folder).remove(self._folder)
