"""Read and write bucketed Parquet directories, which can be joined on the bucket key without a shuffle.

Spark keeps bucketing metadata only in its catalog, so each call registers an external table and immediately drops it.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import Table
from tillhouse.sources.filesystem import build_glob_patterns


def write(rows: DataFrame, path: str, key: str, count: int) -> None:
    """Write `rows` in `count` buckets by `key`, with one file per non-empty bucket."""
    with _temporary_table_name(rows.sparkSession) as name:
        # Spark reads the new table back, so disable globbing to stop it from treating the path as a pattern.
        writer = rows.repartition(count, key).write.option("__globPaths__", False)
        writer.bucketBy(count, key).saveAsTable(name, "parquet", path=path)


def read(
    spark: SparkSession, table: Table, paths: Sequence[str], count: int
) -> DataFrame:
    """Read sibling directories that were written in `count` buckets by the table's key."""
    (pattern,) = build_glob_patterns(paths)
    with _temporary_table_name(spark) as name:
        bucket_spec = f"CLUSTERED BY ({table.key}) INTO {count} BUCKETS"
        spark.sql(
            f"CREATE TABLE {name} ({table.ddl}) USING parquet {bucket_spec} LOCATION :pattern",
            {"pattern": pattern},
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"tillhouse_buckets_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
