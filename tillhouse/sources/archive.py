"""Restore a delivery's files from an archive table that stores one row per line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, struct

from tillhouse.schema import STAGING, Table

FEED_LINES = Table.plain(
    "feed_lines",
    STAGING,
    file_name="string",
    feed="string",
    line_no="bigint",
    line_text="string",
)
LINES_PER_PART = 200_000

_FILE_KEYS = ["feed", "file_name"]


def unpack_files(
    lines_df: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write each archived file to a `feed=<feed>/file_name=<file_name>` partition directory.

    Files are split into parts so multiple tasks can write a large file in parallel. Each part starts with the
    file's header.
    """
    chunked_df = lines_df.withColumn("part", expr(f"line_no div {lines_per_part}"))
    file_window = Window.partitionBy(*_FILE_KEYS).orderBy("part")
    repeated_headers_df = (
        chunked_df.groupBy(*_FILE_KEYS, "part")
        .agg(F.min(struct("line_no", "line_text")).alias("opening"))
        .withColumn("header", first("opening").over(file_window))
        .filter(col("header.line_no") != col("opening.line_no"))
        .select(*_FILE_KEYS, "part", "header.*")
    )
    partitioned_df = chunked_df.unionByName(repeated_headers_df).repartition(
        *_FILE_KEYS, "part"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *_FILE_KEYS, "part", "line_no"
    ).drop("line_no")
    sorted_df.write.partitionBy(*_FILE_KEYS, "part").text(output_dir)
