"""Read a folder of CSV files whose column layouts vary between files.

Spark's CSV source applies one header to every file and drops whitespace-only lines, so the files are read as text
instead, which also splits large files across tasks. The first scan records each split's first line and line count. The
second joins each line to its own file's header and parses however many fields the line contains. A single query plan
handles any number of files and layouts. Multiline fields are not supported.

For example, the feed `sales` with target table `fact_sales` matches `sales.csv`, `sales_*.csv`, `fact_sales.csv`,
`fact_sales_*.csv` and everything under `sales/` or `feed=sales/`. A file's name is its path relative to the delivery
folder. Numbered part files under a `file_name=<name>` folder are treated as a single file with that name.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    col,
    collect_set,
    concat,
    count_distinct,
    expr,
    last,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.text import normalise_key
from tillhouse.functions.vectors import array_literal
from tillhouse.operators.lookup import lookup
from tillhouse.operators.merge import union_all
from tillhouse.schema import SOURCE_LINE_COLUMNS, Feed
from tillhouse.session import default_settings, create_literal_dataframe
from tillhouse.sources.filesystem import FileSystem, escape_glob
from tillhouse.sources.scratch import ScratchSpace
from tillhouse.sources.size import single_partition_if_small

_LINES_SCHEMA = "split struct<path: string, start: bigint>, line string"

# Matches a field and its trailing comma. Quoted commas are part of the field; an escaped quote ("") closes and reopens it.
_FIELD_PATTERN = '((?:"[^"]*+")*+[^,]*+),'


def file_pattern(folder: str, feed: Feed) -> str:
    """Return the glob pattern for a feed's files in a delivery folder."""
    file_globs = [
        stem + suffix
        for stem in (feed.name, feed.target.name)
        for suffix in (".csv", "_*.csv")
    ]
    return (
        escape_glob(folder)
        + "/{"
        + ",".join([*file_globs, feed.name, f"feed={feed.name}"])
        + "}"
    )


def read_lines(reader: DataFrameReader | DataStreamReader, pattern: str) -> DataFrame:
    """Read a feed's files as a batch or stream of text lines, in the schema that `Delivery` expects."""
    split = struct(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("start"),
    )
    return reader.text(pattern, recursiveFileLookup=True).select(
        split.alias("split"), col("value").alias("line")
    )


class Delivery:
    """The raw lines of a delivery, with three methods for mapping their fields to a feed's columns.

    Each returns `file_name`, the 1-based `line_position` in that file, and the feed's columns as untrimmed strings.
    Empty lines are skipped and extra fields are ignored; missing and empty fields are null.
    """

    def __init__(
        self,
        folder: str,
        lines_by_feed: Mapping[Feed, DataFrame],
        scratch: ScratchSpace,
    ):
        self._lines = {
            feed: df.withColumn("place", monotonically_increasing_id())
            for feed, df in lines_by_feed.items()
        }
        all_lines_df = union_all(
            df.withColumn("feed", lit(feed.name)) for feed, df in self._lines.items()
        )
        self._splits = scratch.store(
            _describe_splits(
                all_lines_df, FileSystem(scratch.spark, folder).absolute(folder)
            )
        )

    @classmethod
    @contextmanager
    def open(
        cls,
        folder: str,
        feeds: Iterable[Feed],
        scratch: ScratchSpace,
        line_sep: str | None = None,
    ) -> Iterator[Self]:
        """Open the files of `feeds` for use within the context. Lines end in LF, CRLF or CR unless `line_sep` is set."""
        spark = scratch.spark
        fs = FileSystem(spark, folder)
        reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read

        def read_or_empty(pattern: str) -> DataFrame:
            return (
                read_lines(reader, pattern)
                if fs.has_match(pattern)
                else create_literal_dataframe(spark, [], _LINES_SCHEMA)
            )

        # Both scans must produce the same splits, even if executors are added or removed between them.
        with default_settings(
            spark,
            {
                "spark.sql.files.minPartitionNum": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        ):
            yield cls(
                folder,
                {feed: read_or_empty(file_pattern(folder, feed)) for feed in feeds},
                scratch,
            )

    def file_count(self, feed: Feed) -> int:
        """Return the number of files in the feed, including header-only files."""
        return self._file_counts.get(feed.name, 0)

    def layouts(self, feed: Feed) -> DataFrame:
        """Return each split's header `names` and the 1-based `positions` of the feed's columns in it (0 if missing)."""
        splits_df = self._splits.filter(col("feed") == feed.name).withColumn(
            "fields", _split_fields("header")
        )
        headers_df = splits_df.withColumn(
            "names", expr(f"transform(fields, field -> {_unquote_sql('field')})")
        )
        return headers_df.withColumn("positions", _header_positions(feed.columns))

    def header_verdicts(self, feed: Feed) -> DataFrame:
        """Return `layouts` with header validation results, ignoring case and trailing spaces in column names.

        A header is `accepted` if it has no `unknown_columns` and no duplicate columns. It may have `absent_columns`.
        """
        expected_columns = [name.upper() for name in feed.columns]
        normalized_df = self.layouts(feed).withColumn(
            "names", transform("names", lambda name: normalise_key(name))
        )
        unknown_count = size(
            F.filter("names", lambda name: name.isNull() | ~name.isin(expected_columns))
        )
        return normalized_df.withColumn(
            "positions", _header_positions(expected_columns)
        ).withColumns(
            {
                "accepted": (unknown_count == 0)
                & (size(array_distinct("names")) == size("names")),
                "unknown_columns": unknown_count,
                "absent_columns": len(expected_columns)
                - size(array_remove("positions", 0)),
            }
        )

    def by_declared_names(self, feed: Feed, defaults: bool = False) -> DataFrame:
        """Map fields to the feed's columns by exact header name.

        With `defaults`, a column missing from a file gets its default value and is listed in `defaulted_columns`.
        Empty values are never defaulted.
        """
        return self._bind(feed, self.layouts(feed), defaults)

    def by_accepted_headers(self, feed: Feed) -> DataFrame:
        """Read only the files that `header_verdicts` accepts."""
        return self._bind(
            feed, self.header_verdicts(feed).filter("accepted"), defaults=False
        )

    def by_position(self, feed: Feed, separator: str = ",") -> DataFrame:
        """Map fields to the feed's columns by position, ignoring the header. Quotes are treated as literal characters."""
        pattern = separator if separator in ",;\t" else rf"\Q{separator}\E"
        select_exprs = [
            f"nullif(get(fields, {index}), '') AS {name}"
            for index, name in enumerate(feed.columns)
        ]
        records_df = self._records(feed, self._splits).withColumn(
            "fields", F.split("line", pattern)
        )
        return records_df.selectExpr(*SOURCE_LINE_COLUMNS, *select_exprs)

    def _bind(self, feed: Feed, layouts_df: DataFrame, defaults: bool) -> DataFrame:
        # Compute indexes per split. Doing it per line makes the generated code too large for the JVM to compile.
        index_exprs = [
            f"positions[{index}] - 1 AS {name}_index"
            for index, name in enumerate(feed.columns)
        ]
        records_df = self._records(feed, layouts_df, *index_exprs).withColumn(
            "fields", _split_fields("line")
        )
        select_exprs, defaulted_exprs = [], []
        for field in feed.fields:
            value_expr = f"get(texts, {field.name}_index)"
            is_missing = f"{field.name}_index < 0"
            if defaults and field.default is not None:
                value_expr = f"if({is_missing}, '{field.default}', {value_expr})"
                defaulted_exprs.append(f"if({is_missing}, '{field.name}', NULL)")
            select_exprs.append(f"{value_expr} AS {field.name}")
        if defaulted_exprs:
            select_exprs.append(
                f"array_compact(array({', '.join(defaulted_exprs)})) AS defaulted_columns"
            )
        unquoted_df = records_df.withColumn(
            "texts", expr(f"transform(fields, field -> {_unquote_sql('field')})")
        )
        return unquoted_df.selectExpr(*SOURCE_LINE_COLUMNS, *select_exprs)

    def _records(
        self, feed: Feed, splits_df: DataFrame, *extra_exprs: str
    ) -> DataFrame:
        """Return the non-empty, non-header lines of `splits_df`, with their positions and the SQL `extra_exprs`."""
        metadata_df = splits_df.selectExpr(
            "split",
            "file_name",
            "first_place",
            "last_place",
            "first_position",
            *extra_exprs,
        )
        lines_df = lookup(self._lines[feed].filter("line <> ''"), metadata_df, "split")
        offset_expr = """if(
            place BETWEEN first_place AND last_place, place - first_place,
            raise_error(file_name || ' changed while it was being read')
        )"""
        records_df = lines_df.filter(f"{offset_expr} > 0 OR split.start > 0")
        return records_df.withColumn(
            "line_position", expr("first_position + place - first_place")
        )

    @cached_property
    def _file_counts(self) -> dict[str, int]:
        return dict(
            single_partition_if_small(self._splits)
            .groupBy("feed")
            .agg(count_distinct("file_name"))
            .collect()
        )


def _describe_splits(lines_df: DataFrame, folder: str) -> DataFrame:
    """Return one row per split with its `file_name`, `header`, row ID range and first line's position in the file."""
    path = col("split.path")
    start = col("split.start")
    splits_df = lines_df.groupBy("split").agg(
        # Including collect_set makes Spark use a hash aggregate instead of sorting all lines.
        collect_set("feed")[0].alias("feed"),
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        min_by("line", "place").alias("first_line"),
    )
    part_number = regexp_extract(path, "/part=(-?[0-9]+)/[^/]+$", 1).try_cast("bigint")
    running_window = Window.partitionBy("feed", "file_name").orderBy(
        part_number, path, start
    )
    # Every part of a file repeats the header, so count it only once.
    lines_after_first = col("last_place") - col("first_place")
    last_position = 1 + F.sum(lines_after_first + (start > 0).cast("int")).over(
        running_window
    )
    header = last(when(start == 0, col("first_line")), ignorenulls=True).over(
        running_window
    )
    named_splits_df = splits_df.withColumn(
        "file_name", _extract_file_name(path, folder)
    )
    return named_splits_df.withColumns(
        {"header": header, "first_position": last_position - lines_after_first}
    ).drop("first_line")


def _split_fields(line_column: str) -> Column:
    return regexp_extract_all(concat(line_column, lit(",")), lit(_FIELD_PATTERN), 1)


def _unquote_sql(field: str) -> str:
    unquoted_expr = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN {field} LIKE '"%"' THEN {unquoted_expr} ELSE {field} END"""


def _header_positions(columns: list[str]) -> Column:
    return transform(
        array_literal(columns, "string"),
        lambda name: array_position("names", name).cast("int"),
    )


def _extract_file_name(path: Column, folder: str) -> Column:
    """Extract and percent-decode the `file_name=` partition value, falling back to the path relative to `folder`."""

    def percent_decode(text: Column) -> Column:
        return try_url_decode(replace(text, lit("+"), lit("%2B")))

    depth = sum(map(bool, folder.split("/")))
    relative_path = regexp_replace(path, f"^([^/]+/+){{{depth}}}", "")
    partition_value = regexp_extract(relative_path, "/file_name=([^/]+)/", 1)
    return when(
        partition_value != "", percent_decode(percent_decode(partition_value))
    ).otherwise(percent_decode(relative_path))
