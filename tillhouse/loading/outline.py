"""Summarise a large append-only table so that loads can assign keys and normalise labels without a full scan."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.schema import STAGING, Table
from tillhouse.sources.size import single_partition_if_small
from tillhouse.sources.warehouse import Transaction


class TableSummary(NamedTuple):
    """A table's distinct label combinations (`rows`) and its maximum primary and foreign key values (`highest`)."""

    rows: DataFrame
    highest: dict[str, int | None]


def refresh_table_summary(step: Transaction, table: Table) -> TableSummary:
    """Refresh and return the summary of `table`, which is persisted as `outline_<table>`.

    Only the first call scans the whole table. Keys always increase, so later calls filter on a high watermark and rely
    on Parquet statistics to skip the older data.
    """
    summary_name = f"outline_{table.name}"
    key_columns = [table.key, *(parent.key for parent in table.parents)]
    with step.lock:
        marker = step.marks.get(summary_name)
        if marker is None or marker["of"] != step.edition(table.name):
            df = step[table.name].select(*table.labels, *key_columns)
            if marker and (high_watermark := marker["highest"][table.key]) is not None:
                df = df.filter(col(table.key) > high_watermark).unionByName(
                    step[summary_name]
                )
            max_key_exprs = [F.max(key).alias(key) for key in key_columns]
            summary = (
                single_partition_if_small(df).groupBy(*table.labels).agg(*max_key_exprs)
            )
            written = step.replace(
                Table.shaped_like(summary, summary_name, STAGING), summary
            )
            marker = {
                "of": step.edition(table.name),
                "highest": single_partition_if_small(written)
                .agg(*max_key_exprs)
                .first()
                .asDict(),
            }
            step.marks[summary_name] = marker
        return TableSummary(step[summary_name], marker["highest"])
