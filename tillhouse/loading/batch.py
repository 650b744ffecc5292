"""Load a batch of staged rows into its warehouse table."""

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions.times import timestamp_literal
from tillhouse.loading.known_ids import MATCH_ID_COLUMN, refresh_id_index
from tillhouse.loading.lineage import LINEAGE, build_lineage
from tillhouse.loading.outline import refresh_table_summary
from tillhouse.loading.reading import cast_to_warehouse_schema
from tillhouse.loading.screening import (
    INSERTED,
    KEPT,
    OUTCOME,
    STORED_KEY,
    UPDATED,
    quarantine_partition,
    rejects,
    classify_staged_rows,
)
from tillhouse.operators.constraints import raise_on_violations, count_duplicate_keys
from tillhouse.operators.labels import normalize_labels, vocabulary
from tillhouse.operators.merge import overwrite_columns, union_all, has_changes
from tillhouse.operators.numbering import (
    count_partition_rows,
    get_max_key,
    assign_numbers_from_positions,
    with_partition_positions,
)
from tillhouse.schema import FACT_SALES, INSERTED_AT, SOURCE_LINE_COLUMNS, Feed, Tables
from tillhouse.session import create_literal_dataframe, run_concurrently
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.size import single_partition_if_small, is_broadcastable
from tillhouse.sources.warehouse import Transaction

log = logging.getLogger(__name__)

# A batch within this fraction of the broadcast threshold is classified in a single task.
SINGLE_TASK_FRACTION = 0.03


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: staged row counts by outcome, and the rows written.

    For a dimension, `written` is the whole table with each row's `action`. For the fact table, it is the new rows.
    """

    feed: Feed
    outcomes: Counter[str]
    written: DataFrame

    @property
    def staged(self) -> int:
        return self.outcomes.total()

    @property
    def inserted(self) -> int:
        return self.outcomes[INSERTED]

    @property
    def updated(self) -> int:
        return self.outcomes[UPDATED]

    @property
    def skipped(self) -> int:
        return self.staged - self.inserted - self.updated


class StagedBatch:
    """Staged rows, classified once and materialised so that the target table, quarantine and counts are consistent.

    `fingerprint` is a checksum of the raw values, independent of row order and arrival time.
    """

    def __init__(self, step: Transaction, feed: Feed, staged: DataFrame):
        self.step = step
        self.feed = feed
        target = feed.target
        self._keeps_ids = bool(target.parents) and not (
            is_broadcastable(staged) or is_broadcastable(step[target.name])
        )
        if self._keeps_ids:
            refresh_id_index(step, target, staged)
        classified = classify_staged_rows(
            feed, single_partition_if_small(staged, SINGLE_TASK_FRACTION), step
        )
        # xxhash64 skips nulls, so include a null flag for each column.
        row_hash = expr(
            f"xxhash64({', '.join(f'`{name}`, `{name}` IS NULL' for name in feed.columns)})"
        )
        with_positions = with_partition_positions(
            classified, [OUTCOME, *target.clustering, MATCH_ID_COLUMN]
        )
        self._rows = step.scratch.store(
            with_positions.withColumn("_digest", row_hash.cast("decimal(20,0)"))
        )
        self._blocks = count_partition_rows(
            self._rows, [OUTCOME], [F.sum("_digest").alias("digest")]
        )
        self.outcomes = sum(
            (Counter({block[OUTCOME]: block.size}) for block in self._blocks), Counter()
        )
        self.fingerprint = f"{self.outcomes.total()}:{sum(int(block.digest) for block in self._blocks)}"

    def rows(self, outcome: str) -> DataFrame:
        """Return the raw rows with the given outcome."""
        return self._rows.filter(col(OUTCOME) == outcome)

    def rejects(self) -> DataFrame:
        """Return the rejected rows, each with its `reason`."""
        return rejects(self._rows, self.feed)

    def load(
        self, at: datetime, quarantine: bool = True, revised: DataFrame | None = None
    ) -> LoadResult:
        """Apply the batch to its target table, and append rejected rows to the feed's quarantine table.

        Required columns and lengths were validated during classification. Duplicate keys raise `ConstraintViolation`
        before anything is written to the target. For a dimension, `revised` is an optional modified version of the
        table, with the same keys and ids, to write along with the batch.
        """
        target = self.feed.target
        jobs = [
            (
                partial(self._append, at)
                if target.parents
                else partial(self._merge, at, revised)
            )
        ]
        if quarantine and self.feed.quarantine.name not in self.step:
            self.step.create(self.feed.quarantine)
        if quarantine and self.outcomes.keys() - {INSERTED, UPDATED}:
            jobs.append(
                lambda: self.step.append_by_period(
                    self.feed.quarantine, self.rejects(), quarantine_partition()
                )
            )
        result = LoadResult(
            self.feed, self.outcomes, run_concurrently(self.step.spark, jobs)[0]
        )
        log.info(
            "%s: %d inserted, %d updated, %d skipped",
            target.name,
            result.inserted,
            result.updated,
            result.skipped,
        )
        return result

    def lineage(self) -> DataFrame:
        """Return a lineage row with each record's load outcome. The records must include their source file and line."""
        return build_lineage(self._keyed(self._rows), self.feed)

    def _append(self, at: datetime) -> DataFrame:
        """Append to the fact table. New keys exceed all stored keys, and classification has excluded existing ids."""
        target = self.feed.target
        empty_df = create_literal_dataframe(self.step.spark, [], target.ddl)
        if not self.outcomes[INSERTED]:
            return empty_df
        new_rows = self._new_rows(
            at, refresh_table_summary(self.step, target).rows, unique_among=empty_df
        )
        written = self.step.append(
            target,
            new_rows if is_broadcastable(new_rows) else _cluster_by_month(new_rows),
        )
        if self._keeps_ids:
            refresh_id_index(self.step, target, empty_df)
        return written

    def _merge(self, at: datetime, revised: DataFrame | None) -> DataFrame:
        """Upsert the batch into a dimension by rewriting the table. Skip the write if nothing has changed."""
        target = self.feed.target
        stored = self.step[target.name] if revised is None else revised
        merged = stored.withColumn("action", lit(KEPT))
        must_write = self.outcomes[INSERTED] or revised is not None
        if not (must_write or self.outcomes[UPDATED]):
            return merged
        if self.outcomes[UPDATED]:
            key = target.key
            update_columns = self.feed.overwrites
            updates = cast_to_warehouse_schema(
                self.rows(UPDATED), self.feed
            ).withColumnsRenamed({STORED_KEY: key, OUTCOME: "action"})
            if not must_write and not has_changes(stored, updates, key, update_columns):
                # Checkpoint because the result outlives the transaction and its materialised rows.
                return overwrite_columns(
                    merged, checkpoint(updates.select(key, "action")), key, ["action"]
                )
            merged = overwrite_columns(
                merged, updates, key, [*update_columns, "action"]
            )
        if self.outcomes[INSERTED]:
            new_rows = self._new_rows(at, stored, unique_among=stored)
            merged = merged.unionByName(new_rows.withColumn("action", lit(INSERTED)))
        return self.step.replace(target, merged)

    def _new_rows(
        self, at: datetime, stored: DataFrame, unique_among: DataFrame
    ) -> DataFrame:
        """Build the rows to insert: cast them, assign keys, normalise labels to match `stored` and add a timestamp."""
        target = self.feed.target
        inserts = cast_to_warehouse_schema(self.rows(INSERTED), self.feed)

        def assign_and_validate_keys() -> DataFrame:
            df = self._keyed(inserts)
            raise_on_violations(
                count_duplicate_keys(
                    single_partition_if_small(
                        union_all([df, unique_among], fill_missing=True)
                    ),
                    target,
                ),
                target,
            )
            return df

        def build_label_vocabulary() -> DataFrame:
            return self.step.scratch.hold(vocabulary(stored, inserts, target.labels))

        keyed, label_vocabulary = run_concurrently(
            self.step.spark, [assign_and_validate_keys, build_label_vocabulary]
        )
        return (
            normalize_labels(keyed, label_vocabulary, target.labels)
            .withColumn(INSERTED_AT, timestamp_literal(at))
            .select(target.columns)
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Add the surrogate key, if the table has one. The key is only valid for rows being inserted."""
        target = self.feed.target
        if not target.has_surrogate_key:
            return df
        insert_blocks = [block for block in self._blocks if block[OUTCOME] == INSERTED]
        return assign_numbers_from_positions(
            df, target.key, self._last_used_key, insert_blocks
        )

    @cached_property
    def _last_used_key(self) -> int:
        """The highest key in use. Includes orphaned sales' foreign keys, which would otherwise match a new row."""
        target, max_keys = self.feed.target, []
        if target != FACT_SALES:
            max_keys.append(get_max_key(self.step[target.name], target.key))
        if target in (FACT_SALES, *FACT_SALES.parents):
            max_keys.append(
                refresh_table_summary(self.step, FACT_SALES).highest[target.key] or 0
            )
        return max(max_keys)


def _cluster_by_month(sales: DataFrame) -> DataFrame:
    """Rebalance sales by month and sort each partition by date, so that each output file covers few months."""
    rebalanced = sales.withColumn("_month", expr("date_key div 100")).hint(
        "rebalance", "_month"
    )
    return rebalanced.drop("_month").sortWithinPartitions("date_key")


def load_staged(
    step: Transaction,
    feed: Feed,
    at: datetime,
    staging: Tables | None = None,
    lineage: bool = False,
) -> LoadResult:
    """Load a feed's staging table, read from `staging` if given. If `lineage` is set, record each row's outcome.

    The load is idempotent: reloading the same data changes no table, including the quarantine and lineage tables.
    """
    staged = (staging or step)[feed.staging.name]
    batch = StagedBatch(
        step,
        feed,
        staged.select(*feed.staging.columns, *(SOURCE_LINE_COLUMNS if lineage else ())),
    )
    is_rerun = (
        step.marks.get(_load_marker_name(feed), {}).get("fingerprint")
        == batch.fingerprint
    )
    result = batch.load(at, quarantine=not is_rerun)
    if lineage and (result.inserted or not is_rerun):
        step.append(LINEAGE, batch.lineage())
    step.marks[_load_marker_name(feed)] = {
        "fingerprint": batch.fingerprint,
        "staging": step.folders(feed.staging.name),
    }
    return result


def is_loaded(step: Transaction, feed: Feed) -> bool:
    """Return whether the feed's staging table has been loaded since it was last written."""
    return step.marks.get(_load_marker_name(feed), {}).get("staging") == step.folders(
        feed.staging.name
    )


def _load_marker_name(feed: Feed) -> str:
    return f"load_{feed.name}"
