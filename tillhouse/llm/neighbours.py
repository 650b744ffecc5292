"""Exact nearest-neighbour search by cosine similarity, using a block matrix join on int8-quantised vectors.

Queries are hash-partitioned by `panel` and candidates by `lane`, and each task processes one pair of partitions tile by
tile. Multiplying the quantised vectors estimates each cosine within a guaranteed error bound. Only pairs that could
still be in a query's top k are rescored in double precision, so the result matches a brute-force search.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm.batches import group_sorted_batches

TILE_CELLS = 1 << 20

# NumPy has no fast integer matrix multiplication. Up to this dimension, int8 dot products are exact in float32.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2

_ROUNDING_TOLERANCE = 1e-9
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


class QuantisedBlock:
    """Equal-length vectors, with the int8 `codes`, quantisation `step` and `error` norm of each one's unit vector."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        self.vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(np.square(self.vectors).sum(axis=1))
        unit_vectors = self.vectors / self.norms[:, None]
        self.step = np.abs(unit_vectors).max(axis=1) / 127
        self.codes = np.rint(unit_vectors / self.step[:, None]).astype(np.int8)
        self.error = np.linalg.norm(
            unit_vectors - self.codes * self.step[:, None], axis=1
        )


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    panel_values: int = 1 << 21,
    lane_values: int = 1 << 25,
) -> DataFrame:
    """Return each query's `k` nearest candidates as `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

    Both inputs need a `vec_id` and an `embedding` array; other columns are ignored. A query never matches its own id,
    and ties go to the smaller id. Only vectors of equal length are compared. A row is skipped if its id is null, or
    if its vector is null, zero or contains a null or non-finite value. Rows with the same id count as one, using the
    best score among their vectors. Each task holds about `panel_values` query vector elements in memory and streams
    about `lane_values` candidate vector elements.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_panels = _compute_partition_count(queries, panel_values)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_lanes = max(
        _compute_partition_count(candidates, lane_values),
        math.ceil(2 * parallelism / num_panels),
    )

    def hash_partition(num_partitions: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")

    def replicate(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1)))

    query_side = queries.select(
        "*",
        hash_partition(num_panels).alias("panel"),
        replicate(num_lanes).alias("lane"),
        lit(0).alias("side"),
    )
    candidate_side = candidates.select(
        "*",
        replicate(num_panels).alias("panel"),
        hash_partition(num_lanes).alias("lane"),
        lit(1).alias("side"),
    )
    local_top_k = (
        query_side.union(candidate_side)
        .repartitionById(num_panels * num_lanes, col("panel") * num_lanes + col("lane"))
        .sortWithinPartitions("length", "side")
        .mapInArrow(partial(_search_partition, k=k), _NEIGHBOUR_SCHEMA)
    )
    merged = local_top_k.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def cosine_bounds(
    queries: QuantisedBlock, tile: QuantisedBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the cosine similarity of each query with each vector in the tile.

    For unit vectors q and c with quantisation errors e and f, the dot product's error is q·f + e·c - e·f.
    """
    dtype = np.float32 if tile.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    estimate = (queries.codes.astype(dtype) @ tile.codes.astype(dtype).T) * np.outer(
        queries.step, tile.step
    )
    margin = np.outer(1 + queries.error, 1 + tile.error) - (1 - _ROUNDING_TOLERANCE)
    return estimate - margin, estimate + margin


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    values = col("embedding").cast("array<double>")
    all_finite = forall(
        values, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid = vectors.filter(
        col("vec_id").isNotNull()
        & all_finite
        & exists(values, lambda value: value != 0)
    )
    return valid.select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("length")
    )


def _compute_partition_count(vectors: DataFrame, max_values: int) -> int:
    return math.ceil((vectors.agg(F.sum("length")).first()[0] or 1) / max_values)


def _search_partition(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Find each query's top `k` within one partition. For each vector length, queries must precede candidates."""
    for _, length_batches in group_sorted_batches(batches, "length"):
        queries, heaps = None, []
        for side, side_batches in group_sorted_batches(length_batches, "side"):
            if side == 0:
                queries = _block(pa.concat_batches(list(side_batches)))
                heaps = [[] for _ in queries.ids]
            elif queries is not None:
                tile_size = max(TILE_CELLS // len(heaps), k)
                for batch in side_batches:
                    for start in range(0, len(batch), tile_size):
                        _update_top_k(
                            heaps, k, queries, _block(batch[start : start + tile_size])
                        )
        results = [
            (queries.ids[row], ~inverted_id, score)
            for row, heap in enumerate(heaps)
            for score, inverted_id in heap
        ]
        if results:
            yield pa.record_batch(
                list(map(pa.array, zip(*results))), ["query_id", "vec_id", "score"]
            )


def _block(rows: pa.RecordBatch) -> QuantisedBlock:
    values = rows["embedding"].flatten().to_numpy().astype(np.float64)
    return QuantisedBlock(rows["vec_id"].to_numpy(), values.reshape(len(rows), -1))


def _update_top_k(
    heaps: list[list[tuple[float, int]]],
    k: int,
    queries: QuantisedBlock,
    tile: QuantisedBlock,
) -> None:
    """Merge a tile into each query's min-heap. Entries are `(score, ~id)`, so that the worst match is at the root."""
    lower, upper = cosine_bounds(queries, tile)
    is_self_match = queries.ids[:, None] == tile.ids
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    lower_by_id = np.where(is_self_match, -np.inf, lower)[
        :, np.unique(tile.ids, return_index=True)[1]
    ]
    if lower_by_id.shape[1] >= k:
        thresholds = np.maximum(
            thresholds, np.partition(lower_by_id, -k, axis=1)[:, -k]
        )
    needs_rescoring = (upper >= thresholds[:, None]) & ~is_self_match

    for row in np.flatnonzero(needs_rescoring.any(axis=1)):
        heap, columns = heaps[row], np.flatnonzero(needs_rescoring[row])
        scores = (tile.vectors[columns] * queries.vectors[row]).sum(axis=1) / (
            tile.norms[columns] * queries.norms[row]
        )
        for entry in sorted(
            zip(scores.tolist(), (~tile.ids[columns]).tolist()), reverse=True
        ):
            if len(heap) == k and entry <= heap[0]:
                break
            duplicate_indices = [
                i for i, (_, inverted_id) in enumerate(heap) if inverted_id == entry[1]
            ]
            if duplicate_indices:
                heap[duplicate_indices[0]] = max(heap[duplicate_indices[0]], entry)
                heapq.heapify(heap)
            elif len(heap) < k:
                heapq.heappush(heap, entry)
            else:
                heapq.heapreplace(heap, entry)
