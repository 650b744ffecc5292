"""Distributed connected components for graphs too large for a single task."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillhouse.llm.batches import coalesce_batches
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import ScratchSpace
from tillhouse.sources.size import single_partition_if_small

EDGES_PER_TASK = 2_000_000

_EDGES, _EDGE_BYTES = "node long, root long", 16


def connected_components(
    id_pairs: DataFrame, scratch: ScratchSpace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in `id_pairs` to its `root`, the smallest id in its component. Roots have no row of their own.

    Edges always point to the smaller id. The algorithm alternates between contracting each task's edges into stars and
    one step of pointer jumping. The first round contracts without a shuffle. Later rounds partition by source node,
    which avoids skew when many edges point to the same root.
    """
    edges = scratch.store(id_pairs.toDF("node", "root"))
    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    edges = scratch.store(
        edges.coalesce(num_partitions).mapInArrow(
            partial(_contract_edges, max_edges=edges_per_task), _EDGES
        )
    )
    while not _is_star_forest(edges):
        next_hops = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("next")
        )
        shortcut_edges = lookup(edges, next_hops, "root", "left").select(
            "node", coalesce("next", "root").alias("root")
        )
        edges = scratch.store(
            shortcut_edges.repartition(num_partitions, "node").mapInArrow(
                _contract_edges, _EDGES
            )
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every source node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.select("node").union(edges.select("root").distinct())
    return (
        single_partition_if_small(endpoints)
        .groupBy("node")
        .count()
        .filter(col("count") > 1)
        .count()
        == 0
    )


def _contract_edges(
    batches: Iterable[pa.RecordBatch], max_edges: float = math.inf
) -> Iterator[pa.RecordBatch]:
    return map(_to_star_edges, coalesce_batches(batches, _EDGE_BYTES * max_edges))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return edges that link each non-root node directly to the smallest id in its component within the batch."""
    ids, endpoints = np.unique(
        np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()]),
        return_inverse=True,
    )
    parent = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    non_root_mask = parent != np.arange(len(ids))
    return pa.record_batch(
        {"node": ids[non_root_mask], "root": ids[parent[non_root_mask]]}
    )
