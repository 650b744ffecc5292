"""Reduce each document's shingle set to its overlap with the rest of the corpus.

Shingles are bucketed by fingerprint to build their posting lists. A shingle that occurs in only one document cannot
contribute to any intersection and is dropped. Shingles with identical posting lists are interchangeable, and are
merged into a single weighted token. A duplicated page or passage then becomes one token instead of hundreds.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, flatten

from tillhouse.llm.batches import (
    to_list_array,
    delta_encode,
    delta_decode,
    group_sorted_batches,
    map_text_batches,
)
from tillhouse.llm.words import splitmix64, build_shingle_sets, is_run_start
from tillhouse.sources.scratch import ScratchSpace

SHINGLES_PER_BUCKET = 2_000_000
TEXT_BATCH_BYTES = 4 << 20
MAX_TASKS = 100_000

# A shingle is hot if it would fill this fraction of a bucket. The sample is sized to contain it about this many times.
HOT_SHINGLE_FRACTION = 0.05
HOT_SHINGLE_OCCURRENCES = 20
MAX_HOT_SHINGLES = 1_000_000

_PROFILE_SCHEMA = (
    "doc_id long, size long, tokens array<struct<token long, weight long>>"
)

Columns = Mapping[str, np.ndarray | pa.Array]


def build_overlap_profiles(
    docs: DataFrame,
    width: int,
    scratch: ScratchSpace,
    bucket_shingles: int = SHINGLES_PER_BUCKET,
) -> DataFrame:
    """Return one row per non-null `doc_id` with its shingle set's `size` and shared `tokens` (`token`, `weight`).

    The intersection size of two sets is the total weight of their common tokens. Tokens follow a global order, rarest
    first. Rows with the same id form one set. Shingles and tokens are 64-bit fingerprints.
    """
    docs = docs.where(col("doc_id").isNotNull())
    sizes = scratch.store(
        map_text_batches(
            docs, partial(_count_shingles, width=width), "doc_id long, size long"
        )
    )
    total_shingles = sizes.agg(F.sum("size")).first()[0] or 0
    buckets = max(
        math.ceil(total_shingles / bucket_shingles),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    hot = _estimate_hot_shingles(docs, width, HOT_SHINGLE_FRACTION * bucket_shingles)

    build_postings = partial(_bucket_shingles, width=width, buckets=buckets, hot=hot)
    postings = map_text_batches(
        docs, build_postings, _packed_bucket_schema("shingle"), TEXT_BATCH_BYTES
    )
    token_schema = _packed_bucket_schema("holders", "token", "weight")
    doc_tokens = _map_buckets(
        postings,
        buckets,
        partial(_find_shared_shingles, buckets=buckets, hot=hot),
        token_schema,
    )
    profiles = _map_buckets(doc_tokens, buckets, _aggregate_profiles, _PROFILE_SCHEMA)
    return (
        profiles.unionByName(sizes, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.sum("size").alias("size"), flatten(collect_list("tokens")).alias("tokens")
        )
    )


def _count_shingles(ids: pa.Array, texts: pa.StringArray, width: int) -> Columns:
    return {
        "doc_id": ids,
        "size": np.bincount(build_shingle_sets(texts, width)[0], minlength=len(ids)),
    }


def _estimate_hot_shingles(
    docs: DataFrame, width: int, min_doc_frequency: float
) -> pd.Series:
    """Estimate the document frequency of hot shingles. The estimates affect work distribution, never the results."""
    fraction = min(HOT_SHINGLE_OCCURRENCES / min_doc_frequency, 1.0)

    def extract_shingles(_: pa.Array, texts: pa.StringArray) -> Columns:
        return {"shingle": build_shingle_sets(texts, width)[1].view(np.int64)}

    counts = (
        map_text_batches(
            docs.sample(fraction, seed=1), extract_shingles, "shingle long"
        )
        .groupBy("shingle")
        .count()
    )
    hot = (
        counts.where(col("count") >= HOT_SHINGLE_OCCURRENCES)
        .orderBy(desc("count"))
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    return pd.Series(
        (hot["count"].to_numpy() / fraction).astype(np.int64), hot["shingle"].to_numpy()
    )


def _bucket_shingles(
    ids: pa.Array, texts: pa.StringArray, width: int, buckets: int, hot: pd.Series
) -> Columns:
    """Assign each shingle to a bucket, salting hot shingles with the document id to avoid skew."""
    doc_index, shingles = build_shingle_sets(texts, width)
    doc_id = ids.to_numpy()[doc_index]
    shingle = shingles.view(np.int64)
    bucket_key = shingles.copy()
    is_hot = hot.index.get_indexer(shingle) >= 0
    bucket_key[is_hot] += splitmix64(doc_id[is_hot])
    return _pack_by_bucket(bucket_key, buckets, doc_id=doc_id, shingle=shingle)


def _find_shared_shingles(
    doc_id: np.ndarray, shingle: np.ndarray, buckets: int, hot: pd.Series
) -> Columns:
    """Return each document's shared tokens in this bucket. Duplicate postings are reported with `holders` set to 0."""
    is_candidate = pd.Series(shingle).duplicated(keep=False).to_numpy() | (
        hot.index.get_indexer(shingle) >= 0
    )
    (shingle, doc_id), counts = _sum_by_key(
        [shingle[is_candidate], doc_id[is_candidate]],
        np.ones(is_candidate.sum(), np.int64),
    )
    run_starts = np.flatnonzero(is_run_start(shingle))
    run_lengths = np.diff(run_starts, append=len(shingle))
    holders = np.repeat(run_lengths, run_lengths)
    token = np.repeat(
        np.add.reduceat(splitmix64(doc_id), run_starts), run_lengths
    ).view(np.int64)

    # A bucket has only part of a hot shingle's posting list, so each hot shingle remains a separate token.
    hot_index = hot.index.get_indexer(shingle)
    holders[hot_index >= 0], token[hot_index >= 0] = (
        hot.to_numpy()[hot_index[hot_index >= 0]],
        shingle[hot_index >= 0],
    )

    shared = np.stack([doc_id, holders, token, np.ones_like(doc_id)])[:, holders > 1]
    duplicates = np.stack([doc_id, 0 * holders, 0 * token, counts - 1])[:, counts > 1]
    *keys, weight = np.hstack([shared, duplicates])
    (doc_id, holders, token), weight = _sum_by_key(keys, weight)
    return _pack_by_bucket(
        splitmix64(doc_id),
        buckets,
        doc_id=doc_id,
        holders=holders,
        token=token,
        weight=weight,
    )


def _aggregate_profiles(
    doc_id: np.ndarray, holders: np.ndarray, token: np.ndarray, weight: np.ndarray
) -> Columns:
    """Aggregate each document's token weights, and compute its size correction for duplicate shingles."""
    (doc_id, holders, token), weight = _sum_by_key([doc_id, holders, token], weight)
    run_starts = np.flatnonzero(is_run_start(doc_id))
    is_shared = holders > 0
    tokens = pa.StructArray.from_arrays(
        [token[is_shared], weight[is_shared]], ["token", "weight"]
    )
    offsets = np.searchsorted(
        np.flatnonzero(is_shared), np.append(run_starts, len(doc_id))
    )
    duplicate_counts = np.add.reduceat(weight * ~is_shared, run_starts)
    return {
        "doc_id": doc_id[run_starts],
        "size": -duplicate_counts,
        "tokens": to_list_array(tokens, offsets),
    }


def _sum_by_key(
    keys: list[np.ndarray], weights: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows of `keys` and the total weight of each."""
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    run_starts = np.flatnonzero(is_run_start(*keys))
    return [key[run_starts] for key in keys], np.add.reduceat(
        weights[order], run_starts
    )


def _packed_bucket_schema(*names: str) -> str:
    return ", ".join(
        [
            "bucket int",
            "steps array<byte>",
            *(f"{name} array<long>" for name in ("jumps", *names)),
        ]
    )


def _pack_by_bucket(
    bucket_key: np.ndarray, buckets: int, doc_id: np.ndarray, **columns: np.ndarray
) -> Columns:
    """Pack entries into one row of arrays per bucket, which shuffles much faster than one row per entry."""
    bucket = (bucket_key % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    run_starts = np.flatnonzero(is_run_start(bucket[order]))
    offsets = np.append(run_starts, len(order))
    steps, jumps = delta_encode(doc_id[order], offsets)
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return {
        "bucket": bucket[order[run_starts]].astype(np.int32),
        "steps": steps,
        "jumps": jumps,
        **list_columns,
    }


def _map_buckets(
    packed: DataFrame, buckets: int, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Apply `func` to each bucket's entries. Buckets are assigned to tasks round-robin, as hashing would be uneven."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, bucket_batches in group_sorted_batches(batches, "bucket"):
            list_columns = (
                pa.Table.from_batches(bucket_batches).drop_columns("bucket").columns
            )
            steps, jumps, *columns = (
                pc.list_flatten(column).to_numpy() for column in list_columns
            )
            del list_columns
            yield pa.record_batch(func(delta_decode(steps, jumps), *columns))

    partitioned = packed.repartitionById(
        min(buckets, MAX_TASKS), col("bucket") % MAX_TASKS
    )
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        process_partition, schema
    )
