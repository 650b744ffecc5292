"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into pools of bounded size, so that each pool reflects the corpus's length distribution.
The pools are packed in parallel using bin completion.
"""

import math
import zlib
from collections.abc import Callable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import (
    to_list_array,
    map_text_batches,
    lengths_to_offsets,
    positions_within_runs,
)
from tillhouse.llm.bin_completion import pack_bins
from tillhouse.sources.scratch import checkpoint

TEXT_BATCH_BYTES = 16 << 20

# Step budget for the bin-packing search: an amount per piece plus a fixed amount per pool.
STEPS_PER_PIECE = 40
STEPS_PER_POOL = 200_000

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECE_KEY_COLUMNS = ["doc_id", "piece", "length", "ids_crc32"]


def tokenize_and_split(
    docs: DataFrame,
    encode: Callable[[pa.StringArray], pa.ListArray],
    capacity: int,
    end_id: int,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into pieces of `capacity` tokens. Only the first may be shorter.

    Each piece has a `doc_id`, a 0-based `piece` index, the `start` and `length` of its token `ids`, and `ids_crc32`,
    their CRC-32 as little-endian 32-bit integers. An empty text yields one single-token piece. Rows with a null or
    duplicate `doc_id` are processed like any other.
    """

    def split_batch(
        doc_ids: pa.Array, texts: pa.StringArray
    ) -> dict[str, pa.Array | np.ndarray]:
        encoded = encode(texts)
        doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        ids = np.insert(
            encoded.flatten().to_numpy().astype("<i4", copy=False),
            lengths_to_offsets(doc_lengths - 1)[1:],
            end_id,
        )
        piece_counts = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece = positions_within_runs(piece_counts)
        ends = doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece) * capacity
        lengths = np.minimum(ends, capacity)
        offsets = lengths_to_offsets(lengths)
        return {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids_crc32": np.array(
                [zlib.crc32(ids[a:b]) for a, b in pairwise(offsets.tolist())], np.int64
            ),
            "ids": to_list_array(ids, offsets),
        }

    return map_text_batches(
        docs, split_batch, f"{_PIECE_SCHEMA}, ids array<int>", TEXT_BATCH_BYTES
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_pieces: int = 50_000
) -> DataFrame:
    """Assign a `sequence_id` and an `offset` within it to each piece from `tokenize_and_split`, dropping `ids`.

    The result is independent of input partitioning. Sequence ids are unique but not consecutive. Duplicate pieces are
    distributed round-robin, so each pool has about `pool_pieces` pieces even if one row is heavily duplicated.
    """

    def pack_pool(key: tuple[pa.Scalar], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ["length", *_PIECE_KEY_COLUMNS, "start"]]
        )
        pool = pool.select(_PIECE_COLUMNS).take(
            np.repeat(np.arange(len(pool)), pool["count"].to_numpy())
        )
        bins = pack_bins(
            pool["length"].to_pylist(),
            capacity,
            STEPS_PER_POOL + STEPS_PER_PIECE * len(pool),
        )
        piece_counts = list(map(len, bins))
        lengths = np.fromiter(chain.from_iterable(bins), np.int64)
        sequence_index = np.repeat(np.arange(len(bins)), piece_counts)
        pool_offsets = lengths_to_offsets(lengths)
        offset = (
            pool_offsets[:-1]
            - pool_offsets[lengths_to_offsets(piece_counts)[sequence_index]]
        )
        length_order = np.argsort(lengths, kind="stable")
        pool = pool.append_column(
            "sequence_id", pa.array(key[0].as_py() << 32 | sequence_index[length_order])
        )
        return pool.append_column("offset", pa.array(offset[length_order]))

    distinct_pieces = checkpoint(pieces.groupBy(*_PIECE_COLUMNS).count())
    num_pools = math.ceil(
        (distinct_pieces.agg(F.sum("count")).first()[0] or 1) / pool_pieces
    )
    return (
        _assign_pools(distinct_pieces, num_pools)
        .groupBy("pool")
        .applyInArrow(pack_pool, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def assemble_sequences(pieces: DataFrame, packed: DataFrame) -> DataFrame:
    """Build one training example per `sequence_id`, with its token `ids` and the start `offsets` of its pieces."""
    piece_tokens = pieces.select(
        struct(*_PIECE_KEY_COLUMNS).alias("identity"), "ids"
    ).dropDuplicates(["identity"])
    joined = packed.select(
        struct(*_PIECE_KEY_COLUMNS).alias("identity"), "sequence_id", "offset"
    ).join(piece_tokens, "identity")
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = joined.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        flatten("parts.ids").alias("ids"),
        col("parts.offset").alias("offsets"),
    )


def _assign_pools(distinct_pieces: DataFrame, num_pools: int) -> DataFrame:
    """Distribute each piece's copies round-robin, returning one row per piece and assigned `pool` with its `count`."""
    exploded = distinct_pieces.withColumn(
        "turn", explode(sequence(lit(0), least("count", lit(num_pools)) - 1))
    )
    pool = (
        pmod(xxhash64(*_PIECE_KEY_COLUMNS), lit(num_pools)) + col("turn")
    ) % num_pools
    return exploded.withColumns(
        {
            "pool": pool.cast("int"),
            "count": expr(f"(count - turn - 1) div {num_pools} + 1"),
        }
    )
