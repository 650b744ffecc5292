"""Byte-level BPE encoding and decoding from a file of token ranks, as in the tiktoken library.

A regex splits each text into pieces. Within a piece, the adjacent token pair with the lowest rank is merged, with ties
going to the leftmost, until no mergeable pair remains. A segment tree over the piece's byte positions holds that pair
at its root. Each merge updates three leaves, so it takes O(log n) time for a piece of any length n.
"""

import base64
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.batches import (
    to_list_array,
    flatten_to_bytes,
    map_text_batches,
    lengths_to_offsets,
)

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pieces are deduplicated within each batch before merging, so larger batches save work.
TEXT_BATCH_BYTES = 4 << 20

# Minimum number of same-size segment trees needed to use the vectorised NumPy path.
MIN_VECTORISED_TREES = 32

# Tree nodes pack a rank in the high bits and a position in the low bits, so the minimum is the leftmost lowest rank.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_PAIR = 1 << 62


class Vocabulary:
    """A BPE vocabulary and its pre-tokenization pattern. Each token is a byte string whose rank is also its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.pattern = regex.compile(pattern)
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        token_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [token_by_id.get(rank) for rank in range(max(token_by_id) + 1)], pa.binary()
        )
        merges = [
            (ranks[token[:split_at]] << _POSITION_BITS | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        self.pairs, self.pair_ranks = np.array(merges, np.int64).reshape(-1, 2).T

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a file with one Base64-encoded token and its rank per line. Executors do not need the file."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces_by_text = [
            pa.array(self.pattern.findall(text), pa.string())
            for text in texts.to_pylist()
        ]
        pieces = pa.concat_arrays(pieces_by_text).dictionary_encode()
        merged = self._merge(pieces.dictionary).take(pieces.indices)
        return to_list_array(
            merged.values,
            merged.offsets.to_numpy()[
                lengths_to_offsets(list(map(len, pieces_by_text)))
            ],
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.values
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.if_else(
            ids.is_valid(),
            pc.binary_join(to_list_array(tokens, ids.offsets.to_numpy()), b""),
            None,
        )

    def _merge(self, pieces: pa.StringArray) -> pa.ListArray:
        """Apply BPE merges to every piece. A merged token is stored at its first byte, and -1 marks its other bytes."""
        data, offsets = flatten_to_bytes(pieces)
        ids = self.byte_ids[data]
        lengths = np.diff(offsets)
        padded_lengths = 1 << np.ceil(np.log2(lengths)).astype(int)
        for width in np.unique(padded_lengths).tolist():
            valid_mask = np.arange(width) < lengths[padded_lengths == width, None]
            positions = (
                offsets[:-1][padded_lengths == width, None] + np.arange(width)
            )[valid_mask]
            padded_ids = np.full(valid_mask.shape, -1)
            padded_ids[valid_mask] = ids[positions]
            if len(padded_ids) >= MIN_VECTORISED_TREES:
                ids[positions] = self._merge_abreast(padded_ids)[valid_mask]
            else:
                ids[positions] = np.array(
                    [self._merge_one(row) for row in padded_ids.tolist()]
                )[valid_mask]
        return to_list_array(
            ids[ids >= 0].astype(np.int32), lengths_to_offsets(ids >= 0)[offsets]
        )

    def _merge_one(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to one piece, padded with -1 to a power-of-two length."""
        width, ranks = len(ids), self._rank_by_pair
        ids, next_pos, prev_pos = (
            [*ids, -1],
            list(range(1, width + 2)),
            list(range(-1, width)),
        )
        tree = [_NO_PAIR] * (2 * width)

        def update_tree(position: int) -> None:
            rank = ranks.get(ids[position] << _POSITION_BITS | ids[next_pos[position]])
            node = width + position
            min_value = _NO_PAIR if rank is None else rank << _POSITION_BITS | position
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1

        for position in range(width):
            update_tree(position)
        while tree[1] < _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = tree[1] >> _POSITION_BITS, -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (right, left, max(prev_pos[left], 0)):
                update_tree(position)
        return ids[:width]

    def _merge_abreast(self, padded_ids: np.ndarray) -> np.ndarray:
        """Vectorised `_merge_one` for pieces of equal width. Each iteration applies one merge per unfinished piece."""
        num_pieces, width = padded_ids.shape
        # All arrays use the tree size as their stride, so a piece has the same offset in each.
        ids = np.hstack([padded_ids, np.full_like(padded_ids, -1)]).ravel()
        next_pos = np.arange(len(ids)) + 1
        prev_pos = np.arange(len(ids)) - 1
        tree_offsets = 2 * width * np.arange(num_pieces)
        prev_pos[tree_offsets] = tree_offsets

        def compute_leaves(positions: np.ndarray) -> np.ndarray:
            pair_indices = self._pair_index.get_indexer(
                ids[positions] << _POSITION_BITS | ids[next_pos[positions]]
            )
            return self._leaf_ranks[pair_indices] | positions

        trees = np.full((num_pieces, 2 * width), _NO_PAIR)
        trees[:, width:][padded_ids >= 0] = compute_leaves(np.flatnonzero(ids >= 0))
        for level_size in (width >> np.arange(1, width.bit_length())).tolist():
            children = trees[:, 2 * level_size : 4 * level_size]
            trees[:, level_size : 2 * level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        flat_trees = trees.ravel()

        while len(
            tree_offsets := tree_offsets[flat_trees[tree_offsets + 1] < _NO_PAIR]
        ):
            roots = flat_trees[tree_offsets + 1]
            left = roots & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = roots >> _POSITION_BITS, -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            positions, base = np.concatenate([right, left, prev_pos[left]]), np.tile(
                tree_offsets, 3
            )
            flat_trees[positions + width] = compute_leaves(positions)
            node = positions - base + width
            for _ in range(width.bit_length() - 1):
                node >>= 1
                child = base + 2 * node
                flat_trees[base + node] = np.minimum(
                    flat_trees[child], flat_trees[child + 1]
                )
        return ids.reshape(num_pieces, -1)[:, :width]

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _leaf_ranks(self) -> np.ndarray:
        return np.append(self.pair_ranks << _POSITION_BITS, _NO_PAIR)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's text, returning its `doc_id` and token `ids`.

    Null and duplicate document ids are preserved, empty text yields no tokens, and no string is treated as a special
    token. `with_decoded` adds a `decoded` column with the round-tripped bytes, computed in the same pass.
    """

    def encode_batch(doc_ids: pa.Array, texts: pa.StringArray) -> dict[str, pa.Array]:
        ids = vocabulary.encode(texts)
        return {"doc_id": doc_ids, "ids": ids} | (
            {"decoded": vocabulary.decode(ids)} if with_decoded else {}
        )

    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return map_text_batches(docs, encode_batch, schema, TEXT_BATCH_BYTES)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes, or to null if the array is null or contains a null or unknown id."""

    @arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return decoded(ids)
