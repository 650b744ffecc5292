"""Vectorised tokenisation of text batches into word offsets and 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import (
    flatten_to_bytes,
    lengths_to_offsets,
    positions_within_runs,
)

WHITE_SPACE = b" \t\n\v\f\r"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for each byte in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 output function, which is bijective."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


class Words:
    """A batch of texts split into words on separator bytes.

    `starts`, `lengths` and `owner` have one entry per word: its offset in `data`, its byte length and its text index.
    `counts` holds the word count of each text.
    """

    def __init__(self, texts: pa.StringArray, separators: bytes = WHITE_SPACE):
        # The padding terminates each text's last word, and lets any word be read eight bytes at a time.
        self.data, self._offsets = flatten_to_bytes(
            pc.binary_join_element_wise(texts, " " * 8, "")
        )
        boundaries = np.flatnonzero(
            np.diff(byte_lookup_table(separators).take(self.data), prepend=True)
        )
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.counts = np.diff(np.searchsorted(self.starts, self._offsets))
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count each text's bytes that are in `byte_values`, which must not include the space used for padding."""
        return np.diff(
            np.searchsorted(
                np.flatnonzero(byte_lookup_table(byte_values).take(self.data)),
                self._offsets,
            )
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values by text."""
        return np.diff(lengths_to_offsets(values)[lengths_to_offsets(self.counts)])

    def fingerprints(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        chunk_counts = (self.lengths + 7) // 8
        chunk_offsets = 8 * positions_within_runs(chunk_counts)
        remaining_bytes = np.repeat(self.lengths, chunk_counts) - chunk_offsets
        chunks = self._chunks(
            np.repeat(self.starts, chunk_counts) + chunk_offsets,
            np.minimum(remaining_bytes, 8),
        )
        return np.add.reduceat(
            splitmix64(chunks ^ splitmix64(remaining_bytes)),
            lengths_to_offsets(chunk_counts)[:-1],
        )

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each word's first `length` bytes (at most 8), skipping shorter words."""
        long_enough = self.lengths >= length
        return self.owner[long_enough], splitmix64(
            self._chunks(self.starts[long_enough], np.int64(length))
        )

    def windows(
        self, word_hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the `width`-word n-gram starting at each word, and whether it fits within its text."""
        positions = np.arange(len(word_hashes)) + self.owner * width
        padded = np.zeros(len(word_hashes) + (len(self.counts) + 1) * width, np.uint64)
        padded[positions] = word_hashes
        ngram_hashes = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            ngram_hashes *= _GOLDEN_RATIO
            ngram_hashes += padded[offset : offset - width]
        return (
            splitmix64(ngram_hashes[positions]),
            positions_within_runs(self.counts) + width <= self.counts[self.owner],
        )

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes from each start offset into a uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] << (8 * (8 - lengths)).astype(np.uint64)


def build_shingle_sets(
    texts: pa.StringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `width`-word shingles of each ASCII-lowercased text, as text indices and hashes.

    A text with fewer than `width` words yields a single shingle of all its words.
    """
    words = Words(pc.ascii_lower(texts))
    shingles, is_complete = words.windows(words.fingerprints(), width)
    keep_mask = is_complete | (positions_within_runs(words.counts) == 0)
    text_indices = words.owner[keep_mask]
    shingles = shingles[keep_mask]
    for start, end in pairwise(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
    ):
        shingles[start:end].sort()
    is_first_occurrence = is_run_start(text_indices, shingles)
    return text_indices[is_first_occurrence], shingles[is_first_occurrence]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed
