import random
import struct
import zlib
from collections import Counter
from itertools import chain

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparison import rows
from tests.llm.corpora import corpus, sort_rows, make_edge_case_documents, write_corpus
from tillhouse.llm.bin_completion import best_fit_decreasing, pack_bins, lower_bound
from tillhouse.llm.corpus import resolve_tokenizer_path
from tillhouse.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tillhouse.llm.queries import packed_sequences
from tillhouse.llm.tokens import ByteLevelTokenizer


@pytest.fixture(scope="module")
def library_ids():
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def tokenizer() -> ByteLevelTokenizer:
    return ByteLevelTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))


def split_into_chunks(ids: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    return [
        (max(end - capacity, 0), ids[max(end - capacity, 0) : end])
        for end in range(len(ids), 0, -capacity)
    ][::-1]


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count, using bitmask DP over (bin count, last bin's load) for each item subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        candidates = [
            (*best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in candidates
            )
        )
    return best[-1][0]


def test_packs_each_token_once_with_near_optimal_sequence_count(
    spark, sample_documents, library_ids, tmp_path
):
    documents = [
        *sample_documents,
        *make_edge_case_documents(),
        *((n, " a" * n) for n in (1_022, 1_023, 1_024, 2_047)),
    ]
    packed_df = packed_sequences(spark, write_corpus(tmp_path, documents))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    actual = rows(packed_df)
    assert [row[:5] for row in actual] == sort_rows(
        (
            doc_id,
            piece_index,
            start,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        for doc_id, text in documents
        for piece_index, (start, ids) in enumerate(
            split_into_chunks([*library_ids(text), 2], 1_024)
        )
    )
    sequence_lengths = {}
    for sequence_id, offset, length in sorted((*row[5:], row[3]) for row in actual):
        assert (
            offset == sequence_lengths.get(sequence_id, 0) and offset + length <= 1_024
        )
        sequence_lengths[sequence_id] = offset + length
    assert len(sequence_lengths) <= 1.005 * lower_bound(
        [row[3] for row in actual], 1_024
    )


def test_assembled_sequences_preserve_pieces_across_pools(
    spark, tokenizer, library_ids
):
    pieces_df = tokenize_and_split(
        corpus(spark, make_edge_case_documents()),
        tokenizer.encode,
        capacity=16,
        end_id=2,
    )
    sequences = rows(
        assemble_sequences(pieces_df, pack_pieces(pieces_df, 16, pool_pieces=20)),
        "ids",
        "offsets",
    )
    actual = [
        ids[start:end]
        for ids, offsets in sequences
        for start, end in zip(offsets, [*offsets[1:], None])
    ]
    expected = [
        ids
        for _, text in make_edge_case_documents()
        for _, ids in split_into_chunks([*library_ids(text), 2], 16)
    ]
    assert (
        sorted(actual) == sorted(expected)
        and max(len(ids) for ids, _ in sequences) == 16
    )


def test_duplicate_rows_are_balanced_across_pools(spark, tokenizer):
    documents = [(None, "one two")] * 403 + [(n, "one") for n in range(97)]
    pieces_df = tokenize_and_split(
        corpus(spark, documents), tokenizer.encode, capacity=16, end_id=2
    )
    actual = rows(
        pack_pieces(pieces_df, 16, pool_pieces=50), "doc_id", "sequence_id", "offset"
    )
    assert [row[:1] for row in actual] == sort_rows(
        document[:1] for document in documents
    )
    assert len({row[1:] for row in actual}) == len(documents)
    pool_sizes = Counter(sequence_id >> 32 for _, sequence_id, _ in actual)
    assert len(pool_sizes) == 10 and max(pool_sizes.values()) <= 60


def test_word_deduplication_preserves_token_ids(tokenizer, library_ids):
    rng = random.Random(1)
    fragments = [*"   \n\t\xa0\u2003\u3000\x85'aé7€.,", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=n % 12)) for n in range(6_000)]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )
    assert tokenizer.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


def test_bin_completion_is_optimal_and_improves_on_best_fit():
    rng, improved_count = random.Random(2), 0
    for trial in range(400):
        sizes = [
            rng.randint(*[(1, 30), (5, 16), (6, 13)][trial % 3])
            for _ in range(rng.randint(6, 10))
        ]
        bins = pack_bins(sizes, 30, max_steps=100_000)
        assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 30
        assert lower_bound(sizes, 30) <= len(bins) == optimal_bin_count(sizes, 30)
        improved_count += len(bins) < len(best_fit_decreasing(sizes, 30))
    assert improved_count > 10


def test_falls_back_to_best_fit_with_zero_step_budget():
    sizes = [5, 4, 4, 3, 2, 2]
    assert [len(pack_bins(sizes, 10, max_steps)) for max_steps in (0, 100)] == [3, 2]
    assert pack_bins([], 10, 100) == []
