import random
from collections import defaultdict
from collections.abc import Iterable
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import rows
from tests.llm.corpora import (
    Document,
    corpus,
    apply_random_edits,
    sort_rows,
    make_edge_case_documents,
    prose,
)
from tillhouse.llm import jaccard, overlap
from tillhouse.llm.batches import delta_encode, delta_decode, lengths_to_offsets
from tillhouse.llm.components import connected_components
from tillhouse.llm.queries import near_duplicates
from tillhouse.session import create_literal_dataframe
from tillhouse.sources.scratch import ScratchSpace


def build_shingle_sets(documents: list[Document], width: int = 5) -> dict[int, set]:
    sets = defaultdict(set)
    for doc_id, text in documents:
        words = (text or "").encode().lower().split()
        sets[doc_id] |= {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    return {doc_id: shingles for doc_id, shingles in sets.items() if doc_id is not None}


def brute_force_similar_pairs(
    sets: dict[int, set], threshold_pct: int = 80
) -> dict[tuple[int, int], float]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    pair_sizes = (
        (a, b, intersection, len(sets[a]) + len(sets[b]) - intersection)
        for a, b, intersection in overlaps
        if intersection
    )
    return {
        (a, b): intersection / union
        for a, b, intersection, union in pair_sizes
        if 100 * intersection >= threshold_pct * union
    }


def find_component_roots(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_clusters(documents: list[Document]) -> list[tuple]:
    sets = build_shingle_sets(documents)
    return sorted(
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in find_component_roots(
            sets, brute_force_similar_pairs(sets)
        ).items()
    )


@pytest.fixture(scope="module")
def hard_documents() -> list[Document]:
    """Build exact-duplicate and near-threshold clusters, a transitive chain, shared prefixes and boundary cases."""
    rng = random.Random(4)
    texts = [prose(1)] * 150 + [prose(1).upper(), "a b", "A\tB", "a b c"]
    texts += [apply_random_edits(prose(2 + n % 2), 1 + n % 4, rng) for n in range(160)]
    texts += [f"{prose(4, 100)} {prose(100 + n, 5 + n)}" for n in range(40)]
    texts += [f"{prose(6, 100)} {prose(200 + n, 16)}" for n in range(20)]
    texts += [" ".join(prose(5, 400).split()[8 * n : 8 * n + 100]) for n in range(30)]
    texts += [
        " ".join(f"{prefix}{n}" for n in range(length))
        for prefix, length in zip("vvww", (104, 84, 104, 83))
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_documents(),
        (7_000, prose(8)),
        (7_000, prose(8) + " more"),
        (7_001, prose(8)),
    ]


def test_sample_components_match_brute_force(spark, sample_dir, sample_documents):
    result_df = near_duplicates(spark, sample_dir)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    assert rows(result_df) == brute_force_duplicate_clusters(sample_documents)


def test_splitting_skewed_shingles_groups_and_tokens_preserves_clusters(
    spark, hard_documents, monkeypatch, no_broadcast
):
    monkeypatch.setattr(jaccard, "GROUP_MEMBERS", 3)
    monkeypatch.setattr(jaccard, "TILE_GROUPS", 8)
    monkeypatch.setattr(overlap, "MAX_TASKS", 4)
    result_df = jaccard.find_duplicate_clusters(
        corpus(spark, hard_documents), bucket_shingles=2_500
    )
    assert rows(result_df) == brute_force_duplicate_clusters(hard_documents)


def test_pairs_and_membership_cover_all_similar_pairs(spark, hard_documents):
    pairs_df, membership_df = jaccard.find_similar_pairs(
        corpus(spark, hard_documents), percent=75, width=4
    )
    edges = brute_force_similar_pairs(build_shingle_sets(hard_documents, 4), 75)
    classes = dict(rows(membership_df, "doc_id", "class_id"))
    class_pairs = {
        tuple(sorted((classes[a], classes[b]))): similarity
        for (a, b), similarity in edges.items()
    }
    assert rows(pairs_df) == sorted(
        (a, b, similarity) for (a, b), similarity in class_pairs.items() if a != b
    )
    assert all(
        (class_id, doc_id) in edges
        for doc_id, class_id in classes.items()
        if class_id != doc_id
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    unique = [
        (1, prose(1)),
        (4, None),
        (5, None),
        (6, ""),
        (None, prose(1)),
        (None, prose(1)),
    ]
    docs = corpus(
        spark, [*unique, (1, prose(1)), (2, prose(1) + " end"), (3, prose(1))]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df, "doc_id", "text") == sort_rows(unique)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.integers(-200, 200) | st.sampled_from([-(2**63), 2**63 - 1]), min_size=1
        )
    )
)
def test_delta_encoding_round_trips_regardless_of_list_order(id_lists):
    encoded = delta_encode(
        np.fromiter(chain(*id_lists), np.int64),
        lengths_to_offsets(list(map(len, id_lists))),
    )
    deltas, overflows = (
        list_array[::-1].flatten().to_numpy() for list_array in encoded
    )
    assert delta_decode(deltas, overflows).tolist() == list(chain(*id_lists[::-1]))


def test_finds_connected_components_across_multiple_tasks(spark):
    nodes = random.Random(5).sample(range(-300, 300), 600)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((node, nodes[200]) for node in nodes[201:500]),
        (nodes[0], nodes[0]),
    ]
    edges += zip(nodes[500::2], nodes[501::2])
    with ScratchSpace(spark) as scratch:
        actual = rows(
            connected_components(
                create_literal_dataframe(spark, sorted(edges), "a long, b long"),
                scratch,
                150,
            )
        )
    assert actual == sorted(
        (node, root)
        for node, root in find_component_roots(nodes, edges).items()
        if node != root
    )
