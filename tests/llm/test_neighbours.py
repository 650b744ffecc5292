import math

import numpy as np
import pytest

from tests.comparison import rows
from tests.llm.corpora import read_rows
from tillhouse.llm import neighbours
from tillhouse.llm.neighbours import (
    QuantisedBlock,
    cosine_bounds,
    find_nearest_neighbours,
)
from tillhouse.llm.queries import nearest_embeddings
from tillhouse.session import create_literal_dataframe


def brute_force_neighbours(
    vectors: list[tuple], query_modulus: int, k: int
) -> list[tuple]:
    results = []
    for query_id, query in sorted(
        row for row in vectors if row[0] % query_modulus == 0
    ):
        scored = sorted(
            (
                -math.fsum(a * b for a, b in zip(query, other))
                / (math.hypot(*query) * math.hypot(*other)),
                vec_id,
            )
            for vec_id, other in vectors
            if vec_id != query_id and len(other) == len(query)
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            results.append(
                (query_id, rank, vec_id, pytest.approx(-negated_score, abs=1e-14))
            )
    return results


def search(spark, vectors: list[tuple], k: int, **kwargs) -> list[tuple]:
    vectors_df = create_literal_dataframe(
        spark, vectors, "vec_id long, embedding array<double>"
    )
    vectors_df = vectors_df.selectExpr(
        "*", "'extra' AS score", "'extra' AS lane", "'extra' AS length"
    )
    return rows(
        find_nearest_neighbours(
            vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, **kwargs
        )
    )


def test_sample_search_matches_brute_force(spark, sample_dir):
    result_df = nearest_embeddings(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert rows(result_df) == brute_force_neighbours(
        read_rows(sample_dir, "embeddings", "vec_id", "embedding"), 50, 5
    )


def test_tiled_search_preserves_ties_and_differences_below_quantisation_step(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_CELLS", 200)
    rng = np.random.default_rng(1)
    dense_cluster = rng.normal(size=8) + 1e-3 * rng.normal(size=(200, 8))
    matrix = rng.permutation(
        np.vstack(
            [
                np.tile(rng.normal(size=8), (200, 1)),
                dense_cluster,
                rng.normal(size=(200, 8)),
            ]
        )
    )
    vectors = list(enumerate(matrix.tolist(), -300))
    assert search(
        spark, vectors + vectors[:100], 5, panel_values=150
    ) == brute_force_neighbours(vectors, 10, 5)


def test_search_skips_invalid_vectors_and_mismatched_dimensions(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    valid = [
        (0, [1e300, 0.0]),
        (1, [1e-300, 0.0]),
        (2, [-3.0, 4.0]),
        (10, [1.0, 0.0, 0.0]),
        (11, [0.0, 1.0, 0.0]),
    ]
    vectors = [
        *valid,
        *zip(range(20, 80, 10), invalid),
        (None, [1.0, 0.0]),
        (90, [1.0]),
    ]
    assert search(spark, vectors, 5) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, pytest.approx(-0.6)),
        (10, 1, 11, 0.0),
    ]
    assert search(spark, [], 5) == []


@pytest.mark.parametrize("length", [1, 3, 64, 2_000])
def test_cosine_bounds_are_tight_and_contain_exact_similarity(length):
    block = QuantisedBlock(
        np.arange(200), np.random.default_rng(length).normal(size=(200, length))
    )
    cosines = block.vectors @ block.vectors.T / np.outer(block.norms, block.norms)
    lower, upper = cosine_bounds(block, block)
    assert (
        (lower <= cosines).all()
        and (cosines <= upper).all()
        and (upper - lower).max() < 0.06
    )
