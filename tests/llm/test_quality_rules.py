import random
import re
from collections import Counter

import numpy as np

from tests.comparison import rows
from tests.llm.corpora import (
    corpus,
    sort_rows,
    make_edge_case_documents,
    prose,
    read_rows,
)
from tillhouse.llm.boosting import fit_forest
from tillhouse.llm.corpus import held_out
from tillhouse.llm.quality_rules import (
    STATISTICS,
    fit_quality_rules,
    apply_quality_rules,
)
from tillhouse.llm.queries import quality_verdicts
from tillhouse.session import create_literal_dataframe

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def compute_expected_statistics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        repeated_word_count,
        len(words) < 20 or 100 * repeated_word_count > 30 * len(words),
    )


def test_statistics_match_reference_and_only_base_rules_apply_without_labels(
    spark, sample_documents
):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "é\n", "\r\n", " \n", "<|", "abcdefgh"]
    fuzzed_docs = [
        (2_000 + n, "".join(rng.choices(fragments, k=n % 90))) for n in range(900)
    ]
    documents = [
        *sample_documents,
        *fuzzed_docs,
        *make_edge_case_documents(),
        (8_000, prose(1, 300_000)),
    ]
    docs_df = corpus(spark, documents)
    verdicts_df = apply_quality_rules(
        docs_df,
        fit_quality_rules(
            docs_df, create_literal_dataframe(spark, [], "doc_id long, label int")
        ),
    )
    expected = sort_rows(
        (doc_id, *compute_expected_statistics(text or "")) for doc_id, text in documents
    )
    assert rows(verdicts_df, "doc_id", *STATISTICS, "base_failed", "kept") == [
        (*row, not row[-1]) for row in expected
    ]


def test_forest_classifies_held_out_documents_that_pass_base_rules(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    verdicts_df = (
        quality_verdicts(spark, sample_dir).filter(held_out()).filter("NOT base_failed")
    )
    confusion_matrix = Counter(
        (labels[doc_id], kept)
        for doc_id, kept in rows(verdicts_df, "doc_id", "kept")
        if doc_id in labels
    )
    assert (
        confusion_matrix[0, False] > 0
        and confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.02 * confusion_matrix.total()
    )


def test_empty_corpus_returns_no_verdicts(spark):
    docs_df = corpus(spark, [])
    assert (
        rows(
            apply_quality_rules(
                docs_df,
                fit_quality_rules(
                    docs_df,
                    create_literal_dataframe(spark, [(1, 1)], "doc_id long, label int"),
                ),
            )
        )
        == []
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.random((2_000, 3))
    labels = (
        np.sin(9 * features[:, 0]) + np.cos(7 * features[:, 1]) + features[:, 2] > 0.5
    ).astype(int)

    def compute_probability_deltas(
        constraints: list[int], feature_index: int
    ) -> np.ndarray:
        forest = fit_forest(features, labels, np.array(constraints))
        grid = np.repeat(features[:40], 100, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 100), 40)
        return np.diff(forest.probability(grid).reshape(40, 100))

    increasing = compute_probability_deltas([1, -1, 0], 0)
    decreasing = compute_probability_deltas([1, -1, 0], 1)
    unconstrained = compute_probability_deltas([0, 0, 0], 0)
    assert increasing.min() >= -1e-12 and decreasing.max() <= 1e-12
    assert increasing.max() > 0 > decreasing.min() and unconstrained.min() < -0.01


def test_forest_learns_feature_interaction():
    features = np.random.default_rng(2).random((3_000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    forest = fit_forest(features[:2_000], labels[:2_000].astype(int), np.zeros(4, int))
    assert (
        np.mean((forest.probability(features[2_000:]) > 0.5) == labels[2_000:]) > 0.97
    )
