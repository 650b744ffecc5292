"""Tests for the quality and toxicity classifiers."""

import random
import string
import zlib

import numpy as np
import pytest

from tests.comparison import rows
from tests.llm.corpora import (
    INSULTS,
    abuse,
    corpus,
    junk,
    make_edge_case_documents,
    prose,
    read_rows,
    write_corpus,
)
from tillhouse.llm.compression import drop_low_quality, fit_compression_model
from tillhouse.llm.corpus import table, train_toxicity_model
from tillhouse.llm.learning import sample_labelled_docs
from tillhouse.llm.queries import quality_scores, toxicity_scores
from tillhouse.llm.toxicity import (
    SparseRows,
    drop_toxic,
    fit_toxicity_model,
    minimise_risk,
)
from tillhouse.session import create_literal_dataframe

LABELS_SCHEMA = "doc_id long, label int"


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_long_toxic_text() -> str:
    """Generate synthetic toxic text with about 7,500 benign words and stems that appear in no other text."""
    rng = random.Random(1)
    return " ".join(
        [
            abuse(-1),
            *("".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(1_500)),
        ]
    )


@pytest.mark.parametrize(
    ("query", "label", "cut"),
    [(quality_scores, "quality", 0.3), (toxicity_scores, "toxic", 0.5)],
)
def test_held_out_accuracy_on_sample_meets_minimum(
    spark, sample_dir, query, label, cut
):
    scores_df = query(spark, sample_dir)
    assert scores_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    actual = rows(scores_df)
    labels = dict(read_rows(sample_dir, "labels", "doc_id", label))
    assert all(
        (held_out, pred) == (is_held_out(doc_id), score >= cut) and 0 <= score <= 1
        for doc_id, held_out, score, pred in actual
    )
    assert (
        np.mean(
            [
                pred == labels[doc_id]
                for doc_id, held_out, _, pred in actual
                if held_out and doc_id in labels
            ]
        )
        >= 0.94
    )


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, tmp_path_factory, query
):
    documents = [
        *((n, (junk, abuse, prose, prose)[n % 4](n)) for n in range(200)),
        *make_edge_case_documents(),
    ]
    labels = [(n, int(n % 4 != 0), int(n % 4 == 1)) for n in range(200)] + [
        (None, 1, 1),
        (9_000, None, None),
    ]
    corrupted_labels = [
        (doc_id, 0, 1) if is_held_out(doc_id) else (doc_id, *values)
        for doc_id, *values in labels
    ]
    baseline = rows(
        query(spark, write_corpus(tmp_path_factory.mktemp("corpus"), documents, labels))
    )
    assert len(baseline) == len(documents)
    assert (
        rows(
            query(
                spark,
                write_corpus(
                    tmp_path_factory.mktemp("corpus"), documents[::-1], corrupted_labels
                ),
            )
        )
        == baseline
    )


def test_quality_filter_scores_full_text(spark):
    train_df = corpus(spark, [(n, prose(n) if n % 4 else junk(n)) for n in range(400)])
    model = fit_compression_model(
        train_df,
        create_literal_dataframe(
            spark, [(n, int(n % 4 > 0)) for n in range(400)], LABELS_SCHEMA
        ),
    )
    text_with_junk_suffix = prose(1, 300) + " ".join(
        junk(3 * n) for n in range(500, 530)
    )
    texts = [
        prose(1_000),
        prose(1_001, 200_000),
        *map(junk, range(1_002, 1_005)),
        text_with_junk_suffix,
        "",
        None,
    ]
    docs = corpus(spark, enumerate(texts))
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes and rows(filtered_df, "doc_id") == [
        (0,),
        (1,),
    ]


def test_toxicity_model_learns_from_few_positives_without_negative_labels(spark):
    train_df = corpus(spark, [(n, prose(n) if n % 5 else abuse(n)) for n in range(600)])
    model = fit_toxicity_model(
        train_df, spark.range(0, 150, 5).toDF("doc_id"), prior=0.2
    )
    clean = [None, "", prose(999, 200_000), *map(prose, range(1_000, 1_100))]
    toxic = [
        *map(abuse, range(2_000, 2_100)),
        prose(3) + " NITWITS, Blockheads, numbskulls!",
    ]
    docs = corpus(spark, enumerate(clean + toxic))
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes and rows(filtered_df, "doc_id") == list(
        zip(range(len(clean)))
    )


def test_duplicates_of_long_toxic_text_do_not_change_recall_or_model(
    spark, tmp_path_factory
):
    def write_corpus_with_duplicates(num_copies: int) -> str:
        toxic_text = make_long_toxic_text()
        ids = range(1_000, 1_000 + num_copies)
        documents = [(n, prose(n) if n % 5 else abuse(n)) for n in range(1_000)] + [
            (n, toxic_text) for n in ids
        ]
        labels = [(n, 1, int(n % 5 == 0)) for n in range(300)] + [
            (n, 1, 1) for n in ids
        ]
        return write_corpus(tmp_path_factory.mktemp("corpus"), documents, labels)

    few_copies_dir = write_corpus_with_duplicates(3)
    many_copies_dir = write_corpus_with_duplicates(150)
    actual = rows(
        toxicity_scores(spark, many_copies_dir).filter("held_out AND doc_id < 1000"),
        "doc_id",
        "predicted",
    )
    assert [doc_id for doc_id, pred in actual if pred] == [
        n for n in range(0, 1_000, 5) if is_held_out(n)
    ]
    model_a, model_b = (
        train_toxicity_model(table(spark, folder, "documents"), folder)
        for folder in (few_copies_dir, many_copies_dir)
    )
    assert (model_a.weights.tolist(), model_a.bias) == (
        model_b.weights.tolist(),
        model_b.bias,
    )


def test_higher_scoring_terms_do_not_displace_toxic_terms(spark):
    toxic_text = make_long_toxic_text()
    variants = [(1_000 + 5 * n, f"{toxic_text} {n}") for n in range(40)]
    train_df = corpus(
        spark,
        [(n, prose(n) if n % 5 or n >= 200 else abuse(n)) for n in range(1_000)]
        + variants,
    )
    positives_df = (
        spark.range(0, 1_200, 5).toDF("doc_id").filter("doc_id NOT BETWEEN 200 AND 999")
    )
    model = fit_toxicity_model(train_df, positives_df, prior=80 / 1_040)
    assert len(model.vocabulary) > 7_000
    assert rows(
        drop_toxic(corpus(spark, [(1, prose(5_000)), (2, abuse(5_001))]), model),
        "doc_id",
    ) == [(1,)]


def test_learns_rare_toxic_terms_with_small_unlabelled_sample(spark):
    # Synthetic data: 1% of the documents are toxic, and each insult appears in 20% of those.
    toxic = [(n, f"{prose(n, 30)} {INSULTS[n % 5]}") for n in range(30)]
    train_df = corpus(spark, toxic + [(n, prose(n, 30)) for n in range(30, 3_000)])
    model = fit_toxicity_model(
        train_df, spark.range(30).toDF("doc_id"), prior=0.01, max_unlabelled=50
    )
    docs = corpus(
        spark,
        enumerate(
            [prose(5_000, 30), *(f"{prose(5_000, 30)} {insult}" for insult in INSULTS)]
        ),
    )
    assert rows(drop_toxic(docs, model), "doc_id") == [(0,)]


def test_no_text_is_toxic_without_discriminative_terms(spark):
    docs = corpus(spark, [(1, "one"), (2, "two"), (3, None), (4, "!")])
    model = fit_toxicity_model(docs, spark.range(1, 2).toDF("doc_id"), prior=0.25)
    assert len(model.vocabulary) == 0 and drop_toxic(docs, model).count() == 4


def test_term_absent_from_positives_gets_zero_weight():
    positive = SparseRows(np.arange(50), np.zeros(50, int), np.ones(50), (50, 2))
    unlabelled = SparseRows(
        np.arange(340) % 300, np.arange(340) // 300, np.ones(340), (1_000, 2)
    )
    weights, _ = minimise_risk(positive, unlabelled, prior=0.25)
    assert weights[0] > 0 and weights[1] == 0


def test_learns_majority_positive_class_from_absent_terms(spark):
    train_df = corpus(spark, [(n, prose(n) if n % 5 else abuse(n)) for n in range(600)])
    model = fit_toxicity_model(
        train_df, spark.range(300).filter("id % 5 > 0").toDF("doc_id"), prior=0.8
    )
    assert rows(
        drop_toxic(corpus(spark, [(1, prose(1_000)), (2, abuse(1_001))]), model),
        "doc_id",
    ) == [(2,)]


def test_class_prior_corrects_for_positives_in_unlabelled_data():
    def make_single_term_features(doc_frequency: int, num_docs: int) -> SparseRows:
        return SparseRows(
            np.arange(doc_frequency),
            np.zeros(doc_frequency, int),
            np.ones(doc_frequency),
            (num_docs, 1),
        )

    def is_toxic_with_term(prior: float) -> bool:
        weights, bias = minimise_risk(
            make_single_term_features(50, 50),
            make_single_term_features(300, 1_000),
            prior,
        )
        return bias < 0 < weights[0] + bias

    assert is_toxic_with_term(prior=0.25) and not is_toxic_with_term(prior=0.05)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs = corpus(spark, [(1, prose(1)), (2, prose(2))])
    model = fit_compression_model(
        docs, create_literal_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert rows(docs.select(model.score())) == [(pytest.approx(score),)] * 2


def test_compression_model_fits_with_one_short_example_per_class(spark):
    docs = corpus(spark, [(1, "a"), (2, "#")])
    model = fit_compression_model(
        docs, create_literal_dataframe(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
    )
    assert all(0 <= score <= 1 for (score,) in rows(docs.select(model.score())))


def test_sample_respects_max_rows_with_duplicate_rows(spark):
    docs = corpus(spark, [(n % 10, "text") for n in range(500)])
    labels_df = create_literal_dataframe(
        spark, [(n % 50, n % 2) for n in range(500)], LABELS_SCHEMA
    )
    assert sample_labelled_docs(docs, labels_df, max_rows=7).count() == 7
