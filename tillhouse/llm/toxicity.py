"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., NeurIPS 2017).

Moderators confirm toxic documents but rarely label clean ones, so the classifier is trained on confirmed positives and
on unlabelled text, which contains toxic documents at a known rate (the class prior). The negative-class risk is
estimated as the loss on unlabelled text minus the prior times the loss on the confirmed positives. That estimate only
goes negative through overfitting, so it is clamped at zero.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log, xxhash64, zeroifnull

from tillhouse.llm.batches import to_list_array, map_text_batches, apply_text_udf
from tillhouse.llm.expressions import sanitised_text
from tillhouse.llm.learning import sample_by_hash, resolve_labels, sigmoid, join_texts
from tillhouse.llm.words import Words, is_run_start
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import ScratchSpace

THRESHOLD = 0.5

# Terms are whole words plus their prefixes of these byte lengths, which also match inflected forms.
STEM_BYTES = (4, 5, 6, 7)

# In texts with more words than this, term frequencies are scaled down by the square root of the relative length.
FULL_WEIGHT_WORDS = 200

# Feature selection thresholds. MIN_EVIDENCE is the minimum log-likelihood ratio for a term occurring at a different
# rate in toxic text. MIN_SHIFT is how far the toxic rate of documents containing it must be from the prior, towards the
# minority class. As long as toxic is the minority class, harmless words therefore cannot offset abusive ones.
MIN_EVIDENCE = 3.0
MIN_SHIFT = 0.3

EPOCHS = 400
LEARNING_RATE = 0.1
L1_PENALTY = 0.02

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, gradients: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * gradients[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over hashed terms."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Return a toxicity score from 0 to 1 for `text`. Empty text scores the same as text with no known terms."""

        def score_batch(texts: pa.StringArray) -> pa.Array:
            return pa.array(
                sigmoid(
                    _build_features(texts, self.vocabulary).times(self.weights)
                    + self.bias
                )
            )

        return apply_text_udf(score_batch, "double")


def estimate_toxic_prior(docs: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of distinct labelled texts where any duplicate has `label` 1, or 0 if none is labelled."""
    return _group_by_text(docs, labels).agg(avg("label")).first()[0] or 0.0


def fit_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    *,
    max_confirmed: int = 3_000,
    max_unlabelled: int = 8_000,
) -> ToxicityModel:
    """Fit a model using the `doc_id`s in `confirmed` as positives. `prior` is the toxic fraction of distinct texts.

    Document frequencies are computed over all texts, and every term that passes the thresholds becomes a feature. The
    weights are fitted on at most `max_confirmed` confirmed texts and `max_unlabelled` texts sampled from all those
    containing a feature. Texts with no features are identical to the model, so they are only counted. Duplicate texts
    count once, as confirmed if any duplicate is, and rows with a null id are ignored. With no confirmed examples, or a
    prior of 0 or 1, every text scores the prior.
    """
    texts = docs.where(col("doc_id").isNotNull()).select(
        _text_fingerprint().alias("doc_id"), "text"
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        text_groups = scratch.store(
            _group_by_text(docs, confirmed.select("doc_id", lit(1).alias("label")))
        )
        n_confirmed, n_texts = text_groups.agg(count("label"), count("*")).first()
        if n_confirmed == 0 or not 0 < prior < 1:
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), _log_odds(prior))
        vocabulary = _select_discriminative_terms(
            _count_document_frequencies(texts, text_groups, scratch),
            n_confirmed / n_texts,
            prior,
        )
        ids_with_features = scratch.store(
            texts.where(_contains_any_term(vocabulary)).select("doc_id").distinct()
        )
        feature_coverage = ids_with_features.count() / n_texts
        positive = sample_by_hash(
            text_groups.where("label = 1").select("doc_id", "label"), max_confirmed
        )
        sampled_ids = positive.union(
            sample_by_hash(ids_with_features, max_unlabelled).withColumn(
                "label", lit(0)
            )
        )
        sample = scratch.store(join_texts(sampled_ids, texts))
        positive_features, unlabelled_features = _collect_features(sample, vocabulary)
    return ToxicityModel(
        vocabulary,
        *minimise_risk(positive_features, unlabelled_features, prior, feature_coverage),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`. The score depends only on the text, not the id."""
    return docs.where(model.score() < threshold)


def minimise_risk(
    positive: SparseRows,
    unlabelled: SparseRows,
    prior: float,
    feature_coverage: float = 1.0,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative risk under sigmoid loss, using projected Adam.

    `unlabelled` represents the fraction `feature_coverage` of the corpus; the remaining texts have no features.
    Weights are constrained to favour the minority class, as their terms do in the corpus, even if the sample disagrees.
    """
    sign = _minority_class_sign(prior)
    positive_weight = prior / positive.shape[0]
    unlabelled_weight = feature_coverage / max(unlabelled.shape[0], 1)
    params = np.append(np.zeros(positive.shape[1]), _log_odds(prior))
    penalty = L1_PENALTY * positive_weight * sign
    first_moment = 0
    second_moment = 0
    for _ in range(EPOCHS):
        positive_scores, unlabelled_scores = (
            sigmoid(features.times(params) + params[-1])
            for features in (positive, unlabelled)
        )
        featureless_score = sigmoid(params[-1])
        predicted_toxic_rate = (
            unlabelled_weight * unlabelled_scores.sum()
            + (1 - feature_coverage) * featureless_score
        )
        include_negative_risk = (
            predicted_toxic_rate > positive_weight * positive_scores.sum()
        )
        positive_grad = (
            positive_weight
            * positive_scores
            * (1 - positive_scores)
            * (1 + include_negative_risk)
        )
        unlabelled_grad = (
            unlabelled_weight
            * unlabelled_scores
            * (1 - unlabelled_scores)
            * include_negative_risk
        )
        featureless_grad = (
            (1 - feature_coverage)
            * featureless_score
            * (1 - featureless_score)
            * include_negative_risk
        )
        weight_grad = (
            unlabelled.transposed_times(unlabelled_grad)
            - positive.transposed_times(positive_grad)
            + penalty
        )
        gradient = np.append(
            weight_grad, unlabelled_grad.sum() + featureless_grad - positive_grad.sum()
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        params -= LEARNING_RATE * first_moment / (np.sqrt(second_moment) + 1e-9)
        params[:-1] = sign * np.maximum(sign * params[:-1], 0)
    return params[:-1], float(params[-1])


def _log_odds(probability: float) -> float:
    return float(np.log((probability + 1e-9) / (1 - probability + 1e-9)))


def _minority_class_sign(prior: float) -> int:
    return 1 if prior <= 0.5 else -1


def _text_fingerprint() -> Column:
    return xxhash64(sanitised_text())


def _group_by_text(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Group rows with a non-null id by text, returning the text hash as `doc_id`, `copies` and the maximum `label`."""
    doc_counts = (
        docs.where(col("doc_id").isNotNull())
        .groupBy("doc_id", _text_fingerprint().alias("text_id"))
        .count()
    )
    by_text = doc_counts.join(resolve_labels(docs, labels), "doc_id", "left").groupBy(
        col("text_id").alias("doc_id")
    )
    return by_text.agg(F.sum("count").alias("copies"), F.max("label").alias("label"))


def _extract_terms(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every term occurrence, and the word count of each text."""
    words = Words(pc.utf8_lower(texts), _SEPARATORS)
    text_indices, terms = map(
        np.concatenate,
        zip((words.owner, words.fingerprints()), *map(words.stems, STEM_BYTES)),
    )
    return text_indices, terms.view(np.int64), words.counts


def _build_features(texts: pa.StringArray, vocabulary: np.ndarray) -> SparseRows:
    text_indices, terms, word_counts = _extract_terms(texts)
    columns = pd.Index(vocabulary).get_indexer(terms)
    in_vocabulary = columns >= 0
    flat_indices, counts = np.unique(
        text_indices[in_vocabulary] * len(vocabulary) + columns[in_vocabulary],
        return_counts=True,
    )
    rows, columns = np.divmod(flat_indices, len(vocabulary))
    length_norm = np.sqrt(np.maximum(word_counts[rows] / FULL_WEIGHT_WORDS, 1))
    return SparseRows(
        rows, columns, np.log2(1 + counts) / length_norm, (len(texts), len(vocabulary))
    )


def _count_document_frequencies(
    texts: DataFrame, text_groups: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Count the distinct texts that contain each `term` (`holders`), and how many of those are `confirmed`."""

    def count_batch(
        labels: pa.Array, text_batch: pa.StringArray
    ) -> dict[str, np.ndarray]:
        text_indices, terms, _ = _extract_terms(text_batch)
        codes, unique_terms = pd.factorize(terms)
        flat_indices = np.sort(codes * len(text_batch) + text_indices)
        codes, text_indices = np.divmod(
            flat_indices[is_run_start(flat_indices)], len(text_batch)
        )
        confirmed_counts = np.bincount(
            codes[labels.to_numpy()[text_indices] == 1], minlength=len(unique_terms)
        )
        return {
            "term": unique_terms,
            "holders": np.bincount(codes),
            "confirmed": confirmed_counts,
        }

    # Most texts are neither duplicated nor confirmed. Filtering them out keeps the lookup table small.
    duplicated_or_confirmed = scratch.store(
        text_groups.where("copies > 1 OR label = 1")
    )
    annotated = lookup(texts, duplicated_or_confirmed, "doc_id", "left").fillna(
        {"copies": 1, "label": 0}
    )
    deduplicated = annotated.where("copies = 1").unionByName(
        annotated.where("copies > 1").dropDuplicates(["doc_id"])
    )
    labelled_texts = deduplicated.select(col("label").alias("doc_id"), "text")
    counts = map_text_batches(
        labelled_texts, count_batch, "term long, holders long, confirmed long"
    )
    return counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("holders", "confirmed"))
    )


def _select_discriminative_terms(
    doc_frequencies: DataFrame, confirmed_fraction: float, prior: float
) -> np.ndarray:
    """Return the terms whose frequency differs significantly between the confirmed examples and the corpus."""
    observed = col("confirmed")
    expected = col("holders") * confirmed_fraction
    shift = (prior * observed / expected - prior) * _minority_class_sign(prior)
    log_likelihood_ratio = (
        zeroifnull(observed * log(observed / expected)) - observed + expected
    )
    scored = doc_frequencies.select(
        "term", shift.alias("shift"), log_likelihood_ratio.alias("evidence")
    )
    selected = scored.where(
        (scored.shift >= MIN_SHIFT) & (scored.evidence >= MIN_EVIDENCE)
    )
    return np.sort(selected.select("term").toArrow()["term"].to_numpy())


def _contains_any_term(vocabulary: np.ndarray) -> Column:
    def has_features(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            np.bincount(_build_features(texts, vocabulary).rows, minlength=len(texts))
            > 0
        )

    return apply_text_udf(has_features, "boolean")


def _collect_features(
    sample: DataFrame, vocabulary: np.ndarray
) -> tuple[SparseRows, SparseRows]:
    """Collect the feature matrices of the confirmed and the unlabelled examples to the driver."""

    def featurise_batch(texts: pa.StringArray) -> pa.Array:
        features = _build_features(texts, vocabulary)
        entries = pa.StructArray.from_arrays(
            [features.columns, features.values], ["column", "value"]
        )
        return to_list_array(
            entries, np.searchsorted(features.rows, np.arange(len(texts) + 1))
        )

    entries = apply_text_udf(
        featurise_batch, "array<struct<column: long, value: double>>"
    ).alias("entries")
    table = sample.select("doc_id", "label", entries).toArrow().sort_by("doc_id")

    def build_matrix(label: int) -> SparseRows:
        entry_lists = table.filter(pc.equal(table["label"], label))[
            "entries"
        ].combine_chunks()
        coo_arrays = (
            entry_lists.value_parent_indices(),
            *entry_lists.flatten().flatten(),
        )
        return SparseRows(
            *(array.to_numpy() for array in coo_arrays),
            (len(entry_lists), len(vocabulary)),
        )

    return build_matrix(1), build_matrix(0)
