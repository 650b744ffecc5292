"""Shared classifier utilities: size-limited training samples and logistic regression."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tillhouse.llm.expressions import sanitised_text

_MAX_NEWTON_STEPS = 100


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by a hash of `doc_id`, so that the result is independent of partitioning."""
    return df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)


def resolve_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the highest `label` for each labelled `doc_id` in `docs`, ignoring labels other than 0 and 1."""
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    deduplicated = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return deduplicated.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Add `text` to the output of `sample_by_hash` without shuffling the corpus. Duplicate ids get the maximum text."""
    joined = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.max(sanitised_text()).alias("text"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the `doc_id`, `label` and `text` of at most `max_rows` labelled documents."""
    return join_texts(sample_by_hash(resolve_labels(docs, labels), max_rows), docs)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Return the coefficients that minimise L2-regularised weighted log loss. Targets may be probabilities."""

    def compute_loss(trial_coefs: np.ndarray) -> float:
        logits = features @ trial_coefs
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + l2_penalty / 2 * trial_coefs @ trial_coefs
        )

    coefs = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = sigmoid(features @ coefs)
        gradient = features.T @ (weights * (predicted - targets)) + l2_penalty * coefs
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + l2_penalty * np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(coefs - step) > compute_loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max(initial=0) < 1e-7:
            break
    return coefs
