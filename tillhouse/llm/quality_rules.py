"""Assess document quality from text statistics, using two heuristic rules and boosted trees trained on labels."""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillhouse.llm.batches import to_list_array, apply_text_udf
from tillhouse.llm.boosting import Forest, fit_forest
from tillhouse.llm.learning import sample_labelled_docs
from tillhouse.llm.words import Words, splitmix64

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Model features and their monotonic constraints on the score: increasing (1), decreasing (-1) or unconstrained (0).
MONOTONE_CONSTRAINTS = {
    "words": 0,
    "word_length": 0,
    "words_per_line": 0,
    "sentence_marks": 0,
    "distinct_words": 1,
    "symbols": -1,
    "capitals": -1,
    "digits": -1,
    "exclamations": -1,
    "repeated_lines": -1,
    "repeated_words": -1,
}


@dataclass(frozen=True)
class QualityRules:
    """Reject documents with too few words or too many in repeated n-grams, and filter the rest by model score."""

    forest: Forest
    min_words: int = 20
    max_repeat_percent: int = 30
    threshold: float = 0.5

    def verdict(self) -> Column:
        """Evaluate `text` into a struct of `STATISTICS`, `base_failed`, `kept` and the model's `score` in [0, 1]."""

        def evaluate_batch(texts: pa.StringArray) -> pa.Array:
            counts, features = compute_text_metrics(texts)
            n_words = counts["n_words"]
            scores = self.forest.probability(features)
            failed = (n_words < self.min_words) | (
                100 * counts["n_repeat_words"] > self.max_repeat_percent * n_words
            )
            fields = counts | {
                "base_failed": failed,
                "kept": ~failed & (scores >= self.threshold),
                "score": scores,
            }
            return pa.record_batch(fields).to_struct_array()

        stats_ddl = ", ".join(f"{name}: long" for name in STATISTICS)
        return apply_text_udf(
            evaluate_batch,
            f"struct<{stats_ddl}, base_failed: boolean, kept: boolean, score: double>",
        )


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = 10_000
) -> QualityRules:
    """Train on at most `max_rows` rows of `labels`, which has columns `doc_id` and `label` (1 = good, 0 = bad).

    Ids are deduplicated and null ids dropped. Without labels every score is 0.5, so only the heuristic rules reject.
    """

    def extract_features(texts: pa.StringArray) -> pa.Array:
        return to_list_array(
            compute_text_metrics(texts)[1].ravel(),
            len(MONOTONE_CONSTRAINTS) * np.arange(len(texts) + 1),
        )

    features = apply_text_udf(extract_features, "array<double>").alias("features")
    sample = (
        sample_labelled_docs(docs, labels, max_rows)
        .select("doc_id", "label", features)
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(-1, len(MONOTONE_CONSTRAINTS))
    )
    return QualityRules(
        fit_forest(
            matrix,
            sample["label"].to_numpy(),
            np.array(list(MONOTONE_CONSTRAINTS.values())),
        )
    )


def apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return `doc_id` and the verdict per row, including null and duplicate ids. Empty text fails with zero counts."""
    return docs.select("doc_id", rules.verdict().alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def compute_text_metrics(
    texts: pa.StringArray,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the `STATISTICS` of each text and a feature matrix with columns in `MONOTONE_CONSTRAINTS` order.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_dup_lines` counts non-blank lines
    that duplicate an earlier line, and `n_repeat_words` counts words covered by an 8-gram that repeats in the text.
    """
    words = Words(texts)
    fingerprints = words.fingerprints()
    continuation_bytes = (
        pc.binary_length(texts).to_numpy() - pc.utf8_length(texts).to_numpy()
    )
    lines, distinct_lines = np.array(
        list(map(_count_lines, texts.cast(pa.binary()).to_pylist())), np.int64
    ).T
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(words.lengths) - continuation_bytes,
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_dup_lines": lines - distinct_lines,
        "n_repeat_words": words.total(_in_repeated_window(words, fingerprints)),
    }
    n_words, n_chars, n_lines = (
        np.maximum(count, 1) for count in (words.counts, counts["word_chars"], lines)
    )
    features = {
        "words": words.counts,
        "word_length": counts["word_chars"] / n_words,
        "words_per_line": words.counts / n_lines,
        "sentence_marks": words.count_bytes(b".,;:?") / n_words,
        "distinct_words": words.total(
            ~_is_duplicate_within_text(words.owner, fingerprints, "first")
        )
        / n_words,
        "symbols": counts["n_symbols"] / n_words,
        "capitals": words.count_bytes(string.ascii_uppercase.encode()) / n_chars,
        "digits": words.count_bytes(string.digits.encode()) / n_chars,
        "exclamations": words.count_bytes(b"!") / n_words,
        "repeated_lines": counts["n_dup_lines"] / n_lines,
        "repeated_words": counts["n_repeat_words"] / n_words,
    }
    return counts, np.column_stack([features[name] for name in MONOTONE_CONSTRAINTS])


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(set(lines))


def _is_duplicate_within_text(
    text_indices: np.ndarray, fingerprints: np.ndarray, keep: str | bool
) -> np.ndarray:
    return (
        pd.Series(fingerprints + splitmix64(text_indices)).duplicated(keep).to_numpy()
    )


def _in_repeated_window(words: Words, fingerprints: np.ndarray) -> np.ndarray:
    hashes, complete = words.windows(fingerprints, REPEAT_WINDOW)
    starts = np.flatnonzero(complete)[
        _is_duplicate_within_text(words.owner[complete], hashes[complete], False)
    ]
    covered = np.zeros(len(fingerprints), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return covered
