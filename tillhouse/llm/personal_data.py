"""Detect personal data (PII) with weak supervision, using no labelled examples.

Labeling functions vote on every candidate span in the corpus. Expectation-maximisation (EM) uses their agreement to
estimate each labeler's reliability and each candidate's probability of being PII. These soft labels train the final
classifier, which also uses PII type and span shape features. Candidates with identical evidence are aggregated, so
training covers the whole corpus while the number of rows collected to the driver stays bounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, when

from tillhouse.llm.batches import apply_text_udf
from tillhouse.llm.labelers import PII_TYPES, LABELERS
from tillhouse.llm.learning import fit_logistic, sigmoid

# Prior labeler accuracy and its weight in pseudo-votes. Estimates are clipped to stay above chance and below 1.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
RELIABILITY_RANGE = (0.6, 0.98)

# Bounds on each PII type's class prior. Must not exceed 0.5, so that no span is accepted without a positive vote.
CLASS_PRIOR_RANGE = (0.1, 0.45)

EM_ITERATIONS = 100
NUM_LENGTH_BUCKETS = 6

_L2_PENALTY = 0.01
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
    }
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, probability: double>>"

# Per-candidate layout: (index in `PII_TYPES`, length bucket, contains a space, follows a colon, *labeler votes).
Evidence = tuple[int, ...]
Span = tuple[str, int, int, float]


@dataclass(frozen=True)
class SpanModel:
    """A fitted PII model: the estimated accuracy of each labeler and the final classifier's coefficients."""

    reliability: dict[str, float]
    coefficients: np.ndarray
    threshold: float = 0.5

    def spans(self, texts: pa.StringArray) -> Iterator[list[Span]]:
        """Yield each text's spans: all matches of `certain` types, plus non-overlapping ones above the threshold."""
        for length, candidates in zip(
            pc.utf8_length(texts).to_pylist(), _find_candidates(texts)
        ):
            spans = []
            covered = bytearray(length if candidates else 0)
            for start, end, evidence in candidates:
                pii_type = PII_TYPES[evidence[0]]
                probability = self._probability(evidence)
                if pii_type.certain or (
                    probability > self.threshold and covered.find(1, start, end) < 0
                ):
                    spans.append((pii_type.name, start, end, probability))
                    covered[start:end] = b"\1" * (end - start)
            yield sorted(spans, key=lambda span: span[1])

    def _probability(self, evidence: Evidence) -> float:
        if evidence not in self._scored:
            self._scored[evidence] = float(
                sigmoid(_build_features(np.array([evidence])) @ self.coefficients)[0]
            )
        return self._scored[evidence]

    @cached_property
    def _scored(self) -> dict[Evidence, float]:
        return {}


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit a model on all candidate spans in `docs`. If there are none, the labelers keep their prior reliability."""

    def extract_evidence(texts: pa.StringArray) -> pa.Array:
        evidence_by_text = [
            [evidence for _, _, evidence in candidates]
            for candidates in _find_candidates(texts)
        ]
        return pa.array(evidence_by_text, pa.list_(pa.list_(pa.int8())))

    evidence_df = docs.select(
        apply_text_udf(extract_evidence, "array<array<byte>>").alias("found")
    )
    count_rows = sorted(
        evidence_df.select(explode("found").alias("evidence"))
        .groupBy("evidence")
        .count()
        .collect()
    )
    evidence = np.array([row[0] for row in count_rows], np.int64).reshape(
        -1, 4 + len(LABELERS)
    )
    counts = np.array([row[1] for row in count_rows], np.float64)
    votes = evidence[:, -len(LABELERS) :]
    reliability, posterior = estimate_reliability(votes, evidence[:, 0], counts)

    # Add a synthetic single-vote example per labeler as a fallback for evidence missing from this corpus.
    features = _build_features(evidence)
    pseudo_examples = np.eye(features.shape[1])[-len(LABELERS) :]
    targets = np.append(posterior, reliability)
    weights = np.append(counts, np.ones(len(LABELERS)))
    coefficients = fit_logistic(
        np.vstack([features, pseudo_examples]), targets, weights, _L2_PENALTY
    )
    return SpanModel(dict(zip(LABELERS, reliability.tolist())), coefficients)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id` and PII `spans` for every row, including null and duplicate ids. Empty text has no spans.

    Each span has a `kind`, a `start` and an exclusive `end` in code points, and the classifier's `probability`. Spans
    are sorted by start, with ties in `PII_TYPES` order. Only spans of different `certain` types can overlap.
    """
    spans = apply_text_udf(
        lambda texts: pa.array(list(model.spans(texts)), pa.list_(_SPAN_ARROW_TYPE)),
        _SPANS_SCHEMA,
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace PII in `text` with placeholders such as `[EMAIL]`, merging overlapping spans and preserving nulls."""

    def redact_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            list(map(_redact, texts.to_pylist(), model.spans(texts))), pa.string()
        )

    return docs.withColumn(
        "text", when(col("text").isNotNull(), apply_text_udf(redact_batch, "string"))
    )


def estimate_reliability(
    votes: np.ndarray, type_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Use EM to estimate each labeler's reliability and the posterior PII probability for each row of `votes`.

    Rows are weighted by `counts`. Assumes that labeler errors are independent and abstentions are uninformative.
    """
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    prior = np.full(len(votes), CLASS_PRIOR_RANGE[1])
    for _ in range(EM_ITERATIONS):
        posterior = sigmoid(
            np.log(prior / (1 - prior))
            + votes @ np.log(reliability / (1 - reliability))
        )
        correct_votes = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        reliability = (correct_votes + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        reliability = reliability.clip(*RELIABILITY_RANGE)
        prior = (np.bincount(type_ids, counts * posterior)[type_ids] + 1) / (
            np.bincount(type_ids, counts)[type_ids] + 2
        )
        prior = prior.clip(*CLASS_PRIOR_RANGE)
    return reliability, posterior


def _find_candidates(texts: pa.StringArray) -> list[list[tuple[int, int, Evidence]]]:
    """Return each text's candidate spans as (start, end, evidence), ordered by PII type."""
    rows_by_hint = {
        hint: pc.indices_nonzero(pc.match_substring_regex(texts, hint))
        for hint in {t.hint for t in PII_TYPES}
    }
    candidates = [[] for _ in range(len(texts))]
    for type_id, pii_type in enumerate(PII_TYPES):
        for row in rows_by_hint[pii_type.hint].to_pylist():
            text = texts[row].as_py()
            for start, end in pii_type.candidates(text):
                length_bucket = min((end - start).bit_length(), NUM_LENGTH_BUCKETS) - 1
                flags = int(" " in text[start:end]), int(
                    ":" in text[max(start - 2, 0) : start]
                )
                candidates[row].append(
                    (
                        start,
                        end,
                        (
                            type_id,
                            length_bucket,
                            *flags,
                            *pii_type.votes(text, start, end),
                        ),
                    )
                )
    return candidates


def _build_features(evidence: np.ndarray) -> np.ndarray:
    return np.hstack(
        [
            np.eye(len(PII_TYPES))[evidence[:, 0]],
            np.eye(NUM_LENGTH_BUCKETS)[evidence[:, 1]],
            evidence[:, 2:],
        ]
    )


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
