import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import rows
from tests.llm.corpora import (
    corpus,
    sort_rows,
    make_edge_case_documents,
    prose,
    write_corpus,
)
from tests.llm.spans import assert_span_report_matches
from tillhouse.llm.personal_data import (
    estimate_reliability,
    fit_span_model,
    redact_personal_data,
)
from tillhouse.llm.queries import personal_data


def extract_digits(match: re.Match) -> str:
    return re.sub(r"\D", "", match[0])


def passes_luhn(number: str) -> bool:
    return (
        sum(
            int("0246813579"[int(d)] if i % 2 else d)
            for i, d in enumerate(reversed(number))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}

# Synthetic fragments that combine into near misses, overlaps and matches nested inside invalid matches.
FRAGMENTS = [
    "a",
    "_",
    "@b.c",
    "@",
    ".",
    ".0255",
    ".256",
    ".1",
    "+1",
    " ",
    "-",
    "(",
    ")",
    "4111",
    "0000",
    "é",
    "😀",
    "٣",
]

# All names and numbers are fictitious.
PII_EXAMPLES = {
    "Call me on (555) 010-4477 today.": ("phone_number", "(555) 010-4477"),
    "Her SSN is 123-45-6789.": ("social_security_number", "123-45-6789"),
    "Pay to IBAN DE89 3704 0044 0532 0130 00 now.": (
        "iban",
        "DE89 3704 0044 0532 0130 00",
    ),
    "Write to kit [at] example [dot] org.": (
        "spelled_email",
        "kit [at] example [dot] org",
    ),
    "A login from 2001:db8::8a2e:370:7334 failed.": ("ipv6", "2001:db8::8a2e:370:7334"),
    "She lives at 12 Invented Hill Road.": ("street_address", "12 Invented Hill Road"),
    "Dear Jane Madeupname, welcome.": ("name", "Jane Madeupname"),
}
NON_PII_EXAMPLES = [
    "We met at 12:30:45 in New Harbour Town.",
    "See order 100 200 3000.",
    "Serial 9000-0000-0000-0000.",
]


@pytest.fixture(scope="module", params=["sample", "empty"])
def model(request, spark, sample_documents):
    return fit_span_model(
        corpus(spark, sample_documents if request.param == "sample" else [])
    )


def test_rule_based_pii_types_match_reference_regexes(
    spark, sample_documents, tmp_path
):
    rng = random.Random(1)
    fuzzed_docs = [
        (2_000 + n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(2_000)
    ]
    documents = [
        *sample_documents,
        *fuzzed_docs,
        *make_edge_case_documents(),
        (8_000, prose(1, 50_000) + " last@example.org"),
    ]
    assert_span_report_matches(
        personal_data(spark, write_corpus(tmp_path, documents)), documents, RULES
    )


def test_voting_detects_additional_pii_types_without_false_positives(model):
    texts = [*PII_EXAMPLES, *NON_PII_EXAMPLES]
    spans = model.spans(pa.array(texts))
    actual = [
        [(kind, text[start:end]) for kind, start, end, _ in text_spans]
        for text, text_spans in zip(texts, spans)
    ]
    assert actual == [[span] for span in PII_EXAMPLES.values()] + [[]] * len(
        NON_PII_EXAMPLES
    )


def test_long_near_matches_are_skipped_in_linear_time(model):
    near_matches = [
        "a" * 500_000 + " @ [at]",
        "7" * 500_000,
        "1." + "9" * 5_000 + ".1.1",
    ]
    assert list(model.spans(pa.array(near_matches))) == [[], [], []]


def test_estimates_reliability_from_vote_agreement_without_labels():
    rng = np.random.default_rng(1)
    reliability = np.array([0.95, 0.85, 0.75, 0.65])
    labels = np.where(rng.random(50_000) < 0.3, 1, -1)
    votes = (
        labels[:, None]
        * np.where(rng.random((50_000, 4)) < reliability, 1, -1)
        * (rng.random((50_000, 4)) < 0.8)
    )
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    estimated, posterior = estimate_reliability(
        patterns, np.zeros(len(patterns), int), counts
    )
    assert estimated == pytest.approx(reliability, abs=0.02)
    assert np.mean((posterior[pattern_indices] > 0.5) == (labels > 0)) > np.mean(
        (votes.sum(axis=1) > 0) == (labels > 0)
    )


def test_redaction_changes_only_detected_spans(spark, model):
    docs_df = corpus(
        spark,
        [
            (1, "😀 kit@example.org, +1 4111 1111 1117 or 10.0.0.7."),
            *make_edge_case_documents(),
        ],
    )
    redacted_df = redact_personal_data(docs_df, model)
    assert redacted_df.dtypes == docs_df.dtypes
    assert rows(redacted_df, "doc_id", "text") == sort_rows(
        [(1, "😀 [EMAIL], [PHONE] or [IP]."), *make_edge_case_documents()]
    )
