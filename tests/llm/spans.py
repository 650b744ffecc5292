"""Helpers for validating span reports against reference regular expressions."""

import hashlib
import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tests.comparison import rows
from tests.llm.corpora import Document, sort_rows

Rules = Mapping[str, tuple[str, Callable[[re.Match], bool]]]


def assert_span_report_matches(
    report_df: DataFrame, documents: list[Document], rules: Rules
) -> None:
    count_dtypes = [(f"n_{kind}", "bigint") for kind in rules]
    assert report_df.dtypes == [
        ("doc_id", "bigint"),
        *count_dtypes,
        ("base_sha256", "string"),
        ("spans", "string"),
    ]
    expected = []
    for doc_id, text in documents:
        matches = {
            kind: [
                match for match in re.finditer(pattern, text or "") if is_valid(match)
            ]
            for kind, (pattern, is_valid) in rules.items()
        }
        sorted_spans = sorted(
            ((kind, *match.span()) for kind in rules for match in matches[kind]),
            key=lambda span: span[1],
        )
        serialised = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in sorted_spans
        )
        expected.append(
            (
                doc_id,
                *map(len, matches.values()),
                hashlib.sha256(serialised.encode()).hexdigest(),
                serialised,
            )
        )
    actual = [
        (
            *fields,
            ",".join(
                span for span in spans.split(",") if span.partition(":")[0] in rules
            ),
        )
        for *fields, spans in rows(report_df)
    ]
    assert actual == sort_rows(expected)
