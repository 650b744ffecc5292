"""Detect credentials in text with regex patterns and entropy checks, using only Spark SQL expressions."""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    array_sort,
    coalesce,
    concat,
    exists,
    get,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from tillhouse.functions.vectors import array_literal
from tillhouse.llm.expressions import evaluate_once, prefix_sums, sanitised_text


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for a known secret format. The capture `group` must have at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags a run of `alphabet` characters if any sliding `window` reaches `min_bits`.

    If `short_window` is set, a run shorter than `window` is flagged when it is mixed-case and any `short_window`
    consecutive characters reach `short_min_bits`. Both thresholds are in bits per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    short_window: int | None = None
    short_min_bits: float = math.inf


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)

# About 99% of random windows drawn from each alphabet reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 2.8),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.35),
    CharacterClass(
        "entropy_mixed",
        string.ascii_letters + string.digits + "+/_-",
        24,
        3.85,
        16,
        3.4,
    ),
)

# Known false positives for the entropy checks.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^[0-9+/_-]+$",  # numbers and dates
    r"^([A-Z]?[a-z]++|[A-Z]++|[0-9]++)?([+/_-]++([A-Z]?[a-z]++|[A-Z]++|[0-9]++)?)*+$",  # words, paths and slugs
    r"^[a-z]*+([A-Z][a-z]{2,}+)++$",  # camelCase identifiers
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",  # placeholders and sequential characters
)

# Fixed-point unit, in bits. Entropy is summed as integers to avoid accumulating floating-point error.
_BIT_UNIT = 2.0**-32

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return `doc_id` and secret `spans` for every row, including null and duplicate ids. Empty text has no spans.

    Each span has a `kind`, a `start` and an exclusive `end` in code points. Spans of the same kind never overlap.
    Spans are sorted by start, with ties in the order the rules are given. `allow_list` suppresses entropy findings
    only, not pattern matches. By default, the entropy checks need at least 16 characters for mixed-case keys, 20 for
    hexadecimal or uppercase keys, and 24 for others.
    """

    def scan_text(text: Column) -> Column:
        spans = [_find_pattern_spans(text, rule) for rule in patterns] + [
            _find_high_entropy_spans(text, rule, allow_list) for rule in char_classes
        ]
        return array_sort(
            concat(*spans), lambda left, right: left["start"] - right["start"]
        )

    return docs.select(
        "doc_id", evaluate_once(sanitised_text(), scan_text).alias("spans")
    )


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of length `window`.

    `candidate` must have at least `window` characters, all from `alphabet`. Given character counts c, the entropy is
    log2(window) - sum(c log2 c) / window. Each step changes two counts, so updating the sum takes two table lookups.
    """
    terms = [
        round(count * math.log2(max(count, 1)) / _BIT_UNIT)
        for count in range(window + 1)
    ]
    deltas = array_literal(
        [higher - lower for lower, higher in zip(terms, terms[1:])], "bigint"
    )

    def find_min_sum(char_ids: Column) -> Column:
        def slide_window(state: Column, position: Column) -> Column:
            new_id = get(char_ids, position)
            old_id = coalesce(get(char_ids, position - window), lit(-1))
            counts = state["counts"]
            decrement = coalesce(get(deltas, get(counts, old_id) - 1), lit(0))
            total = state["sum"] + when(new_id == old_id, 0).otherwise(
                get(deltas, get(counts, new_id)) - decrement
            )
            counts = transform(
                counts,
                lambda n, i: n + (i == new_id).cast("int") - (i == old_id).cast("int"),
            )
            min_sum = when(position < window, total).otherwise(
                least(state["lowest"], total)
            )
            return struct(
                counts.alias("counts"), total.alias("sum"), min_sum.alias("lowest")
            )

        zeros = struct(array_repeat(lit(0), len(alphabet)), lit(0), lit(0))
        initial_state = zeros.cast(
            "struct<counts: array<int>, sum: long, lowest: long>"
        )
        return aggregate(
            sequence(lit(0), size(char_ids) - 1), initial_state, slide_window
        )["lowest"]

    char_ids = transform(
        split(candidate, ""), lambda char: instr(lit(alphabet), char) - 1
    )
    return (
        math.log2(window) - evaluate_once(char_ids, find_min_sum) * _BIT_UNIT / window
    )


def _find_pattern_spans(text: Column, rule: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match, rule.pattern, rule.group)) >= rule.min_length
        )

    return _find_spans(text, rule.kind, rule.pattern, meets_min_length)


def _find_high_entropy_spans(
    text: Column, rule: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_secret(match: Column) -> Column:
        allowed = exists(array(lit(False), *map(match.rlike, allow_list)), lambda x: x)
        high_entropy = peak_entropy(match, rule.alphabet, rule.window) >= rule.min_bits
        if rule.short_window:
            mixed_case = (match != F.lower(match)) & (match != upper(match))
            is_short_key = mixed_case & (
                peak_entropy(match, rule.alphabet, rule.short_window)
                >= rule.short_min_bits
            )
            high_entropy = when(length(match) < rule.window, is_short_key).otherwise(
                high_entropy
            )
        return ~allowed & high_entropy

    return _find_spans(
        text,
        rule.kind,
        f"[{_to_character_ranges(rule.alphabet)}]{{{rule.short_window or rule.window},}}",
        is_secret,
    )


def _to_character_ranges(alphabet: str) -> str:
    """Collapse an alphabet into regex ranges, because Java tests the members of a character class sequentially."""
    codes = set(map(ord, alphabet))
    starts, ends = (
        sorted(code for code in codes if code + step not in codes) for step in (-1, 1)
    )
    return "".join(
        rf"\x{{{start:x}}}-\x{{{end:x}}}" for start, end in zip(starts, ends)
    )


def _find_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of the leftmost non-overlapping matches that satisfy `predicate`.

    Spark does not return match offsets, so they are derived from the lengths of the matches and the gaps between them.
    """

    def locate_matches(matches: Column) -> Column:
        lengths = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        ends = F.slice(prefix_sums(lengths), 2, size(matches))

        def to_span(match: Column, end: Column) -> Column:
            return when(predicate(match), struct(lit(kind), end - length(match), end))

        spans = when(
            size(matches) > 0,
            array_compact(zip_with(matches, ends, to_span)).cast(_SPANS_SCHEMA),
        )
        return coalesce(spans, array().cast(_SPANS_SCHEMA))

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)
