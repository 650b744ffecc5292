"""PII types, the patterns that find their candidates, and the labeling functions that vote on them."""

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import regex

CONTEXT_CHARACTERS = 40

LABELERS = ("format", "checksum", "gazetteer", "cue", "counter_cue", "boundary")

# Common given names and family names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alice Ana Andrew Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma Hans James Jane
    Javier Jean Jennifer Jessica John Jose Joseph Juan Julia Klaus Laura Linda Luis Maria Marie Mark Mary Matthew
    Michael Nicolas Olivia Patricia Paul Peter Pierre Richard Robert Sarah Sophie Stefan Susan Thomas William
""".split()
FAMILY_NAMES = """
    Anderson Bernard Brown Davis Dubois Durand Fernandez Fischer Garcia Gonzalez Johnson Jones Lee Lopez Martin Martinez
    Meyer Miller Moreau Müller Nguyen Rodriguez Sanchez Schmidt Schneider Smith Taylor Wagner Weber Williams Wilson
""".split()

# Titles and salutations that precede a name but are not part of it.
TITLES = "Mr Mrs Ms Dr Prof Mme Herr Frau Sr Sra Dear Contact Signed".split()

# Context words before a number, and units after it, that indicate it is not PII.
COUNTER_CUES = "version release build order invoice serial isbn sku tracking section chapter port".split()
UNITS = "% kg km mb gb bytes ms usd eur".split()

# Prefixes of the major card networks, and calling codes of populous countries.
CARD_PREFIXES = r"4|5[1-5]|2[2-7]|3[4-8]|6011|62|64|65"
CALLING_CODES = r"1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|234|880"

_CUE_SUFFIX_PATTERN = r"\b\W*(?:\w+\W+){0,2}$"
_COUNTER_CUE_PATTERN = regex.compile(
    rf"(?i)\b(?:{'|'.join(COUNTER_CUES)}){_CUE_SUFFIX_PATTERN}"
)
_UNIT_PATTERN = regex.compile(rf"(?i) ?(?:{'|'.join(UNITS)})(?!\w)")
_GLUED_BEFORE = regex.compile(r"(?r)\w[-./]?\Z")
_GLUED_AFTER = regex.compile(r"[-./]?\w")


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII. Candidates are the leftmost non-overlapping matches of `pattern`.

    `hint` is a prefilter that matches every text containing a candidate. If `certain` is set, a match that passes
    `check` is PII regardless of the votes, and one that fails is discarded. The labelers test for the `usual` format,
    for `known` and `harmless` values, and for `cues` in the three preceding words.
    """

    name: str
    pattern: str
    hint: str
    cues: str
    check: Callable[[str], bool] | None = None
    usual: str | None = None
    known: str | None = None
    harmless: str | None = None
    certain: bool = False

    def candidates(self, text: str) -> Iterator[tuple[int, int]]:
        matches = self._compiled["pattern"].finditer(text)
        return (
            match.span()
            for match in matches
            if not self.certain or not self.check or self.check(match[0])
        )

    def votes(self, text: str, start: int, end: int) -> tuple[int, ...]:
        """Return one vote per labeler in `LABELERS`: 1 for PII, -1 for not PII, and 0 to abstain."""
        before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        value = text[start:end]
        after = text[end : end + 8]
        usual, known, harmless, cue = (
            self._compiled.get(name) for name in ("usual", "known", "harmless", "cue")
        )
        return (
            _to_vote(usual.fullmatch(value)) if usual else 0,
            _to_vote(self.check(value)) if self.check else 0,
            (
                -1
                if harmless and harmless.match(value)
                else _to_vote(known.search(value)) if known else 0
            ),
            1 if cue.search(before) else 0,
            (
                -1
                if _COUNTER_CUE_PATTERN.search(before) or _UNIT_PATTERN.match(after)
                else 0
            ),
            -1 if _GLUED_BEFORE.match(before) or _GLUED_AFTER.match(after) else 0,
        )

    @cached_property
    def _compiled(self) -> dict[str, "regex.Pattern"]:
        patterns = {
            name: getattr(self, name)
            for name in ("pattern", "usual", "known", "harmless")
        }
        patterns["cue"] = rf"(?i)\b(?:{self.cues}){_CUE_SUFFIX_PATTERN}"
        return {
            name: regex.compile(pattern)
            for name, pattern in patterns.items()
            if pattern
        }


def _to_vote(condition: object) -> int:
    return 1 if condition else -1


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _is_ipv4(value: str) -> bool:
    # Four significant digits are enough for the range check, and int() rejects strings with thousands of digits.
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_card(value: str) -> bool:
    """Return whether the value has 12 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


_EMAIL_CUES = "e-?mail|mailto|write|contact|from|courriel|correo"
_HOST_CUES = "ip|ipv6|address|host|client|server|login"
_CARD_CUES = "card|visa|mastercard|amex|credit|debit|carte|karte|tarjeta"
_PHONE_CUES = "phone|tel|telephone|mobile|cell|call|fax|telefon|teléfono|téléphone"
_EMAIL_TLD_PATTERN = r"(?i)\b(com|org|net|edu|gov|info|[a-z]{2})$"
_COMMON_PHONE_PATTERN = (
    r"(\+[0-9]{1,3} ?)?(\([0-9]{1,4}\) ?)?[0-9]{1,12}([ .-][0-9]{2,8}){0,4}"
)

# (*SKIP) prevents retries inside a run that cannot match, which would take quadratic time in the run's length.
PII_TYPES = (
    PiiType(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        hint="@",
        cues=_EMAIL_CUES,
        usual=r"\w[^@]{0,63}@.*\.[A-Za-z]{2,}",
        known=_EMAIL_TLD_PATTERN,
        harmless=r"(?i)(no-?reply|info|support|admin|postmaster)@",
        certain=True,
    ),
    PiiType(
        "ip",
        r"[0-9]++(*SKIP)(\.[0-9]++){3}",
        hint="[0-9]",
        cues=_HOST_CUES,
        check=_is_ipv4,
        usual=r"[1-9][0-9]*(\.(0|[1-9][0-9]*)){3}",
        harmless=r"(0|127|255)\.",
        certain=True,
    ),
    PiiType(
        "card",
        r"[0-9]([ -]?[0-9])+",
        hint="[0-9]",
        cues=_CARD_CUES,
        check=_is_card,
        usual=r"[0-9]{15,16}|[0-9]{4}([ -][0-9]{4,6}){2,3}",
        known=f"^({CARD_PREFIXES})",
        certain=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint="[0-9]",
        cues=_PHONE_CUES,
        check=_is_phone,
        usual=_COMMON_PHONE_PATTERN,
        known=rf"^\+({CALLING_CODES})",
        certain=True,
    ),
    PiiType(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}( ?[A-Z0-9]{4}){2,7}( ?[0-9]{1,3})?\b",
        hint="[0-9]",
        cues="iban|account|konto|compte|cuenta|transfer",
        check=_is_iban,
        known=r"^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
    ),
    PiiType(
        "card_number",
        r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        hint="[0-9]",
        cues=_CARD_CUES,
        check=_is_card,
        usual=r"(?!(.)(\1|[ -])+$).*",
        known=f"^({CARD_PREFIXES})",
    ),
    PiiType(
        "social_security_number",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        hint="[0-9]",
        cues="ssn|social|security",
        check=_is_social_security_number,
    ),
    PiiType(
        "phone_number",
        r"(?<![0-9])(\+[0-9]{1,3} ?)?(\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        hint="[0-9]",
        cues=_PHONE_CUES,
        check=_is_phone,
        usual=r"[+(0].*|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}",
    ),
    PiiType(
        "ipv6",
        r"(?<![\w:])[0-9a-fA-F]{1,4}(::?[0-9a-fA-F]{1,4}){2,7}",
        hint="[0-9a-fA-F]::?[0-9a-fA-F]",
        cues=_HOST_CUES,
        check=_is_ipv6,
        known=r"(?i)^([23][0-9a-f]{3}|fe80|fd[0-9a-f]{2}):",
    ),
    PiiType(
        "spelled_email",
        r"[\w.+-]++(*SKIP) ?[\[(]at[\])] ?[\w-]+(( ?[\[(]dot[\])] ?| dot |\.)[\w-]+)+",
        hint=r"[\[(]at[\])]",
        cues=_EMAIL_CUES,
        usual=r"\w.{5,80}",
        known=_EMAIL_TLD_PATTERN,
    ),
    PiiType(
        "street_address",
        r"\b[0-9]{1,5}( \p{Lu}\p{Ll}+){1,3} (Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard)\b",
        hint="[0-9]",
        cues="address|lives?|resides?|home|deliver|ship",
        usual=r"[1-9].*",
        known=r" (Street|Avenue|Road|Lane|Boulevard|Ave|Rd)$",
    ),
    PiiType(
        "name",
        rf"(\p{{Lu}}\p{{Ll}}++)(?<!\b(?:{'|'.join(TITLES)}))( (?!\1\b)\p{{Lu}}\p{{Ll}}++){{1,2}}",
        hint=r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        cues="|".join(["name", "named", "patient", "customer", "regards", *TITLES]),
        usual=rf"({'|'.join(GIVEN_NAMES)}) .*",
        known=rf"\b({'|'.join(GIVEN_NAMES)}) | ({'|'.join(FAMILY_NAMES)})$",
    ),
)
