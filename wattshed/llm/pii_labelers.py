"""Candidate PII span extraction, and the regex, gazetteer and context labelers that vote on the candidates.

Each labeler returns 1 (PII), -1 (not PII) or 0 (abstain).
"""

from __future__ import annotations

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from wattshed.llm import pii_gazetteers as lists

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret", "name", "address")
CONTEXT_CHARS, CONTEXT_WORDS = 48, 4


class Pattern(NamedTuple):
    """A PII regex with a cheap prefilter, ``hint``. Valid matches of a ``base`` pattern are always reported."""

    kind: str
    hint: str
    expression: regex.Pattern
    base: bool = False


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str
    base: bool

    def words_before(self) -> list[str]:
        return _WORD.findall(self.before.lower())[-CONTEXT_WORDS:]

    def words_after(self) -> list[str]:
        return _WORD.findall(self.after.lower())[:CONTEXT_WORDS]


def _title_case_pattern(words: frozenset[str]) -> str:
    return "(?:" + "|".join(sorted(word.title() for word in words)) + ")"


_WORD = regex.compile(r"[\p{L}\p{N}]+")
_NON_DIGIT = regex.compile(r"[^0-9]")
_DIGIT = "[0-9]"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}"
_SPELLED_AT = r" ?[\[(](?:at|AT)[\])] ?"
_SPELLED_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?|\.)"
_SECRET_NAME = r"(?i:key|passwd|password|secret|token)[\"']? ?[:=] ?[\"']?"
_GIVEN = _title_case_pattern(lists.GIVEN_NAMES)
_HONORIFIC = _title_case_pattern(lists.HONORIFICS)

# The first two patterns use lookbehinds only to keep matching linear-time on long runs of letters or digits.
PATTERNS = [
    Pattern(kind, hint, regex.compile(expression), base)
    for kind, hint, expression, base in [
        (
            "email",
            "@",
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
            True,
        ),
        ("ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", True),
        ("card", _DIGIT, r"[0-9](?:[ -]?[0-9]){12,}+", True),
        ("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", True),
        (
            "email",
            _SPELLED_AT,
            rf"\b[\w.+-]{{1,64}}{_SPELLED_AT}[\w-]{{1,63}}(?:{_SPELLED_DOT}[\w-]{{1,63}})+",
            False,
        ),
        (
            "ip",
            _DIGIT,
            r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
            False,
        ),
        (
            "phone",
            _DIGIT,
            r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
            False,
        ),
        ("ssn", _DIGIT, r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])", False),
        (
            "iban",
            _DIGIT,
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
            False,
        ),
        (
            "secret",
            _SECRET_NAME,
            rf"{_SECRET_NAME}\K[A-Za-z0-9_/+=!@#$%-]{{8,}}",
            False,
        ),
        ("name", rf"{_GIVEN} ", rf"\b{_GIVEN} {_CAPITALISED}\b", False),
        (
            "name",
            rf"{_HONORIFIC}\.? ",
            rf"\b{_HONORIFIC}\.? \K{_CAPITALISED}(?: {_CAPITALISED})?\b",
            False,
        ),
        (
            "address",
            _DIGIT,
            rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{1,3}} {_title_case_pattern(lists.STREET_TYPES)}\b",
            False,
        ),
    ]
]


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, Candidate]]:
    """Yield (row index, candidate) for every match of every pattern, searching each text in full."""
    rows_by_hint = {
        hint: pc.indices_nonzero(pc.match_substring_regex(texts, hint)).to_pylist()
        for hint in {pattern.hint for pattern in PATTERNS}
    }
    decoded_texts = {
        row: texts[row].as_py() for row in set().union(*rows_by_hint.values())
    }
    for kind, hint, expression, base in PATTERNS:
        for row in rows_by_hint[hint]:
            text = decoded_texts[row]
            for match in expression.finditer(text):
                start, end = match.span()
                before = text[max(start - CONTEXT_CHARS, 0) : start]
                after = text[end : end + CONTEXT_CHARS]
                yield row, Candidate(
                    kind,
                    start,
                    end,
                    match[0],
                    before,
                    after,
                    base and is_valid(kind, match[0]),
                )


def is_valid(kind: str, value: str) -> bool:
    """Return whether the value passes its kind's checksum, range or length check. Kinds without a check always pass."""
    digits = _NON_DIGIT.sub("", value)
    match kind:
        case "ip" if ":" in value:
            return _is_ipv6(value)
        case "ip":
            return all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
            )
        case "card":
            return 13 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15
        case "ssn":
            return (
                "000" < digits[:3] < "900"
                and digits[:3] != "666"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
        case "iban":
            compact = value.replace(" ", "")
            return (
                int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
                % 97
                == 1
            )
        case "secret":
            return 0 < len(digits) < len(value)
    return True


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << idx % 2, 10))
            for idx, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def well_formed(span: Candidate) -> int:
    if span.kind in ("name", "address"):
        return 0
    return 1 if is_valid(span.kind, span.value) else -1


def part_of_a_code(span: Candidate) -> int:
    is_embedded = regex.search(r"(?:\w|[0-9][./-])$", span.before) or regex.match(
        r"\w|[./-][0-9]", span.after
    )
    return -1 if is_embedded else 0


def placeholder(span: Candidate) -> int:
    alnum_chars = "".join(_WORD.findall(span.value.lower()))
    return (
        -1
        if len(set(alnum_chars)) <= 2
        or "xxxx" in alnum_chars
        or "123456789" in alnum_chars
        else 0
    )


def listed_part(span: Candidate) -> int:
    words = _WORD.findall(span.value.lower())
    match span.kind:
        case "email":
            return 1 if words and words[-1] in lists.TOP_LEVEL_DOMAINS else -1
        case "card":
            return 1 if span.value.startswith(lists.CARD_PREFIXES) else -1
        case "iban":
            return 1 if words[0][:2] in lists.IBAN_COUNTRIES else 0
        case "name":
            return (
                1
                if words[0] in lists.GIVEN_NAMES or words[-1] in lists.FAMILY_NAMES
                else 0
            )
        case "address":
            return 1 if words[-1] in lists.STREET_TYPES else 0
    return 0


def belongs_to_no_person(span: Candidate) -> int:
    match span.kind:
        case "email":
            return (
                -1
                if regex.split(r"[@ \[(]", span.value.lower())[0]
                in lists.ROLE_MAILBOXES
                else 0
            )
        case "name":
            trailing_words = [span.value.lower().split()[-1], *span.words_after()[:1]]
            return 0 if lists.INSTITUTIONS.isdisjoint(trailing_words) else -1
    return 0


def announced(span: Candidate) -> int:
    return 0 if lists.CONTEXT_KEYWORDS[span.kind].isdisjoint(span.words_before()) else 1


def announced_as_a_thing(span: Candidate) -> int:
    return 0 if lists.NON_PII_KEYWORDS.isdisjoint(span.words_before()[-2:]) else -1


def owned(span: Candidate) -> int:
    return 0 if lists.POSSESSIVES.isdisjoint(span.words_before()) else 1


# Three regex, two gazetteer and three context labelers, each mapped to its prior accuracy.
LABELERS = {
    well_formed: 0.9,
    part_of_a_code: 0.95,
    placeholder: 0.95,
    listed_part: 0.7,
    belongs_to_no_person: 0.9,
    announced: 0.8,
    announced_as_a_thing: 0.97,
    owned: 0.6,
}
