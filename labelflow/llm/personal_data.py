"""Detect and redact personal data (PII) in text by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords. A small
deterministic parser for each PII kind then expands from its anchor to the value's boundaries and
validates it, so text without anchors needs no further processing.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from ipaddress import IPv6Address
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from labelflow.llm import corpus, tasks

_LOCAL_PART = frozenset(ascii_letters + digits + "._%+-")
_DIGITS = frozenset(digits)
_HEX_OR_COLON = frozenset(hexdigits + ":")

# Patterns for the text after each kind's anchor (or before it, for street addresses).
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_SPELLED_DOMAIN = re.compile(
    r"(?ai) ?[a-z0-9-]++(?:(?:\.| ?[\[({]dot[\])}] ?)[a-z0-9-]++)++"
)
_IPV6_GROUPS = re.compile(r"[0-9A-Fa-f]*+(?:(?:::|:(?=[0-9A-Fa-f]))[0-9A-Fa-f]*+)*+")
_IPV4_TAIL = re.compile(r"(?:\.[0-9]++){3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_KEYWORD_SEPARATOR = (
    r"""(?i:[ _-]?(?:number|num|no|nr|id))?\b["'.]?(?: is\b)?[\s:#=]{0,4}["']?"""
)
_NATIONAL_NUMBER = re.compile(
    _KEYWORD_SEPARATOR + r"(\(?[0-9][ ()./0-9-]{5,18}[0-9])(?!\w)", re.IGNORECASE
)
_IBAN = re.compile(
    _KEYWORD_SEPARATOR
    + r"([A-Za-z]{2}[0-9]{2}(?:[a-z0-9]{11,30}\b|(?: ?[A-Z0-9]){11,30}))"
)
_ACCOUNT = re.compile(
    _KEYWORD_SEPARATOR + r"([A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19})(?!\w)", re.IGNORECASE
)
_SOCIAL_SECURITY = re.compile(
    _KEYWORD_SEPARATOR + r"([0-9]{3}-[0-9]{2}-[0-9]{4})(?!\w)", re.IGNORECASE
)
_USER_INFO = re.compile(r"([^\s/@:]{1,256}:[^\s/@]{1,256})@")
_ASSIGNED_VALUE = re.compile(
    r"""(?:["']? {0,2}[:=] {0,2}["']?|(?<=(?i:bearer)) )([^\s"',;&]{8,4096})"""
)
_HOUSE_AND_STREET = re.compile(
    r"(?<![\w.-])[0-9]{1,5}[A-Za-z]?(?: [A-Z0-9][\w'.-]*){1,4} $"
)
_STREET_WORDS = "Street Avenue Road Lane Drive Boulevard St Ave Rd Blvd".split()
_MAX_STREET_NAME_LENGTH = 80
_MIN_IBAN_LENGTH = 15

# A parser takes the text, the anchor's span and the end of the previous match of the same kind. It
# returns (start, end, is_valid) for the value around the anchor, or None if there is no match.
_ParseResult = tuple[int, int, bool] | None


def _find_run_start(
    text: str, end: int, min_start: int, allowed: frozenset[str]
) -> int:
    while end > min_start and text[end - 1] in allowed:
        end -= 1
    return end


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in _DIGITS]


def _parse_email(text: str, at: int, _: int, min_start: int) -> _ParseResult:
    start = _find_run_start(text, at, min_start, _LOCAL_PART)
    domain = _DOMAIN.match(text, at)
    return (start, domain.end(), True) if domain and start < at else None


def _parse_obfuscated_email(
    text: str, at: int, anchor_end: int, min_start: int
) -> _ParseResult:
    end = at - (text[at - 1 : at] == " ")
    start = _find_run_start(text, end, min_start, _LOCAL_PART)
    domain = _SPELLED_DOMAIN.match(text, anchor_end)
    return (start, domain.end(), True) if domain and start < end else None


def _parse_ipv4(text: str, anchor_start: int, _: int, min_start: int) -> _ParseResult:
    if not (tail := _IPV4_TAIL.match(text, anchor_start + 1)):
        return None
    start = _find_run_start(text, anchor_start, min_start, _DIGITS)
    octets = (
        octet.lstrip("0").zfill(3) for octet in text[start : tail.end()].split(".")
    )
    return (
        start,
        tail.end(),
        all(len(octet) == 3 and octet <= "255" for octet in octets),
    )


def _parse_ipv6(text: str, anchor_start: int, _: int, min_start: int) -> _ParseResult:
    """Parse IPv6, requiring a full first group and a digit to skip code slices and scoped names."""
    start = _find_run_start(text, anchor_start, min_start, _HEX_OR_COLON)
    end = _IPV6_GROUPS.match(text, anchor_start).end()
    value = text[start:end]
    adjacent_chars = text[start - 1 : start] + text[end : end + 1]
    if (
        value.find(":") != 4
        or _DIGITS.isdisjoint(value)
        or any(map(str.isalnum, adjacent_chars))
    ):
        return start, end, False
    try:
        IPv6Address(value)
    except ValueError:
        return start, end, False
    return start, end, True


def _parse_card(text: str, start: int, *_: int) -> _ParseResult:
    if not (match := _GROUPED_DIGITS.match(text, start)):
        return None
    reversed_digits = _extract_digits(match[0])[::-1]
    luhn_sum = sum(reversed_digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return *match.span(), 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


def _parse_phone(text: str, start: int, *_: int) -> _ParseResult:
    match = _INTERNATIONAL_NUMBER.match(text, start)
    return match and (*match.span(), 9 <= len(_extract_digits(match[0])) <= 15)


def _parse_street_address(
    text: str, start: int, end: int, min_start: int
) -> _ParseResult:
    if text[end : end + 1].isalnum():
        return None
    prefix = _HOUSE_AND_STREET.search(
        text, max(min_start, start - _MAX_STREET_NAME_LENGTH), start
    )
    return prefix and (prefix.start(), end, True)


def _make_keyword_parser(
    value: re.Pattern, is_valid: Callable[[str], bool]
) -> Callable[..., _ParseResult]:
    def parse(text: str, start: int, end: int, _: int) -> _ParseResult:
        match = None if text[start - 1 : start].isalnum() else value.match(text, end)
        return match and (*match.span(1), is_valid(match[1]))

    return parse


def _is_iban(value: str) -> bool:
    rearranged = (value[4:] + value[:4]).replace(" ", "")
    number = int("".join(str(int(char, 36)) for char in rearranged))
    return len(rearranged) >= _MIN_IBAN_LENGTH and number % 97 == 1


def _parse_iban(text: str, start: int, end: int, min_start: int) -> _ParseResult:
    """Parse an IBAN, finding its end by checksum, as a trailing uppercase word looks like a group."""
    if not (
        candidate := _make_keyword_parser(_IBAN, bool)(text, start, end, min_start)
    ):
        return None
    span_start, max_end, _ = candidate
    for span_end in range(max_end, span_start, -1):
        is_group_end = (
            text[span_end - 1] != " " and not text[span_end : span_end + 1].isalnum()
        )
        if is_group_end and _is_iban(text[span_start:span_end]):
            return span_start, span_end, True
    return None


def _looks_like_secret(value: str) -> bool:
    """Return whether a value mixes letters and digits and is not a call, subscript or placeholder."""
    has_letter_and_digit = any(map(str.isalpha, value)) and not _DIGITS.isdisjoint(
        value
    )
    return has_letter_and_digit and set(value).isdisjoint("([{<")


def _is_valid_ssn(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _case_variants(keywords: str) -> set[str]:
    transforms = str, str.lower, str.capitalize, str.title, str.upper
    return {
        transform(keyword)
        for keyword in keywords.split(",")
        for transform in transforms
    }


class _Detector(NamedTuple):
    name: str
    anchors: Iterable[str]
    parse: Callable[..., _ParseResult]


_DETECTORS = (
    _Detector("email", ["@"], _parse_email),
    _Detector(
        "ip", [f"{left}.{right}" for left in digits for right in digits], _parse_ipv4
    ),
    _Detector("card", digits, _parse_card),
    _Detector("phone", [f"+{digit}" for digit in digits], _parse_phone),
    _Detector(
        "national_phone",
        _case_variants("tel,telephone,phone,mobile,fax"),
        _make_keyword_parser(
            _NATIONAL_NUMBER, lambda number: 7 <= len(_extract_digits(number)) <= 15
        ),
    ),
    _Detector("iban", _case_variants("iban"), _parse_iban),
    _Detector(
        "account",
        _case_variants("account,acct,passport,konto"),
        _make_keyword_parser(_ACCOUNT, bool),
    ),
    _Detector(
        "ssn",
        _case_variants("ssn,social security"),
        _make_keyword_parser(_SOCIAL_SECURITY, _is_valid_ssn),
    ),
    _Detector(
        "login",
        _case_variants("http://,https://,ftp://,ssh://"),
        _make_keyword_parser(_USER_INFO, bool),
    ),
    _Detector("address", _STREET_WORDS, _parse_street_address),
    _Detector(
        "spelled_email", _case_variants("[at],(at),{at}"), _parse_obfuscated_email
    ),
    _Detector(
        "ipv6",
        [f"{left}:{right}" for left in hexdigits for right in hexdigits + ":"],
        _parse_ipv6,
    ),
    _Detector(
        "secret",
        _case_variants(
            "token,secret,password,passwd,bearer,apiKey,api_key,access_key,secret_key"
        ),
        _make_keyword_parser(_ASSIGNED_VALUE, _looks_like_secret),
    ),
)

KINDS = tuple(detector.name for detector in _DETECTORS)


def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for detector_id, detector in enumerate(_DETECTORS):
        for anchor in detector.anchors:
            automaton.add_word(anchor, (detector_id, len(anchor)))
    automaton.make_automaton()
    return automaton


def _find_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    """Return the valid PII spans. An invalid match still consumes its characters for its own kind."""
    spans, consumed_until = [], defaultdict(int)
    for last_index, (detector_id, length) in automaton.iter(text):
        start, min_start = last_index + 1 - length, consumed_until[detector_id]
        if start >= min_start and (
            parsed := _DETECTORS[detector_id].parse(
                text, start, last_index + 1, min_start
            )
        ):
            span_start, consumed_until[detector_id], is_valid = parsed
            if is_valid:
                spans.append((detector_id, span_start, consumed_until[detector_id]))
    return [
        (KINDS[detector_id], start, end) for detector_id, start, end in sorted(spans)
    ]


def _redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, PII ``spans`` and ``redacted`` text, without a shuffle.

    Each span has a ``kind`` from ``KINDS``, and a ``start`` and exclusive ``end`` in code points.
    Spans are ordered by kind, then start. Spans of the same kind are leftmost matches and never
    overlap. Overlapping spans of different kinds are merged into one redaction, labelled with the
    first span's kind. Null or empty text yields no spans and an empty ``redacted`` string. Null and
    duplicate ids pass through.
    """

    def detect_and_redact(batch: pa.Array) -> tasks.Columns:
        automaton = _build_anchor_automaton()
        texts = batch.to_pylist()
        spans = [_find_spans(text, automaton) for text in texts]
        return spans, list(map(_redact, texts, spans))

    schema = (
        "spans array<struct<kind: string, start: long, end: long>>, redacted string"
    )
    return tasks.derive_columns(
        corpus.select_doc_texts(docs), "text", detect_and_redact, schema
    )
