"""Patterns for rule-based PII spans and for the looser candidate spans scored by the classifier.

Every search runs in time linear in the text length, regardless of content.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret", "birthdate", "address", "name")


class Span(NamedTuple):
    """A span of text. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9]+)+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Most candidates contain a digit or an at sign, so only search within this distance of one.
_SEARCH_RADIUS_CHARS = 200
_DIGIT_PATTERN = re.compile("[0-9]")
_OBFUSCATED_AT_PATTERN = re.compile(r"[\[(]at[\])]")
_NEAR_DIGIT_REGEXES = {
    "ip": r"(?<![\w:.])(?=[0-9a-f:]*\d)(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])",
    "card": r"(?<![\w.+-])\d(?:[ .-]?\d){12,18}(?!\w)",
    "phone": r"(?<![\w.+-])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,8}(?:[ .-]\d{2,4}){0,3}(?!\w)",
    "ssn": r"(?<![\w-])\d{3}[ -]?\d{2}[ -]?\d{4}(?![\w-])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "secret": r"(?<![\w/+-])(?=[\w/+-]{16})(?=[A-Za-z_/+-]{0,127}+\d)[\w/+-]{16,128}+(?![\w/+-])",
    "birthdate": r"\b(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})\b",
    "address": r"\b\d{1,5}(?: [A-Z][a-z]{1,20}){2,4}\b",
}
_NEAR_DIGIT_PATTERNS = {
    kind: re.compile(regex, re.ASCII) for kind, regex in _NEAR_DIGIT_REGEXES.items()
}
_OBFUSCATED_EMAIL_PATTERN = re.compile(
    r"(?<![\w.+-])[\w.+-]{1,64}+ ?[\[(]at[\])] ?"
    r"[\w-]{1,63}+(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}+)+"
)
_NAME_PART_PATTERN = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}+"
_NAME_PATTERN = re.compile(rf"{_NAME_PART_PATTERN} (?=({_NAME_PART_PATTERN})\b)")


def extract_digits(value: str) -> str:
    return "".join(_DIGIT_PATTERN.findall(value))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_base_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, Luhn-valid card numbers of 16 to 19 digits and
    international phone numbers of 8 to 15 digits. Spans are sorted by kind, then start offset.

    Each kind uses leftmost, non-overlapping matching. A match that fails validation is discarded,
    and its substrings are not retried.
    """
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            (
                "phone",
                _PHONE_PATTERN,
                lambda value: 8 <= len(extract_digits(value)) <= 15,
            ),
        ):
            spans += (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by matching outward from the at sign. Matching from the left would take quadratic
    time on long words."""
    min_start = 0
    for domain_match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        at_index = domain_match.start()
        start = min_start + len(
            text[min_start:at_index].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < at_index:
            yield Span("email", start, domain_match.end())
        min_start = domain_match.end() if start < at_index else at_index


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield spans that loosely match a PII pattern. Candidates may overlap."""
    if any(digit in text for digit in string.digits):
        for start, end in _find_search_windows(text, _DIGIT_PATTERN):
            for kind, pattern in _NEAR_DIGIT_PATTERNS.items():
                for match in pattern.finditer(text, start, end):
                    yield Span(kind, *match.span())
    if "[at]" in text or "(at)" in text:
        for start, end in _find_search_windows(text, _OBFUSCATED_AT_PATTERN):
            for match in _OBFUSCATED_EMAIL_PATTERN.finditer(text, start, end):
                yield Span("email", *match.span())
    for match in _NAME_PATTERN.finditer(text):
        if not text[match.start() - 1 : match.start()].isalnum():
            yield Span("name", match.start(), match.end(1))


def _find_search_windows(text: str, pattern: re.Pattern) -> Iterator[tuple[int, int]]:
    """Yield the disjoint ranges of ``text`` within the search radius of a ``pattern`` match."""
    start = end = 0
    for match in pattern.finditer(text):
        if match.start() - _SEARCH_RADIUS_CHARS > end:
            if end:
                yield start, end
            start = match.start() - _SEARCH_RADIUS_CHARS
        end = match.end() + _SEARCH_RADIUS_CHARS
    if end:
        yield start, end
