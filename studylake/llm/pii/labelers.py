"""Labeling functions. Each checks one aspect of a candidate and votes for, against or abstains.

Labelers may be noisy. Their reliability for each PII kind is estimated from their agreement.
"""

import ipaddress
import re
from collections.abc import Callable
from typing import NamedTuple, Self

from studylake.llm.pii.patterns import Span, extract_digits, passes_luhn

FOR, ABSTAIN, AGAINST = 1, 0, -1

_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 3
_WORD_PATTERN = re.compile(r"[^\W\d_]+")


class Mention(NamedTuple):
    """A candidate span's text with its left and right context."""

    kind: str
    value: str
    before: str
    after: str

    @classmethod
    def at(cls, text: str, span: Span) -> Self:
        kind, start, end = span
        before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
        return cls(kind, text[start:end], before, text[end : end + _CONTEXT_CHARACTERS])

    @property
    def words(self) -> list[str]:
        return _WORD_PATTERN.findall(self.value.lower())

    @property
    def words_before(self) -> list[str]:
        return _WORD_PATTERN.findall(self.before.lower())[-_CONTEXT_WORDS:]


Labeler = Callable[[Mention], int]

# Common formats for each PII kind.
_COMMON_FORMATS = {
    "email": r".+(?:\.|dot\W+)[A-Za-z]{2,12}",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}|[0-9a-f]{4}(?::[0-9a-f]{0,4}){3,7}",
    "card": r"\d{4}([ .-])\d{4}\1\d{4}\1\d{4}|\d{4}([ .-])\d{6}\2\d{5}",
    "phone": r"\+.+|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4})(?: ?\d{4}){2}.*",
    "secret": r"(?=.*[A-Fa-f])[0-9A-Fa-f]{32,}|(?=.*[A-Z])(?=(?:\D*\d){2})\w{20,}",
    "address": r"\d{1,4}(?: \w+){1,3} (?:Street|Avenue|Road|Lane|Boulevard|Drive)",
}

# Gazetteers: small lists of well-known names. Add custom labelers to extend them for a corpus.
_GIVEN_NAMES = """
    alice ana andreas anna antonio barbara bob carlos carmen charles claire daniel david elizabeth
    emily emma françois hans isabel james jane jean jennifer john jorge josé juan julia jürgen karen
    klaus laura linda luis manuel maria maría marie mary michael michel nathalie patricia paul peter
    petra pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
"""
_SURNAMES = """
    becker bernard brown davis doe dubois durand fernández fischer garcia garcía gonzález johnson
    jones lópez martin martínez meyer miller moreau müller petit rodríguez sánchez schmidt schneider
    smith taylor wagner weber williams wilson
"""
_STREET_TYPES = (
    "street st avenue ave road rd lane boulevard blvd drive way court place square"
)
_KNOWN_WORDS = {
    "email": {
        "gmail",
        "yahoo",
        "hotmail",
        "outlook",
        "gmx",
        "mail",
        "com",
        "org",
        "net",
        "edu",
    },
    "address": set(_STREET_TYPES.split()),
    "name": set(f"{_GIVEN_NAMES} {_SURNAMES}".split()),
}
_NON_NAME_WORDS = set(f"""
    {_STREET_TYPES} the this dear hello contact call ask mr mrs ms dr prof herr frau madame monsieur
    señor señora new san saint united university company public general license
    """.split())
_KNOWN_PREFIXES = {
    "card": ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65"),
    "phone": ("+1", "+33", "+34", "+44", "+49", "+55"),
    "iban": ("AT", "BE", "CH", "DE", "ES", "FR", "GB", "IT", "NL", "PT"),
    "secret": (
        "AKIA",
        "ASIA",
        "AIza",
        "ghp_",
        "gho_",
        "glpat-",
        "sk-",
        "sk_live_",
        "xoxb-",
    ),
}

# Context keywords that indicate each PII kind, followed by those that indicate non-PII identifiers.
_CONTEXT_KEYWORDS = {
    "email": {"email", "mail", "contact", "write", "courriel", "correo"},
    "ip": {"ip", "ipv", "host", "client", "login", "address"},
    "card": {
        "card",
        "visa",
        "mastercard",
        "amex",
        "karte",
        "kreditkarte",
        "carte",
        "tarjeta",
    },
    "phone": {
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    },
    "ssn": {"ssn", "social", "security", "taxpayer"},
    "iban": {"iban", "account", "konto", "compte", "cuenta"},
    "secret": {"token", "key", "secret", "password", "bearer", "apikey", "passwort"},
    "birthdate": {
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    },
    "address": {"address", "lives", "living", "resides", "adresse", "dirección"},
    "name": {
        "mr",
        "mrs",
        "ms",
        "dr",
        "prof",
        "dear",
        "name",
        "herr",
        "frau",
        "mme",
        "señor",
    },
}
_NON_PII_KEYWORDS = set(
    "version build release commit checksum sha md isbn order invoice serial tracking sku".split()
)


def usual_form(mention: Mention) -> int:
    """Regex: vote for a common format of the kind, and against a single repeated digit or word."""
    if re.fullmatch(r"\W*(\d)(?:\W*\1)+|(\w+) \2", mention.value):
        return AGAINST
    pattern = _COMMON_FORMATS.get(mention.kind)
    return FOR if pattern and re.fullmatch(pattern, mention.value) else ABSTAIN


def validity(mention: Mention) -> int:
    """Regex and checksum: vote using the kind's validator, or abstain if it has none."""
    validator = _VALIDATORS.get(mention.kind)
    return ABSTAIN if validator is None else validator(mention.value)


def known_word(mention: Mention) -> int:
    """Gazetteer: vote for values containing a known name, street type or email provider, and
    against name candidates containing a non-name word."""
    if mention.kind == "name" and not _NON_NAME_WORDS.isdisjoint(mention.words):
        return AGAINST
    return (
        ABSTAIN
        if _KNOWN_WORDS.get(mention.kind, set()).isdisjoint(mention.words)
        else FOR
    )


def known_prefix(mention: Mention) -> int:
    """Gazetteer: vote for a known prefix, such as a card issuer, API key prefix or given name."""
    if mention.kind == "name":
        return FOR if mention.words[0] in _GIVEN_NAMES.split() else ABSTAIN
    return (
        FOR
        if mention.value.startswith(_KNOWN_PREFIXES.get(mention.kind, ()))
        else ABSTAIN
    )


def cue_word(mention: Mention) -> int:
    """Context: vote on whether the nearest preceding keyword indicates this kind or non-PII."""
    for word in reversed(mention.words_before):
        if word in _CONTEXT_KEYWORDS[mention.kind]:
            return FOR
        if word in _NON_PII_KEYWORDS:
            return AGAINST
    return ABSTAIN


def embedded(mention: Mention) -> int:
    """Context: vote against values that are part of a path, price or measurement."""
    has_prefix = mention.before.endswith(("/", "\\", "$", "€", "£", "#"))
    return (
        AGAINST
        if has_prefix or re.match(r"/| ?(?:€|k[gm]\b)", mention.after)
        else ABSTAIN
    )


LABELERS: tuple[Labeler, ...] = (
    usual_form,
    validity,
    known_word,
    known_prefix,
    cue_word,
    embedded,
)


def _check_ip(value: str) -> int:
    try:
        address = ipaddress.ip_address(value)
    except ValueError:
        return AGAINST
    return AGAINST if address.is_loopback or address.is_unspecified else FOR


def _check_card(value: str) -> int:
    # One in ten numbers passes Luhn by chance, and few cards are as short as an ISBN or timestamp.
    if not passes_luhn(digits := extract_digits(value)):
        return AGAINST
    return FOR if len(digits) >= 15 else ABSTAIN


def _check_iban(value: str) -> int:
    compact = value.replace(" ", "")
    digits = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return FOR if int(digits) % 97 == 1 else AGAINST


def _check_ssn(value: str) -> int:
    return (
        AGAINST
        if re.match(r"000|666|9|...00|.....0000", extract_digits(value))
        else ABSTAIN
    )


_VALIDATORS: dict[str, Callable[[str], int]] = {
    "ip": _check_ip,
    "card": _check_card,
    "phone": lambda value: (
        ABSTAIN if 7 <= len(extract_digits(value)) <= 15 else AGAINST
    ),
    "ssn": _check_ssn,
    "iban": _check_iban,
    "secret": lambda value: ABSTAIN if _WORD_PATTERN.search(value) else AGAINST,
}
