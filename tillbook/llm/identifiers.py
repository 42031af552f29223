"""Regex-based PII detection for e-mail addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple


class Span(NamedTuple):
    """A text span as code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


class IdentifierKind(NamedTuple):
    """A detection rule. ``pattern`` captures candidates in group 1, in texts with any of ``signs``."""

    pattern: re.Pattern[str]
    signs: str
    is_valid: Callable[[str], bool]
    canonical: Callable[[str], str]


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _is_ip_address(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(found))]
    luhn = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 16 <= len(digits) <= 19 and luhn % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(_extract_digits(found)) <= 15


# The second alternative consumes runs in which no candidate starts, keeping the search linear-time.
_EMAIL_PATTERN = (
    r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++"
)
_IP_PATTERN = r"([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)|[0-9]++"
_CARD_PATTERN = r"([0-9](?:[ -]?[0-9])++)"
_PHONE_PATTERN = r"(\+[0-9][ ().0-9-]+[0-9])"

IDENTIFIER_KINDS = {
    "email": IdentifierKind(re.compile(_EMAIL_PATTERN), "@", bool, str.lower),
    "ip": IdentifierKind(re.compile(_IP_PATTERN), "0123456789", _is_ip_address, str),
    "card": IdentifierKind(
        re.compile(_CARD_PATTERN), "0123456789", _is_card, _extract_digits
    ),
    "phone": IdentifierKind(
        re.compile(_PHONE_PATTERN), "+", _is_phone, _extract_digits
    ),
}


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, ordered by kind and then position.

    A candidate that fails validation is discarded entirely. Spans of different kinds may overlap.
    """
    return [
        Span(name, *match.span())
        for name, kind in IDENTIFIER_KINDS.items()
        if any(char in text for char in kind.signs)
        for match in kind.pattern.finditer(text)
        if match[1] and kind.is_valid(match[1])
    ]


def normalize_identifier(text: str, span: Span) -> str:
    """Return the canonical key shared by all formatting variants of an identifier."""
    return f"{span.kind}:{IDENTIFIER_KINDS[span.kind].canonical(text[span.start : span.end])}"
