"""Detection of direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import regex

from curbcast.session import register_module_by_value

register_module_by_value(__name__)


class Span(NamedTuple):
    """A half-open text range [start, end), in code point offsets."""

    kind: str
    start: int
    end: int


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(found)[::-1]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


# (pattern, validator) for each identifier kind. If a pattern fails at the start of a run of its leading character
# class, it fails everywhere in that run. (*SKIP) avoids those retries, keeping the search linear on very long runs.
IDENTIFIER_FORMATS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}


def find_identifiers(text: str) -> Iterator[Span]:
    """Yield the valid leftmost, non-overlapping matches, grouped by kind. Spans of different kinds may overlap."""
    has_digit = any(digit in text for digit in "0123456789")
    for kind, (pattern, is_valid) in IDENTIFIER_FORMATS.items():
        if "@" in text if kind == "email" else has_digit:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
