"""Regex detection of structured PII: email and IP addresses, card numbers and international phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# As in IP_PATTERN, the lookbehind only allows a match at the start of a character run, which keeps the search linear.
_EMAIL_AT_BOUNDARY_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9._%+-]){EMAIL_PATTERN.pattern}"
)


class Span(NamedTuple):
    """A labelled text range. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, ordered by kind and then start."""
    matches = {
        "email": _find_emails(text),
        "ip": (
            match
            for match in IP_PATTERN.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in CARD_PATTERN.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in PHONE_PATTERN.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [Span(kind, *match.span()) for kind in PII_KINDS for match in matches[kind]]


def passes_luhn(number: str) -> bool:
    reversed_digits = enumerate(reversed(_extract_digits(number)))
    return (
        sum(sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in reversed_digits)
        % 10
        == 0
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    end = 0
    while text.find("@", end) >= 0 and (
        match := EMAIL_PATTERN.match(text, end)
        or _EMAIL_AT_BOUNDARY_PATTERN.search(text, end)
    ):
        yield match
        end = match.end()


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdecimal, text))


def _is_octet(digits: str) -> bool:
    return not digits[:-3].strip("0") and int(digits[-3:]) <= 255


def _is_card(digits: str) -> bool:
    return 16 <= len(digits) <= 19 and passes_luhn(digits)
