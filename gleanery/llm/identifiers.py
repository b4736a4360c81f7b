"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    if not 12 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(luhn_doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


# Maps each kind to (prefilter that every match contains, full pattern, validator).
# If a run of characters fails to match at its start, it also fails at every later position.
# The second regex alternative consumes such runs, which keeps the search linear.
_DETECTION_RULES = {
    "email": (
        re.compile("@"),
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": (
        re.compile(r"\.[0-9]"),
        re.compile(r"([0-9]+(?:\.[0-9]++){3})|[0-9]+"),
        _is_ip,
    ),
    "card": (re.compile("[0-9]"), re.compile(r"([0-9](?:[ -]?[0-9])+)"), _is_card),
    "phone": (re.compile(r"\+"), re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"), _is_phone),
}
IDENTIFIER_KINDS = tuple(_DETECTION_RULES)


def find_identifiers(text: str) -> list[Span]:
    """Return the valid leftmost matches of each kind. Spans of different kinds may overlap."""
    return [
        Span(kind, *match.span())
        for kind, (prefilter, pattern, is_valid) in _DETECTION_RULES.items()
        if prefilter.search(text)
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[1])
    ]
