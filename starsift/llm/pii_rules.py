"""Rule-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Every pattern runs in linear time, even on long non-matching sequences of letters or digits.
"""

from typing import NamedTuple

import regex

_DIGIT = regex.compile("[0-9]")
_NOT_DIGITS = regex.compile("[^0-9]+")


class Span(NamedTuple):
    """A PII span at code point offsets [`start`, `end`). `certain` marks rule-based matches."""

    kind: str
    start: int
    end: int
    score: float = 1.0
    certain: bool = True


def extract_digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def has_digit(text: str) -> bool:
    return _DIGIT.search(text) is not None


def is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_card_number(text: str) -> bool:
    """Return whether `text` has 12 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_phone_number(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


_EMAIL = r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"

# PII kind -> (prefilter that skips texts that cannot match, pattern, match validator).
_RULES = {
    "email": (lambda text: "@" in text, regex.compile(_EMAIL), bool),
    "ip": (has_digit, regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), is_ip_address),
    "card": (has_digit, regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), is_card_number),
    "phone": (
        lambda text: "+" in text,
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        is_phone_number,
    ),
}
CERTAIN_KINDS = tuple(_RULES)


def certain_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches, dropping any that fail validation.

    Spans of different kinds may overlap.
    """
    return [
        Span(kind, *match.span())
        for kind, (prefilter, pattern, is_valid) in _RULES.items()
        if prefilter(text)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
