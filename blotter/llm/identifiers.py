"""Detect e-mail addresses, IPv4 addresses, card numbers and phone numbers in plain text.

Each detector finds the leftmost non-overlapping matches and discards those that fail validation,
without retrying their substrings. All run in linear time, even on a very long word or number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits

Span = tuple[int, int]

_LOCAL_PART = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Contribution of each doubled digit to the Luhn checksum.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def emails(text: str) -> Iterator[Span]:
    """Yield e-mail address spans, matching outward from the @ to avoid a quadratic scan."""
    last_end = at_index = 0
    for domain in _AT_DOMAIN.finditer(text):
        min_start = max(last_end, at_index)
        at_index = domain.start()
        start = min_start + len(text[min_start:at_index].rstrip(_LOCAL_PART))
        if start < at_index:
            last_end = domain.end()
            yield start, last_end


def ip_addresses(text: str) -> Iterator[Span]:
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0").zfill(3) for octet in match[0].split("."))
        if all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield match.span()


def card_numbers(text: str) -> Iterator[Span]:
    for match in _CARD.finditer(text):
        number = _extract_digits(match[0])
        checksum = sum(number[-1::-2]) + sum(
            _LUHN_DOUBLED[digit] for digit in number[-2::-2]
        )
        if 16 <= len(number) <= 19 and checksum % 10 == 0:
            yield match.span()


def phone_numbers(text: str) -> Iterator[Span]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 8 <= len(_extract_digits(match[0])) <= 15
    )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


DETECTORS = {
    "email": emails,
    "ip": ip_addresses,
    "card": card_numbers,
    "phone": phone_numbers,
}
