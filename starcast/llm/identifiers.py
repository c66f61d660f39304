"""Detection of direct identifiers (PII) in text: email addresses, IPv4 addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Prefilter with no false negatives and few false positives. Valid in both Java and Python regex syntax.
IDENTIFIER_PREFILTER_PATTERN = r"[@0-9](?:(?<=@)|[0-9 ().-]{6})"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The numeric patterns are applied only within runs of digits and separators, found in a single pass over the text.
_NUMERIC_RUN = re.compile(r"[+0-9][0-9 ().-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


class Identifier(NamedTuple):
    """A detected identifier: its kind, its span in code points (end exclusive) and its normalised value."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> list[Identifier]:
    """Return the identifiers in ``text``, sorted by start offset and then kind. Runs in linear time.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped,
    and its substrings are not retried. IP octets must be at most 255, card numbers must have 14 to 19
    digits and pass the Luhn check, and phone numbers must start with ``+`` and have 10 to 15 digits.
    """
    identifiers = [
        *_find_emails(text),
        *(
            number
            for run in _NUMERIC_RUN.finditer(text)
            for number in _numbers(text, *run.span())
        ),
    ]
    return sorted(
        identifiers,
        key=lambda identifier: (
            identifier.start,
            IDENTIFIER_KINDS.index(identifier.kind),
        ),
    )


def _find_emails(text: str) -> Iterator[Identifier]:
    cursor = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start() + 1
        if start < domain.start():
            cursor = domain.end()
            yield Identifier("email", start, cursor, text[start:cursor].lower())


def _numbers(text: str, start: int, end: int) -> Iterator[Identifier]:
    for match in _IP.finditer(text, start, end):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield Identifier("ip", *match.span(), ".".join(octets))
    for match in _CARD.finditer(text, start, end):
        if 14 <= len(digits := _NOT_DIGIT.sub("", match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield Identifier("card", *match.span(), digits)
    for match in _PHONE.finditer(text, start, end):
        if 10 <= len(digits := _NOT_DIGIT.sub("", match[0])) <= 15:
            yield Identifier("phone", *match.span(), digits)


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
