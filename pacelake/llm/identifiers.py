"""Detect direct identifiers (PII) in text in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span in code points, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Find email and IPv4 addresses, card numbers and international phone numbers, sorted by start, then KINDS order.

    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. A match
    that fails validation is discarded entirely, and its substrings are not retried.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def normalise_entity(text: str, span: Span) -> str:
    """Return a canonical entity key for a span, ignoring case and card or phone number formatting."""
    raw_value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(raw_value) if span.kind in ('card', 'phone') else raw_value.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning outwards from each @ to avoid trying the local-part pattern at every character."""
    search_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        at_sign_idx = domain.start()
        start = search_start + len(
            text[search_start:at_sign_idx].rstrip(_MAILBOX_CHARACTERS)
        )
        search_start = at_sign_idx
        if start < at_sign_idx:
            search_start = domain.end()
            yield Span("email", start, search_start)


def _extract_digits(written: str) -> str:
    return re.sub("[^0-9]", "", written)


def _is_ip(written: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in written.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(written: str) -> bool:
    """Check for 12 to 19 digits with a valid Luhn checksum."""
    digits = _extract_digits(written)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        12 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _is_phone(written: str) -> bool:
    return 9 <= len(_extract_digits(written)) <= 15
