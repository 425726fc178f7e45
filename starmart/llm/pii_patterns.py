"""Regex patterns for finding candidate PII spans in text.

Four kinds have a syntax strict enough to be treated as *certain*: email addresses, IPv4 addresses,
card numbers and international phone numbers. Looser patterns add candidates that need more
evidence. All patterns run in linear time.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

CERTAIN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IPV4_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_NAME = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}"
_STREET = r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Way)"

# Loose patterns by kind, each with prefilter characters: every match contains at least one.
_LOOSE_PATTERN_SPECS = {
    "mailbox": (
        "[(",
        r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63})+",
    ),
    "tel": (string.digits, r"(?:\(\d{2,5}\) ?|\b\d{3,5}[ ./-])\d{3,4}[ .-]?\d{3,4}\b"),
    "ssn": (string.digits, r"\b\d{3}-\d{2}-\d{4}\b"),
    "iban": (
        string.digits,
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    "birthdate": (string.digits, r"\b(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})\b"),
    "address": (string.digits, rf"\b\d{{1,5}} (?:{_NAME} ){{1,3}}{_STREET}\b"),
    "secret": (
        string.digits,
        r"(?<![\w-])(?=[\w-]{16})(?=[\d_-]*[A-Za-z])[A-Za-z_-]*\d[\w-]*",
    ),
}
_LOOSE_PATTERNS = {
    kind: (frozenset(prefilter_chars), re.compile(pattern, re.ASCII))
    for kind, (prefilter_chars, pattern) in _LOOSE_PATTERN_SPECS.items()
}
# Use a lookahead for the second word so that "Dear Ann Lee" also matches "Ann Lee".
_TWO_NAMES = re.compile(rf"{_NAME}(?=( {_NAME})\b)")

KINDS = (*CERTAIN_KINDS, *_LOOSE_PATTERN_SPECS, "account", "name")


class Candidate(NamedTuple):
    """A candidate PII span. Offsets are in code points, end exclusive."""

    kind: str
    start: int
    end: int


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield strict matches (leftmost, non-overlapping within a kind), then loose matches."""
    yield from _find_emails(text)
    present_chars = {char for char in f"[({string.digits}" if char in text}
    if not present_chars.isdisjoint(string.digits):
        yield from _find_numeric_candidates(text)
    for kind, (prefilter_chars, pattern) in _LOOSE_PATTERNS.items():
        if prefilter_chars & present_chars:
            yield from (
                Candidate(kind, *match.span()) for match in pattern.finditer(text)
            )
    for match in _TWO_NAMES.finditer(text):
        yield Candidate("name", match.start(), match.end(1))


def extract_digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _find_emails(text: str) -> Iterator[Candidate]:
    """Find emails by expanding from the @, as a left-to-right regex would retry at every letter."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Candidate("email", start, domain.end())


def _find_numeric_candidates(text: str) -> Iterator[Candidate]:
    for match in _IPV4_ADDRESS.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield Candidate("ip", *match.span())
    for match in _DIGIT_GROUPS.finditer(text):
        digits = extract_digits(match[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield Candidate("card", *match.span())
        elif 8 <= len(digits) <= 19:
            yield Candidate("account", *match.span())
    for match in _INTERNATIONAL_PHONE.finditer(text):
        if 9 <= len(extract_digits(match[0])) <= 15:
            yield Candidate("phone", *match.span())
