"""Noisy labeling functions that vote on whether a candidate span is PII.

They use the span's format, dictionary lookups and the preceding words. No labeler is trusted on
its own: each one's accuracy is estimated from their agreement across the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from starmart.llm.pii_patterns import CERTAIN_KINDS, Candidate, extract_digits
from starmart.llm.weak_supervision import ABSTAIN, AGAINST, FOR

CONTEXT_CHARACTERS, CONTEXT_WORDS = 48, 4

# Common given names and surnames of English, German, French and Spanish speakers.
GIVEN_NAMES = frozenset(
    "alice ana andreas ann anna antonio barbara carlos carmen charles claire daniel david "
    "elizabeth emily emma françois hans isabel jacques james jane javier jean jennifer john josé "
    "joseph juan julia karen klaus laura linda lucía luis manuel maria marie maría mary michael "
    "michel monika nathalie patricia paul peter petra pierre richard robert sabine sarah sophie "
    "stefan susan thomas ursula william wolfgang".split()
)
SURNAMES = frozenset(
    "anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía "
    "gonzález hoffmann jackson johnson jones laurent lee lefebvre lópez martin martínez meyer "
    "miller moore moreau müller pérez petit rodríguez sánchez schmidt schneider schulz smith "
    "taylor thompson wagner weber williams wilson".split()
)
# Words indicating that a capitalised word pair names a place, organisation or document.
NON_PERSON_WORDS = frozenset(
    "airport avenue bank city college company county foundation group hospital inc institute lake "
    "license ltd museum new north park public river road saint san school south street the "
    "university".split()
)
# Well-known issuer prefixes for card numbers, access keys and IBANs.
ISSUER_PREFIXES = {
    "card": ("34", "37", "4", "51", "52", "53", "54", "55", "6011"),
    "secret": (
        "AIza",
        "AKIA",
        "ASIA",
        "gho_",
        "ghp_",
        "glpat-",
        "sk-",
        "sk_live_",
        "xoxb-",
    ),
    "iban": ("AT", "BE", "CH", "DE", "ES", "FR", "GB", "IE", "IT", "NL", "PL", "PT"),
}
# Context keywords that indicate each kind of PII, and those that indicate non-PII identifiers.
_EMAIL_KEYWORDS = "contact correo courriel email mail write"
_PHONE_KEYWORDS = "call cell fax mobile phone tel telefon teléfono telephone téléphone"
CONTEXT_KEYWORDS = {
    kind: frozenset(keywords.split())
    for kind, keywords in {
        "email": _EMAIL_KEYWORDS,
        "ip": "address client host ip login",
        "card": "amex card carte karte mastercard tarjeta visa",
        "phone": _PHONE_KEYWORDS,
        "mailbox": _EMAIL_KEYWORDS,
        "tel": _PHONE_KEYWORDS,
        "ssn": "security social ssn taxpayer",
        "iban": "account bank compte cuenta iban konto transfer",
        "birthdate": "birth birthday born dob geboren nacida nacido né née",
        "address": "address deliver home live lives ship",
        "secret": "apikey bearer credential key passwd password secret token",
        "account": "account acct card compte cuenta konto passport",
        "name": "dear dr frau herr madame monsieur mr mrs ms name prof señor señora signed",
    }.items()
}
NEGATIVE_KEYWORDS = frozenset(
    "build checksum commit digest doi hash invoice isbn model order release revision serial sku "
    "version".split()
)

_COMMON_FORMATS = {
    "mailbox": r".*[\])] ?[a-z]{2,6}|.*\.[a-z]{2,6}",
    "tel": r"\(\d{3}\) ?\d{3}-\d{4}|\d{3}([.-])\d{3}\1\d{4}",
    "ssn": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    "address": r".* (?:Street|Avenue|Road|Lane|Drive|Boulevard)",
}
_LETTERS = re.compile(r"[^\W\d_]+")


class Mention(NamedTuple):
    """A candidate span's text and its surrounding context."""

    kind: str
    text: str
    before: str
    after: str

    @classmethod
    def of(cls, text: str, candidate: Candidate) -> Mention:
        kind, start, end = candidate
        before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        return cls(kind, text[start:end], before, text[end : end + 1])

    @property
    def words(self) -> list[str]:
        return self.text.lower().split()

    @property
    def context(self) -> list[str]:
        window_size = 1 if self.kind == "name" else CONTEXT_WORDS
        return _LETTERS.findall(self.before.lower())[-window_size:]


def usual_form(mention: Mention) -> int:
    pattern = _COMMON_FORMATS.get(mention.kind)
    is_common = mention.kind in CERTAIN_KINDS or (
        pattern and re.fullmatch(pattern, mention.text)
    )
    return FOR if is_common else ABSTAIN


def checksum(mention: Mention) -> int:
    if mention.kind == "iban":
        iban = mention.text.replace(" ", "")
        digits = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
        return FOR if int(digits) % 97 == 1 else AGAINST
    return FOR if mention.kind == "card" else ABSTAIN


def placeholder(mention: Mention) -> int:
    digits = extract_digits(mention.text)
    is_dummy = len(digits) >= 8 and (
        len(set(digits)) == 1 or digits in "01234567890123456789"
    )
    return AGAINST if is_dummy else ABSTAIN


def inside_longer_token(mention: Mention) -> int:
    return (
        AGAINST if mention.before[-1:].isalnum() or mention.after.isalnum() else ABSTAIN
    )


def known_issuer(mention: Mention) -> int:
    return (
        FOR
        if mention.text.startswith(ISSUER_PREFIXES.get(mention.kind, ()))
        else ABSTAIN
    )


def known_given_name(mention: Mention) -> int:
    return (
        FOR if mention.kind == "name" and mention.words[0] in GIVEN_NAMES else ABSTAIN
    )


def known_surname(mention: Mention) -> int:
    return FOR if mention.kind == "name" and mention.words[-1] in SURNAMES else ABSTAIN


def impersonal_word(mention: Mention) -> int:
    is_non_person = mention.kind == "name" and not NON_PERSON_WORDS.isdisjoint(
        mention.words
    )
    return AGAINST if is_non_person else ABSTAIN


def announced(mention: Mention) -> int:
    return (
        ABSTAIN if CONTEXT_KEYWORDS[mention.kind].isdisjoint(mention.context) else FOR
    )


def announced_as_something_else(mention: Mention) -> int:
    return ABSTAIN if NEGATIVE_KEYWORDS.isdisjoint(mention.context[-2:]) else AGAINST


LABELERS: tuple[Callable[[Mention], int], ...] = (
    usual_form,
    checksum,
    placeholder,
    inside_longer_token,
    known_issuer,
    known_given_name,
    known_surname,
    impersonal_word,
    announced,
    announced_as_something_else,
)
