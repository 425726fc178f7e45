"""Word tokenization, hashing and span removal for the text matching operators.

A word is a run of ASCII letters, digits and non-ASCII characters. All other ASCII characters are
delimiters, so ASCII punctuation and whitespace between words do not affect matching.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence

import numpy as np
import xxhash

Span = tuple[int, int]

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

# The base of the polynomial hash, which must be odd, and the multipliers of SplitMix64.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_words(text: str) -> list[bytes]:
    """Split text into UTF-8 encoded words, lowercasing ASCII letters only."""
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def hash_words(words: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so each output bit depends on every bit of the uint64 input."""
    values = (values ^ (values >> 30)) * _MIXERS[0]
    values = (values ^ (values >> 27)) * _MIXERS[1]
    return values ^ (values >> 31)


class RollingHash:
    """Polynomial rolling hash that hashes a word n-gram of any length in constant time."""

    def __init__(self, words: Sequence[bytes]):
        self.n_words = len(words)
        powers = np.full(self.n_words, _BASE, np.uint64).cumprod()
        self._sums = np.zeros(self.n_words + 1, np.uint64)
        np.cumsum(hash_words(words) * powers, out=self._sums[1:])
        self._inverses = np.full(self.n_words, _BASE_INVERSE, np.uint64).cumprod()

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of each sliding window of ``length`` words."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._inverses[: len(sums)]


def merge_spans(spans: Iterable[Sequence[int]]) -> list[Span]:
    """Merge overlapping or adjacent spans into a sorted list of disjoint spans."""
    merged: list[Span] = []
    for start, end in sorted(map(tuple, spans)):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def to_character_spans(text: str, word_spans: Sequence[Span]) -> list[Span]:
    """Convert word spans to code point spans. End offsets are exclusive in both."""
    offsets = (
        [match.span() for match in WORD_PATTERN.finditer(text)] if word_spans else []
    )
    return [(offsets[start][0], offsets[end - 1][1]) for start, end in word_spans]


def remove_spans(text: str, spans: Sequence[Span]) -> str:
    """Remove code point spans from the text. The spans must be sorted and disjoint."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
