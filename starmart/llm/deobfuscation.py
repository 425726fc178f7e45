"""Deobfuscate words such as ``1d10t``, ``i d i o t`` or ``idiooot`` with a noisy channel model.

Each candidate decoding of a suspicious span is a path through a lattice. A path's cost is its
negative log-likelihood under a character language model of the corpus, plus a penalty for each
obfuscation it reverses. The Viterbi algorithm finds the lowest-cost path. Ordinary words have a
single candidate and are never decoded.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.functions.columns import ColumnOrName
from starmart.llm.corpus import sanitize_text
from starmart.llm.letters import to_code_points, letter_table
from starmart.llm.tasks import map_partitions

# Candidate letters for each leetspeak character, and the separators used to space out letters.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
SEPARATORS = " .-_*~/\u00ad\u200b\u200c\u200d"

# Penalty for each decoding choice, in nats.
UNDO_LEET = 1.0
UNDO_LEET_AT_END = 3.0
KEEP_SIGN_IN_WORD = 4.0
JOIN_SPACED_LETTERS = 0.0
KEEP_SPACED_LETTERS = 3.0
JOIN_WORD_PARTS = 3.0
SHORTEN_DOUBLE, SHORTEN_RUN = 3.0, 1.0
RARE_DOUBLE_PENALTY = 7.0

# Model vocabulary: a word boundary, a to z, and five buckets for all other letters.
BOUNDARY, SYMBOLS, ORDER = 0, 32, 4
NUM_CONTEXTS = SYMBOLS ** (ORDER - 1)

_SPACED_LETTERS = re.compile(r"\W?(?:\S ){2,}\S(?!\w)")
_TOKEN = re.compile(r"[^\x00- ]*")

Lattice = list[list[tuple[str, float]]]


@dataclass(frozen=True)
class CharacterModel:
    """A within-word character 4-gram model, stored as a 4 MB table of negative log-probabilities."""

    surprise: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, text: ColumnOrName = "text") -> CharacterModel:
        """Fit the model on the n-gram counts of all texts. Empty input gives a uniform model."""
        partial_counts = map_partitions(
            docs.select(sanitize_text(text)), _count, "gram bigint, n bigint"
        )
        ngrams, totals = partial_counts.groupBy("gram").sum("n").toArrow().columns
        counts = np.zeros(SYMBOLS**ORDER)
        counts[ngrams.to_numpy()] = totals.to_numpy()
        return cls.from_counts(counts)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> CharacterModel:
        """Apply Witten-Bell smoothing: contexts with many distinct successors back off more."""
        probability = np.full(SYMBOLS, 1 / SYMBOLS)
        for order in range(1, ORDER + 1):
            order_counts = counts.reshape(-1, *[SYMBOLS] * order).sum(axis=0)
            num_types = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
            probability = (order_counts + num_types * probability) / (
                order_counts.sum(axis=-1, keepdims=True) + num_types
            )
        return cls(-np.log(probability).astype(np.float32).ravel())

    def restore(self, text: str) -> str:
        """Lowercase the text and replace each suspicious span with its most likely decoding."""
        text, parts, cursor = text.lower(), [], 0
        for start in self._suspicious_tokens(text):
            if start >= cursor:
                end = (
                    _SPACED_LETTERS.match(text, start) or _TOKEN.match(text, start)
                ).end()
                parts += text[cursor:start], self._cheapest_path(
                    _build_lattice(text[start:end])
                )
                cursor = end
        return "".join([*parts, text[cursor:]])

    def _suspicious_tokens(self, text: str) -> list[int]:
        """Return start offsets of tokens with leetspeak, separated letters or unusual repetition."""
        codes = to_code_points(f"   {text}     ")
        symbols = _build_symbol_table().take(codes)
        flags = _build_obfuscation_flags().take(codes)
        is_letter = symbols > 0
        is_leet = flags & 1 > 0
        is_separator = flags & 2 > 0
        is_blank = codes <= ord(" ")
        is_word_char = is_letter | is_leet

        def shift(values: np.ndarray, offset: int) -> np.ndarray:
            return values[3 + offset : 3 + offset + len(text)]

        is_leet_or_infix = shift(is_leet, 0) | shift(is_separator, 0) & ~shift(
            is_blank, 0
        ) & shift(is_letter, -1)
        is_suspicious = is_leet_or_infix & shift(is_letter, 1)
        is_suspicious |= (
            shift(is_letter, -1)
            & (shift(flags, 0) == 1)
            & (shift(codes, 0) != ord("!"))
        )
        is_isolated = (
            ~shift(is_word_char, -1) & shift(is_word_char, 0) & shift(is_separator, 1)
        )
        is_suspicious |= (
            is_isolated
            & shift(is_word_char, 2)
            & shift(is_separator, 3)
            & shift(is_word_char, 4)
        )

        repeats = np.flatnonzero(
            shift(is_letter, 0) & (shift(codes, 0) == shift(codes, -1))
        )
        ngram_symbols = (shift(symbols, -lag)[repeats] for lag in range(ORDER))
        is_rare = self.surprise[_encode_ngrams(*ngram_symbols)] > RARE_DOUBLE_PENALTY
        is_suspicious[
            repeats[is_rare | (shift(codes, -2)[repeats] == shift(codes, 0)[repeats])]
        ] = True

        token_starts = np.flatnonzero(shift(is_blank, -1))
        return token_starts[
            token_starts.searchsorted(np.flatnonzero(is_suspicious), "right") - 1
        ].tolist()

    def _cheapest_path(self, lattice: Lattice) -> str:
        """Run Viterbi decoding, keeping the lowest-cost path for each state (n-gram context)."""
        ngram_costs = memoryview(self.surprise)
        symbol_table = memoryview(_build_symbol_table())
        paths = {BOUNDARY: (0.0, ())}
        for segments in [*lattice, [(" ", 0.0)]]:
            next_paths: dict[int, tuple[float, tuple]] = {}
            for context, (path_cost, backpointer) in paths.items():
                for segment, cost in segments:
                    state, cost = context, cost + path_cost
                    for character in segment:
                        symbol = symbol_table[ord(character)]
                        if ngram := state * SYMBOLS + symbol:
                            cost += ngram_costs[ngram]
                            state = ngram % NUM_CONTEXTS if symbol else BOUNDARY
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = cost, (backpointer, segment)
            paths = next_paths
        segments, (backpointer, _) = [], paths[BOUNDARY][1]
        while backpointer:
            backpointer, segment = backpointer
            segments.append(segment)
        return "".join(reversed(segments))


def count_ngrams(text: str) -> np.ndarray:
    """Count the occurrences of each symbol n-gram in the text."""
    symbols = _build_symbol_table().take(to_code_points(f"   {text.lower()} "))
    ngrams = _encode_ngrams(symbols[3:], symbols[2:-1], symbols[1:-2], symbols[:-3])
    counts = np.bincount(ngrams, minlength=SYMBOLS**ORDER)
    counts[BOUNDARY] = 0
    return counts


def _count(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    for batch in batches:
        counts += count_ngrams(" ".join(batch.column(0).to_pylist()))
    yield np.flatnonzero(counts), counts[counts > 0]


def _encode_ngrams(symbol: np.ndarray, *context: np.ndarray) -> np.ndarray:
    """Encode each symbol and its context (nearest first, up to a word boundary) as an integer."""
    ngrams, in_word = symbol.astype(np.int32), True
    for lag, previous_symbol in enumerate(context, 1):
        in_word = in_word & (previous_symbol != BOUNDARY)
        ngrams += (previous_symbol * in_word).astype(np.int32) * SYMBOLS**lag
    return ngrams


def _build_lattice(text: str) -> Lattice:
    """Return the candidate decodings and their penalties for each run of identical characters."""
    if not any(map(str.isalpha, text)):
        return [[(text, 0.0)]]
    runs = ["".join(run) for _, run in groupby(text)]
    last_letter_index = max(index for index, run in enumerate(runs) if run.isalpha())
    # Padded by two, so entries ``index`` and ``index + 4`` are two runs before and two runs after.
    is_separator = [True, True, *(run[0] in SEPARATORS for run in runs), True, True]
    lattice = []
    for index, run in enumerate(runs):
        char = run[0]
        before_last_letter = index < last_letter_index
        if char.isalpha():
            candidates = _repetition_candidates(char, len(run), 0.0)
        elif char in SEPARATORS and 0 < index < len(runs) - 1:
            ends_spaced_word = index + 3 == len(runs) and not runs[-1].isalnum()
            if is_separator[index] and (is_separator[index + 4] or ends_spaced_word):
                candidates = [(run, KEEP_SPACED_LETTERS), ("", JOIN_SPACED_LETTERS)]
            else:
                candidates = [(run, 0.0), ("", JOIN_WORD_PARTS)]
        else:
            candidates = [
                (
                    run,
                    KEEP_SIGN_IN_WORD if before_last_letter or char.isdigit() else 0.0,
                )
            ]
        for letter in (
            LEET_SUBSTITUTIONS.get(char, "")
            if before_last_letter or char not in "!*"
            else ""
        ):
            candidates += _repetition_candidates(
                letter, len(run), UNDO_LEET if before_last_letter else UNDO_LEET_AT_END
            )
        lattice.append(candidates)
    return lattice


def _repetition_candidates(
    letter: str, run_length: int, base_cost: float
) -> list[tuple[str, float]]:
    shortened_cost = base_cost + (SHORTEN_DOUBLE if run_length == 2 else SHORTEN_RUN)
    return [
        (letter * run_length, base_cost),
        *((letter * n, shortened_cost) for n in (1, 2)[: run_length - 1]),
    ]


@cache
def _build_symbol_table() -> np.ndarray:
    is_letter = letter_table()
    alphabet_size = len(string.ascii_lowercase)
    fallback_symbols = np.arange(alphabet_size + 1, SYMBOLS, dtype=np.uint8)
    symbols = np.resize(fallback_symbols, len(is_letter)) * is_letter
    symbols[to_code_points(string.ascii_lowercase)] = np.arange(1, alphabet_size + 1)
    return symbols


@cache
def _build_obfuscation_flags() -> np.ndarray:
    """Build bit flags per code point: 1 for leetspeak, 2 for a separator and 3 for both."""
    flags = np.zeros(len(letter_table()), np.uint8)
    flags[to_code_points("".join(LEET_SUBSTITUTIONS))] |= 1
    flags[to_code_points(SEPARATORS)] |= 2
    return flags
