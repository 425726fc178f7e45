"""Compute byte-pair encoding (BPE) token counts for every text prefix by dynamic programming.

Dropping the last token of an encoding gives the encoding of the remaining prefix. If ``last[i]`` is
the last token of the first ``i`` bytes, then ``count[i] = count[i - length(last[i])] + 1``.
``last[i]`` is derived from earlier entries by merging the new byte with the tokens to its left for
as long as a merge rule applies, so no prefix is re-encoded from scratch.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

WORD_CACHE_SIZE = 200_000
PAIR_CACHE_SIZE = 2**18
DELTA_TYPECODE = "h"
ZERO_DELTA = array(DELTA_TYPECODE, [0]).tobytes()

# Normalizer and pre-tokenizer settings of the supported tokenizers, as in their JSON files.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Fast path: most words are Latin-1 letters then punctuation, which pre-tokenize into two pieces.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:;=?@]*)")
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")

# Vocabulary files map printable bytes to themselves and the rest to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(0x100)).difference(_PRINTABLE))
_AS_LATIN_1 = {0x100 + i: byte for i, byte in enumerate(_UNPRINTABLE)}


class PrefixTokenCounter:
    """Prefix token counter for a lowercasing, byte-level BPE tokenizer with an end-of-word suffix.

    Counts are delta-encoded: each delta is the change in token count from one more character.
    Words are tokenized independently, so each word's deltas are computed once and cached.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        validate_tokenizer_config(config)
        self._merges = _MergeTable(config["model"])
        self._specials = [token["content"] for token in config["added_tokens"]]
        tokenizer = Tokenizer.from_str(definition)
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def prefix_counts(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return an array of token counts per text, indexed by prefix length in code points."""
        word_lists = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(set(chain.from_iterable(word_lists)))
        deltas = (
            ZERO_DELTA + ZERO_DELTA.join(map(self._words.__getitem__, words))
            for words in word_lists
        )
        return [
            np.frombuffer(buffer, DELTA_TYPECODE).cumsum(dtype=np.int32)
            for buffer in deltas
        ]

    def _learn(self, words: set[str]) -> None:
        if len(self._words) > WORD_CACHE_SIZE:
            self._words, self._pieces = {}, {}
        plain_words = {}
        for word in words.difference(self._words):
            if match := _PLAIN_WORD.fullmatch(word):
                plain_words[word] = match[1].lower(), match[2]
            else:
                counts = np.fromiter(self._word_counts(word), int, len(word))
                self._words[word] = (
                    np.diff(counts, prepend=0).astype(DELTA_TYPECODE).tobytes()
                )
        cache = self._pieces
        cache.update(
            self._merges.steps(set(chain(*plain_words.values())).difference(cache))
        )
        for word, (letters, punctuation) in plain_words.items():
            self._words[word] = cache[letters] + cache[punctuation]

    def _word_counts(self, word: str) -> Iterator[int]:
        """Yield prefix counts. A special token counts as one if complete, else as plain text."""
        base_count, start = 0, 0
        special_pattern = "|".join(map(re.escape, self._specials))
        for match in re.finditer(special_pattern, word) if special_pattern else ():
            counts = [0, *self._raw_counts(word[start : match.end() - 1])]
            yield from (base_count + count for count in counts[1:])
            base_count, start = (
                base_count + counts[match.start() - start] + 1,
                match.end(),
            )
            yield base_count
        yield from (base_count + count for count in self._raw_counts(word[start:]))

    def _raw_counts(self, text: str) -> Iterator[int]:
        """Yield the prefix token count at each character of the unnormalized text.

        A prefix that ends before a combining mark normalizes differently from the full text.
        """
        norm = self._normalize(text)
        counts, anchors = self._normal_counts(norm)
        # Equal length is not enough: lowercase expansion can cancel out collapsed whitespace.
        if len(norm) == len(text) == len(text.lower()) and unicodedata.is_normalized(
            "NFC", text
        ):
            yield from counts[1:]
            return
        offset = 0
        for cluster in _clusters(text):
            for size in range(1, len(cluster) + 1):
                tail = self._normalize(cluster[:size])
                if norm.startswith(tail, offset):
                    yield counts[offset + len(tail)]
                else:
                    suffix_counts, _ = self._normal_counts(
                        norm[anchors[offset] : offset] + tail
                    )
                    yield counts[anchors[offset]] + suffix_counts[-1]
            offset += len(tail)

    def _normal_counts(self, normalized: str) -> tuple[list[int], list[int]]:
        """Return the token count and anchor of each prefix of the normalized text.

        An anchor is an offset before which appending characters cannot change pre-tokenization.
        """
        counts, anchors, previous_start = [0], [0], 0
        for _, (start, end) in self._split(normalized):
            counts += [counts[-1]] * (start + 1 - len(counts))
            piece_counts = self._piece_counts(normalized[start:end])
            if normalized[start:end] in _LONG_CONTRACTIONS:
                piece_counts[1] = (
                    piece_counts[0] + self._piece_counts(normalized[start + 1])[0]
                )
            counts += (counts[-1] + piece_counts).tolist()
            anchors += [previous_start] * (len(counts) - len(anchors))
            previous_start = start
        padding = len(normalized) + 1 - len(counts)
        return counts + [counts[-1]] * padding, anchors + [previous_start] * padding

    def _piece_counts(self, piece: str) -> np.ndarray:
        if piece not in self._pieces:
            self._pieces.update(self._merges.steps([piece]))
        return np.frombuffer(self._pieces[piece], DELTA_TYPECODE).cumsum()


def validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizer = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
    if not (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and [normalizer["type"] for normalizer in normalizers] == NORMALIZERS
        and pre_tokenizer.get("pattern") == {"Regex": SPLIT_PATTERN}
    ):
        raise ValueError(
            "Prefix counts need a lower-casing, byte-level BPE that marks word ends."
        )


class _MergeTable:
    """BPE merge rules. Token IDs are assigned in order: bytes, end-of-word bytes, then merges."""

    WORD_END, FIRST_MERGE, NONE = 0x100, 0x200, -1

    def __init__(self, model: dict):
        vocab = {chr(byte): byte for byte in range(0x100)}
        suffix = model["end_of_word_suffix"]
        vocab |= {
            symbol + suffix: self.WORD_END + byte for symbol, byte in vocab.items()
        }
        self._length = [1] * self.FIRST_MERGE
        self._right_half = [self.NONE] * self.FIRST_MERGE
        self._product: dict[tuple[int, int], int] = {}
        for merge in model["merges"]:
            pair = merge.split(" ") if isinstance(merge, str) else merge
            symbols = [symbol.translate(_AS_LATIN_1) for symbol in pair]
            left, right = vocab[symbols[0]], vocab[symbols[1]]
            vocab["".join(symbols)] = self._product[left, right] = len(self._length)
            self._length.append(self._length[left] + self._length[right])
            self._right_half.append(right)
        self._absorb = lru_cache(PAIR_CACHE_SIZE)(self._first_merge)

    def steps(self, pieces: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each piece and its count deltas, sorted to reuse DP entries for common prefixes."""
        try_merge, length = self._absorb, self._length
        last, count = [self.NONE], [0]
        ends = [0]
        totals = [0]
        deltas = array(DELTA_TYPECODE)
        prefix = ""
        for piece in sorted(pieces):
            while not piece.startswith(prefix):
                prefix = prefix[:-1]
            prefix_len = len(prefix)
            end = ends[prefix_len]
            del (
                last[end + 1 :],
                count[end + 1 :],
                ends[prefix_len + 1 :],
                totals[prefix_len + 1 :],
            )
            del deltas[prefix_len:]
            for char in piece[prefix_len:]:
                for byte in char.encode():
                    end, token = end + 1, byte
                    while merged := try_merge(last[end - length[token]], token):
                        token = merged
                    last.append(token)
                    count.append(count[end - length[token]] + 1)
                token = self.WORD_END + byte
                while merged := try_merge(last[end - length[token]], token):
                    token = merged
                total = count[end - length[token]] + 1
                deltas.append(total - totals[-1])
                totals.append(total)
                ends.append(end)
            prefix = piece
            yield piece, deltas.tobytes()

    def _first_merge(self, left: int, right: int) -> int:
        """Return the token ``right`` merges into after text ending in ``left``, or 0 if none.

        During encoding, that text ended in successively longer right halves of ``left``. Pick the
        earliest one whose merge with ``right`` ranks before the merge that would consume it.
        """
        merged, rank_limit = 0, len(self._length)
        while left != self.NONE:
            if self._product.get((left, right), rank_limit) < rank_limit:
                merged = self._product[left, right]
            left, rank_limit = self._right_half[left], left
        return merged


def _clusters(text: str) -> Iterator[str]:
    """Split the text into character clusters that can be normalized independently."""
    start = 0
    for i in range(1, len(text)):
        char = text[i]
        is_jamo = "\u1161" <= char <= "\u11c2"
        extends_cluster = (
            unicodedata.category(char)[0] == "M" or text[i - 1 : i + 1].isspace()
        )
        if not (is_jamo or extends_cluster):
            yield text[start:i]
            start = i
    if text:
        yield text[start:]
