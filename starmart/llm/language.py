"""Language identification using multinomial naive Bayes over hashed character n-grams.

Per-language n-gram counts are computed in each partition and then aggregated, so the model trains
on every labelled text while its size stays fixed. The log-probability matrix is broadcast, and
texts are scored in batches by looking up only the entries for their n-grams.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import ColumnOrName, as_column
from starmart.llm.corpus import sanitize_text
from starmart.llm.letters import to_code_points, letter_table
from starmart.llm.tasks import make_batch_udf, map_partitions

UNDETERMINED = "und", 0.0
MAX_NGRAM_LENGTH = 3
MAX_CELLS = 2**23
MAX_LANGUAGES = 2**13
SMOOTHING = 0.1
BATCH_BYTES = 2**18

BLANK = 0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model with a log-prior and a row of hash bucket log-probabilities per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: ColumnOrName = "text",
        language: ColumnOrName = "lang",
        bucket_bits: int = 17,
    ) -> LanguageIdentifier:
        """Fit the model on all rows with a non-null language, including duplicate rows.

        The bucket count is reduced when there are many languages, to keep the matrix within 32 MB.
        """
        train_df = docs.select(
            as_column(language).cast("string").alias("language"), sanitize_text(text)
        )
        train_df = train_df.dropna(subset="language")
        doc_counts = (
            train_df.groupBy("language")
            .count()
            .orderBy("language")
            .take(MAX_LANGUAGES + 1)
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"The labels hold more than {MAX_LANGUAGES} different languages."
            )
        languages = [name for name, _ in doc_counts]
        bits = min(bucket_bits, (MAX_CELLS // max(len(languages), 1)).bit_length() - 1)

        count_ngrams = partial(_count_ngrams, languages=languages, bits=bits)
        totals = (
            map_partitions(train_df, count_ngrams, "cell bigint, n bigint")
            .groupBy("cell")
            .sum("n")
        )
        flat_indices, occurrences = (
            column.to_numpy() for column in totals.toArrow().columns
        )
        counts = np.zeros((len(languages), 2**bits))
        counts.flat[flat_indices] = occurrences
        return cls(
            languages,
            np.log([n_docs for _, n_docs in doc_counts]),
            _log_probabilities(counts),
        )

    def predict(self, spark: SparkSession, text: ColumnOrName = "text") -> Column:
        """Return a struct with each full text's most likely ``language`` and its posterior ``score``.

        Ties go to the language whose name sorts first. Returns ``und`` with a score of 0 if the
        text is null or has no letters, or if the model was fitted without any labelled rows.
        """
        broadcast = spark.sparkContext.broadcast(self)
        schema = "language string, score double"
        predict_udf = make_batch_udf(
            spark, lambda texts: broadcast.value.identify(texts), schema, BATCH_BYTES
        )
        return predict_udf(sanitize_text(text))

    def identify(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        if not self.languages:
            return [UNDETERMINED] * len(texts)
        bits = self.log_probabilities.shape[1].bit_length() - 1
        scores = np.tile(self.log_priors[:, None], len(texts))
        stream, starts = _build_letter_stream(texts)
        for buckets in _hash_ngrams(stream, bits):
            for language_scores, log_probs in zip(scores, self.log_probabilities):
                language_scores += np.add.reduceat(log_probs.take(buckets), starts)
        posteriors = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return [
            (
                (self.languages[best_index], posterior)
                if any(map(str.isalpha, text))
                else UNDETERMINED
            )
            for text, best_index, posterior in zip(
                texts, scores.argmax(axis=0), posteriors.tolist()
            )
        ]


def _build_letter_stream(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the lowercased texts and each text's start offset.

    Non-letters are zeroed. Padding prevents an n-gram from spanning two texts.
    """
    padded = [text.lower() + " " * (MAX_NGRAM_LENGTH - 1) for text in texts]
    code_points = to_code_points("".join(padded))
    return code_points * letter_table().take(code_points), np.cumsum(
        [0, *map(len, padded[:-1])]
    )


def _hash_ngrams(stream: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """For each n, yield the bucket of the n-gram ending at each position (0 if it is all blank)."""
    hashes = np.zeros_like(stream)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (
            np.roll(hashes, 1) + stream * np.uint32(2 * length - 1)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        yield ((hashes * _HASH_MULTIPLIER) >> (32 - bits)).astype(np.intp)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    counts = np.zeros((len(languages), 2**bits), np.int64)
    counts_by_language = dict(zip(languages, counts))
    for batch in batches:
        texts_by_language = defaultdict(list)
        for language, text in zip(*(column.to_pylist() for column in batch.columns)):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            for buckets in _hash_ngrams(_build_letter_stream(texts)[0], bits):
                counts_by_language[language] += np.bincount(buckets, minlength=2**bits)
    counts[:, BLANK] = 0
    flat_indices = np.flatnonzero(counts)
    yield flat_indices, counts.flat[flat_indices]


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed log-probabilities. Buckets unseen in training stay 0 and don't affect scores."""
    is_observed = counts.any(axis=0)
    smoothed = counts[:, is_observed] + SMOOTHING
    log_probs = np.zeros(counts.shape, np.float32)
    log_probs[:, is_observed] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return log_probs
