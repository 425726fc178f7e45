"""Toxicity scoring for potentially obfuscated text.

A :class:`CharacterModel` trained on the full corpus deobfuscates each text. The resulting words
and their stems feed a noisy-OR classifier, in which each term independently makes the text toxic
with a learned probability. Padding toxic content with benign text therefore never lowers its score.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    sort_array,
    when,
    xxhash64,
)

from starmart.functions.columns import ColumnOrName
from starmart.llm.corpus import sanitize_text
from starmart.llm.deobfuscation import CharacterModel
from starmart.llm.tasks import lean_workspace, make_row_udf
from starmart.llm.words import RollingHash, mix_bits, split_words

STEM_LENGTHS = range(3, 9)
# Words at least this long also match their inflections, even if none appeared in training.
MIN_ROOT_LENGTH = 5
# Minimum ratio of a stem's toxic document count to that of any longer term starting with it.
STEM_GAIN = 1.2
DEDUP_SHINGLE_WORDS = 5
EM_ITERATIONS = 30
TYPOGRAPHIC_PUNCTUATION = re.compile(
    r"[\xa1-\xbf\u2010-\u205e\u3001-\u3003\U0001f300-\U0001faff]"
)

# Priors for term selection: the odds that a term is toxic, and the expected fraction of toxic
# texts among those containing a toxic term.
PRIOR_ODDS, TOXIC_PRECISION = 1e-3, 0.9
MIN_LOG_ODDS = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR classifier with a character model, per-term ``strengths`` and a base rate."""

    characters: CharacterModel
    strengths: dict[str, float]
    base_rate: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        max_terms: int = 4096,
    ) -> ToxicityModel:
        """Fit the character model on all ``docs`` and the classifier on ``labels``.

        ``labels`` has the columns ``doc_id`` and ``toxic``. The classifier uses at most
        ``max_examples`` labelled documents, sampled by id hash, and the ``max_terms`` terms most
        associated with the label. Label rows containing nulls are ignored. Duplicate ids resolve
        to their maximum label and text, and duplicate toxic texts count once. If there are no
        toxic examples, every text scores 0.
        """
        spark = docs.sparkSession
        char_model = CharacterModel.fit(docs)
        model_bc = spark.sparkContext.broadcast(char_model)
        features_udf = make_row_udf(
            spark,
            lambda text: (
                _minhash_key(text),
                _with_stems(_deobfuscate_words(model_bc.value, text)),
            ),
            "family bigint, terms array<string>",
        )
        with lean_workspace(spark) as scratch:
            sample = scratch.keep(_sample_labels(docs, labels, max_examples))
            texts = docs.select("doc_id", sanitize_text("text").alias("text"))
            texts = texts.join(broadcast(sample), "doc_id").groupBy("doc_id", "toxic")
            texts = texts.agg(F.max("text").alias("text"))
            examples = texts.withColumn("features", features_udf("text"))
            examples = scratch.keep(examples.select("doc_id", "toxic", "features.*"))
            # Deduplicate only toxic texts; collapsing non-toxic ones would inflate the base rate.
            dedup_key = when(col("toxic"), col("family")).otherwise(xxhash64("doc_id"))
            deduped = examples.groupBy(dedup_key, "toxic").agg(
                F.min("doc_id").alias("doc_id")
            )
            examples = examples.join(
                broadcast(scratch.keep(deduped.select("doc_id"))), "doc_id"
            )
            return cls(char_model, *_fit_classifier(examples, max_terms))

    def predict(self, spark: SparkSession, text: ColumnOrName = "text") -> Column:
        """Return a struct column with the full text's ``score`` (0 to 1) and matched ``terms``.

        Stems end in a hyphen. Null and empty texts get the base rate. Rows are scored
        independently.
        """
        model_bc = spark.sparkContext.broadcast(self)
        return_type = "score double, terms array<string>"
        return make_row_udf(
            spark, lambda value: model_bc.value.assess(value), return_type
        )(sanitize_text(text))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter ``docs`` to rows with a toxicity score below ``threshold``."""
        return docs.where(self.predict(docs.sparkSession)["score"] < threshold)

    def assess(self, text: str) -> tuple[float, list[str]]:
        words = _deobfuscate_words(self.characters, text)
        candidates = [
            word for word in words if word[: STEM_LENGTHS[0]] in self._openings
        ]
        matched_terms = sorted(self.strengths.keys() & _with_stems(candidates))
        p_benign = math.prod(1 - self.strengths[term] for term in matched_terms)
        return 1 - (1 - self.base_rate) * p_benign, matched_terms

    @cached_property
    def _openings(self) -> set[str]:
        return {term[: STEM_LENGTHS[0]] for term in self.strengths}


def _deobfuscate_words(char_model: CharacterModel, text: str) -> list[str]:
    distinct_words = b" ".join(set(split_words(char_model.restore(text)))).decode()
    return TYPOGRAPHIC_PUNCTUATION.sub(" ", distinct_words).split()


def _with_stems(words: list[str]) -> list[str]:
    """Return the words plus their prefix stems, so learned weights generalise to inflections."""
    stems = (
        word[:length] + "-"
        for length in STEM_LENGTHS
        for word in words
        if len(word) >= length
    )
    return list({*words, *stems})


def _minhash_key(text: str) -> int:
    """Compute a MinHash key shared by exact duplicates and most near-duplicates.

    Without deduplication, every rare word in a repeated toxic text would appear to be toxic.
    """
    words = split_words(text) or [b""]
    shingles = mix_bits(
        RollingHash(words).sliding(min(DEDUP_SHINGLE_WORDS, len(words)))
    )
    return int((shingles.min() ^ shingles.max()).view(np.int64))


def _drop_redundant_terms(counts: dict[str, tuple[int, int]]) -> list[str]:
    """Return the terms whose counts are not explained by another term.

    ``counts`` maps each term to its total and toxic example counts. Without this pruning,
    ``mor-`` would pick up weight from ``moron`` and cause false positives on ``morning``.
    """
    redundant = set()
    for term, (_, n_toxic) in counts.items():
        root = term.rstrip("-")
        prefixes = (root[:length] + "-" for length in range(len(root)))
        redundant.update(
            stem
            for stem in prefixes
            if stem in counts and counts[stem][1] < STEM_GAIN * n_toxic
        )
        if (word_stem := term + "-") in counts:
            if counts[word_stem] == counts[term] and len(term) >= MIN_ROOT_LENGTH:
                redundant.add(term)
            elif counts[word_stem][1] < STEM_GAIN * n_toxic:
                redundant.add(word_stem)
    return [term for term in counts if term not in redundant]


def _sample_labels(docs: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    return matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)


def _fit_classifier(
    examples: DataFrame, max_terms: int
) -> tuple[dict[str, float], float]:
    """Select terms significantly associated with toxicity and fit the noisy-OR model.

    Terms are counted in Spark. Only occurrences of the selected terms in toxic examples are
    collected to the driver for fitting.
    """
    n_examples, n_toxic = examples.agg(count("*"), count_if("toxic")).first()
    if not n_toxic:
        return {}, 0.0
    doc_terms = examples.select("doc_id", "toxic", explode("terms").alias("term"))
    counts = doc_terms.groupBy("term").agg(
        count("*").alias("n"), count_if("toxic").alias("hits")
    )
    toxic_rate = n_toxic / (n_examples + 1)
    precision = toxic_rate + (1 - toxic_rate) * TOXIC_PRECISION
    log_odds = (
        math.log(PRIOR_ODDS)
        + col("hits") * math.log(precision / toxic_rate)
        + (col("n") - col("hits")) * math.log(1 - TOXIC_PRECISION)
    )
    candidates = counts.where(log_odds > MIN_LOG_ODDS).orderBy(-log_odds, "term")
    term_counts = {term: (n, hits) for term, n, hits in candidates.take(max_terms)}
    support = {
        term: term_counts[term][0] for term in _drop_redundant_terms(term_counts)
    }

    selected_terms = F.filter("terms", lambda term: term.isin(list(support)))
    toxic_docs = examples.where("toxic").select(
        "doc_id", sort_array(selected_terms).alias("terms")
    )
    return _fit_noisy_or(
        toxic_docs.toArrow().sort_by("doc_id")["terms"].to_pylist(), support, n_examples
    )


def _fit_noisy_or(
    toxic_docs: list[list[str]], support: dict[str, int], n_examples: int
) -> tuple[dict[str, float], float]:
    """Estimate the noisy-OR term strengths and base rate by expectation-maximisation.

    ``support`` maps each term to its document frequency across both classes.
    """
    term_to_index = {term: i for i, term in enumerate(support)}
    doc_idx = np.repeat(
        np.arange(len(toxic_docs)), [len(terms) for terms in toxic_docs]
    )
    term_idx = np.array(
        [term_to_index[term] for terms in toxic_docs for term in terms], int
    )
    doc_freq = np.array(list(support.values()))
    strengths = np.bincount(term_idx, minlength=len(support)) / (doc_freq + 1)
    base_rate = len(toxic_docs) / (n_examples + 1)
    for _ in range(EM_ITERATIONS):
        p_benign = np.exp(
            np.bincount(doc_idx, np.log1p(-strengths[term_idx]), len(toxic_docs))
        )
        p_toxic = 1 - (1 - base_rate) * p_benign
        strengths = np.bincount(
            term_idx, strengths[term_idx] / p_toxic[doc_idx], len(support)
        ) / (doc_freq + 1)
        base_rate = ((base_rate / p_toxic).sum() + 0.5) / (n_examples + 1)
    return dict(zip(support, strengths.tolist())), float(base_rate)
