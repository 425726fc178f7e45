"""Detect and redact PII using weak supervision.

Regex, dictionary and context labeling functions vote on every candidate span in the corpus.
Expectation-maximisation estimates their accuracies from their agreement, which gives each span a
probabilistic label. A logistic regression trained on those labels makes the final prediction from
the votes and the span's kind, length and context. Spans in ``CERTAIN_KINDS`` are always reported.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.functions.columns import ColumnOrName
from starmart.llm.corpus import pack_rows, sanitize_text, unpack_rows_with_text
from starmart.llm.pii_labelers import LABELERS, Mention
from starmart.llm.pii_patterns import CERTAIN_KINDS, KINDS, Candidate, find_candidates
from starmart.llm.tasks import map_partitions, make_row_udf
from starmart.llm.weak_supervision import (
    estimate_accuracies,
    fit_logistic,
    posterior,
    sigmoid,
)

THRESHOLD = 0.5
LONG_SPAN = 20
NUM_FEATURES = len(LABELERS) + len(KINDS) + 4
SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, certain: boolean, score: double>>"
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    certain: bool
    score: float


@dataclass(frozen=True)
class PiiDetector:
    """A fitted PII model: estimated ``accuracies`` by labeler name, and classifier ``weights``."""

    accuracies: dict[str, float]
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, text: ColumnOrName = "text") -> PiiDetector:
        """Fit on every candidate span in the corpus. Tasks emit only feature vector counts."""
        schema = "evidence array<tinyint>, n bigint"
        partial_counts = map_partitions(
            docs.select(sanitize_text(text)), _count_evidence, schema
        )
        totals = partial_counts.groupBy("evidence").sum("n").collect()
        return cls.from_counts({tuple(features): count for features, count in totals})

    @classmethod
    def from_counts(cls, vector_counts: dict[tuple[int, ...], int]) -> PiiDetector:
        vectors = sorted(vector_counts)
        features = np.array(vectors, float).reshape(-1, NUM_FEATURES)
        counts = np.array([vector_counts[vector] for vector in vectors], float)
        votes = features[:, : len(LABELERS)]
        accuracies = estimate_accuracies(votes, counts)
        weights = fit_logistic(features, posterior(votes, accuracies), counts)
        names = (labeler.__name__ for labeler in LABELERS)
        return cls(dict(zip(names, accuracies.tolist())), weights)

    def spans(self, spark: SparkSession, text: ColumnOrName = "text") -> Column:
        """Return an array column of each row's findings, sorted by kind and then start offset.

        Offsets are in code points, end exclusive. Null or empty text gives an empty array.
        """
        return make_row_udf(spark, self.find, SPANS_SCHEMA)(sanitize_text(text))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each finding in ``text`` with a tag such as ``[EMAIL]`` and update ``n_chars``.

        Overlapping findings are merged into one tag. Null texts, texts without findings and all
        other columns are unchanged.
        """
        redacted = make_row_udf(docs.sparkSession, self._redacted, "string")(
            sanitize_text("text")
        )
        return unpack_rows_with_text(
            pack_rows(docs, redacted=redacted), col("redacted")
        )

    def find(self, text: str) -> list[Finding]:
        """Return all spans in ``CERTAIN_KINDS``, plus other spans that score above the threshold.

        The latter are dropped if higher-priority findings already cover them completely.
        """
        spans = list(find_candidates(text))
        if not spans:
            return []
        scores = sigmoid(
            np.array([evidence(text, span) for span in spans]) @ self.weights
        )
        findings = [
            Finding(*span, span.kind in CERTAIN_KINDS, score)
            for span, score in zip(spans, scores.tolist())
        ]
        accepted, covered = [], np.zeros(len(text), bool)
        for finding in sorted(findings, key=lambda f: (not f.certain, -f.score)):
            span_slice = slice(finding.start, finding.end)
            if finding.certain or (
                finding.score > THRESHOLD and not covered[span_slice].all()
            ):
                covered[span_slice] = True
                accepted.append(finding)
        return sorted(accepted, key=lambda f: (KINDS.index(f.kind), f.start))

    def _redacted(self, text: str) -> str | None:
        """Return the redacted text, or None if there are no findings.

        Repeats until no span in ``CERTAIN_KINDS`` remains, because redacting part of a longer
        digit sequence can expose a valid card number.
        """
        redacted, findings = None, self.find(text)
        while findings:
            parts, cursor = [], 0
            for finding in sorted(findings, key=lambda f: (f.start, -f.end)):
                if finding.start >= cursor:
                    parts += text[cursor : finding.start], f"[{finding.kind.upper()}]"
                cursor = max(cursor, finding.end)
            redacted = text = "".join([*parts, text[cursor:]])
            findings = [finding for finding in self.find(text) if finding.certain]
        return redacted


def evidence(text: str, candidate: Candidate) -> tuple[int, ...]:
    """Build a candidate's feature vector: labeler votes followed by classifier-only features."""
    mention = Mention.of(text, candidate)
    return (
        *(labeler(mention) for labeler in LABELERS),
        *(int(kind == candidate.kind) for kind in KINDS),
        int(len(mention.text) >= LONG_SPAN),
        int(mention.before.rstrip(" \"'").endswith((":", "="))),
        int(not mention.after.strip()),
        1,
    )


def _count_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    counts = Counter(
        evidence(text, candidate)
        for batch in batches
        for text in batch.column(0).to_pylist()
        for candidate in find_candidates(text)
    )
    yield list(counts), list(counts.values())
