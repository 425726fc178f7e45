"""I-Match document fingerprinting with randomised lexicons (Kolcz, Chowdhury, Alspector, 2004).

The lexicon contains terms with mid-range document frequency: common terms are uninformative, and
the rarest are typos and serial numbers. A *signature* is a hash of a document's sorted, distinct
terms within a lexicon. The first signature uses the full lexicon and detects duplicates regardless
of word order, repetition and noise. The rest use progressively smaller random subsets, which are
less likely to be affected by an edit, so the number of shared signatures indicates similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    collect_set,
    explode,
    log,
    lower,
    md5,
    size,
    sort_array,
    transform,
    when,
)

from starmart.functions.columns import ColumnOrName, as_column
from starmart.llm.corpus import pack_rows, sanitize_text
from starmart.llm.tasks import lean_workspace, map_partitions, make_row_udf
from starmart.llm.words import mix_bits, hash_words, split_words
from starmart.storage.scratch import materialize

SUBSETS = 72
SUBSETS_PER_HALVING = 6
MIN_TERMS = 5
TERMS_PER_BATCH = 2**14

_SEEDS = mix_bits(np.arange(1, SUBSETS + 1, dtype=np.uint64))[:, None] | 1
_HASH_THRESHOLDS = np.array(
    [[int(2 ** (64 - subset / SUBSETS_PER_HALVING)) - 1] for subset in range(SUBSETS)],
    np.uint64,
)


@dataclass(frozen=True)
class Lexicon:
    """The hashed ``terms`` used for fingerprinting, as a materialized table with a ``term`` column.

    The table is counted and broadcast if it has at most ``broadcast_terms`` rows. Larger lexicons
    are joined to the document terms instead, with identical results.
    """

    terms: DataFrame
    broadcast_terms: int = 4_000_000

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        text: ColumnOrName = "text",
        min_idf: float = math.log(5),
        max_idf: float = math.log(20_000),
    ) -> Lexicon:
        """Build a lexicon of terms that occur in at least two rows and fall within the IDF range.

        IDF is ``ln(rows / rows with the term)``, counting duplicate and empty rows. Regardless of row
        count, the lexicon size is at most ``exp(max_idf)`` times the mean distinct terms per row.
        """
        counts = map_partitions(
            docs.select(sanitize_text(text)), _count_terms, "term bigint, rows bigint"
        )
        doc_frequencies = counts.groupBy("term").agg(F.sum("rows").alias("rows"))
        idf = log(docs.count() / col("rows"))
        selected_terms = doc_frequencies.where(
            idf.between(min_idf, max_idf) & (col("rows") > 1)
        )
        with lean_workspace(docs.sparkSession):
            return cls(materialize(selected_terms.select("term")))

    def with_fingerprint(
        self,
        docs: DataFrame,
        text: ColumnOrName = "text",
        output_col: str = "fingerprint",
    ) -> DataFrame:
        """Add each text's signature array as ``output_col``, replacing any column of that name.

        Subsets containing none of the text's terms produce no signature. Texts with fewer than five
        lexicon terms fall back to all their terms to avoid false matches between short texts.
        Null texts and texts without words yield an empty array. Equal texts get equal fingerprints.
        """
        spark = docs.sparkSession
        broadcast = self._broadcast
        if broadcast is not None:
            signature_udf = make_row_udf(
                spark,
                lambda doc: _compute_signatures(doc, broadcast.value),
                "array<bigint>",
            )
            return docs.withColumn(output_col, signature_udf(sanitize_text(text)))

        packed_df = pack_rows(docs, text=sanitize_text(text)).withColumn(
            "digest", md5("text")
        )
        term_col = explode(
            make_row_udf(spark, _hash_terms, "array<bigint>")("text")
        ).alias("term")
        matched_df = packed_df.select("digest", term_col).join(
            self.terms, "term", "semi"
        )
        matched_df = matched_df.groupBy("digest").agg(
            sort_array(collect_set("term")).alias("known")
        )
        signature_udf = make_row_udf(
            spark,
            lambda doc, terms: _compute_signatures(doc, np.array(terms or [], int)),
            "array<bigint>",
        )
        signatures_df = packed_df.join(materialize(matched_df), "digest", "left")
        signatures_df = signatures_df.select(
            "row", signature_udf("text", "known").alias("signatures")
        )
        other_cols = (
            col("row")[column].alias(column)
            for column in docs.columns
            if column != output_col
        )
        return signatures_df.select(*other_cols, col("signatures").alias(output_col))

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        if self.terms.count() > self.broadcast_terms:
            return None
        terms = np.sort(self.terms.toArrow()["term"].to_numpy())
        return self.terms.sparkSession.sparkContext.broadcast(terms)


def estimate_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two documents' lexicon terms from their fingerprints.

    At similarity ``J`` they are expected to share ``SUBSETS_PER_HALVING * log2(1 / (1 - J))``
    signatures, regardless of text length. Identical fingerprints score exactly 1.
    """
    left, right = as_column(left), as_column(right)
    n_shared = size(array_intersect(left, right))
    return when(left == right, 1.0).otherwise(
        1 - F.pow(0.5, n_shared / SUBSETS_PER_HALVING)
    )


def format_fingerprint(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as colon-separated hexadecimal signatures."""
    return lower(
        array_join(transform(as_column(fingerprint), lambda sig: F.hex(sig)), ":")
    )


def _hash_terms(text: str) -> np.ndarray:
    """Return the sorted hashes of the text's distinct lowercased words."""
    return np.sort(hash_words(set(split_words(text.lower()))).view(np.int64))


def _count_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        terms = np.concatenate(
            [_hash_terms(text) for text in batch.column(0).to_pylist()]
        )
        yield np.unique(terms, return_counts=True)


def _compute_signatures(text: str, lexicon: np.ndarray) -> np.ndarray:
    terms = _hash_terms(text)
    if len(lexicon):
        matched_terms = terms[
            lexicon.take(lexicon.searchsorted(terms), mode="clip") == terms
        ]
        terms = matched_terms if len(matched_terms) >= MIN_TERMS else terms
    in_subset = np.empty((SUBSETS, len(terms)), bool)
    for start in range(0, len(terms), TERMS_PER_BATCH):
        batch_slice = slice(start, start + TERMS_PER_BATCH)
        in_subset[:, batch_slice] = (
            terms[batch_slice].view(np.uint64) * _SEEDS <= _HASH_THRESHOLDS
        )
    term_bytes = terms[np.nonzero(in_subset)[1]].tobytes()
    end_offsets = (in_subset.sum(axis=1).cumsum() * terms.itemsize).tolist()
    signatures = [
        xxhash.xxh3_64_intdigest(term_bytes[start:end], subset)
        for subset, (start, end) in enumerate(zip([0, *end_offsets], end_offsets))
        if start < end
    ]
    return np.array(signatures, np.uint64).view(np.int64)
