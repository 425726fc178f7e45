"""Deduplicate passages across documents using paragraph-level MinHash LSH.

Each line is treated as a paragraph. Distinct paragraphs that collide in a band are verified by exact
Jaccard similarity, verified pairs are clustered, and each cluster is kept in its first document.

Paragraph similarity misses a passage embedded in a longer paragraph. To detect these, *excerpts* are
also selected by winnowing: in each window of ``sure_words`` words, the ``min_words``-word n-gram
with the smallest hash is chosen. Texts that share ``sure_words`` consecutive words therefore select
the same excerpt. Identical paragraphs and excerpts are matched by a 64-bit hash.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    size,
    split,
    struct,
)

from starmart.llm.clusters import find_bucket_collisions, build_verified_clusters
from starmart.llm.corpus import document_key, sanitize_text
from starmart.llm.minhash import Banding, are_similar
from starmart.llm.tasks import lean_workspace, make_row_udf
from starmart.llm.words import (
    RollingHash,
    to_character_spans,
    merge_spans,
    remove_spans,
    split_words,
)
from starmart.operators.joins import join_many_to_one
from starmart.storage.scratch import Workspace, materialize

WORDS_PER_WEIGHT = 1000

SKETCH_SCHEMA = (
    "paragraphs array<struct<node: bigint, start: int, end: int, line: int, bands: array<bigint>>>,"
    "excerpts array<struct<node: bigint, start: int>>"
)
RESULT_SCHEMA = (
    "n_removed_words bigint, removed array<struct<start: int, end: int>>, text string"
)


@dataclass(frozen=True)
class PassageDeduplicator:
    """Settings for :meth:`remove_repeats`.

    Paragraphs are duplicates if the Jaccard similarity of their ``shingle_words``-word shingles is at
    least ``similarity``; ``recall`` is the fraction of pairs detected at that threshold. Duplicate
    spans shorter than ``min_words`` words are kept, which preserves stock phrases and short notices.
    An exact duplicate of ``sure_words`` words is always detected, though up to
    ``sure_words - min_words`` words may be missed at either end.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.995
    min_words: int = 40
    sure_words: int = 50

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_removed_words``, ``removed`` spans and deduplicated ``text``.

        A passage is kept in the document with the smallest ID. Spans are end-exclusive code point
        offsets. Null text is treated as empty. Rows that share an ID form one document and are not
        deduplicated against each other. Rows with a null ID also form one document, ordered last.
        """
        spark = docs.sparkSession
        texts = docs.select(
            document_key().alias("key"), sanitize_text("text").alias("text")
        )
        sketch_col = make_row_udf(spark, self._sketch, SKETCH_SCHEMA)("text").alias(
            "sketch"
        )
        with lean_workspace(spark) as workspace:
            sketches = workspace.keep(
                texts.select("key", sketch_col).select("key", "sketch.*")
            )
            passages = self._units(sketches, self._clusters(sketches, texts, workspace))
            duplicates = materialize(_find_duplicate_spans(passages, workspace))
        result_col = make_row_udf(spark, self._cut, RESULT_SCHEMA)(
            "text", "repeats"
        ).alias("cut")
        return (
            texts.join(duplicates, "key", "left")
            .select("key", result_col)
            .select("key.doc_id", "cut.*")
        )

    @cached_property
    def banding(self) -> Banding:
        return Banding.tuned(self.similarity, self.recall)

    def _clusters(
        self, sketches: DataFrame, texts: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return the connected ``component`` of each paragraph that has a near-duplicate."""
        paragraphs = sketches.select("key", inline("paragraphs"))
        weight = ceil((col("end") - col("start")) / WORDS_PER_WEIGHT).alias("weight")
        bands_df = paragraphs.where(size("bands") > 0).select("node", weight, "bands")
        bands_df = workspace.keep(bands_df.distinct())
        bucket_members = bands_df.select(
            explode("bands").alias("bucket"), "node", "weight"
        )
        bucket_members = find_bucket_collisions(bucket_members, workspace)

        candidate_nodes = workspace.keep(bucket_members.select("node").distinct())
        # Salt by document ID and content to avoid join skew on very common paragraphs.
        occurrences = paragraphs.select(
            "node", "key", "line", "key.doc_id", "key.content"
        )
        occurrences = join_many_to_one(occurrences, candidate_nodes, "node", "inner")
        first_occurrences = occurrences.groupBy("node").agg(
            F.min(struct("key", "line")).alias("place")
        )
        lines_to_fetch = first_occurrences.groupBy("place.key").agg(
            collect_list(struct("node", "place.line")).alias("wanted")
        )
        payloads = (
            texts.join(workspace.keep(lines_to_fetch), "key")
            .select(split("text", "\n").alias("lines"), "wanted")
            .select("lines", inline("wanted"))
            .select("node", get("lines", "line").alias("payload"))
        )
        bucket_members = bucket_members.join(
            workspace.keep(payloads.distinct()), "node"
        )
        verify = partial(
            are_similar, shingle_words=self.shingle_words, similarity=self.similarity
        )
        return build_verified_clusters(bucket_members, verify, workspace)

    def _units(self, sketches: DataFrame, clusters: DataFrame) -> DataFrame:
        """Return all paragraphs and excerpts with their word spans. Duplicates share a ``node``."""
        paragraphs = sketches.select("key", inline("paragraphs")).join(
            clusters, "node", "left"
        )
        cluster_id = coalesce("component", "node").alias("node")
        excerpts = sketches.select("key", inline("excerpts"))
        return paragraphs.select("key", cluster_id, "start", "end").unionByName(
            excerpts.withColumn("end", col("start") + self.min_words)
        )

    def _sketch(self, text: str) -> tuple[list[tuple], list[tuple]]:
        lines = [split_words(line) for line in text.lower().split("\n")]
        rolling_hash = RollingHash(list(chain.from_iterable(lines)))
        word_counts = np.array([len(words) for words in lines])
        line_indices = np.flatnonzero(word_counts)
        ends = np.cumsum(word_counts[line_indices])
        starts = ends - word_counts[line_indices]

        shingle_ends = ends - self.shingle_words + 1
        shingle_mask = shingle_ends > starts
        shingles = rolling_hash.sliding(self.shingle_words)
        keys = iter(
            self.banding.keys(
                shingles, starts[shingle_mask], shingle_ends[shingle_mask]
            ).tolist()
        )
        bands = [next(keys) if has_shingle else [] for has_shingle in shingle_mask]
        columns = (
            rolling_hash.between(starts, ends).view(np.int64),
            starts,
            ends,
            line_indices,
        )
        return list(
            zip(*(column.tolist() for column in columns), bands)
        ), self._excerpts(rolling_hash)

    def _excerpts(self, rolling_hash: RollingHash) -> list[tuple[int, int]]:
        if rolling_hash.n_words < self.sure_words:
            return []
        hashes = rolling_hash.sliding(self.min_words).view(np.int64)
        windows = sliding_window_view(hashes, self.sure_words - self.min_words + 1)
        starts = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
        return list(zip(hashes[starts].tolist(), starts.tolist()))

    def _cut(
        self, text: str, duplicates: list[list[int]] | None
    ) -> tuple[int, list, str]:
        word_spans = [
            span
            for span in merge_spans(duplicates or ())
            if span[1] - span[0] >= self.min_words
        ]
        char_spans = to_character_spans(text, word_spans)
        return (
            sum(end - start for start, end in word_spans),
            char_spans,
            remove_spans(text, char_spans),
        )


def _find_duplicate_spans(passages: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each document's word spans for passages that also occur in an earlier document."""
    owners = passages.groupBy("node").agg(
        F.min("key.doc_id").alias("owner"),
        F.max("key.doc_id").alias("last"),
        F.max("key.unnumbered").alias("unnumbered"),
    )
    shared_nodes = owners.where("owner < last OR owner IS NOT NULL AND unnumbered")
    duplicates = passages.join(
        workspace.keep(shared_nodes.select("node", "owner")), "node"
    )
    duplicates = duplicates.where(~col("key.doc_id").eqNullSafe(col("owner")))
    return duplicates.groupBy("key").agg(
        collect_set(array("start", "end")).alias("repeats")
    )
