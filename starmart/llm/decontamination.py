"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed in a :class:`SuffixAutomaton`, and documents are matched against it
map-side, with no shuffle. If the benchmark exceeds ``shard_bytes``, it is hash-partitioned into
shards of about that size to bound the automaton size in each process, and the corpus is scanned
once per shard. Sharding does not affect the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sha2,
    xxhash64,
)

from starmart.llm.corpus import pack_rows, sanitize_text, unpack_rows_with_text
from starmart.llm.suffix_automaton import SuffixAutomaton
from starmart.llm.tasks import ColumnFunction, make_row_udf
from starmart.llm.words import (
    to_character_spans,
    merge_spans,
    remove_spans,
    split_words,
)
from starmart.operators.stacking import union_by_name
from starmart.storage.scratch import materialize

HITS_SCHEMA = "longest_match bigint, word_spans array<array<int>>, items array<string>"
REPORT_SCHEMA = f"n_words bigint, n_hit bigint, {HITS_SCHEMA}, spans array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Benchmark:
    """Benchmark ``items`` (``item_id``, ``text``) to exclude from a corpus.

    A document word is a *hit* if it is part of a match of at least ``window`` words, or of a full
    match of a shorter item. Null and empty texts never match, in either documents or items.
    Items with a null id produce hits but are not listed; items that share an id count once.
    Each document row is evaluated independently, so null and duplicate ids have no effect.
    """

    items: DataFrame
    window: int = 10
    shard_bytes: int = 2**21

    def contamination(self, docs: DataFrame) -> DataFrame:
        """Report the word count, hit count, longest match, and matched items and spans per row.

        ``items`` holds ids as sorted strings. ``spans`` holds code point offsets, end exclusive.
        """
        scanned = self._scan(
            docs.select("doc_id", "text"), _build_contamination_report, REPORT_SCHEMA
        )
        return scanned.select("row.doc_id", "found.*").drop("word_spans")

    def decontaminate(self, docs: DataFrame, max_coverage: float = 0.5) -> DataFrame:
        """Remove all matched spans from ``text`` and update ``n_chars`` if present.

        New matches formed when a removal makes words adjacent are also removed. Documents whose
        fraction of hit words exceeds ``max_coverage`` are dropped. Everything else is unchanged.
        """
        coverage_limit = max_coverage
        while True:
            remove_matches = partial(
                _cut, max_coverage=coverage_limit, until_clean=self._shards == 1
            )
            retained_docs = self._scan(
                docs, remove_matches, "keep boolean, text string"
            ).where("found.keep")
            if self._shards > 1:
                retained_docs = materialize(retained_docs)
            docs = unpack_rows_with_text(retained_docs, col("found.text"))
            coverage_limit = 1.0
            if (
                self._shards == 1
                or retained_docs.where(isnotnull("found.text")).isEmpty()
            ):
                return docs

    @cached_property
    def _shards(self) -> int:
        total_bytes = self.items.agg(
            F.sum(octet_length(sanitize_text("text")))
        ).first()[0]
        return max(1, math.ceil((total_bytes or 0) / self.shard_bytes))

    def _scan(
        self, docs: DataFrame, finalize: Callable, return_schema: str
    ) -> DataFrame:
        """Pack rows and add ``found`` by applying ``finalize`` to the last shard and earlier hits."""
        packed_docs = pack_rows(docs, text=sanitize_text("text"))
        if self._shards == 1:
            packed_docs = packed_docs.withColumn(
                "earlier", array().cast(f"array<struct<{HITS_SCHEMA}>>")
            )
        else:
            packed_docs = packed_docs.withColumn("digest", sha2("text", 256))
            hits = union_by_name(
                [self._hits(packed_docs, shard) for shard in range(self._shards - 1)]
            )
            earlier_hits = hits.groupBy("digest").agg(
                collect_list("hits").alias("earlier")
            )
            packed_docs = packed_docs.join(materialize(earlier_hits), "digest", "left")
        scan_udf = self._scanner(self._shards - 1, finalize, return_schema)
        return packed_docs.select("row", scan_udf("text", "earlier").alias("found"))

    def _hits(self, packed_docs: DataFrame, shard: int) -> DataFrame:
        hits = self._scanner(shard, _build_contamination_report, HITS_SCHEMA)(
            "text"
        ).alias("hits")
        return materialize(
            packed_docs.select("digest", hits)
            .where("hits.longest_match > 0")
            .distinct()
        )

    def _scanner(
        self, shard: int, function: Callable, return_schema: str
    ) -> ColumnFunction:
        spark = self.items.sparkSession
        items = self.items.select(
            col("item_id").cast("string"), sanitize_text("text").alias("text")
        )
        in_shard = pmod(xxhash64("item_id", "text"), lit(self._shards)) == shard
        shard_items = items.where(in_shard & (col("text") != "")).distinct().collect()
        automaton = SuffixAutomaton(
            ((item_id, split_words(text)) for item_id, text in shard_items), self.window
        )
        broadcast_automaton = spark.sparkContext.broadcast(automaton)
        return make_row_udf(
            spark,
            lambda *values: function(broadcast_automaton.value, *values),
            return_schema,
        )


def _build_contamination_report(
    automaton: SuffixAutomaton, text: str, earlier: list[dict] | None = None
) -> dict:
    words = split_words(text)
    longest_match, match_spans, item_ids = automaton.match(words)
    for hits in earlier or ():
        longest_match = max(longest_match, hits["longest_match"])
        match_spans += hits["word_spans"]
        item_ids.update(hits["items"])
    word_spans = merge_spans(match_spans)
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in word_spans),
        "longest_match": longest_match,
        "word_spans": word_spans,
        "items": sorted(item_ids),
        "spans": to_character_spans(text, word_spans),
    }


def _cut(
    automaton: SuffixAutomaton,
    text: str,
    earlier: list[dict] | None,
    max_coverage: float,
    until_clean: bool,
) -> tuple[bool, str | None]:
    """Return whether to keep the document, and its cleaned text (None if unchanged or dropped)."""
    report = _build_contamination_report(automaton, text, earlier)
    if not report["spans"] or report["n_hit"] > max_coverage * report["n_words"]:
        return not report["spans"], None
    text = remove_spans(text, report["spans"])
    while until_clean and (
        spans := _build_contamination_report(automaton, text)["spans"]
    ):
        text = remove_spans(text, spans)
    return True, text
