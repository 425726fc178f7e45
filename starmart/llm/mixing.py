"""Mix sources to target weights using full epochs and Efraimidis-Spirakis sampling.

A source whose target exceeds its size is first repeated for as many full epochs as fit. To fill the
remainder, each document gets an exponential sampling key divided by its quality weight. Documents
are sorted by key and selected while their cumulative size stays within the budget. This is weighted
sampling without replacement, so higher-quality documents are more likely to be selected.

Only built-in Spark functions are used. Running sums are computed over evenly sized ranges of the
sorted keys, so a source of any size is distributed across all tasks. The result is one cutoff key
per source that each row is compared against, so the texts themselves are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starmart.llm.corpus import pack_rows, sanitize_text
from starmart.operators.joins import join_many_to_one
from starmart.operators.ordered import OrderedRows, row_number, running_sum
from starmart.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NON_PROSE_PATTERN = r"[^\p{L}\p{M}\s.,]"
MIN_QUALITY = 0.01
RANDOM_BITS = 52


def prose_quality() -> Column:
    """Return a cheap quality weight: 1 for plain prose, dropping sharply with digit and symbol density."""
    text = sanitize_text("text")
    symbol_ratio = regexp_count(text, lit(NON_PROSE_PATTERN)) / greatest(
        octet_length(text), lit(1)
    )
    return F.pow(1 - symbol_ratio, 8)


@dataclass(frozen=True)
class Mixture:
    """Source mixing configuration for a table with ``doc_id``, ``text`` and ``source`` columns.

    ``weights`` are assigned cyclically to sources in code point order, nulls last. The total target
    is ``volume`` times the corpus word count. Each source is capped at ``max_epochs`` times its own
    word count, and the excess is redistributed to the others by weight. ``quality`` is the per-row
    sampling weight; nulls and values below 0.01 are treated as 0.01.

    Each source is within half a document of its target. Documents without words are never sampled.
    Rows with the same ID, text and quality share a sampling key and are kept or dropped together.
    The result is deterministic for a given seed, regardless of partitioning.
    """

    weights: Sequence[float]
    quality: Column | float = 1.0
    volume: float = 1.0
    max_epochs: int = 3
    seed: int = 42

    def __post_init__(self):
        if not self.weights or min(self.weights) <= 0:
            raise ValueError("Give at least one weight, and only positive ones.")

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row."""
        sampling_keys = materialize(
            self._drawn(docs).select("row.doc_id", "origin", "size", "draw")
        )
        return _with_copy_counts(sampling_keys, self._quotas(sampling_keys)).select(
            "doc_id", "origin.source", "size", "source_size", "target", "copies"
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset with one row per copy, numbered from 1 in ``epoch``.

        Any existing ``epoch`` column is replaced.
        """
        keyed_df = self._drawn(docs)
        allocated_df = _with_copy_counts(
            keyed_df, self._quotas(materialize(keyed_df.drop("row")))
        )
        epochs = posexplode(array_repeat(lit(0), col("copies"))).alias(
            "place", "unused"
        )
        exploded_df = allocated_df.select("row", epochs)
        row_with_epoch = col("row").withField("epoch", col("place") + 1)
        return exploded_df.select(row_with_epoch.alias("row")).select("row.*")

    def _drawn(self, docs: DataFrame) -> DataFrame:
        text = sanitize_text("text")
        source = col("source").cast("string")
        bits = shiftrightunsigned(
            xxhash64(lit(self.seed), "doc_id", text), 64 - RANDOM_BITS
        )
        uniform = (bits + 0.5) / 2**RANDOM_BITS
        quality = nanvl(lit(self.quality).cast("double"), lit(0.0))
        return pack_rows(
            docs,
            origin=struct(source.isNull().alias("unnamed"), source.alias("source")),
            size=regexp_count(text, lit(WORD_PATTERN)).cast("bigint"),
            draw=-log(uniform) / greatest(quality, lit(MIN_QUALITY)),
        )

    def _quotas(self, sampling_keys: DataFrame) -> DataFrame:
        """Compute each source's size, target, full ``epochs`` and partial-epoch cutoff ``last_draw``."""
        targets = self._targets(
            sampling_keys.groupBy("origin").agg(F.sum("size").alias("source_size"))
        )
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets = materialize(targets.withColumn("epochs", epochs))

        key_sizes = (
            sampling_keys.where("size > 0")
            .groupBy("origin", "draw")
            .agg(F.sum("size").alias("size"))
        )
        cumulative = OrderedRows.of(key_sizes, ["origin"], ["draw"]).with_columns(
            end=running_sum("size")
        )
        budget = col("target") - col("epochs") * col("source_size")
        midpoint = col("end") - col("size") / 2
        within_budget = join_many_to_one(
            cumulative.rows, targets, "origin", "inner"
        ).where(midpoint <= budget)
        cutoffs = within_budget.groupBy("origin").agg(F.max("draw").alias("last_draw"))
        return materialize(targets.join(cutoffs, "origin", "left"))

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Compute source targets by water-filling: ``level`` words per unit of weight, up to the cap.

        Sources saturate in order of cap-to-weight ratio. Assuming all preceding sources are saturated
        gives a lower bound on the level. The bound is exact for one source, so the maximum is used.
        """
        ranked_df = (
            OrderedRows.of(sources, [], ["origin"]).with_columns(rank=row_number()).rows
        )
        weights = lit([float(weight) for weight in self.weights])
        weighted_df = materialize(
            ranked_df.withColumns(
                {
                    "weight": get(
                        weights, ((col("rank") - 1) % len(self.weights)).cast("int")
                    ),
                    "cap": col("source_size") * self.max_epochs,
                }
            )
        )
        total_words, total_weight = weighted_df.agg(
            F.sum("source_size"), F.sum("weight")
        ).first()
        cumulative = OrderedRows.of(
            weighted_df, [], [col("cap") / col("weight"), "rank"]
        )
        cumulative = cumulative.with_columns(
            caps=running_sum("cap"), weights=running_sum("weight")
        ).rows
        remaining_words = self.volume * (total_words or 0) - (col("caps") - col("cap"))
        remaining_weight = lit(total_weight) - (col("weights") - col("weight"))
        level = cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0]
        target = least(col("cap").cast("double"), col("weight") * lit(level))
        return weighted_df.select("origin", "source_size", target.alias("target"))


def _with_copy_counts(keyed_df: DataFrame, quotas: DataFrame) -> DataFrame:
    extra_copy = when(col("draw") <= col("last_draw"), 1).otherwise(0)
    copies = when(col("size") > 0, col("epochs") + extra_copy).otherwise(0)
    return keyed_df.join(quotas, "origin").withColumn("copies", copies.cast("int"))
