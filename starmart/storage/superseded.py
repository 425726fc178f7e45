"""Identify the rows superseded by a merge without shuffling their payload columns.

Only the keys are joined, along with each row's file ID and row index. Superseded rows are recorded
in deletion bitmaps (one bit per row), so they can be filtered out when their files are scanned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType

from starmart.functions.columns import as_column
from starmart.functions.keys import to_compact_bytes
from starmart.operators.dedup import build_precedence_key
from starmart.operators.joins import (
    fits_broadcast,
    to_bitmap_position,
    estimate_sort_partitions,
)
from starmart.session import get_size_setting_bytes
from starmart.storage.scratch import Workspace

PATH = "_path"
FILE = "_file"
ROW = "_row"
BLOCK = "_block"
WORDS = "_words"
RANK = "_rank"
STORED = "_stored"
ROWS = "_rows"
DESTINATION = "_destination"
WORD_BITS = WORDS_PER_BLOCK = 64
# About 100 MB, covering 800 million rows. Above this, the bitmaps are applied with a shuffle join.
MAX_BROADCAST_BLOCKS = 200_000
# Covers 128 million gapless IDs. Above this, unaffected rows are joined instead of prefiltered.
MAX_BROADCAST_SLOTS = 2_000_000


@dataclass(frozen=True)
class SupersededRows:
    """The lower-precedence row of each pair of target and source rows with the same merge key."""

    files: DataFrame
    marks: DataFrame
    blocks: int
    rows_in_files: int

    @classmethod
    def find(
        cls,
        target_df: DataFrame,
        source_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        ties_win: bool,
        partition_cols: Sequence[str],
        scratch: Workspace,
        bystanders: DataFrame | None = None,
    ) -> SupersededRows | None:
        """Find superseded rows using null-safe key matching. Return None if no keys match.

        Without ``order_by``, source rows always take precedence. With it, ``source_df`` must also
        be file-backed. ``bystanders`` is a single-column DataFrame of values identifying
        unaffected target rows that can be excluded from the join.
        """
        file_stats_df = _count_rows_per_file(
            target_df, [lit(True).alias(STORED), *map(as_column, partition_cols)]
        )
        if order_by:
            source_stats_df = _count_rows_per_file(
                source_df, [lit(False).alias(STORED)]
            )
            file_stats_df = file_stats_df.unionByName(
                source_stats_df, allowMissingColumns=True
            )
        files = scratch.keep(
            file_stats_df.withColumn(FILE, monotonically_increasing_id())
        )
        row_counts = dict(files.groupBy(STORED).agg(F.sum(ROWS)).collect())
        if True not in row_counts:
            return None

        join_keys = [f"_key{index}" for index in range(len(keys))]
        key_exprs = [
            _build_null_safe_key(target_df, key).alias(name)
            for key, name in zip(keys, join_keys)
        ]
        metadata_cols = [FILE, ROW]
        if order_by:
            precedence_df = source_df.select(*map(as_column, (*keys, *order_by)))
            metadata_cols.append(
                build_precedence_key(precedence_df, keys, order_by).alias(RANK)
            )
        old_df = _add_row_positions(target_df, files)
        if bystanders is not None:
            old_df = _prefilter_unaffected_rows(old_df, bystanders, scratch)
        old_df = old_df.select(*key_exprs, *metadata_cols)
        destination_hash = _partition_hash(partition_cols).alias(DESTINATION)
        new_df = source_df.select(*key_exprs, destination_hash)
        if order_by:
            new_df = _add_row_positions(source_df, files).select(
                *key_exprs, destination_hash, *metadata_cols
            )
        num_partitions = estimate_sort_partitions(
            target_df.sparkSession, max(row_counts.values())
        )
        if num_partitions and order_by and fits_broadcast(new_df):
            new_df = broadcast(new_df)
        elif num_partitions:
            old_df, new_df = (
                df.repartition(num_partitions, *join_keys) for df in (old_df, new_df)
            )

        matched_df = old_df.alias("old").join(new_df.alias("new"), join_keys)
        position = {name: col(f"old.{name}") for name in (FILE, ROW)}
        if order_by:
            new_rank = col(f"new.{RANK}")
            old_rank = col(f"old.{RANK}")
            source_wins = new_rank >= old_rank if ties_win else new_rank > old_rank
            position = {
                name: when(source_wins, old_col).otherwise(col(f"new.{name}"))
                for name, old_col in position.items()
            }
        positions_df = matched_df.select(*position.values(), DESTINATION).toDF(
            *position, DESTINATION
        )
        bitmaps_df = scratch.keep(_build_position_bitmaps(positions_df, num_partitions))
        block_count = bitmaps_df.count()
        return (
            cls(files, bitmaps_df, block_count, sum(row_counts.values()))
            if block_count
            else None
        )

    def touched(self, partition_cols: Sequence[str]) -> DataFrame:
        """Return the values of existing partitions that lose a row or receive its replacement."""
        target_files_df = self.files.where(STORED)
        origins_df = target_files_df.join(
            self.marks.select(FILE, DESTINATION).distinct(), FILE
        )
        hashes_df = origins_df.select(explode(DESTINATION).alias(DESTINATION))
        destinations_df = target_files_df.withColumn(
            DESTINATION, _partition_hash(partition_cols)
        )
        destinations_df = destinations_df.join(hashes_df, DESTINATION, "left_semi")
        return origins_df.select(*partition_cols).union(
            destinations_df.select(*partition_cols)
        )

    def left_out_of(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        """Drop superseded rows from a target or source scan, keeping each partition colocated."""
        use_broadcast = (
            _is_broadcast_enabled(df) and self.blocks <= MAX_BROADCAST_BLOCKS
        )
        bitmaps_df = self.marks.drop(DESTINATION)
        bitmaps_df = broadcast(bitmaps_df) if use_broadcast else bitmaps_df
        indexed_df = _add_row_positions(df, self.files).withColumn(BLOCK, _block())
        is_superseded = (
            coalesce(col(WORDS)[_word_index()].bitwiseAND(_bit_mask()), lit(0)) != 0
        )
        retained_df = indexed_df.join(bitmaps_df, [FILE, BLOCK], "left").where(
            ~is_superseded
        )
        retained_df = retained_df.select(*map(as_column, df.columns))
        return (
            retained_df
            if use_broadcast
            else retained_df.hint("rebalance", *partition_cols)
        )


def _count_rows_per_file(df: DataFrame, group_cols: list[Column]) -> DataFrame:
    path = col("_metadata.file_path").alias(PATH)
    return df.groupBy(path, *group_cols).agg(count("*").alias(ROWS))


def _add_row_positions(df: DataFrame, files: DataFrame) -> DataFrame:
    position_cols = {PATH: col("_metadata.file_path"), ROW: col("_metadata.row_index")}
    return df.withColumns(position_cols).join(
        broadcast(files.select(PATH, FILE)), PATH, "left"
    )


def _is_broadcast_enabled(df: DataFrame) -> bool:
    return (
        get_size_setting_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
        > 0
    )


def _prefilter_unaffected_rows(
    df: DataFrame, bystanders: DataFrame, scratch: Workspace
) -> DataFrame:
    """Drop unaffected rows with a broadcast anti join. Keep all rows if it would need a shuffle."""
    if not _is_broadcast_enabled(df):
        return df
    slot, bit = to_bitmap_position(*bystanders.columns)
    bitmap_df = scratch.keep(
        bystanders.groupBy(slot.alias("_slot")).agg(bit_or(bit).alias("_bits"))
    )
    if bitmap_df.count() > MAX_BROADCAST_SLOTS:
        return df
    is_unaffected = (slot == col("_slot")) & (col("_bits").bitwiseAND(bit) != 0)
    return df.join(broadcast(bitmap_df), is_unaffected, "left_anti")


def _build_null_safe_key(df: DataFrame, key: str) -> Column:
    """Encode the join key as a non-null value so that plain equality is null-safe."""
    return (
        to_compact_bytes(key)
        if df.schema[key].dataType == StringType()
        else struct(as_column(key))
    )


def _build_position_bitmaps(places: DataFrame, num_partitions: int | None) -> DataFrame:
    partitioned_df = places.withColumn(BLOCK, _block()).repartition(
        *([num_partitions] if num_partitions else []), FILE, BLOCK
    )
    grouped = partitioned_df.groupBy(
        FILE, BLOCK, _word_index().alias("word"), DESTINATION
    )
    grouped = grouped.agg(bit_or(_bit_mask()).alias("bits")).groupBy(
        FILE, BLOCK, "word"
    )
    words_df = grouped.agg(
        bit_or("bits").alias("bits"), collect_set(DESTINATION).alias("to")
    )
    destinations = array_distinct(flatten(collect_list("to"))).alias(DESTINATION)
    word_map = map_from_entries(collect_list(struct("word", "bits"))).alias("filled")
    word_indices = sequence(lit(0), lit(WORDS_PER_BLOCK - 1))
    word_array = transform(word_indices, lambda index: try_element_at("filled", index))
    blocks_df = words_df.groupBy(FILE, BLOCK).agg(word_map, destinations)
    return blocks_df.select(FILE, BLOCK, word_array.alias(WORDS), DESTINATION)


def _partition_hash(partition_cols: Sequence[str]) -> Column:
    """Hash the partition values. A collision only causes extra partitions to be rewritten."""
    return F.hash(*map(as_column, partition_cols))


def _block() -> Column:
    return expr(f"{ROW} DIV {WORD_BITS * WORDS_PER_BLOCK}")


def _word_index() -> Column:
    return expr(f"int({ROW} DIV {WORD_BITS} % {WORDS_PER_BLOCK})")


def _bit_mask() -> Column:
    return expr(f"shiftleft(1L, int({ROW} % {WORD_BITS}))")
