"""Upserts: create the table if it does not exist, otherwise merge into it. Rows are never deleted.

New keys are appended. In a partitioned table, only partitions with changed rows are rewritten.
Merging keyed rows is idempotent, so an interrupted write can simply be retried.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starmart.operators.dedup import has_key, require_unique
from starmart.operators.fanout import RESULT_ROWS_PER_TASK
from starmart.operators.joins import with_file_position
from starmart.operators.merge import (
    INSERTED,
    REPLACED,
    detect_changes,
    merge,
    upsert_by_key,
    semi_join_on_keys,
)
from starmart.session import unless_configured
from starmart.storage.files import KEYED_CODEC
from starmart.storage.scratch import workspace
from starmart.storage.superseded import SupersededRows
from starmart.storage.tables import Table, Transform


def upsert(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    action_column: str | None = None,
) -> None:
    """Upsert like SQL ``MERGE`` with update-all and insert-all, with no constraints on target keys.

    Null keys never match, and target rows that share a key are all updated. A source with
    duplicate non-null keys is rejected before anything is written. ``action_column`` records the
    merge action applied to each row.
    """
    if action_column and table.partitioned_by:
        raise ValueError(
            "Actions cannot be recorded in partitions that a merge leaves alone."
        )
    with workspace(table.spark) as scratch:
        source = scratch.keep(source)
        require_unique(source.where(has_key(keys)), keys)
        if not table.exists():
            actions = {action_column: lit(INSERTED)} if action_column else {}
            table.replace(source.withColumns(actions))
            return
        table.rewrite(
            lambda target_df: merge(
                with_file_position(target_df), source, keys, action_column
            ),
            _affected_rows(table, source, keys),
        )


def upsert_unique(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    newer_by: Sequence[str] = (),
    ties_win: bool = False,
    verify: bool = False,
    within: Column | None = None,
    arranged: bool = False,
    recompute: bool = False,
    bystanders: DataFrame | None = None,
) -> None:
    """Run a cheaper upsert that requires unique keys in both the source and the target.

    With ``verify``, a source with duplicate or null keys is rejected. Otherwise the caller must
    guarantee uniqueness, and key matching is null-safe. With ``newer_by``, a target row is updated
    only if the source row is newer by those columns, so batches may arrive out of order and a batch
    with no changes modifies no files. With ``ties_win``, the source row also wins ties.

    For a partitioned table, the join uses only the keys and is pruned to the partitions that can
    contain source keys, based on the key columns and the partition predicate ``within``. An
    ``arranged`` source, with few table partitions per task, is written without a shuffle. With
    ``recompute``, the source is computed twice instead of materialized and must be deterministic.
    ``bystanders`` lists values of one integer column of the table. The caller guarantees that
    target rows with these values share no key with the source, so their keys need not be shuffled.
    """
    exists = table.exists()
    partition_cols = list(table.partitioned_by)
    with workspace(table.spark, KEYED_CODEC) as scratch:
        if exists:
            source = table.conform(source)
        if verify or (exists and (newer_by or not recompute)):
            source = scratch.keep(source)
        if verify:
            require_unique(source, keys)
        if not partition_cols:
            if exists:
                changes = detect_changes(
                    table.read_for_update(), source, keys, newer_by, ties_win
                )
                _apply_changes(table, scratch.keep(changes), keys)
            else:
                table.replace(source)
            return

        superseded = None
        if exists:
            target_df = table.read_for_update()
            if within is not None:
                target_df = target_df.where(within)
            if key_partition_cols := [name for name in partition_cols if name in keys]:
                target_df = target_df.where(
                    table.partitions_of(source, key_partition_cols)
                )
            superseded = SupersededRows.find(
                target_df,
                source,
                keys,
                newer_by,
                ties_win,
                partition_cols,
                scratch,
                bystanders,
            )
        if superseded is None:
            table.append(source, arranged)
            return
        with _size_splits_for_sort(table.spark, superseded.rows_in_files):
            table.amend(
                touching=superseded.touched(partition_cols),
                keep=lambda df: superseded.left_out_of(df, partition_cols),
                added=(
                    superseded.left_out_of(source, partition_cols)
                    if newer_by
                    else source
                ),
                arranged=arranged,
            )


def _size_splits_for_sort(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Split a scan of ``n_rows`` rows into enough tasks for each to sort by partition in memory.

    Spark sizes input splits by compressed bytes, but the decompressed data is several times larger.
    """
    n_tasks = math.ceil(n_rows / RESULT_ROWS_PER_TASK)
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return nullcontext()
    return unless_configured(spark, {"spark.sql.files.minPartitionNum": str(n_tasks)})


def _apply_changes(table: Table, changes: DataFrame, keys: Sequence[str]) -> None:
    n_changes, n_updates = changes.agg(count("*"), count(REPLACED)).first()
    if n_updates:
        table.rewrite(
            lambda target_df: upsert_by_key(target_df, changes.drop(REPLACED), keys)
        )
    elif n_changes:
        table.append(changes.drop(REPLACED))


def _is_partitioned_by_key(table: Table, keys: Sequence[str]) -> bool:
    """Return whether a row's key determines its partition."""
    return bool(table.partitioned_by) and set(table.partitioned_by) <= set(keys)


def _affected_rows(table: Table, source: DataFrame, keys: Sequence[str]) -> Transform:
    """Build a transform that selects the new and old partitions of upserted rows, which may move."""

    def get_affected_partitions(df: DataFrame) -> DataFrame:
        incoming_df = source.select(*table.partitioned_by)
        if _is_partitioned_by_key(table, keys):
            return incoming_df
        return incoming_df.union(
            semi_join_on_keys(df, source, keys).select(*table.partitioned_by)
        )

    return get_affected_partitions
