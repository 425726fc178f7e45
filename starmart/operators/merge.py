"""DataFrame-level upsert logic. :mod:`starmart.storage.upserts` applies it to stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from starmart.functions.columns import as_column
from starmart.operators.dedup import has_key, build_precedence_key
from starmart.operators.joins import FILE_POSITION, join_many_to_one

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
REPLACED = "_replaced"


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    action_column: str | None = None,
) -> DataFrame:
    """Overwrite matched target rows with source values, including nulls, and insert new rows.

    Null keys never match. The target may have duplicate keys, but source keys must be unique.
    Uses a left join plus an anti join, because a full outer join cannot be salted or broadcast.
    """
    action = action_column or "_action"
    target = target.drop(action)
    columns = [as_column(name) for name in target.columns if name != FILE_POSITION]
    key_columns = [as_column(key) for key in keys]
    keyed_df = source.where(has_key(keys))
    null_key_df = source.where(~has_key(keys))

    updates_df = keyed_df.select(*key_columns, struct(*columns).alias("_offer"))
    source_row = col("_offer")
    existing_df = join_many_to_one(target, updates_df, keys).select(
        coalesce(source_row, struct(*columns)).alias("_row"),
        when(source_row.isNull(), KEPT).otherwise(UPDATED).alias(action),
    )
    unmatched_df = keyed_df.join(
        target.select(*key_columns).distinct(), list(keys), "left_anti"
    )
    inserted_df = unmatched_df.unionByName(null_key_df).withColumn(
        action, lit(INSERTED)
    )
    merged_df = existing_df.select("_row.*", as_column(action)).unionByName(inserted_df)
    return merged_df if action_column else merged_df.drop(action)


def upsert_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert like :func:`merge`, but with one null-safe join. Both sides must have unique keys."""
    return _null_safe_join(target, source, keys, "left_anti").unionByName(source)


def semi_join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``other``, using null-safe equality."""
    return _null_safe_join(df, other, keys, "left_semi")


def detect_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    update_on_tie: bool = False,
) -> DataFrame:
    """Return source rows that have a new key or supersede the target row by ``order_by``.

    Without ``order_by``, all source rows are returned. ``REPLACED`` is null only for new keys.
    """
    comparison_df = source.select(*map(as_column, (*keys, *order_by)))
    rank = build_precedence_key(comparison_df, keys, order_by) if order_by else lit(0)
    replaced = struct(rank.alias("_rank")).alias(REPLACED)
    joined_df = source.join(
        target.select(*_alias_join_keys(keys), replaced),
        _null_safe_join_condition(keys),
        "left",
    )
    target_rank = col(REPLACED)["_rank"]
    should_update = (
        rank >= target_rank if update_on_tie or not order_by else rank > target_rank
    )
    return joined_df.where(isnull(REPLACED) | should_update).select(
        *map(as_column, source.columns), REPLACED
    )


def _null_safe_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return df.join(
        other.select(*_alias_join_keys(keys)), _null_safe_join_condition(keys), how
    )


def _alias_join_keys(keys: Sequence[str]) -> list[Column]:
    return [as_column(key).alias(f"_key{index}") for index, key in enumerate(keys)]


def _null_safe_join_condition(keys: Sequence[str]) -> list[Column]:
    return [
        as_column(key).eqNullSafe(col(f"_key{index}")) for index, key in enumerate(keys)
    ]
