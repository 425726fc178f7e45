"""Deduplicate rows by key and validate key uniqueness."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct, to_json, xxhash64

from starmart.functions.columns import as_column


class KeyViolationError(ValueError):
    """Raised when a key that must uniquely identify rows is duplicated or null."""


def get_ordering_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    """Return ``order_by`` followed by the remaining non-key columns in schema order."""
    return [*order_by, *(name for name in df.columns if name not in (*keys, *order_by))]


def build_precedence_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Build a sort key whose maximum identifies the row to keep for each key.

    Rows are compared by ``order_by``, then by the remaining columns in schema order, with nulls
    lowest. This makes the result deterministic regardless of partitioning.
    """
    order_cols = get_ordering_columns(df, keys, order_by)
    return struct(*(_to_orderable(df, name).alias(name) for name in order_cols))


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key by :func:`build_precedence_key`. Null keys group together.

    Uses an aggregate instead of a window to avoid skew: each task reduces a key to one row before
    the shuffle, so a hot key costs no more than any other.
    """
    order_cols = get_ordering_columns(df, keys, order_by)
    if not order_cols:
        return df.distinct()
    sort_key = build_precedence_key(df, keys, order_by)
    if any(_contains_map_type(df, name) for name in order_cols):
        latest_row = max_by(struct(*map(as_column, order_cols)), sort_key)
    else:
        latest_row = F.max(sort_key)
    latest_df = df.groupBy(*map(as_column, keys)).agg(latest_row.alias("_winner"))
    return latest_df.select(*map(as_column, keys), "_winner.*").select(
        *map(as_column, df.columns)
    )


def has_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(and_, (as_column(key).isNotNull() for key in keys))


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`KeyViolationError` if a key is duplicated or any key column is null.

    Only 16-byte key fingerprints are shuffled, unless a suspected violation needs to be confirmed
    against the full keys.
    """

    def find_first_violation(*group_cols: Column) -> Row | None:
        grouped = df.groupBy(has_key(keys).alias("_keyed"), *group_cols)
        return (
            grouped.agg(F.count("*").alias("_rows"))
            .where("_rows > 1 OR NOT _keyed")
            .first()
        )

    key_cols = [as_column(key) for key in keys]
    fingerprint = [xxhash64(lit(salt), *key_cols) for salt in (0, 1)]
    if violation := find_first_violation(*fingerprint) and find_first_violation(
        *key_cols
    ):
        _, *values, count = violation
        key = dict(zip(keys, values))
        raise KeyViolationError(
            f"Keys must be unique and not null, but {count} rows have {key}."
        )


def _contains_map_type(df: DataFrame, name: str) -> bool:
    return "map<" in df.schema[name].dataType.simpleString()


def _to_orderable(df: DataFrame, name: str) -> Column:
    """Return the column, serialized to JSON if it contains a map, which Spark cannot order."""
    return to_json(as_column(name)) if _contains_map_type(df, name) else as_column(name)
