"""Migrate a fact table from concatenated keys to unambiguous hash keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, when

from starmart.functions.keys import concatenated_key, hash_key


def build_key_mapping(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Map each distinct combination of ids to its old ``plain_key`` and new ``hash_key``.

    ``sharing`` above 1 indicates a collision on the old key. A null ``plain_key`` indicates a
    combination that never matched and was reinserted by every merge.
    """
    key_columns = {"plain_key": concatenated_key(*grain), "hash_key": hash_key(*grain)}
    mapping = df.select(*grain).distinct().withColumns(key_columns)
    # Partition size is bounded by the number of ways to split a digit string into ids. Null keys
    # are common, so they fall back to hash_key to avoid skew.
    key_window = Window.partitionBy(coalesce("plain_key", "hash_key"))
    rows_per_key = when(col("plain_key").isNotNull(), count("*").over(key_window))
    return mapping.withColumn("sharing", rows_per_key)
