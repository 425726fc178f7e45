"""Parallel generation of gapless integer surrogate keys."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number, split

from starmart.functions.columns import as_column
from starmart.functions.keys import hex_prefix_to_int
from starmart.session import get_shuffle_partitions

BUCKETS_PER_TASK = 8
MAX_PREFIX_DIGITS = 4


def assign_surrogate_keys(
    df: DataFrame,
    hash_key: str,
    surrogate_key: str,
    existing_df: DataFrame | None = None,
    after: int = 0,
) -> DataFrame:
    """Add ``surrogate_key`` to a DataFrame that is unique by ``hash_key``.

    Rows found in ``existing_df`` keep their surrogate key. New rows continue from its maximum key,
    or from ``after`` if there is none. They are numbered in ascending hash key order, so the result
    does not depend on partitioning.
    """
    if existing_df is None:
        return _number_by_hash(df, hash_key, surrogate_key, after)
    existing_df = existing_df.select(hash_key, surrogate_key)
    max_key = existing_df.agg(F.max(surrogate_key)).first()[0] or after
    new_df = df.join(existing_df, hash_key, "left_anti").select(
        *map(as_column, df.columns)
    )
    numbered_df = _number_by_hash(new_df, hash_key, surrogate_key, after=max_key)
    return numbered_df.unionByName(df.join(existing_df, hash_key))


def _number_by_hash(
    df: DataFrame, hash_key: str, surrogate_key: str, after: int
) -> DataFrame:
    """Compute a global ``row_number`` by hash key without shuffling to a single partition.

    Hash keys are uniformly distributed, so their prefixes form balanced, ordered buckets. Each
    bucket is numbered independently and offset by the total size of the preceding buckets. Only the
    bucket sizes, at most 65,536 values, are collected to the driver.
    """
    target_buckets = BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    prefix_len = min(len(f"{target_buckets:x}"), MAX_PREFIX_DIGITS)
    bucket = hex_prefix_to_int(hash_key, prefix_len).cast("int")

    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    offsets = accumulate(
        (bucket_sizes.get(i, 0) for i in range(16**prefix_len)), initial=after
    )
    # Use a single string literal, because a list would be sent to the JVM element by element.
    bucket_offsets = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")

    row_num = row_number().over(Window.partitionBy(bucket).orderBy(hash_key))
    return df.withColumn(surrogate_key, bucket_offsets[bucket] + row_num)
