"""Many-to-one joins that handle key skew on the "many" side.

The "one" side is broadcast if its measured size fits ``spark.sql.autoBroadcastJoinThreshold``.
Otherwise both sides are shuffled, with hot keys salted across all tasks. Spark's built-in skew
handling is not enough: it skips joins against an aggregate, which covers most joins here.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
)

from starmart.functions.columns import as_column
from starmart.session import (
    get_size_setting_bytes,
    run_concurrently,
    get_shuffle_partitions,
)

SALT = "_salt"
FILE_POSITION = "_place_in_file"
SALT_BUCKETS_PER_TASK = 4
FIELD_BYTES = 8
SORTED_ROWS_PER_TASK = 1_000_000

Join = Callable[[DataFrame], DataFrame]


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the uncompressed size of ``rows`` fits the session's broadcast threshold."""
    threshold = get_size_setting_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    if threshold <= 0:
        return False
    row_bytes = sum(
        map(_variable_field_bytes, rows.schema),
        lit(FIELD_BYTES * (len(rows.columns) + 1)),
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def estimate_sort_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Estimate the partitions to sort narrow rows in memory; None if the session has enough."""
    num_partitions = math.ceil(n_rows / SORTED_ROWS_PER_TASK)
    return num_partitions if num_partitions > get_shuffle_partitions(spark) else None


def content_hash(rows: DataFrame) -> Column:
    """Return a row hash for partitioning. Unlike a random value, it is stable across task retries.

    Fractional columns are excluded because a sum of doubles can change slightly when recomputed.
    """
    hash_cols = [
        as_column(field.name)
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, FractionalType)
    ]
    return xxhash64(lit(0), *hash_cols)


def with_file_position(stored: DataFrame) -> DataFrame:
    """Add the Parquet row index so that salting can distribute otherwise identical rows."""
    return stored.withColumn(FILE_POSITION, col("_metadata.row_index"))


@dataclass(frozen=True)
class Salting:
    """A plan for splitting a table's hot keys into salt buckets across shuffle partitions.

    It is a no-op without hot keys, so any existing partitioning on the keys is reused.
    """

    keys: tuple[str, ...]
    hot_hashes: tuple[int, ...]
    pieces: int

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> Salting:
        """Build a plan. A key is hot if its rows exceed a quarter of an average partition."""
        return cls.measure_each(rows, [keys])[0]

    @classmethod
    def measure_each(
        cls, rows: DataFrame, key_sets: Sequence[Sequence[str]]
    ) -> list[Salting]:
        """Build one plan per key set in a single pass. Each has at most ``pieces`` hot keys."""
        if not key_sets:
            return []
        num_salts = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
        hashes = posexplode(array(*map(_key_hash, key_sets))).alias("keying", "hash")
        counts_df = rows.select(hashes).groupBy("keying", "hash").count()
        total_rows = counts_df.agg(F.sum("count") / len(key_sets)).scalar()
        hot_keys = counts_df.where(
            (col("count") > 1) & (col("count") * num_salts > total_rows)
        ).collect()
        return [
            cls(
                tuple(keys),
                tuple(row["hash"] for row in hot_keys if row.keying == index),
                num_salts,
            )
            for index, keys in enumerate(key_sets)
        ]

    @property
    def columns(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return [*self.keys, SALT] if self.hot_hashes else list(self.keys)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each hot-key row to one salt bucket."""
        if not self.hot_hashes:
            return rows
        salt = pmod(content_hash(rows), lit(self.pieces)).cast("int")
        return rows.withColumn(SALT, when(self._is_hot(), salt).otherwise(0))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each hot-key row across all salt buckets."""
        if not self.hot_hashes:
            return rows
        max_salt = when(self._is_hot(), self.pieces - 1).otherwise(0)
        return rows.withColumn(SALT, explode(sequence(lit(0), max_salt)))

    def join(self, many: DataFrame, other: DataFrame, how: str) -> DataFrame:
        return (
            self.scatter(many).join(self.replicate(other), self.columns, how).drop(SALT)
        )

    def _is_hot(self) -> Column:
        return _key_hash(self.keys).isin(list(self.hot_hashes))


def salted_join(many: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Inner join with the hot keys of ``many`` salted. ``other`` may also have duplicate keys."""
    return Salting.measure(many, [key]).join(many, other, "inner")


def join_many_to_one(
    many: DataFrame,
    one: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot_as_in: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware inner, left, semi or anti equi-join. Null keys never match.

    Detecting hot keys requires a pass over ``many``. If it is expensive to compute, pass its stored
    source table as ``hot_as_in`` to scan only that table's key columns instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(one):
        return many.join(broadcast(one), keys, how)
    return Salting.measure(many if hot_as_in is None else hot_as_in, keys).join(
        many, one, how
    )


def join_dimensions(
    rows: DataFrame, hot_as_in: DataFrame | None = None, **dimensions: DataFrame
) -> DataFrame:
    """Left join each dimension, using its keyword as the join key. Null or unknown ids get nulls.

    For example, ``join_dimensions(views, user_id=users, ad_id=ads)`` keeps every view.
    """
    broadcastable = run_concurrently(
        rows.sparkSession, fits_broadcast, dimensions.values()
    )
    shuffle_keys = [key for key, fits in zip(dimensions, broadcastable) if not fits]
    skew_source_df = rows if hot_as_in is None else hot_as_in
    salting_plans = dict(
        zip(
            shuffle_keys,
            Salting.measure_each(skew_source_df, [[key] for key in shuffle_keys]),
        )
    )
    for key, dimension in dimensions.items():
        if key in salting_plans:
            rows = salting_plans[key].join(rows, dimension, "left")
        else:
            rows = rows.join(broadcast(dimension), key, "left")
    return rows


def to_bitmap_position(key: str) -> tuple[Column, Column]:
    """Return the 64-bit word index and the bit mask that locate an integer key in a bitmap."""
    value = as_column(key).cast("bigint")
    bit_index = value.bitwiseAND(63).cast("int")
    return shiftright(value, 6), call_function(
        "shiftleft", lit(1).cast("bigint"), bit_index
    )


def with_known_id_flags(
    rows: DataFrame, hot_as_in: DataFrame | None = None, **tables: DataFrame
) -> DataFrame:
    """Add a ``known_<key>`` flag per table: true if the row's id exists in it, otherwise null.

    Integer ids are packed into bitmaps of 64 consecutive ids per row. When ids are dense, this
    allows a much larger table to be broadcast.
    """
    bucket_cols, bitmaps, flags = {}, {}, {}
    for key, table in tables.items():
        bucket, mask = as_column(key), lit(1)
        if all(
            isinstance(df.schema[key].dataType, IntegralType) for df in (rows, table)
        ):
            bucket, mask = to_bitmap_position(key)
        join_key = f"_slot_{key}"
        flag_name = f"known_{key}"
        bucket_cols[join_key] = bucket
        bitmaps[join_key] = table.groupBy(bucket.alias(join_key)).agg(
            bit_or(mask).alias(flag_name)
        )
        flags[flag_name] = when(col(flag_name).bitwiseAND(mask) != 0, True)
    skew_source_df = None if hot_as_in is None else hot_as_in.withColumns(bucket_cols)
    return (
        join_dimensions(rows.withColumns(bucket_cols), skew_source_df, **bitmaps)
        .withColumns(flags)
        .drop(*bucket_cols)
    )


@dataclass(frozen=True)
class CachedRows:
    """A cached DataFrame, partitioned and sorted by its join keys. See :func:`cached_by`."""

    rows: DataFrame
    keys: list[str]
    tasks: int

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join with ``other`` without reshuffling the cached side."""
        return self.rows.join(
            other.repartition(self.tasks, *self.keys).hint("merge"), self.keys
        )


@contextmanager
def cached_by(stored: DataFrame, keys: list[str]) -> Iterator[CachedRows]:
    """Repartition, sort and cache a DataFrame once for repeated joins.

    Pass a stored table so that blocks are cheap to recompute after executor loss. Spark never
    coalesces cached partitions, so a table with few files gets at most one partition per core.
    """
    spark = stored.sparkSession
    max_partitions = max(
        len(stored.inputFiles()), spark.sparkContext.defaultParallelism
    )
    num_partitions = min(get_shuffle_partitions(spark), max_partitions)
    sorted_df = stored.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    try:
        yield CachedRows(
            sorted_df.persist(StorageLevel.MEMORY_AND_DISK), keys, num_partitions
        )
    finally:
        sorted_df.unpersist()


@contextmanager
def repeated_join(many: DataFrame, key: str) -> Iterator[Join]:
    """Yield a function that inner joins ``many`` to a given DataFrame, for use in loops.

    ``many`` is salted and cached with :func:`cached_by`, so each call shuffles only the other side.
    """
    salting_plan = Salting.measure(many, [key])
    with cached_by(salting_plan.scatter(many), salting_plan.columns) as cached:
        yield lambda other: cached.join(salting_plan.replicate(other)).drop(SALT)


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings so that equal ``int`` and ``bigint`` values get the same hash."""
    return xxhash64(*(as_column(key).cast("string") for key in keys))


def _variable_field_bytes(field: StructField) -> Column:
    value = as_column(field.name)
    if not isinstance(field.dataType, AtomicType):
        value = to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(0)
    return coalesce(octet_length(value).cast("bigint"), lit(0))
