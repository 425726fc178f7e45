"""Silver layer: dimensions with one row per natural key, a hash key and a stable surrogate key.

Published facts reference surrogate keys, so an assigned key must always identify the same member,
whether the dimension is later merged into or overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from starmart.functions.columns import as_column
from starmart.functions.keys import hash_key
from starmart.operators.current import VERSION_ORDER
from starmart.operators.dedup import latest_by_key, get_ordering_columns
from starmart.operators.surrogate_keys import assign_surrogate_keys
from starmart.session import run_concurrently
from starmart.storage.files import KEYED_CODEC
from starmart.storage.scratch import workspace
from starmart.storage.upserts import upsert_unique
from starmart.storage.warehouse import Layer


@dataclass(frozen=True)
class Dimension:
    """A silver dimension's table name, natural key and version ordering columns."""

    name: str
    key: tuple[str, ...]
    version_order: tuple[str, ...] = VERSION_ORDER

    @property
    def hash_key(self) -> str:
        return f"{self.name}_hash_key"

    @property
    def surrogate_key(self) -> str:
        return f"{self.name}_sk_id"


USERS = Dimension("dim_users", ("user_id",))
ARTICLES = Dimension("dim_articles", ("article_id", "author_id"))
AUTHORS = Dimension("dim_authors", ("author_id",))
ADS = Dimension("dim_ads", ("ad_id",))
DIMENSIONS = (USERS, ARTICLES, AUTHORS, ADS)
MODES = ("overwrite", "merge", "merge_newer")
DELIVERED, HELD = "_delivered", "_held"


def load_silver(
    bronze: Layer,
    silver: Layer,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    mode: str = "overwrite",
) -> None:
    """Refresh the dimensions concurrently, each from the bronze table of the same name."""
    run_concurrently(
        silver.spark,
        lambda dimension: load_dimension(dimension, bronze, silver, mode),
        dimensions,
    )


def load_dimension(
    dimension: Dimension,
    bronze: Layer,
    silver: Layer,
    mode: str = "overwrite",
    source_table: str | None = None,
) -> DataFrame:
    """Refresh one dimension, using ``overwrite`` for a full extract or a merge mode for changes.

    With ``merge``, incoming rows always take precedence; ``merge_newer`` keeps the latest version.
    """
    merge_newer = partial(merge_dimension, only_newer=True)
    writers = dict(zip(MODES, (replace_dimension, merge_dimension, merge_newer)))
    if mode not in writers:
        raise ValueError(f"The mode is one of {list(writers)}, not {mode!r}.")
    writers[mode](bronze.read(source_table or dimension.name), dimension, silver)
    return silver.read(dimension.name)


def replace_dimension(extract: DataFrame, dimension: Dimension, silver: Layer) -> None:
    """Overwrite the dimension with the members of a full extract.

    The surrogate keys of deleted members are saved to a retired keys table, so they are never
    reassigned and are restored if the member reappears. A single full outer join identifies
    existing, new and deleted members.
    """
    table = silver.table(dimension.name)
    hash_col = dimension.hash_key
    sk_col = dimension.surrogate_key
    members = deduplicate_extract(extract, dimension)
    with workspace(silver.spark, KEYED_CODEC) as scratch:
        if not table.exists():
            table.replace(
                assign_surrogate_keys(scratch.keep(members), hash_col, sk_col)
            )
            return
        incoming = members.withColumn(DELIVERED, lit(True))
        joined = scratch.keep(
            incoming.join(_read_keys_with_status(dimension, silver), hash_col, "full")
        )
        deleted_keys = joined.where(col(HELD) & isnull(DELIVERED)).select(
            hash_col, sk_col
        )
        if not deleted_keys.isEmpty():
            upsert_unique(
                silver.table(_retired_keys(dimension)), deleted_keys, [hash_col]
            )

        columns = [as_column(name) for name in members.columns]
        existing = joined.where(col(DELIVERED) & isnotnull(HELD)).select(
            *columns, sk_col
        )
        new = joined.where(isnull(HELD)).select(*columns)
        max_sk = joined.agg(F.max(sk_col)).first()[0] or 0
        table.replace(
            assign_surrogate_keys(new, hash_col, sk_col, after=max_sk).unionByName(
                existing
            )
        )


def merge_dimension(
    changes: DataFrame, dimension: Dimension, silver: Layer, only_newer: bool = False
) -> None:
    """Upsert a batch of changes, creating the dimension if it does not exist.

    Incoming rows overwrite existing ones. If ``only_newer`` is set, the latest version is kept.
    """
    order_cols = get_ordering_columns(
        changes, dimension.key, _get_version_order(changes, dimension)
    )
    table = silver.table(dimension.name)
    with workspace(silver.spark) as scratch:
        updates = _with_surrogate_keys(
            scratch.keep(deduplicate_extract(changes, dimension)), dimension, silver
        )
        upsert_unique(
            table,
            updates,
            [dimension.hash_key],
            newer_by=order_cols if only_newer else (),
        )


def deduplicate_extract(extract: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest row per natural key with its hash key added. Null is a valid key value."""
    latest = latest_by_key(
        extract, dimension.key, _get_version_order(extract, dimension)
    )
    return latest.withColumn(dimension.hash_key, hash_key(*dimension.key))


def read_assigned_keys(dimension: Dimension, silver: Layer) -> DataFrame | None:
    """Return all current and retired hash/surrogate key pairs, or None before the first load."""
    if not silver.table(dimension.name).exists():
        return None
    return _read_keys_with_status(dimension, silver).drop(HELD)


def count_bronze_rows_per_member(
    dimension: Dimension, bronze: Layer, silver: Layer
) -> DataFrame:
    """Return each dimension member's keys and the number of matching bronze rows."""
    counts = bronze.read(dimension.name).groupBy(*dimension.key).count()
    counts = counts.select(hash_key(*dimension.key).alias(dimension.hash_key), "count")
    members = silver.read(dimension.name).join(counts, dimension.hash_key, "left")
    return members.select(
        lit(dimension.name).alias("table_name"),
        col(dimension.hash_key).alias("hash_key"),
        col(dimension.surrogate_key).alias("sk_id"),
        "updated_at",
        coalesce("count", lit(0)).alias("bronze_rows"),
    )


def _read_keys_with_status(dimension: Dimension, silver: Layer) -> DataFrame:
    """Return all assigned keys, with ``HELD`` flagging those currently in the dimension."""
    hash_col = dimension.hash_key
    retired = silver.table(_retired_keys(dimension))
    current = silver.read(dimension.name).select(hash_col, dimension.surrogate_key)
    current = current.withColumn(HELD, lit(True))
    if not retired.exists():
        return current
    all_keys = current.unionByName(retired.read().withColumn(HELD, lit(False)))
    is_effective_status = col(HELD) == F.max(HELD).over(Window.partitionBy(hash_col))
    return (
        all_keys.withColumn("_counts", is_effective_status)
        .where("_counts")
        .drop("_counts")
    )


def _with_surrogate_keys(
    members: DataFrame, dimension: Dimension, silver: Layer
) -> DataFrame:
    known_keys = read_assigned_keys(dimension, silver)
    return assign_surrogate_keys(
        members, dimension.hash_key, dimension.surrogate_key, known_keys
    )


def _get_version_order(extract: DataFrame, dimension: Dimension) -> list[str]:
    """Return the version columns present in the extract.

    If there are none, deduplication is still deterministic because the other columns break ties.
    """
    return [name for name in dimension.version_order if name in extract.columns]


def _retired_keys(dimension: Dimension) -> str:
    return f"{dimension.name}_retired_keys"
