"""Key uniqueness and referential integrity audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, struct, when

from starmart.functions.measures import total
from starmart.operators.stacking import union_by_name


def find_duplicate_keys(
    extract: DataFrame, key: str, **distinct_counts: str
) -> DataFrame:
    """Return the keys that occur in more than one row, treating null as a single key.

    ``distinct_rows`` ignores ``load_no``. ``tied_rows`` counts the distinct rows that share the
    latest ``updated_at``; above 1, deduplication needs a tiebreaker. Each ``alias=column`` keyword
    argument adds a distinct count of that column, with null counted as a value.
    """
    data_columns = [name for name in extract.columns if name != "load_no"]
    versions = extract.groupBy(*data_columns).agg(count("*").alias("row_count"))
    timestamp_counts = versions.groupBy(key, "updated_at").agg(
        F.sum("row_count").alias("row_count"), count("*").alias("distinct_rows")
    )
    distinct_markers = [
        extract.select(key, column).distinct().select(key, lit(1).alias(name))
        for name, column in distinct_counts.items()
    ]
    by_key = union_by_name([timestamp_counts, *distinct_markers]).groupBy(
        col(key).alias("key_id")
    )
    return by_key.agg(
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.max(struct("updated_at", "distinct_rows"))["distinct_rows"].alias(
            "tied_rows"
        ),
        *(F.sum(name).alias(name) for name in distinct_counts),
    ).where("row_count > 1")


def compute_foreign_key_coverage(
    child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Return one row counting matched, orphan and null-key child rows and unused parent IDs."""
    all_keys = union_by_name(
        [
            child.select(key, lit(1).alias("rows")),
            parent.select(key, lit(1).alias("members")),
        ]
    )
    key_counts = all_keys.groupBy(key).agg(
        total("rows").alias("rows"), total("members").alias("members")
    )
    row_count = col("rows")
    has_id = isnotnull(key)
    in_parent = col("members") > 0
    return key_counts.agg(
        total(row_count).alias("child_rows"),
        total(when(~has_id, row_count)).alias("null_rows"),
        total(when(has_id & ~in_parent, row_count)).alias("orphan_rows"),
        total(when(has_id & in_parent, row_count)).alias("matched_rows"),
        count_if(has_id & ~in_parent).alias("orphan_ids"),
        count_if(has_id & (row_count == 0)).alias("unused_parent_ids"),
    )
