"""SCD Type 2 history, point-in-time lookups and change detection for dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, struct, when

from starmart.operators.current import deduplicate_views, get_latest_versions
from starmart.operators.dedup import has_key, latest_by_key
from starmart.operators.ordered import (
    OrderedRows,
    as_of_join,
    sliced_lead,
    sliced_lag,
    row_number,
)

ARTICLE_ATTRIBUTES = ("author_id", "title", "category", "publish_date", "language")


def build_scd2_history(
    extract: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 dimension with one row and validity period per tracked change.

    ``valid_to`` is exclusive, and null for the current version. Updates that leave the tracked
    columns unchanged do not create a version; reverting to earlier values does.
    """
    state = struct(*tracked_columns)
    versions = (
        OrderedRows.of(
            _deduplicate_by_timestamp(extract, key, tracked_columns),
            [key],
            ["updated_at"],
        )
        .with_columns(state_before=sliced_lag(state))
        .where(~state.eqNullSafe(col("state_before")))
        .with_columns(version_no=row_number(), valid_to=sliced_lead("updated_at"))
    )
    return versions.rows.select(
        key,
        col("version_no").cast("int"),
        *tracked_columns,
        col("updated_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def views_with_location(page_views: DataFrame, users: DataFrame) -> DataFrame:
    """Join each view to the user's location as of the event time, with that version's timestamp."""
    user_updates = _deduplicate_by_timestamp(users, "user_id", ["location"])
    versions = user_updates.select(
        "user_id", "location", col("updated_at").alias("version_at")
    )
    views = deduplicate_views(page_views, "user_id", "event_timestamp")
    return as_of_join(views, versions, "user_id", "event_timestamp", "version_at")


def detect_article_changes(articles: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each article's latest update and list the columns a merge would change.

    ``stale`` marks an update that is older than the existing row and would overwrite newer data.
    """

    def get_latest_struct(versions: DataFrame, alias: str) -> DataFrame:
        columns = (*ARTICLE_ATTRIBUTES, "updated_at")
        latest = get_latest_versions(versions, "article_id", *columns)
        return latest.select("article_id", struct(*columns).alias(alias))

    old, new = col("old"), col("new")
    column_diffs = [
        when(~old[name].eqNullSafe(new[name]), name) for name in ARTICLE_ATTRIBUTES
    ]
    changed_columns = when(old.isNotNull(), concat_ws(",", *column_diffs))
    change_type = (
        when(old.isNull(), "insert")
        .when(changed_columns == "", "unchanged")
        .when(new["updated_at"] < old["updated_at"], "stale")
        .otherwise("update")
    )
    joined = get_latest_struct(updates, "new").join(
        get_latest_struct(articles, "old"), "article_id", "left"
    )
    return joined.select(
        "article_id",
        change_type.alias("change_type"),
        changed_columns.alias("changed_columns"),
        old["author_id"].alias("old_author_id"),
        new["author_id"].alias("new_author_id"),
    )


def _deduplicate_by_timestamp(
    extract: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Keep one row per non-null key and ``updated_at``, breaking ties by the greatest values."""
    dedup_keys = [key, "updated_at"]
    return latest_by_key(
        extract.select(*dedup_keys, *columns).where(has_key(dedup_keys)), dedup_keys
    )
