"""Personal data handling: erasure of closed accounts and masking of page view exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from starmart.functions.keys import token
from starmart.functions.times import date_of
from starmart.operators.current import deduplicate_views, get_latest_versions
from starmart.operators.enrich import mask_columns
from starmart.operators.joins import (
    join_many_to_one,
    join_dimensions,
    with_file_position,
)
from starmart.plans.facts import ENGAGEMENT_MEASURES
from starmart.session import run_concurrently
from starmart.storage.tables import Table
from starmart.storage.upserts import upsert_unique
from starmart.storage.warehouse import Layer

PENDING_ERASURES_TABLE = "pending_erasures"
ERASURE_LOG_TABLE = "erased_users"


class IncompleteErasureError(RuntimeError):
    """Raised when a table still contains a user's rows after erasure."""


def erase_closed_accounts(
    users: Table, page_views: Table, audit_layer: Layer
) -> DataFrame:
    """Delete all rows for users whose latest status is ``closed`` and return the erasure log.

    Erasure also deletes the rows that identify closed accounts, so the pending list is persisted
    first. Erasures left by an interrupted run are completed before looking for new ones.
    """
    pending = audit_layer.table(PENDING_ERASURES_TABLE)
    if pending.exists() and not pending.read().isEmpty():
        _apply_pending_erasures(pending, [users, page_views], audit_layer)
    pending.replace(
        find_closed_accounts(users.read_for_update(), page_views.read_for_update())
    )
    _apply_pending_erasures(pending, [users, page_views], audit_layer)
    return audit_layer.read(ERASURE_LOG_TABLE)


def find_closed_accounts(users: DataFrame, page_views: DataFrame) -> DataFrame:
    """Return each closed account with its closure time and row count in each table."""

    def count_rows_per_user(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("user_id").agg(count("*").alias(alias))

    return (
        get_latest_versions(users, "user_id", "account_status", "updated_at")
        .where(col("account_status") == "closed")
        .select("user_id", col("updated_at").alias("closed_at"))
        .join(count_rows_per_user(users, "user_rows_removed"), "user_id")
        .join(count_rows_per_user(page_views, "view_rows_removed"), "user_id", "left")
        .fillna({"view_rows_removed": 0})
    )


def mask_views(
    page_views: DataFrame, articles: DataFrame, ads: DataFrame, secret: str
) -> DataFrame:
    """Prepare views for external use: tokenize user ids, mask names, drop device and referrer."""
    dated_views = page_views.withColumn("event_date", date_of("event_timestamp"))
    enriched_views = join_dimensions(
        deduplicate_views(
            dated_views,
            "user_id",
            "article_id",
            "ad_id",
            "event_date",
            *ENGAGEMENT_MEASURES,
        ),
        hot_as_in=page_views,
        article_id=get_latest_versions(articles, "article_id", "category"),
        ad_id=get_latest_versions(ads, "ad_id", "ad_type"),
    )
    # Use a scalar subquery, not a literal, to keep the secret out of query plans and event logs.
    secret_column = page_views.sparkSession.createDataFrame(
        [(secret,)], "secret string"
    ).scalar()
    return mask_columns(enriched_views).select(
        "view_id",
        token("user_id", secret_column).alias("reader_token"),
        "event_date",
        "category",
        "author_name",
        "ad_type",
        "advertiser",
        *ENGAGEMENT_MEASURES,
    )


def _apply_pending_erasures(
    pending: Table, tables: list[Table], audit_layer: Layer
) -> None:
    erasures = pending.read()
    user_ids = erasures.select("user_id")
    if not user_ids.isEmpty():
        run_concurrently(
            audit_layer.spark, lambda table: _erase_user_rows(table, user_ids), tables
        )
    upsert_unique(
        audit_layer.table(ERASURE_LOG_TABLE), erasures, ["user_id", "closed_at"]
    )
    pending.replace(erasures.limit(0))


def _erase_user_rows(table: Table, user_ids: DataFrame) -> None:
    def find_user_partitions(existing: DataFrame) -> DataFrame:
        user_partitions = existing.select("user_id", *table.partitioned_by).distinct()
        return user_partitions.join(user_ids, "user_id", "left_semi")

    def drop_user_rows(existing: DataFrame) -> DataFrame:
        retained = join_many_to_one(
            with_file_position(existing), user_ids, "user_id", "left_anti"
        )
        return retained.select(*existing.columns)

    table.rewrite(drop_user_rows, touching=find_user_partitions)
    table.discard_history()
    if not find_user_partitions(table.read()).isEmpty():
        raise IncompleteErasureError(
            f"{table.name} still holds rows of closed accounts."
        )
