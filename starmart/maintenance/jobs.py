"""Maintenance jobs over a directory of raw tables. ``warehouse`` defaults to a sandbox."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from starmart.functions.times import timestamp_literal
from starmart.maintenance import (
    fact_refresh,
    history,
    late_members,
    privacy,
    restatement,
)
from starmart.maintenance.key_migration import build_key_mapping
from starmart.operators.current import PLACEMENT_DAY_KEYS, get_distinct_ids
from starmart.operators.dedup import has_key
from starmart.plans.extracts import prepare_warehouse
from starmart.plans.facts import ENGAGEMENT_GRAIN
from starmart.plans.gold import OBSERVED_ENGAGEMENT, publish_observed_engagement
from starmart.plans.silver import ARTICLES, merge_dimension
from starmart.sources.raw import RawTables
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Warehouse


def dim_users_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the SCD Type 2 user history and write it to the silver layer."""
    users = RawTables(spark, data_dir).users
    versions = history.build_scd2_history(
        users, "user_id", ["location", "account_status"]
    )
    return (warehouse or Warehouse.sandbox(spark)).silver.store(
        "dim_users_history", versions
    )


def views_with_location_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page view with the user's location as of the event time."""
    raw = RawTables(spark, data_dir)
    return history.views_with_location(raw.page_views, raw.users)


def article_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the column-level changes that merging the article updates would make."""
    raw = RawTables(spark, data_dir)
    return history.detect_article_changes(raw.articles, raw.article_updates)


def late_article_members(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Add placeholders for late-arriving articles and backfill those found in the updates."""
    raw = RawTables(spark, data_dir)
    silver = prepare_warehouse(raw, warehouse, [ARTICLES]).silver
    missing = materialize(
        late_members.find_missing_articles(raw.page_views, raw.ad_reports, raw.articles)
    )
    late_members.add_placeholders(missing, silver)
    late_members.fill_placeholders(raw.article_updates, silver)

    resolved = get_distinct_ids(raw.article_updates, "article_id").withColumn(
        "status", lit("resolved")
    )
    late_articles = missing.join(silver.read(ARTICLES.name), "article_id")
    return late_articles.join(resolved, "article_id", "left").select(
        "article_id",
        ARTICLES.surrogate_key,
        coalesce("status", lit("pending")).alias("status"),
        "author_id",
        "title",
        "category",
        "views",
        "reports",
        "first_seen_at",
    )


def restate_ad_days(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    since: datetime = datetime(2025, 3, 1),
) -> DataFrame:
    """Load reports received before ``since``, upsert the rest, and return the changes per day."""
    silver = (warehouse or Warehouse.sandbox(spark)).silver
    table = silver.partitioned_table("ad_days", restatement.DAY_PARTITIONS)
    reports = RawTables(spark, data_dir).ad_reports.where(has_key(PLACEMENT_DAY_KEYS))
    restatement.upsert_reports(
        reports.where(col("reported_at") < timestamp_literal(since)), table
    )
    return restatement.restate(reports, since, table)


def erase_closed_users(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Copy users and views into bronze, erase closed accounts there, and return the erasure log."""
    warehouse = warehouse or Warehouse.sandbox(spark)
    raw = RawTables(spark, data_dir)
    users = warehouse.bronze.table("kept_users")
    views = warehouse.bronze.table("kept_page_views")
    users.replace(raw.users)
    views.replace(raw.page_views)
    return privacy.erase_closed_accounts(users, views, warehouse.silver)


def masked_engagement_export(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    secret: str = "export",
) -> DataFrame:
    """Export views with personal data masked. Pass a private ``secret`` in production."""
    raw = RawTables(spark, data_dir)
    export_dir = (warehouse or Warehouse.sandbox(spark)).new_version(
        "exports", "engagement"
    )
    views = privacy.mask_views(raw.page_views, raw.articles, raw.ads, secret)
    views.write.parquet(export_dir.path)
    return spark.read.schema(views.schema).parquet(export_dir.path)


def fact_key_migration(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the mapping from concatenated engagement keys to unambiguous hash keys."""
    mapping = build_key_mapping(RawTables(spark, data_dir).page_views, ENGAGEMENT_GRAIN)
    return (warehouse or Warehouse.sandbox(spark)).silver.store(
        "engagement_key_mapping", mapping
    )


def stale_fact_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the published engagement rows that are stale after the article updates."""
    warehouse = _build_pre_update_warehouse(RawTables(spark, data_dir), warehouse)
    return fact_refresh.audit(
        OBSERVED_ENGAGEMENT.read(warehouse.gold), warehouse.silver
    )


def refresh_fact_attributes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Propagate article updates to the published engagement fact without rereading the view log."""
    warehouse = _build_pre_update_warehouse(RawTables(spark, data_dir), warehouse)
    fact_refresh.refresh(OBSERVED_ENGAGEMENT, warehouse)
    return OBSERVED_ENGAGEMENT.read(warehouse.gold)


def _build_pre_update_warehouse(
    raw: RawTables, warehouse: Warehouse | None
) -> Warehouse:
    warehouse = prepare_warehouse(raw, warehouse)
    publish_observed_engagement(raw.page_views, warehouse)
    updates = raw.article_updates.drop("load_no")
    merge_dimension(updates, ARTICLES, warehouse.silver, only_newer=True)
    return warehouse
