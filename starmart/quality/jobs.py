"""Data quality jobs for a directory of raw tables. ``warehouse`` defaults to a sandbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.operators.stacking import union_by_name
from starmart.quality import keys, reconciliation, validation
from starmart.quality.profile import profile_columns
from starmart.quality.timeliness import summarize_arrival_delays
from starmart.sources.archive import USERS_FILE, filter_files_by_name
from starmart.sources.raw import RawTables
from starmart.storage.scratch import workspace
from starmart.storage.warehouse import Warehouse

EXTRACT_BY_KEY = {
    "user_id": "raw_users",
    "article_id": "raw_articles",
    "author_id": "raw_authors",
    "ad_id": "raw_ads",
}

FOREIGN_KEYS = {
    "raw_articles": ("author_id",),
    "page_views": ("user_id", "article_id", "ad_id"),
    "ad_reports": ("ad_id", "article_id"),
}


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and whitespace in every column of the extracts and logs."""
    raw = RawTables(spark, data_dir)
    return union_by_name(
        profile_columns(raw.read(table)).select(lit(table).alias("table_name"), "*")
        for table in (*EXTRACT_BY_KEY.values(), "page_views", "ad_reports")
    ).drop("position", "data_type", "text_length")


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in each extract, with tie counts and, for articles, author counts."""
    raw = RawTables(spark, data_dir)

    def audit_table(key: str, table: str) -> DataFrame:
        distinct_counts = (
            {"author_count": "author_id"} if table == "raw_articles" else {}
        )
        duplicates = keys.find_duplicate_keys(raw.read(table), key, **distinct_counts)
        return duplicates.select(lit(table).alias("table_name"), "*")

    return union_by_name(
        audit_table(key, table) for key, table in EXTRACT_BY_KEY.items()
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows and unreferenced parent IDs for every foreign key."""
    raw = RawTables(spark, data_dir)
    return union_by_name(
        keys.compute_foreign_key_coverage(
            raw.read(child), raw.read(EXTRACT_BY_KEY[key]), key
        ).select(lit(child).alias("child_table"), lit(key).alias("child_column"), "*")
        for child, columns in FOREIGN_KEYS.items()
        for key in columns
    )


def validate_page_views(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write deduplicated views to the clean or quarantine table; return the quarantined views."""
    raw = RawTables(spark, data_dir)
    silver = (warehouse or Warehouse.sandbox(spark)).silver
    with workspace(spark) as scratch:
        views = scratch.keep(
            validation.validate_views(raw.page_views, raw.users, raw.articles, raw.ads)
        )
        silver.store(
            "clean_page_views", views.where("reasons = ''").drop("reasons", "copies")
        )
        quarantine = silver.store("page_views_quarantine", views.where("reasons != ''"))
    return quarantine.select("view_id", "reasons", "copies")


def validate_ad_reports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write accepted reports to the clean table, quarantine rejects and return all statuses."""
    raw = RawTables(spark, data_dir)
    silver = (warehouse or Warehouse.sandbox(spark)).silver
    with workspace(spark) as scratch:
        reports = scratch.keep(
            validation.validate_reports(raw.ad_reports, raw.ads, raw.articles)
        )
        accepted = reports.where(col("status") == validation.ACCEPTED)
        rejected = reports.where(col("status") == validation.REJECTED)
        silver.store("clean_ad_reports", accepted.drop("status", "reasons"))
        silver.store("ad_reports_quarantine", rejected.drop("status"))
        return silver.store(
            "ad_report_statuses", reports.select("report_id", "status", "reasons")
        )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user CSV files with columns added, removed or reordered since the previous file."""
    archive = RawTables(spark, data_dir).landing_files
    return reconciliation.detect_header_drift(filter_files_by_name(archive, USERS_FILE))


def reconcile_views_with_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged ad views with ad server reports to find unbilled delivery."""
    raw = RawTables(spark, data_dir)
    return reconciliation.views_against_reports(raw.page_views, raw.ad_reports)


def view_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's duplicates and the views received within a minute, hour, day and week."""
    return summarize_arrival_delays(RawTables(spark, data_dir).page_views)
