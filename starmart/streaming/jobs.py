"""Streaming jobs that process all available data in a directory of raw tables, then stop.

Each job returns the table that its stream maintains. A rerun with the same ``warehouse`` resumes
from the checkpoint; without a warehouse, the job starts from scratch in a sandbox.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.bronze import ARRIVAL_PARTITIONS
from starmart.plans.extracts import prepare_warehouse
from starmart.plans.gold import OBSERVED_ENGAGEMENT
from starmart.plans.silver import ARTICLES, USERS
from starmart.sources.raw import RawTables
from starmart.storage.warehouse import Warehouse
from starmart.streaming import live, loads
from starmart.streaming.backfill import backfill
from starmart.streaming.feeds import Feed


def stream_landing_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest user CSV files as they land and return the ledger of per-file row counts."""
    warehouse = warehouse or Warehouse.sandbox(spark)
    loads.load_user_files(
        _build_feed(spark, data_dir, "landing_files"), warehouse
    ).awaitTermination()
    ledger = warehouse.bronze.partitioned_table(
        loads.FILE_LEDGER, loads.BATCH_PARTITIONS
    )
    return ledger.read().drop("batch_id")


def stream_bronze_views(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the page view stream into bronze, writing each view exactly once."""
    warehouse = warehouse or Warehouse.sandbox(spark)
    loads.land_views(
        _build_feed(spark, data_dir, "page_views"), warehouse
    ).awaitTermination()
    return warehouse.bronze.partitioned_table(
        loads.STREAMED_VIEWS, ARRIVAL_PARTITIONS
    ).read()


def stream_dim_users(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert changes into the user dimension, handling out-of-order arrival."""
    warehouse = warehouse or Warehouse.sandbox(spark)
    loads.update_users(
        _build_feed(spark, data_dir, "raw_users"), warehouse
    ).awaitTermination()
    return warehouse.silver.read(USERS.name)


def stream_engagement_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the dimensions, then merge the view stream into the observed engagement fact."""
    warehouse = prepare_warehouse(RawTables(spark, data_dir), warehouse)
    loads.update_engagement(
        _build_feed(spark, data_dir, "page_views"), warehouse
    ).awaitTermination()
    return OBSERVED_ENGAGEMENT.read(warehouse.gold)


def stream_ad_kpis(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update each ad's daily totals and KPIs from the stream of reports and restatements."""
    warehouse = warehouse or Warehouse.sandbox(spark)
    loads.update_ad_kpis(
        _build_feed(spark, data_dir, "ad_reports"), warehouse
    ).awaitTermination()
    return warehouse.gold.read(loads.AD_DAY_KPIS)


def stream_hourly_engagement(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate views, read time and ad clicks by category and event-time hour."""
    raw = RawTables(spark, data_dir)
    warehouse = prepare_warehouse(raw, warehouse, [ARTICLES])
    backfill(live.update_hourly_engagement, raw.location("page_views"), warehouse)
    hourly_table = warehouse.gold.partitioned_table(
        live.HOURLY_ENGAGEMENT, live.MONTH_PARTITIONS
    )
    return hourly_table.read().select(*live.HOURLY_COLUMNS)


def stream_trending_articles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank the ten most viewed articles in a 24-hour window that slides every six hours."""
    warehouse = warehouse or Warehouse.sandbox(spark)
    views_location = RawTables(spark, data_dir).location("page_views")
    backfill(live.update_trending_articles, views_location, warehouse)
    rankings_table = warehouse.gold.partitioned_table(
        live.TRENDING_ARTICLES, live.MONTH_PARTITIONS
    )
    return rankings_table.read().drop("month")


def stream_device_sessions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sessionize the page view stream by device, including anonymous views."""
    warehouse = warehouse or Warehouse.sandbox(spark)
    views_location = RawTables(spark, data_dir).location("page_views")
    backfill(live.update_device_sessions, views_location, warehouse)
    sessions_table = warehouse.gold.partitioned_table(
        live.DEVICE_SESSIONS, live.SESSION_PARTITIONS
    )
    return sessions_table.read().drop("batch_id", "ended_on")


def _build_feed(spark: SparkSession, data_dir: str, table_name: str) -> Feed:
    return Feed(RawTables(spark, data_dir).location(table_name).path)
