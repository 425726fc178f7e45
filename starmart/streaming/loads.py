"""Streaming versions of the warehouse loads. Their results do not depend on arrival order.

Duplicates and corrections can arrive weeks late, beyond any practical watermark. These streams are
therefore stateless: each micro-batch is compared against its target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.measures import delivery_totals
from starmart.maintenance.restatement import DAY_PARTITIONS, upsert_reports
from starmart.operators.dedup import has_key, latest_by_key
from starmart.operators.enrich import add_exact_kpis
from starmart.operators.joins import join_many_to_one
from starmart.plans import bronze
from starmart.plans.facts import VIEW_COLUMNS
from starmart.plans.gold import publish_observed_engagement
from starmart.plans.silver import USERS, merge_dimension
from starmart.sources import csv_text
from starmart.sources.archive import USERS_FILE, filter_files_by_name
from starmart.storage.layout import compact
from starmart.storage.scratch import workspace
from starmart.storage.tables import PartitionedTable
from starmart.storage.upserts import upsert_unique
from starmart.storage.warehouse import Warehouse
from starmart.streaming.feeds import Feed, require_checkpoint, scale_shuffle_partitions

STREAMED_USERS = "streamed_users"
STREAMED_USERS_QUARANTINE = "streamed_users_quarantine"
FILE_LEDGER = "streamed_user_files"
STREAMED_VIEWS = "streamed_page_views"
LATEST_REPORTS = "standing_ad_reports"
AD_DAY_KPIS = "ad_day_kpis"

BATCH_PARTITIONS = {"batch_id": "bigint"}
AD_DAY_KEYS = ("ad_id", "event_date")


def load_user_files(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Ingest user CSV files as they land, once per path, and record row counts in a ledger."""
    users_table, quarantine_table, ledger = (
        warehouse.bronze.partitioned_table(name, BATCH_PARTITIONS)
        for name in (STREAMED_USERS, STREAMED_USERS_QUARANTINE, FILE_LEDGER)
    )
    require_checkpoint(STREAMED_USERS, warehouse, ledger)

    def write_batch(files: DataFrame, batch_id: int) -> None:
        with workspace(warehouse.spark) as scratch:
            # Check for duplicates on paths alone, which usually avoids shuffling file contents.
            paths = files.select("path")
            if not paths.groupBy("path").count().where("count > 1").isEmpty():
                files = latest_by_key(files, ["path"])
            if ledger.exists():
                loaded_paths = (
                    ledger.read().where(col("batch_id") < batch_id).select("path")
                )
                duplicate_paths = scratch.keep(
                    loaded_paths.join(paths, "path", "left_semi")
                )
                files = join_many_to_one(files, duplicate_paths, "path", "left_anti")
            records = scratch.keep(csv_text.parse_records(files))
            append_batch(
                users_table, bronze.filter_valid_user_records(records), batch_id
            )
            append_batch(
                quarantine_table, bronze.filter_rejected_user_lines(records), batch_id
            )
            append_batch(ledger, _build_ledger_entries(files, records), batch_id)

    files = filter_files_by_name(
        feed.read(warehouse.spark, "landing_files"), USERS_FILE
    )
    return feed.start(STREAMED_USERS, files, write_batch, warehouse)


def land_views(
    feed: Feed, warehouse: Warehouse, compact_every: int = 50
) -> StreamingQuery:
    """Append each view to bronze exactly once, however late its duplicates arrive.

    A duplicate has the same arrival time as the original, so deduplication reads IDs only from the
    batch's date partitions. As the table's only writer, the stream also compacts its small files
    every ``compact_every`` batches.
    """
    table = warehouse.bronze.partitioned_table(
        STREAMED_VIEWS, bronze.ARRIVAL_PARTITIONS
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        views = batch.distinct()
        if table.exists():
            existing = table.read_for_update().where(table.partitions_of(batch))
            views = views.join(existing.select("view_id"), "view_id", "left_anti")
        table.append(views)
        if (batch_id + 1) % compact_every == 0:
            compact(table)

    views = bronze.with_received_date(feed.read(warehouse.spark, "page_views"))
    return feed.start(STREAMED_VIEWS, views, write_batch, warehouse)


def update_users(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Upsert each user's latest version into the user dimension. Surrogate keys never change."""

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        merge_dimension(changes, USERS, warehouse.silver, only_newer=True)

    changes = feed.at_once().read(warehouse.spark, "raw_users")
    return feed.start(USERS.name, changes, write_batch, warehouse)


def update_engagement(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Enrich views from the stored dimensions and merge them into the observed engagement fact."""

    def write_batch(views: DataFrame, batch_id: int) -> None:
        with scale_shuffle_partitions(views):
            publish_observed_engagement(views, warehouse)

    # Spark does not prune columns inside a micro-batch, so every pass would read unused ones too.
    views = feed.at_once().read(warehouse.spark, "page_views").select(*VIEW_COLUMNS)
    return feed.start("observed_engagement", views, write_batch, warehouse)


def update_ad_kpis(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Update each ad's daily totals and KPIs, accounting for restatements.

    A restatement replaces earlier values, so it cannot be added to a running total. Instead, the
    latest reports are partitioned by day, and the days affected by a batch are re-aggregated.
    """
    reports_table = warehouse.silver.partitioned_table(LATEST_REPORTS, DAY_PARTITIONS)

    def write_batch(reports: DataFrame, batch_id: int) -> None:
        upsert_reports(reports, reports_table)
        by_ad_day = (
            reports_table.read()
            .where(reports_table.partitions_of(reports))
            .groupBy(*AD_DAY_KEYS)
        )
        totals = by_ad_day.agg(count("*").alias("reports"), *delivery_totals())
        upsert_unique(
            warehouse.gold.table(AD_DAY_KPIS), add_exact_kpis(totals), AD_DAY_KEYS
        )

    reports = feed.read(warehouse.spark, "ad_reports").where(has_key(AD_DAY_KEYS))
    return feed.start(AD_DAY_KPIS, reports, write_batch, warehouse)


def append_batch(table: PartitionedTable, df: DataFrame, batch_id: int) -> None:
    """Write rows to the batch's own partition. A replay overwrites it, so this is idempotent."""
    table.replace_partitions(df.withColumn("batch_id", lit(batch_id).cast("bigint")))


def _build_ledger_entries(files: DataFrame, records: DataFrame) -> DataFrame:
    is_valid = col("status") == csv_text.OK
    counts = records.groupBy("path").agg(
        count_if(is_valid).alias("loaded_rows"),
        count_if(~is_valid).alias("rejected_rows"),
        count_distinct("user_id").alias("distinct_users"),
    )
    return files.select("path", "landed_at").join(counts, "path", "left").fillna(0)
