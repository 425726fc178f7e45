"""Warehouse load jobs that run against a directory of raw tables.

Jobs that write tables take a ``warehouse`` and default to a new sandbox when none is given. The
returned DataFrame is read from the written tables.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    array_position,
    col,
    collect_set,
    isnotnull,
    lit,
    size,
    transform,
)

from starmart.functions.draws import DEFAULT_SEED
from starmart.functions.keys import hash_key
from starmart.functions.times import timestamp_literal
from starmart.operators.clustering import Z_VALUE, ZOrder
from starmart.operators.current import VERSION_ORDER
from starmart.operators.dedup import has_key, latest_by_key
from starmart.operators.stacking import union_by_name
from starmart.plans import bronze, controls, gold, logs, silver
from starmart.plans.extracts import PANEL_EXTRACTS, get_load_numbers, prepare_warehouse
from starmart.plans.gold import AD_PERFORMANCE, ENGAGEMENT, SYNTHETIC_FACTS, Fact
from starmart.plans.runs import GoldRun, load_article_changes, resume_gold
from starmart.plans.silver import ADS, ARTICLES, AUTHORS, DIMENSIONS, USERS, Dimension
from starmart.session import run_concurrently, get_shuffle_partitions
from starmart.sources import csv_text, json_text
from starmart.sources.archive import USERS_FILE, filter_files_by_name, build_manifest
from starmart.sources.raw import RawTables
from starmart.storage import upserts
from starmart.storage.layout import estimate_lookup_cost
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Warehouse

# A fixed default makes the jobs reproducible; scheduled loads pass their own timestamp.
AS_OF = datetime(2025, 5, 1)
BACKFILL_BEFORE = datetime(2025, 3, 1)
RUN_INTERVAL = timedelta(days=1)
# Four ranges per key. Fewer files allow too little data skipping for a meaningful comparison.
MIN_CLUSTERED_FILES = 16


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archived batch's files with their target table or the reason they cannot load."""
    return build_manifest(RawTables(spark, data_dir).landing_files)


def scan_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the archived user CSV files into bronze, quarantining malformed lines."""
    warehouse = warehouse or Warehouse.sandbox(spark)
    archive = RawTables(spark, data_dir).landing_files
    loaded, rejected = bronze.load_user_files(archive, warehouse.bronze)
    records = union_by_name([loaded.withColumn("status", lit(csv_text.OK)), rejected])
    return records.select(
        "path", "line_no", "status", *csv_text.USER_COLUMNS, "raw_line"
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each archived user CSV file, flagging IDs that inference would alter."""
    return csv_text.infer_types(
        filter_files_by_name(RawTables(spark, data_dir).landing_files, USERS_FILE)
    )


def scan_json(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the archived article JSON files into bronze, quarantining corrupt files."""
    warehouse = warehouse or Warehouse.sandbox(spark)
    archive = RawTables(spark, data_dir).landing_files
    loaded, corrupt = bronze.load_article_files(archive, warehouse.bronze)
    records = union_by_name([loaded.withColumn("status", lit(json_text.OK)), corrupt])
    return records.select("path", "record_no", "status", *json_text.ARTICLE_FIELDS)


def ingest_parquet(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the bronze view log, partitioned by arrival date, and summarize each partition."""
    warehouse = warehouse or Warehouse.sandbox(spark)
    log = RawTables(spark, data_dir).location("page_views")
    return bronze.summarize_arrivals_by_date(
        bronze.ingest_log(log.path, warehouse.bronze).read()
    )


def ingest_append(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the user batches to bronze in order and summarize table growth per load."""
    table = (warehouse or Warehouse.sandbox(spark)).bronze.table("user_deliveries")
    users = RawTables(spark, data_dir).users
    for load_no in get_load_numbers(users):
        table.append(users.where(col("load_no") == load_no))
    return bronze.summarize_growth_by_load(table.read() if table.exists() else users)


def dim_users(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the user dimension: the latest row per user, with hash and surrogate keys."""
    return _build_dimension(USERS, RawTables(spark, data_dir), warehouse)


def dim_authors(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the author dimension: the latest row per author, with hash and surrogate keys."""
    return _build_dimension(AUTHORS, RawTables(spark, data_dir), warehouse)


def dim_ads(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the ad dimension: the latest row per ad, with hash and surrogate keys."""
    return _build_dimension(ADS, RawTables(spark, data_dir), warehouse)


def dim_articles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the article dimension: latest row per article/author, with hash and surrogate keys."""
    return _build_dimension(ARTICLES, RawTables(spark, data_dir), warehouse)


def load_silver(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh all four dimensions and return the bronze row count for each member."""
    warehouse = prepare_warehouse(RawTables(spark, data_dir), warehouse)
    return union_by_name(
        silver.count_bronze_rows_per_member(
            dimension, warehouse.bronze, warehouse.silver
        )
        for dimension in DIMENSIONS
    )


def dim_articles_updated(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build an article dimension by upserting the initial extract, then each batch of changes."""
    layer = (warehouse or Warehouse.sandbox(spark)).silver
    raw = RawTables(spark, data_dir)
    dimension = replace(ARTICLES, name="dim_articles_updated")
    silver.merge_dimension(raw.articles, dimension, layer)
    for load_no in get_load_numbers(raw.article_updates):
        batch = raw.article_updates.where(col("load_no") == load_no).drop("load_no")
        silver.merge_dimension(batch, dimension, layer)
    return layer.read(dimension.name)


def surrogate_key(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload the user dimension after each batch and return its keys, stable across reloads."""
    layer = (warehouse or Warehouse.sandbox(spark)).silver
    users = RawTables(spark, data_dir).users
    for load_no in get_load_numbers(users)[:-1]:
        silver.replace_dimension(users.where(col("load_no") <= load_no), USERS, layer)
    silver.replace_dimension(users, USERS, layer)

    first_loads = users.groupBy("user_id").agg(F.min("load_no").alias("first_load_no"))
    first_loads = first_loads.select(
        hash_key("user_id").alias(USERS.hash_key), "first_load_no"
    )
    members = layer.read(USERS.name).join(first_loads, USERS.hash_key)
    return members.select(
        "user_id", USERS.hash_key, USERS.surrogate_key, "first_load_no"
    )


def surrogate_key_after_deletes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload users from each full snapshot and list every key ever assigned, with its history."""
    layer = (warehouse or Warehouse.sandbox(spark)).silver
    snapshots = RawTables(spark, data_dir).user_snapshots
    load_numbers = get_load_numbers(snapshots)
    for snapshot in [snapshots.where(col("load_no") == n) for n in load_numbers] or [
        snapshots
    ]:
        silver.replace_dimension(snapshot, USERS, layer)

    user_loads = col("loads")
    all_loads = lit(load_numbers).cast("array<int>")
    positions = transform(
        user_loads, lambda load_no: array_position(all_loads, load_no)
    )
    active_periods = size(
        array_except(positions, transform(positions, lambda pos: pos + 1))
    )
    load_history = snapshots.groupBy("user_id").agg(
        collect_set("load_no").alias("loads")
    )
    current = layer.read(USERS.name).select(
        USERS.hash_key, "location", lit(True).alias("held")
    )
    return (
        load_history.withColumn(USERS.hash_key, hash_key("user_id"))
        .join(silver.read_assigned_keys(USERS, layer), USERS.hash_key)
        .join(current, USERS.hash_key, "left")
        .select(
            "user_id",
            USERS.hash_key,
            USERS.surrogate_key,
            array_min(user_loads).alias("first_load_no"),
            array_max(user_loads).alias("last_load_no"),
            (active_periods - 1).alias("times_returned"),
            isnotnull("held").alias("is_current"),
            "location",
        )
    )


def upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert article changes into the unkeyed extract, recording the merge action for each row."""
    table = (warehouse or Warehouse.sandbox(spark)).bronze.table("merged_articles")
    raw = RawTables(spark, data_dir)
    table.replace(raw.articles)

    key = ["article_id"]
    updates = raw.article_updates.drop("load_no")
    latest = latest_by_key(updates.where(has_key(key)), key, VERSION_ORDER)
    upserts.upsert(
        table, latest.union(updates.where(~has_key(key))), key, action_column="action"
    )
    return table.read()


def fact_article_engagement(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross join panel users with all articles and about half the ads, adding seeded measures."""
    warehouse = _prepare_panel_warehouse(RawTables(spark, data_dir), warehouse)
    return gold.build_synthetic_fact(ENGAGEMENT, warehouse.silver, as_of, seed)


def fact_ad_performance(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross join ads with authored articles, adding seeded measures, KPIs and masked names."""
    raw = RawTables(spark, data_dir)
    warehouse = prepare_warehouse(raw, warehouse, (ADS, ARTICLES, AUTHORS))
    return gold.build_synthetic_fact(AD_PERFORMANCE, warehouse.silver, as_of, seed)


def publish_gold(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish both synthetic facts and return control totals by advertiser and author."""
    warehouse = _prepare_panel_warehouse(RawTables(spark, data_dir), warehouse)
    GoldRun.start(warehouse, as_of, seed).finish()
    return controls.compute_totals_by_name(warehouse.gold)


def republish_ad_performance(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish the ad fact, then merge the next day's incremental run for changed articles."""
    return _republish_fact(AD_PERFORMANCE, RawTables(spark, data_dir), warehouse, as_of)


def republish_article_engagement(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish engagement, then merge in the next day's run; reassigned rows change partition."""
    return _republish_fact(ENGAGEMENT, RawTables(spark, data_dir), warehouse, as_of)


def resume_gold_after_stop(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Simulate a run interrupted between its two facts, resume it, and return totals per stage."""
    raw = RawTables(spark, data_dir)
    warehouse = _prepare_panel_warehouse(raw, warehouse)
    next_run = as_of + RUN_INTERVAL

    def snapshot_totals(stage: str) -> DataFrame:
        totals = controls.compute_refresh_totals(warehouse.gold, next_run.date())
        return materialize(totals.select(lit(stage).alias("stage"), "*"))

    GoldRun.start(warehouse, as_of).finish()
    published = snapshot_totals("published")

    changed_table = load_article_changes(
        raw.article_updates.drop("load_no"), warehouse.silver
    )
    GoldRun.start(warehouse, next_run, articles_table=changed_table).publish(ENGAGEMENT)
    stopped = snapshot_totals("stopped")

    resume_gold(warehouse)
    return union_by_name([published, stopped, snapshot_totals("resumed")])


def zorder_cluster(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Z-order both facts by their surrogate keys and return the data file containing each row."""
    warehouse = _prepare_panel_warehouse(RawTables(spark, data_dir), warehouse)

    def cluster_fact(fact: Fact) -> DataFrame:
        z_order = ZOrder(*fact.clustered_by)
        fact_df = gold.build_synthetic_fact(
            fact, warehouse.silver, as_of, layout=z_order.arrange
        )
        stored = warehouse.gold.store(_without_partitioning(fact).name, fact_df)
        first_key, second_key = fact.clustered_by
        return z_order.with_value(stored).select(
            lit(fact.name).alias("table_name"),
            col(fact.hash_key).alias("hash_key"),
            col(first_key).alias("first_key"),
            col(second_key).alias("second_key"),
            Z_VALUE,
            col("_metadata.file_path").alias("file_name"),
        )

    return union_by_name(run_concurrently(spark, cluster_fact, SYNTHETIC_FACTS))


def clustering_benefit(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Estimate the fraction of the ad fact scanned per key lookup, before and after clustering."""
    raw = RawTables(spark, data_dir)
    warehouse = prepare_warehouse(raw, warehouse, (ADS, ARTICLES, AUTHORS))
    fact = _without_partitioning(AD_PERFORMANCE)
    warehouse.gold.store(
        fact.name, gold.build_synthetic_fact(AD_PERFORMANCE, warehouse.silver, as_of)
    )

    def estimate_costs(layout: str) -> DataFrame:
        return union_by_name(
            estimate_lookup_cost(warehouse.gold.read(fact.name), key).select(
                lit(layout).alias("layout"), lit(key).alias("key_name"), "*"
            )
            for key in fact.clustered_by
        )

    baseline = materialize(estimate_costs("as_loaded"))
    gold.cluster(
        fact,
        warehouse.gold,
        files=max(get_shuffle_partitions(spark), MIN_CLUSTERED_FILES),
    )
    return union_by_name([baseline, estimate_costs("clustered")])


def observed_engagement_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the engagement fact from logged page views."""
    raw = RawTables(spark, data_dir)
    warehouse = prepare_warehouse(raw, warehouse)
    gold.publish_observed_engagement(raw.page_views, warehouse)
    return gold.OBSERVED_ENGAGEMENT.read(warehouse.gold)


def observed_ad_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the daily ad fact from the ad server's reports."""
    raw = RawTables(spark, data_dir)
    warehouse = prepare_warehouse(raw, warehouse, (ADS, ARTICLES, AUTHORS))
    gold.publish_observed_ad_performance(raw.ad_reports, warehouse)
    return gold.OBSERVED_AD_PERFORMANCE.read(warehouse.gold)


def logs_to_gold(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    backfill_before: datetime = BACKFILL_BEFORE,
) -> DataFrame:
    """Validate and load recent logs into both facts, backfill older ones, and total each layer."""
    raw = RawTables(spark, data_dir)
    warehouse = prepare_warehouse(raw, warehouse)
    for is_recent in (True, False):
        views = raw.page_views.where(
            (col("received_at") >= timestamp_literal(backfill_before)) == is_recent
        )
        in_batch = (
            col("reported_at") >= timestamp_literal(backfill_before)
        ) == is_recent
        logs.load_logs(views, raw.ad_reports.where(in_batch), warehouse)
    return controls.compute_log_totals(warehouse)


def _build_dimension(
    dimension: Dimension, raw: RawTables, warehouse: Warehouse | None
) -> DataFrame:
    return prepare_warehouse(raw, warehouse, [dimension]).silver.read(dimension.name)


def _prepare_panel_warehouse(raw: RawTables, warehouse: Warehouse | None) -> Warehouse:
    return prepare_warehouse(raw, warehouse, extracts=PANEL_EXTRACTS)


def _without_partitioning(fact: Fact) -> Fact:
    """Return an unpartitioned variant of the fact, so key lookups need not scan every partition."""
    return replace(fact, name=f"{fact.name}_clustered", partitioned_by={})


def _republish_fact(
    fact: Fact, raw: RawTables, warehouse: Warehouse | None, as_of: datetime
) -> DataFrame:
    warehouse = _prepare_panel_warehouse(raw, warehouse)
    GoldRun.start(warehouse, as_of, facts=[fact]).finish()
    changed_table = load_article_changes(
        raw.article_updates.drop("load_no"), warehouse.silver
    )
    GoldRun.start(
        warehouse, as_of + RUN_INTERVAL, articles_table=changed_table, facts=[fact]
    ).finish()
    return fact.read(warehouse.gold)
