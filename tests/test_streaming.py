"""Test stream recovery from a failure after a micro-batch is written but before Spark commits it.

Each stream reads the edge-case tables in several micro-batches and must match the batch result.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from starmart.plans import duckdb_sql as loads_sql
from starmart.plans.extracts import prepare_warehouse
from starmart.plans.gold import OBSERVED_ENGAGEMENT
from starmart.plans.silver import ARTICLES, USERS
from starmart.sources.raw import RawTables
from starmart.storage.files import Location
from starmart.storage.tables import ForeignTableError
from starmart.storage.warehouse import Warehouse
from starmart.streaming import duckdb_sql, jobs, live, loads
from starmart.streaming.backfill import backfill
from starmart.streaming.feeds import Feed
from tests.support import Stopped, assert_matches_sql, assert_rows, write_raw_table

MIDNIGHT = datetime(2025, 1, 2)

# Batch IDs written so far for each warehouse registered for a one-time injected failure.
WRITTEN_BATCH_IDS: dict[Warehouse, list[int]] = {}


@pytest.fixture(scope="module", autouse=True)
def stop_after_the_second_batch():
    original_start = Feed.start

    def start_with_injected_failure(feed, name, df, write_batch, warehouse, **kwargs):
        def write_and_fail_once(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if warehouse in WRITTEN_BATCH_IDS:
                WRITTEN_BATCH_IDS[warehouse].append(batch_id)
                if WRITTEN_BATCH_IDS[warehouse] == [0, 1]:
                    raise Stopped

        return original_start(feed, name, df, write_and_fail_once, warehouse, **kwargs)

    with mock.patch.object(Feed, "start", start_with_injected_failure):
        yield


@pytest.fixture(scope="session")
def raw(spark, awkward_dir) -> RawTables:
    return RawTables(spark, awkward_dir)


def run_with_restart(run_stream, warehouse: Warehouse) -> None:
    WRITTEN_BATCH_IDS[warehouse] = []
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream()
    run_stream()
    assert WRITTEN_BATCH_IDS[warehouse] == [0, 1, 1, 2]


def run_file_by_file(
    job, table_name: str, raw: RawTables, warehouse: Warehouse
) -> None:
    feed = Feed(raw.location(table_name).path, batch_bytes=1)
    run_with_restart(lambda: job(feed, warehouse).awaitTermination(), warehouse)


def run_in_arrival_order(job, raw: RawTables, warehouse: Warehouse) -> None:
    view_log = raw.location("page_views")
    run_with_restart(
        lambda: backfill(job, view_log, warehouse, view_log.size() // 3 + 1), warehouse
    )


@pytest.mark.side_by_side
def test_user_files(raw, warehouse):
    run_file_by_file(loads.load_user_files, "landing_files", raw, warehouse)
    status_sql = f"FROM ({loads_sql.PARSED_USER_FILES}) WHERE status"
    expected_sql = {
        loads.FILE_LEDGER: duckdb_sql.FILE_LEDGER,
        loads.STREAMED_USERS: f"SELECT * EXCLUDE (status, raw_line) {status_sql} = 'ok'",
        loads.STREAMED_USERS_QUARANTINE: f"SELECT path, line_no, status, raw_line {status_sql} <> 'ok'",
    }
    for table_name, sql in expected_sql.items():
        assert_matches_sql(
            warehouse.bronze.read(table_name).drop("batch_id"), sql, raw.folder
        )


def test_redelivered_file_is_loaded_only_once(warehouse, tmp_path):
    file_row = ("monday/dim_users.csv", MIDNIGHT, "user_id\n1\n1\nx")
    for delivery in ("first", "second"):
        write_raw_table(
            "landing_files", [file_row, file_row], tmp_path / f"{delivery}.parquet"
        )
        loads.load_user_files(Feed(str(tmp_path)), warehouse).awaitTermination()
    assert_rows(warehouse.bronze.read(loads.FILE_LEDGER), [(*file_row[:2], 2, 1, 1, 0)])
    assert warehouse.bronze.read(loads.STREAMED_USERS).count() == 2


@pytest.mark.side_by_side
def test_bronze_views(raw, warehouse):
    run_file_by_file(loads.land_views, "page_views", raw, warehouse)
    views_df = warehouse.bronze.read(loads.STREAMED_VIEWS)
    assert_matches_sql(views_df, duckdb_sql.LANDED_VIEWS, raw.folder)


def test_running_stream_ingests_new_files(warehouse, tmp_path):
    feed_dir = tmp_path / "feed"
    staging_file = tmp_path / "being_written.parquet"
    feed_dir.mkdir()
    query = loads.update_ad_kpis(
        Feed(str(feed_dir), every="100 milliseconds"), warehouse
    )
    try:
        for report_id, clicks in ((1, 10), (2, 30)):
            report = (report_id, 1, 1, MIDNIGHT.date(), 100, clicks, 3.0, 4.0, MIDNIGHT)
            write_raw_table("ad_reports", [report], staging_file)
            staging_file.rename(feed_dir / f"{report_id}.parquet")
            query.processAllAvailable()
            kpis_df = warehouse.gold.read(loads.AD_DAY_KPIS)
            assert_rows(kpis_df.select("reports", "calc_ctr"), [(1, clicks / 100)])
    finally:
        query.stop()


def test_view_stream_compacts_small_files(warehouse, tmp_path):
    for view_id in range(4):
        view = {"view_id": view_id, "received_at": MIDNIGHT}
        write_raw_table("page_views", [view], tmp_path / f"{view_id}.parquet")
    feed = Feed(str(tmp_path), batch_bytes=1)
    loads.land_views(feed, warehouse, compact_every=4).awaitTermination()
    views_df = warehouse.bronze.read(loads.STREAMED_VIEWS)
    assert_rows(views_df.groupBy("_metadata.file_path").count().select("count"), [(4,)])


@pytest.mark.side_by_side
def test_user_dimension(raw, warehouse):
    run_file_by_file(loads.update_users, "raw_users", raw, warehouse)
    users_df = warehouse.silver.read(USERS.name)
    expected_sql = (
        f"SELECT * EXCLUDE ({USERS.surrogate_key}) FROM ({loads_sql.USER_DIMENSION})"
    )
    assert_matches_sql(users_df.drop(USERS.surrogate_key), expected_sql, raw.folder)
    surrogate_keys = sorted(row[USERS.surrogate_key] for row in users_df.collect())
    assert surrogate_keys == list(range(1, len(surrogate_keys) + 1))


@pytest.mark.side_by_side
def test_rerun_without_new_data_is_idempotent(spark, data_dir, warehouse):
    for _ in range(2):
        users_df = jobs.stream_dim_users(spark, data_dir, warehouse)
        assert_matches_sql(users_df, loads_sql.USER_DIMENSION, data_dir)


@pytest.mark.side_by_side
def test_engagement_fact(raw, warehouse):
    prepare_warehouse(raw, warehouse)
    run_file_by_file(loads.update_engagement, "page_views", raw, warehouse)
    engagement_df = OBSERVED_ENGAGEMENT.read(warehouse.gold)
    assert_matches_sql(engagement_df, loads_sql.OBSERVED_ENGAGEMENT, raw.folder)


@pytest.mark.side_by_side
def test_ad_kpis(raw, warehouse):
    run_file_by_file(loads.update_ad_kpis, "ad_reports", raw, warehouse)
    assert_matches_sql(
        warehouse.gold.read(loads.AD_DAY_KPIS), duckdb_sql.AD_DAY_KPIS, raw.folder
    )


@pytest.mark.side_by_side
def test_hourly_engagement(raw, warehouse):
    prepare_warehouse(raw, warehouse, [ARTICLES])
    run_in_arrival_order(live.update_hourly_engagement, raw, warehouse)
    hourly_df = warehouse.gold.read(live.HOURLY_ENGAGEMENT).select(*live.HOURLY_COLUMNS)
    assert_matches_sql(hourly_df, duckdb_sql.HOURLY_ENGAGEMENT, raw.folder)
    quarantined_df = warehouse.silver.read(live.UNTIMELY_VIEWS).drop("batch_id")
    assert_matches_sql(quarantined_df, duckdb_sql.UNTIMELY_VIEWS, raw.folder)


@pytest.mark.side_by_side
def test_trending_articles(raw, warehouse):
    run_in_arrival_order(live.update_trending_articles, raw, warehouse)
    rankings_df = warehouse.gold.read(live.TRENDING_ARTICLES).drop("month")
    assert_matches_sql(rankings_df, duckdb_sql.TRENDING_ARTICLES, raw.folder)


@pytest.mark.side_by_side
def test_device_sessions(raw, warehouse):
    run_in_arrival_order(live.update_device_sessions, raw, warehouse)
    sessions_df = warehouse.gold.read(live.DEVICE_SESSIONS).drop("batch_id", "ended_on")
    assert_matches_sql(sessions_df, duckdb_sql.DEVICE_SESSIONS, raw.folder)


@pytest.mark.side_by_side
@pytest.mark.parametrize("table", [live.HOURLY_ENGAGEMENT, live.TRENDING_ARTICLES])
def test_batch_does_not_rewrite_earlier_month_partitions(
    raw, warehouse, tmp_path_factory, table
):
    prepare_warehouse(raw, warehouse, [ARTICLES])
    feed_dir = tmp_path_factory.mktemp(table)
    files_after_batch = []
    for view_id, event_ts in enumerate([datetime(2025, 1, 15), datetime(2025, 2, 15)]):
        view = {
            "view_id": view_id,
            "article_id": 1,
            "event_timestamp": event_ts,
            "received_at": event_ts,
        }
        write_raw_table("page_views", [view], feed_dir / f"{view_id}.parquet")
        getattr(live, f"update_{table}")(
            Feed(str(feed_dir)), warehouse
        ).awaitTermination()
        warehouse.spark.catalog.refreshTable(warehouse.gold.table(table).name)
        files_after_batch.append(set(warehouse.gold.read(table).inputFiles()))
    assert set() < files_after_batch[0] < files_after_batch[1]


def test_existing_unpartitioned_rankings_are_not_overwritten(spark, warehouse):
    unpartitioned_table = warehouse.gold.table(live.TRENDING_ARTICLES)
    unpartitioned_table.replace(spark.range(3))
    spark.sql(f"DROP TABLE {unpartitioned_table.name}")
    partitioned_table = warehouse.gold.partitioned_table(
        live.TRENDING_ARTICLES, live.MONTH_PARTITIONS
    )
    with pytest.raises(ForeignTableError, match="unpartitioned"):
        partitioned_table.replace(
            spark.sql("SELECT 1 AS id, DATE '2025-01-01' AS month")
        )
    assert unpartitioned_table.read().count() == 3


def test_view_at_max_lateness_merges_sessions_across_midnight(warehouse, tmp_path):
    def make_view(view_id: int, offset_minutes: int, received_at: datetime) -> dict:
        event_ts = MIDNIGHT + timedelta(minutes=offset_minutes)
        return {
            "view_id": view_id,
            "device_id": 1,
            "event_timestamp": event_ts,
            "received_at": received_at,
        }

    next_day = MIDNIGHT + timedelta(days=1)
    future_view = make_view(3, 24 * 60 + 5, next_day)
    batches = [
        [
            make_view(1, -30, MIDNIGHT),
            make_view(2, 30, MIDNIGHT + timedelta(hours=1)),
            future_view,
        ],
        [future_view],
        [make_view(4, 0, next_day)],
    ]
    for batch_index, views in enumerate(batches):
        write_raw_table("page_views", views, tmp_path / f"{batch_index}.parquet")
        live.update_device_sessions(Feed(str(tmp_path)), warehouse).awaitTermination()

    sessions_df = warehouse.gold.read(live.DEVICE_SESSIONS).select(
        "started_at", "views"
    )
    assert_rows(
        sessions_df,
        [(datetime(2025, 1, 1, 23, 30), 3), (future_view["event_timestamp"], 1)],
    )


def test_live_feed_resumes_after_backfill(spark, warehouse, tmp_path):
    def make_view(view_id: int) -> dict:
        event_ts = MIDNIGHT + timedelta(minutes=view_id)
        return {
            "view_id": view_id,
            "device_id": 1,
            "event_timestamp": event_ts,
            "received_at": event_ts,
        }

    write_raw_table(
        "page_views", [make_view(1), make_view(2)], tmp_path / "log.parquet"
    )
    write_raw_table(
        "page_views", [make_view(2), make_view(3)], tmp_path / "feed" / "new.parquet"
    )
    backfill(
        live.update_device_sessions,
        Location(spark, str(tmp_path / "log.parquet")),
        warehouse,
    )
    live.update_device_sessions(
        Feed(str(tmp_path / "feed")), warehouse
    ).awaitTermination()
    assert_rows(warehouse.gold.read(live.DEVICE_SESSIONS).select("views"), [(3,)])


def test_stream_fails_to_restart_when_checkpoint_is_missing(spark, warehouse, tmp_path):
    warehouse.gold.store(live.HOURLY_ENGAGEMENT, spark.range(1).toDF("batch_id"))
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        live.update_hourly_engagement(Feed(str(tmp_path)), warehouse)
