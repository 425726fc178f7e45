"""Incremental, late and failed loads keep the latest data; merges rewrite only affected files."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from starmart.maintenance import jobs as maintenance
from starmart.operators.dedup import KeyViolationError
from starmart.plans import gold, logs, runs
from starmart.plans.gold import OBSERVED_AD_PERFORMANCE, OBSERVED_ENGAGEMENT
from starmart.plans.silver import ADS, USERS
from starmart.sources.raw import SCHEMAS
from starmart.storage.files import Location
from starmart.storage.upserts import upsert_unique
from starmart.storage.warehouse import Warehouse
from starmart.streaming.backfill import backfill
from tests.support import (
    SMALL_DELIVERY,
    assert_rows,
    make_df,
    local_path,
    write_files,
    write_raw_table,
)

pytestmark = pytest.mark.side_by_side

MONDAY = datetime(2025, 5, 5)
TUESDAY = datetime(2025, 5, 6)
SCHEMA = "k int, v string, p string"


def load_delivery(warehouse: Warehouse, files: dict[str, str], **options) -> None:
    landing_dir = local_path(warehouse.root.new_folder("landing"))
    write_files(landing_dir, files)
    runs.load_warehouse(str(landing_dir), warehouse, MONDAY, facts=(), **options)


def make_ad_report(report_id: int, reported_at: datetime, impression: int) -> tuple:
    return report_id, 1, 1, date(2025, 5, 4), impression, 0, 1.0, 1.0, reported_at


def test_incremental_load_preserves_existing_dimension_members(warehouse):
    header = "user_id,location,updated_at\n"
    load_delivery(
        warehouse,
        {**SMALL_DELIVERY, "dim_users.csv": header + "1,Ayr,5\n2,Bury,5\n3,Cork,5\n"},
    )
    keys = dict(
        warehouse.silver.read(USERS.name)
        .select("user_id", USERS.surrogate_key)
        .collect()
    )
    changes = {"dim_users.txt": header + "1,Newer,6\n2,Older,4\n4,Added,1\n"}
    load_delivery(
        warehouse,
        changes,
        file_format="csv",
        bronze_mode="append",
        silver_mode="merge_newer",
    )
    assert_rows(
        warehouse.silver.read(USERS.name).select("location", USERS.surrogate_key),
        [("Newer", keys[1]), ("Bury", keys[2]), ("Cork", keys[3]), ("Added", 4)],
    )
    assert warehouse.bronze.read(USERS.name).count() == 6

    warehouse.silver.table(ADS.name).append(warehouse.silver.read(ADS.name).limit(1))
    with pytest.raises(KeyViolationError):
        runs.GoldRun.start(warehouse).finish()


def test_view_inserts_rewrite_no_files_and_updates_only_affected_files(
    spark, warehouse
):
    def publish(*views: tuple[int, int, int]) -> set[str]:
        rows = [dict(zip(("view_id", "user_id", "article_id"), view)) for view in views]
        views = make_df(
            spark, "page_views", [{**row, "received_at": MONDAY} for row in rows]
        )
        gold.publish_observed_engagement(views, warehouse)
        return set(OBSERVED_ENGAGEMENT.read(warehouse.gold).inputFiles())

    load_delivery(warehouse, SMALL_DELIVERY)
    initial_files = publish((1, 1, 10_000), (2, 1, 20_000), (3, 1, 30_000))
    files_after_insert = publish((4, 2, 10_000))
    assert len(initial_files) == 3 and initial_files < files_after_insert
    assert len(files_after_insert - publish((5, 1, 20_000), (0, 1, 30_000))) == 1
    stored = OBSERVED_ENGAGEMENT.table(warehouse.gold).read()
    assert_rows(stored.select("view_id"), [(1,), (3,), (4,), (5,)])


def test_late_arriving_report_does_not_overwrite_its_restatement(spark, warehouse):
    load_delivery(warehouse, SMALL_DELIVERY)
    for row in (make_ad_report(2, TUESDAY, 200), make_ad_report(1, MONDAY, 100)):
        gold.publish_observed_ad_performance(
            make_df(spark, "ad_reports", [row]), warehouse
        )
    assert_rows(
        OBSERVED_AD_PERFORMANCE.read(warehouse.gold).select("impression"), [(200.0,)]
    )


def test_rejected_restatement_retracts_published_report(spark, warehouse):
    load_delivery(warehouse, SMALL_DELIVERY)
    tables = logs.get_log_tables(logs.REPORTS, warehouse).values()
    expected_counts = {
        make_ad_report(1, MONDAY, 9): [1, 1, 0, 1],
        make_ad_report(2, TUESDAY, -1): [2, 0, 1, 0],
    }
    for row, counts in expected_counts.items():
        logs.load_logs(
            make_df(spark, "page_views", []),
            make_df(spark, "ad_reports", [row]),
            warehouse,
        )
        assert [table.read().count() for table in tables] == counts


def test_redelivered_stale_article_does_not_revert_fact_attributes(spark, warehouse):
    article = {"article_id": 1, "category": "current", "updated_at": TUESDAY}
    tables = {
        "raw_articles": [article],
        "article_updates": [
            {**article, "category": "old", "updated_at": MONDAY, "load_no": 1}
        ],
        "page_views": [{"view_id": 1, "article_id": 1, "received_at": TUESDAY}],
    }
    raw_dir = local_path(warehouse.root / "raw")
    for name in SCHEMAS:
        write_raw_table(name, tables.get(name, []), raw_dir / f"{name}.parquet")
    refreshed = maintenance.refresh_fact_attributes(spark, str(raw_dir))
    assert_rows(refreshed.select("category"), [("current",)])


def test_latest_table_version_is_read_when_mtimes_are_equal(spark, warehouse):
    table = warehouse.gold.table("rows")
    for row_count in (1, 5):
        table.replace(spark.range(row_count))
    for file in local_path(table.folder).rglob("*"):
        os.utime(file, (0, 0))
    spark.sql(f"DROP TABLE {table.name}")
    assert table.read().count() == 5


def test_failed_overwrite_preserves_existing_data(spark, warehouse):
    table = warehouse.gold.partitioned_table("rows", {"p": "string"})
    df = make_df(spark, SCHEMA, [(1, "a", "x")])
    table.replace(df)
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("v", raise_error("v").cast("string")))
    assert_rows(table.read(), [(1, "a", "x")])


def test_existing_table_stays_managed_after_takeover(spark):
    layer = Warehouse.sandbox(spark, take_over=True).silver
    make_df(spark, SCHEMA, [(1, "a", "x"), (2, "b", "x")]).write.saveAsTable(
        layer.table("rows").name
    )
    table = layer.table("rows")
    table.append(make_df(spark, SCHEMA, [(3, "c", "x")]))
    upsert_unique(table, make_df(spark, SCHEMA, [(2, None, "y")]), ["k"])
    assert_rows(spark.table(table.name), [(1, "a", "x"), (2, None, "y"), (3, "c", "x")])
    assert spark.catalog.getTable(table.name).tableType == "MANAGED"


@pytest.mark.parametrize(
    "batch_sizes", [(None, None), (2000, 2000), (None, 2000), (2000, None)]
)
def test_repeated_backfills_process_growing_log_exactly_once(
    spark, warehouse, batch_sizes
):
    processed_rows = []

    def collect_views(feed, warehouse):
        views = feed.read(spark, "page_views").select("view_id")
        return feed.start(
            "noted", views, lambda df, _: processed_rows.extend(df.collect()), warehouse
        )

    log_dir = local_path(warehouse.root) / "a log"
    for part, batch_bytes in enumerate(batch_sizes):
        ids = range(20 * part, 20 * part + 20)
        views = [
            {"view_id": key, "received_at": MONDAY + timedelta(minutes=key)}
            for key in ids
        ]
        write_raw_table("page_views", views, log_dir / f"{part}.parquet")
        backfill(collect_views, Location(spark, str(log_dir)), warehouse, batch_bytes)
    assert sorted(processed_rows) == [(key,) for key in range(40)]


def test_backfill_splits_large_new_file_regardless_of_processed_file_sizes(
    spark, warehouse
):
    row_counts = []
    log_dir = local_path(warehouse.root) / "a log"

    def count_views(feed, warehouse):
        views = feed.read(spark, "page_views").select("view_id")
        return feed.start(
            "counted", views, lambda df, _: row_counts.append(df.count()), warehouse
        )

    views = [
        {"view_id": key, "received_at": MONDAY + timedelta(hours=key)}
        for key in range(3004)
    ]
    for part in range(4):
        write_raw_table("page_views", [views[part]], log_dir / f"{part}.parquet")
    backfill(count_views, Location(spark, str(log_dir)), warehouse)
    write_raw_table("page_views", views[4:], log_dir / "large.parquet")
    half_file_bytes = (log_dir / "large.parquet").stat().st_size // 2 + 1
    backfill(
        count_views,
        Location(spark, str(log_dir)),
        warehouse,
        batch_bytes=half_file_bytes,
    )
    assert sum(row_counts) == len(views)
    assert max(row_counts) < 2000
