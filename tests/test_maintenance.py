from __future__ import annotations

from datetime import date, datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest

from starmart.maintenance import fact_refresh, jobs, late_members, privacy, restatement
from starmart.plans.gold import ENGAGEMENT
from starmart.plans.runs import load_warehouse
from starmart.plans.silver import (
    ADS,
    ARTICLES,
    USERS,
    merge_dimension,
    replace_dimension,
)
from tests.support import (
    SMALL_DELIVERY,
    Stopped,
    assert_rows,
    make_df,
    local_path,
    write_files,
)

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 2, 1)


@pytest.fixture
def accounts(spark, warehouse):
    """Create user and page view tables where account 1 is closed and account 2 has reopened."""
    users = warehouse.bronze.table("users")
    views = warehouse.bronze.partitioned_table("views", {"ad_id": "bigint"})
    user_versions = [
        (1, "a", "active", EARLY, 1),
        (1, "a", "closed", LATE, 1),
        (2, "b", "closed", EARLY, 1),
        (2, "b", None, LATE, 1),
        (None, "c", "closed", LATE, 1),
    ]
    users.replace(make_df(spark, "raw_users", user_versions))
    views.replace(
        make_df(
            spark, "user_id bigint, ad_id bigint", [(1, 7), (1, 8), (2, 8), (None, 9)]
        )
    )
    return users, views


def assert_only_user_one_deleted(users, views) -> None:
    for table in (users, views):
        files = local_path(table.folder).rglob("*.parquet")
        ids_on_disk = [
            row["user_id"] for file in files for row in pq.read_table(file).to_pylist()
        ]
        assert set(ids_on_disk) == {2, None}
    assert users.read().count() == 3
    assert_rows(views.read(), [(2, 8), (None, 9)])


def test_erasure_removes_user_from_all_files_and_is_idempotent(accounts, warehouse):
    for _ in range(2):
        assert_rows(
            privacy.erase_closed_accounts(*accounts, warehouse.silver),
            [(1, LATE, 2, 2)],
        )
        assert_only_user_one_deleted(*accounts)


def test_erasure_interrupted_after_user_table_completes_on_retry(accounts, warehouse):
    users, views = accounts
    with mock.patch.object(views, "rewrite", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        privacy.erase_closed_accounts(users, views, warehouse.silver)
    assert not warehouse.silver.table(privacy.ERASURE_LOG_TABLE).exists()
    assert_rows(
        privacy.erase_closed_accounts(users, views, warehouse.silver), [(1, LATE, 2, 2)]
    )
    assert_only_user_one_deleted(users, views)


def test_incomplete_erasure_raises_and_is_not_logged(accounts, warehouse):
    users, views = accounts
    with mock.patch.object(views, "rewrite"), pytest.raises(
        privacy.IncompleteErasureError
    ):
        privacy.erase_closed_accounts(users, views, warehouse.silver)
    assert not warehouse.silver.table(privacy.ERASURE_LOG_TABLE).exists()


@pytest.mark.side_by_side
def test_export_files_exclude_pii_columns(spark, awkward_dir, warehouse):
    jobs.masked_engagement_export(spark, awkward_dir, warehouse)
    exported = pq.read_table(local_path(warehouse.root) / "exports" / "engagement")
    assert not {"user_id", "device_id", "referrer"} & set(exported.column_names)
    assert set(exported["advertiser"].to_pylist()) == {"*****"}


@pytest.mark.side_by_side
def test_restatement_rewrites_only_partitions_with_newer_reports(spark, warehouse):
    def make_report(
        report_id: int, day: int, revenue: float | None, reported_at: datetime
    ) -> tuple:
        return (report_id, 1, 1, date(2024, 12, day), 1, 1, 1.0, revenue, reported_at)

    def get_partition_files() -> dict[str, str]:
        return {
            file.parent.name: file.name
            for file in local_path(table.folder).rglob("*.parquet")
        }

    table = warehouse.silver.partitioned_table("days", restatement.DAY_PARTITIONS)
    initial_reports = [make_report(1, 1, 5.0, EARLY), make_report(2, 2, 6.0, EARLY)]
    updated_df = make_df(
        spark,
        "ad_reports",
        [*initial_reports, make_report(3, 2, None, LATE), make_report(4, 3, 8.0, LATE)],
    )
    restatement.upsert_reports(make_df(spark, "ad_reports", initial_reports), table)
    before = get_partition_files()

    changes_df = restatement.restate(updated_df, LATE, table).drop("event_date")
    assert_rows(
        changes_df, [(1, 0, 0, 5.0, 5.0), (1, 0, 1, 6.0, 0.0), (0, 1, 0, 0.0, 8.0)]
    )
    after = get_partition_files()
    assert [day for day in before if before[day] == after[day]] == [
        "event_date=2024-12-01"
    ]

    restatement.upsert_reports(updated_df, table)
    assert get_partition_files() == after


@pytest.mark.side_by_side
def test_placeholder_keeps_surrogate_key_after_backfill_and_merge(spark, warehouse):
    silver = warehouse.silver
    extract_df = make_df(spark, "raw_articles", [{"article_id": 1, "title": "known"}])
    updates_df = make_df(spark, "raw_articles", [(9, 4, "late"), (7, None, "unsigned")])
    replace_dimension(extract_df, ARTICLES, silver)
    for _ in range(2):
        referenced_df = make_df(
            spark, "article_id bigint", [(9,), (1,), (7,), (5,), (5,), (None,)]
        )
        late_members.add_placeholders(referenced_df, silver)
        late_members.fill_placeholders(updates_df, silver)
    merge_dimension(updates_df, ARTICLES, silver)

    stored_df = silver.read(ARTICLES.name).select(
        "article_id", "title", ARTICLES.surrogate_key
    )
    assert_rows(
        stored_df, [(1, "known", 1), (5, None, 2), (7, "unsigned", 3), (9, "late", 4)]
    )


@pytest.mark.side_by_side
def test_placeholder_keeps_surrogate_key_across_full_reloads(spark, warehouse):
    for referenced_ids in ([(9,)], [(5,), (9,)]):
        replace_dimension(
            make_df(spark, "raw_articles", [(1, 1)]), ARTICLES, warehouse.silver
        )
        late_members.add_placeholders(
            make_df(spark, "raw_articles", referenced_ids), warehouse.silver
        )
    stored_df = warehouse.silver.read(ARTICLES.name).select(
        "article_id", ARTICLES.surrogate_key
    )
    assert_rows(stored_df, [(1, 1), (9, 2), (5, 3)])


def test_refresh_updates_stale_rows_and_preserves_orphaned_rows(
    spark, warehouse, tmp_path
):
    def get_audit_flags() -> dict[str, tuple[bool, bool]]:
        audit_rows = fact_refresh.audit(
            ENGAGEMENT.read(warehouse.gold), warehouse.silver
        ).collect()
        return {
            row.dimension: (row.dangling_rows > 0, row.stale_rows > 0)
            for row in audit_rows
        }

    write_files(tmp_path, SMALL_DELIVERY)
    load_warehouse(str(tmp_path), warehouse)
    remaining_user_df = make_df(spark, "user_id int, location string", [(2, "Ödby")])
    replace_dimension(remaining_user_df, USERS, warehouse.silver)
    updated_ads_df = warehouse.bronze.read(ADS.name).replace("Madeup Ltd", "")
    replace_dimension(updated_ads_df, ADS, warehouse.silver)
    clean = (False, False)
    assert get_audit_flags() == {
        USERS.name: (True, True),
        ARTICLES.name: clean,
        ADS.name: (False, True),
    }

    fact_refresh.refresh(ENGAGEMENT, warehouse)
    assert get_audit_flags() == {
        USERS.name: (True, False),
        ARTICLES.name: clean,
        ADS.name: clean,
    }
    locations_df = ENGAGEMENT.read(warehouse.gold).select("location").distinct()
    assert_rows(locations_df, [("Aston",), ("Ödby",)])
