from __future__ import annotations

import pytest

from starmart.quality import jobs
from starmart.quality.profile import profile_columns
from starmart.sources.raw import RawTables
from tests.support import assert_rows, make_df

pytestmark = pytest.mark.side_by_side


def test_each_page_view_is_written_unchanged_to_either_clean_or_quarantine(
    spark, awkward_dir, warehouse
):
    jobs.validate_page_views(spark, awkward_dir, warehouse)
    clean_df = warehouse.silver.read("clean_page_views")
    quarantine_df = warehouse.silver.read("page_views_quarantine").drop(
        "reasons", "copies"
    )
    views_df = RawTables(spark, awkward_dir).page_views.distinct()
    assert not clean_df.isEmpty()
    assert_rows(clean_df.union(quarantine_df), map(tuple, views_df.collect()))


def test_ad_reports_are_routed_by_validation_status(spark, awkward_dir, warehouse):
    statuses = jobs.validate_ad_reports(spark, awkward_dir, warehouse).collect()
    for table, status in (
        ("clean_ad_reports", "accepted"),
        ("ad_reports_quarantine", "rejected"),
    ):
        expected = [(row.report_id,) for row in statuses if row.status == status]
        assert expected
        assert_rows(warehouse.silver.read(table).select("report_id"), expected)


def test_profile_lists_columns_of_empty_table(spark):
    assert_rows(
        profile_columns(make_df(spark, "id int, text string", [])),
        [
            (1, "id", "int", 0, 0, 0, 0, None, None, None, None),
            (2, "text", "string", 0, 0, 0, 0, 0, 0, None, 0),
        ],
    )


def test_profile_supports_nested_types_and_special_column_names(spark):
    df = spark.sql("SELECT array(id DIV 2) AS `a.list`, id AS count FROM range(3)")
    profile_df = profile_columns(df).select(
        "column_name", "distinct_count", "top_count"
    )
    assert_rows(profile_df, [("a.list", 2, 2), ("count", 3, 1)])
