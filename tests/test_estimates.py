"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from starmart.reports import duckdb_sql, estimates, jobs
from tests.support import assert_rows, connect_duckdb, make_df

pytestmark = pytest.mark.side_by_side
parametrize_datasets = pytest.mark.parametrize("tables", ["large", "awkward"])


@parametrize_datasets
def test_reach_is_within_five_percent(spark, folders, tables):
    data_dir = folders[tables]
    exact = {
        row[:3]: row[3]
        for row in connect_duckdb(data_dir).sql(duckdb_sql.EXACT_REACH).fetchall()
    }
    estimated = {
        row[:3]: row.reach for row in jobs.approx_ad_reach(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, exact_reach in exact.items():
        assert (
            estimated[key] >= 1
            and abs(estimated[key] - exact_reach) <= 0.05 * exact_reach + 2
        )


@parametrize_datasets
def test_overlap_error_is_within_five_percent_of_union_size(spark, folders, tables):
    data_dir = folders[tables]
    exact = connect_duckdb(data_dir).sql(duckdb_sql.EXACT_AUDIENCE_OVERLAP).fetchall()
    estimated = {
        row[:2]: row for row in jobs.approx_audience_overlap(spark, data_dir).collect()
    }
    assert estimated.keys() == {row[:2] for row in exact}
    for first, second, union_size, intersection_size in exact:
        overlap = estimated[first, second]
        tolerance = 0.05 * union_size + 2
        assert abs(overlap.either_readers - union_size) <= tolerance
        assert abs(overlap.shared_readers - intersection_size) <= tolerance
        assert 0 <= overlap.shared_readers <= overlap.either_readers


def test_overlap_stays_accurate_when_cardinality_exceeds_sketch_size(spark):
    first_audience_df = spark.range(300_000).selectExpr("id AS user_id", "1L AS ad_id")
    second_audience_df = spark.range(200_000, 600_000).selectExpr(
        "id AS user_id", "2L AS ad_id"
    )
    ads_df = make_df(
        spark,
        "raw_ads",
        [{"ad_id": ad_id, "advertiser": f"firm {ad_id}"} for ad_id in (1, 2)],
    )
    overlap = estimates.estimate_audience_overlap(
        first_audience_df.union(second_audience_df), ads_df
    ).first()
    assert overlap.either_readers == pytest.approx(600_000, rel=0.03)
    assert overlap.shared_readers == pytest.approx(100_000, rel=0.06)


@parametrize_datasets
def test_quantiles_are_observed_values_within_rank_tolerance(spark, folders, tables):
    data_dir = folders[tables]
    groups = connect_duckdb(data_dir).sql(duckdb_sql.SORTED_MEASURES).fetchall()
    estimated = {
        row[:2]: row
        for row in jobs.approx_read_time_quantiles(spark, data_dir).collect()
    }
    assert estimated.keys() == {group[:2] for group in groups}
    for category, measure, values in groups:
        row, tolerance = estimated[category, measure], 0.005 * len(values) + 1
        assert row.value_count == len(values)
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_finds_heavy_hitters_in_long_tail_distribution(spark):
    df = spark.range(100_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 500 = 1 THEN -2 WHEN id > 1000 THEN id END AS k"
    )
    expected = [("k", -1, 500, 100_000), ("k", None, 993, 100_000)]
    assert_rows(estimates.find_heavy_hitters(df, ["k"]), expected)
