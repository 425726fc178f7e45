from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length
from starmart.operators.dedup import KeyViolationError
from starmart.plans import controls, duckdb_sql, facts, gold, jobs, runs, silver
from starmart.plans.gold import AD_PERFORMANCE, ENGAGEMENT, Fact
from starmart.plans.silver import ADS, ARTICLES, AUTHORS, USERS, Dimension
from starmart.storage.warehouse import Warehouse
from tests.support import (
    SMALL_DELIVERY,
    Stopped,
    assert_matches_sql,
    assert_rows,
    make_df,
    local_path,
    write_files,
)

MONDAY = datetime(2025, 5, 5)
TUESDAY = datetime(2025, 5, 6)
SAMPLE_DIMENSION = Dimension("dim_things", ("id",), version_order=("version",))


@pytest.fixture
def loaded(warehouse, tmp_path) -> Warehouse:
    write_files(tmp_path, SMALL_DELIVERY)
    runs.load_warehouse(str(tmp_path), warehouse, MONDAY)
    return warehouse


@pytest.mark.side_by_side
def test_surrogate_keys_are_never_reassigned(spark, warehouse):
    def reload_dimension(*ids: int) -> dict[int, int]:
        extract_df = make_df(spark, "id int", [(value,) for value in ids])
        silver.replace_dimension(extract_df, SAMPLE_DIMENSION, warehouse.silver)
        return dict(
            warehouse.silver.read(SAMPLE_DIMENSION.name)
            .select("id", SAMPLE_DIMENSION.surrogate_key)
            .collect()
        )

    initial_keys = reload_dimension(1, 2, 3, 3)
    assert sorted(initial_keys.values()) == [1, 2, 3]
    retained_id = min(initial_keys, key=initial_keys.get)
    assert reload_dimension(retained_id) == {retained_id: 1}
    assert reload_dimension(1, 2, 3, 4) == {**initial_keys, 4: 4}


@pytest.mark.parametrize("only_newer, survivor", [(False, "older"), (True, "newer")])
def test_merge_applies_older_version_unless_only_newer_is_set(
    spark, warehouse, only_newer, survivor
):
    for row in [(1, 2, "newer"), (1, 1, "older")]:
        changes_df = make_df(spark, "id int, version int, text string", [row])
        silver.merge_dimension(
            changes_df, SAMPLE_DIMENSION, warehouse.silver, only_newer
        )
    stored_df = warehouse.silver.read(SAMPLE_DIMENSION.name)
    assert_rows(
        stored_df.select("text", SAMPLE_DIMENSION.surrogate_key), [(survivor, 1)]
    )


@pytest.mark.side_by_side
def test_dimension_merges_from_differently_named_bronze_table(spark, warehouse):
    for value in (1, 2):
        warehouse.bronze.store("changes", make_df(spark, "id int", [(value,)]))
        silver.load_dimension(
            SAMPLE_DIMENSION, warehouse.bronze, warehouse.silver, "merge", "changes"
        )
    stored_df = warehouse.silver.read(SAMPLE_DIMENSION.name)
    assert_rows(
        stored_df.select("id", SAMPLE_DIMENSION.surrogate_key), [(1, 1), (2, 2)]
    )


def test_full_load_populates_all_layers_and_is_idempotent(loaded, tmp_path):
    totals = sorted(controls.compute_warehouse_totals(loaded).collect())
    counts = {(row.layer, row.table_name): row.row_count for row in totals}
    assert counts["bronze", "dim_ads"] == 4 and counts["silver", "dim_ads"] == 3
    assert counts["gold", AD_PERFORMANCE.name] == 3 * 2
    pairs_df = ENGAGEMENT.read(loaded.gold).select(*ENGAGEMENT.clustered_by).distinct()
    assert pairs_df.count() == 2 * 3

    for file in local_path(AD_PERFORMANCE.table(loaded.gold).folder).rglob("*.parquet"):
        assert "Madeup" not in f"{file} {pq.read_table(file).to_pylist()}"

    runs.load_warehouse(str(tmp_path), loaded, MONDAY)
    assert sorted(controls.compute_warehouse_totals(loaded).collect()) == totals


def test_load_stops_at_first_failed_layer(warehouse, tmp_path):
    write_files(tmp_path, {**SMALL_DELIVERY, "dim_ads.csv": "wrong_header\n1\n"})
    with pytest.raises(runs.LayerFailedError) as exc_info:
        runs.load_warehouse(str(tmp_path), warehouse)
    assert exc_info.value.layer == "silver"
    assert warehouse.bronze.table(ADS.name).exists()
    assert not ENGAGEMENT.table(warehouse.gold).exists()


def test_run_interrupted_between_facts_resumes_with_original_settings(
    spark, loaded, monkeypatch
):
    def publish_engagement_only(df, fact, layer, verify):
        if fact != ENGAGEMENT:
            raise Stopped
        gold.publish(df, fact, layer, verify)

    def get_ad_dates(warehouse: Warehouse) -> list[date]:
        return [row.event_date for row in AD_PERFORMANCE.read(warehouse.gold).collect()]

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(runs, "publish", publish_engagement_only)
        runs.GoldRun.start(loaded, TUESDAY, seed=7).finish()
    assert get_ad_dates(loaded) == [MONDAY.date()] * 6

    databases = {
        layer: getattr(loaded, layer).folder.name
        for layer in ("bronze", "silver", "gold")
    }
    for database in databases.values():
        for table in spark.sql(f"SHOW TABLES IN {database}").collect():
            spark.sql(f"DROP TABLE {database}.{table.tableName}")
    reopened_warehouse = Warehouse.open(spark, loaded.root.path, **databases)
    resumed_run = runs.resume_gold(reopened_warehouse)
    assert (resumed_run.as_of, resumed_run.seed) == (TUESDAY, 7)
    assert get_ad_dates(reopened_warehouse) == [TUESDAY.date()] * 6
    assert runs.resume_gold(reopened_warehouse) is None


@pytest.mark.parametrize("keys", [["a", "a"], ["a", None]])
def test_fact_with_duplicate_or_null_key_is_not_published(spark, warehouse, keys):
    fact = Fact("fact", ("key",), "key", {}, ("key", "key"))
    invalid_df = make_df(spark, "key string", [(key,) for key in keys])
    with pytest.raises(KeyViolationError):
        gold.publish(invalid_df, fact, warehouse.gold)
    assert not fact.table(warehouse.gold).exists()

    gold.publish(make_df(spark, "key string", [("b",)]), fact, warehouse.gold)
    with pytest.raises(KeyViolationError):
        gold.publish(invalid_df, fact, warehouse.gold)
    assert_rows(fact.read(warehouse.gold), [("b",)])


def test_engagement_without_ads_keeps_one_keyed_row_per_pair_and_applies_masks(spark):
    def make_dimension_df(table: str, dimension: Dimension, rows: list[dict]):
        return make_df(spark, table, rows).withColumn(
            dimension.surrogate_key, col(dimension.key[0])
        )

    engagement_df = facts.synthetic_engagement(
        make_dimension_df("raw_users", USERS, [{"user_id": 1}, {"user_id": 2}]),
        make_dimension_df("raw_articles", ARTICLES, [{"article_id": 5}]),
        make_dimension_df("raw_authors", AUTHORS, []),
        make_dimension_df("raw_ads", ADS, []),
        masks={"location": "?"},
    )
    has_key = length(facts.ENGAGEMENT_KEY) == 64
    actual_df = engagement_df.select(
        USERS.surrogate_key, ADS.surrogate_key, "location", has_key
    )
    assert_rows(actual_df, [(1, None, "?", True), (2, None, "?", True)])


def assert_ranges_are_disjoint(clustered_df) -> None:
    ranges_by_partition = defaultdict(list)
    file_ranges_df = clustered_df.groupBy("file_name").agg(
        F.min("z_value"), F.max("z_value")
    )
    for file, *z_range in file_ranges_df.collect():
        ranges_by_partition[Path(file).parent].append(z_range)
    assert max(map(len, ranges_by_partition.values())) > 1
    for ranges in map(sorted, ranges_by_partition.values()):
        assert all(
            previous[1] <= current[0] for previous, current in zip(ranges, ranges[1:])
        )


@pytest.mark.side_by_side
def test_zorder_clustering_preserves_rows_and_writes_disjoint_ranges(
    demanding_spark, data_dir
):
    clustered_df = jobs.zorder_cluster(demanding_spark, data_dir)
    assert_matches_sql(clustered_df.drop("file_name"), duckdb_sql.Z_VALUES, data_dir)
    assert_ranges_are_disjoint(clustered_df)


@pytest.mark.side_by_side
def test_clustering_reduces_lookup_scan_fraction_below_half(spark, data_dir):
    shares = {
        row[:2]: row.share_read
        for row in jobs.clustering_benefit(spark, data_dir).collect()
    }
    for key in AD_PERFORMANCE.clustered_by:
        assert shares["clustered", key] < 0.5 < 0.9 < shares["as_loaded", key] <= 1


def test_republished_page_view_uses_current_dimension_attributes(spark, loaded):
    views_df = make_df(
        spark, "page_views", [{"view_id": 1, "user_id": 1, "received_at": MONDAY}]
    )
    gold.publish_observed_engagement(views_df, loaded)
    user_update_df = make_df(spark, "user_id int, location string", [(1, "Ödby")])
    silver.merge_dimension(user_update_df, USERS, loaded.silver)
    gold.publish_observed_engagement(views_df, loaded)
    assert_rows(
        gold.OBSERVED_ENGAGEMENT.read(loaded.gold).select("location"), [("Ödby",)]
    )


@pytest.mark.side_by_side
def test_null_user_rows_cluster_evenly_by_article(spark, warehouse):
    fact = Fact("grid", ("id", "user", "article"), "id", {}, ("user", "article"))
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 97) user", "id article"
    )
    gold.publish(df, fact, warehouse.gold)
    gold.cluster(fact, warehouse.gold, files=16)
    article_span = F.max("article") - F.min("article")
    by_file = warehouse.gold.read(fact.name).groupBy("_metadata.file_path")
    file_stats = by_file.agg(
        count("*").alias("rows"), count("user").alias("users"), article_span
    ).collect()
    assert max(stats.rows for stats in file_stats) < 2 * 30_000 / 16
    assert (
        min(stats[3] for stats in file_stats if stats.users < stats.rows) < 30_000 / 4
    )
