"""Tests for the shuffle and write costs of loads and merges. All test data is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from starmart.functions.keys import hash_key
from starmart.maintenance import fact_refresh
from starmart.operators import joins
from starmart.plans import controls, facts, gold, runs, silver
from starmart.plans.gold import AD_PERFORMANCE, ENGAGEMENT, OBSERVED_ENGAGEMENT
from starmart.plans.silver import ADS, ARTICLES, AUTHORS, USERS
from starmart.quality import validation
from starmart.storage import superseded, upserts
from starmart.storage.files import Location
from starmart.storage.upserts import upsert_unique
from starmart.storage.warehouse import Layer, Warehouse
from starmart.streaming import feeds, loads
from starmart.streaming.feeds import Feed
from starmart.streaming.loads import update_engagement
from tests.support import (
    Stopped,
    assert_rows,
    make_df,
    get_physical_plan,
    session_settings,
    write_raw_table,
)

MONDAY = datetime(2025, 5, 5)
TUESDAY = datetime(2025, 5, 6)
DIGEST_BYTES = 64
SMALL_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "4k"}


@contextmanager
def shuffle_meter(spark) -> Iterator[SimpleNamespace]:
    """Measure shuffle bytes written by jobs in the block, available as ``bytes`` after it exits."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    metrics = SimpleNamespace()
    baseline_bytes = get_total_shuffle_bytes()
    yield metrics
    metrics.bytes = get_total_shuffle_bytes() - baseline_bytes


def make_keyed_rows(spark, start: int, end: int, step: int, version: int) -> DataFrame:
    partition_col = ((col("id") + version) % 3).cast("string").alias("p")
    payload = hash_key("id", lit(version)).alias("v")
    return spark.range(start, end, step).select(
        hash_key("id").alias("k"), payload, partition_col
    )


def test_merge_shuffles_packed_keys_instead_of_stored_rows(spark, warehouse):
    table = warehouse.gold.partitioned_table("rows", {"p": "string"})
    stored = make_keyed_rows(spark, 0, 60_000, 1, 1)
    updates = make_keyed_rows(spark, 0, 66_000, 29, 2)
    table.replace(stored)
    assert table.folder.size() < 60_000 * 2 * DIGEST_BYTES * 0.7
    with shuffle_meter(spark) as shuffled:
        upsert_unique(table, updates, ["k"])
    assert 0 < shuffled.bytes < 60_000 * DIGEST_BYTES
    expected = stored.join(updates, "k", "left_anti").union(updates)
    assert sorted(table.read().collect()) == sorted(expected.collect())


def test_merge_recovers_from_interrupted_file_moves(spark, warehouse, monkeypatch):
    table = warehouse.gold.partitioned_table("rows", {"p": "string"})
    stored = make_keyed_rows(spark, 0, 90, 1, 1)
    updates = make_keyed_rows(spark, 0, 120, 4, 2)
    original_move_to = Location.move_to
    moved_files = []

    def fail_on_second_move(file, target):
        if target.path.startswith(table.folder.path):
            if moved_files:
                raise Stopped
            moved_files.append(target)
        original_move_to(file, target)

    table.replace(stored)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "move_to", fail_on_second_move)
        upsert_unique(table, updates, ["k"])
    expected = stored.join(updates, "k", "left_anti").union(updates)
    assert_rows(table.read_for_update(), map(tuple, expected.collect()))


@pytest.mark.parametrize("broadcast_blocks", [0, 1000])
def test_merge_distinguishes_similar_keys_and_special_partition_values(
    spark, warehouse, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(superseded, "MAX_BROADCAST_BLOCKS", broadcast_blocks)
    table = warehouse.gold.partitioned_table("rows", {"p": "string"})
    schema = "k string, v int, p string"
    partitions = ["a/b", "100% =+", " Ü [1]* ", "007", None]
    unchanged = [
        (key, 1, partition)
        for key, partition in zip(["AB", "0abc", "", "7a", "x"], partitions)
    ]
    to_update = list(zip(["ab", "abc", None, "z", "y"], partitions))
    table.replace(
        make_df(
            spark,
            schema,
            unchanged + [(key, 1, partition) for key, partition in to_update],
        )
    )
    updates = [(key, 2, partition) for key, partition in to_update]
    upsert_unique(table, make_df(spark, schema, updates), ["k"])
    assert_rows(table.read(), unchanged + updates)


@pytest.fixture(scope="module")
def dimensions(spark) -> Layer:
    layer = Warehouse.sandbox(spark).silver
    extracts = {
        USERS: ("raw_users", [{"user_id": key} for key in range(4)]),
        AUTHORS: (
            "raw_authors",
            [{"author_id": key, "name": f"n{key}"} for key in range(3)],
        ),
        ADS: (
            "raw_ads",
            [{"ad_id": key, "advertiser": f"a{key % 2}"} for key in range(100)],
        ),
        ARTICLES: (
            "raw_articles",
            [{"article_id": k, "author_id": k % 3} for k in range(300)],
        ),
    }
    for dimension, (table, rows) in extracts.items():
        silver.replace_dimension(make_df(spark, table, rows), dimension, layer)
    return layer


@pytest.fixture
def star(warehouse, dimensions) -> Warehouse:
    """Return a warehouse with an empty gold layer and shared dimensions that tests must not modify."""
    return replace(warehouse, silver=dimensions)


def test_engagement_is_published_without_shuffling_its_rows(spark, star):
    with shuffle_meter(spark) as shuffled:
        runs.GoldRun.start(star, MONDAY).publish(ENGAGEMENT)
    stored = ENGAGEMENT.read(star.gold)
    assert shuffled.bytes < 4 * stored.count()
    assert len(stored.inputFiles()) <= 2 * (8 + 3)


def test_republishing_engagement_shuffles_only_keys(spark, star):
    runs.GoldRun.start(star, MONDAY).publish(ENGAGEMENT)
    row_count = ENGAGEMENT.read(star.gold).count()
    with shuffle_meter(spark) as shuffled:
        runs.GoldRun.start(star, TUESDAY).publish(ENGAGEMENT)
    assert shuffled.bytes < 2 * row_count * DIGEST_BYTES
    assert_rows(
        ENGAGEMENT.read(star.gold).groupBy("event_timestamp").count(),
        [(TUESDAY, row_count)],
    )


@pytest.mark.parametrize("fact", gold.SYNTHETIC_FACTS, ids=lambda fact: fact.name)
def test_incremental_run_does_not_shuffle_keys_of_unchanged_articles(
    spark, warehouse, dimensions, fact
):
    def make_articles(
        authors: dict[int | None, int], updated_at: datetime
    ) -> DataFrame:
        rows = [
            {"article_id": k, "author_id": v, "updated_at": updated_at}
            for k, v in authors.items()
        ]
        return make_df(spark, "raw_articles", rows)

    layer = warehouse.silver
    authors = {None: 0} | {key: key % 3 for key in range(300)}
    for dimension in (USERS, AUTHORS, ADS):
        layer.store(dimension.name, dimensions.read(dimension.name))
    silver.replace_dimension(make_articles(authors, MONDAY), ARTICLES, layer)
    runs.GoldRun.start(warehouse, MONDAY).publish(fact)
    before = layer.store("before", fact.read(warehouse.gold))

    # Article 3 keeps its surrogate key, 4 and null get a second one, and 5's first key is retired.
    silver.replace_dimension(make_articles(authors | {5: 0}, MONDAY), ARTICLES, layer)
    changes = make_articles({3: 0, 4: 2, None: 1, 5: 0, 300: 1}, TUESDAY)
    changes_table = runs.load_article_changes(changes, layer)
    with shuffle_meter(spark) as shuffled:
        runs.GoldRun.start(warehouse, TUESDAY, articles_table=changes_table).publish(
            fact
        )

    updates = gold.build_synthetic_fact(
        fact, layer, TUESDAY, articles_table=changes_table
    )
    expected = updates.unionByName(before.join(updates, fact.hash_key, "left_anti"))
    stored = fact.read(warehouse.gold)
    assert stored.exceptAll(expected).union(expected.exceptAll(stored)).isEmpty()
    assert shuffled.bytes < before.count() * DIGEST_BYTES / 8


def test_merge_task_count_scales_with_rewritten_rows(spark, warehouse, monkeypatch):
    table = warehouse.gold.partitioned_table("rows", {"p": "string"})
    num_files = 4 * spark.sparkContext.defaultParallelism
    ids = spark.range(0, num_files * 1000, 1, num_files)
    table.replace(
        ids.select(hash_key("id").alias("k"), lit("x").alias("p")), arranged=True
    )
    monkeypatch.setattr(upserts, "RESULT_ROWS_PER_TASK", 1000, raising=False)
    upsert_unique(table, table.read().limit(1), ["k"])
    row_counts = [
        count
        for _, count in table.read().groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(row_counts) == num_files * 1000 and max(row_counts) <= 2000
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_refresh_shuffles_full_rows_only_for_changed_dimension_members(spark, star):
    runs.GoldRun.start(star, MONDAY).publish(ENGAGEMENT)
    table = ENGAGEMENT.table(star.gold)
    stale_category = when(col(ARTICLES.surrogate_key) == 7, "outdated")
    table.rewrite(lambda df: df.withColumn("category", stale_category))
    row_count = table.read().count()
    with session_settings(spark, SMALL_BROADCAST_SETTINGS), shuffle_meter(
        spark
    ) as shuffled:
        fact_refresh.refresh(ENGAGEMENT, star)
    assert shuffled.bytes < row_count * DIGEST_BYTES
    assert_rows(table.read().groupBy("category").count(), [(None, row_count)])


def test_view_validation_against_many_ids_avoids_sort_merge_join(spark):
    known_ids = [*range(-200, 2000, 2), 63, -(2**63), 2**63 - 1]
    lookup_ids = [
        -201,
        -200,
        -1,
        0,
        1,
        62,
        63,
        64,
        127,
        1998,
        2000,
        -(2**63),
        2**63 - 1,
    ]
    dimension_df = make_df(
        spark, "id bigint", [(key,) for key in [*known_ids, None, 0]]
    )
    views = [
        {"view_id": key, "user_id": key, "received_at": MONDAY} for key in lookup_ids
    ]
    with session_settings(spark, SMALL_BROADCAST_SETTINGS):
        extracts = (
            dimension_df.toDF(key) for key in ("user_id", "article_id", "ad_id")
        )
        validated = validation.validate_views(
            make_df(spark, "page_views", views), *extracts
        )
        assert "SortMergeJoin" not in get_physical_plan(validated)
    result = validated.select("user_id", col("reasons").contains("user"))
    assert_rows(result, [(key, key not in known_ids) for key in lookup_ids])


def test_republishing_ad_fact_shuffles_only_keys(spark, star):
    with shuffle_meter(spark) as shuffled:
        for day in (MONDAY, TUESDAY):
            runs.GoldRun.start(star, day).publish(AD_PERFORMANCE)
    assert shuffled.bytes < 2 * 30_000 * DIGEST_BYTES
    counts_by_date = AD_PERFORMANCE.read(star.gold).groupBy("event_date").count()
    assert_rows(counts_by_date, [(TUESDAY.date(), 30_000)])


@pytest.fixture
def with_repeats(star) -> Warehouse:
    """Return a warehouse with both fact tables published and five duplicate engagement rows."""
    runs.GoldRun.start(star, MONDAY).finish()
    table = ENGAGEMENT.table(star.gold)
    table.append(table.read().limit(5))
    return star


def test_totals_by_name_count_keys_exactly_without_shuffling_them(spark, with_repeats):
    with shuffle_meter(spark) as shuffled:
        totals = controls.compute_totals_by_name(with_repeats.gold).collect()
    row_count = sum(group.row_count for group in totals)
    assert sum(group.key_count for group in totals) == row_count - 5
    assert shuffled.bytes < row_count * DIGEST_BYTES / 3


def test_audit_shuffles_distinct_attributes_instead_of_fact_rows(spark, star):
    runs.GoldRun.start(star, MONDAY).publish(ENGAGEMENT)
    stored = ENGAGEMENT.read(star.gold)
    expected = [
        (dimension.name, stored.count(), 0, 0, 0)
        for dimension in (USERS, ARTICLES, ADS)
    ]
    with session_settings(spark, SMALL_BROADCAST_SETTINGS), shuffle_meter(
        spark
    ) as shuffled:
        assert_rows(fact_refresh.audit(stored, star.silver), expected)
    assert shuffled.bytes < 4 * stored.count()


def test_table_totals_count_keys_exactly_without_shuffling_them(spark, with_repeats):
    with shuffle_meter(spark) as shuffled:
        totals = controls.compute_refresh_totals(
            with_repeats.gold, MONDAY.date()
        ).collect()
    duplicate_counts = {
        table.table_name: table.row_count - table.key_count for table in totals
    }
    assert duplicate_counts == {ENGAGEMENT.name: 5, AD_PERFORMANCE.name: 0}
    assert shuffled.bytes < sum(table.row_count for table in totals) * DIGEST_BYTES / 3


def test_reload_shuffles_source_and_target_hash_keys_once(
    spark, warehouse, large_plans
):
    def reload_users(start: int) -> dict[int, int]:
        extract = spark.range(start, start + 20_000).toDF("user_id")
        silver.replace_dimension(extract, USERS, warehouse.silver)
        stored = warehouse.silver.read(USERS.name)
        return dict(stored.select("user_id", USERS.surrogate_key).collect())

    initial_keys = reload_users(0)
    assert max(reload_users(100).values()) == 20_100
    with shuffle_meter(spark) as shuffled:
        assert reload_users(0) == initial_keys
    assert shuffled.bytes < 3 * 20_000 * DIGEST_BYTES


def make_scattered_views(received_at: datetime) -> list[dict]:
    """Build views of articles with no author, so only the article ID range sets the partition."""
    return [
        {"view_id": k, "article_id": (k + 1) * 5000, "received_at": received_at}
        for k in range(12)
    ]


def test_partition_count_does_not_grow_with_article_count(spark, star):
    gold.publish_observed_engagement(
        make_df(spark, "page_views", make_scattered_views(MONDAY)), star
    )
    stored = OBSERVED_ENGAGEMENT.read(star.gold)
    assert stored.count() == 12 and len(stored.inputFiles()) <= 4


def test_stream_compacts_table_with_many_range_partitions(
    spark, star, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(facts, "ARTICLE_RANGES", 256)
        gold.publish_observed_engagement(
            make_df(spark, "page_views", make_scattered_views(MONDAY)), star
        )
    write_raw_table(
        "page_views", make_scattered_views(TUESDAY), tmp_path / "views.parquet"
    )
    update_engagement(Feed(str(tmp_path)), star).awaitTermination()
    stored = OBSERVED_ENGAGEMENT.table(star.gold).read()
    assert_rows(
        stored.select("view_id", "received_at"), [(key, TUESDAY) for key in range(12)]
    )
    assert len(stored.inputFiles()) <= 8


def count_nonempty_batches(query) -> int:
    query.awaitTermination()
    return sum(progress.numInputRows > 0 for progress in query.recentProgress)


def test_view_backlog_is_merged_in_one_batch(spark, star, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "default_batch_bytes", lambda spark: 1)
    earlier = make_scattered_views(MONDAY)
    later = make_scattered_views(TUESDAY)
    gold.publish_observed_engagement(
        make_df(spark, "page_views", earlier[:4] + later[8:]), star
    )
    write_raw_table("page_views", later[:8], tmp_path / "first.parquet")
    write_raw_table("page_views", earlier[4:], tmp_path / "second.parquet")
    assert count_nonempty_batches(update_engagement(Feed(str(tmp_path)), star)) == 1
    stored = OBSERVED_ENGAGEMENT.table(star.gold).read()
    assert_rows(
        stored.select("view_id", "received_at"), [(key, TUESDAY) for key in range(12)]
    )


def test_user_change_backlog_is_merged_in_one_batch(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "default_batch_bytes", lambda spark: 1)
    for key in range(2):
        write_raw_table(
            "raw_users", [{"user_id": key, "load_no": 1}], tmp_path / f"{key}.parquet"
        )
    assert (
        count_nonempty_batches(loads.update_users(Feed(str(tmp_path)), warehouse)) == 1
    )
    assert_rows(warehouse.silver.read(USERS.name).select("user_id"), [(0,), (1,)])


def test_large_view_batch_prunes_columns_and_scales_shuffle_partitions(
    warehouse, tmp_path, monkeypatch
):
    captured_batches = []

    def capture_batch(views: DataFrame, warehouse: Warehouse) -> None:
        captured_batches.append(
            (views.columns, get_physical_plan(views.repartition("view_id")))
        )

    monkeypatch.setattr(joins, "SORTED_ROWS_PER_TASK", 1)
    monkeypatch.setattr(loads, "publish_observed_engagement", capture_batch)
    write_raw_table(
        "page_views", make_scattered_views(MONDAY), tmp_path / "views.parquet"
    )
    update_engagement(Feed(str(tmp_path)), warehouse).awaitTermination()
    ((columns, plan),) = captured_batches
    assert re.search(r"hashpartitioning\(view_id#\w+, 12\)", plan)
    assert "referrer" not in columns
