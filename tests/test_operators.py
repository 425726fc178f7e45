from __future__ import annotations

import itertools
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    when,
)

from starmart.functions.keys import hash_key
from starmart.operators import ordered
from starmart.operators.dedup import KeyViolationError, latest_by_key, require_unique
from starmart.operators.fanout import tiled_cross_join, join_by_random_bucket
from starmart.operators.joins import (
    SALT,
    Salting,
    fits_broadcast,
    join_many_to_one,
    join_dimensions,
    with_file_position,
)
from starmart.operators.merge import merge
from starmart.operators.ordered import OrderedRows
from starmart.operators.sessions import assign_session_numbers
from starmart.operators.surrogate_keys import assign_surrogate_keys
from starmart.storage.scratch import materialize
from tests.support import assert_rows, make_df, get_physical_plan, session_settings

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
small_values = st.none() | st.integers(0, 3)


def get_largest_partition_share(df: DataFrame) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_rows(spark) -> DataFrame:
    """Build a skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, 0).when(bucket == 1, col("id") % 500)
    return spark.range(6000).withColumn("key", key)


def test_latest_by_key_uses_order_columns_and_breaks_ties_on_remaining_columns(spark):
    rows = [
        (1, "z", None),
        (1, None, 5),
        (1, "a", 5),
        (None, "～", None),
        (None, "\U0001f989", None),
    ]
    latest_df = latest_by_key(
        make_df(spark, "k int, text string, time int", rows), ["k"], ["time"]
    )
    assert_rows(latest_df, [(1, "a", 5), (None, "\U0001f989", None)])


def test_latest_by_key_supports_maps_and_dotted_column_names(spark):
    df = spark.sql("SELECT 1 AS `a.key`, map('n', id) AS `b.tags` FROM range(3)")
    assert_rows(latest_by_key(df, ["a.key"]), [(1, {"n": 2})])


@pytest.mark.parametrize("keys", [[(1,), (1,)], [(1,), (None,)]])
def test_require_unique_rejects_duplicate_and_null_keys(spark, keys):
    with pytest.raises(KeyViolationError):
        require_unique(make_df(spark, "k int", keys), ["k"])


def test_fits_broadcast_uses_measured_size(spark):
    df = spark.range(100).withColumn("text", repeat(lit("x"), 1000))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50KB"}):
        assert fits_broadcast(df.select("id"))
        assert not fits_broadcast(df)
        assert not fits_broadcast(df.select(array("text").alias("nested")))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, large_plans, how):
    skewed_df = make_skewed_rows(spark)
    lookup_df = spark.range(300).select(
        col("id").cast("int").alias("key"), (-col("id")).alias("v")
    )
    joined_df = join_many_to_one(skewed_df, lookup_df, "key", how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_rows(joined_df, map(tuple, skewed_df.join(lookup_df, "key", how).collect()))


def test_salted_lookup_spreads_hot_and_null_keys(spark, large_plans):
    lookup_df = spark.range(500).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    assert (
        get_largest_partition_share(
            make_skewed_rows(spark).join(lookup_df, "key", "left")
        )
        > 0.33
    )
    assert (
        get_largest_partition_share(
            join_dimensions(make_skewed_rows(spark), key=lookup_df)
        )
        < 0.22
    )


def test_duplicate_rows_are_salted_by_file_position(spark, large_plans):
    duplicates_df = with_file_position(materialize(make_skewed_rows(spark).drop("id")))
    lookup_df = spark.range(500).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    assert (
        get_largest_partition_share(join_dimensions(duplicates_df, key=lookup_df))
        < 0.22
    )


def test_salt_is_deterministic_across_recomputation(spark):
    salting_plan = Salting.measure(make_skewed_rows(spark), ["key"])

    def collect_salts(num_partitions: int, float_sum: float) -> list:
        df = (
            make_skewed_rows(spark)
            .repartition(num_partitions)
            .withColumn("summed", lit(float_sum))
        )
        return sorted(salting_plan.scatter(df).select("id", SALT).collect())

    assert len(salting_plan.hot_hashes) == 2
    assert collect_salts(3, (0.1 + 0.2) + 0.3) == collect_salts(7, 0.1 + (0.2 + 0.3))


def test_tiled_cross_join_emits_each_pair_once_in_balanced_partitions(spark):
    pairs_df = tiled_cross_join(
        spark.range(2000, numPartitions=1), spark.range(3).toDF("partner"), ["id"]
    )
    assert_rows(pairs_df, itertools.product(range(2000), range(3)))
    assert get_largest_partition_share(pairs_df) < 0.16


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_random_bucket_join_keeps_unmatched_rows(spark, threshold):
    left_df = make_df(spark, "id int, unit double", [(1, 0.0), (2, 0.5), (3, 0.51)])
    right_df = make_df(spark, "partner string, drawn double", [("a", 0.1), ("b", 0.4)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = join_by_random_bucket(
            left_df, right_df, col("unit"), col("drawn"), ["id"]
        )
        expected = [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, None)]
        assert_rows(joined_df.select("id", "partner"), expected)


def test_merge_overwrites_with_nulls_and_never_matches_null_keys(spark):
    target_df = make_df(
        spark, "k int, v string", [(1, "a"), (2, "b"), (3, "c"), (3, "d"), (None, "n")]
    )
    source_df = make_df(
        spark, "k int, v string", [(2, None), (3, "C"), (4, "e"), (None, "m")]
    )
    assert_rows(
        merge(target_df, source_df, ["k"], "action"),
        [
            (1, "a", "kept"),
            (2, None, "updated"),
            (3, "C", "updated"),
            (3, "C", "updated"),
            (4, "e", "inserted"),
            (None, "n", "kept"),
            (None, "m", "inserted"),
        ],
    )


@few_examples
@given(
    target=st.lists(st.tuples(small_values, small_values, small_values), max_size=12),
    changes=st.dictionaries(
        st.tuples(st.integers(0, 3), st.integers(0, 3)), small_values
    ),
)
def test_merge_on_composite_key_is_idempotent(spark, target, changes):
    schema = "a int, b int, v int"
    source_df = make_df(
        spark, schema, [(*key, value) for key, value in changes.items()]
    )
    merged_df = merge(
        merge(make_df(spark, schema, target), source_df, ["a", "b"]),
        source_df,
        ["a", "b"],
    )
    target_keys = {row[:2] for row in target}
    expected = [(a, b, changes.get((a, b), value)) for a, b, value in target]
    expected += [
        (*key, value) for key, value in changes.items() if key not in target_keys
    ]
    assert_rows(merged_df, expected)


def test_surrogate_keys_are_contiguous_in_hash_order_and_assigned_in_parallel(
    spark, large_plans
):
    members_df = spark.range(4000).withColumn("hash", hash_key("id"))
    keyed_df = assign_surrogate_keys(members_df, "hash", "key")
    assert [row.key for row in keyed_df.orderBy("hash").collect()] == list(
        range(1, 4001)
    )
    assert get_largest_partition_share(keyed_df.where("key > 0")) < 0.2


def test_existing_surrogate_keys_are_preserved_and_new_keys_start_after_max(spark):
    existing_keys_df = make_df(
        spark, "hash string, key bigint", [("cc", 2), ("gone", 9)]
    )
    members_df = make_df(spark, "hash string", [("ff",), ("cc",), ("aa",)])
    keyed_df = assign_surrogate_keys(members_df, "hash", "key", existing_keys_df)
    assert_rows(keyed_df, [("cc", 2), ("aa", 10), ("ff", 11)])


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_window_functions(spark, large_plans, keys):
    sparse_value = when(col("id").isin(3, 5, 3001, 5999), col("id"))
    df = make_skewed_rows(spark).withColumn("value", sparse_value)
    sliced = OrderedRows.of(df, keys, [desc("id")]).with_columns(
        before=ordered.sliced_lag("value"),
        after=ordered.sliced_lead("id"),
        number=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        known=ordered.forward_fill("value"),
    )
    window = Window.partitionBy(*keys).orderBy(desc("id"))
    expected_df = df.select(
        "*",
        lag("value").over(window),
        lead("id").over(window),
        row_number().over(window),
        coalesce(F.sum("value").over(window), lit(0)),
        last("value", ignorenulls=True).over(window),
    )
    assert_rows(sliced.rows, map(tuple, expected_df.collect()))
    assert get_largest_partition_share(sliced.rows.where("number > 0")) < 0.2


def test_sliced_windows_propagate_state_across_slices_emptied_by_filter(
    spark, large_plans
):
    filtered = OrderedRows.of(spark.range(4000), [], ["id"]).where(
        col("id").isin(0, 1, 3999)
    )
    windowed = filtered.with_columns(before=ordered.sliced_lag("id")).with_columns(
        n=ordered.row_number()
    )
    assert_rows(windowed.rows, [(0, None, 1), (1, 0, 2), (3999, 1, 3)])


def test_as_of_join_matches_version_effective_at_event_time(spark, large_plans):
    events = [(1, 4), (1, 5), (1, 7), (1, 9), (1, None), (2, 5), (None, 5)]
    versions = [(1, 5, "a"), (1, 8, None), (1, None, "undated"), (None, 1, "nobody's")]
    joined_df = ordered.as_of_join(
        make_df(spark, "k int, at int", events),
        make_df(spark, "k int, since int, v string", versions),
        "k",
        "at",
        "since",
    )
    expected_versions = {(1, 5): (5, "a"), (1, 7): (5, "a"), (1, 9): (8, None)}
    assert_rows(
        joined_df,
        [(*event, *expected_versions.get(event, (None, None))) for event in events],
    )


def test_as_of_join_avoids_skew_when_events_share_key_and_timestamp(spark, large_plans):
    events_df = spark.range(4000).selectExpr("id", "1 AS k", "5 AS at")
    versions_df = make_df(spark, "k int, since int", [(1, 5)])
    joined_df = ordered.as_of_join(events_df, versions_df, "k", "at", "since").where(
        "since = 5"
    )
    assert joined_df.count() == 4000 and get_largest_partition_share(joined_df) < 0.2


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_k_df = ordered.top_k(make_skewed_rows(spark), ["key"], ["id"], 2, "place")
    assert "Partial" in get_physical_plan(top_k_df)
    assert_rows(top_k_df.where("key IS NULL"), [(2, None, 1), (5, None, 2)])


def test_nested_interval_does_not_end_session(spark):
    minutes = [(0, 100), (10, 11), (130, 130), (161, 170)]
    intervals = [
        (1, *(datetime(2025, 1, 1) + timedelta(minutes=m) for m in pair))
        for pair in minutes
    ]
    df = make_df(
        spark, "k int, started_at timestamp_ntz, ended_at timestamp_ntz", intervals
    )
    expected = [
        (*interval, number) for interval, number in zip(intervals, [1, 1, 1, 2])
    ]
    assert_rows(assign_session_numbers(df, "k"), expected)


def test_tiled_cross_join_handles_right_side_too_large_to_broadcast(spark, large_plans):
    pairs_df = tiled_cross_join(
        spark.range(90, numPartitions=1), spark.range(70).toDF("partner"), ["id"]
    )
    assert_rows(pairs_df, itertools.product(range(90), range(70)))
    assert get_largest_partition_share(pairs_df) < 0.25
