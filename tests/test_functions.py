from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta, timezone

from pyspark.sql.functions import lit

from starmart.functions import times
from starmart.functions.draws import draw
from starmart.functions.keys import concatenated_key, encode_key, hash_key, token
from starmart.functions.text import (
    parse_date,
    parse_integer,
    parse_timestamp,
    normalize_label,
)
from starmart.operators.enrich import (
    SYNTHETIC_MEASURES,
    add_kpis,
    add_random_flag,
    add_synthetic_measures,
    mask_columns,
    stamp_load_time,
)
from tests.support import assert_rows, make_df

NAN, INFINITY = float("nan"), float("inf")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_key_encoding_distinguishes_field_boundaries_and_nulls(spark):
    parts = make_df(
        spark,
        "a bigint, b string",
        [(1, "23"), (12, "3"), (1, None), (1, "~"), (1, "")],
    )
    encodings = ["1:12:23", "2:121:3", "1:1~", "1:11:~", "1:10:"]
    assert_rows(
        parts.select(encode_key("a", "b"), hash_key("a", "b")),
        [(text, sha256(text)) for text in encodings],
    )


def test_concatenated_keys_collide_and_propagate_nulls(spark):
    parts = make_df(spark, "a bigint, b bigint", [(1, 23), (12, 3), (1, None)])
    assert_rows(
        parts.select(concatenated_key("a", "b")), [(sha256("123"),)] * 2 + [(None,)]
    )


def test_token_depends_on_the_secret(spark):
    # The secret is a dummy test value.
    tokens = make_df(spark, "id bigint", [(7,), (None,)]).select(token("id", "made-up"))
    assert_rows(tokens, [(sha256("made-up:7"),), (None,)])


def test_draw_is_derived_from_hash_prefix(spark):
    result = spark.range(1).select(draw(hash_key(lit(1), lit(23)), "impression"))
    assert (
        result.first()[0]
        == int(sha256(f"42:impression:{sha256('1:12:23')}")[:8], 16) / 2**32
    )


def test_synthetic_measures_span_their_ranges(spark):
    measures = add_synthetic_measures(
        spark.range(20_000), "id", *SYNTHETIC_MEASURES
    ).toPandas()
    maxima = {
        "read_time_seconds": 299,
        "scroll_depth": 100,
        "impression": 1000,
        "clicks": 500,
        "cost": 200,
        "revenue": 400,
    }
    for name, maximum in maxima.items():
        assert 0 <= measures[name].min() < 0.01 * maximum
        assert 0.99 * maximum < measures[name].max() <= maximum
        assert abs(measures[name].mean() / maximum - 0.5) < 0.01
    assert abs(measures.clicked_ad.mean() - 0.3) < 0.01
    assert abs(measures.impression.corr(measures.clicks)) < 0.03


def test_synthetic_measures_depend_on_the_seed_and_not_on_partitioning(spark):
    def generate_costs(num_partitions: int, seed: int) -> list:
        ids = spark.range(50).repartition(num_partitions)
        return sorted(add_synthetic_measures(ids, "id", "cost", seed=seed).collect())

    assert (
        generate_costs(1, seed=1)
        == generate_costs(7, seed=1)
        != generate_costs(7, seed=2)
    )


def test_random_flag_accepts_custom_name_threshold_and_values(spark):
    flagged = add_random_flag(spark.range(10_000), "id", "arm", 0.9, "trial", "control")
    counts_by_arm = dict(flagged.groupBy("arm").count().collect())
    assert counts_by_arm.keys() == {"trial", "control"}
    assert 900 < counts_by_arm["trial"] < 1100


def test_kpis_handle_edge_cases(spark):
    cases = [
        (1000, 25, 50.0, 120.0, 0.025, 2.0, 120.0),
        (0, 10, 5.0, 7.0, 0.0, 0.5, 0.0),
        (200, 0, 9.99, 0.0, 0.0, 0.0, 0.0),
        (3, 1, 1.0, 1.0, 0.3333, 1.0, 333.33),
        (100, 250, 10.0, 1.0, 2.5, 0.04, 10.0),
        (None, None, 1.0, 1.0, 0.0, 0.0, 0.0),
        (10, 2, None, None, 0.2, None, None),
        (-5, -1, 1.0, 1.0, 0.0, 0.0, 0.0),
        (32, 1, 1.005, 1.0, 0.0313, 1.01, 31.25),
        (64, 1, -1.005, -1.0, 0.0156, -1.01, -15.63),
        (1, 1, INFINITY, NAN, 1.0, INFINITY, NAN),
    ]
    schema = "impression bigint, clicks bigint, cost double, revenue double"
    assert_rows(add_kpis(make_df(spark, schema, cases)), cases)


def test_mask_columns_also_masks_nulls(spark):
    names = make_df(
        spark, "advertiser string, author_name string", [("a", None), (None, "b")]
    )
    assert_rows(mask_columns(names), [("*****", "******")] * 2)


def test_load_time_is_utc_and_stable_across_actions(spark):
    tz_aware_time = datetime(2025, 5, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    explicit_time_df = stamp_load_time(spark.range(1), tz_aware_time)
    assert_rows(explicit_time_df, [(0, datetime(2025, 4, 30, 23), date(2025, 4, 30))])
    default_time_df = stamp_load_time(spark.range(1))
    assert default_time_df.collect() == default_time_df.collect()


def test_strict_parsers_accept_only_the_exact_format(spark):
    valid = {
        "007": (7, None, None),
        "-9223372036854775808": (-(2**63), None, None),
        "2024-02-29": (None, date(2024, 2, 29), None),
        "2024-02-29 23:59:59": (None, None, datetime(2024, 2, 29, 23, 59, 59)),
    }
    invalid = [
        "",
        "+7",
        " 7",
        "7\n",
        "9223372036854775808",
        "2025-02-29",
        "2025-1-5",
        "0000-01-01",
    ]
    texts = make_df(spark, "text string", [(text,) for text in (*valid, *invalid)])
    assert_rows(
        texts.select(
            "text", parse_integer("text"), parse_date("text"), parse_timestamp("text")
        ),
        [(text, *valid.get(text, (None,) * 3)) for text in (*valid, *invalid)],
    )


def test_normalize_label(spark):
    labels = make_df(spark, "label string", [(" Ödby Town ",), ("  ",), (None,)])
    assert_rows(
        labels.select(normalize_label("label")), [("ödby town",), (None,), (None,)]
    )


def test_time_arithmetic_ignores_session_timezone(demanding_spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(2025, 11, 2, 1, 15),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    result = make_df(
        demanding_spark, "t timestamp_ntz", [(ts,) for ts in timestamps]
    ).select(
        times.epoch_micros("t"),
        times.period_start("t", timedelta(hours=1)),
        times.week_start("t"),
        times.from_zoned_timestamp(times.to_zoned_timestamp("t")),
    )
    expected = [
        (
            times.micros(ts - times.EPOCH),
            ts.replace(minute=0, second=0, microsecond=0),
            ts.date() - timedelta(ts.weekday()),
            ts,
        )
        for ts in timestamps
    ]
    assert_rows(result, expected)
