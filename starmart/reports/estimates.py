"""Approximate metrics that use bounded-size sketches to avoid shuffling the full view log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    try_divide,
    when,
)

from starmart.functions.measures import valid_read_time, valid_scroll_depth
from starmart.functions.times import date_of, week_start
from starmart.operators.current import deduplicate_views, get_latest_versions
from starmart.operators.fanout import tiled_cross_join
from starmart.operators.joins import join_dimensions
from starmart.storage.scratch import materialize

# 2^14 registers: at most 16 KB per sketch, and a standard error of about 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_reach_sketches(page_views: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of readers per ad and day. Duplicate views have no effect."""
    ad_views = page_views.dropna(subset=["ad_id", "user_id"])
    return ad_views.groupBy("ad_id", date_of("received_at").alias("day")).agg(
        hll_sketch_agg("user_id", SKETCH_PRECISION).alias("readers")
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each ad's daily, weekly and overall distinct readers by merging daily sketches."""
    periods = {
        "day": col("day"),
        "week": week_start("day"),
        "all": lit(None).cast("date"),
    }
    start_by_period = map_from_arrays(lit(list(periods)), array(*periods.values()))
    return (
        daily_sketches.select("*", explode(start_by_period).alias("period", "span"))
        .groupBy("ad_id", "period", "span")
        .agg(
            coalesce("span", F.min("day")).alias("period_start"),
            hll_sketch_estimate(hll_union_agg("readers")).alias("reach"),
        )
        .drop("span")
    )


def estimate_audience_overlap(page_views: DataFrame, ads: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of advertisers.

    Cross-joining one theta sketch per advertiser avoids a reader-level self-join. Unlike
    HyperLogLog sketches, theta sketches support intersection.
    """
    ad_views = page_views.dropna(subset=["ad_id", "user_id"])
    audiences = materialize(
        ad_views.groupBy("ad_id")
        .agg(theta_sketch_agg("user_id", SKETCH_PRECISION).alias("readers"))
        .join(get_latest_versions(ads, "ad_id", "advertiser").dropna(), "ad_id")
        .groupBy("advertiser")
        .agg(theta_union_agg("readers", SKETCH_PRECISION).alias("readers"))
    )
    left = audiences.toDF("advertiser_a", "a")
    right = audiences.toDF("advertiser_b", "b")
    pairs = tiled_cross_join(left, right, ["advertiser_a"]).where(
        "advertiser_a < advertiser_b"
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_PRECISION))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return pairs.select(
        "advertiser_a",
        "advertiser_b",
        union_size.alias("either_readers"),
        least(intersection_size, union_size).alias("shared_readers"),
    )


def estimate_quantiles(page_views: DataFrame, articles: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of valid read times and scroll depths per category."""
    measures = {
        "read_time_seconds": valid_read_time(),
        "scroll_depth": valid_scroll_depth(),
    }
    views = deduplicate_views(page_views.withColumns(measures), "article_id", *measures)
    quantiles = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    categories = get_latest_versions(articles, "article_id", "category")
    return (
        join_dimensions(views, hot_as_in=page_views, article_id=categories)
        .unpivot("category", list(measures), "measure", "value")
        .dropna(subset="value")
        .groupBy("category", "measure")
        .agg(
            count("*").alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find each ID column's values, including null, that occur in at least ``min_share`` of rows.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per column, with no false
    negatives. A second scan counts only those candidates, so the long tail is never shuffled.
    """
    candidates = df.freqItems(list(columns), min_share / 2).first()
    candidate_structs = [
        when(
            isnull(name) | col(name).isin(values),
            struct(lit(name).alias("column_name"), col(name).alias("key_value")),
        )
        for name, values in zip(columns, candidates)
    ]
    total_rows = df.count()
    return (
        df.select(inline(array(*candidate_structs)))
        .dropna(subset="column_name")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .where(try_divide("estimated_rows", lit(total_rows)) >= min_share)
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )
