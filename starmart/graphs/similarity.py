"""Exact set-similarity join on article audiences, without an all-pairs comparison.

Uses prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate detection",
2008, with the extended prefixes of Wang et al., 2012). All audiences share one global sort order,
least active readers first. If two audiences share ``n`` readers, the ``k``-th of those is at least
``n - k`` positions from the end of both lists. Similar audiences must therefore have several prefix
matches, while heavy readers, who would cause a quadratic number of candidate pairs, sort last.
If a prefix would include heavy readers, it is shortened by requiring fewer matches.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from starmart.operators.joins import join_dimensions, salted_join
from starmart.operators.ordered import OrderedRows, row_number
from starmart.storage.scratch import materialize

# Fraction of the required overlap that must occur in the prefixes for a pair to be fully verified.
PREFIX_OVERLAP_FRACTION = Fraction(1, 4)


def find_similar_audiences(
    page_views: DataFrame, min_similarity: float = 0.4, min_readers: int = 10
) -> DataFrame:
    """Return article pairs that meet the minimum reader count and Jaccard similarity."""
    threshold = Fraction(str(min_similarity))
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The least similarity lies above 0 and up to 1, not at {min_similarity}."
        )
    audiences = materialize(rank_audience_readers(page_views, min_readers))
    pair_columns = ["small", "large", "small_size", "large_size"]
    readers = audiences.select("article_id", "user_id")
    small_audiences = readers.toDF("small", "user_id")
    large_audiences = readers.toDF("large", "user_id")
    overlaps = (
        salted_join(
            small_audiences,
            _generate_candidate_pairs(audiences, threshold, min_readers),
            "small",
        )
        .join(large_audiences, ["large", "user_id"])
        .groupBy(*pair_columns)
        .agg(F.count("*").alias("shared_readers"))
    )
    intersection_size = col("shared_readers")
    union_size = col("small_size") + col("large_size") - intersection_size
    ids_in_order = col("small") < col("large")
    return overlaps.where(
        intersection_size >= _ceil_fraction(union_size, threshold)
    ).select(
        least("small", "large").alias("article_a"),
        greatest("small", "large").alias("article_b"),
        when(ids_in_order, col("small_size"))
        .otherwise(col("large_size"))
        .alias("readers_a"),
        when(ids_in_order, col("large_size"))
        .otherwise(col("small_size"))
        .alias("readers_b"),
        intersection_size,
        (intersection_size / union_size).alias("similarity"),
    )


def rank_audience_readers(page_views: DataFrame, min_readers: int) -> DataFrame:
    """Return article readers with rank (``place``), audience ``size`` and ``light`` reader count."""
    distinct_views = materialize(
        page_views.select("article_id", "user_id").dropna().distinct()
    )
    user_activity = distinct_views.groupBy("user_id").agg(
        F.count("*").alias("articles_read")
    )
    # A reader is heavy if they alone would generate more pairs than there are distinct views.
    is_light_reader = col("articles_read") <= math.isqrt(distinct_views.count())
    views_with_activity = materialize(
        join_dimensions(distinct_views, user_id=user_activity)
    )
    audience_sizes = views_with_activity.groupBy("article_id").agg(
        F.count("*").alias("size"), count_if(is_light_reader).alias("light")
    )
    views_with_sizes = join_dimensions(views_with_activity, article_id=audience_sizes)
    ordered = OrderedRows.of(
        views_with_sizes.where(col("size") >= min_readers),
        ["article_id"],
        ["articles_read", "user_id"],
    )
    return ordered.with_columns(place=row_number()).rows.drop("articles_read")


def build_prefixes(
    audiences: DataFrame, threshold: Fraction, min_readers: int
) -> list[DataFrame]:
    """Return the audience prefixes for the ``small`` and ``large`` sides of the candidate join.

    The other audience is not yet known, so each prefix is sized for the lowest required overlap.
    """
    min_small_size = greatest(
        _ceil_fraction(col("large_size"), threshold), lit(min_readers)
    )
    prefixes = []
    for side, other_size in (("small", col("small_size")), ("large", min_small_size)):
        overlap = _min_overlap(col(f"{side}_size") + other_size, threshold)
        column_mapping = {name: f"{side}_{name}" for name in ("size", "place", "light")}
        renamed = audiences.withColumnsRenamed({"article_id": side, **column_mapping})
        prefixes.append(
            renamed.where(
                _is_in_prefix(side, overlap, _min_prefix_matches(overlap, side))
            )
        )
    return prefixes


def _generate_candidate_pairs(
    audiences: DataFrame, threshold: Fraction, min_readers: int
) -> DataFrame:
    """Return the (``small``, ``large``) audience pairs that have enough prefix matches."""
    small_prefixes, large_prefixes = build_prefixes(audiences, threshold, min_readers)
    small_size = col("small_size")
    large_size = col("large_size")
    overlap = _min_overlap(small_size + large_size, threshold)
    min_matches = _min_prefix_matches(overlap, "small", "large")
    is_smaller = array(small_size, "small") < array(large_size, "large")
    return (
        salted_join(large_prefixes, small_prefixes, "user_id")
        .where(is_smaller & (small_size >= _ceil_fraction(large_size, threshold)))
        .where(
            _is_in_prefix("small", overlap, min_matches)
            & _is_in_prefix("large", overlap, min_matches)
        )
        .groupBy(
            "small", "large", "small_size", "large_size", min_matches.alias("meetings")
        )
        .count()
        .where("count >= meetings")
        .drop("count", "meetings")
    )


def _min_overlap(combined_size: Column, threshold: Fraction) -> Column:
    return _ceil_fraction(combined_size, threshold / (1 + threshold))


def _min_prefix_matches(overlap: Column, *sides: str) -> Column:
    light_match_limits = (
        col(f"{side}_light") - col(f"{side}_size") + overlap for side in sides
    )
    return greatest(
        least(_ceil_fraction(overlap, PREFIX_OVERLAP_FRACTION), *light_match_limits),
        lit(1),
    )


def _is_in_prefix(side: str, overlap: Column, min_matches: Column) -> Column:
    return col(f"{side}_place") <= col(f"{side}_size") - overlap + min_matches


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(count * fraction)`` in integer arithmetic to avoid floating-point error."""
    scaled = count * fraction.numerator + (fraction.denominator - 1)
    return call_function("div", scaled, lit(fraction.denominator))
