"""Recommend unread articles to each reader using popularity and co-visitation.

An article's score is the probability that it is read next, blending time-decayed popularity with
co-visitation from the reader's last article. Two articles are co-visited if any reader has
navigated between them in either direction.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, floor, lit, sequence, struct, when

from starmart.functions.times import epoch_micros, micros, timestamp_literal
from starmart.graphs.edges import to_undirected
from starmart.graphs.moves import build_transition_edges, extract_transitions
from starmart.operators.joins import join_many_to_one, join_dimensions
from starmart.operators.ordered import OrderedRows, row_number, top_k
from starmart.operators.stacking import union_by_name
from starmart.storage.scratch import materialize

HALF_LIFE = timedelta(days=7)
# Weights decay from this scale to 1. They are integers so sums and rankings are deterministic.
DECAY_WEIGHT_SCALE = 2**20
COVISITATION_WEIGHT = 0.3


def recommend(page_views: DataFrame, cutoff: datetime, picks: int = 10) -> DataFrame:
    """Return the top ``picks`` unread articles for each reader seen before the cutoff.

    The ranking is exact without scoring every reader-article pair. Co-visited articles are ranked
    once per last-read article, and all others score on popularity alone, so only the top unread
    entries of those two rankings need to be considered.
    """
    history = page_views.where(col("received_at") < timestamp_literal(cutoff))
    reads = materialize(_build_weighted_reads(history, cutoff))
    popularity_ranks = materialize(_rank_by_popularity(reads))
    covisited = materialize(_rank_covisited_articles(history, popularity_ranks))
    candidate_ranks = materialize(_get_candidate_ranks(reads, picks))

    popular = popularity_ranks.select("place", "article_id", _blend_score(lit(0.0)))
    candidates = union_by_name(
        [
            join_many_to_one(candidate_ranks, popular, "place", "inner"),
            join_many_to_one(
                candidate_ranks, covisited, ["last_read", "place"], "inner"
            ),
        ]
    )
    pair_keys = ["user_id", "article_id"]
    scored = candidates.groupBy(*pair_keys).agg(F.max("score").alias("score"))
    scored = scored.join(reads, pair_keys, "left_anti")
    recommendations = top_k(
        scored, ["user_id"], [desc("score"), "article_id"], picks, "pick_no"
    )
    return recommendations.select("user_id", "pick_no", "article_id", "score")


def _build_weighted_reads(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return reader-article pairs with a ``weight`` that decays with time since the last view."""
    age = (
        epoch_micros(timestamp_literal(cutoff)) - epoch_micros(F.max("received_at"))
    ) / micros(HALF_LIFE)
    pairs = history.dropna(subset=["user_id", "article_id"]).groupBy(
        "user_id", "article_id"
    )
    weight = floor(DECAY_WEIGHT_SCALE * F.pow(0.5, age)) + 1
    return pairs.agg(weight.alias("weight"), F.max("received_at").alias("opened_at"))


def _rank_by_popularity(reads: DataFrame) -> DataFrame:
    """Return each article's share of read weight (``popularity``) and 1-based rank (``place``)."""
    weights = reads.groupBy("article_id").agg(F.sum("weight").alias("weight"))
    ordered = OrderedRows.of(weights, [], [desc("weight"), "article_id"])
    popularity = col("weight") / ordered.rows.agg(F.sum("weight")).scalar()
    ranked = ordered.with_columns(place=row_number()).rows
    return ranked.select("article_id", "place", popularity.alias("popularity"))


def _blend_score(transition_probability: Column) -> Column:
    popularity_score = (1 - COVISITATION_WEIGHT) * col("popularity")
    return (popularity_score + COVISITATION_WEIGHT * transition_probability).alias(
        "score"
    )


def _rank_covisited_articles(
    history: DataFrame, popularity_ranks: DataFrame
) -> DataFrame:
    """Return co-visited articles per ``last_read``, with their ``score`` and rank (``place``)."""
    edges = to_undirected(build_transition_edges(extract_transitions(history)))
    edges = materialize(edges.toDF("last_read", "article_id", "weight"))
    totals = edges.groupBy("last_read").agg(F.sum("weight").alias("moves"))
    scored = join_dimensions(
        edges, last_read=totals, article_id=popularity_ranks.drop("place")
    ).select("last_read", "article_id", _blend_score(col("weight") / col("moves")))
    ordered = OrderedRows.of(scored, ["last_read"], [desc("score"), "article_id"])
    return ordered.with_columns(place=row_number()).rows


def _get_candidate_ranks(reads: DataFrame, picks: int) -> DataFrame:
    """Return each reader's ``last_read`` with enough ranks to cover ``picks`` unread articles.

    A reader of ``n`` articles needs ``picks + n`` ranks. Each read generates one of them, which
    spreads the work across tasks even for an account that has read every article.
    """
    ordered = OrderedRows.of(
        reads.select("user_id", "article_id"), ["user_id"], ["article_id"]
    )
    row_num = col("number")
    ranks = sequence(when(row_num == 1, 1).otherwise(row_num + picks), row_num + picks)
    numbered = ordered.with_columns(number=row_number()).rows
    last_read = F.max(struct("opened_at", "article_id"))["article_id"].alias(
        "last_read"
    )
    numbered = join_dimensions(
        numbered, hot_as_in=reads, user_id=reads.groupBy("user_id").agg(last_read)
    )
    return numbered.select("user_id", "last_read", explode(ranks).alias("place"))
