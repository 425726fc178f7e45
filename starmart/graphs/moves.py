"""Article-to-article transitions derived from page views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from starmart.functions.times import interval_literal
from starmart.operators.current import EVENT_TIME_ORDER, deduplicate_views
from starmart.operators.ordered import OrderedRows, sliced_lead, top_k
from starmart.operators.sessions import SESSION_TIMEOUT
from starmart.storage.scratch import materialize


def extract_transitions(page_views: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive views of different articles within a session."""
    views = deduplicate_views(
        page_views, "user_id", "article_id", "event_timestamp"
    ).dropna()
    view_pairs = OrderedRows.of(views, ["user_id"], EVENT_TIME_ORDER).with_columns(
        next_article_id=sliced_lead("article_id"),
        next_at=sliced_lead("event_timestamp"),
    )
    same_session = col("next_at") <= col("event_timestamp") + interval_literal(
        SESSION_TIMEOUT
    )
    transitions = view_pairs.rows.where(
        same_session & (col("next_article_id") != col("article_id"))
    )
    return transitions.select("user_id", "article_id", "next_article_id")


def build_transition_edges(transitions: DataFrame) -> DataFrame:
    """Build directed ``source`` to ``target`` edges with the transition count as ``weight``."""
    return (
        transitions.groupBy("article_id", "next_article_id")
        .count()
        .toDF("source", "target", "weight")
    )


def rank_next_articles(transitions: DataFrame, k: int = 5) -> DataFrame:
    """Return each article's top ``k`` next articles and their share of its outgoing transitions."""
    pair_counts = transitions.groupBy("article_id", "next_article_id").agg(
        count("*").alias("moves"), count_distinct("user_id").alias("readers")
    )
    pair_counts = materialize(pair_counts)
    outgoing_totals = pair_counts.groupBy("article_id").agg(
        F.sum("moves").alias("moves_out")
    )
    top_pairs = top_k(
        pair_counts, ["article_id"], [desc("moves"), "next_article_id"], k, "next_rank"
    )
    share = (col("moves") / col("moves_out")).alias("share")
    return top_pairs.join(outgoing_totals, "article_id").select(
        "article_id", "next_rank", "next_article_id", "moves", "readers", share
    )
