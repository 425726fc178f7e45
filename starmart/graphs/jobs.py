"""Graph analysis jobs that run over a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.graphs import moves
from starmart.graphs.communities import detect_communities
from starmart.graphs.components import build_identity_groups
from starmart.graphs.pagerank import pagerank
from starmart.graphs.similarity import find_similar_audiences
from starmart.sources.raw import RawTables


def next_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent next articles for each article."""
    return moves.rank_next_articles(
        moves.extract_transitions(RawTables(spark, data_dir).page_views)
    )


def article_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's PageRank in the reader transition graph."""
    edges = moves.build_transition_edges(
        moves.extract_transitions(RawTables(spark, data_dir).page_views)
    )
    ranked = pagerank(edges).select("node", "score", "weight_in", "weight_out")
    return ranked.toDF("article_id", "score", "moves_in", "moves_out")


def article_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect article communities from reader transitions, for navigation and ad packages."""
    edges = moves.build_transition_edges(
        moves.extract_transitions(RawTables(spark, data_dir).page_views)
    )
    communities = detect_communities(edges).select("node", "degree", "community")
    return communities.toDF("article_id", "moves", "community_id")


def reader_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by shared devices, so audiences can be counted by household."""
    return build_identity_groups(RawTables(spark, data_dir).page_views)


def similar_audience_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of articles with high audience overlap."""
    return find_similar_audiences(RawTables(spark, data_dir).page_views)
