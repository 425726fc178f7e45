from __future__ import annotations

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from starmart.duckdb_sql import TRANSITIONS
from starmart.graphs import jobs, similarity
from starmart.graphs.communities import detect_communities
from starmart.graphs.components import connected_components
from starmart.graphs.pagerank import pagerank
from starmart.graphs.similarity import find_similar_audiences
from tests.support import assert_rows, connect_duckdb, make_df

pytestmark = pytest.mark.side_by_side

EDGE_SCHEMA = "source bigint, target bigint, weight bigint"


def test_pagerank_matches_power_iteration_with_dangling_nodes(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 1), (1, 3, 2), (4, 0, 1)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(5, 0.2)
    for _ in range(7):
        scores = 0.15 / 5 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ranked = pagerank(make_df(spark, EDGE_SCHEMA, edges), iterations=7)
    assert_rows(ranked.select("node", "score"), enumerate(scores.tolist()))


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = spark.range(500).selectExpr("id AS source", "id + 1 AS target")
    star = spark.range(1001, 3000).selectExpr("1000L AS source", "id AS target")
    groups = connected_components(chain.union(star).union(star)).groupBy("component")
    assert_rows(groups.agg({"node": "count"}).drop("component"), [(501,), (2000,)])


def test_communities_separate_loosely_linked_cliques(spark):
    cliques = [range(start, start + 5) for start in (0, 10, 20)]
    edges = [
        (*pair, 5) for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    result = detect_communities(
        make_df(spark, EDGE_SCHEMA, [*edges, (4, 10, 1), (20, 14, 1), (3, 3, 9)])
    )
    expected = [(node, clique[0]) for clique in cliques for node in clique]
    assert_rows(result.select("node", "community"), expected)


def test_article_communities_exceed_modularity_threshold(spark, data_dir):
    edges = (
        connect_duckdb(data_dir)
        .sql(f"SELECT article_id, next_article_id FROM {TRANSITIONS}")
        .fetchall()
    )
    rows = jobs.article_communities(spark, data_dir).collect()
    degrees = Counter(itertools.chain.from_iterable(edges))
    assert sorted(row[:2] for row in rows) == sorted(degrees.items())

    membership = {row.article_id: row.community_id for row in rows}
    assert all(
        membership[label] == label <= article for article, label in membership.items()
    )
    volumes = Counter(membership[node] for node in itertools.chain.from_iterable(edges))
    intra_edge_ratio = sum(
        membership[src] == membership[dst] for src, dst in edges
    ) / len(edges)
    assert (
        intra_edge_ratio
        - sum((volume / (2 * len(edges))) ** 2 for volume in volumes.values())
        > 0.2
    )


@pytest.mark.parametrize("min_similarity", [0.25, 0.4, 1.0])
def test_similar_audiences_match_brute_force(spark, min_similarity):
    rng = random.Random(3)
    crawlers = {-1, -2}
    audiences = {
        article: crawlers
        | set(rng.sample(range(article % 3 * 15, 45), rng.randint(1, 15)))
        for article in range(80)
    }
    audiences[80] = audiences[81] = set(range(20))
    expected = [
        (a, b, len(readers_a), len(readers_b), len(readers_a & readers_b), jaccard)
        for (a, readers_a), (b, readers_b) in itertools.combinations(
            audiences.items(), 2
        )
        if min(len(readers_a), len(readers_b)) >= 5
        and (jaccard := len(readers_a & readers_b) / len(readers_a | readers_b))
        >= min_similarity
    ]
    view_rows = [
        (article, user) for article, users in audiences.items() for user in users
    ]
    views = make_df(
        spark,
        "article_id bigint, user_id bigint",
        [*view_rows * 2, (1, None), (None, 1)],
    )
    assert expected
    assert_rows(find_similar_audiences(views, min_similarity, min_readers=5), expected)


def test_pagerank_handles_min_and_max_bigint_ids(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    ranked = pagerank(
        make_df(spark, EDGE_SCHEMA, [(min_id, max_id, 1), (max_id, min_id, 1)]), 2
    )
    assert_rows(ranked.select("node", "score"), [(min_id, 0.5), (max_id, 0.5)])


def test_ring_communities_keep_merging_while_modularity_improves(spark):
    ring = spark.range(900).selectExpr(
        "id AS source", "(id + 1) % 900 AS target", "1L AS weight"
    )
    assert (
        detect_communities(ring).select("community").distinct().count() < 2 * 900**0.5
    )


def test_prefix_filter_excludes_crawlers(spark):
    view_rows = [
        (article, article * 5 + offset) for article in range(200) for offset in range(5)
    ]
    view_rows += [
        (article, -crawler) for article in range(200) for crawler in range(1, 6)
    ]
    views = make_df(spark, "article_id bigint, user_id bigint", view_rows)
    for prefix in similarity.build_prefixes(
        similarity.rank_audience_readers(views, 10), Fraction(2, 5), 10
    ):
        assert (prefix.count(), prefix.where("user_id < 0").count()) == (1000, 0)
