"""Brute-force DuckDB reference queries for the graph jobs."""

from __future__ import annotations

from starmart.duckdb_sql import TRANSITIONS

NEXT_ARTICLES = f"""
    SELECT article_id,
           row_number() OVER (PARTITION BY article_id ORDER BY moves DESC, next_article_id)::int
               AS next_rank,
           next_article_id, moves, readers,
           moves / sum(moves) OVER (PARTITION BY article_id) AS share
    FROM (SELECT article_id, next_article_id, count(*) AS moves, count(DISTINCT user_id) AS readers
          FROM {TRANSITIONS} GROUP BY ALL)
    QUALIFY next_rank <= 5
"""

_PAGERANK_ITERATIONS = ", ".join(f"""
    scores{iteration + 1} AS MATERIALIZED (
        SELECT node, 0.15 / size + 0.85 * (coalesce(inflow, 0) + (
            SELECT coalesce(sum(score), 0) FROM scores{iteration} JOIN nodes dead USING (node)
            WHERE dead.moves_out = 0) / size) AS score
        FROM nodes
        LEFT JOIN (SELECT next_article_id, sum(score / moves_out) AS inflow
                   FROM scores{iteration} JOIN nodes USING (node) JOIN moves ON article_id = node
                   GROUP BY next_article_id) ON next_article_id = node
    )""" for iteration in range(20))

ARTICLE_RANKS = f"""
    WITH moves AS MATERIALIZED {TRANSITIONS}, nodes AS MATERIALIZED (
        SELECT node, count(*) FILTER (arrives) AS moves_in,
               count(*) FILTER (NOT arrives) AS moves_out, count(*) OVER () AS size
        FROM (SELECT unnest([article_id, next_article_id]) AS node, unnest([false, true]) AS arrives
              FROM moves)
        GROUP BY node
    ), scores0 AS (SELECT node, 1 / size AS score FROM nodes), {_PAGERANK_ITERATIONS}
    SELECT node AS article_id, score, moves_in, moves_out FROM scores20 JOIN nodes USING (node)
"""

IDENTITY_GROUPS = """
    WITH RECURSIVE uses AS MATERIALIZED (
        SELECT DISTINCT user_id, device_id FROM page_views WHERE user_id IS NOT NULL
    ), reached(user_id, group_id) USING KEY (user_id) AS (
        SELECT DISTINCT user_id, user_id FROM uses
        UNION ALL
        SELECT other.user_id, min(reached.group_id)
        FROM reached
        JOIN uses own ON own.user_id = reached.user_id
        JOIN uses other ON other.device_id = own.device_id
        JOIN recurring.reached known ON known.user_id = other.user_id
        WHERE reached.group_id < known.group_id
        GROUP BY other.user_id
    )
    SELECT user_id, group_id, group_users, group_devices
    FROM reached
    JOIN (SELECT group_id, count(DISTINCT user_id) AS group_users,
                 count(DISTINCT device_id) AS group_devices
          FROM reached JOIN uses USING (user_id) GROUP BY group_id) USING (group_id)
"""

SIMILAR_AUDIENCES = """
    WITH audiences AS (
        SELECT *, count(*) OVER (PARTITION BY article_id) AS size
        FROM (SELECT DISTINCT article_id, user_id FROM page_views
              WHERE article_id IS NOT NULL AND user_id IS NOT NULL)
        QUALIFY size >= 10
    )
    SELECT a.article_id AS article_a, b.article_id AS article_b, a.size AS readers_a,
           b.size AS readers_b, count(*) AS shared_readers,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.article_id < b.article_id
    GROUP BY 1, 2, 3, 4 HAVING 5 * count(*) >= 2 * (a.size + b.size - count(*))
"""
