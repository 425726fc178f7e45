"""DuckDB reference queries for click factors and the other models' expected rows and baselines."""

from __future__ import annotations

from starmart.duckdb_sql import (
    LATEST_ARTICLES,
    LATEST_REPORTS,
    REPORT_RECENCY_RANK,
    DISTINCT_VIEWS,
    finite_sum,
    normalize_label,
)


def _refit_factors_sql(key: str, other_factors: str) -> str:
    return f"""MATERIALIZED (
        SELECT {key}, (sum(clicks) + 1) / (1 + max(overall) * sum(impression * factor)) AS factor
        FROM used NATURAL JOIN {other_factors} GROUP BY {key})"""


_FACTOR_ITERATIONS = ", ".join(
    f"""ads{i + 1} AS {_refit_factors_sql("ad_id", f"articles{i}")},
        articles{i + 1} AS {_refit_factors_sql("article_id", f"ads{i + 1}")}"""
    for i in range(20)
)

CLICK_FACTORS = f"""
    WITH used AS MATERIALIZED (
        SELECT *, sum(clicks) OVER () / sum(impression) OVER () AS overall FROM {LATEST_REPORTS}
        WHERE ad_id IS NOT NULL AND article_id IS NOT NULL AND impression > 0
          AND clicks BETWEEN 0 AND impression
    ), articles0 AS (SELECT DISTINCT article_id, 1::double AS factor FROM used),
    {_FACTOR_ITERATIONS}
    SELECT 'ad' AS kind, ad_id AS member_id, sum(impression)::bigint AS impression,
           sum(clicks)::bigint AS clicks, factor
    FROM used NATURAL JOIN ads20 GROUP BY ALL
    UNION ALL
    SELECT 'article', article_id, sum(impression)::bigint, sum(clicks)::bigint, factor
    FROM used NATURAL JOIN articles20 GROUP BY ALL
"""

HELD_OUT_CLICKS = f"""
    SELECT view_id, clicked_ad FROM {DISTINCT_VIEWS}
    WHERE ad_id IS NOT NULL AND clicked_ad IN (0, 1) AND received_at >= '2025-03-15'
"""

_VALID_READ_TIME_VIEWS = (
    f"(SELECT * FROM {DISTINCT_VIEWS} WHERE read_time_seconds BETWEEN 0 AND 300)"
)

HELD_OUT_READ_TIMES = f"""
    SELECT view_id, read_time_seconds FROM {_VALID_READ_TIME_VIEWS} WHERE received_at >= '2025-03-15'
"""

PAST_MEAN_READ_TIME = f"""
    SELECT avg(read_time_seconds) FROM {_VALID_READ_TIME_VIEWS} WHERE received_at < '2025-03-15'
"""

CHURN_OUTCOMES = f"""
    SELECT user_id, count(*) FILTER (day BETWEEN -28 AND -1) AS recent_views,
           (count(*) FILTER (day BETWEEN 0 AND 27) = 0)::int AS churned
    FROM (SELECT *, received_at::date - DATE '2025-03-01' AS day FROM {DISTINCT_VIEWS})
    WHERE user_id IS NOT NULL GROUP BY user_id HAVING recent_views > 0
"""

ACTUAL_AND_AVERAGE_REVENUE = f"""
    WITH averages AS (
        SELECT ad_id,
               {finite_sum("if(DATE '2025-03-15' - event_date BETWEEN 1 AND 28, revenue, 0)")} / 28
                   AS average_revenue
        FROM (SELECT * FROM ad_reports WHERE reported_at < '2025-03-15' AND ad_id IS NOT NULL
              QUALIFY {REPORT_RECENCY_RANK} = 1)
        GROUP BY ad_id
    )
    SELECT ad_id, event_date, {finite_sum("revenue")} AS actual_revenue, average_revenue
    FROM (SELECT *, DATE '2025-03-15' + unnest(range(14))::int AS event_date FROM averages)
    LEFT JOIN {LATEST_REPORTS} USING (ad_id, event_date)
    GROUP BY ALL
"""

ARTICLES_TO_CATEGORISE = f"""
    SELECT article_id, if({normalize_label("category")} IS NULL, 'missing', 'holdout') AS role,
           {normalize_label("category")} AS category
    FROM {LATEST_ARTICLES}
    WHERE article_id IS NOT NULL AND (role = 'missing' OR publish_date >= '2025-03-15')
"""

VIEWS_PER_READER_AND_CATEGORY = f"""
    SELECT user_id, {normalize_label("category")} AS topic, count(*) AS views
    FROM {DISTINCT_VIEWS} JOIN {LATEST_ARTICLES} USING (article_id)
    WHERE user_id IS NOT NULL AND topic IS NOT NULL GROUP BY user_id, topic
    QUALIFY sum(views) OVER (PARTITION BY user_id) >= 5
"""

TRAIN_AND_TEST_READS = """
    SELECT DISTINCT user_id, article_id, received_at < '2025-03-15' AS is_past
    FROM page_views WHERE user_id IS NOT NULL AND article_id IS NOT NULL
"""
