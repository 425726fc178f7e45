"""DuckDB SQL equivalents of the maintenance jobs' results."""

from __future__ import annotations

from starmart.duckdb_sql import (
    LATEST_ADS,
    LATEST_ARTICLES,
    LATEST_AUTHORS,
    LATEST_REPORTS,
    REPORT_RECENCY_RANK,
    LATEST_USERS,
    DISTINCT_VIEWS,
    finite_sum,
    hash_key,
    select_latest,
    latest_first_order,
)
from starmart.plans.duckdb_sql import OBSERVED_ENGAGEMENT

USER_HISTORY = """
    WITH saves AS (
        SELECT * FROM raw_users WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY user_id, updated_at
            ORDER BY location DESC NULLS LAST, account_status DESC NULLS LAST) = 1
    ), versions AS (
        SELECT * FROM saves WINDOW in_time AS (PARTITION BY user_id ORDER BY updated_at)
        QUALIFY row_number() OVER in_time = 1
             OR location IS DISTINCT FROM lag(location) OVER in_time
             OR account_status IS DISTINCT FROM lag(account_status) OVER in_time
    )
    SELECT user_id, (row_number() OVER in_time)::int AS version_no, location, account_status,
           updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to,
           lead(updated_at) OVER in_time IS NULL AS is_current
    FROM versions WINDOW in_time AS (PARTITION BY user_id ORDER BY updated_at)
"""

VIEWS_WITH_LOCATION = f"""
    SELECT view_id, views.user_id, event_timestamp, location, updated_at AS version_at
    FROM {DISTINCT_VIEWS} views
    LEFT JOIN raw_users ON views.user_id = raw_users.user_id AND updated_at <= event_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY view_id ORDER BY updated_at DESC, location DESC NULLS LAST) = 1
"""

_CHANGED_COLUMN_CASES = ", ".join(
    f"CASE WHEN old.{name} IS DISTINCT FROM new.{name} THEN '{name}' END"
    for name in ("author_id", "title", "category", "publish_date", "language")
)

ARTICLE_CHANGES = f"""
    SELECT new.article_id,
           CASE WHEN old.article_id IS NULL THEN 'insert'
                WHEN concat_ws(',', {_CHANGED_COLUMN_CASES}) = '' THEN 'unchanged'
                WHEN new.updated_at < old.updated_at THEN 'stale'
                ELSE 'update' END AS change_type,
           if(old.article_id IS NULL, NULL, concat_ws(',', {_CHANGED_COLUMN_CASES})) AS changed_columns,
           old.author_id AS old_author_id, new.author_id AS new_author_id
    FROM {select_latest("article_updates")} new LEFT JOIN {LATEST_ARTICLES} old ON old.article_id = new.article_id
    WHERE new.article_id IS NOT NULL
"""

LATE_ARTICLES = f"""
    WITH late AS (
        SELECT article_id, count(DISTINCT view_id) AS views, count(DISTINCT report_id) AS reports,
               min(coalesce(received_at, reported_at)) AS first_seen_at
        FROM (SELECT * FROM page_views UNION ALL BY NAME SELECT * FROM ad_reports)
        ANTI JOIN raw_articles USING (article_id)
        WHERE article_id IS NOT NULL GROUP BY article_id
    )
    SELECT late.article_id,
           row_number() OVER (ORDER BY late.article_id)
               + (SELECT count(DISTINCT (article_id, author_id)) FROM raw_articles)
               AS dim_articles_sk_id,
           if(arrived.article_id IS NULL, 'pending', 'resolved') AS status,
           author_id, title, category, views, reports, first_seen_at
    FROM late LEFT JOIN {select_latest("article_updates")} arrived ON arrived.article_id = late.article_id
"""

RESTATED_DAYS = f"""
    SELECT event_date, count(before.report_id) AS rows_before,
           count(*) FILTER (before.report_id IS NULL) AS inserted_rows,
           count(*) FILTER (before.report_id <> after.report_id) AS restated_rows,
           {finite_sum("before.revenue")} AS revenue_before,
           {finite_sum("after.revenue")} AS revenue_after
    FROM {LATEST_REPORTS} after
    LEFT JOIN (SELECT * FROM ad_reports WHERE reported_at < '2025-03-01'
               QUALIFY {REPORT_RECENCY_RANK} = 1) before USING (ad_id, article_id, event_date)
    WHERE ad_id IS NOT NULL AND article_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY event_date
"""

ERASED_USERS = f"""
    SELECT user_id, updated_at AS closed_at,
           (SELECT count(*) FROM raw_users WHERE user_id = closed.user_id) AS user_rows_removed,
           (SELECT count(*) FROM page_views WHERE user_id = closed.user_id) AS view_rows_removed
    FROM {LATEST_USERS} closed WHERE user_id IS NOT NULL AND account_status = 'closed'
"""

MASKED_VIEWS = f"""
    SELECT view_id, sha256('export:' || user_id) AS reader_token,
           event_timestamp::date AS event_date, category, '******' AS author_name, ad_type,
           '*****' AS advertiser, read_time_seconds, scroll_depth, clicked_ad
    FROM {DISTINCT_VIEWS} LEFT JOIN {LATEST_ARTICLES} USING (article_id) LEFT JOIN {LATEST_ADS} USING (ad_id)
"""

ENGAGEMENT_KEY_MAPPING = f"""
    SELECT *, nullif(count(plain_key) OVER (PARTITION BY plain_key), 0) AS sharing
    FROM (SELECT DISTINCT article_id, user_id, ad_id,
                 sha256(article_id::varchar || user_id || ad_id) AS plain_key,
                 {hash_key("article_id", "user_id", "ad_id")} AS hash_key
          FROM page_views)
"""

_ENGAGEMENT_WITH_CURRENT_ARTICLES = f"""
    WITH offers AS (
        SELECT *, min(delivery) OVER (PARTITION BY article_id, author_id) AS first_delivery
        FROM (SELECT *, 1 AS delivery FROM {select_latest("raw_articles", "article_id, author_id")}
              UNION ALL
              SELECT * REPLACE (2 AS load_no)
              FROM {select_latest("article_updates", "article_id, author_id")})
        QUALIFY row_number() OVER (
            PARTITION BY article_id, author_id ORDER BY {latest_first_order("raw_articles")}) = 1
    ), members AS (
        SELECT *, row_number() OVER (
                      ORDER BY first_delivery, {hash_key("article_id", "author_id")}) AS member
        FROM offers
    ), current AS (
        SELECT article_id, member AS new_key, category AS new_category, language AS new_language,
               (SELECT nullif(name, '') FROM {LATEST_AUTHORS} WHERE author_id = members.author_id)
                   AS new_name
        FROM members
        QUALIFY row_number() OVER (
            PARTITION BY article_id ORDER BY {latest_first_order("raw_articles")}) = 1
    )
    SELECT fact.*, new_key, new_category, new_language, new_name
    FROM ({OBSERVED_ENGAGEMENT}) fact
    LEFT JOIN members ON member = dim_articles_sk_id
    LEFT JOIN current USING (article_id)
"""

REFRESHED_ENGAGEMENT = f"""
    SELECT * EXCLUDE (new_key, new_category, new_language, new_name)
             REPLACE (new_key AS dim_articles_sk_id, new_category AS category,
                      new_language AS article_language, new_name AS author_name)
    FROM ({_ENGAGEMENT_WITH_CURRENT_ARTICLES})
"""

STALE_ENGAGEMENT_ROWS = f"""
    SELECT unnest(['dim_users', 'dim_articles', 'dim_ads']) AS dimension, count(*) AS fact_rows,
           count(*) - unnest([count(dim_users_sk_id), count(dim_articles_sk_id),
                              count(dim_ads_sk_id)]) AS unkeyed_rows,
           0::bigint AS dangling_rows,
           unnest([0, count(*) FILTER ((dim_articles_sk_id, category, article_language, author_name)
                      IS DISTINCT FROM (new_key, new_category, new_language, new_name)), 0])
               AS stale_rows
    FROM ({_ENGAGEMENT_WITH_CURRENT_ARTICLES})
"""
