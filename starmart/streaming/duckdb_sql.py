"""DuckDB batch queries for the expected contents of the streaming tables once caught up."""

from __future__ import annotations

from starmart.duckdb_sql import (
    AD_CLICK,
    LATEST_ARTICLES,
    DELIVERY_TOTALS,
    EXACT_KPIS,
    LATEST_REPORTS,
    DISTINCT_VIEWS,
)
from starmart.plans.duckdb_sql import PARSED_USER_FILES

_ON_TIME_PREDICATE = """coalesce(event_timestamp BETWEEN received_at - INTERVAL 24 HOUR
                                           AND received_at + INTERVAL 5 MINUTE, false)"""
_ON_TIME_VIEWS = f"(SELECT * FROM {DISTINCT_VIEWS} WHERE {_ON_TIME_PREDICATE})"

FILE_LEDGER = f"""
    SELECT path, landed_at, count(*) FILTER (status = 'ok') AS loaded_rows,
           count(*) FILTER (status <> 'ok') AS rejected_rows,
           count(DISTINCT user_id) AS distinct_users
    FROM landing_files LEFT JOIN ({PARSED_USER_FILES}) USING (path)
    WHERE regexp_full_match(path, '[^/]*/dim_users[.]csv') GROUP BY ALL
"""

LANDED_VIEWS = f"SELECT *, received_at::date AS received_date FROM {DISTINCT_VIEWS}"

UNTIMELY_VIEWS = f"SELECT * FROM {DISTINCT_VIEWS} WHERE NOT {_ON_TIME_PREDICATE}"

AD_DAY_KPIS = f"""
    SELECT *, {EXACT_KPIS}
    FROM (SELECT ad_id, event_date, count(*) AS reports, {DELIVERY_TOTALS} FROM {LATEST_REPORTS}
          WHERE ad_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL)
"""

HOURLY_ENGAGEMENT = f"""
    SELECT date_trunc('hour', event_timestamp) AS hour_start, category, count(*) AS views,
           avg(read_time_seconds) FILTER (read_time_seconds BETWEEN 0 AND 300) AS avg_read_time,
           count(ad_id) AS ad_views, count(*) FILTER ({AD_CLICK}) AS ad_clicks
    FROM {_ON_TIME_VIEWS} LEFT JOIN {LATEST_ARTICLES} USING (article_id) GROUP BY ALL
"""

TRENDING_ARTICLES = f"""
    SELECT period_start,
           row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, article_id)::int
               AS article_rank,
           article_id, count(*) AS views
    FROM (SELECT article_id,
                 time_bucket(INTERVAL 6 HOUR, event_timestamp) - to_hours(unnest([0, 6, 12, 18]))
                     AS period_start
          FROM {_ON_TIME_VIEWS} WHERE article_id IS NOT NULL)
    GROUP BY period_start, article_id QUALIFY article_rank <= 10
"""

DEVICE_SESSIONS = f"""
    WITH marked AS (
        SELECT *, coalesce(event_timestamp > lag(event_timestamp) OVER visits + INTERVAL 30 MINUTE,
                           true) AS opens
        FROM {_ON_TIME_VIEWS} WHERE device_id IS NOT NULL
        WINDOW visits AS (PARTITION BY device_id ORDER BY event_timestamp)
    )
    SELECT device_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
           count(*) AS views, count(*) - count(user_id) AS anonymous_views,
           count(*) FILTER ({AD_CLICK}) AS ad_clicks
    FROM (SELECT *, sum(opens::int) OVER (PARTITION BY device_id ORDER BY event_timestamp) AS visit
          FROM marked)
    GROUP BY device_id, visit
"""
