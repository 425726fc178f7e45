"""DuckDB SQL equivalents of the data quality checks."""

from __future__ import annotations

from starmart.duckdb_sql import (
    LATEST_REPORTS,
    REPORT_RECENCY_RANK,
    DISTINCT_REPORTS,
    DISTINCT_VIEWS,
    get_column_names,
)
from starmart.sources.raw import SCHEMAS

_EXTRACTS = ("raw_users", "raw_articles", "raw_authors", "raw_ads")


def _column_profile_sql(table: str, name: str, data_type: str) -> str:
    text_statistics = (
        "NULL::bigint AS blank_count, NULL::bigint AS padded_count, NULL::int"
    )
    if data_type == "string":
        text_statistics = f"""
            count(*) FILTER (trim({name}, ' ') = '') AS blank_count,
            count(*) FILTER (trim({name}, ' ') NOT IN ('', {name})) AS padded_count,
            max(length({name}))::int"""
    return f"""
        SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
               (SELECT coalesce(max(n), 0)
                FROM (SELECT count({name}) AS n FROM {table} GROUP BY {name})) AS top_count,
               {text_statistics} AS max_length
        FROM {table}
    """


COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile_sql(table, *column.split())
    for table in (*_EXTRACTS, "page_views", "ad_reports")
    for column in SCHEMAS[table].split(",")
)


def _duplicate_keys_sql(table: str) -> str:
    key = get_column_names(table)[0]
    data_columns = ", ".join(
        name for name in get_column_names(table) if name != "load_no"
    )
    author_count_sql = (
        "count(DISTINCT [author_id])" if table == "raw_articles" else "NULL::bigint"
    )
    return f"""
        SELECT '{table}' AS table_name, {key} AS key_id, count(*) AS row_count,
               count(DISTINCT ({data_columns})) AS distinct_rows,
               count(DISTINCT ({data_columns})) FILTER (updated_at IS NOT DISTINCT FROM last_saved)
                   AS tied_rows,
               {author_count_sql} AS author_count
        FROM (SELECT *, max(updated_at) OVER (PARTITION BY {key}) AS last_saved FROM {table})
        GROUP BY {key} HAVING count(*) > 1
    """


DUPLICATE_KEYS = " UNION ALL ".join(map(_duplicate_keys_sql, _EXTRACTS))


def _exists_in_parent(key: str, parent: str) -> str:
    return f"coalesce({key} IN (SELECT {key} FROM {parent}), false)"


FOREIGN_KEY_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{key}' AS child_column, count(*) AS child_rows,
           count(*) - count({key}) AS null_rows, count({key}) FILTER (NOT known) AS orphan_rows,
           count(*) FILTER (known) AS matched_rows,
           count(DISTINCT {key}) FILTER (NOT known) AS orphan_ids,
           (SELECT count(DISTINCT {key}) FROM {parent} WHERE NOT {_exists_in_parent(key, child)})
               AS unused_parent_ids
    FROM (SELECT {key}, {_exists_in_parent(key, parent)} AS known FROM {child})
    """
    for child, key, parent in (
        ("raw_articles", "author_id", "raw_authors"),
        ("page_views", "user_id", "raw_users"),
        ("page_views", "article_id", "raw_articles"),
        ("page_views", "ad_id", "raw_ads"),
        ("ad_reports", "ad_id", "raw_ads"),
        ("ad_reports", "article_id", "raw_articles"),
    )
)

QUARANTINED_VIEWS = f"""
    SELECT view_id, reasons, count(*) AS copies
    FROM (
        SELECT view_id, concat_ws(',',
            if(NOT {_exists_in_parent("article_id", "raw_articles")}, 'article', NULL),
            if(user_id IS NOT NULL AND NOT {_exists_in_parent("user_id", "raw_users")}, 'user', NULL),
            if(ad_id IS NOT NULL AND NOT {_exists_in_parent("ad_id", "raw_ads")}, 'ad', NULL),
            if(event_timestamp IS NULL OR event_timestamp > received_at + INTERVAL 5 MINUTE
               OR event_timestamp < received_at - INTERVAL 30 DAY, 'clock', NULL),
            if(read_time_seconds < 0 OR read_time_seconds > 300, 'read_time', NULL),
            if(scroll_depth < 0 OR scroll_depth > 100 OR isnan(scroll_depth), 'scroll', NULL),
            if(clicked_ad NOT IN (0, 1), 'click_value', NULL),
            if(clicked_ad = 1 AND ad_id IS NULL, 'click_without_ad', NULL)) AS reasons
        FROM page_views)
    WHERE reasons <> '' GROUP BY ALL
"""

REPORT_STATUSES = f"""
    SELECT report_id,
           CASE WHEN recency > 1 THEN 'superseded' WHEN reasons <> '' THEN 'rejected'
                ELSE 'accepted' END AS status,
           reasons
    FROM (
        SELECT report_id, {REPORT_RECENCY_RANK} AS recency, concat_ws(',',
            if(NOT {_exists_in_parent("ad_id", "raw_ads")}, 'ad', NULL),
            if(NOT {_exists_in_parent("article_id", "raw_articles")}, 'article', NULL),
            if(event_date <= reported_at::date, NULL, 'date'),
            if(impression IS NOT NULL AND clicks IS NOT NULL AND isfinite(cost)
               AND isfinite(revenue), NULL, 'missing'),
            if(impression < 0 OR clicks < 0 OR cost < 0 OR revenue < 0, 'negative', NULL),
            if(impression >= 0 AND clicks > impression, 'excess_clicks', NULL)) AS reasons
        FROM {DISTINCT_REPORTS})
"""

HEADER_DRIFT = """
    WITH files AS (
        SELECT path, landed_at,
               split_part(replace(if(content[1] = chr(65279), content[2:], content),
                                  chr(13) || chr(10), chr(10)), chr(10), 1) AS header,
               [lower(trim(field, ' ')) FOR field IN string_split(header, ',')] AS fields
        FROM landing_files WHERE regexp_full_match(path, '[^/]*/dim_users[.]csv') AND content <> ''
    ), headers AS (
        SELECT *, [field FOR field, place IN fields IF list_position(fields, field) = place] AS now
        FROM files
    ), paired AS (
        SELECT *, lag(path) OVER landing AS previous_path, lag(now) OVER landing AS earlier
        FROM headers WINDOW landing AS (ORDER BY landed_at, path)
    )
    SELECT path, previous_path, landed_at,
           coalesce(array_to_string(list_sort([x FOR x IN now IF x NOT IN earlier]), ','), '')
               AS added,
           coalesce(array_to_string(list_sort([x FOR x IN earlier IF x NOT IN now]), ','), '')
               AS removed,
           [x FOR x IN now IF x IN earlier] <> [x FOR x IN earlier IF x IN now] AS reordered
    FROM paired WHERE now <> earlier
"""

VIEW_REPORT_RECONCILIATION = f"""
    SELECT ad_id, article_id, event_date, coalesce(views, 0) AS logged_views,
           coalesce(view_clicks, 0) AS logged_clicks, impression, clicks,
           CASE WHEN report_id IS NULL THEN 'unreported'
                WHEN views IS NULL THEN 'unlogged'
                WHEN impression IS NULL OR clicks IS NULL THEN 'incomplete'
                WHEN impression < views OR clicks < view_clicks THEN 'under_reported'
                ELSE 'covered' END AS status
    FROM (SELECT ad_id, article_id, event_timestamp::date AS event_date, count(*) AS views,
                 count(*) FILTER (clicked_ad = 1) AS view_clicks
          FROM {DISTINCT_VIEWS} GROUP BY ALL)
    FULL JOIN {LATEST_REPORTS} USING (ad_id, article_id, event_date)
    WHERE ad_id IS NOT NULL AND article_id IS NOT NULL AND event_date IS NOT NULL
"""

_COUNTS_BY_DELAY_THRESHOLD = ", ".join(f"""count(DISTINCT view_id) FILTER (
            received_at - event_timestamp BETWEEN -INTERVAL 5 MINUTE AND INTERVAL 1 {unit}
        ) AS within_{unit}""" for unit in ("minute", "hour", "day", "week"))

ARRIVAL_DELAYS = f"""
    SELECT received_at::date AS received_date, count(DISTINCT view_id) AS views,
           count(*) - views AS copies, {_COUNTS_BY_DELAY_THRESHOLD}
    FROM page_views GROUP BY received_date
"""
