"""DuckDB SQL for the expected results of the warehouse loads and their individual steps."""

from __future__ import annotations

from starmart.duckdb_sql import (
    LATEST_ADS,
    LATEST_ARTICLES,
    LATEST_AUTHORS,
    LATEST_REPORTS,
    DISTINCT_REPORTS,
    ROUNDED_CPC,
    ROUNDED_CTR,
    ROUNDED_KPIS,
    ROUNDED_RPM,
    LATEST_USERS,
    dimension,
    draw,
    hash_key,
    select_latest,
    round_half_up,
)
from starmart.quality.duckdb_sql import QUARANTINED_VIEWS, REPORT_STATUSES

_ARTICLE_KEY = hash_key("article_id", "author_id")
_AD_FACT_KEY = hash_key("article_id", "ad_id")
_ENGAGEMENT_KEY = hash_key("article_id", "user_id", "ad_id")

USER_DIMENSION = dimension("dim_users", "raw_users", "user_id")
PANEL_DIMENSION = dimension("dim_users", "panel_users", "user_id")
AUTHOR_DIMENSION = dimension("dim_authors", "raw_authors", "author_id")
AD_DIMENSION = dimension("dim_ads", "raw_ads", "ad_id")
ARTICLE_DIMENSION = dimension("dim_articles", "raw_articles", "article_id", "author_id")

BRONZE_ROWS_PER_MEMBER = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, hash_key, row_number() OVER (ORDER BY hash_key) AS sk_id,
           max(updated_at) AS updated_at, count(*) AS bronze_rows
    FROM (SELECT {key} AS hash_key, updated_at FROM {table}) GROUP BY hash_key
    """
    for name, table, key in (
        ("dim_users", "raw_users", hash_key("user_id")),
        ("dim_articles", "raw_articles", _ARTICLE_KEY),
        ("dim_authors", "raw_authors", hash_key("author_id")),
        ("dim_ads", "raw_ads", hash_key("ad_id")),
    )
)

UPSERTED_ARTICLE_DIMENSION = f"""
    WITH offers AS (
        SELECT *, -2147483649 AS load_no FROM {select_latest("raw_articles", "article_id, author_id")}
        UNION ALL
        SELECT * FROM {select_latest("article_updates", "article_id, author_id, load_no")}
    ), last_offers AS (
        SELECT *, {_ARTICLE_KEY} AS dim_articles_updated_hash_key,
               min(load_no) OVER (PARTITION BY article_id, author_id) AS first_load_no
        FROM offers
        QUALIFY load_no = max(load_no) OVER (PARTITION BY article_id, author_id)
    )
    SELECT * EXCLUDE (load_no, first_load_no),
           row_number() OVER (ORDER BY first_load_no, dim_articles_updated_hash_key)
               AS dim_articles_updated_sk_id
    FROM last_offers
"""

USER_KEYS_AFTER_RELOADS = f"""
    SELECT user_id, {hash_key("user_id")} AS dim_users_hash_key,
           row_number() OVER (ORDER BY min(load_no), {hash_key("user_id")}) AS dim_users_sk_id,
           min(load_no) AS first_load_no
    FROM raw_users GROUP BY user_id
"""

MERGED_ARTICLES = f"""
    WITH source AS (
        SELECT * EXCLUDE (load_no) FROM {select_latest("article_updates")} WHERE article_id IS NOT NULL
        UNION ALL
        SELECT * EXCLUDE (load_no) FROM article_updates WHERE article_id IS NULL
    )
    SELECT source.*, 'updated' AS action FROM raw_articles JOIN source USING (article_id)
    UNION ALL SELECT *, 'kept' FROM raw_articles ANTI JOIN source USING (article_id)
    UNION ALL SELECT *, 'inserted' FROM source ANTI JOIN raw_articles USING (article_id)
"""


def _drawn(key: str, *measures: str) -> str:
    expressions = {
        "read_time_seconds": f"floor({draw('read_time_seconds', key)} * 300)::bigint",
        "scroll_depth": round_half_up(f"{draw('scroll_depth', key)} * 100", 2),
        "clicked_ad": f"({draw('clicked_ad', key)} > 0.7)::int",
        "impression": round_half_up(f"{draw('impression', key)} * 1000", 0),
        "clicks": round_half_up(f"{draw('clicks', key)} * 500", 0),
        "cost": round_half_up(f"{draw('cost', key)} * 200", 2),
        "revenue": round_half_up(f"{draw('revenue', key)} * 400", 2),
    }
    return ", ".join(f"{expressions[name]} AS {name}" for name in measures)


def _keyed_articles_sql(table: str) -> str:
    """Build SQL for the latest record of each article, with its surrogate key.

    Article-author pairs that appear only in the updates are assigned their keys last.
    """
    return f"""(
        SELECT current.*, dim_articles_sk_id
        FROM {select_latest(table)} current
        JOIN (
            SELECT member, row_number() OVER (ORDER BY min(delivery), member) AS dim_articles_sk_id
            FROM (SELECT {_ARTICLE_KEY} AS member, 1 AS delivery FROM raw_articles
                  UNION ALL SELECT {_ARTICLE_KEY}, 2 FROM article_updates)
            GROUP BY member
        ) ON member = {_ARTICLE_KEY})"""


def _engagement_sql(articles_table: str, load_date: str) -> str:
    return f"""
        SELECT dim_users_sk_id, dim_articles_sk_id, TIMESTAMP '{load_date}' AS event_timestamp,
               {_drawn("fact_key", "read_time_seconds", "scroll_depth", "clicked_ad")},
               category, location, language AS article_language, name AS author_name,
               dim_ads_sk_id, ad_type, advertiser, fact_key AS fact_article_engagement_hash_key
        FROM (
            SELECT *, {_ENGAGEMENT_KEY} AS fact_key
            FROM {_keyed_articles_sql(articles_table)}
            LEFT JOIN {LATEST_AUTHORS} USING (author_id)
            JOIN ({PANEL_DIMENSION}) ON true
            LEFT JOIN ({AD_DIMENSION})
                ON ({draw("pair_flag", hash_key("user_id", "article_id"))} > 0.5)
                 = ({draw("ad_flag", hash_key("ad_id"))} > 0.5))
    """


def _ad_fact_sql(measures_sql: str) -> str:
    return f"""
        SELECT dim_ads_sk_id, ad_type, '*****' AS advertiser, format, dim_articles_sk_id, title,
               category, author_id, publish_date, language,
               {_AD_FACT_KEY} AS fact_ad_performance_hash_key, '******' AS author_name, department,
               language_specialization, event_date, impression::double AS impression,
               clicks::double AS clicks, cost, revenue, {ROUNDED_KPIS}
        FROM ({measures_sql}) JOIN {LATEST_AUTHORS} USING (author_id)
    """


def _synthetic_ad_fact_sql(articles_table: str, load_date: str) -> str:
    return _ad_fact_sql(f"""
        SELECT *, DATE '{load_date}' AS event_date,
               {_drawn(_AD_FACT_KEY, "impression", "clicks", "cost", "revenue")}
        FROM {_keyed_articles_sql(articles_table)} JOIN ({AD_DIMENSION}) ON true
    """)


def _upsert_sql(target_sql: str, source_sql: str, merge_key: str) -> str:
    return f"""
        WITH first_run AS ({target_sql}), second_run AS ({source_sql})
        SELECT * FROM second_run
        UNION ALL SELECT * FROM first_run ANTI JOIN second_run USING ({merge_key})
    """


def _nullify_empty_partition_values(query: str) -> str:
    return f"""
        SELECT * REPLACE (nullif(advertiser, '') AS advertiser,
                          nullif(author_name, '') AS author_name)
        FROM ({query})
    """


SYNTHETIC_ENGAGEMENT = _engagement_sql("raw_articles", "2025-05-01")
SYNTHETIC_AD_PERFORMANCE = _synthetic_ad_fact_sql("raw_articles", "2025-05-01")

REPUBLISHED_ENGAGEMENT = _nullify_empty_partition_values(
    _upsert_sql(
        SYNTHETIC_ENGAGEMENT,
        _engagement_sql("article_updates", "2025-05-02"),
        "fact_article_engagement_hash_key",
    )
)

REPUBLISHED_AD_PERFORMANCE = _upsert_sql(
    SYNTHETIC_AD_PERFORMANCE,
    _synthetic_ad_fact_sql("article_updates", "2025-05-02"),
    "fact_ad_performance_hash_key",
)

GOLD_TOTALS_BY_NAME = f"""
    SELECT table_name, advertiser, author_name, count(*) AS row_count,
           count(DISTINCT fact_key) AS key_count, min(fact_key) AS least_hash_key,
           sum(clicks)::bigint AS click_total
    FROM (
        SELECT 'fact_article_engagement' AS table_name, advertiser, author_name,
               fact_article_engagement_hash_key AS fact_key, clicked_ad AS clicks
        FROM ({_nullify_empty_partition_values(SYNTHETIC_ENGAGEMENT)})
        UNION ALL
        SELECT 'fact_ad_performance', advertiser, author_name, fact_ad_performance_hash_key, clicks
        FROM ({SYNTHETIC_AD_PERFORMANCE}))
    GROUP BY ALL
"""

_RUN_TIME_COLUMNS = {
    "fact_article_engagement": "event_timestamp",
    "fact_ad_performance": "event_date",
}

GOLD_TOTALS_BY_STAGE = " UNION ALL ".join(
    f"""
    SELECT unnest({stages}) AS stage, '{fact}' AS table_name, count(*) AS row_count,
           count(DISTINCT {fact}_hash_key) AS key_count,
           count(*) FILTER ({_RUN_TIME_COLUMNS[fact]}::date = '2025-05-02') AS refreshed_rows,
           coalesce(sum(('0x' || left({fact}_hash_key, 6))::bigint), 0)::bigint AS key_checksum
    FROM ({query})
    """
    for stages, fact, query in (
        (["published"], "fact_article_engagement", SYNTHETIC_ENGAGEMENT),
        (["stopped", "resumed"], "fact_article_engagement", REPUBLISHED_ENGAGEMENT),
        (["published", "stopped"], "fact_ad_performance", SYNTHETIC_AD_PERFORMANCE),
        (["resumed"], "fact_ad_performance", REPUBLISHED_AD_PERFORMANCE),
    )
)

Z_VALUES = f"""
    WITH keyed AS (
        SELECT 'fact_article_engagement' AS table_name,
               fact_article_engagement_hash_key AS hash_key,
               dim_users_sk_id AS first_key, dim_articles_sk_id AS second_key
        FROM ({SYNTHETIC_ENGAGEMENT})
        UNION ALL
        SELECT 'fact_ad_performance', fact_ad_performance_hash_key, dim_ads_sk_id,
               dim_articles_sk_id
        FROM ({SYNTHETIC_AD_PERFORMANCE})
    ), scaled AS (
        SELECT *,
               (first_key - min(first_key) OVER fact) * 65535
                   // greatest(max(first_key) OVER fact - min(first_key) OVER fact, 1) AS x,
               (second_key - min(second_key) OVER fact) * 65535
                   // greatest(max(second_key) OVER fact - min(second_key) OVER fact, 1) AS y
        FROM keyed WINDOW fact AS (PARTITION BY table_name)
    )
    SELECT * EXCLUDE (x, y),
           list_sum([(((x >> i) & 1) * 2 + ((y >> i) & 1)) << (2 * i) FOR i IN range(16)])::bigint
               AS z_value
    FROM scaled
"""

OBSERVED_ENGAGEMENT = _nullify_empty_partition_values(f"""
    SELECT dim_users_sk_id, dim_articles_sk_id, event_timestamp, read_time_seconds, scroll_depth,
           clicked_ad, category, location, language AS article_language, name AS author_name,
           dim_ads_sk_id, ad_type, advertiser, {_ENGAGEMENT_KEY} AS fact_article_engagement_hash_key
    FROM (SELECT * FROM page_views
          QUALIFY row_number() OVER (PARTITION BY article_id, user_id, ad_id
                                     ORDER BY received_at DESC, view_id DESC) = 1)
    LEFT JOIN ({USER_DIMENSION}) USING (user_id)
    LEFT JOIN {_keyed_articles_sql("raw_articles")} USING (article_id)
    LEFT JOIN {LATEST_AUTHORS} USING (author_id)
    LEFT JOIN ({AD_DIMENSION}) USING (ad_id)
""")

OBSERVED_AD_PERFORMANCE = _ad_fact_sql(f"""
    SELECT * FROM {LATEST_REPORTS}
    JOIN ({AD_DIMENSION}) USING (ad_id)
    JOIN {_keyed_articles_sql("raw_articles")} USING (article_id)
    WHERE event_date IS NOT NULL
""")

ARRIVALS_BY_DATE = """
    SELECT received_at::date AS received_date, count(*) AS row_count,
           count(DISTINCT view_id) AS view_count, min(received_at) AS first_received_at,
           max(received_at) AS last_received_at,
           coalesce(sum(length(referrer)), 0)::bigint AS referrer_length
    FROM page_views GROUP BY ALL
"""

GROWTH_BY_LOAD = """
    SELECT loads.load_no, count(*) FILTER (raw_users.load_no = loads.load_no) AS added_rows,
           count(*) AS total_rows, count(DISTINCT user_id) AS distinct_users,
           count(*) - count(DISTINCT (user_id, location, account_status, updated_at))
               AS repeated_rows
    FROM (SELECT DISTINCT load_no FROM raw_users) loads
    JOIN raw_users ON raw_users.load_no <= loads.load_no
    GROUP BY loads.load_no
"""

FILE_MANIFEST = r"""
    WITH listed AS (
        SELECT path, split_part(path, '/', 1) AS folder, strlen(content) AS size_bytes,
               translate(split_part(path, '/', 2), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz') AS name
        FROM landing_files WHERE len(string_split(path, '/')) = 2
    ), described AS (
        SELECT *, CASE WHEN contains(name, '.') THEN string_split(name, '.')[-1] END AS file_format,
               regexp_replace(regexp_replace(name, '\.[^.]*$', ''), '[^a-z0-9]+', '_', 'g')
                   AS table_name,
               CASE WHEN name[1] IN ('_', '.') THEN 'hidden'
                    WHEN size_bytes = 0 THEN 'empty'
                    WHEN file_format IN ('csv', 'json', 'parquet') THEN NULL
                    ELSE 'unknown_format' END AS obstacle
        FROM listed
    )
    SELECT path, folder, size_bytes, file_format, table_name,
           coalesce(obstacle, if(count(*) OVER (PARTITION BY folder, table_name, obstacle) > 1,
                                 'clash', 'load')) AS status
    FROM described
"""

# A line is correctly quoted if, after appending a comma, it has only comma-terminated fields.
_CSV_LINES = """
    WITH files AS (
        SELECT path, string_split(replace(if(content[1] = chr(65279), content[2:], content),
                                          chr(13) || chr(10), chr(10)), chr(10)) AS lines
        FROM landing_files WHERE regexp_full_match(path, '[^/]*/dim_users[.]csv') AND content <> ''
    ), pieces AS (
        SELECT *, regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),') AS pieces
        FROM (SELECT path, generate_subscripts(lines, 1)::int AS line_no, unnest(lines) AS line
              FROM files)
    ), split AS (
        SELECT path, line_no, line,
               CASE WHEN array_to_string(pieces, '') = line || ',' THEN
                   [if(piece[1] = '"', replace(piece[2:-3], '""', '"'), piece[:-2])
                    FOR piece IN pieces] END AS fields
        FROM pieces
    ), headers AS (
        SELECT path, [lower(trim(field, ' ')) FOR field IN fields] AS header
        FROM split WHERE line_no = 1
    ), records AS (
        SELECT *, coalesce(len(fields) = len(header), false) AS well_shaped
        FROM split JOIN headers USING (path) WHERE line_no > 1 AND line <> ''
    )"""


def _is_integer(expr: str) -> str:
    return f"(regexp_full_match({expr}, '-?[0-9]+') AND try_cast({expr} AS bigint) IS NOT NULL)"


def _is_time(expr: str, time_format: str) -> str:
    round_trip = f"strftime(try_strptime({expr}, '{time_format}'), '{time_format}')"
    return f"coalesce({round_trip} = {expr} AND {expr} >= '0001', false)"


PARSED_USER_FILES = f"""
    {_CSV_LINES}, judged AS (
        SELECT *, nullif(fields[list_position(header, 'user_id')], '') AS id_text,
               nullif(fields[list_position(header, 'updated_at')], '') AS time_text,
               CASE WHEN NOT well_shaped THEN 'bad_shape'
                    WHEN id_text IS NOT NULL AND NOT {_is_integer("trim(id_text, ' ')")}
                        THEN 'bad_user_id'
                    WHEN time_text IS NOT NULL AND NOT {_is_time("time_text", "%Y-%m-%d %H:%M:%S")}
                        THEN 'bad_updated_at'
                    ELSE 'ok' END AS status
        FROM records
    )
    SELECT path, line_no, status, try_cast(id_text AS bigint) AS user_id,
           nullif(fields[list_position(header, 'location')], '') AS location,
           nullif(fields[list_position(header, 'account_status')], '') AS account_status,
           try_cast(time_text AS timestamp) AS updated_at, NULL AS raw_line
    FROM judged WHERE status = 'ok'
    UNION ALL
    SELECT path, line_no, status, NULL, NULL, NULL, NULL, line FROM judged WHERE status <> 'ok'
"""

INFERRED_CSV_TYPES = f"""
    {_CSV_LINES}, cells AS (
        SELECT path, position, column_name, fields[position] AS cell
        FROM (SELECT path, generate_subscripts(header, 1)::int AS position,
                     unnest(header) AS column_name FROM headers)
        LEFT JOIN (SELECT path AS record_path, fields FROM records WHERE well_shaped)
            ON record_path = path AND fields[position] <> ''
    )
    SELECT path, position, column_name,
           CASE WHEN count(cell) = 0 THEN 'string'
                WHEN bool_and({_is_integer("cell")}) THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
                WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
                WHEN bool_and({_is_time("cell", "%Y-%m-%d")}) THEN 'date'
                WHEN bool_and({_is_time("cell", "%Y-%m-%d %H:%M:%S")}) THEN 'timestamp'
                ELSE 'string' END AS inferred_type,
           count(cell) AS value_count,
           inferred_type IN ('bigint', 'double') AND bool_or(regexp_matches(cell, '^0[0-9]'))
               AS loses_zeros
    FROM cells GROUP BY path, position, column_name
"""


def _json_text(path: str) -> str:
    return f"CASE WHEN json_type(item, '$.{path}') = 'VARCHAR' THEN item ->> '$.{path}' END"


def _json_integer(path: str) -> str:
    value = f"try_cast(item ->> '$.{path}' AS bigint)"
    return f"CASE WHEN json_type(item, '$.{path}') IN ('BIGINT', 'UBIGINT') THEN {value} END"


PARSED_ARTICLE_FILES = f"""
    WITH files AS (
        SELECT path, CASE WHEN json_valid(content) THEN content::json END AS document,
               CASE json_type(document) WHEN 'OBJECT' THEN [document]
                                        WHEN 'ARRAY' THEN json_extract(document, '$[*]')
               END AS items,
               coalesce(len([1 FOR item IN items IF json_type(item) = 'OBJECT']) = len(items),
                        false) AS sound
        FROM landing_files WHERE regexp_full_match(path, '[^/]*/dim_articles[.]json')
    )
    SELECT path, record_no, 'ok' AS status, {_json_integer("article_id")} AS article_id,
           {_json_integer("author_id")} AS author_id, {_json_text("title")} AS title,
           {_json_text("category")} AS category,
           CASE WHEN {_is_time(_json_text("publish_date"), "%Y-%m-%d")}
                THEN (item ->> '$.publish_date')::date END AS publish_date,
           {_json_text("language")} AS language,
           CASE WHEN json_type(item, '$.tags') = 'ARRAY'
                 AND list_has_all(['VARCHAR'], json_type(item, '$.tags[*]'))
                THEN json_extract_string(item, '$.tags[*]') END AS tags,
           {_json_text("source.system")} AS source_system,
           {_json_integer("source.revision")} AS source_revision
    FROM (SELECT path, generate_subscripts(items, 1)::int AS record_no, unnest(items) AS item
          FROM files WHERE sound)
    UNION ALL BY NAME
    SELECT path, 0 AS record_no, 'corrupt' AS status FROM files WHERE NOT sound
"""

# Expected results of the individual steps.

ALL_AD_REPORTS = "SELECT * FROM ad_reports"
ALL_ARTICLE_VERSIONS = "SELECT * FROM raw_articles"
ALL_USER_VERSIONS = "SELECT * FROM raw_users"
ALL_ARTICLE_UPDATES = "SELECT * FROM article_updates"
UNNUMBERED_ARTICLE_UPDATES = "SELECT * EXCLUDE (load_no) FROM article_updates"
ACTIVE_USER_VERSIONS = "SELECT * FROM raw_users WHERE account_status = 'active'"
ARTICLE_ATTRIBUTES = (
    "SELECT title, category, author_id, publish_date, language FROM raw_articles"
)
LATEST_USER_VERSIONS = f"SELECT * FROM {LATEST_USERS}"

ARTICLES_AFTER_UPDATES = f"""
    SELECT * EXCLUDE (load_no) FROM {select_latest("article_updates")}
    UNION ALL
    SELECT * FROM {LATEST_ARTICLES} old
    ANTI JOIN article_updates new ON old.article_id IS NOT DISTINCT FROM new.article_id
"""

REVENUE_WITH_NAMES = _nullify_empty_partition_values(f"""
    SELECT ad_id, article_id, event_date, revenue, advertiser, name AS author_name
    FROM {LATEST_REPORTS}
    LEFT JOIN {LATEST_ADS} USING (ad_id)
    LEFT JOIN {LATEST_ARTICLES} USING (article_id)
    LEFT JOIN {LATEST_AUTHORS} USING (author_id)
""")

REVENUE_WITH_MASKED_NAMES = f"""
    SELECT ad_id, article_id, event_date, revenue, '*****' AS advertiser, '******' AS author_name
    FROM {LATEST_REPORTS}
"""

_ARTICLE_AUTHOR_SELECT = f"SELECT article_id, author_id, title, name AS author_name, department FROM {LATEST_ARTICLES}"
ARTICLES_WITH_OPTIONAL_AUTHOR = (
    f"{_ARTICLE_AUTHOR_SELECT} LEFT JOIN {LATEST_AUTHORS} USING (author_id)"
)
ARTICLES_WITH_KNOWN_AUTHOR = (
    f"{_ARTICLE_AUTHOR_SELECT} JOIN {LATEST_AUTHORS} USING (author_id)"
)

ARTICLE_LANGUAGES_AND_AUTHORS = f"""
    SELECT article_id, language AS article_language, name AS author_name
    FROM {LATEST_ARTICLES} LEFT JOIN {LATEST_AUTHORS} USING (author_id)
"""

POSSIBLE_PLACEMENTS = """
    SELECT DISTINCT article_id, ad_id
    FROM raw_articles JOIN raw_ads ON article_id IS NOT NULL AND ad_id IS NOT NULL
"""

PANEL_AD_ASSIGNMENTS = f"""
    SELECT article_id, user_id, ad_id
    FROM (SELECT DISTINCT article_id, user_id
          FROM raw_articles JOIN panel_users ON article_id IS NOT NULL AND user_id IS NOT NULL)
    LEFT JOIN (SELECT DISTINCT ad_id FROM raw_ads WHERE ad_id IS NOT NULL)
        ON ({draw("pair_flag", hash_key("user_id", "article_id"))} > 0.5)
         = ({draw("ad_flag", hash_key("ad_id"))} > 0.5)
"""

ARTICLE_HASH_KEYS = f"""
    SELECT DISTINCT article_id, author_id, {_ARTICLE_KEY} AS dim_articles_hash_key FROM raw_articles
"""

FACT_HASH_KEYS = f"""
    SELECT DISTINCT article_id, user_id, ad_id,
           {_ENGAGEMENT_KEY} AS fact_article_engagement_hash_key,
           {_AD_FACT_KEY} AS fact_ad_performance_hash_key
    FROM page_views
"""

VIEWS_WITH_LOAD_TIME = """
    SELECT DISTINCT view_id, TIMESTAMP '2025-05-01' AS event_timestamp,
           DATE '2025-05-01' AS event_date
    FROM page_views
"""

REPORT_CTR = (
    f"SELECT report_id, impression, clicks, {ROUNDED_CTR} FROM {DISTINCT_REPORTS}"
)
REPORT_CPC = f"SELECT report_id, clicks, cost, {ROUNDED_CPC} FROM {DISTINCT_REPORTS}"
REPORT_RPM = (
    f"SELECT report_id, impression, revenue, {ROUNDED_RPM} FROM {DISTINCT_REPORTS}"
)
REPORT_KPIS = f"SELECT * EXCLUDE (reported_at), {ROUNDED_KPIS} FROM {DISTINCT_REPORTS}"

USER_FLAGS = f"""
    SELECT user_id, {draw("ads_flag", hash_key("user_id"))} AS draw, (draw > 0.5)::int AS ads_flag
    FROM (SELECT DISTINCT user_id FROM raw_users WHERE user_id IS NOT NULL)
"""

_DISTINCT_VIEW_KEYS = "(SELECT DISTINCT article_id, user_id, ad_id FROM page_views)"
SYNTHETIC_READ_TIMES = f"SELECT *, {_drawn(_ENGAGEMENT_KEY, 'read_time_seconds')} FROM {_DISTINCT_VIEW_KEYS}"
SYNTHETIC_SCROLL_DEPTHS = (
    f"SELECT *, {_drawn(_ENGAGEMENT_KEY, 'scroll_depth')} FROM {_DISTINCT_VIEW_KEYS}"
)
SYNTHETIC_AD_CLICKS = (
    f"SELECT *, {_drawn(_ENGAGEMENT_KEY, 'clicked_ad')} FROM {_DISTINCT_VIEW_KEYS}"
)

_DISTINCT_REPORT_KEYS = "(SELECT DISTINCT article_id, ad_id FROM ad_reports)"
SYNTHETIC_IMPRESSIONS = (
    f"SELECT *, {_drawn(_AD_FACT_KEY, 'impression')} FROM {_DISTINCT_REPORT_KEYS}"
)
SYNTHETIC_CLICKS = (
    f"SELECT *, {_drawn(_AD_FACT_KEY, 'clicks')} FROM {_DISTINCT_REPORT_KEYS}"
)
SYNTHETIC_COSTS = (
    f"SELECT *, {_drawn(_AD_FACT_KEY, 'cost')} FROM {_DISTINCT_REPORT_KEYS}"
)
SYNTHETIC_REVENUES = (
    f"SELECT *, {_drawn(_AD_FACT_KEY, 'revenue')} FROM {_DISTINCT_REPORT_KEYS}"
)

SYNTHETIC_DELIVERY = f"""
    SELECT *, DATE '2025-05-01' AS event_date, {_AD_FACT_KEY} AS fact_ad_performance_hash_key,
           {_drawn(_AD_FACT_KEY, "impression", "clicks", "cost", "revenue")}
    FROM {_DISTINCT_REPORT_KEYS}
"""

USER_KEYS_AFTER_DELETES = f"""
    WITH held AS (
        SELECT *, dense_rank() OVER (ORDER BY load_no) AS turn,
               load_no = max(load_no) OVER () AS is_last
        FROM {select_latest("user_snapshots", "user_id, load_no")}
    ), members AS (
        SELECT user_id, {hash_key("user_id")} AS dim_users_hash_key, min(load_no) AS first_load_no,
               max(load_no) AS last_load_no, (count(*) FILTER (gap > 1))::int AS times_returned,
               bool_or(is_last) AS is_current, max(location) FILTER (is_last) AS location
        FROM (SELECT *, turn - lag(turn) OVER (PARTITION BY user_id ORDER BY turn) AS gap FROM held)
        GROUP BY user_id
    )
    SELECT user_id, dim_users_hash_key,
           row_number() OVER (ORDER BY first_load_no, dim_users_hash_key) AS dim_users_sk_id,
           * EXCLUDE (user_id, dim_users_hash_key)
    FROM members
"""


def _log_totals_sql(
    log_table: str,
    measure: str,
    clean_filter: str,
    rejected_filter: str,
    fact_sql: str,
    fact_name: str,
) -> str:
    checksum = f"coalesce(sum(('0x' || left({fact_name}_hash_key, 6))::bigint), 0)"
    clean_sql = f"SELECT DISTINCT * FROM {log_table} WHERE {clean_filter}"
    layer_queries = {
        "bronze": f"FROM {log_table}",
        "clean": clean_sql,
        "quarantine": f"SELECT DISTINCT * FROM {log_table} WHERE {rejected_filter}",
        "gold": f"WITH clean AS ({clean_sql}) FROM (WITH {log_table} AS (FROM clean) FROM ({fact_sql}))",
    }
    return " UNION ALL ".join(f"""
        SELECT '{log_table}' AS log_name, '{layer}' AS layer, count(*) AS row_count,
               coalesce(sum({measure}), 0)::bigint AS measure_total,
               ({checksum if layer == "gold" else "NULL"})::bigint AS key_checksum
        FROM ({query})
        """ for layer, query in layer_queries.items())


_VIEW_TOTALS = _log_totals_sql(
    "page_views",
    "read_time_seconds",
    f"view_id NOT IN (SELECT view_id FROM ({QUARANTINED_VIEWS}))",
    f"view_id IN (SELECT view_id FROM ({QUARANTINED_VIEWS}))",
    OBSERVED_ENGAGEMENT,
    "fact_article_engagement",
)
_REPORT_TOTALS = _log_totals_sql(
    "ad_reports",
    "impression",
    f"report_id IN (SELECT report_id FROM ({REPORT_STATUSES}) WHERE status = 'accepted')",
    f"report_id IN (SELECT report_id FROM ({REPORT_STATUSES}) WHERE status = 'rejected')",
    OBSERVED_AD_PERFORMANCE,
    "fact_ad_performance",
)
LOG_TOTALS_BY_LAYER = f"{_VIEW_TOTALS} UNION ALL {_REPORT_TOTALS}"
