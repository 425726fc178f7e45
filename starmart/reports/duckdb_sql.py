"""DuckDB reference queries for the reports, and exact baselines for the approximate ones."""

from __future__ import annotations

from starmart.duckdb_sql import (
    AD_CLICK,
    LATEST_ADS,
    LATEST_ARTICLES,
    LATEST_AUTHORS,
    DELIVERY_TOTALS,
    EXACT_KPIS,
    EXACT_RPM,
    LATEST_REPORTS,
    LATEST_USERS,
    DISTINCT_VIEWS,
    draw,
    finite_sum,
    hash_key,
    rate,
    normalize_label,
    round_half_up,
)
from starmart.plans.duckdb_sql import (
    AD_DIMENSION,
    ARTICLE_DIMENSION,
    OBSERVED_AD_PERFORMANCE,
    OBSERVED_ENGAGEMENT,
)

_VALID_READ_TIME_FILTER = "FILTER (read_time_seconds BETWEEN 0 AND 300)"
_READ_SECONDS = f"coalesce(sum(read_time_seconds) {_VALID_READ_TIME_FILTER}, 0)::bigint AS read_seconds"
_TIMESTAMPED_USER_VIEWS = f"(SELECT * FROM {DISTINCT_VIEWS} WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL)"

ADVERTISER_DAILY_KPIS = f"""
    SELECT *, {EXACT_KPIS},
           {rate("(sum(clicks) OVER last_week)", "(sum(impression) OVER last_week)")} AS ctr_7d,
           sum(cost) OVER (PARTITION BY advertiser, date_trunc('month', event_date)
                           ORDER BY event_date) AS month_cost
    FROM (SELECT advertiser, event_date, {DELIVERY_TOTALS}
          FROM {LATEST_REPORTS} LEFT JOIN {LATEST_ADS} USING (ad_id)
          WHERE event_date IS NOT NULL GROUP BY ALL)
    WINDOW last_week AS (PARTITION BY advertiser ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING)
"""

KPI_CUBE = f"""
    SELECT *, {EXACT_KPIS}
    FROM (SELECT grouping(ad_type, format, category)::int AS level, ad_type, format, category,
                 {DELIVERY_TOTALS}
          FROM {LATEST_REPORTS}
          LEFT JOIN {LATEST_ADS} USING (ad_id) LEFT JOIN {LATEST_ARTICLES} USING (article_id)
          GROUP BY CUBE (ad_type, format, category) HAVING count(*) > 0)
"""

TOP_ADS_PER_ARTICLE = f"""
    SELECT article_id,
           row_number() OVER (PARTITION BY article_id
                              ORDER BY clicks / impression DESC, impression DESC, ad_id)::int
               AS ad_rank,
           ad_id, impression, clicks, clicks / impression AS calc_ctr
    FROM (SELECT article_id, ad_id, {DELIVERY_TOTALS} FROM {LATEST_REPORTS} GROUP BY ALL)
    WHERE article_id IS NOT NULL AND ad_id IS NOT NULL AND impression >= 1000
    QUALIFY ad_rank <= 2
"""

CTR_ANOMALIES = f"""
    WITH days AS (
        SELECT ad_id, event_date, {DELIVERY_TOTALS} FROM {LATEST_REPORTS} GROUP BY ALL
    ), compared AS (
        SELECT today.ad_id, today.event_date, today.impression, today.clicks,
               sum(past.impression) AS past_impression, sum(past.clicks) AS past_clicks
        FROM days today
        JOIN days past ON past.ad_id = today.ad_id
                      AND today.event_date - past.event_date BETWEEN 1 AND 14
        GROUP BY ALL
    )
    SELECT ad_id, event_date, impression, clicks, clicks / impression AS calc_ctr,
           past_clicks / past_impression AS baseline_ctr,
           CASE WHEN clicks * past_impression >= 2 * past_clicks * impression THEN 'spike'
                WHEN 2 * clicks * past_impression <= past_clicks * impression THEN 'drop'
           END AS direction
    FROM compared
    WHERE least(impression, past_impression) >= 1000 AND past_clicks > 0 AND direction IS NOT NULL
"""

FREQUENCY_RESPONSE = f"""
    SELECT ad_id, exposure, count(*) AS views, count(DISTINCT user_id) AS readers,
           count(*) FILTER (clicked_ad = 1) AS ad_clicks, ad_clicks / views AS click_rate
    FROM (SELECT *, least(row_number() OVER (PARTITION BY user_id, ad_id
                                             ORDER BY event_timestamp, view_id), 10)::int
                        AS exposure
          FROM {_TIMESTAMPED_USER_VIEWS} WHERE ad_id IS NOT NULL)
    GROUP BY ad_id, exposure
"""

FLAG_COMPARISON = f"""
    SELECT ad_type, count(*) FILTER (NOT flag) AS readers_0, count(*) FILTER (flag) AS readers_1,
           avg(rate) FILTER (NOT flag) AS rate_0, avg(rate) FILTER (flag) AS rate_1,
           sqrt(var_samp(rate) FILTER (NOT flag) / readers_0
                + var_samp(rate) FILTER (flag) / readers_1) AS standard_error
    FROM (SELECT ad_type, {draw("ads_flag", hash_key("user_id"))} > 0.5 AS flag,
                 count(*) FILTER (clicked_ad = 1) / count(*) AS rate
          FROM {DISTINCT_VIEWS} LEFT JOIN {LATEST_ADS} USING (ad_id)
          WHERE user_id IS NOT NULL AND ad_id IS NOT NULL GROUP BY ad_type, user_id)
    GROUP BY ad_type
"""

ARTICLE_REVENUE_RANKING = f"""
    SELECT *, row_number() OVER ranking AS revenue_rank,
           (sum(revenue_cents) OVER ranking)::bigint AS cumulative_cents,
           cumulative_cents / sum(revenue_cents) OVER () AS cumulative_share
    FROM (SELECT article_id, sum(({round_half_up("revenue", 2)} * 100)::bigint)::bigint AS revenue_cents
          FROM {LATEST_REPORTS} WHERE article_id IS NOT NULL AND isfinite(revenue)
          GROUP BY article_id HAVING revenue_cents > 0)
    WINDOW ranking AS (ORDER BY revenue_cents DESC, article_id)
"""

REVENUE_BY_LOCATION = f"""
    SELECT view_id IS NOT NULL AS allocated, location, count(view_id) AS views,
           {finite_sum("share")} AS revenue
    FROM (SELECT *, revenue / count(*) OVER (PARTITION BY report_id) AS share
          FROM {LATEST_REPORTS}
          LEFT JOIN (SELECT *, event_timestamp::date AS event_date FROM {DISTINCT_VIEWS})
              USING (ad_id, article_id, event_date))
    LEFT JOIN {LATEST_USERS} USING (user_id)
    GROUP BY ALL
"""

AUTHOR_SCORECARD = f"""
    WITH written AS (SELECT * FROM {LATEST_ARTICLES}),
         viewed AS (SELECT * FROM page_views JOIN written USING (article_id)),
         sold AS (SELECT * FROM {LATEST_REPORTS} JOIN written USING (article_id))
    SELECT *, {EXACT_RPM}
    FROM (
        SELECT author_id, name AS author_name, department,
               (SELECT count(*) FROM written
                WHERE author_id = staff.author_id AND article_id IS NOT NULL) AS articles,
               (SELECT count(*) FROM written
                WHERE author_id = staff.author_id AND article_id IS NOT NULL
                  AND {normalize_label("language")} <> {normalize_label("language_specialization")})
                   AS off_language_articles,
               (SELECT count(DISTINCT view_id) FROM viewed WHERE author_id = staff.author_id)
                   AS views,
               (SELECT count(DISTINCT user_id) FROM viewed WHERE author_id = staff.author_id)
                   AS readers,
               (SELECT coalesce(sum(impression), 0)::bigint FROM sold
                WHERE author_id = staff.author_id) AS impression,
               (SELECT {finite_sum("revenue")} FROM sold WHERE author_id = staff.author_id)
                   AS revenue
        FROM {LATEST_AUTHORS} staff WHERE author_id IS NOT NULL)
"""

STAR_REPORT = f"""
    SELECT *, {EXACT_RPM}
    FROM (
        SELECT ads.advertiser, date_trunc('month', articles.publish_date)::date AS publish_month,
               count(fact_article_engagement_hash_key) AS engagement_rows,
               count(DISTINCT dim_users_sk_id) AS readers, {_READ_SECONDS},
               count(*) FILTER (clicked_ad = 1) AS clicked_rows,
               count(fact_ad_performance_hash_key) AS placement_days,
               {finite_sum("impression")} AS impression, {finite_sum("revenue")} AS revenue
        FROM (({OBSERVED_ENGAGEMENT}) UNION ALL BY NAME ({OBSERVED_AD_PERFORMANCE}))
        LEFT JOIN ({AD_DIMENSION}) ads USING (dim_ads_sk_id)
        LEFT JOIN ({ARTICLE_DIMENSION}) articles USING (dim_articles_sk_id)
        GROUP BY ALL)
"""

ARTICLE_ENGAGEMENT = f"""
    SELECT article_id, category, count(view_id) AS views, count(DISTINCT user_id) AS readers,
           avg(read_time_seconds) {_VALID_READ_TIME_FILTER} AS avg_read_time,
           median(read_time_seconds::double) {_VALID_READ_TIME_FILTER} AS median_read_time,
           avg(scroll_depth) FILTER (scroll_depth BETWEEN 0 AND 100) AS avg_scroll_depth,
           count(ad_id) AS ad_views, count(*) FILTER ({AD_CLICK}) AS ad_clicks
    FROM {LATEST_ARTICLES} LEFT JOIN {DISTINCT_VIEWS} USING (article_id)
    WHERE article_id IS NOT NULL GROUP BY ALL
"""

ENGAGEMENT_FUNNEL = f"""
    SELECT {normalize_label("category")} AS category, {normalize_label("language")} AS article_language,
           count(*) AS opened, count(*) FILTER (stayed) AS engaged,
           count(*) FILTER (stayed AND scrolled) AS finished,
           count(*) FILTER (stayed AND scrolled AND {AD_CLICK}) AS clicked
    FROM (SELECT *, read_time_seconds BETWEEN 30 AND 300 AS stayed,
                 scroll_depth BETWEEN 75 AND 100 AS scrolled FROM {DISTINCT_VIEWS})
    LEFT JOIN {LATEST_ARTICLES} USING (article_id)
    GROUP BY 1, 2
"""

TOP_ARTICLES_BY_LOCATION = f"""
    SELECT location, week_start,
           row_number() OVER (PARTITION BY location, week_start
                              ORDER BY readers DESC, views DESC, article_id)::int AS article_rank,
           article_id, readers, views
    FROM (SELECT {normalize_label("location")} AS location,
                 date_trunc('week', received_at)::date AS week_start, article_id,
                 count(DISTINCT user_id) AS readers, count(*) AS views
          FROM {DISTINCT_VIEWS} JOIN {LATEST_USERS} USING (user_id) GROUP BY 1, 2, 3)
    WHERE location IS NOT NULL AND article_id IS NOT NULL
    QUALIFY article_rank <= 10
"""

AGE_CURVE = f"""
    SELECT *, sum(views) OVER (PARTITION BY category ORDER BY age_days)
              / sum(views) OVER (PARTITION BY category) AS cumulative_share
    FROM (SELECT {normalize_label("category")} AS category,
                 (received_at::date - publish_date)::int AS age_days,
                 count(*) AS views, count(DISTINCT article_id) AS articles
          FROM {DISTINCT_VIEWS} JOIN {LATEST_ARTICLES} USING (article_id) GROUP BY 1, 2)
    WHERE age_days >= 0
"""

TRAFFIC_SOURCES = f"""
    SELECT {normalize_label("regexp_extract(referrer, '^ *[A-Za-z]+://([^/?#@]*@)?([^/?#: ]+)', 2)")} AS host,
           count(*) AS views, count(DISTINCT user_id) AS readers,
           avg(read_time_seconds) {_VALID_READ_TIME_FILTER} AS avg_read_time, count(ad_id) AS ad_views,
           count(*) FILTER ({AD_CLICK}) AS ad_clicks, {rate("ad_clicks", "ad_views")} AS click_rate
    FROM {DISTINCT_VIEWS} GROUP BY host
"""

READER_SESSIONS = f"""
    WITH marked AS (
        SELECT *, coalesce(event_timestamp > lag(event_timestamp) OVER reading + INTERVAL 30 MINUTE,
                           true) AS opens
        FROM {_TIMESTAMPED_USER_VIEWS}
        WINDOW reading AS (PARTITION BY user_id ORDER BY event_timestamp, view_id)
    ), numbered AS (
        SELECT *, sum(opens::int) OVER (PARTITION BY user_id ORDER BY event_timestamp, view_id)::int
                      AS session_no
        FROM marked
    )
    SELECT user_id, session_no, min(event_timestamp) AS started_at,
           max(event_timestamp) AS ended_at,
           first(article_id ORDER BY event_timestamp, view_id) AS entry_article_id,
           last(article_id ORDER BY event_timestamp, view_id) AS exit_article_id,
           count(*) AS views, count(DISTINCT article_id) AS articles, {_READ_SECONDS},
           count(*) FILTER ({AD_CLICK}) AS ad_clicks
    FROM numbered GROUP BY user_id, session_no
"""

ACTIVE_READERS = """
    WITH active AS (
        SELECT DISTINCT user_id, received_at::date AS day,
               min(received_at::date) OVER (PARTITION BY user_id) AS first_day
        FROM page_views WHERE user_id IS NOT NULL
    ), calendar AS (
        SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::date AS activity_date
        FROM active
    )
    SELECT activity_date, count(DISTINCT user_id) FILTER (day = activity_date) AS daily_readers,
           count(DISTINCT user_id) FILTER (activity_date - day < 7) AS weekly_readers,
           count(DISTINCT user_id) AS monthly_readers,
           count(DISTINCT user_id) FILTER (first_day = activity_date) AS new_readers
    FROM calendar LEFT JOIN active ON activity_date - day BETWEEN 0 AND 27
    GROUP BY activity_date
"""

RETENTION = """
    WITH weeks AS (
        SELECT user_id, date_trunc('week', received_at)::date AS week,
               min(week) OVER (PARTITION BY user_id) AS cohort_week
        FROM page_views WHERE user_id IS NOT NULL
    )
    SELECT cohort_week, ((week - cohort_week) // 7)::int AS weeks_later, cohort_size,
           count(DISTINCT user_id) AS active_readers, active_readers / cohort_size AS retention
    FROM weeks
    JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL)
        USING (cohort_week)
    GROUP BY 1, 2, 3
"""

BURST_READERS = f"""
    SELECT user_id, max(pace) AS peak_pace, count(*) FILTER (pace >= 20) AS burst_views,
           count(*) FILTER (pace >= 20 AND {AD_CLICK}) AS burst_clicks,
           min(event_timestamp) FILTER (pace >= 20) AS first_burst_at, count(*) AS views
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY event_timestamp
                                   RANGE INTERVAL 60 SECOND PRECEDING) AS pace
          FROM {_TIMESTAMPED_USER_VIEWS})
    GROUP BY user_id HAVING peak_pace >= 20
"""

HEAVY_HITTERS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS key_value, count(*) AS estimated_rows,
           (SELECT count(*) FROM page_views) AS total_rows
    FROM page_views GROUP BY {name} HAVING 200 * count(*) >= (SELECT count(*) FROM page_views)
    """ for name in ("article_id", "user_id", "ad_id", "device_id"))

EXACT_REACH = " UNION ALL ".join(
    f"""
    SELECT ad_id, '{period}' AS period, min({start})::date AS period_start,
           count(DISTINCT user_id) AS reach
    FROM page_views WHERE ad_id IS NOT NULL AND user_id IS NOT NULL GROUP BY {grouping}
    """
    for period, start, grouping in (
        ("day", "received_at", "ad_id, received_at::date"),
        (
            "week",
            "date_trunc('week', received_at)",
            "ad_id, date_trunc('week', received_at)",
        ),
        ("all", "received_at", "ad_id"),
    )
)

EXACT_AUDIENCE_OVERLAP = f"""
    WITH audiences AS (
        SELECT advertiser, list(DISTINCT user_id) AS readers
        FROM page_views JOIN {LATEST_ADS} USING (ad_id) WHERE user_id IS NOT NULL GROUP BY advertiser
    )
    SELECT a.advertiser AS advertiser_a, b.advertiser AS advertiser_b,
           len(list_distinct(a.readers || b.readers)) AS either_readers,
           len(a.readers) + len(b.readers) - either_readers AS shared_readers
    FROM audiences a JOIN audiences b ON a.advertiser < b.advertiser
"""

SORTED_MEASURES = " UNION ALL ".join(f"""
    SELECT category, '{name}' AS measure, list({name}::double ORDER BY {name}) AS sorted_values
    FROM {DISTINCT_VIEWS} LEFT JOIN {LATEST_ARTICLES} USING (article_id)
    WHERE {name} BETWEEN 0 AND {maximum} GROUP BY category
    """ for name, maximum in (("read_time_seconds", 300), ("scroll_depth", 100)))
