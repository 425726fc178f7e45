"""Compare every job that has an exact result with its reference SQL query.

Each job runs on sample, empty and edge-case ("awkward") tables. The edge-case run uses the salted
joins and sliced windows that are applied to large datasets.
"""

from __future__ import annotations

import pytest

from starmart.graphs import duckdb_sql as graphs_sql
from starmart.graphs import jobs as graphs
from starmart.maintenance import duckdb_sql as maintenance_sql
from starmart.maintenance import jobs as maintenance
from starmart.models import duckdb_sql as models_sql
from starmart.models import jobs as models
from starmart.plans import duckdb_sql as loads_sql
from starmart.plans import jobs as loads
from starmart.plans import steps
from starmart.quality import duckdb_sql as quality_sql
from starmart.quality import jobs as quality
from starmart.reports import duckdb_sql as reports_sql
from starmart.reports import jobs as reports
from starmart.streaming import duckdb_sql as streaming_sql
from starmart.streaming import jobs as streaming
from tests.support import assert_matches_sql, get_physical_plan

SQL_BY_JOB = {
    loads.file_manifest: loads_sql.FILE_MANIFEST,
    loads.scan_csv: loads_sql.PARSED_USER_FILES,
    loads.infer_csv_schema: loads_sql.INFERRED_CSV_TYPES,
    loads.scan_json: loads_sql.PARSED_ARTICLE_FILES,
    loads.ingest_parquet: loads_sql.ARRIVALS_BY_DATE,
    loads.ingest_append: loads_sql.GROWTH_BY_LOAD,
    loads.dim_users: loads_sql.USER_DIMENSION,
    loads.dim_authors: loads_sql.AUTHOR_DIMENSION,
    loads.dim_ads: loads_sql.AD_DIMENSION,
    loads.dim_articles: loads_sql.ARTICLE_DIMENSION,
    loads.load_silver: loads_sql.BRONZE_ROWS_PER_MEMBER,
    loads.dim_articles_updated: loads_sql.UPSERTED_ARTICLE_DIMENSION,
    loads.surrogate_key: loads_sql.USER_KEYS_AFTER_RELOADS,
    loads.surrogate_key_after_deletes: loads_sql.USER_KEYS_AFTER_DELETES,
    loads.upsert: loads_sql.MERGED_ARTICLES,
    loads.fact_article_engagement: loads_sql.SYNTHETIC_ENGAGEMENT,
    loads.fact_ad_performance: loads_sql.SYNTHETIC_AD_PERFORMANCE,
    loads.publish_gold: loads_sql.GOLD_TOTALS_BY_NAME,
    loads.republish_ad_performance: loads_sql.REPUBLISHED_AD_PERFORMANCE,
    loads.republish_article_engagement: loads_sql.REPUBLISHED_ENGAGEMENT,
    loads.resume_gold_after_stop: loads_sql.GOLD_TOTALS_BY_STAGE,
    loads.observed_engagement_fact: loads_sql.OBSERVED_ENGAGEMENT,
    loads.observed_ad_fact: loads_sql.OBSERVED_AD_PERFORMANCE,
    loads.logs_to_gold: loads_sql.LOG_TOTALS_BY_LAYER,
    steps.scan_parquet: loads_sql.ALL_AD_REPORTS,
    steps.ingest_file: loads_sql.ALL_ARTICLE_VERSIONS,
    steps.scan_table: loads_sql.ALL_USER_VERSIONS,
    steps.write_overwrite: loads_sql.ALL_ARTICLE_UPDATES,
    steps.create_or_upsert: loads_sql.ARTICLES_AFTER_UPDATES,
    steps.write_partitioned: loads_sql.REVENUE_WITH_NAMES,
    steps.project_columns: loads_sql.ARTICLE_ATTRIBUTES,
    steps.rename_columns: loads_sql.ARTICLE_LANGUAGES_AND_AUTHORS,
    steps.drop_columns: loads_sql.UNNUMBERED_ARTICLE_UPDATES,
    steps.filter_rows: loads_sql.ACTIVE_USER_VERSIONS,
    steps.mask_columns: loads_sql.REVENUE_WITH_MASKED_NAMES,
    steps.possible_placements: loads_sql.POSSIBLE_PLACEMENTS,
    steps.left_lookup_join: loads_sql.ARTICLES_WITH_OPTIONAL_AUTHOR,
    steps.inner_lookup_join: loads_sql.ARTICLES_WITH_KNOWN_AUTHOR,
    steps.bucket_fanout_join: loads_sql.PANEL_AD_ASSIGNMENTS,
    steps.dedup_by_key: loads_sql.LATEST_USER_VERSIONS,
    steps.dimension_hash_key: loads_sql.ARTICLE_HASH_KEYS,
    steps.fact_hash_key: loads_sql.FACT_HASH_KEYS,
    steps.stamp_load_time: loads_sql.VIEWS_WITH_LOAD_TIME,
    steps.kpi_ctr: loads_sql.REPORT_CTR,
    steps.kpi_cpc: loads_sql.REPORT_CPC,
    steps.kpi_rpm: loads_sql.REPORT_RPM,
    steps.add_kpis: loads_sql.REPORT_KPIS,
    steps.gen_random_flag: loads_sql.USER_FLAGS,
    steps.gen_read_time: loads_sql.SYNTHETIC_READ_TIMES,
    steps.gen_scroll_depth: loads_sql.SYNTHETIC_SCROLL_DEPTHS,
    steps.gen_clicked_ad: loads_sql.SYNTHETIC_AD_CLICKS,
    steps.gen_impressions: loads_sql.SYNTHETIC_IMPRESSIONS,
    steps.gen_clicks: loads_sql.SYNTHETIC_CLICKS,
    steps.gen_cost: loads_sql.SYNTHETIC_COSTS,
    steps.gen_revenue: loads_sql.SYNTHETIC_REVENUES,
    steps.synthetic_delivery: loads_sql.SYNTHETIC_DELIVERY,
    maintenance.dim_users_history: maintenance_sql.USER_HISTORY,
    maintenance.views_with_location_at_time: maintenance_sql.VIEWS_WITH_LOCATION,
    maintenance.article_change_feed: maintenance_sql.ARTICLE_CHANGES,
    maintenance.late_article_members: maintenance_sql.LATE_ARTICLES,
    maintenance.restate_ad_days: maintenance_sql.RESTATED_DAYS,
    maintenance.erase_closed_users: maintenance_sql.ERASED_USERS,
    maintenance.masked_engagement_export: maintenance_sql.MASKED_VIEWS,
    maintenance.fact_key_migration: maintenance_sql.ENGAGEMENT_KEY_MAPPING,
    maintenance.stale_fact_audit: maintenance_sql.STALE_ENGAGEMENT_ROWS,
    maintenance.refresh_fact_attributes: maintenance_sql.REFRESHED_ENGAGEMENT,
    quality.bronze_profile: quality_sql.COLUMN_PROFILES,
    quality.duplicate_key_audit: quality_sql.DUPLICATE_KEYS,
    quality.orphan_key_audit: quality_sql.FOREIGN_KEY_COVERAGE,
    quality.validate_page_views: quality_sql.QUARANTINED_VIEWS,
    quality.validate_ad_reports: quality_sql.REPORT_STATUSES,
    quality.landing_schema_drift: quality_sql.HEADER_DRIFT,
    quality.reconcile_views_with_reports: quality_sql.VIEW_REPORT_RECONCILIATION,
    quality.view_arrival_delays: quality_sql.ARRIVAL_DELAYS,
    reports.advertiser_daily_kpis: reports_sql.ADVERTISER_DAILY_KPIS,
    reports.ad_kpi_cube: reports_sql.KPI_CUBE,
    reports.best_ads_per_article: reports_sql.TOP_ADS_PER_ARTICLE,
    reports.ctr_anomalies: reports_sql.CTR_ANOMALIES,
    reports.ad_frequency_response: reports_sql.FREQUENCY_RESPONSE,
    reports.ads_flag_comparison: reports_sql.FLAG_COMPARISON,
    reports.article_revenue_ranking: reports_sql.ARTICLE_REVENUE_RANKING,
    reports.revenue_by_location: reports_sql.REVENUE_BY_LOCATION,
    reports.author_scorecard: reports_sql.AUTHOR_SCORECARD,
    reports.gold_star_report: reports_sql.STAR_REPORT,
    reports.article_engagement_summary: reports_sql.ARTICLE_ENGAGEMENT,
    reports.engagement_funnel: reports_sql.ENGAGEMENT_FUNNEL,
    reports.top_articles_by_location: reports_sql.TOP_ARTICLES_BY_LOCATION,
    reports.article_age_curve: reports_sql.AGE_CURVE,
    reports.traffic_sources: reports_sql.TRAFFIC_SOURCES,
    reports.reader_sessions: reports_sql.READER_SESSIONS,
    reports.active_readers: reports_sql.ACTIVE_READERS,
    reports.reader_retention: reports_sql.RETENTION,
    reports.burst_readers: reports_sql.BURST_READERS,
    reports.approx_heavy_keys: reports_sql.HEAVY_HITTERS,
    graphs.next_articles: graphs_sql.NEXT_ARTICLES,
    graphs.article_rank: graphs_sql.ARTICLE_RANKS,
    graphs.reader_identity_groups: graphs_sql.IDENTITY_GROUPS,
    graphs.similar_audience_articles: graphs_sql.SIMILAR_AUDIENCES,
    models.ad_article_click_factors: models_sql.CLICK_FACTORS,
    streaming.stream_landing_files: streaming_sql.FILE_LEDGER,
    streaming.stream_bronze_views: streaming_sql.LANDED_VIEWS,
    streaming.stream_engagement_fact: loads_sql.OBSERVED_ENGAGEMENT,
    streaming.stream_ad_kpis: streaming_sql.AD_DAY_KPIS,
    streaming.stream_hourly_engagement: streaming_sql.HOURLY_ENGAGEMENT,
    streaming.stream_trending_articles: streaming_sql.TRENDING_ARTICLES,
    streaming.stream_device_sessions: streaming_sql.DEVICE_SESSIONS,
}

UNWANTED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, demanding_spark, folders, job, tables):
    result = job(demanding_spark if tables == "awkward" else spark, folders[tables])
    assert not [
        operator
        for operator in UNWANTED_OPERATORS
        if operator in get_physical_plan(result)
    ]
    assert_matches_sql(result, SQL_BY_JOB[job], folders[tables])
