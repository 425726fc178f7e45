"""Job entry points that run the reports on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import gold
from starmart.plans.extracts import prepare_warehouse
from starmart.plans.silver import ADS, ARTICLES
from starmart.reports import advertising, audience, content, estimates, revenue
from starmart.session import run_concurrently
from starmart.sources.raw import RawTables
from starmart.storage.warehouse import Warehouse


def advertiser_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily delivery and KPIs per advertiser, with 7-day CTR and month-to-date spend."""
    raw = RawTables(spark, data_dir)
    return advertising.compute_advertiser_daily_kpis(raw.ad_reports, raw.ads)


def ad_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by ad type, format and article category, with all subtotals."""
    raw = RawTables(spark, data_dir)
    return advertising.build_kpi_cube(raw.ad_reports, raw.ads, raw.articles)


def best_ads_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's top two ads by CTR among those with at least 1,000 impressions."""
    return advertising.get_top_ads_per_article(RawTables(spark, data_dir).ad_reports)


def ctr_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when an ad's CTR at least doubled or halved relative to the prior 14 days."""
    return advertising.detect_ctr_anomalies(RawTables(spark, data_dir).ad_reports)


def ad_frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how an ad's click rate changes with repeated exposure to the same reader."""
    return advertising.compute_frequency_response(RawTables(spark, data_dir).page_views)


def ads_flag_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare click rates between the two randomly assigned reader groups, per ad type."""
    raw = RawTables(spark, data_dir)
    return advertising.compare_flag_groups(raw.page_views, raw.ads)


def article_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles by ad revenue, with the cumulative share to show revenue concentration."""
    return revenue.rank_articles_by_revenue(RawTables(spark, data_dir).ad_reports)


def revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate reported revenue to reader locations based on each ad's views."""
    raw = RawTables(spark, data_dir)
    return revenue.get_revenue_by_location(raw.ad_reports, raw.page_views, raw.users)


def author_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's total and off-language article counts, audience and revenue."""
    raw = RawTables(spark, data_dir)
    return revenue.build_author_scorecard(
        raw.authors, raw.articles, raw.page_views, raw.ad_reports
    )


def gold_star_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish both observed fact tables and query the star schema by advertiser and month."""
    raw = RawTables(spark, data_dir)
    warehouse = prepare_warehouse(raw, warehouse)
    sources = {
        gold.publish_observed_engagement: raw.page_views,
        gold.publish_observed_ad_performance: raw.ad_reports,
    }
    run_concurrently(
        spark, lambda publish: publish(sources[publish], warehouse), sources
    )
    return revenue.build_star_report(
        gold.OBSERVED_ENGAGEMENT.read(warehouse.gold),
        gold.OBSERVED_AD_PERFORMANCE.read(warehouse.gold),
        warehouse.silver.read(ADS.name),
        warehouse.silver.read(ARTICLES.name),
    )


def article_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each article's audience, read time, scroll depth and ad clicks."""
    raw = RawTables(spark, data_dir)
    return content.summarize_engagement(raw.page_views, raw.articles)


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views at each funnel stage (open, read, scroll, click) by category and language."""
    raw = RawTables(spark, data_dir)
    return content.build_engagement_funnel(raw.page_views, raw.articles)


def top_articles_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles by distinct readers for each reader location and week."""
    raw = RawTables(spark, data_dir)
    return content.get_top_articles_by_location(raw.page_views, raw.users)


def article_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's cumulative share of views by article age."""
    raw = RawTables(spark, data_dir)
    return content.compute_age_curve(raw.page_views, raw.articles)


def traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize audience, read time and ad click rate by referrer host."""
    return content.summarize_traffic_sources(RawTables(spark, data_dir).page_views)


def reader_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each signed-in reader's page views."""
    return audience.sessionize_views(RawTables(spark, data_dir).page_views)


def active_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active readers, and new readers, for each day."""
    return audience.active_readers(RawTables(spark, data_dir).page_views)


def reader_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each weekly cohort of new readers."""
    return audience.retention(RawTables(spark, data_dir).page_views)


def burst_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts with bot-like bursts of page views and count their suspect ad clicks."""
    return audience.detect_burst_readers(RawTables(spark, data_dir).page_views)


def approx_ad_reach(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store a sketch of readers per ad and day, and estimate daily, weekly and total reach."""
    sketches = estimates.build_daily_reach_sketches(
        RawTables(spark, data_dir).page_views
    )
    stored = (warehouse or Warehouse.sandbox(spark)).gold.store(
        "ad_reach_sketches", sketches
    )
    return estimates.estimate_reach_by_period(stored)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the combined and shared audience sizes for each pair of advertisers."""
    raw = RawTables(spark, data_dir)
    return estimates.estimate_audience_overlap(raw.page_views, raw.ads)


def approx_read_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate read time and scroll depth quantiles per article category."""
    raw = RawTables(spark, data_dir)
    return estimates.estimate_quantiles(raw.page_views, raw.articles)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among the article, user, ad and device IDs in the page view log."""
    columns = ["article_id", "user_id", "ad_id", "device_id"]
    return estimates.find_heavy_hitters(RawTables(spark, data_dir).page_views, columns)
