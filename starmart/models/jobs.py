"""Jobs that run the models on a directory of raw tables. ``warehouse`` defaults to a sandbox."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.functions.times import timestamp_literal
from starmart.models import churn, forecast, segments, view_outcomes
from starmart.models.categories import suggest_categories
from starmart.models.click_factors import fit_click_factors
from starmart.models.recommendations import recommend
from starmart.models.view_outcomes import CLICKS, READ_TIME, OutcomeModel
from starmart.sources.raw import RawTables
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Warehouse

CUTOFF = datetime(2025, 3, 15)
# Churn labels take four weeks to observe, so this cutoff is earlier.
CHURN_CUTOFF = datetime(2025, 3, 1)


def ad_article_click_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ad's and each article's effect on click-through rate."""
    return fit_click_factors(RawTables(spark, data_dir).ad_reports)


def click_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Return the click probability and actual outcome for each ad view from the cutoff onward."""
    raw = RawTables(spark, data_dir)
    views = view_outcomes.ad_views(raw.page_views, raw.users, raw.articles, raw.ads)
    return _backtest(CLICKS, views, cutoff, warehouse or Warehouse.sandbox(spark))


def read_time_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Return the predicted and actual read time for each view from the cutoff onward."""
    raw = RawTables(spark, data_dir)
    views = view_outcomes.timed_views(raw.page_views, raw.users, raw.articles)
    return _backtest(READ_TIME, views, cutoff, warehouse or Warehouse.sandbox(spark))


def article_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Store the top ten unread articles for each reader, based on views before the cutoff."""
    recommendations = recommend(RawTables(spark, data_dir).page_views, cutoff)
    return (warehouse or Warehouse.sandbox(spark)).gold.store(
        "article_recommendations", recommendations
    )


def reader_segments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster regular readers into eight segments and store the segment profiles."""
    raw = RawTables(spark, data_dir)
    gold = (warehouse or Warehouse.sandbox(spark)).gold
    shares = materialize(segments.compute_category_shares(raw.page_views, raw.articles))
    segmented = materialize(segments.with_segments(shares))
    centroids = gold.store(
        "reader_segment_profiles", segments.compute_segment_centroids(segmented)
    )
    return segments.compute_centroid_distances(segmented, centroids)


def reader_churn_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = CHURN_CUTOFF,
) -> DataFrame:
    """Predict each active reader's churn probability for the four weeks from the cutoff date."""
    model_dir = (warehouse or Warehouse.sandbox(spark)).new_version("models", "churn")
    daily_views = materialize(
        churn.count_daily_views(RawTables(spark, data_dir).page_views)
    )
    churn.train(daily_views, cutoff.date(), model_dir)
    return churn.score(daily_views, cutoff.date(), model_dir)


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each ad's forecast and actual revenue for the two weeks from the cutoff date."""
    reports = RawTables(spark, data_dir).ad_reports
    return forecast.with_actual_revenue(
        forecast.forecast_revenue(reports, cutoff.date()), reports
    )


def fill_missing_category(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict a category from the title for unlabelled articles and the holdout set."""
    model_dir = (warehouse or Warehouse.sandbox(spark)).new_version(
        "models", "category"
    )
    return suggest_categories(
        RawTables(spark, data_dir).articles, cutoff.date(), model_dir
    )


def _backtest(
    model: OutcomeModel, views: DataFrame, cutoff: datetime, warehouse: Warehouse
) -> DataFrame:
    model_dir = warehouse.new_version("models", model.outcome)
    is_before_cutoff = col("received_at") < timestamp_literal(cutoff)
    model.train(views.where(is_before_cutoff), model_dir)
    return model.score(views.where(~is_before_cutoff), model_dir)
