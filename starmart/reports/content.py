"""Article engagement and traffic source reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    percentile,
    regexp_extract,
)

from starmart.functions.kpis import rate
from starmart.functions.measures import is_ad_click, valid_read_time, valid_scroll_depth
from starmart.functions.text import normalize_label
from starmart.functions.times import date_of, week_start
from starmart.operators.current import deduplicate_views, get_latest_versions
from starmart.operators.dedup import has_key
from starmart.operators.joins import join_many_to_one
from starmart.operators.ordered import top_k
from starmart.plans.facts import ENGAGEMENT_MEASURES

MIN_ENGAGED_SECONDS = 30
COMPLETION_SCROLL_PERCENT = 75

# Captures a URL's host. Spark's URL parser fails on the stray spaces found in real referrers.
HOST_PATTERN = r"^ *[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#: ]+)"


def summarize_engagement(page_views: DataFrame, articles: DataFrame) -> DataFrame:
    """Summarize readers, read time, scroll depth and ad clicks per article (0 counts if unread)."""
    views = deduplicate_views(
        page_views, "article_id", "user_id", "ad_id", *ENGAGEMENT_MEASURES
    )
    totals = views.groupBy("article_id").agg(
        count("*").alias("views"),
        count_distinct("user_id").alias("readers"),
        avg(valid_read_time()).alias("avg_read_time"),
        avg(valid_scroll_depth()).alias("avg_scroll_depth"),
        count("ad_id").alias("ad_views"),
        count_if(is_ad_click()).alias("ad_clicks"),
    )
    # There are only 301 valid read times, so a histogram gives the exact median in bounded memory.
    histogram = views.groupBy("article_id", valid_read_time().alias("seconds")).count()
    medians = histogram.groupBy("article_id").agg(
        percentile("seconds", 0.5, col("count")).alias("median_read_time")
    )
    summary = (
        get_latest_versions(articles, "article_id", "category")
        .join(totals, "article_id", "left")
        .join(medians, "article_id", "left")
        .fillna(0, ["views", "readers", "ad_views", "ad_clicks"])
    )
    return summary.select(
        "article_id",
        "category",
        "views",
        "readers",
        "avg_read_time",
        "median_read_time",
        "avg_scroll_depth",
        "ad_views",
        "ad_clicks",
    )


def build_engagement_funnel(page_views: DataFrame, articles: DataFrame) -> DataFrame:
    """Count views per funnel step (opened, engaged, finished, clicked) by category and language."""
    is_engaged = valid_read_time() >= MIN_ENGAGED_SECONDS
    is_finished = is_engaged & (valid_scroll_depth() >= COMPLETION_SCROLL_PERCENT)
    steps = {
        "opened": lit(True),
        "engaged": is_engaged,
        "finished": is_finished,
        "clicked": is_finished & is_ad_click(),
    }
    return (
        deduplicate_views(page_views.withColumns(steps), "article_id", *steps)
        .groupBy("article_id")
        .agg(*(count_if(step).alias(step) for step in steps))
        .join(
            get_latest_versions(articles, "article_id", "category", "language"),
            "article_id",
            "left",
        )
        .groupBy(
            normalize_label("category").alias("category"),
            normalize_label("language").alias("article_language"),
        )
        .agg(*(F.sum(step).alias(step) for step in steps))
    )


def get_top_articles_by_location(
    page_views: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top articles by distinct readers for each week and current reader location."""
    with_week = page_views.withColumn("week_start", week_start("received_at"))
    group_keys = ["user_id", "week_start", "article_id"]
    view_counts = (
        deduplicate_views(with_week.where(has_key(group_keys)), *group_keys)
        .groupBy(*group_keys)
        .count()
    )
    user_locations = get_latest_versions(users, "user_id", "location")
    user_locations = user_locations.withColumn(
        "location", normalize_label("location")
    ).dropna()

    article_totals = (
        join_many_to_one(
            view_counts, user_locations, "user_id", "inner", hot_as_in=page_views
        )
        .groupBy("location", "week_start", "article_id")
        .agg(count("*").alias("readers"), F.sum("count").alias("views"))
    )
    order = [desc("readers"), desc("views"), "article_id"]
    top_articles = top_k(
        article_totals, ["location", "week_start"], order, top_n, "article_rank"
    )
    return top_articles.select(
        "location", "week_start", "article_rank", "article_id", "readers", "views"
    )


def compute_age_curve(page_views: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute each category's views and their cumulative share by days since publication."""
    dated_views = page_views.withColumn("day", date_of("received_at"))
    article_daily = (
        deduplicate_views(dated_views, "article_id", "day")
        .groupBy("article_id", "day")
        .count()
    )
    latest_articles = get_latest_versions(
        articles, "article_id", "category", "publish_date"
    )
    views_by_age = (
        article_daily.join(latest_articles, "article_id")
        .where(col("day") >= col("publish_date"))
        .groupBy(
            normalize_label("category").alias("category"),
            datediff("day", "publish_date").alias("age_days"),
        )
        .agg(F.sum("count").alias("views"), count("*").alias("articles"))
    )
    category_window = Window.partitionBy("category")
    share = F.sum("views").over(category_window.orderBy("age_days")) / F.sum(
        "views"
    ).over(category_window)
    return views_by_age.withColumn("cumulative_share", share)


def summarize_traffic_sources(page_views: DataFrame) -> DataFrame:
    """Summarize readers, read time and ad clicks per referrer host. Null means direct traffic."""
    enriched = page_views.withColumns(
        {
            "host": normalize_label(regexp_extract("referrer", HOST_PATTERN, 1)),
            "seconds": valid_read_time(),
            "clicked": is_ad_click(),
        }
    )
    return (
        deduplicate_views(enriched, "host", "user_id", "ad_id", "seconds", "clicked")
        .groupBy("host")
        .agg(
            count("*").alias("views"),
            count_distinct("user_id").alias("readers"),
            avg("seconds").alias("avg_read_time"),
            count("ad_id").alias("ad_views"),
            count_if("clicked").alias("ad_clicks"),
        )
        .withColumn("click_rate", rate("ad_clicks", "ad_views"))
    )
