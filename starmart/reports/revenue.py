"""Ad revenue reports by article, author, advertiser and reader location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
)

from starmart.functions.kpis import rpm
from starmart.functions.measures import (
    finite_sum,
    is_click,
    is_finite,
    valid_read_time,
    total,
)
from starmart.functions.text import normalize_label
from starmart.functions.times import date_of
from starmart.operators.current import (
    PLACEMENT_DAY_KEYS,
    deduplicate_views,
    get_latest_reports,
    get_latest_versions,
)
from starmart.operators.dedup import has_key
from starmart.operators.joins import join_many_to_one, join_dimensions
from starmart.operators.ordered import OrderedRows, row_number, running_sum
from starmart.operators.stacking import union_by_name
from starmart.plans.silver import ADS, ARTICLES, USERS
from starmart.storage.scratch import materialize


def rank_articles_by_revenue(ad_reports: DataFrame) -> DataFrame:
    """Rank articles with positive revenue and compute their cumulative revenue share.

    Revenue is summed in integer cents so that floating-point error cannot affect the ranks.
    """
    cents = when(is_finite("revenue"), col("revenue").cast("decimal(19,2)") * 100)
    reports = get_latest_reports(ad_reports.dropna(subset="article_id"), "revenue")
    totals = reports.groupBy("article_id").agg(
        total(cents.cast("bigint")).alias("revenue_cents")
    )

    order_by = [desc("revenue_cents"), "article_id"]
    ordered = OrderedRows.of(totals.where("revenue_cents > 0"), [], order_by)
    total_cents = ordered.rows.agg(F.sum("revenue_cents")).scalar()
    ranked = ordered.with_columns(
        revenue_rank=row_number(), cumulative_cents=running_sum("revenue_cents")
    )
    return ranked.rows.withColumn(
        "cumulative_share", col("cumulative_cents") / total_cents
    )


def get_revenue_by_location(
    ad_reports: DataFrame, page_views: DataFrame, users: DataFrame
) -> DataFrame:
    """Allocate each report's revenue equally to its matching views and sum by reader location.

    Reports with no matching view are aggregated into one unallocated row to preserve the total.
    """
    dated_views = page_views.withColumn("event_date", date_of("event_timestamp"))
    ad_views = dated_views.where(has_key(PLACEMENT_DAY_KEYS))
    views = deduplicate_views(ad_views, *PLACEMENT_DAY_KEYS, "user_id")
    views_per_report = views.groupBy(*PLACEMENT_DAY_KEYS).agg(count("*").alias("views"))
    reports = get_latest_reports(ad_reports, "revenue")
    reports = materialize(
        reports.join(views_per_report, list(PLACEMENT_DAY_KEYS), "left")
    )

    revenue_per_view = (col("revenue") / col("views")).alias("share")
    allocations = reports.dropna(subset="views").select(
        *PLACEMENT_DAY_KEYS, revenue_per_view
    )
    reader_revenue = (
        join_many_to_one(
            views, allocations, PLACEMENT_DAY_KEYS, "inner", hot_as_in=ad_views
        )
        .groupBy("user_id")
        .agg(count("*").alias("views"), finite_sum("share").alias("revenue"))
        .join(get_latest_versions(users, "user_id", "location"), "user_id", "left")
    )
    return (
        union_by_name([reader_revenue, reports.where(isnull("views"))])
        .groupBy(isnotnull("views").alias("allocated"), "location")
        .agg(total("views").alias("views"), finite_sum("revenue").alias("revenue"))
    )


def build_author_scorecard(
    authors: DataFrame,
    articles: DataFrame,
    page_views: DataFrame,
    ad_reports: DataFrame,
) -> DataFrame:
    """Summarize article counts, audience and revenue per author.

    Each article is attributed to its current author.
    """
    latest_authors = get_latest_versions(
        authors, "author_id", "name", "department", "language_specialization"
    )
    latest_articles = materialize(
        get_latest_versions(articles, "article_id", "author_id", "language")
    )
    article_authors = latest_articles.select("article_id", "author_id")

    is_off_language = normalize_label("language") != normalize_label(
        "language_specialization"
    )
    article_counts = (
        latest_articles.groupBy("author_id", "language")
        .count()
        .join(latest_authors, "author_id")
        .groupBy("author_id")
        .agg(
            total("count").alias("articles"),
            total(when(is_off_language, col("count"))).alias("off_language_articles"),
        )
    )
    views = deduplicate_views(page_views, "article_id", "user_id")
    audience = (
        join_many_to_one(
            views, article_authors, "article_id", "inner", hot_as_in=page_views
        )
        .groupBy("author_id")
        .agg(count("*").alias("views"), count_distinct("user_id").alias("readers"))
    )
    sums = [
        total("impression").alias("impression"),
        finite_sum("revenue").alias("revenue"),
    ]
    by_article = get_latest_reports(ad_reports, "impression", "revenue").groupBy(
        "article_id"
    )
    revenue = (
        by_article.agg(*sums)
        .join(article_authors, "article_id")
        .groupBy("author_id")
        .agg(*sums)
    )

    scorecard = latest_authors.select(
        "author_id", col("name").alias("author_name"), "department"
    )
    for metrics in (article_counts, audience, revenue):
        scorecard = scorecard.join(metrics, "author_id", "left")
    return scorecard.fillna(0).withColumn("calc_rpm", rpm(None))


def build_star_report(
    engagement: DataFrame,
    ad_performance: DataFrame,
    dim_ads: DataFrame,
    dim_articles: DataFrame,
) -> DataFrame:
    """Aggregate both gold fact tables by advertiser and publication month.

    Dimensions are joined on surrogate keys. The facts have different grains, so they are unioned
    rather than joined to avoid double counting.
    """
    ad_sk = ADS.surrogate_key
    article_sk = ARTICLES.surrogate_key
    user_sk = USERS.surrogate_key
    engagement_facts = engagement.select(
        ad_sk,
        article_sk,
        user_sk,
        "read_time_seconds",
        "clicked_ad",
        lit(1).alias("engagement_rows"),
    )
    sums = [finite_sum(name).alias(name) for name in ("impression", "revenue")]
    placement_totals = ad_performance.groupBy(ad_sk, article_sk).agg(
        count("*").alias("placement_days"), *sums
    )
    months = dim_articles.select(
        article_sk, trunc("publish_date", "month").alias("publish_month")
    )
    dimensions = {ad_sk: dim_ads.select(ad_sk, "advertiser"), article_sk: months}
    return (
        join_dimensions(
            union_by_name([engagement_facts, placement_totals]), **dimensions
        )
        .groupBy("advertiser", "publish_month")
        .agg(
            total("engagement_rows").alias("engagement_rows"),
            count_distinct(user_sk).alias("readers"),
            total(valid_read_time()).alias("read_seconds"),
            count_if(is_click()).alias("clicked_rows"),
            total("placement_days").alias("placement_days"),
            *sums,
        )
        .withColumn("calc_rpm", rpm(None))
    )
