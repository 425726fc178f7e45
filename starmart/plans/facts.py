"""Build the article engagement and ad performance facts from silver dimensions.

Each fact has two variants with the same columns. The *synthetic* variant cross joins the dimensions
and generates seeded random measures, so that dashboards and loads can be built and sized before
any traffic is logged. The *observed* variant takes its key combinations and measures from the logs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, pmod

from starmart.functions.draws import DEFAULT_SEED, draw
from starmart.functions.keys import hash_key
from starmart.functions.measures import DELIVERY_MEASURES
from starmart.operators.current import (
    ARRIVAL_ORDER,
    PLACEMENT_DAY_KEYS,
    REPORT_ORDER,
    VERSION_ORDER,
)
from starmart.operators.dedup import has_key, latest_by_key
from starmart.operators.enrich import (
    NAME_MASKS,
    add_kpis,
    add_synthetic_measures,
    mask_columns,
    stamp_load_time,
)
from starmart.operators.fanout import tiled_cross_join, join_by_random_bucket
from starmart.operators.joins import join_many_to_one, join_dimensions
from starmart.plans.silver import ADS, ARTICLES, USERS
from starmart.storage.tables import Transform

ENGAGEMENT_KEY = "fact_article_engagement_hash_key"
ENGAGEMENT_GRAIN = ("article_id", "user_id", "ad_id")
ENGAGEMENT_MEASURES = ("read_time_seconds", "scroll_depth", "clicked_ad")
ENGAGEMENT_RENAMES = {"language": "article_language"}
VIEW_COLUMNS = (
    *ENGAGEMENT_GRAIN,
    *ARRIVAL_ORDER,
    "event_timestamp",
    *ENGAGEMENT_MEASURES,
)

# Articles with adjacent IDs are viewed at about the same time, so a batch touches few ranges.
# The range count multiplies the advertiser/author partition directories, which commit sequentially.
ARTICLE_RANGE = "article_range"
ARTICLES_PER_RANGE, ARTICLE_RANGES = 4096, 4

AD_KEY = "fact_ad_performance_hash_key"
AD_GRAIN = ("article_id", "ad_id")

# The published columns of the two facts, in the order that their consumers expect.
ENGAGEMENT_COLUMNS = (
    "dim_users_sk_id",
    "dim_articles_sk_id",
    "event_timestamp",
    "read_time_seconds",
    "scroll_depth",
    "clicked_ad",
    "category",
    "location",
    "article_language",
    "author_name",
    "dim_ads_sk_id",
    "ad_type",
    "advertiser",
    "fact_article_engagement_hash_key",
)
AD_COLUMNS = (
    "dim_ads_sk_id",
    "ad_type",
    "advertiser",
    "format",
    "dim_articles_sk_id",
    "title",
    "category",
    "author_id",
    "publish_date",
    "language",
    "fact_ad_performance_hash_key",
    "author_name",
    "department",
    "language_specialization",
    "event_date",
    "impression",
    "clicks",
    "cost",
    "revenue",
    "calc_ctr",
    "calc_cpc",
    "calc_rpm",
)


def synthetic_engagement(
    users: DataFrame,
    articles: DataFrame,
    authors: DataFrame,
    ads: DataFrame,
    as_of: datetime | None = None,
    seed: int = DEFAULT_SEED,
    ad_buckets: int = 2,
    masks: Mapping[str, str] | None = None,
    layout: Transform | None = None,
) -> DataFrame:
    """Cross join users and articles, assigning each pair about ``1 / ad_buckets`` of the ads.

    The result has users x articles x ads / ``ad_buckets`` rows, so pass only a user panel. Authors
    are left joined before the fan-out, so articles without one are kept. ``layout`` orders the rows
    while they are still narrow, before hash keys and measures are added. Without a layout, each
    task generates rows for only a few authors, so the result can be written without a shuffle.
    """
    articles_with_authors = join_articles_to_authors(articles, authors, "left")
    colocate_by = [] if layout else ["author_name"]
    estimated_rows = (
        articles.count() * users.count() * max(ads.count() // ad_buckets, 1)
    )
    user_articles = tiled_cross_join(
        articles_with_authors,
        _select_user_attributes(users),
        ["article_id"],
        colocate_by,
        estimated_rows,
    )
    ad_assignments = attach_ads(
        user_articles, _select_ad_attributes(ads), seed, ad_buckets, colocate_by
    )
    return (
        (layout(ad_assignments) if layout else ad_assignments)
        .withColumn(ENGAGEMENT_KEY, hash_key(*ENGAGEMENT_GRAIN))
        .transform(
            add_synthetic_measures, ENGAGEMENT_KEY, *ENGAGEMENT_MEASURES, seed=seed
        )
        .transform(stamp_load_time, as_of)
        .transform(_select_engagement_columns)
        .transform(mask_columns, masks or {})
    )


def build_synthetic_ad_performance(
    ads: DataFrame,
    articles: DataFrame,
    authors: DataFrame,
    as_of: datetime | None = None,
    seed: int = DEFAULT_SEED,
    masks: Mapping[str, str] = NAME_MASKS,
    layout: Transform | None = None,
) -> DataFrame:
    """Build the synthetic ad fact by cross joining ads and articles that have a known author."""
    articles_with_authors = join_articles_to_authors(articles, authors, "inner")
    estimated_rows = articles.count() * ads.count()
    placements = tiled_cross_join(
        articles_with_authors,
        _select_ad_attributes(ads),
        ["article_id"],
        result_rows=estimated_rows,
    )
    placements = layout(placements) if layout else placements
    return _select_ad_columns(with_synthetic_delivery(placements, as_of, seed), masks)


def observed_engagement(
    page_views: DataFrame,
    users: DataFrame,
    articles: DataFrame,
    authors: DataFrame,
    ads: DataFrame,
    layout: Transform | None = None,
) -> DataFrame:
    """Build the engagement fact from the last-received view per article, user and ad.

    Views with no matching dimension row are kept. ``received_at`` and ``view_id`` follow the
    published columns so that a merge can identify the latest row. ``article_range`` comes last and
    enables partition pruning. ``layout`` distributes the rows while they are still narrow, before
    the hash key is added.
    """
    views = page_views.select(*VIEW_COLUMNS)
    enriched_views = join_dimensions(
        latest_by_key(views, ENGAGEMENT_GRAIN, ARRIVAL_ORDER),
        hot_as_in=page_views,
        user_id=_select_user_attributes(users),
        article_id=join_articles_to_authors(articles, authors, "left").select(
            "article_id", ARTICLES.surrogate_key, "category", "language", "author_name"
        ),
        ad_id=_select_ad_attributes(ads),
    )
    views_with_range = enriched_views.withColumn(ARTICLE_RANGE, article_range())
    partitioned_views = layout(views_with_range) if layout else views_with_range
    views_with_key = partitioned_views.withColumn(
        ENGAGEMENT_KEY, hash_key(*ENGAGEMENT_GRAIN)
    )
    return _select_engagement_columns(views_with_key, *ARRIVAL_ORDER, ARTICLE_RANGE)


def article_range() -> Column:
    """Compute the observed engagement fact's range partition value from ``article_id``."""
    range_id = pmod(floor(col("article_id") / ARTICLES_PER_RANGE), lit(ARTICLE_RANGES))
    return coalesce(range_id, lit(0)).cast("int")


def build_observed_ad_performance(
    ad_reports: DataFrame,
    ads: DataFrame,
    articles: DataFrame,
    authors: DataFrame,
    masks: Mapping[str, str] = NAME_MASKS,
) -> DataFrame:
    """Build the ad fact from the latest report per ad, article and day.

    Reports with an unknown ad, article or author are dropped. ``reported_at`` and ``report_id``
    follow the published columns so that a merge can identify the latest row.
    """
    reports = ad_reports.select(*PLACEMENT_DAY_KEYS, *REPORT_ORDER, *DELIVERY_MEASURES)
    reports = latest_by_key(
        reports.where(has_key(PLACEMENT_DAY_KEYS)), PLACEMENT_DAY_KEYS, REPORT_ORDER
    )
    enriched_reports = join_dimensions(
        reports.withColumns(
            {name: col(name).cast("double") for name in DELIVERY_MEASURES}
        ),
        hot_as_in=ad_reports,
        ad_id=_select_ad_attributes(ads),
        article_id=join_articles_to_authors(articles, authors, "inner"),
    )
    matched_reports = enriched_reports.where(
        has_key([ADS.surrogate_key, ARTICLES.surrogate_key])
    )
    return _select_ad_columns(
        matched_reports.withColumn(AD_KEY, hash_key(*AD_GRAIN)), masks, *REPORT_ORDER
    )


def join_articles_to_authors(
    articles: DataFrame, authors: DataFrame, how: str
) -> DataFrame:
    """Join each article's latest record to its author's attributes (``left`` or ``inner``).

    The dimension keeps a row for every author that an article has had. Fact keys include the
    article but not the author, so articles are deduplicated first to keep those keys unique.
    """
    order_by = [name for name in VERSION_ORDER if name in articles.columns]
    latest_articles = latest_by_key(articles, ["article_id"], order_by)
    author_attributes = authors.select(
        "author_id",
        col("name").alias("author_name"),
        "department",
        "language_specialization",
    )
    return join_many_to_one(latest_articles, author_attributes, "author_id", how)


def attach_ads(
    user_articles: DataFrame,
    ads: DataFrame,
    seed: int = DEFAULT_SEED,
    buckets: int = 2,
    together: Sequence[str] = (),
) -> DataFrame:
    """Join each user-article pair to the ads assigned to the same random bucket."""
    return join_by_random_bucket(
        user_articles,
        ads,
        row_draw=draw(hash_key("user_id", "article_id"), "pair_flag", seed),
        partner_draw=draw(hash_key("ad_id"), "ad_flag", seed),
        spread_by=["user_id", "article_id"],
        buckets=buckets,
        together=together,
    )


def with_synthetic_delivery(
    placements: DataFrame, as_of: datetime | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the ad fact's hash key, load date and four synthetic measures to article-ad pairs."""
    placements_with_key = stamp_load_time(placements, as_of).withColumn(
        AD_KEY, hash_key(*AD_GRAIN)
    )
    return add_synthetic_measures(
        placements_with_key, AD_KEY, *DELIVERY_MEASURES, seed=seed
    )


def _select_user_attributes(users: DataFrame) -> DataFrame:
    return users.select("user_id", USERS.surrogate_key, "location")


def _select_ad_attributes(ads: DataFrame) -> DataFrame:
    return ads.select("ad_id", ADS.surrogate_key, "ad_type", "advertiser", "format")


def _select_engagement_columns(rows: DataFrame, *extra: str) -> DataFrame:
    return rows.withColumnsRenamed(ENGAGEMENT_RENAMES).select(
        *ENGAGEMENT_COLUMNS, *extra
    )


def _select_ad_columns(
    rows: DataFrame, masks: Mapping[str, str], *extra: str
) -> DataFrame:
    return mask_columns(add_kpis(rows), masks).select(*AD_COLUMNS, *extra)
