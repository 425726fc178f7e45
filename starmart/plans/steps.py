"""Individual pipeline steps that can run standalone against the raw tables.

Each shows the effect of one step without building the upstream layers, which is the quickest way
to debug an unexpected fact row or try out a parameter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.functions import kpis
from starmart.functions.draws import DEFAULT_SEED, draw
from starmart.functions.keys import hash_key
from starmart.functions.measures import DELIVERY_MEASURES
from starmart.operators import enrich
from starmart.operators.current import (
    PLACEMENT_DAY_KEYS,
    VERSION_ORDER,
    deduplicate_views,
    get_distinct_ids,
    get_latest_reports,
    get_latest_versions,
)
from starmart.operators.dedup import latest_by_key
from starmart.operators.fanout import tiled_cross_join
from starmart.operators.joins import join_dimensions
from starmart.plans import bronze, facts
from starmart.plans.extracts import register_extract
from starmart.plans.gold import ENGAGEMENT
from starmart.plans.jobs import AS_OF
from starmart.plans.silver import ARTICLES, USERS
from starmart.sources.formats import read_parquet
from starmart.sources.raw import RawTables
from starmart.storage.upserts import upsert_unique
from starmart.storage.warehouse import Warehouse

BYLINE_COLUMNS = ("article_id", "author_id", "title", "author_name", "department")


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ad reports using the schema embedded in the Parquet file."""
    return read_parquet(spark, RawTables(spark, data_dir).location("ad_reports").path)


def ingest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the article extract into the bronze table named after its file."""
    file = RawTables(spark, data_dir).location("raw_articles")
    return bronze.ingest_file(file.path, Warehouse.sandbox(spark).bronze).read()


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user extract by its catalog name."""
    layer = Warehouse.sandbox(spark).bronze
    register_extract(RawTables(spark, data_dir), "raw_users", layer, USERS.name)
    return layer.read(USERS.name)


def write_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the article extract, then overwrite its data and schema with the article updates."""
    raw = RawTables(spark, data_dir)
    layer = Warehouse.sandbox(spark).bronze
    layer.store(ARTICLES.name, raw.articles)
    return layer.store(ARTICLES.name, raw.article_updates)


def create_or_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extract, then its updates: the first call creates the table, the second merges."""
    raw = RawTables(spark, data_dir)
    table = Warehouse.sandbox(spark).silver.table("articles")
    for batch in (raw.articles, raw.article_updates.drop("load_no")):
        upsert_unique(
            table, latest_by_key(batch, ["article_id"], VERSION_ORDER), ["article_id"]
        )
    return table.read()


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest ad reports partitioned by advertiser and author."""
    table = Warehouse.sandbox(spark).gold.partitioned_table(
        "revenue", ENGAGEMENT.partitioned_by
    )
    table.replace(_revenue_with_names(RawTables(spark, data_dir)))
    return table.read()


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the article extract columns used by the ad fact, in the fact's column order."""
    articles = RawTables(spark, data_dir).articles
    return articles.select(
        *(name for name in facts.AD_COLUMNS if name in articles.columns)
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the article language and author name columns to match the engagement fact."""
    articles_with_authors = _bylined_articles(RawTables(spark, data_dir), "left")
    projected = articles_with_authors.select("article_id", "language", "author_name")
    return projected.withColumnsRenamed(facts.ENGAGEMENT_RENAMES)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ``load_no`` from the article updates to match the dimension's input schema."""
    return RawTables(spark, data_dir).article_updates.drop("load_no")


def filter_rows(
    spark: SparkSession, data_dir: str, account_status: str = "active"
) -> DataFrame:
    """Return all user record versions with the given account status."""
    return RawTables(spark, data_dir).users.where(
        col("account_status") == account_status
    )


def mask_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the advertiser and author names in the latest ad reports."""
    return enrich.mask_columns(_revenue_with_names(RawTables(spark, data_dir)))


def possible_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join articles with ads to produce the grain of the ad fact."""
    raw = RawTables(spark, data_dir)
    articles = get_distinct_ids(raw.articles, "article_id")
    ads = get_distinct_ids(raw.ads, "ad_id")
    return tiled_cross_join(articles, ads, spread_by=["article_id"])


def left_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join articles to authors, keeping articles with no matching author."""
    return _bylined_articles(RawTables(spark, data_dir), "left").select(*BYLINE_COLUMNS)


def inner_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join articles to authors, dropping articles with no matching author."""
    return _bylined_articles(RawTables(spark, data_dir), "inner").select(
        *BYLINE_COLUMNS
    )


def bucket_fanout_join(
    spark: SparkSession, data_dir: str, buckets: int = 2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Join ads to each (article, panel user) pair by bucket, giving the engagement fact's grain."""
    raw = RawTables(spark, data_dir)
    articles = get_distinct_ids(raw.articles, "article_id")
    panel = get_distinct_ids(raw.panel_users, "user_id")
    pairs = tiled_cross_join(articles, panel, spread_by=["article_id"])
    return facts.attach_ads(pairs, get_distinct_ids(raw.ads, "ad_id"), seed, buckets)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each user."""
    return latest_by_key(RawTables(spark, data_dir).users, USERS.key, VERSION_ORDER)


def dimension_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hash key for each distinct (article, author) pair."""
    keys = RawTables(spark, data_dir).articles.select(*ARTICLES.key).distinct()
    return keys.withColumn(ARTICLES.hash_key, hash_key(*ARTICLES.key))


def fact_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both facts' hash keys for each logged (article, user, ad) combination."""
    keyed = _engagement_keys(RawTables(spark, data_dir))
    return keyed.withColumn(facts.AD_KEY, hash_key(*facts.AD_GRAIN))


def stamp_load_time(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Add the load timestamp and date to each deduplicated view, as in a snapshot fact."""
    return enrich.stamp_load_time(
        deduplicate_views(RawTables(spark, data_dir).page_views), as_of
    )


def kpi_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate for each report."""
    return _reports(spark, data_dir, "impression", "clicks").withColumn(
        "calc_ctr", kpis.ctr()
    )


def kpi_cpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost per click for each report."""
    return _reports(spark, data_dir, "clicks", "cost").withColumn(
        "calc_cpc", kpis.cpc()
    )


def kpi_rpm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue per thousand impressions for each report."""
    return _reports(spark, data_dir, "impression", "revenue").withColumn(
        "calc_rpm", kpis.rpm()
    )


def add_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add CTR, CPC and RPM to every report, including those with zeros, nulls or credits."""
    return enrich.add_kpis(
        _reports(spark, data_dir, *PLACEMENT_DAY_KEYS, *DELIVERY_MEASURES)
    )


def gen_random_flag(
    spark: SparkSession,
    data_dir: str,
    name: str = "ads_flag",
    threshold: float = 0.5,
    above: int = 1,
    otherwise: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Deterministically assign each user to one of two groups and include the random value used."""
    users = get_distinct_ids(RawTables(spark, data_dir).users, "user_id")
    key = hash_key("user_id")
    users_with_draw = users.withColumn("draw", draw(key, name, seed))
    return enrich.add_random_flag(
        users_with_draw, key, name, threshold, above, otherwise, seed
    )


def gen_read_time(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a seeded read time of 0 to 299 seconds for each logged (article, user, ad)."""
    return _engagement_measure(RawTables(spark, data_dir), "read_time_seconds", seed)


def gen_scroll_depth(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a seeded scroll depth of 0 to 100 percent for each logged (article, user, ad)."""
    return _engagement_measure(RawTables(spark, data_dir), "scroll_depth", seed)


def gen_clicked_ad(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a seeded click flag with 30% probability for each logged (article, user, ad)."""
    return _engagement_measure(RawTables(spark, data_dir), "clicked_ad", seed)


def gen_impressions(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a seeded impression count of 0 to 1,000 for each reported (article, ad) pair."""
    return _synthetic_delivery(RawTables(spark, data_dir), seed, "impression")


def gen_clicks(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a seeded click count of 0 to 500 for each reported (article, ad) pair."""
    return _synthetic_delivery(RawTables(spark, data_dir), seed, "clicks")


def gen_cost(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate a seeded cost of 0 to 200 for each reported (article, ad) pair."""
    return _synthetic_delivery(RawTables(spark, data_dir), seed, "cost")


def gen_revenue(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate seeded revenue of 0 to 400 for each reported (article, ad) pair."""
    return _synthetic_delivery(RawTables(spark, data_dir), seed, "revenue")


def synthetic_delivery(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the load date, ad fact key and all four seeded measures per reported placement."""
    columns = ("event_date", facts.AD_KEY, *DELIVERY_MEASURES)
    return _synthetic_delivery(RawTables(spark, data_dir), seed, *columns)


def _reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        RawTables(spark, data_dir).ad_reports.select("report_id", *columns).distinct()
    )


def _bylined_articles(raw: RawTables, how: str) -> DataFrame:
    authors = latest_by_key(raw.authors, ["author_id"], VERSION_ORDER)
    return facts.join_articles_to_authors(raw.articles, authors, how)


def _revenue_with_names(raw: RawTables) -> DataFrame:
    enriched = join_dimensions(
        get_latest_reports(raw.ad_reports, "revenue"),
        hot_as_in=raw.ad_reports,
        ad_id=get_latest_versions(raw.ads, "ad_id", "advertiser"),
        article_id=_bylined_articles(raw, "inner").select("article_id", "author_name"),
    )
    return enriched.select(*PLACEMENT_DAY_KEYS, "revenue", "advertiser", "author_name")


def _engagement_keys(raw: RawTables) -> DataFrame:
    combinations = raw.page_views.select(*facts.ENGAGEMENT_GRAIN).distinct()
    return combinations.withColumn(
        facts.ENGAGEMENT_KEY, hash_key(*facts.ENGAGEMENT_GRAIN)
    )


def _engagement_measure(raw: RawTables, name: str, seed: int) -> DataFrame:
    key = facts.ENGAGEMENT_KEY
    return enrich.add_synthetic_measures(
        _engagement_keys(raw), key, name, seed=seed
    ).drop(key)


def _synthetic_delivery(raw: RawTables, seed: int, *columns: str) -> DataFrame:
    placements = raw.ad_reports.select(*facts.AD_GRAIN).distinct()
    return facts.with_synthetic_delivery(placements, AS_OF, seed).select(
        *facts.AD_GRAIN, *columns
    )
