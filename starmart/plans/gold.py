"""Gold layer: store the facts as partitioned catalog tables that later runs upsert into."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starmart.functions.draws import DEFAULT_SEED
from starmart.functions.keys import hash_key
from starmart.operators.clustering import ZOrder
from starmart.operators.current import ARRIVAL_ORDER, REPORT_ORDER
from starmart.operators.dedup import require_unique
from starmart.operators.merge import semi_join_on_keys
from starmart.operators.stacking import union_by_name
from starmart.plans import facts
from starmart.plans.silver import ADS, ARTICLES, AUTHORS, USERS
from starmart.storage.tables import Table, Transform
from starmart.storage.upserts import upsert_unique
from starmart.storage.warehouse import Layer, Warehouse


@dataclass(frozen=True)
class Fact:
    """Fact table definition: published columns, hash key, partition columns and clustering keys."""

    name: str
    columns: tuple[str, ...]
    hash_key: str
    partitioned_by: Mapping[str, str]
    clustered_by: tuple[str, str]

    def table(self, gold: Layer) -> Table:
        if self.partitioned_by:
            return gold.partitioned_table(self.name, self.partitioned_by)
        return gold.table(self.name)

    def read(self, gold: Layer) -> DataFrame:
        return self.table(gold).read().select(*self.columns)


ENGAGEMENT = Fact(
    "fact_article_engagement",
    facts.ENGAGEMENT_COLUMNS,
    facts.ENGAGEMENT_KEY,
    partitioned_by={"advertiser": "string", "author_name": "string"},
    clustered_by=(USERS.surrogate_key, ARTICLES.surrogate_key),
)
# Advertiser and author names are masked in this fact, so they would yield a single partition.
AD_PERFORMANCE = Fact(
    "fact_ad_performance",
    facts.AD_COLUMNS,
    facts.AD_KEY,
    partitioned_by={"event_date": "date"},
    clustered_by=(ADS.surrogate_key, ARTICLES.surrogate_key),
)
OBSERVED_ENGAGEMENT = replace(
    ENGAGEMENT,
    name="fact_observed_engagement",
    partitioned_by={**ENGAGEMENT.partitioned_by, facts.ARTICLE_RANGE: "int"},
)
OBSERVED_AD_PERFORMANCE = replace(AD_PERFORMANCE, name="fact_observed_ad_performance")

SYNTHETIC_FACTS = (ENGAGEMENT, AD_PERFORMANCE)
FACTS = (*SYNTHETIC_FACTS, OBSERVED_ENGAGEMENT, OBSERVED_AD_PERFORMANCE)


def build_synthetic_fact(
    fact: Fact,
    silver: Layer,
    as_of: datetime | None = None,
    seed: int = DEFAULT_SEED,
    articles_table: str = ARTICLES.name,
    layout: Transform | None = None,
) -> DataFrame:
    """Build one of the :data:`SYNTHETIC_FACTS` from the silver dimensions."""
    articles, authors, ads = map(silver.read, (articles_table, AUTHORS.name, ADS.name))
    if fact == ENGAGEMENT:
        users = silver.read(USERS.name)
        return facts.synthetic_engagement(
            users, articles, authors, ads, as_of, seed, layout=layout
        )
    if fact == AD_PERFORMANCE:
        return facts.build_synthetic_ad_performance(
            ads, articles, authors, as_of, seed, layout=layout
        )
    raise ValueError(f"{fact.name} is built from logs, not from the dimensions alone.")


def require_unique_dimension_keys(fact: Fact, silver: Layer) -> None:
    """Raise if a synthetic fact would have duplicate keys.

    Checking the dimensions detects duplicates before the cross join multiplies the rows.
    """
    dimensions = (USERS, AUTHORS, ADS) if fact == ENGAGEMENT else (AUTHORS, ADS)
    dimension_keys = union_by_name(
        silver.read(dim.name)
        .select(lit(dim.name), hash_key(*dim.key))
        .toDF("table", "member")
        for dim in dimensions
    )
    require_unique(dimension_keys, dimension_keys.columns)


def get_excluded_article_keys(silver: Layer, articles_table: str) -> DataFrame:
    """Return the surrogate keys of the articles that are not in ``articles_table``.

    An article has a surrogate key for every author that it has had, and a run covers them all. Both
    fact keys include ``article_id``, so the run cannot replace a stored row with an excluded key.
    """
    surrogate_key = ARTICLES.surrogate_key
    articles = silver.read(ARTICLES.name)
    included_articles = semi_join_on_keys(
        articles, silver.read(articles_table), ["article_id"]
    )
    return articles.select(surrogate_key).subtract(
        included_articles.select(surrogate_key)
    )


def publish(
    df: DataFrame,
    fact: Fact,
    gold: Layer,
    verify: bool = True,
    bystanders: DataFrame | None = None,
) -> None:
    """Create the fact table, or upsert into it on the hash key.

    The fact is a snapshot: a matched row is replaced, and moves if its partition values changed.
    With ``verify``, null or duplicate hash keys are rejected before anything is written. Otherwise,
    a synthetic fact is used as returned by :func:`build_synthetic_fact`, with no copy or shuffle.
    ``bystanders``, such as the result of :func:`get_excluded_article_keys`, identifies unaffected
    stored rows whose keys the merge can skip.
    """
    is_unverified_synthetic = fact in SYNTHETIC_FACTS and not verify
    upsert_unique(
        fact.table(gold),
        df,
        [fact.hash_key],
        verify=verify,
        arranged=is_unverified_synthetic,
        recompute=is_unverified_synthetic,
        bystanders=bystanders,
    )


def publish_observed_engagement(page_views: DataFrame, warehouse: Warehouse) -> None:
    """Upsert any batch of page views into gold.

    An older view never replaces a newer one. Reprocessing the same view updates its row with the
    current dimension attributes.
    """
    users, articles, authors, ads = (
        warehouse.silver.read(dimension.name)
        for dimension in (USERS, ARTICLES, AUTHORS, ADS)
    )
    table = OBSERVED_ENGAGEMENT.table(warehouse.gold)

    def rebalance_by_partition(df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *table.partitioned_by)

    fact_df = facts.observed_engagement(
        page_views, users, articles, authors, ads, rebalance_by_partition
    )
    merge_key = [facts.ENGAGEMENT_KEY]
    partition_filter = _build_range_filter(page_views) if table.exists() else None
    upsert_unique(
        table,
        fact_df,
        merge_key,
        ARRIVAL_ORDER,
        ties_win=True,
        within=partition_filter,
        arranged=True,
    )


def publish_observed_ad_performance(
    ad_reports: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert any batch of ad reports into gold. An older report never replaces a newer one."""
    ads, articles, authors = (
        warehouse.silver.read(dimension.name) for dimension in (ADS, ARTICLES, AUTHORS)
    )
    fact_df = facts.build_observed_ad_performance(ad_reports, ads, articles, authors)
    table = OBSERVED_AD_PERFORMANCE.table(warehouse.gold)
    upsert_unique(
        table,
        fact_df,
        [facts.AD_KEY, "event_date"],
        newer_by=REPORT_ORDER,
        ties_win=True,
    )


def cluster(fact: Fact, gold: Layer, files: int | None = None) -> None:
    """Rewrite a fact table in Z-order so a filter on either clustering key can skip most files."""
    z_order = ZOrder(*fact.clustered_by)
    fact.table(gold).rewrite(
        lambda df: df,
        layout=lambda df: z_order.arrange(df, list(fact.partitioned_by), files),
    )


def _build_range_filter(page_views: DataFrame) -> Column:
    """Build a partition filter for the article ranges that can contain the views' keys.

    The filter also works on a table written with a multiple of the current number of ranges.
    """
    range_ids = [
        range_id
        for (range_id,) in page_views.select(facts.article_range()).distinct().collect()
    ]
    return (col(facts.ARTICLE_RANGE) % facts.ARTICLE_RANGES).isin(range_ids)
