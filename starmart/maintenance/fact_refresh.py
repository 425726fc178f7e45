"""Keep a published engagement fact table in sync with its dimensions.

The fact table denormalizes attributes such as category and author name to avoid query-time joins.
These go stale when a dimension changes. Stale values can be detected and refreshed using only the
surrogate keys, without rereading the page view log.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from starmart.functions.measures import total
from starmart.functions.text import empty_to_null
from starmart.operators.joins import join_dimensions, with_known_id_flags
from starmart.operators.stacking import union_by_name
from starmart.plans.facts import ENGAGEMENT_RENAMES, join_articles_to_authors
from starmart.plans.gold import Fact
from starmart.plans.silver import ADS, ARTICLES, AUTHORS, USERS, Dimension
from starmart.storage.scratch import workspace
from starmart.storage.upserts import upsert_unique
from starmart.storage.warehouse import Layer, Warehouse

# An author change creates a new article dimension row, so the surrogate key can also go stale.
DENORMALIZED_COLUMNS = {
    USERS: ("location",),
    ARTICLES: (ARTICLES.surrogate_key, "category", "article_language", "author_name"),
    ADS: ("ad_type", "advertiser"),
}


def audit(engagement: DataFrame, silver: Layer) -> DataFrame:
    """Count fact rows with null keys, orphaned keys and stale attributes for each dimension."""

    def count_rows_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    def audit_dimension(dimension: Dimension, current_values: DataFrame) -> DataFrame:
        has_key = isnotnull(dimension.surrogate_key)
        return _compare_with_dimension(engagement, dimension, current_values).agg(
            lit(dimension.name).alias("dimension"),
            total("count").alias("fact_rows"),
            count_rows_where(~has_key).alias("unkeyed_rows"),
            count_rows_where(has_key & isnull(dimension.name)).alias("dangling_rows"),
            count_rows_where(_is_stale(dimension)).alias("stale_rows"),
        )

    return union_by_name(
        audit_dimension(*item) for item in _get_current_values(silver).items()
    )


def refresh(fact: Fact, warehouse: Warehouse) -> None:
    """Upsert stale fact rows with current dimension attributes.

    Surrogate keys with stale attributes are identified first, so only their fact rows are looked
    up in full. Rows whose partition value changes move to a different partition.
    """
    table = fact.table(warehouse.gold)
    existing = table.read_for_update()
    refreshed_columns = {
        name: when(_is_stale(dimension), col(dimension.name)[name]).otherwise(col(name))
        for dimension, names in DENORMALIZED_COLUMNS.items()
        for name in names
    }
    with workspace(warehouse.spark) as scratch:
        updates = {}
        for dimension, current_values in _get_current_values(warehouse.silver).items():
            key = dimension.surrogate_key
            outdated = _compare_with_dimension(
                existing, dimension, current_values
            ).where(_is_stale(dimension))
            updates[key] = scratch.keep(outdated.select(key, dimension.name).distinct())
        is_affected = reduce(or_, (col(f"known_{key}") for key in updates))
        candidates = (
            with_known_id_flags(existing, **updates)
            .where(is_affected)
            .select(*existing.columns)
        )
        stale = join_dimensions(candidates, **updates).where(
            reduce(or_, map(_is_stale, DENORMALIZED_COLUMNS))
        )
        upsert_unique(
            table,
            stale.withColumns(refreshed_columns).select(*existing.columns),
            [fact.hash_key],
        )


def _compare_with_dimension(
    engagement: DataFrame, dimension: Dimension, current_values: DataFrame
) -> DataFrame:
    """Count fact rows by surrogate key and denormalized values, then join the current values."""
    key = dimension.surrogate_key
    value_counts = engagement.groupBy(
        *dict.fromkeys([key, *DENORMALIZED_COLUMNS[dimension]])
    ).count()
    return value_counts.join(current_values.hint("merge"), key, "left")


def _get_current_values(silver: Layer) -> dict[Dimension, DataFrame]:
    """Build a lookup per dimension from surrogate key to a struct of current attribute values.

    The struct column is named after the dimension.
    """

    def build_lookup(dimension: Dimension, df: DataFrame, key: str) -> DataFrame:
        values = struct(*DENORMALIZED_COLUMNS[dimension])
        return df.select(key, values).toDF(dimension.surrogate_key, dimension.name)

    ads = silver.read(ADS.name).withColumn("advertiser", empty_to_null("advertiser"))
    return {
        USERS: build_lookup(USERS, silver.read(USERS.name), USERS.surrogate_key),
        ARTICLES: build_lookup(ARTICLES, _get_current_articles(silver), "own_key"),
        ADS: build_lookup(ADS, ads, ADS.surrogate_key),
    }


def _get_current_articles(silver: Layer) -> DataFrame:
    """Map each surrogate key (``own_key``) to the latest dimension row for the same article."""
    articles = silver.read(ARTICLES.name)
    latest = join_articles_to_authors(articles, silver.read(AUTHORS.name), "left")
    keys = articles.select("article_id", ARTICLES.surrogate_key).toDF(
        "own_article", "own_key"
    )
    joined = keys.join(latest, col("own_article").eqNullSafe(col("article_id")))
    renamed = joined.withColumnsRenamed(ENGAGEMENT_RENAMES)
    return renamed.withColumn("author_name", empty_to_null("author_name"))


def _is_stale(dimension: Dimension) -> Column:
    """Check whether denormalized values differ from the dimension's; null for unmatched rows."""
    return col(dimension.name) != struct(*DENORMALIZED_COLUMNS[dimension])
