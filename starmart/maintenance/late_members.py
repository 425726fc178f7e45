"""Late-arriving dimension handling for articles that appear in the logs before any extract.

A placeholder (inferred member) is a dimension row with an id and null attributes. It assigns the
surrogate key immediately, so facts can be loaded without delay or null foreign keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_distinct, isnull, lit

from starmart.functions.keys import hash_key
from starmart.functions.measures import total
from starmart.maintenance.history import ARTICLE_ATTRIBUTES
from starmart.operators.current import get_distinct_ids, get_latest_versions
from starmart.operators.joins import fits_broadcast
from starmart.operators.ordered import OrderedRows, running_sum
from starmart.operators.stacking import union_by_name
from starmart.plans.silver import ARTICLES, read_assigned_keys
from starmart.storage.upserts import upsert_unique
from starmart.storage.warehouse import Layer

DELIVERED_COLUMNS = (*ARTICLE_ATTRIBUTES, "updated_at")


def find_missing_articles(
    page_views: DataFrame, ad_reports: DataFrame, extract: DataFrame
) -> DataFrame:
    """Return logged article ids not in the extract, with view/report counts and first-seen time."""
    known_ids = get_distinct_ids(extract, "article_id")
    can_broadcast = fits_broadcast(known_ids)

    def count_unmatched(
        log: DataFrame, id_column: str, time_column: str, alias: str
    ) -> DataFrame:
        records = log.select("article_id", id_column, time_column).dropna(
            subset="article_id"
        )
        aggregates = [
            count_distinct(id_column).alias(alias),
            F.min(time_column).alias("first_seen_at"),
        ]
        if can_broadcast:
            unmatched = records.join(broadcast(known_ids), "article_id", "left_anti")
            return unmatched.groupBy("article_id").agg(*aggregates)
        # A shuffle is unavoidable here, so aggregate first to collapse duplicates before the join.
        return (
            records.groupBy("article_id")
            .agg(*aggregates)
            .join(known_ids, "article_id", "left_anti")
        )

    view_counts = count_unmatched(page_views, "view_id", "received_at", "views")
    report_counts = count_unmatched(ad_reports, "report_id", "reported_at", "reports")
    return (
        union_by_name([view_counts, report_counts])
        .groupBy("article_id")
        .agg(
            total("views").alias("views"),
            total("reports").alias("reports"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
    )


def add_placeholders(article_ids: DataFrame, silver: Layer) -> None:
    """Append a placeholder for each id missing from the dimension.

    New surrogate keys continue from the current maximum, in id order. A placeholder dropped by a
    full reload of the dimension reuses its previous key.
    """
    table = silver.table(ARTICLES.name)
    existing = table.read()
    assigned_keys = read_assigned_keys(ARTICLES, silver)
    max_key = assigned_keys.agg(F.max(ARTICLES.surrogate_key)).first()[0] or 0
    missing = get_distinct_ids(article_ids, "article_id").join(
        get_distinct_ids(existing, "article_id"), "article_id", "left_anti"
    )
    null_columns = {
        name: lit(None).cast(existing.schema[name].dataType)
        for name in DELIVERED_COLUMNS
    }
    placeholders = _with_hash_key(missing.withColumns(null_columns)).join(
        assigned_keys, ARTICLES.hash_key, "left"
    )

    key_offset = running_sum(isnull(ARTICLES.surrogate_key).cast("int"))
    numbered = (
        OrderedRows.of(placeholders, [], ["article_id"])
        .with_columns(new_so_far=key_offset)
        .rows
    )
    surrogate_key = coalesce(ARTICLES.surrogate_key, col("new_so_far") + max_key)
    table.append(
        numbered.withColumn(ARTICLES.surrogate_key, surrogate_key).drop("new_so_far")
    )


def fill_placeholders(updates: DataFrame, silver: Layer) -> None:
    """Backfill placeholders from the latest article updates, preserving their surrogate keys.

    Run this before merging the updates, or the merge will assign the article a new surrogate key.
    """
    table = silver.table(ARTICLES.name)
    existing = table.read()
    placeholders = existing.where(_is_placeholder()).select(
        "article_id", ARTICLES.surrogate_key
    )
    latest_updates = get_latest_versions(updates, "article_id", *DELIVERED_COLUMNS)
    backfilled = _with_hash_key(placeholders.join(latest_updates, "article_id"))
    populated_keys = existing.where(~_is_placeholder()).select(ARTICLES.hash_key)
    rows_to_upsert = backfilled.join(populated_keys, ARTICLES.hash_key, "left_anti")
    upsert_unique(table, rows_to_upsert, [ARTICLES.surrogate_key])


def _is_placeholder() -> Column:
    return coalesce(*(col(name).cast("string") for name in DELIVERED_COLUMNS)).isNull()


def _with_hash_key(articles: DataFrame) -> DataFrame:
    return articles.withColumn(ARTICLES.hash_key, hash_key(*ARTICLES.key))
