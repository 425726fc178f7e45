"""Control totals: compact summaries of stored tables for reconciling loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    length,
    lit,
    unhex,
    xxhash64,
)

from starmart.functions.keys import hex_prefix_to_int
from starmart.functions.measures import total
from starmart.functions.times import date_of
from starmart.operators.joins import join_many_to_one, estimate_sort_partitions
from starmart.operators.stacking import union_by_name
from starmart.plans import logs
from starmart.plans.gold import AD_PERFORMANCE, ENGAGEMENT, Fact
from starmart.plans.silver import ARTICLES, DIMENSIONS
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Layer, Warehouse

CHECKSUM_DIGITS = 6


def compute_warehouse_totals(
    warehouse: Warehouse, run_date: date | None = None
) -> DataFrame:
    """Return control totals per loaded table. Bronze has no keys, so it only gets row counts.

    If ``run_date`` is given, also report that run's changes: the number of fact rows it wrote,
    and the sums of article keys and title lengths.
    """

    def compute_totals(
        layer: str, name: str, df: DataFrame, aggregates: list[Column]
    ) -> DataFrame:
        if run_date:
            aggregates = [*aggregates, *_change_totals(df, run_date)]
        return df.agg(
            lit(layer).alias("layer"), lit(name).alias("table_name"), *aggregates
        )

    totals = []
    for dimension in DIMENSIONS:
        name, key = dimension.name, dimension.hash_key
        totals.append(
            compute_totals("bronze", name, warehouse.bronze.read(name), [_row_count()])
        )
        totals.append(
            compute_totals(
                "silver", name, warehouse.silver.read(name), _key_totals(key)
            )
        )
    for fact in (ENGAGEMENT, AD_PERFORMANCE):
        df = fact.read(warehouse.gold)
        totals.append(
            compute_totals("gold", fact.name, df, _fact_totals(df, fact.hash_key))
        )
    return union_by_name(totals)


def compute_log_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, main measure total and key checksum (gold only) per log and layer."""
    totals = []
    for log, measure in (
        (logs.VIEWS, "read_time_seconds"),
        (logs.REPORTS, "impression"),
    ):
        checksum = total(
            hex_prefix_to_int(logs.FACT_BY_LOG[log].hash_key, CHECKSUM_DIGITS)
        )
        totals += [
            table.read().agg(
                lit(log).alias("log_name"),
                lit(layer).alias("layer"),
                _row_count(),
                total(col(measure).cast("bigint")).alias("measure_total"),
                (checksum if layer == "gold" else lit(None).cast("bigint")).alias(
                    "key_checksum"
                ),
            )
            for layer, table in logs.get_log_tables(log, warehouse).items()
        ]
    return union_by_name(totals)


def compute_totals_by_name(gold: Layer) -> DataFrame:
    """Return control totals for both fact tables by advertiser and author.

    This grouping shows the partitioning of one table and the masking of the other.
    """
    group_cols = ["advertiser", "author_name"]

    def compute_totals(fact: Fact, clicks_col: str) -> DataFrame:
        df, key = fact.read(gold), fact.hash_key
        counts_df = df.groupBy(*group_cols).agg(
            _row_count(),
            count(key).alias("key_count"),
            F.min(key).alias("least_hash_key"),
            F.sum(col(clicks_col).cast("bigint")).alias("clicks"),
        )
        return (
            union_by_name([counts_df, _count_duplicate_keys(df, col(key), group_cols)])
            .groupBy(*group_cols)
            .agg(
                total("row_count").alias("row_count"),
                (total("key_count") - total("repeats")).alias("key_count"),
                F.min("least_hash_key").alias("least_hash_key"),
                total("clicks").alias("click_total"),
            )
            .select(lit(fact.name).alias("table_name"), "*")
        )

    return union_by_name(
        [
            compute_totals(ENGAGEMENT, "clicked_ad"),
            compute_totals(AD_PERFORMANCE, "clicks"),
        ]
    )


def compute_refresh_totals(gold: Layer, run_date: date) -> DataFrame:
    """Return control totals per fact table, including the rows written by the ``run_date`` run."""
    return union_by_name(
        fact.read(gold).agg(
            lit(fact.name).alias("table_name"),
            count_if(date_of(time_col) == lit(run_date)).alias("refreshed_rows"),
            *_fact_totals(fact.read(gold), fact.hash_key),
        )
        for fact, time_col in (
            (ENGAGEMENT, "event_timestamp"),
            (AD_PERFORMANCE, "event_date"),
        )
    ).select("table_name", "row_count", "key_count", "refreshed_rows", "key_checksum")


def _row_count() -> Column:
    return count("*").alias("row_count")


def _count_duplicate_keys(
    df: DataFrame, key: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count duplicate non-null keys exactly, as ``repeats``, for groups with candidate duplicates.

    Only 8-byte hashes are shuffled to find candidates. Full keys are compared only if hashes match.
    """
    keys_df = df.select(*group_cols, key.alias("_key")).where(isnotnull("_key"))
    keys_df = keys_df.withColumn("_print", xxhash64("_key"))
    num_partitions = estimate_sort_partitions(df.sparkSession, df.count())
    hashes_df = keys_df.select("_print").repartition(
        *([num_partitions] if num_partitions else []), "_print"
    )
    duplicate_hashes_df = materialize(
        hashes_df.groupBy("_print").count().where("count > 1").select("_print")
    )
    if duplicate_hashes_df.isEmpty():
        candidates_df = keys_df.limit(0)
    else:
        candidates_df = join_many_to_one(
            keys_df, duplicate_hashes_df, "_print", "left_semi"
        )
    return candidates_df.groupBy(*group_cols).agg(
        (count("*") - count_distinct("_key")).alias("repeats")
    )


def _fact_totals(df: DataFrame, hash_key: str) -> list[Column]:
    """Return :func:`_key_totals` for a table with too many keys to shuffle."""
    key = unhex(hash_key)
    return _key_totals(
        hash_key, count(key) - _count_duplicate_keys(df, key).first().repeats
    )


def _key_totals(hash_key: str, key_count: Column | None = None) -> list[Column]:
    """Return the row count, distinct key count and key checksum aggregates.

    The checksum is independent of row order and changes if a key is missing or duplicated.
    """
    if key_count is None:
        key_count = count_distinct(unhex(hash_key))
    return [
        _row_count(),
        key_count.alias("key_count"),
        total(hex_prefix_to_int(hash_key, CHECKSUM_DIGITS)).alias("key_checksum"),
    ]


def _change_totals(df: DataFrame, run_date: date) -> list[Column]:
    aggregates = {
        time_col: count_if(date_of(time_col) == lit(run_date)).alias("refreshed_rows")
        for time_col in ("event_timestamp", "event_date")
    }
    aggregates[ARTICLES.surrogate_key] = total(ARTICLES.surrogate_key).alias(
        "article_key_total"
    )
    aggregates["title"] = total(length("title")).alias("title_length")
    return [
        aggregate for column, aggregate in aggregates.items() if column in df.columns
    ]
