"""Live event-time metrics computed from a feed of page views in arrival order.

A view is *on time* if it arrives within a day of its event time. The check uses only the view
itself, so results do not depend on batch sizes, and a client clock set to 2035 cannot advance the
watermark past all other events. Hours, windows and sessions are written while they are still open.
All three tables are partitioned by time, and a micro-batch rewrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    trunc,
    try_divide,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.measures import (
    MAX_CLOCK_SKEW,
    arrived_within,
    is_ad_click,
    valid_read_time,
    total,
)
from starmart.functions.times import (
    date_of,
    from_zoned_timestamp,
    interval_literal,
    period_start,
    to_zoned_timestamp,
)
from starmart.operators.current import get_latest_versions
from starmart.operators.ordered import top_k
from starmart.operators.sessions import (
    SESSION_TIMEOUT,
    assign_session_numbers,
    aggregate_spans,
)
from starmart.operators.stacking import union_by_name
from starmart.plans.silver import ARTICLES
from starmart.storage.scratch import workspace
from starmart.storage.tables import PartitionedTable
from starmart.storage.warehouse import Warehouse
from starmart.streaming.feeds import Feed, require_checkpoint
from starmart.streaming.loads import BATCH_PARTITIONS, append_batch

HOURLY_ENGAGEMENT = "hourly_engagement"
UNTIMELY_VIEWS = "untimely_page_views"
TRENDING_ARTICLES = "trending_articles"
DEVICE_SESSIONS = "device_sessions"

MAX_LATENESS = timedelta(hours=24)
# Maximum lag of an on-time event behind the latest event, plus one second because Spark drops
# rows exactly at the watermark.
WATERMARK_DELAY = f"{int((MAX_LATENESS + MAX_CLOCK_SKEW).total_seconds()) + 1} seconds"

HOURLY_COLUMNS = (
    "hour_start",
    "category",
    "views",
    "avg_read_time",
    "ad_views",
    "ad_clicks",
)
HOURLY_SUM_COLUMNS = ("views", "timed_views", "read_seconds", "ad_views", "ad_clicks")
SESSION_SUM_COLUMNS = ("views", "anonymous_views", "ad_clicks")
SESSION_PARTITIONS = {"ended_on": "date"}
# Partition by month to avoid small files: hourly totals and rankings produce at most a few
# hundred rows a day.
MONTH_PARTITIONS = {"month": "date"}


def update_hourly_engagement(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Aggregate views, read time and ad clicks by category and hour; quarantine untimely views.

    Categories are joined after each batch is pre-aggregated by article and hour. Joining within
    the stream would cause skew by sending every view of a popular article to one task.
    """
    hourly_table = warehouse.gold.partitioned_table(HOURLY_ENGAGEMENT, MONTH_PARTITIONS)
    untimely_table = warehouse.silver.partitioned_table(
        UNTIMELY_VIEWS, BATCH_PARTITIONS
    )
    require_checkpoint(HOURLY_ENGAGEMENT, warehouse, hourly_table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with workspace(warehouse.spark) as scratch:
            views = scratch.keep(batch.drop("arrival"))
            append_batch(
                untimely_table, views.where(~arrived_within(MAX_LATENESS)), batch_id
            )
            articles = warehouse.silver.read(ARTICLES.name)
            increments = _aggregate_hourly_views(
                views.where(arrived_within(MAX_LATENESS)), articles
            )
            increments = increments.withColumn("batch_id", lit(batch_id).cast("bigint"))
            _merge_hourly_totals(
                hourly_table, scratch.keep(_compute_hourly_totals(increments)), batch_id
            )

    views = (
        feed.read(warehouse.spark, "page_views")
        # The referrer is the widest column, and only quarantined views need it.
        .withColumn("referrer", when(~arrived_within(MAX_LATENESS), col("referrer")))
        # Duplicates share an arrival time, which is reliable even when the client clock is not.
        .withColumn("arrival", to_zoned_timestamp("received_at"))
        .withWatermark("arrival", WATERMARK_DELAY)
        .dropDuplicates(["view_id", "arrival"])
    )
    return feed.start(HOURLY_ENGAGEMENT, views, write_batch, warehouse)


def update_trending_articles(
    feed: Feed,
    warehouse: Warehouse,
    top: int = 10,
    period: str = "24 hours",
    refresh: str = "6 hours",
) -> StreamingQuery:
    """Maintain a ranking of the most viewed articles in each sliding window.

    Counts only increase, so an article can enter a ranking only in a batch that updates its count.
    It is therefore enough to rerank the existing entries together with the updated counts.
    """
    rankings_table = warehouse.gold.partitioned_table(
        TRENDING_ARTICLES, MONTH_PARTITIONS
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with workspace(warehouse.spark) as scratch:
            _merge_rankings(
                rankings_table, scratch.keep(_rank_top_articles(batch, top)), top
            )

    counts = (
        _read_on_time_views(feed, warehouse, "article_id")
        .groupBy(window("event_time", period, refresh), "article_id")
        .agg(count("*").alias("views"))
        .select(
            from_zoned_timestamp(col("window.start")).alias("period_start"),
            "article_id",
            "views",
        )
    )
    return feed.start(
        TRENDING_ARTICLES, counts, write_batch, warehouse, output_mode="update"
    )


def update_device_sessions(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Sessionize views by device, allowing late views to extend a session or merge two.

    Spark's session windows emit a session only after it closes, a day later. Instead, each batch
    is merged into the existing sessions, reading only those that ended recently.
    """
    sessions_table = warehouse.gold.partitioned_table(
        DEVICE_SESSIONS, SESSION_PARTITIONS
    )
    require_checkpoint(DEVICE_SESSIONS, warehouse, sessions_table)

    def write_batch(views: DataFrame, batch_id: int) -> None:
        spans = aggregate_spans(
            views,
            "device_id",
            count("*").alias("views"),
            count_if(isnull("user_id")).alias("anonymous_views"),
            count_if(is_ad_click()).alias("ad_clicks"),
            lit(batch_id).cast("bigint").alias("batch_id"),
        )
        with workspace(warehouse.spark) as scratch:
            _upsert_sessions(sessions_table, scratch.keep(spans), batch_id)

    views = _read_on_time_views(
        feed, warehouse, "device_id", "user_id", "ad_id", "clicked_ad"
    )
    return feed.start(DEVICE_SESSIONS, views, write_batch, warehouse)


def _read_on_time_views(
    feed: Feed, warehouse: Warehouse, key: str, *columns: str
) -> DataFrame:
    """Read deduplicated on-time views with a non-null ``key``, watermarked on ``event_time``."""
    return (
        feed.read(warehouse.spark, "page_views")
        .where(isnotnull(key) & arrived_within(MAX_LATENESS))
        .select("view_id", "event_timestamp", key, *columns)
        .withColumn("event_time", to_zoned_timestamp("event_timestamp"))
        .withWatermark("event_time", WATERMARK_DELAY)
        .dropDuplicates(["view_id", "event_time"])
    )


def _is_batch_applied(existing: DataFrame, batch_id: int) -> bool:
    """Return whether the batch was already applied. Rows record the last batch to update them."""
    return not existing.where(col("batch_id") >= batch_id).isEmpty()


def _aggregate_hourly_views(views: DataFrame, articles: DataFrame) -> DataFrame:
    hour = period_start("event_timestamp", timedelta(hours=1)).alias("hour_start")
    article_totals = views.groupBy(hour, "article_id").agg(
        count("*").alias("views"),
        count(valid_read_time()).alias("timed_views"),
        total(valid_read_time()).alias("read_seconds"),
        count("ad_id").alias("ad_views"),
        count_if(is_ad_click()).alias("ad_clicks"),
    )
    return article_totals.join(
        get_latest_versions(articles, "article_id", "category"), "article_id", "left"
    )


def _merge_hourly_totals(
    table: PartitionedTable, increments: DataFrame, batch_id: int
) -> None:
    if not table.exists():
        table.replace(increments)
    elif not _is_batch_applied(
        table.read_for_update().where(table.partitions_of(increments)), batch_id
    ):
        table.rewrite(
            lambda existing: _compute_hourly_totals(
                union_by_name([increments, existing])
            ),
            touching=lambda _: increments,
        )


def _compute_hourly_totals(partial_totals: DataFrame) -> DataFrame:
    totals = partial_totals.groupBy("hour_start", "category").agg(
        *_build_sum_aggregates(HOURLY_SUM_COLUMNS)
    )
    avg_read_time = try_divide("read_seconds", "timed_views")
    return totals.withColumns(
        {"avg_read_time": avg_read_time, "month": _truncate_to_month("hour_start")}
    )


def _merge_rankings(table: PartitionedTable, candidates: DataFrame, top: int) -> None:
    def rerank(existing: DataFrame) -> DataFrame:
        grouped = existing.unionByName(candidates).groupBy("period_start", "article_id")
        return _rank_top_articles(grouped.agg(F.max("views").alias("views")), top)

    if table.exists():
        table.rewrite(rerank, touching=lambda _: candidates)
    else:
        table.replace(candidates)


def _rank_top_articles(counts: DataFrame, top: int) -> DataFrame:
    ranked = top_k(
        counts, ["period_start"], [desc("views"), "article_id"], top, "article_rank"
    )
    month = _truncate_to_month("period_start").alias("month")
    return ranked.select("period_start", "article_rank", "article_id", "views", month)


def _truncate_to_month(timestamp_column: str) -> Column:
    return trunc(date_of(col(timestamp_column)), "month")


def _upsert_sessions(table: PartitionedTable, spans: DataFrame, batch_id: int) -> None:
    if not table.exists():
        table.replace(_merge_session_spans(spans))
        return
    lookback_start = spans.agg(
        date_of(F.min("started_at") - interval_literal(SESSION_TIMEOUT))
    ).first()[0]
    if lookback_start is None:
        return
    in_lookback = col("ended_on") >= lit(lookback_start)
    if _is_batch_applied(table.read_for_update().where(in_lookback), batch_id):
        return
    # A merged session ends when one of its spans does, so it falls in one of these partitions.
    new_end_dates = spans.select(date_of("ended_at").alias("ended_on"))
    table.rewrite(
        lambda existing: _merge_session_spans(union_by_name([existing, spans])),
        touching=lambda existing: existing.where(in_lookback)
        .select("ended_on")
        .union(new_end_dates),
    )


def _merge_session_spans(spans: DataFrame) -> DataFrame:
    sessions = assign_session_numbers(spans, "device_id").groupBy(
        "device_id", "session_no"
    )
    return sessions.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *_build_sum_aggregates(SESSION_SUM_COLUMNS),
        date_of(F.max("ended_at")).alias("ended_on"),
    ).drop("session_no")


def _build_sum_aggregates(column_names: Sequence[str]) -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in column_names),
        F.max("batch_id").alias("batch_id"),
    ]
