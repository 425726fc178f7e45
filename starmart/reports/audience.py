"""Session, activity and retention reports for signed-in readers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from starmart.functions.measures import is_ad_click, valid_read_time, total
from starmart.functions.times import (
    date_of,
    epoch_micros,
    interval_literal,
    micros,
    period_index,
    week_start,
)
from starmart.operators.current import EVENT_TIME_ORDER, deduplicate_views
from starmart.operators.dedup import has_key
from starmart.operators.joins import join_many_to_one
from starmart.operators.sessions import (
    assign_session_numbers,
    span_number,
    aggregate_spans,
)
from starmart.storage.scratch import materialize

ACTIVITY_WINDOW_DAYS = {"daily_readers": 1, "weekly_readers": 7, "monthly_readers": 28}
PACE_WINDOWS_PER_BLOCK = 10


def sessionize_views(page_views: DataFrame) -> DataFrame:
    """Return each reader's sessions, with entry and exit articles, read time and ad clicks."""
    valid_views = page_views.where(has_key(["user_id", "event_timestamp"]))
    span_keys = valid_views.select("user_id", span_number())
    spans = assign_session_numbers(aggregate_spans(valid_views, "user_id"), "user_id")
    spans = materialize(spans.select("user_id", "span_no", "session_no"))

    with_measures = valid_views.withColumns(
        {"seconds": valid_read_time(), "clicked": is_ad_click()}
    )
    columns = ["user_id", "event_timestamp", "article_id", "seconds", "clicked"]
    views = deduplicate_views(with_measures, *columns).select("*", span_number())
    sort_key = struct(*EVENT_TIME_ORDER)
    return (
        join_many_to_one(views, spans, span_keys.columns, "inner", hot_as_in=span_keys)
        .groupBy("user_id", "session_no")
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            min_by("article_id", sort_key).alias("entry_article_id"),
            max_by("article_id", sort_key).alias("exit_article_id"),
            count("*").alias("views"),
            count_distinct("article_id").alias("articles"),
            total("seconds").alias("read_seconds"),
            count_if("clicked").alias("ad_clicks"),
        )
    )


def active_readers(page_views: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active readers, plus new readers, for every day.

    This avoids a distinct count per window. Each active day counts a reader for the length of the
    window, minus the overlap with their previous active day. That depends only on the date and the
    gap since the previous activity, so readers are pre-aggregated into counts per date and gap.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS.values())
    active_days = (
        page_views.select("user_id", date_of("received_at").alias("day"))
        .dropna()
        .distinct()
    )
    previous_day = lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    activity_gaps = active_days.select(
        "day",
        previous_day.isNull().alias("is_new"),
        least(datediff("day", previous_day), lit(max_window_days)).alias("pause"),
    )
    activity_gaps = materialize(activity_gaps.groupBy("day", "is_new", "pause").count())

    def count_readers_if(condition: Column) -> Column:
        return total(when(condition, col("count")))

    day_offset = col("days_later")
    reader_counts = (
        activity_gaps.withColumn(
            "days_later", explode(sequence(lit(0), lit(max_window_days - 1)))
        )
        .groupBy(date_add("day", day_offset).alias("activity_date"))
        .agg(
            *(
                count_readers_if(
                    day_offset.between(window_days - col("pause"), window_days - 1)
                ).alias(name)
                for name, window_days in ACTIVITY_WINDOW_DAYS.items()
            ),
            count_readers_if(col("is_new") & (day_offset == 0)).alias("new_readers"),
        )
    )
    calendar = activity_gaps.agg(sequence(F.min("day"), F.max("day")).alias("days"))
    calendar = calendar.select(explode("days").alias("activity_date"))
    return calendar.join(reader_counts, "activity_date", "left").fillna(0)


def retention(page_views: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each reader's first active week."""
    active_weeks = page_views.select(
        "user_id", week_start("received_at").alias("week")
    ).dropna()
    first_week = F.min("week").over(Window.partitionBy("user_id"))
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    cohort_activity = (
        active_weeks.distinct()
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("active_readers"))
    )
    cohort_size = F.max("active_readers").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_size"),
        "active_readers",
        (col("active_readers") / cohort_size).alias("retention"),
    )


def detect_burst_readers(
    page_views: DataFrame,
    min_views: int = 20,
    window: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Find readers with at least ``min_views`` views within ``window``, with their burst clicks."""
    valid_views = page_views.where(has_key(["user_id", "event_timestamp"]))
    group_keys = ["user_id", "event_timestamp"]
    timestamp_counts = (
        deduplicate_views(
            valid_views.withColumn("clicked", is_ad_click()), *group_keys, "clicked"
        )
        .groupBy(*group_keys)
        .agg(count("*").alias("views"), count_if("clicked").alias("clicks"))
    )

    def when_in_burst(name: str) -> Column:
        return when(col("pace") >= min_views, col(name))

    by_reader = _with_pace(timestamp_counts, window).groupBy("user_id")
    return by_reader.agg(
        F.max("pace").alias("peak_pace"),
        F.sum(when_in_burst("views")).alias("burst_views"),
        F.sum(when_in_burst("clicks")).alias("burst_clicks"),
        F.min(when_in_burst("event_timestamp")).alias("first_burst_at"),
        F.sum("views").alias("views"),
    ).where(col("peak_pace") >= min_views)


def _with_pace(timestamp_counts: DataFrame, window: timedelta) -> DataFrame:
    """Add ``pace``, the reader's view count over the trailing ``window`` at each timestamp.

    The target accounts are the most active, so each reader's rows are partitioned into time blocks
    to limit skew. Rows near the end of a block are replicated into the next. The count is the
    difference of two running sums, because Spark would recompute a sliding frame for every row.
    """
    block_size = window * PACE_WINDOWS_PER_BLOCK
    event_time = col("event_timestamp")
    event_block = period_index(event_time, block_size)
    blocks = sequence(
        event_block, period_index(event_time + interval_literal(window), block_size)
    )
    replicated = timestamp_counts.withColumns(
        {"micros": epoch_micros(event_time), "block": explode(blocks)}
    )

    block_window = Window.partitionBy("user_id", "block").orderBy("micros")
    running_frame = block_window.rangeBetween(Window.unboundedPreceding, 0)
    expired_frame = block_window.rangeBetween(
        Window.unboundedPreceding, -micros(window) - 1
    )
    rolling_views = F.sum("views").over(running_frame) - coalesce(
        F.sum("views").over(expired_frame), lit(0)
    )
    return replicated.withColumn("pace", rolling_views).where(
        col("block") == event_block
    )
