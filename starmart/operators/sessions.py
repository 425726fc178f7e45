"""Sessionization of page views with a 30-minute inactivity timeout.

Views in the same 30-minute tumbling window always belong to one session, so they are first reduced
to one *span* per key and window, with partial aggregation before the shuffle. Even a hot key then
has at most 48 spans per day, and only those spans need to be sorted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starmart.functions.times import interval_literal, period_index

SESSION_TIMEOUT = timedelta(minutes=30)


def span_number() -> Column:
    """Return the index of the 30-minute window that contains ``event_timestamp``."""
    return period_index("event_timestamp", SESSION_TIMEOUT).alias("span_no")


def aggregate_spans(views: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``started_at``, ``ended_at`` and the given aggregates per key and ``span_no``."""
    return views.groupBy(key, span_number()).agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        *aggregates,
    )


def assign_session_numbers(spans: DataFrame, key: str) -> DataFrame:
    """Add a 1-based ``session_no`` per key. Spans may overlap, e.g. stored and new sessions."""
    window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    active_until = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_timeout = col("started_at") <= active_until + interval_literal(
        SESSION_TIMEOUT
    )
    flagged_df = spans.withColumn("_opens", when(within_timeout, 0).otherwise(1))
    return flagged_df.withColumn(
        "session_no", F.sum("_opens").over(window).cast("int")
    ).drop("_opens")
