"""Validity checks for logged measures, and aggregations that tolerate invalid values."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from starmart.functions.columns import ColumnOrName, as_column
from starmart.functions.times import interval_literal

MAX_READ_SECONDS = 300
MAX_SCROLL_PERCENT = 100
MAX_CLOCK_SKEW = timedelta(minutes=5)

DELIVERY_COUNTS = ("impression", "clicks")
DELIVERY_AMOUNTS = ("cost", "revenue")
DELIVERY_MEASURES = DELIVERY_COUNTS + DELIVERY_AMOUNTS


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN, which Spark orders above infinity. Preserves nulls."""
    return F.abs(as_column(value).cast("double")) < lit(float("inf"))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(as_column(value)), lit(0))


def finite_sum(value: ColumnOrName) -> Column:
    """Sum a column like :func:`total`, ignoring NaN and infinite values."""
    return total(when(is_finite(value), as_column(value)))


def delivery_totals() -> list[Column]:
    """Return sum expressions for the four ad report measures, keeping their column names."""
    return [
        *(total(name).alias(name) for name in DELIVERY_COUNTS),
        *(finite_sum(name).alias(name) for name in DELIVERY_AMOUNTS),
    ]


def valid_read_time() -> Column:
    """Return ``read_time_seconds`` if it is within the valid range, otherwise null."""
    seconds = col("read_time_seconds")
    return when(seconds.between(0, MAX_READ_SECONDS), seconds)


def valid_scroll_depth() -> Column:
    """Return ``scroll_depth`` if it is a valid percentage, otherwise null."""
    depth = col("scroll_depth")
    return when(depth.between(0, MAX_SCROLL_PERCENT), depth)


def is_click() -> Column:
    """Check whether ``clicked_ad`` is exactly 1. Never null."""
    return col("clicked_ad").eqNullSafe(1)


def is_ad_click() -> Column:
    """Check whether a page view showed an ad that was clicked. Never null."""
    return col("ad_id").isNotNull() & is_click()


def arrived_within(delay: timedelta) -> Column:
    """Check whether a view arrived at most ``delay`` after its client-side event time.

    The event time may be up to ``MAX_CLOCK_SKEW`` ahead of the arrival time.
    """
    arrival = col("received_at")
    earliest = arrival - interval_literal(delay)
    latest = arrival + interval_literal(MAX_CLOCK_SKEW)
    return coalesce(col("event_timestamp").between(earliest, latest), lit(False))
