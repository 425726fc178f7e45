"""Page view arrival delays, which determine how long streaming jobs must wait for late data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from starmart.functions.measures import arrived_within
from starmart.functions.times import date_of

DELAY_THRESHOLDS = {
    "within_minute": timedelta(minutes=1),
    "within_hour": timedelta(hours=1),
    "within_day": timedelta(days=1),
    "within_week": timedelta(weeks=1),
}


def summarize_arrival_delays(page_views: DataFrame) -> DataFrame:
    """Count distinct views, duplicates and views within each delay threshold per arrival date."""
    views = page_views.groupBy("view_id", "event_timestamp", "received_at").count()
    return views.groupBy(date_of("received_at").alias("received_date")).agg(
        count("*").alias("views"),
        F.sum(col("count") - 1).alias("copies"),
        *(
            count_if(arrived_within(delay)).alias(name)
            for name, delay in DELAY_THRESHOLDS.items()
        ),
    )
