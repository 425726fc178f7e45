"""Schema drift detection for landed files, and reconciliation of page views with ad reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_sort,
    col,
    count,
    count_if,
    isnull,
    lit,
    split,
    when,
)

from starmart.functions.measures import is_click
from starmart.functions.times import date_of
from starmart.operators.current import (
    PLACEMENT_DAY_KEYS,
    deduplicate_views,
    get_latest_reports,
)
from starmart.operators.dedup import has_key
from starmart.operators.ordered import OrderedRows, sliced_lag
from starmart.sources.csv_text import column_names, split_lines


def detect_header_drift(csv_files: DataFrame) -> DataFrame:
    """Return the files whose header differs from that of the previously landed file."""
    header = array_distinct(
        column_names(split(split_lines("content", limit=2)[0], ","))
    )
    headers = csv_files.where(col("content") != "")
    headers = headers.select("path", "landed_at", header.alias("names"))
    ordered = OrderedRows.of(headers, [], ["landed_at", "path"])
    with_previous = ordered.with_columns(
        previous_path=sliced_lag("path"), names_before=sliced_lag("names")
    )

    def format_names(names: Column) -> Column:
        return array_join(array_sort(names), ",")

    current = col("names")
    previous = col("names_before")
    return with_previous.rows.where(current != previous).select(
        "path",
        "previous_path",
        "landed_at",
        format_names(array_except(current, previous)).alias("added"),
        format_names(array_except(previous, current)).alias("removed"),
        (
            array_intersect(current, previous) != array_intersect(previous, current)
        ).alias("reordered"),
    )


def views_against_reports(page_views: DataFrame, ad_reports: DataFrame) -> DataFrame:
    """Reconcile logged and reported ad delivery per ad, article and day.

    The ad server also counts untracked browsers, so reported counts should never be below logged
    counts. ``unreported`` and ``under_reported`` rows indicate unbilled delivery.
    """
    dated_views = page_views.withColumn("event_date", date_of("event_timestamp"))
    views = deduplicate_views(dated_views, *PLACEMENT_DAY_KEYS, "clicked_ad").where(
        has_key(PLACEMENT_DAY_KEYS)
    )
    logged = views.groupBy(*PLACEMENT_DAY_KEYS).agg(
        count("*").alias("logged_views"), count_if(is_click()).alias("logged_clicks")
    )
    reported = get_latest_reports(
        ad_reports.where(has_key(PLACEMENT_DAY_KEYS)), "impression", "clicks"
    )
    joined = logged.join(
        reported.withColumn("reported", lit(True)), list(PLACEMENT_DAY_KEYS), "full"
    )

    views_underreported = col("impression") < col("logged_views")
    clicks_underreported = col("clicks") < col("logged_clicks")
    status = (
        when(isnull("reported"), "unreported")
        .when(col("logged_views") == 0, "unlogged")
        .when(isnull("impression") | isnull("clicks"), "incomplete")
        .when(views_underreported | clicks_underreported, "under_reported")
        .otherwise("covered")
    )
    zero_filled = joined.fillna(0, ["logged_views", "logged_clicks"])
    return zero_filled.withColumn("status", status).drop("reported")
