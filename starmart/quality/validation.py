"""Row-level validation of views and ad reports. Invalid rows are quarantined whole, with reasons."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, isnotnull, isnull, lit, when

from starmart.functions.measures import (
    DELIVERY_MEASURES,
    MAX_READ_SECONDS,
    MAX_SCROLL_PERCENT,
    arrived_within,
    is_click,
    is_finite,
)
from starmart.functions.times import date_of
from starmart.operators.current import PLACEMENT_DAY_KEYS, REPORT_ORDER
from starmart.operators.dedup import latest_by_key
from starmart.operators.joins import with_known_id_flags

MAX_VIEW_AGE = timedelta(days=30)
ACCEPTED = "accepted"
SUPERSEDED = "superseded"
REJECTED = "rejected"


def format_failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the failed rules in order; empty if none failed."""
    return concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )


def validate_views(
    page_views: DataFrame, users: DataFrame, articles: DataFrame, ads: DataFrame
) -> DataFrame:
    """Deduplicate views, adding the failure ``reasons`` and an occurrence count (``copies``).

    The user, ad and measures are nullable; the article and timestamp are required.
    """
    rules = {
        "article": isnull("known_article_id"),
        "user": isnotnull("user_id") & isnull("known_user_id"),
        "ad": isnotnull("ad_id") & isnull("known_ad_id"),
        "clock": ~arrived_within(MAX_VIEW_AGE),
        "read_time": ~col("read_time_seconds").between(0, MAX_READ_SECONDS),
        "scroll": ~col("scroll_depth").between(0, MAX_SCROLL_PERCENT),
        "click_value": ~col("clicked_ad").isin(0, 1),
        "click_without_ad": is_click() & isnull("ad_id"),
    }
    views = page_views.groupBy(*page_views.columns).agg(count("*").alias("copies"))
    flagged_views = with_known_id_flags(
        views, page_views, article_id=articles, user_id=users, ad_id=ads
    )
    return flagged_views.select(
        *page_views.columns, format_failed_rules(rules).alias("reasons"), "copies"
    )


def validate_reports(
    ad_reports: DataFrame, ads: DataFrame, articles: DataFrame
) -> DataFrame:
    """Deduplicate reports, adding the validation ``status`` and failure ``reasons``.

    A restatement supersedes the previous report even if it is itself rejected, because the ad
    server has withdrawn the old figures either way.
    """
    measures = [col(name) for name in DELIVERY_MEASURES]
    rules = {
        "ad": isnull("known_ad_id"),
        "article": isnull("known_article_id"),
        "date": isnull("event_date") | (col("event_date") > date_of("reported_at")),
        "missing": reduce(
            or_, (value.isNull() | ~is_finite(value) for value in measures)
        ),
        "negative": reduce(or_, (value < 0 for value in measures)),
        "excess_clicks": (col("impression") >= 0) & (col("clicks") > col("impression")),
    }
    latest = latest_by_key(
        ad_reports.select(*PLACEMENT_DAY_KEYS, *REPORT_ORDER), PLACEMENT_DAY_KEYS
    )
    latest = latest.select("report_id", lit(True).alias("stands"))
    reports = with_known_id_flags(
        ad_reports.distinct(), ad_reports, ad_id=ads, article_id=articles
    )

    reasons = format_failed_rules(rules)
    status = when(isnull("stands"), SUPERSEDED).when(reasons != "", REJECTED)
    return reports.join(latest, "report_id", "left").select(
        *ad_reports.columns,
        status.otherwise(ACCEPTED).alias("status"),
        reasons.alias("reasons"),
    )
