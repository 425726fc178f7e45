"""Deduplicate raw tables into distinct views, latest reports and latest dimension versions.

Each function takes the required columns, so no others are read or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.operators.dedup import latest_by_key

VERSION_ORDER = ("updated_at",)
PLACEMENT_DAY_KEYS = ("ad_id", "article_id", "event_date")
REPORT_ORDER = ("reported_at", "report_id")
ARRIVAL_ORDER = ("received_at", "view_id")
EVENT_TIME_ORDER = ("event_timestamp", "view_id")


def deduplicate_views(page_views: DataFrame, *columns: str) -> DataFrame:
    """Return one row per view with ``view_id`` and the requested columns.

    Duplicates of a view are identical, so all columns can be grouping keys. This keeps the step a
    hash aggregate and allows predicate pushdown to the scan.
    """
    return page_views.select("view_id", *columns).distinct()


def get_latest_reports(ad_reports: DataFrame, *measures: str) -> DataFrame:
    """Return the latest report's measures per ad, article and day. Null keys group together."""
    reports = ad_reports.select(*PLACEMENT_DAY_KEYS, *REPORT_ORDER, *measures)
    return latest_by_key(reports, PLACEMENT_DAY_KEYS, REPORT_ORDER).select(
        *PLACEMENT_DAY_KEYS, *measures
    )


def get_latest_versions(dim_df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return each non-null dimension key with the requested columns from its latest version.

    Ties are broken in schema order, so columns after the last requested one cannot affect the result.
    """
    last_index = max(dim_df.columns.index(name) for name in (key, *columns))
    required_cols = dict.fromkeys([*dim_df.columns[: last_index + 1], *VERSION_ORDER])
    versions = dim_df.select(*required_cols).where(col(key).isNotNull())
    return latest_by_key(versions, [key], VERSION_ORDER).select(key, *columns)


def get_distinct_ids(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of the ``key`` column."""
    return df.select(key).dropna().distinct()
