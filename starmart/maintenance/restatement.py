"""Maintain the latest ad report per placement and day as late-arriving reports restate it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from starmart.functions.measures import finite_sum
from starmart.functions.times import timestamp_literal
from starmart.operators.current import PLACEMENT_DAY_KEYS, REPORT_ORDER
from starmart.operators.dedup import latest_by_key
from starmart.storage.scratch import materialize
from starmart.storage.tables import PartitionedTable
from starmart.storage.upserts import upsert_unique

DAY_PARTITIONS = {"event_date": "date"}


def upsert_reports(reports: DataFrame, table: PartitionedTable) -> None:
    """Upsert reports in any order, rewriting only date partitions with inserts or updates."""
    latest_reports = latest_by_key(reports, PLACEMENT_DAY_KEYS, REPORT_ORDER)
    upsert_unique(table, latest_reports, PLACEMENT_DAY_KEYS, newer_by=REPORT_ORDER)


def restate(reports: DataFrame, since: datetime, table: PartitionedTable) -> DataFrame:
    """Upsert reports received at or after ``since`` and return a daily summary of the changes."""
    is_recent = col("reported_at") >= timestamp_literal(since)

    def compute_daily_totals(suffix: str) -> DataFrame:
        by_date = table.read_for_update().groupBy("event_date")
        return by_date.agg(
            count("*").alias(f"rows_{suffix}"),
            count_if(~is_recent).alias(f"older_{suffix}"),
            finite_sum("revenue").alias(f"revenue_{suffix}"),
        )

    totals_before = materialize(compute_daily_totals("before"))
    upsert_reports(reports.where(is_recent), table)
    comparison = (
        compute_daily_totals("after")
        .join(totals_before, "event_date", "left")
        .fillna(0)
    )
    return comparison.select(
        "event_date",
        "rows_before",
        (col("rows_after") - col("rows_before")).alias("inserted_rows"),
        (col("older_before") - col("older_after")).alias("restated_rows"),
        "revenue_before",
        "revenue_after",
    )
