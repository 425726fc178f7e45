"""Forecast each ad's daily revenue as its baseline level times weekly seasonality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    explode,
    floor,
    greatest,
    lit,
    percentile,
    sequence,
    weekday,
    when,
)

from starmart.functions.measures import finite_sum
from starmart.functions.times import date_of
from starmart.operators.current import get_latest_reports
from starmart.operators.joins import join_many_to_one
from starmart.storage.scratch import materialize

HALF_LIVES_IN_WEEKS = (1, 2, 4, 8)
# Weights decay from this scale to 1. They are integers because the median uses them as frequencies.
DECAY_WEIGHT_SCALE = 2**20
# Reports arrive the next morning, so the last day before a cutoff has no data yet.
REPORTING_LAG_DAYS = 1


def forecast_revenue(
    ad_reports: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily revenue per ad from the cutoff onward, using reports received before it.

    All history is used, with exponentially decaying weights. A backtest selects the half-life with
    the lowest absolute error over the last ``horizon_days`` reported before the cutoff.
    """
    daily_revenue = materialize(_get_revenue_as_of(ad_reports, cutoff))
    backtest_cutoff = cutoff - timedelta(days=REPORTING_LAG_DAYS + horizon_days)
    train_df = materialize(_get_revenue_as_of(ad_reports, backtest_cutoff))
    backtest = _forecast_by_half_life(
        train_df, backtest_cutoff, horizon_days, HALF_LIVES_IN_WEEKS
    )
    abs_error = F.abs(col("forecast_revenue") - coalesce("revenue", lit(0.0)))
    comparison = backtest.join(daily_revenue, ["ad_id", "event_date"], "left")
    errors = dict(
        comparison.groupBy("half_life").agg(F.round(F.sum(abs_error), 2)).collect()
    )
    half_life = min(HALF_LIVES_IN_WEEKS, key=lambda weeks: errors.get(weeks, 0))
    return _forecast_by_half_life(
        daily_revenue, cutoff, horizon_days, [half_life]
    ).drop("half_life")


def with_actual_revenue(forecast: DataFrame, ad_reports: DataFrame) -> DataFrame:
    """Join each forecast to the revenue reported so far for that ad and day."""
    comparison = forecast.join(
        aggregate_daily_revenue(ad_reports), ["ad_id", "event_date"], "left"
    )
    actual = coalesce("revenue", lit(0.0)).alias("actual_revenue")
    return comparison.select("ad_id", "event_date", actual, "forecast_revenue")


def aggregate_daily_revenue(ad_reports: DataFrame) -> DataFrame:
    reports = get_latest_reports(ad_reports.dropna(subset="ad_id"), "revenue")
    return reports.groupBy("ad_id", "event_date").agg(
        finite_sum("revenue").alias("revenue")
    )


def _get_revenue_as_of(ad_reports: DataFrame, cutoff: date) -> DataFrame:
    return aggregate_daily_revenue(
        ad_reports.where(date_of("reported_at") < lit(cutoff))
    )


def _forecast_by_half_life(
    daily_revenue: DataFrame, cutoff: date, horizon_days: int, half_lives: Sequence[int]
) -> DataFrame:
    """Return one forecast per ``half_life``.

    Seasonality is pooled across ads because a single ad has too little history to estimate it.
    The level is a weighted median, which is robust to credits and single-day outliers.
    """
    ads = daily_revenue.groupBy("ad_id").agg(F.min("event_date").alias("launched_on"))
    ads = ads.withColumn("half_life", explode(lit(list(half_lives))))
    history_end = lit(cutoff - timedelta(days=REPORTING_LAG_DAYS + 1))
    weeks_ago = floor(date_diff(history_end, "event_date") / 7)
    weight = floor(DECAY_WEIGHT_SCALE * F.pow(0.5, weeks_ago / col("half_life"))) + 1
    history = (
        _build_date_spine(
            ads.where(col("launched_on") <= history_end),
            col("launched_on"),
            history_end,
        )
        .join(daily_revenue, ["ad_id", "event_date"], "left")
        .fillna({"revenue": 0.0})
        .withColumn("weight", weight)
    )
    weekday_keys = ["half_life", "weekday"]
    ad_keys = ["half_life", "ad_id"]
    weighted_mean = F.sum(col("weight") * col("revenue")) / F.sum("weight")
    seasonality = materialize(
        history.groupBy(*weekday_keys).agg(weighted_mean.alias("usual"))
    )
    deseasonalized = when(col("usual") > 0, col("revenue") / col("usual"))
    level = percentile(deseasonalized, 0.5, col("weight")).alias("level")
    levels = (
        join_many_to_one(history, seasonality, weekday_keys)
        .groupBy(*ad_keys)
        .agg(level)
    )

    forecast_end = lit(cutoff + timedelta(days=horizon_days - 1))
    future_dates = _build_date_spine(
        ads.join(levels, ad_keys, "left"), lit(cutoff), forecast_end
    )
    forecast = greatest(col("level") * col("usual"), lit(0.0)).alias("forecast_revenue")
    return join_many_to_one(future_dates, seasonality, weekday_keys).select(
        *ad_keys, "event_date", forecast
    )


def _build_date_spine(
    ads: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    date_spine = ads.withColumn("event_date", explode(sequence(start_date, end_date)))
    return date_spine.withColumn("weekday", weekday("event_date"))
