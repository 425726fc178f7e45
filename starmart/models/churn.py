"""Predict churn: which recently active readers will have no views in the next four weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, log1p, when

from starmart.functions.measures import total
from starmart.functions.times import date_of
from starmart.models.saving import load_model, save_model
from starmart.operators.current import deduplicate_views
from starmart.operators.stacking import union_by_name
from starmart.storage.files import Location
from starmart.storage.scratch import workspace

HORIZON_DAYS = 28
FEATURES = ["log_views", "log_last_week_views", "log_active_days", "days_away"]


def count_daily_views(page_views: DataFrame) -> DataFrame:
    """Count distinct ``views`` per ``user_id`` and ``day`` received."""
    dated_views = page_views.dropna(subset="user_id").withColumn(
        "day", date_of("received_at")
    )
    by_user_day = deduplicate_views(dated_views, "user_id", "day").groupBy(
        "user_id", "day"
    )
    return by_user_day.agg(count("*").alias("views"))


def train(daily_views: DataFrame, cutoff: date, model_dir: Location) -> None:
    """Train on readers as of four weeks before the cutoff, so labels are known by the cutoff."""
    train_df = _build_churn_features(daily_views, cutoff - timedelta(days=HORIZON_DAYS))
    # Add one row per class with all-zero features so the fit is defined even with little history.
    dummy_rows = daily_views.sparkSession.range(2).toDF("churned")
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(labelCol="churned", maxIter=25, regParam=1e-2, tol=1e-5),
    ]
    with workspace(daily_views.sparkSession) as scratch:
        model = Pipeline(stages=stages).fit(
            scratch.keep(union_by_name([train_df, dummy_rows]).fillna(0))
        )
    save_model(model, model_dir)


def score(daily_views: DataFrame, cutoff: date, model_dir: Location) -> DataFrame:
    """Return the churn probability and actual outcome for each reader active at the cutoff."""
    predictions = load_model(model_dir).transform(
        _build_churn_features(daily_views, cutoff)
    )
    probability = vector_to_array("probability")[1].alias("churn_probability")
    return predictions.select("user_id", "recent_views", "churned", probability)


def _build_churn_features(daily_views: DataFrame, cutoff: date) -> DataFrame:
    """Build features from the four weeks before the cutoff and ``churned`` from the next four."""
    offset = datediff("day", lit(cutoff))

    def sum_recent_views(lookback_days: int) -> Column:
        return total(when(offset.between(-lookback_days, -1), col("views")))

    by_user = daily_views.where(
        offset.between(-HORIZON_DAYS, HORIZON_DAYS - 1)
    ).groupBy("user_id")
    return by_user.agg(
        sum_recent_views(HORIZON_DAYS).alias("recent_views"),
        (F.max(offset) < 0).cast("int").alias("churned"),
        log1p(sum_recent_views(HORIZON_DAYS)).alias("log_views"),
        log1p(sum_recent_views(7)).alias("log_last_week_views"),
        log1p(count_if(offset < 0)).alias("log_active_days"),
        F.min(when(offset < 0, -offset)).alias("days_away"),
    ).where("recent_views > 0")
