"""Predict ad clicks and article read time for each view.

Both depend mostly on the reader and the article. One coefficient per reader would not fit on a
single machine, so each factor (reader, article, ad, ...) is target-encoded as a table of *effects*:
each value's smoothed deviation from the global mean. A small regression combines the effects.
Unseen IDs have zero effect, so their predictions rely on the other factors.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    xxhash64,
)

from starmart.functions.measures import MAX_READ_SECONDS, valid_read_time
from starmart.functions.text import normalize_label
from starmart.models.saving import load_model, save_model
from starmart.operators.current import deduplicate_views, get_latest_versions
from starmart.operators.joins import join_dimensions
from starmart.operators.stacking import union_by_name
from starmart.storage.files import Location
from starmart.storage.scratch import materialize, workspace

MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class OutcomeModel:
    """A regression model that predicts a view outcome from target-encoded factors.

    A factor is a combination of columns. ``prior_views`` is a smoothing pseudo-count: each value
    gets that many extra views at the global mean, shrinking the effects of rare values toward zero.
    """

    outcome: str
    extremes: tuple[int, int]
    factors: Mapping[str, tuple[str, ...]]
    prior_views: float
    regression: Callable[[], Estimator]
    prediction: Callable[[], Column]

    def train(self, views: DataFrame, model_dir: Location) -> None:
        """Train on enriched views and save the effects and regression to ``model_dir``."""
        spark, label = views.sparkSession, col("label")
        labelled = views.select(
            col(self.outcome).cast("double").alias("label"), *self._keys()
        )
        global_mean = labelled.agg(avg(label)).first()[0] or 0.0
        residual = label - global_mean

        unpivoted = labelled.unpivot("label", list(self.factors), "factor", "key")
        stats = unpivoted.groupBy("factor", "key").agg(count("*"), F.sum(residual))
        stats = stats.toDF("factor", "key", "views", "residual")
        stats.write.parquet((model_dir / "effects").path)

        # A row of all-zero features at each label bound keeps the fit defined with little history.
        dummy_rows = spark.range(1).select(
            explode(lit(list(self.extremes))).alias("label")
        )
        train_df = union_by_name(
            [self._with_effects(labelled, model_dir, own_residual=residual), dummy_rows]
        )
        assembler = VectorAssembler(inputCols=list(self.factors), outputCol="features")
        pipeline = Pipeline(stages=[assembler, self.regression()])
        with workspace(spark) as scratch:
            save_model(pipeline.fit(scratch.keep(train_df.fillna(0))), model_dir)

    def score(self, views: DataFrame, model_dir: Location) -> DataFrame:
        """Return ``view_id``, the actual outcome and the saved model's prediction."""
        features_df = self._with_effects(
            views.select("view_id", self.outcome, *self._keys()), model_dir
        )
        predictions = load_model(model_dir).transform(features_df)
        return predictions.select("view_id", self.outcome, self.prediction())

    def _keys(self) -> list[Column]:
        return [
            xxhash64(*columns).alias(factor) for factor, columns in self.factors.items()
        ]

    def _with_effects(
        self, df: DataFrame, model_dir: Location, own_residual: Column | None = None
    ) -> DataFrame:
        """Replace each factor's key with its target-encoded effect.

        Training passes ``own_residual`` for leave-one-out encoding to prevent target leakage.
        Otherwise the regression would overfit to rare IDs, whose effect is mostly the row's label.
        """
        stats = df.sparkSession.read.parquet((model_dir / "effects").path)
        lookups = {
            factor: stats.where(col("factor") == factor)
            .drop("factor")
            .toDF(factor, f"{factor}_views", f"{factor}_residual")
            for factor in self.factors
        }

        def compute_effect(factor: str) -> Column:
            view_count = col(f"{factor}_views")
            residual_sum = col(f"{factor}_residual")
            if own_residual is not None:
                view_count = view_count - 1
                residual_sum = residual_sum - own_residual
            return coalesce(residual_sum / (view_count + self.prior_views), lit(0.0))

        effects = {factor: compute_effect(factor) for factor in self.factors}
        return join_dimensions(df, **lookups).withColumns(effects).select(*df.columns)


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return greatest(least(value, lit(upper)), lit(lower))


def _click_probability() -> Column:
    probability = vector_to_array("probability")[1]
    return _clamp(probability, MIN_PROBABILITY, 1 - MIN_PROBABILITY).alias(
        "click_probability"
    )


def _predicted_seconds() -> Column:
    return _clamp(col("prediction"), 0, MAX_READ_SECONDS).alias("predicted_seconds")


_READING_FACTORS = {
    "reader": ("user_id",),
    "browser": ("device_id",),
    "town": ("location",),
    "article": ("article_id",),
    "topic": ("category",),
}

CLICKS = OutcomeModel(
    outcome="clicked_ad",
    extremes=(0, 1),
    factors={
        **_READING_FACTORS,
        "ad": ("ad_id",),
        "ad_type_in_topic": ("ad_type", "category"),
    },
    prior_views=40,
    regression=lambda: LogisticRegression(maxIter=25, regParam=1e-3, tol=1e-5),
    prediction=_click_probability,
)

READ_TIME = OutcomeModel(
    outcome="read_time_seconds",
    extremes=(0, MAX_READ_SECONDS),
    factors=_READING_FACTORS,
    prior_views=3,
    regression=lambda: LinearRegression(solver="normal", regParam=1e-2),
    prediction=_predicted_seconds,
)


def ad_views(
    page_views: DataFrame, users: DataFrame, articles: DataFrame, ads: DataFrame
) -> DataFrame:
    """Return views with an ad and a valid click flag, enriched with features for :data:`CLICKS`."""
    valid_views = page_views.where(isnotnull("ad_id") & col("clicked_ad").isin(0, 1))
    dimensions = {
        **_build_reading_dimensions(users, articles),
        "ad_id": _get_latest_labels(ads, "ad_id", "ad_type"),
    }
    return _build_features(valid_views, CLICKS.outcome, dimensions)


def timed_views(
    page_views: DataFrame, users: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return views with a valid read time, enriched with features for :data:`READ_TIME`."""
    valid_views = page_views.where(valid_read_time().isNotNull())
    return _build_features(
        valid_views, READ_TIME.outcome, _build_reading_dimensions(users, articles)
    )


def _build_features(
    views: DataFrame, outcome: str, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    deduplicated = deduplicate_views(
        views, "received_at", "device_id", outcome, *dimensions
    )
    return materialize(join_dimensions(deduplicated, hot_as_in=views, **dimensions))


def _build_reading_dimensions(
    users: DataFrame, articles: DataFrame
) -> dict[str, DataFrame]:
    return {
        "user_id": _get_latest_labels(users, "user_id", "location"),
        "article_id": _get_latest_labels(articles, "article_id", "category"),
    }


def _get_latest_labels(dim_df: DataFrame, key: str, column: str) -> DataFrame:
    return get_latest_versions(dim_df, key, column).withColumn(
        column, normalize_label(column)
    )
