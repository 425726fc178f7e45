"""Test that models return the expected rows for edge cases and beat a baseline on held-out data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from starmart.models import duckdb_sql, jobs
from starmart.models.categories import suggest_categories
from starmart.models.forecast import forecast_revenue
from starmart.models.recommendations import recommend
from starmart.models.segments import with_segments
from starmart.sources.raw import RawTables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_same_rows,
    connect_duckdb,
    make_df,
)

pytestmark = pytest.mark.side_by_side

# The edge-case ("awkward") dataset is random, so accuracy is only checked on the large dataset.
parametrize_datasets = pytest.mark.parametrize("tables", ["large", "awkward"])


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


@parametrize_datasets
def test_click_model(spark, folders, tables):
    folder = folders[tables]
    scored_df = jobs.click_model(spark, folder)
    assert_matches_sql(
        scored_df.drop("click_probability"), duckdb_sql.HELD_OUT_CLICKS, folder
    )
    views = scored_df.toPandas()
    assert views.click_probability.between(0, 1, inclusive="neither").all()
    if tables == "large":
        assert compute_roc_auc(views.clicked_ad, views.click_probability) > 0.64
        assert views.click_probability.mean() == pytest.approx(
            views.clicked_ad.mean(), rel=0.1
        )


@parametrize_datasets
def test_read_time_model(spark, folders, tables):
    folder = folders[tables]
    scored_df = jobs.read_time_model(spark, folder)
    assert_matches_sql(
        scored_df.drop("predicted_seconds"), duckdb_sql.HELD_OUT_READ_TIMES, folder
    )
    views = scored_df.toPandas()
    assert views.predicted_seconds.between(0, 300).all()
    if tables == "large":
        [(train_mean,)] = (
            connect_duckdb(folder).sql(duckdb_sql.PAST_MEAN_READ_TIME).fetchall()
        )
        error = np.linalg.norm(views.read_time_seconds - views.predicted_seconds)
        assert error < 0.85 * np.linalg.norm(views.read_time_seconds - train_mean)


def test_labels_after_cutoff_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    raw = RawTables(spark, awkward_dir)
    seconds = col("read_time_seconds")
    perturbed = when(col("received_at") >= "2025-03-15", 300 - seconds).otherwise(
        seconds
    )
    perturbed_tables = {
        "page_views": raw.page_views.withColumn("read_time_seconds", perturbed),
        "raw_users": raw.users,
        "raw_articles": raw.articles,
    }
    for name, df in perturbed_tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    before_df, after_df = (
        jobs.read_time_model(spark, folder).drop("read_time_seconds")
        for folder in (awkward_dir, str(tmp_path))
    )
    assert_rows(after_df, map(tuple, before_df.collect()))


@parametrize_datasets
def test_churn_model(spark, folders, tables):
    folder = folders[tables]
    scored_df = jobs.reader_churn_model(spark, folder)
    assert_matches_sql(
        scored_df.drop("churn_probability"), duckdb_sql.CHURN_OUTCOMES, folder
    )
    readers = scored_df.toPandas()
    assert readers.churn_probability.between(0, 1).all()
    if tables == "large":
        assert compute_roc_auc(readers.churned, readers.churn_probability) > 0.6


@parametrize_datasets
def test_revenue_forecast(spark, folders, tables):
    folder = folders[tables]
    forecast = jobs.revenue_forecast(spark, folder).collect()
    expected = (
        connect_duckdb(folder).sql(duckdb_sql.ACTUAL_AND_AVERAGE_REVENUE).fetchall()
    )
    assert_same_rows([row[:3] for row in forecast], [row[:3] for row in expected])
    assert all(0 <= row.forecast_revenue < float("inf") for row in forecast)
    if tables == "large":
        error, baseline_error = (
            sum(abs(r[2] - r[3]) for r in rows) for rows in (forecast, expected)
        )
        assert error < 0.9 * baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_reports_after_cutoff(spark):
    cutoff = date(2025, 3, 15)

    def get_revenue(day: date) -> float:
        return 50.0 if day.weekday() >= 5 else 100.0

    def make_report(day: date, revenue: float, delay_days: int) -> dict:
        reported_at = datetime.combine(day, datetime.min.time()) + timedelta(delay_days)
        return {
            "ad_id": 1,
            "event_date": day,
            "revenue": revenue,
            "reported_at": reported_at,
        }

    train_dates = [cutoff - timedelta(days) for days in range(1, 60)]
    reports = [make_report(day, get_revenue(day), 1) for day in train_dates] + [
        make_report(d, 999.0, 60) for d in train_dates
    ]
    forecast_dates = [cutoff + timedelta(days) for days in range(14)]
    forecast_df = forecast_revenue(make_df(spark, "ad_reports", reports), cutoff)
    assert_rows(forecast_df, [(1, day, get_revenue(day)) for day in forecast_dates])


@parametrize_datasets
def test_category_suggestions(spark, folders, tables):
    folder = folders[tables]
    suggestions_df = jobs.fill_missing_category(spark, folder)
    candidates_df = suggestions_df.drop("predicted_category")
    assert_matches_sql(candidates_df, duckdb_sql.ARTICLES_TO_CATEGORISE, folder)
    articles = suggestions_df.toPandas()
    assert articles.predicted_category.notna().all()
    if tables == "large":
        holdout = articles[articles.role == "holdout"]
        assert (holdout.category == holdout.predicted_category).mean() > 0.7


def test_holdout_articles_are_excluded_from_training(spark, warehouse):
    def predict_categories(*articles: tuple):
        columns = ("article_id", "title", "category", "publish_date")
        articles_df = make_df(
            spark, "raw_articles", [dict(zip(columns, row)) for row in articles]
        )
        model_dir = warehouse.new_version("models", "category")
        suggestions_df = suggest_categories(articles_df, date(2025, 3, 15), model_dir)
        return suggestions_df.select("article_id", "predicted_category")

    test_rows = [(1, "CUP", "held out", date(2025, 3, 15)), (2, "Vote!", " ", None)]
    assert_rows(predict_categories(*test_rows), [(1, None), (2, None)])
    assert_rows(
        predict_categories(*test_rows, (3, None, "only", None)),
        [(1, "only"), (2, "only")],
    )
    train_rows = [
        (3, "cup final", "Sport ", None),
        (4, "vote count", "news", date(2025, 3, 14)),
    ]
    assert_rows(
        predict_categories(*test_rows, *train_rows), [(1, "sport"), (2, "news")]
    )


@parametrize_datasets
def test_reader_segments(spark, folders, tables):
    folder = folders[tables]
    readers = (
        jobs.reader_segments(spark, folder).toPandas().set_index("user_id").sort_index()
    )
    views = connect_duckdb(folder).sql(duckdb_sql.VIEWS_PER_READER_AND_CATEGORY).df()
    views = views.pivot(index="user_id", columns="topic", values="views").fillna(0)
    assert readers.views.to_dict() == views.sum(axis=1).to_dict()
    assert readers.segment.between(0, 7).all()

    profiles = views.div(readers.views, axis=0)
    residuals = profiles - profiles.groupby(readers.segment).transform("mean")
    np.testing.assert_allclose(
        readers.distance, np.linalg.norm(residuals, axis=1), atol=1e-7
    )
    if tables == "large":
        assert (readers.distance**2).sum() < 0.6 * np.linalg.norm(
            profiles - profiles.mean()
        ) ** 2


@parametrize_datasets
def test_recommendations(spark, folders, tables):
    folder = folders[tables]
    train_reads = defaultdict(set)
    test_reads = defaultdict(set)
    recs = defaultdict(list)
    interactions = (
        connect_duckdb(folder).sql(duckdb_sql.TRAIN_AND_TEST_READS).fetchall()
    )
    for user, article, is_train in interactions:
        (train_reads if is_train else test_reads)[user].add(article)
    for row in sorted(jobs.article_recommendations(spark, folder).collect()):
        recs[row.user_id].append(row)
    reader_counts = Counter(
        article for articles in train_reads.values() for article in articles
    )
    by_popularity = sorted(
        reader_counts, key=lambda article: (-reader_counts[article], article)
    )

    assert recs.keys() <= train_reads.keys()
    hits = baseline_hits = 0
    for user, seen in train_reads.items():
        baseline_recs = [
            article
            for article in by_popularity[: len(seen) + 10]
            if article not in seen
        ][:10]
        rec_ids = {row.article_id for row in recs[user]}
        scores = [row.score for row in recs[user]]
        assert [row.pick_no for row in recs[user]] == list(
            range(1, len(baseline_recs) + 1)
        )
        assert (
            len(rec_ids - seen) == len(baseline_recs)
            and rec_ids <= reader_counts.keys()
        )
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        hits += bool(rec_ids & test_reads[user])
        baseline_hits += bool(test_reads[user].intersection(baseline_recs))
    if tables == "large":
        assert hits > baseline_hits


def test_recommendations_are_based_on_user_history(spark):
    histories = {1: [10, 11], 2: [20, 21], 3: [10], 4: [20]}
    viewed_at = datetime(2025, 3, 1)
    views = [
        {"view_id": user * 100 + article, "user_id": user, "article_id": article}
        | {"event_timestamp": viewed_at, "received_at": viewed_at}
        for user, articles in histories.items()
        for article in articles
    ]
    recs_df = recommend(
        make_df(spark, "page_views", views), datetime(2025, 3, 2), picks=1
    )
    assert_rows(
        recs_df.where("user_id > 2").select("user_id", "article_id"), [(3, 11), (4, 21)]
    )


def test_recommends_weakly_related_article_when_stronger_candidates_are_already_read(
    spark,
):
    histories = [[0, related_id] for related_id in range(1, 16)] * 2 + [
        [0, 99],
        [50],
        [*range(1, 16), 0],
    ]
    views = [
        {"view_id": user * 100 + step, "user_id": user, "article_id": article}
        | dict.fromkeys(
            ["event_timestamp", "received_at"], datetime(2025, 3, 1, 0, 0, step)
        )
        for user, articles in enumerate(histories)
        for step, article in enumerate(articles, 30 - len(articles))
    ]
    recs_df = recommend(
        make_df(spark, "page_views", views), datetime(2025, 3, 2), picks=1
    )
    assert_rows(
        recs_df.where(col("user_id") == len(histories) - 1).select("article_id"),
        [(99,)],
    )


def test_segmentation_uses_rare_categories_at_high_cardinality(spark):
    shares = [(user, f"common {n}", 0.01) for user in range(40) for n in range(70)]
    shares += [(user, f"rare {user % 8}", 0.3) for user in range(40)]
    segmented_df = with_segments(
        make_df(spark, "user_id bigint, category string, share double", shares)
    )
    groups = segmented_df.selectExpr("user_id % 8", "segment").distinct().collect()
    assert sorted(segment for _, segment in groups) == list(range(8))


def test_category_model_keeps_rare_words_in_large_vocabulary(spark, warehouse):
    common_words = " ".join(f"w{number}" for number in range(2**18 + 1))
    titles = [(common_words, "a"), (common_words, "b"), ("first", "a"), ("second", "b")]
    titles += [("first", None), ("second", None)]
    articles_df = make_df(
        spark, "raw_articles", [(key, None, *row) for key, row in enumerate(titles)]
    )
    suggestions_df = suggest_categories(
        articles_df, date(2025, 3, 15), warehouse.root / "model"
    )
    assert_rows(
        suggestions_df.select("article_id", "predicted_category"), [(4, "a"), (5, "b")]
    )


def test_forecast_uses_history_older_than_six_weeks(spark):
    def forecast_total(first_revenue: float) -> float:
        reports = [
            (
                1,
                1,
                1,
                date(2024, 12, 2),
                0,
                0,
                0.0,
                first_revenue,
                datetime(2024, 12, 3),
            )
        ]
        reports += [
            (2, 2, 1, date(2025, 3, 13), 0, 0, 0.0, 10.0, datetime(2025, 3, 14))
        ]
        forecast_df = forecast_revenue(
            make_df(spark, "ad_reports", reports), date(2025, 3, 15)
        )
        return sum(row.forecast_revenue for row in forecast_df.collect())

    assert forecast_total(1000.0) > forecast_total(0.0)
