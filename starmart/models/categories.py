"""Predict an article's category from its title using naive Bayes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract_all,
    size,
    struct,
    transform,
    upper,
    when,
)

from starmart.functions.text import normalize_label
from starmart.operators.current import get_latest_versions
from starmart.operators.joins import join_many_to_one
from starmart.storage.files import Location
from starmart.storage.scratch import materialize

# Store logarithms as fixed-point integers (millionths) so their sums are order-independent.
SCALE = 10**6


def suggest_categories(
    articles: DataFrame, holdout_from: date, model_dir: Location
) -> DataFrame:
    """Return ``predicted_category`` for articles whose ``role`` is ``missing`` or ``holdout``.

    Labelled articles published on or after ``holdout_from`` are excluded from training, so their
    predictions can be used to estimate accuracy.
    """
    latest = get_latest_versions(
        articles, "article_id", "title", "category", "publish_date"
    )
    role = when(isnull("category"), "missing").when(
        col("publish_date") >= lit(holdout_from), "holdout"
    )
    normalized = latest.withColumn("category", normalize_label("category"))
    split_df = materialize(normalized.withColumn("role", role.otherwise("training")))
    train_df = split_df.where("role = 'training'")
    scoring_df = split_df.where("role != 'training'")
    if train_df.isEmpty():
        predictions = scoring_df.withColumn(
            "predicted_category", lit(None).cast("string")
        )
    else:
        train(train_df, model_dir)
        predictions = predict(scoring_df, model_dir)
    return predictions.select("article_id", "role", "category", "predicted_category")


def train(articles: DataFrame, model_dir: Location) -> None:
    """Fit naive Bayes on the titles and save it as the ``words`` and ``categories`` tables."""
    titles = articles.select("category", _words().alias("words"))
    tokens = titles.select("category", explode("words").alias("word"))
    counts = tokens.groupBy("word", "category").count()
    entry = struct("category", _scaled_log(col("count") + 1))
    words = counts.groupBy("word").agg(
        map_from_entries(collect_list(entry)).alias("evidence")
    )
    words.write.parquet((model_dir / "words").path)

    vocab_size = _read_table(model_dir, "words").count()
    categories = titles.groupBy("category").agg(
        _scaled_log(count("*")).alias("prior"),
        _scaled_log(F.sum(size("words")) + max(vocab_size, 1)).alias("cost_per_word"),
    )
    categories.write.parquet((model_dir / "categories").path)


def predict(articles: DataFrame, model_dir: Location) -> DataFrame:
    """Add ``predicted_category`` based on the title alone. Expects one row per ``article_id``."""
    tokens = articles.select("article_id", explode(_words()).alias("word"))
    known_tokens = join_many_to_one(
        tokens, _read_table(model_dir, "words"), "word", "inner"
    )
    titles = known_tokens.groupBy("article_id").agg(
        collect_list("evidence").alias("evidence")
    )
    candidates = (
        _read_table(model_dir, "categories").agg(collect_list(struct("*"))).scalar()
    )

    def score_category(candidate: Column) -> Column:
        def add_word_score(acc: Column, word: Column) -> Column:
            return (
                acc
                + coalesce(word[candidate["category"]], lit(0))
                - candidate["cost_per_word"]
            )

        log_likelihood = coalesce(
            aggregate("evidence", lit(0).cast("long"), add_word_score), lit(0)
        )
        return struct(
            candidate["prior"] + log_likelihood, candidate["category"].alias("category")
        )

    prediction = array_max(transform("options", score_category))["category"].alias(
        "predicted_category"
    )
    features_df = articles.join(titles, "article_id", "left").withColumn(
        "options", candidates
    )
    return features_df.select(*articles.columns, prediction)


def _words() -> Column:
    # Uppercase first so letters with two lowercase forms normalize to the same one.
    casefolded = lower(upper(coalesce("title", lit(""))))
    return array_distinct(regexp_extract_all(casefolded, lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def _scaled_log(value: Column) -> Column:
    return floor(log(value) * SCALE)


def _read_table(model_dir: Location, table_name: str) -> DataFrame:
    return model_dir.spark.read.parquet((model_dir / table_name).path)
