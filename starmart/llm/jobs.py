"""Jobs that run the corpus operators with production settings on a directory of corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from starmart.llm import imatch, simhash, tokens
from starmart.llm.corpus import Corpus, is_holdout, sanitize_text
from starmart.llm.decontamination import Benchmark
from starmart.llm.extraction import with_main_text
from starmart.llm.language import LanguageIdentifier
from starmart.llm.mixing import Mixture, prose_quality
from starmart.llm.passages import PassageDeduplicator
from starmart.llm.pii import PiiDetector
from starmart.llm.pii_patterns import CERTAIN_KINDS
from starmart.llm.toxicity import ToxicityModel

BENCHMARK_WINDOW = 10
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word-level 10-gram overlap with the benchmark items."""
    corpus = Corpus(spark, data_dir)
    contamination_df = Benchmark(corpus.benchmark, BENCHMARK_WINDOW).contamination(
        corpus.documents
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate group."""
    documents = Corpus(spark, data_dir).documents
    groups = simhash.find_near_duplicate_groups(
        documents, SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each crawled page, removing boilerplate."""
    pages = with_main_text(Corpus(spark, data_dir).pages)
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and report per-document removal counts."""
    deduplicated_df = PassageDeduplicator().remove_repeats(
        Corpus(spark, data_dir).documents
    )
    return deduplicated_df.select(
        "doc_id",
        (size("removed") > 0).alias("has_duplicate"),
        size("removed").cast("bigint").alias("n_removed_spans"),
        "n_removed_words",
        _format_spans(col("removed"), "start", "end").alias("removed_spans"),
        "text",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and the characters that fit in the context window."""
    counts_df = Corpus(spark, data_dir).documents.select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        tokens.prefix_token_counts(spark).alias("counts"),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        tokens.total_tokens("counts").alias("n_tokens"),
        (tokens.total_tokens("counts") > CONTEXT_TOKENS).alias("over_limit"),
        tokens.longest_prefix_within("counts", CONTEXT_TOKENS).alias(
            "chars_within_limit"
        ),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the high-confidence spans."""
    documents = Corpus(spark, data_dir).documents
    pii_df = documents.select(
        "doc_id", PiiDetector.fit(documents).spans(spark).alias("found")
    )

    def count_spans(kind: str) -> Column:
        return size(F.filter("found", lambda span: span["kind"] == kind)).cast("bigint")

    high_confidence_spans = F.filter("found", lambda span: span["certain"])
    return pii_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in CERTAIN_KINDS),
        sha2(_format_spans(high_confidence_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("found"), "kind", "start", "end").alias("spans"),
    )


def build_source_mixture() -> Mixture:
    """Build a mixture that favors prose, with cyclic source weights 5, 2, 1 and a three-epoch cap."""
    return Mixture(SOURCE_WEIGHTS, prose_quality(), volume=1.0, max_epochs=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    allocations = build_source_mixture().allocate(Corpus(spark, data_dir).documents)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match signatures."""
    documents = Corpus(spark, data_dir).documents
    return (
        imatch.Lexicon.of(documents)
        .with_fingerprint(documents)
        .select("doc_id", "fingerprint")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels outside the holdout set."""
    corpus = Corpus(spark, data_dir)
    return ToxicityModel.fit(corpus.documents, corpus.labels.where(~is_holdout()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it is in the holdout set."""
    score = train_toxicity_model(spark, data_dir).predict(spark)["score"]
    scored_df = Corpus(spark, data_dir).documents.select(
        "doc_id", is_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it is in the holdout set."""
    documents = Corpus(spark, data_dir).documents
    prediction = LanguageIdentifier.fit(documents.where(~is_holdout())).predict(spark)
    predictions_df = documents.select(
        "doc_id", is_holdout().alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select(
        "doc_id", "held_out", col("guess.language").alias("lang_pred"), "guess.score"
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields separated by colons."""
    span_strings = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(span_strings, ",")
