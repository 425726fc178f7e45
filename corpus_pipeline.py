"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of corpus tables holding the labels and the benchmark. Each stage's
output is checkpointed as Parquet in the shared scratch directory, so losing an executor only
recomputes part of one stage.

All stages preserve their input columns and return empty output for empty input. Documents with
null or empty text are retained until the mixing stage, which excludes documents with no words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import jobs
from starmart.llm.corpus import Corpus
from starmart.llm.decontamination import Benchmark
from starmart.llm.pii import PiiDetector
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.tasks import lean_workspace
from starmart.storage.scratch import materialize, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled corpus."""
    return jobs.train_toxicity_model(spark, sf_dir).drop_toxic(
        docs, jobs.TOXICITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id. Documents with no words form one group."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    return Benchmark(
        Corpus(spark, sf_dir).benchmark, jobs.BENCHMARK_WINDOW
    ).decontaminate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``."""
    return PiiDetector.fit(docs).redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled occurrence of a document, numbered by ``epoch``."""
    return jobs.build_source_mixture().mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the training mix. At most two stage outputs are stored at once."""
    docs = Corpus(spark, sf_dir).documents
    *upstream_stages, (_, final_stage) = STAGES
    with lean_workspace(spark) as scratch:
        for _, stage in upstream_stages:
            with scratch_scope():
                docs = scratch.keep(stage(spark, docs, sf_dir), "documents")
        return materialize(final_stage(spark, docs, sf_dir))
