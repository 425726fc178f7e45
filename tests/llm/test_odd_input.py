"""Edge-case tests for all jobs and stages: nulls, duplicates, extremes, name conflicts, empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from starmart.llm import jobs
from starmart.llm.corpus import Corpus
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    write_corpus,
)

pytestmark = pytest.mark.side_by_side

EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

# Expected output of each job for document 2, which is null in every column except its ID.
NULL_DOCUMENT_RESULTS = {
    jobs.benchmark_contamination: {
        "n_words": 0,
        "n_hit": 0,
        "items_sha256": EMPTY_SHA256,
    },
    jobs.near_duplicates: {
        "fingerprint": "0" * 16,
        "component_id": 2,
        "component_size": 4,
    },
    jobs.page_texts: {"url": None, "text": "", "n_chars": 0},
    jobs.deduplicated_passages: {"has_duplicate": False, "text": ""},
    jobs.token_counts: {
        "n_bytes": 0,
        "n_tokens": 0,
        "over_limit": False,
        "chars_within_limit": 0,
    },
    jobs.personal_data: {"n_email": 0, "base_sha256": EMPTY_SHA256, "spans": ""},
    jobs.source_mix: {"size": 0, "source_size": 1, "target": 3.0, "taken": 0},
    jobs.fingerprints: {"fingerprint": []},
    jobs.toxicity_scores: {"predicted": 0},
    jobs.languages: {"lang_pred": "und", "score": 0},
}
EXPECTED_ROW_COUNTS = {
    "toxicity": 14,
    "simhash_near_dedup": 9,
    "benchmark_decontamination": 13,
    "pii": 14,
}


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=EDGE_CASE_DOCUMENTS,
        pages=[(row[0], None, row[1]) for row in EDGE_CASE_DOCUMENTS],
        benchmark=[
            (1, generate_text(2, 80)),
            (1, generate_text(2, 80)),
            (None, None),
            (2, ""),
        ],
        labels=[
            (1, 1, 1),
            (1, 1, 0),
            (None, None, None),
            *((doc_id, None, 0) for doc_id in range(2, 9)),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.mark.parametrize("job", NULL_DOCUMENT_RESULTS, ids=lambda job: job.__name__)
def test_job_returns_one_row_per_input_row(spark, odd_corpus, empty_corpus, job):
    result_df = job(spark, odd_corpus)
    rows = result_df.collect()
    assert sorted(str(row[0]) for row in rows) == sorted(
        str(row[0]) for row in EDGE_CASE_DOCUMENTS
    )
    (null_document,) = (row.asDict() for row in rows if row[0] == 2)
    assert null_document | NULL_DOCUMENT_RESULTS[job] == null_document
    empty_df = job(spark, empty_corpus)
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_passes_other_columns_through(spark, odd_corpus, empty_corpus, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = Corpus(spark, odd_corpus).documents
    result_df = stage(spark, docs, odd_corpus)
    rows = result_df.collect()
    assert result_df.drop("epoch").dtypes == docs.dtypes
    assert len(rows) == EXPECTED_ROW_COUNTS.get(name, len(rows)) > 0
    assert {row[column] for row in rows for column in CONFLICTING_COLUMN_NAMES} == {
        "kept"
    }
    assert (
        stage(spark, Corpus(spark, empty_corpus).documents, empty_corpus).collect()
        == []
    )


def test_pipeline_removes_toxicity_duplicates_contamination_and_pii(
    spark, tmp_path_factory
):
    # The toxic text and email address are synthetic test data.
    benchmark_text = generate_text(900, 15)
    texts = {
        doc_id: generate_text(doc_id, 60) + " idiot" * (doc_id < 20)
        for doc_id in range(120)
    }
    texts |= {
        120: texts[50].upper(),
        121: f"{generate_text(121, 60)} {benchmark_text}",
        122: "to a@example.org",
    }
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[(doc_id, text, "en", "only") for doc_id, text in texts.items()],
        benchmark=[(1, benchmark_text)],
        labels=[(doc_id, 1, int(doc_id < 20)) for doc_id in range(120)],
    )
    expected = {doc_id: texts[doc_id] for doc_id in range(20, 120)}
    expected |= {121: f"{generate_text(121, 60)} ", 122: "to [EMAIL]"}
    actual = corpus_pipeline.run(spark, corpus_dir).select("doc_id", "text").collect()
    assert sorted(actual) == sorted(expected.items())
