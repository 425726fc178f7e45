from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from starmart.llm.imatch import Lexicon, estimate_similarity
from tests.llm.support import documents, with_conflicting_columns


def terms(start: int, stop: int) -> str:
    return " ".join(f"term{number}" for number in range(start, stop))


TEXTS = {
    1: f"the {terms(0, 300)}",
    2: f"THE the typo {terms(150, 300)}, {terms(0, 150)} {terms(0, 9)}",
    3: f"the {terms(100, 400)}",
    4: f"the {terms(300, 600)}",
    5: f"{terms(400, 600)}",
    6: f"the {terms(400, 600)} serial77",
    7: "the short",
    8: "the brief",
    9: None,
    10: " ... ",
}


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(documents(spark, TEXTS.items()))


@pytest.fixture(scope="module")
def lexicon(docs) -> Lexicon:
    return Lexicon.of(docs, min_idf=math.log(2))


@pytest.fixture(scope="module")
def prints(docs, lexicon) -> dict[int, list[int]]:
    return dict(
        lexicon.with_fingerprint(docs).select("doc_id", "fingerprint").collect()
    )


def test_lexicon_keeps_terms_within_idf_range(docs, lexicon):
    assert lexicon.terms.count() == 600
    assert (
        Lexicon.of(docs, min_idf=math.log(2), max_idf=math.log(4)).terms.count() == 400
    )


def test_fingerprint_ignores_order_duplicates_and_terms_outside_idf_range(prints):
    assert prints[1] == prints[2] != prints[3]
    assert prints[5] == prints[6]


def test_fingerprints_differ_for_short_texts_and_are_empty_without_words(prints):
    assert prints[7] != prints[8]
    assert prints[9] == prints[10] == []


def test_estimated_similarity_reflects_term_overlap(spark, prints):
    pairs = [(prints[1], prints[doc_id]) for doc_id in (2, 3, 4, 9)]
    pairs_df = spark.createDataFrame(pairs, "a array<bigint>, b array<bigint>")
    identical, half_overlap, disjoint, empty = (
        row[0] for row in pairs_df.select(estimate_similarity("a", "b")).collect()
    )
    assert (identical, disjoint, empty) == (1, 0, 0)
    assert half_overlap == pytest.approx(0.5, abs=0.3)


def test_fingerprints_match_when_lexicon_is_too_large_to_broadcast(
    docs, lexicon, prints
):
    joined_df = replace(lexicon, broadcast_terms=0).with_fingerprint(docs)
    assert joined_df.columns == [*docs.columns, "fingerprint"]
    preserved_df = joined_df.where(col("row") == "kept")
    assert dict(preserved_df.select("doc_id", "fingerprint").collect()) == prints
