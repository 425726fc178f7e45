"""Tests for the toxicity and language classifiers. Insults and obfuscations are synthetic."""

from __future__ import annotations

import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starmart.llm import jobs
from starmart.llm.corpus import Corpus, is_holdout
from starmart.llm.deobfuscation import CharacterModel, count_ngrams
from starmart.llm.language import LanguageIdentifier
from starmart.llm.toxicity import ToxicityModel
from tests.llm.support import (
    SCHEMAS,
    index_by_id,
    documents,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import make_df

ENGLISH_WORDS = (
    "you are a stupid idiot and a worthless loser said the clown to the scum and trash moron "
    "but all is well and good as the well known book will tell you hello"
)
OBFUSCATION_CASES = {
    "you 1d10t!": "you idiot!",
    "$tup!d l0s3r": "stupid loser",
    "c1own, tra$h": "clown, trash",
    "worthle$$": "worthless",
    "st*pid": "stupid",
    "you i d i o t said": "you idiot said",
    "you are a s t u p i d clown": "you are a stupid clown",
    "S.C.U.M and m-o-r-o-n.": "scum and moron.",
    "the 1 d 1 0 t.": "the idiot.",
    "stu.pid id\u200biot": "stupid idiot",
    "looooser worthlessssss goooood": "loser worthless good",
    "stuupid iddiot": "stupid idiot",
}


@pytest.fixture(scope="module")
def english() -> CharacterModel:
    return CharacterModel.from_counts(count_ngrams(ENGLISH_WORDS) * 20)


@pytest.mark.parametrize("text", OBFUSCATION_CASES)
def test_restore_deobfuscates_text(english, text):
    assert english.restore(text) == OBFUSCATION_CASES[text]


@pytest.mark.parametrize(
    "text", [ENGLISH_WORDS, "hello!!! well-known book, 1 2 3, 1050", "", "中文 é"]
)
def test_restore_leaves_plain_text_unchanged(english, text):
    assert english.restore(text) == text


@settings(max_examples=300, deadline=None)
@given(st.text("ab1!$ .-*\n中İ"))
def test_restore_preserves_line_count(english, text):
    assert english.restore(text).count("\n") == text.count("\n")


def test_drop_toxic_detects_plain_and_obfuscated_insults_at_any_position(spark):
    last_words = ["idiot", "moron", "loser"] * 15 + ["friend"] * 255
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)} {word}")
        for doc_id, word in enumerate(last_words)
    ]
    labels = [
        (doc_id, None, int(word != "friend")) for doc_id, word in enumerate(last_words)
    ]
    labels += [(None, 1, 1), (0, 1, None), (0, 1, 1)]
    model = ToxicityModel.fit(
        documents(spark, rows), make_df(spark, SCHEMAS["labels"], labels)
    )
    toxic_texts = [
        "idiot",
        "an 1d10t",
        "m o r o n",
        "LOOOSER",
        f"{generate_text(7, 50_000)} l0s3r",
    ]
    docs = documents(
        spark, enumerate([*toxic_texts, generate_text(999, 500), "my friend", "", None])
    )
    assert {row.doc_id for row in model.drop_toxic(docs, 0.3).collect()} == {5, 6, 7, 8}


def test_toxicity_generalizes_to_inflections_but_not_similar_or_duplicated_benign_words(
    spark,
):
    texts = [
        f"{generate_text(doc_id, 30)} {word}"
        for doc_id, word in enumerate(["moron", "scum"] * 15)
    ]
    texts += [f"{generate_text(500, 30)} lighthouse moron"] * 40
    labels = [(doc_id, None, int(doc_id < len(texts))) for doc_id in range(400)]
    texts += [generate_text(doc_id, 30) for doc_id in range(len(texts), 400)]
    labels = make_df(spark, SCHEMAS["labels"], labels)
    model = ToxicityModel.fit(documents(spark, enumerate(texts)), labels)
    assert min(model.assess(text)[0] for text in ("moron", "morons", "scum")) > 0.8
    assert model.assess("more sculptures in the morning by the lighthouse")[0] < 0.05


def test_toxicity_precision_and_recall_on_holdout(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    predictions = index_by_id(jobs.toxicity_scores(spark, corpus_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    labels = [
        row
        for row in read_rows(corpus_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    flagged_ids = {
        row["doc_id"] for row in labels if predictions[row["doc_id"]].predicted
    }
    assert len(toxic_ids & flagged_ids) >= 0.85 * max(len(toxic_ids), len(flagged_ids))


def test_language_accuracy_on_holdout(spark, data_dir):
    predictions = index_by_id(jobs.languages(spark, data_dir))
    holdout_rows = [
        row
        for row in read_rows(data_dir, "documents")
        if predictions[row["doc_id"]].held_out
    ]
    num_correct = sum(
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in holdout_rows
    )
    assert num_correct >= 0.97 * len(holdout_rows) > 0


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    def is_holdout_id(doc_id: int) -> bool:
        return zlib.crc32(b"%d" % doc_id) % 4 == 2

    rows = [
        (doc_id, *(("idiot", "xx") if is_holdout_id(doc_id) else ("friend", "en")))
        for doc_id in range(200)
    ]
    labels = [(doc_id, 1, int(is_holdout_id(doc_id))) for doc_id in range(200)]
    corpus_dir = write_corpus(tmp_path, documents=rows, labels=labels)
    assert (
        Corpus(spark, corpus_dir)
        .labels.where(is_holdout() != (col("toxic") == 1))
        .isEmpty()
    )
    assert {row.score for row in jobs.toxicity_scores(spark, corpus_dir).collect()} == {
        0
    }
    assert {row.lang_pred for row in jobs.languages(spark, corpus_dir).collect()} == {
        "en"
    }


def test_language_identifier_uses_full_text_and_handles_edge_cases_and_ties(spark):
    samples = [
        (1, "the quick thing", "en"),
        (2, "это быстрая вещь", "ru"),
        (3, "zzz", None),
    ]
    samples += [(4, "qqq", "tie-b"), (5, "qqq", "tie-a")]
    model = LanguageIdentifier.fit(documents(spark, samples))
    texts = ["THE THING", "the " * 500 + "вещь " * 5000, "qqq", "", "12 ?! \u0301"]
    predictions = model.identify(texts)
    assert [language for language, _ in predictions] == [
        "en",
        "ru",
        "tie-a",
        "und",
        "und",
    ]
    assert predictions == [model.identify([text])[0] for text in texts]
    assert all(0 <= score <= 1 for _, score in predictions)
