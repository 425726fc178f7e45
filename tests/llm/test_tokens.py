from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import jobs, tokens
from starmart.llm.prefix_bpe import PrefixTokenCounter
from tests.llm.support import documents, read_rows
from tests.support import assert_rows

# Fragments whose tokenization depends on context: contractions, special tokens, combining marks,
# characters that expand when lowercased, composing Hangul jamo, and unusual whitespace.
EDGE_CASE_FRAGMENTS = [
    *"'re 'LL 've 's ' <|endoftext|> <|startoftext|> <| |>".split(),
    *"the ing aaaa é e İ Σ ß ! ... 12 = 😀 中".split(),
    *"\u0301 \u0323 \u0338 \u0344 \u0958 \u1100 \u1161 \u11a8 \u212b".split(),
    *" \n\t\r\x1c\x85\u00a0\u2000\u200b",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / tokens.DEFAULT_TOKENIZER).read_text(
        "utf-8"
    )


@pytest.fixture(scope="module")
def counter(definition) -> PrefixTokenCounter:
    return PrefixTokenCounter(definition)


@pytest.fixture(scope="module")
def encoded_length(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@settings(max_examples=600, deadline=None)
@given(
    st.one_of(
        st.text(max_size=30),
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
    )
)
@example(text="\r\rİ")
@example(text="İa\t\tb")
def test_prefix_counts_match_tokenizer(counter, encoded_length, text):
    expected = [encoded_length(text[:end]) for end in range(len(text) + 1)]
    assert counter.prefix_counts([text])[0].tolist() == expected


@pytest.mark.parametrize("unit", ["a", "ab!", "don't", "中文", "<|endoftext|>"])
def test_very_long_words(counter, encoded_length, unit):
    counts = counter.prefix_counts([unit * 10_000])[0]
    assert counts[-1] == encoded_length(unit * 10_000)
    assert counts[7777] == encoded_length((unit * 10_000)[:7777])


def test_document_token_counts_match_tokenizer(spark, data_dir, encoded_length):
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    token_counts = {doc_id: encoded_length(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in token_counts.items()
    ]
    assert_rows(jobs.token_counts(spark, data_dir).drop("chars_within_limit"), expected)


def test_truncates_to_token_budget_using_precomputed_counts(spark, encoded_length):
    texts = ["Internationalization is understandable, isn't it?", "", None]
    docs = documents(spark, enumerate(texts))
    counts_df = docs.withColumn("counts", tokens.prefix_token_counts(spark))
    truncated_cols = [
        tokens.truncate_to_budget("text", "counts", budget) for budget in range(12)
    ]
    result_df = counts_df.select(
        "text", tokens.tokens_in_prefix("counts", 7), *truncated_cols
    )
    for text, prefix_token_count, *truncated_texts in result_df.collect():
        prefixes = [(text or "")[:end] for end in range(len(text or "") + 1)]
        assert prefix_token_count == encoded_length((text or "")[:7])
        for budget, truncated in enumerate(truncated_texts):
            assert (
                truncated
                == [prefix for prefix in prefixes if encoded_length(prefix) <= budget][
                    -1
                ]
            )


def test_rejects_unsupported_tokenizer(spark):
    unsupported_path = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    with pytest.raises(ValueError, match="word ends"):
        tokens.prefix_token_counts(spark, tokenizer_file=str(unsupported_path))
