from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import jobs
from starmart.llm.decontamination import Benchmark
from starmart.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import SCHEMAS, index_by_id, documents, generate_text, read_rows
from tests.support import assert_rows, make_df, get_physical_plan

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


def reference_tokenize(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def build_ngram_index(items, ngram_size: int) -> dict[tuple, set]:
    ngram_index = defaultdict(set)
    for item_id, words in items:
        size = min(len(words), ngram_size)
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index[tuple(words[start : start + size])].add(item_id)
    return ngram_index


def find_matches_brute_force(
    ngram_index: dict[tuple, set], words: list
) -> tuple[set[int], set[str]]:
    matched_positions, matched_ids = set(), set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + size])):
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids
    return matched_positions, matched_ids


@settings(max_examples=400, deadline=None)
@given(st.lists(WORD_LISTS, max_size=5), WORD_LISTS, st.integers(1, 5))
def test_automaton_matches_brute_force(texts, words, ngram_size):
    items = [(str(item_id), text) for item_id, text in enumerate(texts)]
    result = SuffixAutomaton(items, ngram_size).match(words)
    matched_positions = {
        position for span in result.windows for position in range(*span)
    }
    assert (matched_positions, result.items) == find_matches_brute_force(
        build_ngram_index(items, ngram_size), words
    )
    substrings = (
        b"".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    )
    common_substrings = [
        substring
        for substring in substrings
        if any(substring in b"".join(text) for text in texts)
    ]
    assert result.longest == max(map(len, common_substrings), default=0)


@pytest.mark.side_by_side
def test_report_matches_brute_force_without_a_shuffle(spark, data_dir):
    items = read_rows(data_dir, "benchmark")
    ngram_index = build_ngram_index(
        [(str(item["item_id"]), reference_tokenize(item["text"])) for item in items], 10
    )
    result = jobs.benchmark_contamination(spark, data_dir)
    report = index_by_id(result)
    for document in read_rows(data_dir, "documents"):
        words = reference_tokenize(document["text"])
        matched_positions, matched_ids = find_matches_brute_force(ngram_index, words)
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        expected = (
            len(words),
            len(matched_positions),
            len(matched_ids),
            digest,
            bool(matched_positions),
        )
        assert report[document["doc_id"]][1:6] == expected
    assert any(row.contaminated for row in report.values())
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.side_by_side
@pytest.mark.parametrize("shard_bytes", [2**21, 120], ids=["whole", "sharded"])
def test_removes_matched_passages_and_drops_mostly_contaminated_documents(
    spark, shard_bytes
):
    item = generate_text(1, 20)
    other_item = generate_text(2, 10)
    filler = generate_text(3, 40)
    items = [
        (1, item),
        (None, other_item),
        (3, "Tiny Item"),
        (4, None),
        (5, "?!"),
        (1, ""),
    ]
    benchmark = Benchmark(
        make_df(spark, SCHEMAS["benchmark"], items), shard_bytes=shard_bytes
    )
    nine_word_prefix = " ".join(item.split()[:9])
    nested_text = " ".join([*other_item.split()[:5], item, *other_item.split()[5:]])
    docs = documents(
        spark,
        [
            (1, f"é {filler}: {item.upper()}!", "en", "a", 1),
            (2, f"{filler} {nine_word_prefix}", "en", "a", 2),
            (3, f"{item} and more"),
            (4, f"{filler} [{nested_text}]"),
            (5, None),
            (None, f"tiny, item {filler}"),
        ],
    )
    cleaned_rows = [(1, f"é {filler}: !"), (4, f"{filler} []"), (None, f" {filler}")]
    assert_rows(
        benchmark.decontaminate(docs).select("doc_id", "text", "n_chars"),
        [
            *((*row, len(row[1])) for row in cleaned_rows),
            (2, f"{filler} {nine_word_prefix}", 2),
            (5, None, None),
        ],
    )
    report = index_by_id(benchmark.contamination(docs))
    assert (report[1].n_hit, report[1].longest_match, report[1]["items"]) == (
        20,
        20,
        ["1"],
    )
    assert (report[2].n_hit, report[2].longest_match) == (0, 9)
    assert (report[5].n_words, report[None]["items"]) == (0, ["3"])
