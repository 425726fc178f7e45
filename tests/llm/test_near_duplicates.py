from __future__ import annotations

import random
from functools import partial
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, regexp_extract_all, translate

from starmart.llm import clusters, jobs, simhash
from starmart.llm.minhash import Banding, are_similar
from starmart.llm.passages import PassageDeduplicator
from starmart.storage.scratch import workspace
from tests.llm.support import documents, generate_text, read_rows
from tests.support import assert_rows, make_df, get_physical_plan


def find_connected_components(nodes: list[int], edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def replace_words(text: str, *places: int) -> str:
    words = text.split(" ")
    for index in places:
        words[index] = f"edit{index}"
    return " ".join(words)


def test_fingerprint_matches_bitwise_majority_of_spark_xxhash64(spark):
    texts = [
        "A b\tC d E f a b c d",
        "É É",
        "one",
        "a b c d e",
        "a\u00a0b \x1c c d e",
        "",
        " \x0b",
    ]
    hashes = expr(
        "transform(sequence(1, greatest(size(words) - 3, 1)),"
        " start -> xxhash64(array_join(slice(words, start, 4), ' ')))"
    )
    words = regexp_extract_all(
        translate("text", "ACE", "ace"), lit(r"[^\x20\x09-\x0D]+"), 0
    )
    docs = documents(spark, enumerate(texts)).withColumn("words", words)
    for text, words, hash_values in docs.select("text", "words", hashes).collect():
        bit_counts = [
            sum(value >> bit & 1 for value in hash_values) for bit in range(64)
        ]
        expected = sum(
            1 << bit
            for bit in range(64)
            if words and 2 * bit_counts[bit] > len(hash_values)
        )
        assert simhash.fingerprint(text) % 2**64 == expected


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([0, 10**6, 10**9, 10**12])
)
def test_fingerprints_within_hamming_threshold_match_under_a_block_mask(
    flipped_bits, corpus_size
):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(
        difference & mask == 0 for mask in simhash.build_block_masks(4, corpus_size)
    )


def test_clusters_match_brute_force_comparison(spark, data_dir):
    rows = read_rows(data_dir, "documents")
    fingerprints = {
        row["doc_id"]: simhash.fingerprint(row["text"]) % 2**64 for row in rows
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = find_connected_components(list(fingerprints), edges)
    result_df = jobs.near_duplicates(spark, data_dir).drop("component_size")
    assert_rows(
        result_df,
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", expected[doc_id])
            for doc_id in fingerprints
        ],
    )


@pytest.mark.parametrize(
    "links_per_task", [clusters.LINKS_PER_TASK, 0], ids=["few", "many"]
)
def test_oversized_bucket_preserves_connected_components(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(clusters, "TILE_WEIGHT", 6)
    monkeypatch.setattr(clusters, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(1)
    centres = [rng.getrandbits(62) for _ in range(20)]
    nodes = [
        *centres,
        *(centre ^ 3 for centre in centres[:9]),
        *(1 << bit for bit in range(25)),
    ]
    edges = [(a, b) for a, b in combinations(nodes, 2) if (a ^ b).bit_count() <= 2]
    rows = [(bucket, node, 1) for node in nodes for bucket in (7, 8)]
    with workspace(spark) as scratch:
        members_df = make_df(spark, "bucket bigint, node bigint, weight int", rows)
        members_df = clusters.find_bucket_collisions(members_df, scratch).withColumn(
            "payload", col("node")
        )
        assert members_df.count() == len(nodes)
        clusters_df = clusters.build_verified_clusters(
            members_df, partial(simhash.are_close, bits=2), scratch
        )
        assert find_connected_components(
            nodes, clusters_df.collect()
        ) == find_connected_components(nodes, edges)


def test_deduplication_keeps_one_row_per_cluster_and_shuffles_text_once(
    spark, large_plans
):
    long_text = generate_text(1, 3000)
    short_text = generate_text(2, 50)
    rows = [
        (5, long_text),
        (3, replace_words(long_text, 7)),
        (None, long_text),
        (8, short_text),
        (8, short_text),
        (9, None),
    ]
    rows += [
        (10, ""),
        (None, generate_text(3, 50)),
        (None, generate_text(4, 50)),
        (5, generate_text(5, 50)),
    ]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert (
        get_physical_plan(deduplicated_df).count("Exchange") == 2
    ), "one for the texts and one for the kept keys"
    assert_rows(deduplicated_df, [rows[1], (8, short_text), (9, None), *rows[-3:]])


def test_lsh_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.8, 0.995)
    assert banding.recall_at(0.8) >= 0.995 and banding.recall_at(0.2) < 0.05
    shingles = np.random.default_rng(1).integers(2**63, size=200_000).astype(np.uint64)
    starts = np.arange(0, len(shingles), 100)
    left, right = (
        banding.keys(shingles, starts + shift, starts + shift + 90) for shift in (0, 10)
    )
    assert (left == right).any(axis=1).mean() >= 0.99


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=3, max_size=14), min_size=1, max_size=6))
def test_verification_uses_exact_jaccard_similarity(texts):
    shingle_sets = [set(zip(words, words[1:], words[2:])) for words in texts]
    expected = [
        [5 * len(a & b) >= 4 * len(a | b) for b in shingle_sets] for a in shingle_sets
    ]
    assert (
        are_similar([" ".join(words) for words in texts], 3, 0.8).tolist() == expected
    )


def test_removes_duplicate_passages_and_keeps_first_occurrence(spark):
    paragraph = generate_text(1, 100)
    shared_passage = generate_text(2, 50)
    notice = "All rights are reserved by us."
    short_lines = "\n".join(generate_text(seed, 3) for seed in range(100, 115))
    rows = [
        (
            1,
            f"{paragraph}\n{notice}\n{generate_text(3, 90)} {shared_passage} {generate_text(4, 90)}",
        ),
        (
            2,
            f"{generate_text(5, 9)}\n{replace_words(paragraph, 33, 66).upper()}\n{generate_text(6, 9)}",
        ),
        (3, replace_words(paragraph, 15, 33, 66, 85)),
        (4, replace_words(paragraph, 10, 28, 48, 72, 91)),
        (5, f"{generate_text(7, 200)} {shared_passage} {generate_text(8, 200)}"),
        (6, f"{generate_text(9, 60)}\n{notice}"),
        (7, short_lines),
        (7, short_lines),
        (None, f"é\n{short_lines}"),
        (8, f"{generate_text(10, 60)}\n{generate_text(10, 60)}"),
        (9, None),
    ]
    result = PassageDeduplicator().remove_repeats(documents(spark, rows)).collect()
    actual = {row.doc_id: row for row in result}
    original = dict(rows)
    assert len(result) == len(rows)
    assert all(actual[doc_id].text == original[doc_id] for doc_id in (1, 4, 6, 7, 8))
    assert (actual[2].text, actual[2].n_removed_words) == (
        f"{generate_text(5, 9)}\n\n{generate_text(6, 9)}",
        100,
    )
    assert actual[3].text == "", "linked to the first only through the second"
    assert 40 <= actual[5].n_removed_words <= 50
    assert actual[5].text.startswith(generate_text(7, 200)) and actual[5].text.endswith(
        generate_text(8, 200)
    )
    assert (actual[None].text, actual[None].removed) == (
        "é\n",
        [(2, 2 + len(short_lines))],
    )
    assert (actual[9].text, actual[9].removed) == ("", [])


def test_deduplicates_frequent_paragraph_without_broadcast(spark, large_plans):
    common_paragraph = generate_text(1, 100)
    paragraphs = [common_paragraph] * 60 + [replace_words(common_paragraph, 33, 66)]
    rows = [
        (doc_id, f"{paragraph}\n{generate_text(100 + doc_id, 9)}")
        for doc_id, paragraph in enumerate(paragraphs)
    ]
    result_df = PassageDeduplicator().remove_repeats(documents(spark, rows))
    expected = [(doc_id, 100 if doc_id else 0) for doc_id in range(len(rows))]
    assert_rows(result_df.select("doc_id", "n_removed_words"), expected)


def test_deduplicated_documents_share_no_50_word_ngrams(spark, data_dir):
    def count_shared_ngrams(texts) -> int:
        first_doc_by_hash, shared_count = {}, 0
        for doc_id, text in texts:
            words = [word for word in text.split() if word != "|"]
            for start in range(len(words) - 49):
                shared_count += (
                    first_doc_by_hash.setdefault(
                        hash(tuple(words[start : start + 50])), doc_id
                    )
                    != doc_id
                )
        return shared_count

    before = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    after = jobs.deduplicated_passages(spark, data_dir).collect()
    assert count_shared_ngrams(before) > 0
    assert count_shared_ngrams((row.doc_id, row.text) for row in after) == 0
    assert sum(row.has_duplicate for row in after) < len(after) / 3
