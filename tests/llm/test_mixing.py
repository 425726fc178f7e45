from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, when

from starmart.llm import jobs
from starmart.llm.mixing import Mixture
from tests.llm.support import documents, read_rows
from tests.support import assert_rows, get_physical_plan

pytestmark = pytest.mark.side_by_side


def compute_redistributed_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    capped_targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        sources_over_cap = [name for name in weights if targets[name] > 3 * sizes[name]]
        if not sources_over_cap:
            return capped_targets | targets
        for name in sources_over_cap:
            capped_targets[name] = 3 * sizes[name]
            del weights[name]


def assert_near_targets(rows) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        copies = {row.copies for row in source_rows if row.size} or {0}
        assert max(copies) - min(copies) <= 1 and max(copies) <= 3


def test_source_mix_approximates_targets_on_sample_data(spark, data_dir):
    result_df = jobs.source_mix(spark, data_dir)
    rows = result_df.collect()
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    word_counts = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.size for row in rows} == word_counts
    assert_near_targets(rows)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_redistributes_excess_from_capped_sources_regardless_of_partitioning(
    spark, demanding_spark
):
    counts = {"B": 2, "a": 150, "b": 4, "é": 30, "\uffff": 40, "😀": 25, None: 12}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * (1 + doc_id % 9), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(900, None, "en", "empty"), (901, " ", "en", "a")]
    mixture = Mixture([5, 2, 1])
    allocations = mixture.allocate(documents(spark, rows)).collect()
    assert_near_targets(allocations)
    mixed_df = mixture.mix(documents(demanding_spark, rows[::-1]).repartition(5))
    expected = [
        (row.doc_id, epoch + 1) for row in allocations for epoch in range(row.copies)
    ]
    assert_rows(mixed_df.select("doc_id", "epoch"), expected)


def test_higher_quality_documents_are_sampled_more_often(spark):
    docs = documents(spark, [(doc_id, "word", "en", "a") for doc_id in range(4000)])
    quality = when(col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    sample_counts = Counter(
        row.doc_id % 2 for row in Mixture([1], quality, volume=0.1).mix(docs).collect()
    )
    assert sample_counts.total() == 400
    assert 3 < sample_counts[0] / sample_counts[1] < 5
