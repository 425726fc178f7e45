"""Near-duplicate detection using SimHash and pigeonhole blocking (Manku et al., 2007).

When 64-bit fingerprints are split into blocks, two within Hamming distance ``d`` differ in at most
``d`` blocks. Each combination of matching blocks is a join key, so every near-duplicate pair shares
a bucket, where its distance is verified. Identical fingerprints are deduplicated first.

Null or blank text has fingerprint zero, which is matched like any other. Null IDs are ignored when
choosing a group's smallest ID, and duplicate rows belong to the same group.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    to_json,
    xxhash64,
)

from starmart.llm.clusters import find_bucket_collisions, build_verified_clusters
from starmart.llm.corpus import document_key, pack_rows, sanitize_text
from starmart.llm.tasks import lean_workspace, make_row_udf
from starmart.storage.scratch import materialize

BITS, SEED = 64, 42
FALSE_POSITIVES_PER_BUCKET = 32


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """Compute the signed 64-bit SimHash: the bitwise majority of all shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
    majority = 2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def build_block_masks(max_distance: int, fingerprints: int) -> list[int]:
    """Build signed bit masks such that every pair within ``max_distance`` matches on at least one.

    More blocks give longer keys but more masks. The block count scales with the number of
    ``fingerprints`` to limit false positives per bucket.
    """
    n_blocks = min(max_distance + 2, BITS)
    while n_blocks < min(2 * max_distance + 2, BITS) and (
        fingerprints
        > FALSE_POSITIVES_PER_BUCKET
        * 2 ** (BITS * (n_blocks - max_distance) / n_blocks)
    ):
        n_blocks += 1
    boundaries = [1 << (BITS * block // n_blocks) for block in range(n_blocks + 1)]
    block_masks = [high - low for low, high in zip(boundaries, boundaries[1:])]
    masks = [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    ``component_id`` is the smallest ID in the connected component, where edges link fingerprints
    within Hamming distance ``max_distance``.
    """
    clustered = _cluster_fingerprints(docs, shingle_words, max_distance)
    component_stats = clustered.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id"), count("*").alias("component_size")
    )
    joined = clustered.join(materialize(component_stats), "component")
    return joined.select("key.doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the row with the smallest ID in each near-duplicate group, with all its columns.

    Ties are broken by row content, so the result is deterministic.
    """
    clustered = _cluster_fingerprints(docs, shingle_words, max_distance)
    min_keys = materialize(
        clustered.groupBy("component").agg(F.min("key").alias("key")).select("key")
    )
    other_columns = to_json(col("row").withField("text", isnull("row.text")))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(other_columns))
    )
    # Match the join key types exactly so the join reuses the window's shuffle of the texts.
    key = document_key().cast(min_keys.schema["key"].dataType)
    deduplicated = (
        pack_rows(docs, key=key).withColumn("copy", row_number).where("copy = 1")
    )
    return deduplicated.join(min_keys, "key").select("row.*")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Compute and materialize the ``key``, ``fingerprint`` and ``component`` of every row."""
    if not 0 <= max_distance < BITS or shingle_words < 1:
        raise ValueError(
            "Shingles need a word, and the distance must be from 0 to 63 bits."
        )
    spark = docs.sparkSession
    simhash = make_row_udf(
        spark, partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    nodes = docs.select(
        document_key().alias("key"), simhash(sanitize_text("text")).alias("node")
    )
    with lean_workspace(spark) as scratch:
        nodes = scratch.keep(nodes)
        masks = lit(build_block_masks(max_distance, nodes.count())).cast(
            "array<bigint>"
        )
        masked = nodes.select("node").distinct().withColumn("mask", explode(masks))
        bucket = xxhash64("mask", col("node").bitwiseAND(col("mask")))
        members = masked.select(bucket.alias("bucket"), "node", lit(1).alias("weight"))
        members = find_bucket_collisions(members, scratch).withColumn(
            "payload", col("node")
        )
        components = build_verified_clusters(
            members, partial(are_close, bits=max_distance), scratch
        )
        return materialize(
            nodes.join(components, "node", "left").select(
                "key",
                col("node").alias("fingerprint"),
                coalesce("component", "node").alias("component"),
            )
        )


def are_close(fingerprints: np.ndarray, bits: int) -> np.ndarray:
    unsigned = fingerprints.view(np.uint64)
    return np.bitwise_count(unsigned[:, None] ^ unsigned) <= bits
