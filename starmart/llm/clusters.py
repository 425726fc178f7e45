"""Build verified near-duplicate clusters from candidate buckets without materializing all pairs.

Both near-duplicate operators assign each node to several buckets so that similar nodes collide in
at least one. Bucket members are compared within a task, which returns only a spanning forest of
the verified edges, so it emits fewer edges than there are members.

A bucket too large for one task is split into tiles, which are first processed independently. This
connects a true group of near-duplicates in linear time. Only the members still outside their
bucket's largest cluster are then compared with the other tiles, so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starmart.graphs.components import connected_components
from starmart.llm.tasks import map_partitions
from starmart.storage.scratch import Workspace

TILE_WEIGHT = 512
LINKS_PER_TASK = 1_000_000

Verifier = Callable[[np.ndarray], np.ndarray]


def find_bucket_collisions(members: DataFrame, work: Workspace) -> DataFrame:
    """Return the rows of ``members`` (``bucket``, ``node``, ``weight``) in multi-member buckets.

    Buckets with identical members are deduplicated. Adds ``tiles``, the bucket's tile count.
    """
    collision_buckets = work.keep(
        members.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    members = work.keep(members.join(collision_buckets, "bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.sum("weight").alias("load"),
        F.min("node").alias("first"),
        bit_xor(xxhash64("node")).alias("checksum"),
    )
    distinct_buckets = bucket_stats.groupBy("load", "first", "checksum").agg(
        F.min("bucket").alias("bucket")
    )
    tile_counts = work.keep(
        distinct_buckets.select("bucket", _tile_count(col("load")).alias("tiles"))
    )
    return work.keep(members.join(tile_counts, "bucket"))


def build_verified_clusters(
    members: DataFrame, verifier: Verifier, work: Workspace
) -> DataFrame:
    """Assign a ``component`` to each ``node`` that matches another node in one of its buckets.

    ``members`` is the output of :func:`find_bucket_collisions` with a ``payload`` column added.
    ``verifier`` takes an array of payloads and returns a square adjacency matrix of matches.
    """
    tiled_members = members.withColumn("cell", _assign_tile(col("tiles")))
    edges = work.keep(_find_spanning_edges(tiled_members, verifier))
    components = _label_components(edges, work)
    multi_tile_members = members.where("tiles > 1")
    if multi_tile_members.isEmpty():
        return components

    labelled = multi_tile_members.join(components, "node", "left")
    labelled = work.keep(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    cross_tile_edges = work.keep(
        _find_spanning_edges(_assign_outlier_tile_pairs(labelled, work), verifier)
    )
    return (
        components
        if cross_tile_edges.isEmpty()
        else _label_components(edges.unionByName(cross_tile_edges), work)
    )


def compute_component_labels(
    size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node index in its connected component."""
    labels = np.arange(size)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def _tile_count(total_weight: Column) -> Column:
    return ceil(total_weight / TILE_WEIGHT)


def _assign_tile(num_tiles: Column) -> Column:
    return pmod(xxhash64("bucket", "node"), num_tiles)


def _assign_outlier_tile_pairs(labelled: DataFrame, work: Workspace) -> DataFrame:
    """Assign members to tile pairs (cells) with at least one tile outside the largest cluster."""
    clusters = labelled.groupBy("bucket", "component").agg(
        F.sum("weight").alias("load")
    )
    tile_layout = clusters.groupBy("bucket").agg(
        max_by("component", "load").alias("largest"),
        _tile_count(F.max("load")).alias("main_tiles"),
        _tile_count(F.sum("load") - F.max("load")).alias("stray_tiles"),
    )
    outlier_tiles = col("stray_tiles")
    main_tiles = col("main_tiles")
    is_outlier = col("component") != col("largest")
    tile = when(is_outlier, _assign_tile(outlier_tiles)).otherwise(
        outlier_tiles + _assign_tile(main_tiles)
    )
    paired_tiles = sequence(
        lit(0),
        when(is_outlier, outlier_tiles + main_tiles).otherwise(outlier_tiles) - 1,
    )
    return (
        labelled.join(work.keep(tile_layout.where(outlier_tiles > 0)), "bucket")
        .select(
            "bucket",
            "node",
            "payload",
            tile.alias("own"),
            explode(paired_tiles).alias("other"),
        )
        .where("own != other")
        .withColumn("cell", struct(least("own", "other"), greatest("own", "other")))
        # Otherwise Spark reuses the join's partitioning and runs all of a bucket's cells in one task.
        .repartition("bucket", "cell")
    )


def _find_spanning_edges(members: DataFrame, verifier: Verifier) -> DataFrame:
    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            cells = batch["members"]
            nodes, payloads = (
                column.to_numpy(False) for column in cells.flatten().flatten()
            )
            roots, start = nodes.copy(), 0
            for size in cells.value_lengths().to_pylist():
                left, right = np.nonzero(verifier(payloads[start : start + size]))
                if (left != right).any():
                    roots[start : start + size] = nodes[
                        start + compute_component_labels(size, left, right)
                    ]
                start += size
            yield [nodes[nodes != roots], roots[nodes != roots]]

    sorted_members = sort_array(collect_list(struct("node", "payload"))).alias(
        "members"
    )
    cells = members.groupBy("bucket", "cell").agg(sorted_members).select("members")
    return map_partitions(cells, find_partition_edges, "source bigint, target bigint")


def _label_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Label components of materialized edges: in one task if they fit, else by iterative contraction."""
    if edges.count() > LINKS_PER_TASK:
        return connected_components(edges)

    def label_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        if endpoints := [np.stack(batch.columns) for batch in batches]:
            nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
            yield [
                nodes,
                nodes[
                    compute_component_labels(len(nodes), *node_indices.reshape(2, -1))
                ],
            ]

    return work.keep(
        map_partitions(
            edges.coalesce(1), label_partition, "node bigint, component bigint"
        )
    )
