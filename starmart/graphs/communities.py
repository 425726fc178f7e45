"""Modularity-based community detection using a synchronous variant of the Louvain method.

See Blondel et al., "Fast unfolding of communities in large networks", 2008.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, struct, when

from starmart.functions.draws import DEFAULT_SEED, draw
from starmart.functions.measures import total
from starmart.graphs.edges import relabel_edges, summed, to_undirected
from starmart.operators.joins import (
    Join,
    join_many_to_one,
    join_dimensions,
    repeated_join,
)
from starmart.operators.stacking import union_by_name
from starmart.storage.scratch import Workspace, materialize, workspace

# If all nodes were updated at once, two neighbours could swap communities indefinitely.
NODE_UPDATE_FRACTION = 2 / 3
# Stop after PATIENCE consecutive iterations with a relative modularity gain of at most MIN_GAIN.
PATIENCE, MIN_GAIN = 2, 0.01


def detect_communities(edges: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``community`` (the lowest member node id).

    Edges are treated as undirected. In each iteration, nodes move to the neighbouring community
    with the largest modularity gain. On convergence, communities are aggregated into the nodes of
    the next level. The algorithm stops at the first level that does not improve modularity.
    """
    with workspace(edges.sparkSession) as scratch:
        edges = scratch.keep(to_undirected(edges))
        degrees = edges.groupBy(col("source").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
        members = scratch.keep(degrees.withColumn("label", col("node")), "members")
        total_degree = members.agg(total("degree")).first()[0]

        for level in count() if total_degree else ():
            supernodes = members.groupBy("label").agg(F.sum("degree").alias("degree"))
            level_edges = scratch.keep(
                join_dimensions(edges, target=supernodes.toDF("target", "degree")),
                "ties",
            )
            nodes = supernodes.withColumn("node", col("label"))
            labels, improved = _optimize_modularity(
                nodes, level_edges, total_degree, scratch, level, seed
            )
            relabelled = join_many_to_one(
                members, labels.toDF("label", "onward"), "label"
            )
            relabelled = relabelled.select(
                "node", "degree", col("onward").alias("label")
            )
            members = scratch.keep(relabelled, "members")
            if not improved:
                break
            edges = scratch.keep(summed(relabel_edges(edges, labels)))

        community_ids = members.groupBy("label").agg(F.min("node").alias("community"))
        return materialize(
            join_many_to_one(members, community_ids, "label").drop("label")
        )


def _optimize_modularity(
    nodes: DataFrame,
    edges: DataFrame,
    total_degree: int,
    scratch: Workspace,
    level: int,
    seed: int,
) -> tuple[DataFrame, bool]:
    """Return the best ``label`` found per ``node`` at one level and whether modularity improved."""
    self_loop_fraction = 1 - edges.agg(total("weight")).first()[0] / total_degree
    best_assignments = nodes
    best_modularity = None
    last_improvement = 0
    with repeated_join(edges, "source") as join_edges:
        for iteration in count():
            assignments = scratch.keep(
                _with_best_community(nodes, join_edges, total_degree)
            )
            move_count_expr = count_if(col("best") != col("label"))
            modularity, move_count = assignments.agg(
                self_loop_fraction + F.sum("modularity"), move_count_expr
            ).first()
            if (
                best_modularity is not None
                and modularity - best_modularity > MIN_GAIN * abs(best_modularity)
            ):
                last_improvement = iteration
            if best_modularity is None or modularity > best_modularity:
                best_assignments, best_modularity = assignments, modularity
            if not move_count or iteration - last_improvement >= PATIENCE:
                return best_assignments.select("node", "label"), last_improvement > 0
            should_update = (
                draw("node", f"{level}.{iteration}", seed) < NODE_UPDATE_FRACTION
            )
            label = (
                when(should_update, col("best")).otherwise(col("label")).alias("label")
            )
            nodes = assignments.select("node", "degree", label)


def _with_best_community(
    nodes: DataFrame, join_edges: Join, total_degree: int
) -> DataFrame:
    """Add ``best``, the current or neighbouring community with the largest modularity gain.

    ``modularity`` is the node's contribution to the current modularity, excluding self-loop weight.
    Edges already include the target's degree, so generating candidates needs no second join.
    """
    volumes = nodes.groupBy("label").agg(F.sum("degree").alias("volume"))
    nodes_with_volume = join_many_to_one(nodes, volumes, "label")
    messages = join_edges(
        nodes_with_volume.select(col("node").alias("source"), "label", "volume")
    )
    messages = messages.withColumnRenamed("target", "node")
    candidates = (
        union_by_name([messages, nodes_with_volume.withColumn("is_own", lit(1))])
        .groupBy("node", "degree", "label", "volume")
        .agg(total("weight").alias("weight"), total("is_own").alias("is_own"))
    )
    volume_without_node = col("volume") - col("is_own") * col("degree")
    gain = col("weight") - col("degree") * (volume_without_node / total_degree)
    return candidates.groupBy("node", "degree").agg(
        max_by("label", "is_own").alias("label"),
        max_by("label", struct(gain, "is_own", "label")).alias("best"),
        (max_by(gain, "is_own") / total_degree).alias("modularity"),
    )
