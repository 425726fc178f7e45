"""Weighted PageRank over edges of ``source``, ``target`` and ``weight``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    try_add,
    when,
)

from starmart.functions.measures import total
from starmart.operators.joins import join_dimensions, repeated_join
from starmart.operators.stacking import union_by_name
from starmart.storage.scratch import materialize, workspace

CHECKPOINT_INTERVAL = 5


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """One row per ``node``: its ``score``, ``weight_in`` and ``weight_out``. Scores add up to 1.

    A dead end passes its score to all nodes. Summing those scores would cost a job in every
    iteration, so one extra node, the *pool*, is wired to hold that sum at all times. An iteration
    is then one join and one aggregate, and several run as a single query.
    """
    edges = materialize(edges)
    nodes = materialize(_compute_node_weights(edges))
    size, dead_ends, least_id = nodes.agg(
        count("*"), count_if(col("weight_out") == 0), F.min("node")
    ).first()
    if size == 0:
        return nodes.withColumn("score", lit(0.0))

    pool = least_id - 1 if least_id > -(2**63) else _find_unused_node_id(nodes)
    even_share = when(col("node") == pool, dead_ends).otherwise(1) / size
    with_pool = nodes.select("node").union(edges.sparkSession.range(pool, pool + 1))
    scores = with_pool.withColumn("score", even_share)
    from_pool = scores.toDF("target", "share").withColumn("source", lit(pool))

    with workspace(edges.sparkSession) as work:
        shares = work.keep(
            union_by_name(
                [_compute_transition_probabilities(edges, nodes, pool), from_pool]
            )
        )
        with repeated_join(shares, "source") as along_edges:
            for done in range(1, iterations + 1):
                inflow = F.sum(col("share") * col("score"))
                scores = (
                    along_edges(scores.toDF("source", "score"))
                    .groupBy(col("target").alias("node"))
                    .agg(inflow.alias("score"))
                    .withColumn(
                        "score", (1 - damping) * even_share + damping * col("score")
                    )
                )
                if done % CHECKPOINT_INTERVAL == 0 and done < iterations:
                    scores = work.keep(scores, "scores")
            return materialize(nodes.join(scores, "node"))


def _find_unused_node_id(nodes: DataFrame) -> int:
    successors = nodes.select(try_add("node", lit(1)).alias("node"))
    return successors.join(nodes, "node", "left_anti").agg(F.min("node")).first()[0]


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    arriving = edges.select("target", "weight").toDF("node", "weight_in")
    leaving = edges.select("source", "weight").toDF("node", "weight_out")
    sums = [total(name).alias(name) for name in ("weight_in", "weight_out")]
    return union_by_name([arriving, leaving]).groupBy("node").agg(*sums)


def _compute_transition_probabilities(
    edges: DataFrame, nodes: DataFrame, pool: int
) -> DataFrame:
    """The part of its source's score that each edge carries. One into a dead end feeds the pool."""
    dead_ends = nodes.where("weight_out = 0").select("node", lit(pool).cast("bigint"))
    described = join_dimensions(
        edges,
        source=nodes.select(col("node").alias("source"), "weight_out"),
        target=dead_ends.toDF("target", "pool"),
    )
    return described.select(
        "source",
        explode(array_compact(array("target", "pool"))).alias("target"),
        (col("weight") / col("weight_out")).alias("share"),
    )
