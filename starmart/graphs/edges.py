"""Transformations on edge lists with ``source``, ``target`` and usually ``weight`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from starmart.operators.joins import join_dimensions


def summed(edges: DataFrame) -> DataFrame:
    """Drop self-loops and merge parallel directed edges by summing their weights."""
    pairs = edges.where("source != target").groupBy("source", "target")
    return pairs.agg(F.sum("weight").alias("weight"))


def to_undirected(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, weighted by the sum of the two directed weights."""
    forward = struct("source", "target")
    backward = struct(col("target").alias("source"), col("source").alias("target"))
    return summed(edges.select(inline(array(forward, backward)), "weight"))


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge's endpoints using the ``node`` to ``label`` mapping in ``labels``."""
    labels = labels.select("node", "label")
    labelled = join_dimensions(
        edges,
        source=labels.toDF("source", "from_label"),
        target=labels.toDF("target", "to_label"),
    )
    endpoints = {"source": col("from_label"), "target": col("to_label")}
    return labelled.withColumns(endpoints).select(*edges.columns)
