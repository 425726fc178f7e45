"""Connected components, and identity resolution that groups accounts into households."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from starmart.functions.measures import total
from starmart.graphs.edges import relabel_edges
from starmart.operators.joins import join_many_to_one
from starmart.storage.scratch import materialize, workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` connected by a ``source``-``target`` edge.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node merges into the node
    with the lowest hash in its neighbourhood, until no edges remain. Each iteration removes a
    constant fraction of the nodes, so a path of n nodes takes O(log n) iterations instead of O(n).
    """
    with workspace(edges.sparkSession) as scratch:
        edges = scratch.keep(_deduplicate_edges(edges), "links")
        contractions = []
        while not contractions or not edges.isEmpty():
            contractions.append(
                scratch.keep(_min_neighbour_labels(edges, salt=len(contractions)))
            )
            edges = scratch.keep(
                _deduplicate_edges(relabel_edges(edges, contractions[-1])), "links"
            )

        labels = contractions.pop()
        for contraction in reversed(contractions):
            joined = join_many_to_one(
                contraction, labels.toDF("label", "final"), "label"
            )
            labels = joined.select("node", coalesce("final", "label").alias("label"))
            if contraction is not contractions[0]:
                labels = scratch.keep(labels, "labels")
        return materialize(labels.toDF("node", "component"))


def build_identity_groups(page_views: DataFrame) -> DataFrame:
    """Group users who share devices, directly or transitively.

    Each user of a device is linked only to that device's lowest user id. This gives the same
    components as linking all pairs, but a kiosk with a million users needs only a million edges.
    """
    user_devices = page_views.select("user_id", "device_id").dropna(subset="user_id")
    user_devices = materialize(user_devices.distinct())
    devices = (
        user_devices.dropna()
        .groupBy("device_id")
        .agg(F.min("user_id").alias("first_user"))
    )
    edges = join_many_to_one(user_devices, devices, "device_id", "inner").select(
        "user_id", "first_user"
    )
    components = connected_components(edges.toDF("source", "target"))

    device_counts = devices.groupBy(col("first_user").alias("user_id")).count()
    members = materialize(
        user_devices.select("user_id")
        .distinct()
        .join(components.toDF("user_id", "component"), "user_id", "left")
        .join(device_counts, "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("group_users"),
        total("count").alias("group_devices"),
    )
    return join_many_to_one(members.drop("count"), groups, "component").drop(
        "component"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(least("source", "target"), greatest("source", "target"))
    return endpoints.toDF("source", "target").where("source != target").distinct()


def _min_neighbour_labels(edges: DataFrame, salt: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return xxhash64(lit(salt), node)

    min_endpoint = when(
        hash_node("source") < hash_node("target"), col("source")
    ).otherwise(col("target"))
    candidates = edges.select(
        explode(array("source", "target")).alias("node"), min_endpoint.alias("end")
    )
    return candidates.groupBy("node").agg(
        min_by("end", hash_node("end")).alias("label")
    )
