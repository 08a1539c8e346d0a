"""Connected components and reachability, each in a logarithmic number of iterations.

Every iteration is materialized to the shared scratch directory, so query plans stay small and a
lost executor costs at most part of one iteration. One side of each join is always pre-aggregated.
Spark broadcasts it if its size on disk allows, and otherwise uses skew join handling to split the
partitions of high-degree nodes.
"""

import itertools

from pyspark.sql import DataFrame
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
    struct,
    xxhash64,
)

from orderflow.sources.scratch import materialize, materialize_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another by an edge ``(a, b)``.

    ``component`` is an arbitrary member of the component. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): each node merges into the neighbour with the minimum hash, and this
    repeats on the contracted graph until no edges remain. Each salt is used for two iterations: in
    the first a hub takes its min-hash neighbour's label, and in the second the others merge into it.
    """
    edges, edge_count = _materialize_edges(edges)
    components = edges.select(
        col("a").alias("node"), col("b").alias("component")
    ).limit(0)
    leader_mappings = []
    while edge_count:
        leader_mappings.append(
            materialize(_min_hash_neighbours(edges, salt=len(leader_mappings) // 2))
        )
        edges, edge_count = _materialize_edges(_contract(edges, leader_mappings[-1]))

    for mapping in reversed(leader_mappings):
        components = mapping.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return materialize(components)


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    distinct_edges = (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
    return materialize_with_metric(distinct_edges, count("*"))


def _min_hash_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    """Return each node's ``leader``: the minimum-hash node among itself and its neighbours."""
    hashed_endpoints = [
        struct(xxhash64(lit(salt), endpoint).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("least"),
        )
        .groupBy("node")
        .agg(F.min("least")["node"].alias("leader"))
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return edges


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target``.

    The search depth doubles with each iteration: a shortest path of more than ``d`` and at most
    ``2d`` hops is a path of exactly ``d`` hops followed by one of at most ``d``.
    """
    has_distinct_endpoints = col("source") != col("target")
    paths = edges.filter(has_distinct_endpoints).distinct().withColumn("hops", lit(1))
    for depth in (2**power for power in itertools.count()):
        paths, max_hops = materialize_with_metric(paths, F.max("hops"))
        if max_hops != depth:
            return paths
        frontier = paths.filter(col("hops") == depth).select(
            "source", col("target").alias("via")
        )
        extended_paths = frontier.join(
            paths.withColumnRenamed("source", "via"), "via"
        ).select("source", "target", (col("hops") + depth).alias("hops"))
        paths = (
            paths.unionByName(extended_paths.filter(has_distinct_endpoints))
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
