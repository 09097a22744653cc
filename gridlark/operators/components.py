"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlark.operators.joins import join_lookup
from gridlark.sources.scratch import materialize


def connected_components(edges: DataFrame, small_graph_edges: int = 0) -> DataFrame:
    """Label each ``node`` of the undirected ``bigint`` edges ``(a, b)`` with its ``component``'s lowest node id.

    Each step merges every node into a pseudo-randomly chosen neighbour, which shrinks the graph
    by a constant factor regardless of its diameter. By default this repeats until no edges remain.
    Set ``small_graph_edges`` to collect the graph and finish on the driver once it has at most that many edges.
    """
    return _contract_components(edges.select("a", "b"), small_graph_edges, step=0)


def _contract_components(
    edges: DataFrame, small_graph_edges: int, step: int
) -> DataFrame:
    collected_edges = edges.limit(small_graph_edges + 1).toArrow()
    if collected_edges.num_rows <= small_graph_edges:
        return edges.sparkSession.createDataFrame(
            _small_graph_components(collected_edges)
        )
    endpoints = F.array("a", "b")
    adjacency = edges.withColumn("node", F.explode(endpoints)).withColumn(
        "neighbour", F.explode(endpoints)
    )
    random_priority = F.xxhash64(F.lit(step), "neighbour")
    leaders = materialize(
        adjacency.groupBy("node").agg(
            F.min_by("neighbour", random_priority).alias("leader")
        )
    )
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint]
        )
    contracted_edges = edges.where("leader_a != leader_b").select(
        F.least("leader_a", "leader_b").alias("a"),
        F.greatest("leader_a", "leader_b").alias("b"),
    )
    leader_components = _contract_components(
        materialize(contracted_edges.distinct()), small_graph_edges, step + 1
    )
    groups = join_lookup(
        leaders, leader_components.toDF("leader", "merged_into"), ["leader"]
    ).select("node", F.coalesce("merged_into", "leader").alias("group"))
    component_ids = materialize(
        groups.groupBy("group").agg(F.min("node").alias("component"))
    )
    return materialize(join_lookup(groups, component_ids, ["group"]).drop("group"))


def _small_graph_components(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return pa.table({"node": nodes, "component": nodes[root]})
