"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlark.llm.tasks import join_small_lookup
from gridlark.sources.scratch import materialize, scratch_scope


def star_components(edges: DataFrame) -> DataFrame:
    """Map each node ``id`` in the undirected edges ``(a, b)`` to the minimum node id of its ``component``.

    The minimum node of each component is omitted from the output. Self-loops, duplicate edges and
    edges with a null endpoint are ignored. Both operations need only each node's minimum neighbour,
    which is an aggregate, so no task holds a full adjacency list in memory. The edge count never
    grows, and the edges are materialized after each iteration.
    """
    with scratch_scope() as scope:
        oriented = edges.where("a != b").select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        )
        edges = materialize(oriented.distinct())
        while not (
            unconverged_nodes := materialize(_find_unconverged_nodes(edges))
        ).isEmpty():
            with scratch_scope() as iteration_scope:
                contracted_edges = iteration_scope.keep(
                    _small_star(_large_star(edges, unconverged_nodes))
                )
            scope.release(edges, unconverged_nodes)
            edges = contracted_edges
        return scope.keep(edges).toDF("id", "component")


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a smaller neighbour and a degree above 1. If there are none, every component is a star."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    node_stats = endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), F.count("*").alias("degree")
    )
    return node_stats.where("lowest < node AND degree > 1")


def _large_star(edges: DataFrame, unconverged_nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = join_small_lookup(
        edges,
        unconverged_nodes.withColumnRenamed("node", "low"),
        ["low"],
        frequency="degree",
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    node_stats = edges.groupBy("high").agg(
        F.min("low").alias("lowest"), F.count("*").alias("degree")
    )
    joined = join_small_lookup(
        edges, materialize(node_stats.where("degree > 1")), ["high"], frequency="degree"
    )
    new_high = F.when(F.col("low") > F.col("lowest"), F.col("low")).otherwise(
        F.col("high")
    )
    return joined.select(
        new_high.alias("high"), F.coalesce("lowest", "low").alias("low")
    ).distinct()
