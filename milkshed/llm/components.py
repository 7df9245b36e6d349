"""Distributed connected components for graphs that are too large for one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when, xxhash64

from milkshed.llm.tasks import skew_aware_lookup
from milkshed.sources.folders import materialize


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Replace a task's edges (a 2 x N array) with one edge from each non-root node to its component's smallest node."""
    nodes, edge_indices = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    edge_indices = edge_indices.reshape(edges.shape)
    while edge_indices.size:
        np.minimum.at(roots, edge_indices.max(axis=0), edge_indices.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edge_indices = roots[edge_indices]
        edge_indices = edge_indices[:, edge_indices[0] != edge_indices[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[np.stack([non_roots, roots[non_roots]])]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map every ``node`` in the edge list ``(a, b)`` to its ``component``, identified by one of its nodes.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration merges every node into the
    neighbour with the smallest hash, which removes a constant fraction of the nodes regardless of graph diameter.
    Every iteration is materialized, so losing an executor recomputes at most that iteration.
    """
    edges = materialize(input_edges.select("a", "b"))
    leader_mappings = []
    while not edges.isEmpty():
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
        )
        node_hash, neighbour_hash = (
            xxhash64(endpoint, lit(len(leader_mappings)))
            for endpoint in ("node", "other")
        )
        leader = min_by(
            when(node_hash <= neighbour_hash, col("node")).otherwise(col("other")),
            neighbour_hash,
        )
        leaders = materialize(
            symmetric_edges.groupBy("node").agg(
                leader.alias("leader"), count("*").alias("degree")
            )
        )
        leader_mappings.append(leaders)
        for endpoint in ("a", "b"):
            with_leader = skew_aware_lookup(
                edges, leaders.withColumnRenamed("node", endpoint), endpoint, "degree"
            )
            edges = with_leader.withColumn(endpoint, col("leader")).drop("leader")
        edges = materialize(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    # Resolve in reverse to limit skew: each join key covers one iteration's merges rather than a whole component.
    components = edges.selectExpr("a AS node", "b AS component")
    for leaders in reversed(leader_mappings):
        joined = leaders.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components
