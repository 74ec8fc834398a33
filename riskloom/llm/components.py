"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al. 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import join_numeric_lookup
from riskloom.workspace import store


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given integer (``node``, ``root``) edges, return each node with the smallest node in its component as ``root``.

    Component roots have no output row. The edge count never grows, and each step is materialised, so losing an
    executor recomputes at most one step. High-degree nodes are aggregated before the shuffle and salted in the join.
    """
    edges = _canonicalize_edges(edges, "node", "root")
    while True:
        n_edges, has_converged = _get_edge_stats(edges)
        if has_converged:
            return edges
        # Large-star: connect each node's larger neighbours to its smallest neighbour.
        min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("lowest")
        )
        joined = join_numeric_lookup(
            edges, min_neighbours, "root", n_edges, spread_by="node"
        )
        edges = _canonicalize_edges(joined, "node", "coalesce(lowest, root)")
        # Small-star: connect each node and its other smaller neighbours to its smallest neighbour.
        min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        joined = join_numeric_lookup(
            edges, min_neighbours, "node", n_edges, spread_by="root"
        )
        edges = _canonicalize_edges(joined, "IF(root = lowest, node, root)", "lowest")


def _canonicalize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    oriented_edges = edges.selectExpr(
        f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root"
    )
    return store(oriented_edges.filter("node != root").distinct())


def _get_edge_stats(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "inline(array((node AS node, 1 AS down), (root AS node, 0 AS down)))"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("down").alias("n_down"), F.count("*").alias("n")
    )
    return degrees.selectExpr(
        "coalesce(sum(n_down), 0)", "count_if(n_down > 0 AND n > 1) = 0"
    ).first()


def union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run union-find on the edges within a task, updating ``roots`` in place to the smallest index in each set."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
