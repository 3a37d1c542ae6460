"""Connected components of a graph represented as an edge list."""

import numpy as np
from pyspark.sql import DataFrame

from airstrata.functions.sql import aggregate
from airstrata.limits import task_count
from airstrata.operators.joins import join_lookup, measure
from airstrata.storage.checkpoints import checkpoint_with_metrics


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to a spanning forest that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given bigint edges ``(a, b)``.

    Roots have no row of their own. In each iteration, a node takes its smallest neighbour as its parent. The
    parent edge is redirected to the grandparent, and every other edge to the parents of its endpoints (based on
    Liu and Tarjan, 2019). The edge count never increases, and each iteration halves the length of a chain.
    """
    oriented_df = graph_df.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges_df, metrics = checkpoint_with_metrics(
        oriented_df.distinct(), count="count(1)", moved="count(1)"
    )
    while metrics["moved"]:
        num_tasks = task_count(edges_df, metrics["count"])
        edges_df = edges_df.select("high", "low").coalesce(num_tasks)
        parents = measure(
            aggregate(edges_df, ["high"], "min(low) AS parent").coalesce(num_tasks)
        )
        rewired_df = join_lookup(edges_df, parents, ["high"])
        rewired_df = join_lookup(
            rewired_df,
            parents.select("high AS low", "parent AS onward"),
            ["low"],
            "left",
        ).selectExpr(
            "if(low = parent, high, parent) AS a",
            "coalesce(onward, low) AS b",
            "low != parent OR onward IS NOT NULL AS moved",
        )
        deduped_df = aggregate(
            rewired_df.where("a != b"),
            ["greatest(a, b) AS high", "least(a, b) AS low"],
            "max(moved) AS moved",
        )
        edges_df, metrics = checkpoint_with_metrics(
            deduped_df.coalesce(num_tasks), count="count(1)", moved="count_if(moved)"
        )
    return edges_df.selectExpr("high AS node", "low AS root")
