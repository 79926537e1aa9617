"""Connected components, computed in memory for small graphs or across the cluster for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import attach
from holdfast.sources.scratch import Store


def local_connected_components(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component.

    ``left`` and ``right`` hold the edge endpoints as indices into ``nodes``. Tasks emit this result instead
    of their edges because it preserves connectivity with only one row per node.
    """
    node_ids, node_indices = np.unique(nodes, return_inverse=True)
    left = node_indices[left]
    right = node_indices[right]
    root = np.arange(len(node_ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        needs_merge = root[left] != root[right]
        left = root[left[needs_merge]]
        right = root[right[needs_merge]]
    return node_ids[root[node_indices]]


def connected_components(input_edges_df: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. Component roots are omitted.

    ``input_edges_df`` has the columns ``node`` and ``other``, and should be materialized. In each iteration,
    every node picks its smallest neighbour as its parent and is repointed to its grandparent (pointer jumping),
    while all other edges are rewired to the parents of their endpoints. This halves path lengths and never
    increases the edge count. An iteration is one aggregation with map-side combine and two lookup joins, so no
    task holds an entire component.
    """
    node, other = F.col("node"), F.col("other")
    edges_df = input_edges_df.filter(node != other).select(
        F.greatest(node, other).alias("node"), F.least(node, other).alias("other")
    )
    while True:
        parents_df = store(
            edges_df.groupBy("node").agg(F.min("other").alias("component")), "parents"
        )
        joined_df = attach(
            attach(edges_df, parents_df, "node"),
            parents_df.toDF("other", "above"),
            "other",
            "left",
        )
        node_parent = F.col("component")
        other_parent = F.coalesce("above", "other")
        is_parent_edge = other == node_parent
        rewired_df = joined_df.filter(
            is_parent_edge | (node_parent != other_parent)
        ).select(
            F.when(is_parent_edge, node)
            .otherwise(F.greatest(node_parent, other_parent))
            .alias("node"),
            F.least(node_parent, other_parent).alias("other"),
            (node_parent != other_parent).alias("has_moved"),
        )
        edges_df = store(rewired_df, "edges")
        if edges_df.filter("has_moved").isEmpty():
            return parents_df


def with_copies(df: DataFrame, store: Store) -> DataFrame:
    """Add ``node``, the smallest ``row`` with the same ``fingerprint``, and ``copies``, the size of that group.

    Only these representative nodes need to be compared. A row with a null fingerprint is its own node.
    """
    by_fingerprint = df.filter(F.col("fingerprint").isNotNull()).groupBy("fingerprint")
    duplicates_df = by_fingerprint.agg(
        F.min("row").alias("node"), F.count("*").alias("copies")
    ).filter(F.col("copies") > 1)
    return attach(
        df, store(duplicates_df, "copies"), "fingerprint", "left"
    ).withColumns(
        {"node": F.coalesce("node", "row"), "copies": F.coalesce("copies", F.lit(1))}
    )
