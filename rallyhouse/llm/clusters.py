"""Cluster near-duplicates by connected components, without enumerating all pairs in a cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyhouse.operators.components import connected_components
from rallyhouse.operators.joins import prepare_for_skew_join


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find array in which each root is its component's lowest index.

    This lets a task emit one edge per index, to its root, regardless of how many edges it found.
    """
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def with_component_roots(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Set each `node`'s `leader` to the minimum `leader` in its connected component.

    Components are computed only for nodes that appear in an edge (`a`, `b`).
    """
    components_df = connected_components(edges_df).join(
        nodes_df.select("node", "leader"), "node"
    )
    roots_df = components_df.groupBy("label").agg(F.min("leader").alias("least"))
    updates_df = components_df.join(prepare_for_skew_join(roots_df), "label").select(
        "node", "least"
    )
    joined_df = nodes_df.join(updates_df, "node", "left")
    return joined_df.withColumn("leader", F.coalesce("least", "leader")).drop("least")
