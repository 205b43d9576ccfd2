"""Connected components: in memory for small graphs, and distributed in Spark for large ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from labelflow.cluster.sizing import SizedFrame, stage
from labelflow.llm import corpus


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``num_nodes`` - 1."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def connected_components(edges: SizedFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, ``root``. Roots have no row.

    Each edge links a ``node`` to a ``root`` with ``root <= node``, of any orderable type. In each
    iteration, every node takes its smallest neighbor as its parent and all edges are relinked one
    level up (Liu and Tarjan, 2019). The edge count therefore never grows, and the number of
    iterations is polylogarithmic. Both sides of each join are materialized, so adaptive query
    execution can split skewed join keys.
    """
    node, root = col("node"), col("root")
    while True:
        edges_df = edges.frame.filter(node != root).select("node", "root")
        min_neighbors_df = edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        parents_df = stage(
            corpus.coalesce_by_row_count(min_neighbors_df, edges.rows), "parents"
        ).frame
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("root", "above"), "root", "left"
        )
        src = when(root == col("parent"), node).otherwise(col("parent"))
        dst = coalesce("above", "root")
        has_moved = (root != col("parent")) | col("above").isNotNull()
        relinked_df = (
            joined_df.filter(src != dst)
            .groupBy(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
            .agg(F.max(has_moved).alias("has_moved"))
        )
        edges = stage(
            corpus.coalesce_by_row_count(relinked_df, edges.rows),
            "edges",
            moves=count_if("has_moved"),
        )
        if not edges.figures["moves"]:
            return edges.frame.select("node", "root")
