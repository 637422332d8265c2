"""Helpers for grouping linked rows into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join


def spanning_links(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a boolean ``adjacency`` matrix to at most one edge per left or right id, preserving connectivity."""
    src_ids, dst_ids = [], []
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    for root in np.flatnonzero(unvisited_rows):
        rows = np.array([root] if unvisited_rows[root] else [], int)
        while len(rows):
            unvisited_rows[rows] = False
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & unvisited_columns)
            unvisited_columns[columns] = False
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & unvisited_rows)
            src_ids += [*right_ids[columns], *left_ids[rows]]
        dst_ids += [left_ids[root]] * (len(src_ids) - len(dst_ids))
    return np.array(src_ids, np.int64), np.array(dst_ids, np.int64)


def with_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each node's ``first`` with the minimum over its connected component in ``edges``."""
    components = connected_components(edges)
    min_by_component = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("first").alias("least"))
    )
    min_by_node = lookup_join(components, min_by_component, "component", "inner").drop(
        "component"
    )
    return (
        nodes.join(min_by_node, "node", "left")
        .withColumn("first", F.coalesce("least", "first"))
        .drop("least")
    )
