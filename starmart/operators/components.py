"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each iteration shortens every path by a constant factor, so long chains converge quickly, and the edge count never
grows. A node's neighbours are aggregated with ``min`` and joined back, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.runtime import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component``, the smallest node id in that component.

    ``edges`` has two columns of non-null node ids and is undirected. Self-loops are ignored.
    """
    src, dst = edges.columns
    edges = materialize_to_parquet(
        edges.select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
        )
        .filter("node <> parent")
        .distinct()
    )
    while not _has_converged(edges):
        edges = materialize_to_parquet(_small_star(_large_star(edges)))
    roots = edges.select(F.col("parent").alias("node"), "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that node's own smallest parent, if it has one."""
    min_parents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return lookup_join(edges, min_parents, "parent").select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        lookup_join(edges, min_parents, "node", "inner")
        .select(child_node.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, parents)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.count("*").alias("links")
    )
    return degrees.filter("parents > 0 AND links > 1").isEmpty()
