"""Partition vectors into overlapping shards, each small enough for one task.

Oversized shards are split recursively with k-means. Each vector has one primary shard (``HOME``). At every split it is
also replicated to the second-nearest cluster (``GUEST``), so shards overlap. These two roles are the members that a
shard's graph is built on. A vector is also routed as a query only (``VISITOR``) to clusters whose boundary is within
its remaining squared-distance budget, ``slack``, since they may be the primary shard of a near neighbour.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.proximity_graph import unit_vectors
from starmart.llm.steps import Store
from starmart.llm.texts import extend_hash, word_hashes
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join

HOME, GUEST, VISITOR = range(3)

# Approximate number of members sampled per shard to fit the centroids. All vectors are then assigned.
CLUSTERING_SAMPLE_SIZE = 8192
_MAX_CLUSTERS = 256
_CLUSTERING_STEPS = 6
_ROWS_PER_ASSIGNMENT = 2048

_PASSTHROUGH_COLUMNS = ("node", "draw", "copies", "vector")
_CENTROIDS_SCHEMA = "shard string, rows long, centres array<array<double>>"
_ASSIGNMENT_SCHEMA = "shard string, role int, slack double, node long, draw long, copies long, vector array<double>"


def assign_shards(
    nodes: DataFrame, shard_size: int, probe_radius: float, materialize: Store
) -> DataFrame:
    """Return one row per node and assigned ``shard``, with its ``role``. Shards have at most ``shard_size`` members.

    ``nodes`` must have ``space``, ``node``, ``draw`` (a hash), ``copies`` and ``vector``; shards never span spaces.
    A vector is routed across cluster boundaries while the sum of its squared distances to them is at most
    ``probe_radius**2`` divided by its dimension.
    """
    initial_columns = {
        "shard": F.col("space"),
        "role": F.lit(HOME),
        "slack": probe_radius**2 / F.size("vector"),
    }
    assignments = nodes.withColumns(initial_columns).select(
        *initial_columns, *_PASSTHROUGH_COLUMNS
    )
    completed = []
    while not (
        oversized := materialize(
            shard_sizes(assignments).filter(F.col("members") > shard_size)
        )
    ).isEmpty():
        completed.append(lookup_join(assignments, oversized, "shard", "left_anti"))
        assignments = materialize(
            _split_shards(
                lookup_join(assignments, oversized, "shard", "inner"), shard_size
            )
        )
    return union_all([*completed, assignments])


def shard_sizes(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("shard").agg(
        F.count_if(F.col("role") < VISITOR).alias("members"), F.count("*").alias("rows")
    )


def _split_shards(assignments: DataFrame, shard_size: int) -> DataFrame:
    """Cluster each shard and reassign its rows to child shards, spreading large shards across multiple tasks."""
    in_sample = (
        F.pmod(F.xxhash64("draw", "shard"), F.col("members")) < CLUSTERING_SAMPLE_SIZE
    )
    num_clusters = F.least(
        F.ceil(3 * F.col("members") / shard_size), F.lit(_MAX_CLUSTERS)
    )
    sample = assignments.filter((F.col("role") < VISITOR) & in_sample).withColumn(
        "clusters", num_clusters
    )
    centroids = sample.groupBy("shard").applyInArrow(_fit_centroids, _CENTROIDS_SCHEMA)
    num_buckets = F.ceil(F.col("rows") / _ROWS_PER_ASSIGNMENT)
    centroids = centroids.withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), num_buckets - 1))
    )
    rows = assignments.withColumn("part", F.pmod("draw", num_buckets))
    return (
        rows.groupBy("shard", "part")
        .cogroup(centroids.groupBy("shard", "part"))
        .applyInArrow(_assign_clusters, _ASSIGNMENT_SCHEMA)
    )


def _fit_centroids(sample: pa.Table) -> pa.Table:
    """Fit centroids to one shard's sample using spherical k-means."""
    vectors = unit_vectors(sample.sort_by("draw")["vector"])
    centroids = vectors[: sample["clusters"][0].as_py()].copy()
    for _ in range(_CLUSTERING_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return sample.select(["shard", "rows"])[:1].append_column(
        "centres", pa.array([list(centroids)])
    )


def _assign_clusters(rows: pa.Table, fitted: pa.Table) -> pa.Table:
    vectors = unit_vectors(rows["vector"])
    centroids = np.array(fitted["centres"][0].as_py())
    shard_names = pa.array(
        [f"{fitted['shard'][0]}/{cluster_id}" for cluster_id in range(len(centroids))]
    )
    # Break ties with a small deterministic jitter so that equidistant vectors spread across clusters.
    jitter = extend_hash(
        rows["draw"].to_numpy().view(np.uint64)[:, None] + word_hashes(shard_names),
        np.uint64(0),
    )
    similarities = vectors @ centroids.T
    ranked_clusters = np.argsort(-similarities - jitter * (1e-12 / 2**64), axis=1)
    row_ids = np.arange(len(rows))
    nearest = ranked_clusters[:, 0]
    second_nearest = ranked_clusters[:, 1]

    margins = similarities.max(axis=1, keepdims=True) - similarities
    slack = (
        rows["slack"].to_numpy()[:, None]
        - margins**2 / np.maximum(2 - 2 * centroids @ centroids.T, 1e-12)[nearest]
    )
    parent_roles = rows["role"].to_numpy()
    roles = np.where(slack >= 0, VISITOR, -1).astype(np.int32)
    roles[row_ids[parent_roles == HOME], second_nearest[parent_roles == HOME]] = GUEST
    roles[row_ids, nearest] = parent_roles

    row_idx, cluster_idx = np.nonzero(roles >= 0)
    assignments = {
        "shard": shard_names.take(cluster_idx),
        "role": roles[row_idx, cluster_idx],
        "slack": slack[row_idx, cluster_idx],
    }
    return pa.table(
        assignments | {name: rows[name].take(row_idx) for name in _PASSTHROUGH_COLUMNS}
    )
