"""Near-duplicate embedding detection using range search on a proximity graph built from overlapping shards."""

import logging
import math
from itertools import product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from starmart.llm.links import spanning_links, with_component_min
from starmart.llm.proximity_graph import build_graph, medoid, range_search, unit_vectors
from starmart.llm.steps import working_tables, written
from starmart.llm.texts import arrow_schema, list_column
from starmart.llm.vector_shards import HOME, VISITOR, assign_shards, shard_sizes
from starmart.operators.joins import lookup_join

log = logging.getLogger(__name__)

# (beam width, cross-shard search margin) per attempt. The margin is in standard deviations of a neighbour's offset.
_ATTEMPTS = ((12, 2), (48, 4), (192, 16))
_AUDIT_SAMPLE_MODULUS = 20
# Approximate maximum number of vectors on each side of an audit task's pairwise comparison.
_AUDIT_TILE_SIDE = 8192
_AUDIT_BATCH_SIZE = 2048


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    shard_size: int = 1024,
    degree: int = 20,
    min_recall: float = 0.95,
    audit_size: int = 1000,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity (float64) is at least ``threshold``.

    The search has no false positives but can miss links. To audit recall, one in twenty distinct vectors (more if
    needed to reach about ``audit_size``) is compared with all rows by brute force. While recall is below
    ``min_recall``, the search is widened and retried, at most twice. If the sample has no true links, recall cannot be
    estimated, so the widest search is used and recall is null. Audit cost is quadratic in a label's distinct vectors.

    Rows with a null ``vec_id`` are dropped. A row gets no links if its label is null, or if its vector is null, empty,
    all zeros or has a null or non-finite component. Vectors of different dimensions are never linked. Identical vectors
    are always linked, including those of duplicate rows.

    Returns ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id`` (minimum id in the
    connected component), ``kept`` (whether the row has that id) and the run's ``audited_recall``.
    """
    if not -1 < threshold < 1 or shard_size < 4:
        raise ValueError(
            "The threshold must lie strictly between -1 and 1, and a shard must hold 4 vectors or more"
        )
    rows = _with_fingerprints(vectors)
    with working_tables(vectors.sparkSession) as store:
        nodes = store(_distinct_vectors(rows))
        ground_truth = store(_true_link_counts(nodes, threshold, audit_size))
        for beam, num_stddevs in (
            _ATTEMPTS[-1:] if ground_truth.isEmpty() else _ATTEMPTS
        ):
            sharded = assign_shards(
                nodes, shard_size, num_stddevs * math.sqrt(2 - 2 * threshold), store
            )
            matches = store(
                _search(
                    sharded,
                    _merge_shard_graphs(sharded, degree),
                    threshold,
                    beam,
                    shard_size,
                )
            )
            link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
            if (
                recall := _estimate_recall(ground_truth, link_counts)
            ) is None or recall >= min_recall:
                break
            log.warning(
                "The search with a beam of %d found only %.1f%% of the audited links",
                beam,
                100 * recall,
            )

        nodes_with_counts = nodes.drop("vector").join(link_counts, "node", "left")
        components = with_component_min(
            nodes_with_counts, matches.select("node", "other").dropna()
        )
        component_id = F.coalesce("first", "vec_id")
        return written(
            lookup_join(
                rows.select("vec_id", "fingerprint"), components, "fingerprint"
            ).select(
                "vec_id",
                F.expr("coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
                F.lit(recall).cast("double").alias("audited_recall"),
            )
        )


def _with_fingerprints(vectors: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` and the blocking key ``space`` (label and dimension) within which vectors are compared."""
    rows = vectors.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "CAST(embedding AS array<double>) AS vector",
    )
    space = F.concat(
        F.array_size("vector"), F.lit(":"), F.hex(F.col("label").cast("string"))
    )
    fingerprint = F.array(F.xxhash64(space, "vector"), F.xxhash64("vector", space))
    return rows.select(
        "vec_id", "vector", space.alias("space"), fingerprint.alias("fingerprint")
    )


def _distinct_vectors(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(
            "space IS NOT NULL AND exists(vector, x -> x <> 0) AND forall(vector, x -> abs(x) < double('inf'))"
        )
        .groupBy("fingerprint", "space")
        .agg(
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        .withColumns(
            {"draw": F.col("fingerprint")[0], "node": F.monotonically_increasing_id()}
        )
    )


def _merge_shard_graphs(placed: DataFrame, degree: int) -> DataFrame:
    """Build a proximity graph per shard and union each node's ``neighbours`` across the shards it belongs to."""

    def build_shard_graph(members: pa.Table) -> pa.Table:
        members = members.sort_by("draw")
        graph = build_graph(unit_vectors(members["vector"]), degree)
        nodes = members["node"].to_numpy()
        return pa.table(
            {
                "node": nodes,
                "neighbours": list_column(
                    nodes[graph[graph >= 0]], (graph >= 0).sum(axis=1)
                ),
            }
        )

    members = placed.filter(F.col("role") < VISITOR).select(
        "shard", "node", "draw", "vector"
    )
    adjacency = members.groupBy("shard").applyInArrow(
        build_shard_graph, "node long, neighbours array<long>"
    )
    return adjacency.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")
    )


def _search(
    placed: DataFrame, graph: DataFrame, threshold: float, beam: int, shard_size: int
) -> DataFrame:
    """Range-search each shard, returning partial ``links`` counts and spanning forest edges (``node``, ``other``).

    A shard's ``VISITOR`` rows are split into groups (``party``) of about ``shard_size``, and the shard's members are
    replicated to each group. A pair is counted exactly once: when the node with the lower ``draw`` finds the other
    node in that node's home shard.
    """

    def search_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        vectors = unit_vectors(group["vector"])
        nodes = group["node"].to_numpy()
        roles = group["role"].to_numpy()
        members = np.flatnonzero(roles < VISITOR)
        queries = np.flatnonzero((roles == VISITOR) | (group["party"].to_numpy() == 0))
        matches = range_search(
            vectors,
            _edges(group),
            queries,
            members[medoid(vectors[members])],
            threshold,
            beam,
        )
        linked = np.triu(matches, 1) & (roles == HOME)

        copies, (src_ids, dst_ids) = group["copies"].to_numpy(), spanning_links(
            linked, nodes, nodes
        )
        link_counts = np.einsum("ij,j->i", linked | linked.T, copies)
        counts = pa.table(
            {"node": nodes[link_counts > 0], "links": link_counts[link_counts > 0]}
        )
        return pa.concat_tables(
            [counts, pa.table({"node": src_ids, "other": dst_ids})],
            promote_options="default",
        )

    num_groups = F.greatest(
        F.round((F.col("rows") - F.col("members")) / shard_size), F.lit(1)
    ).cast("long")
    all_groups = F.sequence(F.lit(0).cast("long"), num_groups - 1)
    group_ids = F.when(
        F.col("role") == VISITOR, F.array(F.pmod("draw", num_groups))
    ).otherwise(all_groups)
    rows = lookup_join(
        placed, shard_sizes(placed).filter("members > 0 AND rows > 1"), "shard", "inner"
    ).join(graph, "node")
    grouped = rows.withColumn("party", F.explode(group_ids)).groupBy("shard", "party")
    return grouped.applyInArrow(search_group, "node long, links long, other long")


def _edges(group: pa.Table) -> np.ndarray:
    """Return the adjacency matrix of the merged graph, restricted to the nodes in ``group``."""
    neighbours = group["neighbours"].combine_chunks()
    dst = pc.index_in(neighbours.flatten(), group["node"].combine_chunks())
    adjacency = np.zeros((len(group), len(group)), bool)
    adjacency[
        pc.list_parent_indices(neighbours).filter(dst.is_valid()).to_numpy(),
        dst.drop_null().to_numpy(),
    ] = True
    return adjacency


def _true_link_counts(nodes: DataFrame, threshold: float, audit_size: int) -> DataFrame:
    """Count ``true_links`` for a sample of nodes by brute force against all nodes, omitting nodes with no links.

    Within each space, the sample and the full node set are split into blocks. Each pair of blocks forms one tile.
    """
    schema = arrow_schema("node long, links long")

    def count_links(queries: pa.RecordBatch, rows: pa.RecordBatch) -> pa.RecordBatch:
        query_ids = queries["node"].to_numpy()
        in_range = (
            unit_vectors(queries["vector"]) @ unit_vectors(rows["vector"]).T
            >= threshold
        )
        link_counts = (
            in_range & (query_ids[:, None] != rows["node"].to_numpy())
        ) @ rows["copies"].to_numpy()
        return pa.record_batch(
            [query_ids[link_counts > 0], link_counts[link_counts > 0]], schema=schema
        )

    def count_tile_links(queries: pa.Table, rows: pa.Table) -> pa.Table:
        batches = (
            filter(len, table.to_batches(_AUDIT_BATCH_SIZE))
            for table in (queries, rows)
        )
        return pa.Table.from_batches(starmap(count_links, product(*batches)), schema)

    def group_by_tile(df: DataFrame, key: str, other_key: str) -> GroupedData:
        other_blocks = F.explode(
            F.sequence(F.lit(0).cast("long"), F.col(f"{other_key}s") - 1)
        ).alias(other_key)
        replicated = df.select(
            "space",
            "node",
            "copies",
            "vector",
            F.pmod("draw", f"{key}s").alias(key),
            other_blocks,
        )
        # Both sides of the cogroup come from one table, so re-alias the columns to avoid ambiguous references.
        return replicated.toDF(*replicated.columns).groupBy(
            "space", "query_block", "row_block"
        )

    sample_modulus = max(
        1, min(nodes.count() // max(audit_size, 1), _AUDIT_SAMPLE_MODULUS)
    )
    is_sampled = F.pmod(F.col("fingerprint")[1], F.lit(sample_modulus)) == 0
    block_counts = nodes.groupBy("space").agg(
        F.ceil(F.count_if(is_sampled) / _AUDIT_TILE_SIDE).alias("query_blocks"),
        F.ceil(F.count("*") / _AUDIT_TILE_SIDE).alias("row_blocks"),
    )
    candidates = lookup_join(
        nodes, block_counts.filter("query_blocks > 0"), "space", "inner"
    )
    tiles = group_by_tile(
        candidates.filter(is_sampled), "query_block", "row_block"
    ).cogroup(group_by_tile(candidates, "row_block", "query_block"))
    return (
        tiles.applyInArrow(count_tile_links, "node long, links long")
        .groupBy("node")
        .agg(F.sum("links").alias("true_links"))
    )


def _estimate_recall(ground_truth: DataFrame, link_counts: DataFrame) -> float | None:
    """Return the lower of micro- and macro-averaged recall on the audit sample, or None if it has no true links."""
    joined = ground_truth.join(link_counts, "node", "left").fillna(0, "links")
    return joined.selectExpr(
        "least(sum(links) / sum(true_links), avg(least(links / true_links, 1D)))"
    ).first()[0]
