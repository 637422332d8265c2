"""Find exact similarity links within hash buckets, without an all-pairs join on large buckets.

Every member is compared with its bucket's representative. Two members that both match it are already connected, so
only unmatched members (flagged ``stray``) still need comparing with the others. Small buckets use a self-join. In
large buckets, members that provably match nothing are pruned, and the rest are compared in tiles of bounded size that
each return a spanning forest. The connected components are the same as from comparing all pairs in each bucket.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.links import spanning_links
from starmart.llm.steps import Store
from starmart.llm.texts import sequence_indices
from starmart.llm.thresholds import is_similar
from starmart.operators.joins import lookup_join

LARGE_BUCKET_THRESHOLD = 16
# Approximate limits on the number of sets and shingles on each side of a tile.
TILE_SETS = 1024
TILE_SHINGLES = 1 << 20
_COLUMN_BATCH_SIZE = 2048


def find_bucket_links(
    collisions: DataFrame, sets: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Return pairs of ``node`` and ``other`` whose Jaccard similarity is at least ``threshold``.

    ``collisions`` has ``bucket``, ``node`` and ``members`` (the bucket size); ``sets`` has ``node``, ``size`` and
    ``shingles``.
    """
    member_pairs = store(_with_representatives(collisions))
    representative_links = store(
        _verify_pairs(member_pairs.select("node", "other").distinct(), sets, threshold)
    )
    compared = member_pairs.filter("members > 2").join(
        representative_links.withColumn("matched", F.lit(True)),
        ["node", "other"],
        "left",
    )
    compared = compared.select(
        "bucket", "node", "members", F.col("matched").isNull().alias("stray")
    )
    unresolved = store(
        lookup_join(
            compared,
            compared.filter("stray").select("bucket").distinct(),
            "bucket",
            "left_semi",
        )
    )

    is_large_bucket = F.col("members") > LARGE_BUCKET_THRESHOLD
    links = representative_links.union(
        _verify_pairs(
            _unmatched_member_pairs(unresolved.filter(~is_large_bucket)),
            sets,
            threshold,
        )
    )
    large_buckets = unresolved.filter(is_large_bucket)
    if large_buckets.isEmpty():
        return links
    return links.union(
        _tile_links(
            store(_filter_candidate_members(large_buckets, sets, threshold)),
            sets,
            threshold,
        )
    )


def _with_representatives(collisions: DataFrame) -> DataFrame:
    """Pair each member with its bucket's representative, as ``other``, excluding self-pairs.

    The representative is the node with the most collisions, since it is the most likely original.
    """
    centrality = collisions.groupBy("node").agg(F.sum("members").alias("centrality"))
    representative = F.max(F.struct("centrality", "node"))["node"].alias("other")
    representatives = (
        collisions.join(centrality, "node").groupBy("bucket").agg(representative)
    )
    return lookup_join(collisions, representatives, "bucket", "inner").filter(
        "node <> other"
    )


def _unmatched_member_pairs(members: DataFrame) -> DataFrame:
    others = members.select("bucket", F.col("node").alias("other"))
    pairs = members.filter("stray").join(others, "bucket").filter("node <> other")
    return pairs.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    ).distinct()


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    other_sets = sets.toDF("other", "other_size", "other_shingles")
    joined = lookup_join(
        lookup_join(pairs, other_sets, "other", "inner"), sets, "node", "inner"
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    return joined.filter(
        is_similar(overlap, F.col("size") + F.col("other_size"), threshold)
    ).select("node", "other")


def _filter_candidate_members(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep members whose similarity upper bound reaches ``threshold``.

    The bound assumes that all of a member's non-unique shingles are shared with the smallest set in its bucket.
    """
    member_sets = sets.join(members.select("node").distinct(), "node")
    by_shingle = member_sets.select(
        "node", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    ).filter("holders = 1")
    sizes = member_sets.select("node", "size").join(
        unique_shingles.groupBy("node").count(), "node", "left"
    )
    with_sizes = members.join(sizes, "node")
    min_sizes = with_sizes.groupBy("bucket").agg(F.min("size").alias("smallest"))
    max_overlap = F.col("size") - F.coalesce("count", F.lit(0))
    can_match = is_similar(max_overlap, F.col("size") + F.col("smallest"), threshold)
    return (
        lookup_join(with_sizes, min_sizes, "bucket", "inner")
        .filter(can_match)
        .select("bucket", "node", "stray", "size")
    )


def _tile_links(members: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Split each bucket's comparison matrix (unmatched members by all members) into tiles and find links in each."""

    def count_slices(condition: Column) -> Column:
        return F.ceil(
            F.greatest(
                F.count_if(condition) / TILE_SETS,
                F.sum(F.when(condition, F.col("size"))) / TILE_SHINGLES,
            )
        )

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        assigned = df.withColumn(
            hash_axis, F.pmod(F.xxhash64("node"), F.col(f"{hash_axis}s"))
        )
        replicated = assigned.withColumn(
            replica_axis,
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{replica_axis}s") - 1)),
        )
        columns = ("bucket", "row", "column", "node", "size", "shingles")
        return replicated.select(*(F.col(column).alias(column) for column in columns))

    grids = members.groupBy("bucket").agg(
        count_slices(F.col("stray")).alias("rows"),
        count_slices(F.lit(True)).alias("columns"),
    )
    grid_members = lookup_join(
        members.drop("size"), grids.filter("rows > 0"), "bucket", "inner"
    ).join(sets, "node")
    left_groups = assign_tiles(grid_members.filter("stray"), "row", "column").groupBy(
        "bucket", "row", "column"
    )
    right_groups = assign_tiles(grid_members, "column", "row").groupBy(
        "bucket", "row", "column"
    )
    tiles = left_groups.cogroup(right_groups)
    return tiles.applyInArrow(
        lambda left, right: _link_tile(left, right, threshold), "node long, other long"
    )


def _link_tile(left: pa.Table, right: pa.Table, threshold: Fraction) -> pa.Table:
    size_sums = left["size"].to_numpy()[:, None] + right["size"].to_numpy()
    adjacency = is_similar(_intersection_sizes(left, right), size_sums, threshold)
    return pa.table(
        list(
            spanning_links(adjacency, left["node"].to_numpy(), right["node"].to_numpy())
        ),
        ["node", "other"],
    )


def _intersection_sizes(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Count the shingles shared by each pair of distinct left and right nodes via batched incidence matrix products."""
    combined = pa.concat_tables([left, right.cast(left.schema)])
    shingles = pc.list_flatten(combined["shingles"]).to_numpy()
    order = np.argsort(shingles)
    shingles = shingles[order]
    row_indices = sequence_indices(combined["size"].to_numpy())[order]
    nodes = combined["node"].to_numpy()[row_indices]
    shared_shingles = np.unique(
        shingles[1:][(shingles[1:] == shingles[:-1]) & (nodes[1:] != nodes[:-1])]
    )

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_shingles), _COLUMN_BATCH_SIZE):
        batch = shared_shingles[start : start + _COLUMN_BATCH_SIZE]
        span = slice(
            np.searchsorted(shingles, batch[0]),
            np.searchsorted(shingles, batch[-1], side="right"),
        )
        columns = np.searchsorted(batch, shingles[span])
        is_shared = batch[columns] == shingles[span]
        incidence = np.zeros((len(combined), len(batch)), np.float32)
        incidence[row_indices[span][is_shared], columns[is_shared]] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps
