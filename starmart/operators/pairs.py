"""Exact co-occurrence counts for frequent item pairs, without self-joining the largest baskets.

This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). If two items share k baskets, the smallest of those
is not among the k - 1 largest baskets of either item. So each item is held out of its top k - 1 large baskets
during candidate generation, and only the candidates are checked against those baskets afterwards. A very large
basket generates no pairs unless its items also appear in other baskets at least as large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.operators.ranking import top_per_group
from starmart.runtime import materialize_to_parquet


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, large_basket_threshold: int = 32
) -> DataFrame:
    """Return ``item_a`` < ``item_b`` and ``shared_baskets`` for pairs that share at least ``min_baskets`` baskets.

    ``basket_items`` must hold distinct, non-null (``basket``, ``item``) rows. Baskets with more than
    ``large_basket_threshold`` items count as large. The threshold only shifts work between candidate generation and
    verification, and never changes the result.
    """
    with_sizes = materialize_to_parquet(_with_basket_sizes(basket_items, min_baskets))
    large_baskets = with_sizes.filter(F.col("width") > large_basket_threshold)
    held_out = top_per_group(
        large_baskets, ["item"], [F.desc("width"), "basket"], min_baskets - 1
    ).select("basket", "item")
    small_baskets = with_sizes.filter(F.col("width") <= large_basket_threshold)
    prefix_items = small_baskets.unionByName(
        large_baskets.join(held_out, ["basket", "item"], "left_anti")
    )
    candidates = _with_held_out_baskets(
        _count_pairs(prefix_items, large_basket_threshold), held_out
    )
    viable_candidates = candidates.filter(
        F.expr("paired_baskets + size(held_a) + size(held_b)") >= min_baskets
    )
    return _add_held_out_counts(viable_candidates, large_baskets).filter(
        F.col("shared_baskets") >= min_baskets
    )


def _with_basket_sizes(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Keep the rows that can be part of a frequent pair, and add their count per basket as ``width``."""
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_baskets)
        .select("item")
    )
    filtered = lookup_join(basket_items, frequent_items, "item", "inner")
    basket_sizes = (
        filtered.groupBy("basket").agg(F.count("*").alias("width")).filter("width > 1")
    )
    return lookup_join(filtered, basket_sizes, "basket", "inner")


def _count_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Count item pairs with a self-join on basket. Large baskets are tiled to spread the work across tasks."""
    num_tiles = F.ceil(F.col("width") / tile_size)
    left = basket_items.select(
        "basket",
        F.col("item").alias("item_a"),
        F.pmod(F.xxhash64("item"), num_tiles).alias("tile"),
    )
    right = basket_items.select(
        "basket",
        F.col("item").alias("item_b"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile"),
    )
    return (
        left.join(right, ["basket", "tile"])
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("paired_baskets"))
    )


def _with_held_out_baskets(candidates: DataFrame, held_out: DataFrame) -> DataFrame:
    """Add ``held_a`` and ``held_b``: the baskets that each item was held out of, always fewer than ``min_baskets``."""
    baskets_by_item = held_out.groupBy("item").agg(F.collect_list("basket"))
    for item_column, held_column in (("item_a", "held_a"), ("item_b", "held_b")):
        candidates = lookup_join(
            candidates, baskets_by_item.toDF(item_column, held_column), item_column
        ).withColumn(held_column, F.coalesce(held_column, F.array()))
    return candidates


def _add_held_out_counts(candidates: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Add the held-out baskets that contain both items to each candidate pair's count."""
    probe_keys = F.expr(
        """concat(transform(held_a, basket -> struct(basket AS basket, item_b AS item)),
                  transform(array_except(held_b, held_a), basket -> struct(basket AS basket, item_a AS item)))"""
    )
    exploded = candidates.select(
        "item_a", "item_b", "paired_baskets", F.inline_outer(probe_keys)
    )
    return (
        lookup_join(exploded, large_baskets, ["basket", "item"])
        .groupBy("item_a", "item_b")
        .agg((F.first("paired_baskets") + F.count("width")).alias("shared_baskets"))
    )
