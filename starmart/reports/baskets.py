"""Market basket analysis: product pairs, product affinity groups and frequent category itemsets."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.models.rules import UNKNOWN, get_product_categories
from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.pairs import frequent_pairs
from starmart.runtime import checkpoint_dataframe


def product_pairs(stg_order_items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift."""
    basket_items = _basket_entries(stg_order_items)
    num_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    item_counts = basket_items.groupBy("item").count()
    pairs = frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            item_counts.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
            "inner",
        )
    confidence = F.col("pair_orders") / F.col("orders_a")
    return pairs.withColumns(
        {"confidence": confidence, "lift": confidence * num_baskets / F.col("orders_b")}
    )


def affinity_groups(stg_order_items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Group products into connected components, linking pairs that co-occur in at least ``min_orders`` orders."""
    edges = checkpoint_dataframe(
        frequent_pairs(_basket_entries(stg_order_items), min_orders).select(
            "item_a", "item_b"
        )
    )
    degrees = (
        edges.select(F.explode(F.array("item_a", "item_b")).alias("product_id"))
        .groupBy("product_id")
        .agg(F.count("*").alias("link_count"))
    )
    components = connected_components(edges).toDF("product_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup_join(components, group_sizes, "group_id", "inner").join(
        degrees, "product_id"
    )


def frequent_category_sets(
    stg_order_items: DataFrame,
    dim_products: DataFrame,
    min_support: Fraction = Fraction(2, 1000),
    min_baskets: int = 5,
) -> DataFrame:
    """Find frequent itemsets of known categories that meet both the ``min_support`` and ``min_baskets`` thresholds."""
    known_categories = get_product_categories(dim_products, "product_id").filter(
        F.col("category") != UNKNOWN
    )
    # Basket size is bounded by the number of categories, regardless of how many line items the order has.
    baskets = checkpoint_dataframe(
        lookup_join(stg_order_items, known_categories, "product_id", "inner")
        .groupBy("order_id")
        .agg(F.collect_set("category").alias("items"))
        .select("items")
    )
    num_baskets = max(baskets.count(), 1)
    min_count = max(math.ceil(min_support * num_baskets), min_baskets)
    # FP-growth takes a fraction and rounds the count up, so subtract 0.5 to guard against floating-point error.
    model = FPGrowth(minSupport=min((min_count - 0.5) / num_baskets, 1.0)).fit(baskets)
    return model.freqItemsets.filter(F.col("freq") >= min_count).select(
        F.array_join(F.sort_array("items"), "|").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("basket_count"),
        (F.col("freq") / num_baskets).alias("support"),
    )


def _basket_entries(stg_order_items: DataFrame) -> DataFrame:
    return checkpoint_dataframe(
        stg_order_items.selectExpr(
            "order_id AS basket", "product_id AS item"
        ).distinct()
    )
