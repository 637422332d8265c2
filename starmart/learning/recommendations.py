"""Recommendations from association rules: what tends to be ordered with a person's products, on top of popularity.

A product's score for a person is the summed confidence of the rules that lead to it from what they bought, plus its
weighted share of all purchases. Each person gets the exact top of the whole catalogue by that score. Ids stay packed
from the first shuffle to the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.packing import pack, unpack, unpack_sql
from starmart.models.rules import get_unique_customer_ids
from starmart.operators.joins import lookup_join
from starmart.operators.pairs import frequent_pairs
from starmart.operators.ranking import running_totals, top_per_group
from starmart.runtime import materialize_to_parquet

# A product's rules count half once it has been paired this often.
PRIOR_PAIRINGS = 20
# Popularity has as much say as this many of a person's own products.
POPULARITY_WEIGHT = 2.0

_PERSON_KEY = "customer_unique_id"
_RANKS_PER_ROW = 1000


def recommend(
    int_order_items_enriched: DataFrame,
    dim_customers: DataFrame,
    count: int = 10,
    min_orders: int = 2,
    min_confidence: float = 0.03,
) -> DataFrame:
    """For each person in the lines, the ``count`` best products that others bought and they did not.

    A pairing is a rule if ``min_orders`` orders show it and it makes up ``min_confidence`` of its first product's
    pairings, which leaves a product ``1 / min_confidence`` rules at most.

    A person gets fewer only if fewer exist. The work is linear in the lines: a product's confidences add up to less
    than 1, so it has few rules, and a product that no rule leads to can only place by being a bestseller.
    """
    lines = pack(int_order_items_enriched, "customer_id", "order_id", "product_id")
    people = pack(
        get_unique_customer_ids(pack(dim_customers, "customer_id"), "customer_id"),
        _PERSON_KEY,
    )
    purchases = materialize_to_parquet(
        lookup_join(lines, people, "customer_id", "inner").select(
            _PERSON_KEY, "order_id", "product_id"
        )
    )
    owned = materialize_to_parquet(
        purchases.select(_PERSON_KEY, "product_id").distinct()
    )
    popularity = _rank_by_popularity(owned)

    # Every product also leads to itself, with a confidence that no sum can lift. That strikes out what a person owns.
    strikes = popularity.selectExpr(
        "product_id", "product_id AS companion", "double('-inf') AS confidence"
    )
    ranks = popularity.selectExpr("product_id AS companion", "rank", "share")
    rules = lookup_join(
        _mine_association_rules(purchases, min_orders, min_confidence).unionByName(
            strikes
        ),
        ranks,
        "companion",
        "inner",
    )
    candidates = (
        lookup_join(owned, rules, "product_id", "inner")
        .selectExpr(
            _PERSON_KEY, "rank", "companion AS product_id", "share", "confidence"
        )
        .unionByName(
            _bestseller_candidates(owned, popularity, count).withColumn(
                "confidence", F.lit(0.0)
            )
        )
        # A person's neighbouring ranks travel together and so compress well, yet a large buyer's rows still spread.
        .withColumn("piece", F.expr(f"rank DIV {_RANKS_PER_ROW}"))
        .repartition(_PERSON_KEY, "piece")
        .groupBy(_PERSON_KEY, "piece", "rank", "product_id", "share")
        .agg(F.sum("confidence").alias("confidence"))
        .filter("confidence >= 0")
    )
    score = F.col("confidence") + POPULARITY_WEIGHT * F.col("share")
    best = top_per_group(
        candidates.withColumn("score", score),
        [_PERSON_KEY],
        [F.desc("score"), "rank"],
        count,
    )
    return unpack(
        best.select(_PERSON_KEY, "position", "product_id", "score"),
        _PERSON_KEY,
        "product_id",
    )


def _rank_by_popularity(owned: DataFrame) -> DataFrame:
    """Each product's ``rank`` by its number of buyers, and its ``share`` of all products' buyers."""
    buyers = owned.groupBy("product_id").agg(F.count("*").alias("buyers"))
    ranked = running_totals(
        buyers, [F.desc("buyers"), F.expr(unpack_sql("product_id"))], "buyers"
    )
    return materialize_to_parquet(
        ranked.selectExpr(
            "product_id", "position AS rank", "buyers / grand_total AS share"
        )
    )


def _mine_association_rules(
    purchases: DataFrame, min_orders: int, min_confidence: float
) -> DataFrame:
    """The rules from a ``product_id`` to a ``companion``, with their ``confidence``."""
    entries = purchases.selectExpr(
        "order_id AS basket", "product_id AS item"
    ).distinct()
    both_ways = "stack(2, item_a, item_b, item_b, item_a) AS (product_id, companion)"
    pairs = materialize_to_parquet(
        frequent_pairs(entries, min_orders).selectExpr(both_ways, "shared_baskets")
    )
    pairings = pairs.groupBy("product_id").agg(
        F.sum("shared_baskets").alias("pairings")
    )
    return (
        lookup_join(pairs, pairings, "product_id", "inner")
        .selectExpr(
            "product_id",
            "companion",
            f"shared_baskets / (pairings + {PRIOR_PAIRINGS}) AS confidence",
        )
        .filter(F.col("confidence") >= min_confidence)
    )


def _bestseller_candidates(
    owned: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """For each person, so many of the first products by rank that ``count`` of them must be new to that person.

    The ranks are listed in pieces, so that someone who owns much of the catalogue does not need one huge row.
    """
    depths = materialize_to_parquet(
        owned.groupBy(_PERSON_KEY).agg((F.count("*") + count).alias("depth"))
    )
    (deepest,) = depths.agg(F.zeroifnull(F.max("depth"))).first()
    pieces = depths.selectExpr(
        "*", f"explode(sequence(1L, depth, {_RANKS_PER_ROW}L)) AS start"
    )
    ranks = pieces.selectExpr(
        _PERSON_KEY,
        f"explode(sequence(start, least(start + {_RANKS_PER_ROW - 1}, depth))) AS rank",
    )
    # Once stored, the products within reach have a known size. If they are few, the ranks are never shuffled.
    return lookup_join(
        ranks,
        materialize_to_parquet(popularity.filter(F.col("rank") <= deepest)),
        "rank",
        "inner",
    )
