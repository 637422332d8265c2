"""Test the general-purpose operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.frames import create_small_dataframe
from starmart.operators.joins import lookup_join
from starmart.operators.pairs import frequent_pairs
from starmart.operators.percentiles import exact_percentiles
from starmart.operators.ranking import running_totals
from tests.support import assert_same_rows, collect_sorted_rows, settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_matches_plain_join(spark, how, nulls_match):
    df = create_small_dataframe(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], "id string, amount int"
    )
    lookup_df = create_small_dataframe(
        spark, [("a", "x"), ("a", "y"), (None, "z")], "id string, label string"
    )
    condition = df.id.eqNullSafe(lookup_df.id) if nulls_match else df.id == lookup_df.id

    joined = lookup_join(df, lookup_df, "id", how, nulls_match=nulls_match)

    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(lookup_df, condition, how).drop(lookup_df.id)
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint"):
        lookup_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_percentiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(3)
    groups = {
        "hot": [rng.lognormvariate(0, 3) - 5 for _ in range(20_000)] + [None] * 50,
        "tied": [float(rng.randint(0, 3)) for _ in range(3001)],
        "split": [0.0] * 500 + [1e9] * 500,
        "just large": [float(value) for value in range(accuracy + 1)],
        None: [7.0],
        "blank": [None],
    }
    fractions = {"least": 0.0, "median": 0.5, "near": 0.51, "tail": 0.95, "most": 1.0}
    df = create_small_dataframe(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )
    percentile_specs = {name: ("x", fraction) for name, fraction in fractions.items()}

    result = exact_percentiles(
        df.repartition(5), ["name"], percentile_specs, {"rows": F.count("*")}, accuracy
    )

    def compute_expected(values):
        non_null = [value for value in values if value is not None]
        return [
            float(np.quantile(non_null, fraction)) if non_null else None
            for fraction in fractions.values()
        ]

    assert_same_rows(
        result.collect(),
        [
            (name, len(values), *compute_expected(values))
            for name, values in groups.items()
        ],
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(4)
    products = [(f"p{i:03}", Decimal(rng.randint(0, 9)) / 4) for i in range(500)]
    ranked = sorted(products, key=lambda product: (-product[1], product[0]))
    totals = list(accumulate(amount for _, amount in ranked))

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = create_small_dataframe(spark, products, "id string, amount decimal(12,2)")
        result = running_totals(df, [F.desc("amount"), "id"], "amount").collect()

    assert_same_rows(
        result,
        [(*product, i + 1, totals[i], totals[-1]) for i, product in enumerate(ranked)],
    )


@pytest.mark.parametrize(
    ("min_baskets", "wide_basket"), [(1, 4), (2, 1), (2, 4), (3, 4), (3, 1000)]
)
def test_frequent_pairs_are_exact_regardless_of_wide_basket_threshold(
    spark, min_baskets, wide_basket
):
    rng = random.Random(5)
    sizes = [60, 60, 35, 20, 20] + [rng.randint(1, 7) for _ in range(80)]
    baskets = [sorted(rng.sample(range(70), size)) for size in sizes]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]

    pairs = frequent_pairs(
        create_small_dataframe(spark, basket_items, "basket int, item int"),
        min_baskets,
        wide_basket,
    )

    assert collect_sorted_rows(pairs) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


def test_frequent_pairs_counts_wide_basket_without_enumerating_all_pairs(spark):
    items = spark.range(200_000)
    basket_items = items.selectExpr("-1L AS basket", "id AS item").union(
        items.selectExpr("id DIV 2", "id")
    )

    assert collect_sorted_rows(
        frequent_pairs(basket_items, 2).groupBy("shared_baskets").count()
    ) == [(2, 100_000)]


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(6)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((450, leaf) for leaf in range(400, 450)),
        (999, 999),
    ]
    edges += [(rng.randint(500, 700), rng.randint(500, 700)) for _ in range(120)]
    component_by_node = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            merged = component_by_node[src] | component_by_node[dst] | {src, dst}
            component_by_node.update(dict.fromkeys(merged, merged))

    components = connected_components(
        create_small_dataframe(spark, edges + edges[:9], "one int, other int")
    )

    assert collect_sorted_rows(components) == sorted(
        (node, min(members)) for node, members in component_by_node.items()
    )
