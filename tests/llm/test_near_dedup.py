import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from starmart.llm import bucket_links
from starmart.llm.links import spanning_links
from starmart.llm.minhash import CirculantMinHash, tune_bands
from starmart.llm.near_dedup import find_near_duplicates
from starmart.llm.steps import written
from starmart.operators.frames import create_small_dataframe
from tests.llm import corpus
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    jaccard,
    reference_components,
    edge_case_rows,
    random_text,
)
from tests.support import assert_same_rows


def brute_force_near_dedup(rows: corpus.Rows, threshold: Fraction) -> list[tuple]:
    indexed_rows = enumerate(corpus.filter_rows_with_id(rows))
    shingle_sets = {
        (doc_id, row_index): corpus.shingles(corpus.words(text))
        for row_index, (doc_id, text) in indexed_rows
    }
    similar_pairs = (
        pair
        for pair in combinations(shingle_sets, 2)
        if jaccard(*map(shingle_sets.get, pair)) >= threshold
    )
    components = reference_components(shingle_sets, similar_pairs)
    return [
        (node[0], len(shingle_sets[node]), root[0], node[0] == root[0])
        for node, root in components.items()
    ]


def test_near_duplicate_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(bucket_links, "TILE_SETS", 25)
    rng = random.Random(3)
    base_text = random_text(rng, 150)
    edit_chain = [random_text(rng, 100)]
    distinct_words = [f"w{i}" for i in range(24)]
    for _ in range(30):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts = [
        *(replace_random_words(rng, base_text, rng.randint(1, 4)) for _ in range(200)),
        *edit_chain,
        *(" ".join(distinct_words[:length]) for length in (24, 21, 17)),
        *("One  TWO three", "one two\nthree", "one two", "Été", "été"),
        *[random_text(rng, 30)] * 100,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]

    result_df = find_near_duplicates(create_documents_df(spark, rows), threshold=0.85)

    assert_same_rows(
        result_df.collect(), brute_force_near_dedup(rows, Fraction("0.85"))
    )


def test_large_bucket_yields_sparse_edges_that_preserve_both_components(spark):
    shingle_rows = [
        (node, 21, [*range(node % 2 * 3, node % 2 * 3 + 20), 1000 + node])
        for node in range(3000)
    ]
    collisions_df = spark.range(3000).selectExpr(
        "0L AS bucket", "id AS node", "3000L AS members"
    )
    shingles_df = create_small_dataframe(
        spark, shingle_rows, "node long, size long, shingles array<long>"
    )

    edges = bucket_links.find_bucket_links(
        collisions_df, shingles_df, Fraction("0.9"), written
    ).collect()

    assert reference_components(range(3000), edges) == {
        node: node % 2 for node in range(3000)
    }
    assert len(edges) < 5 * len(shingle_rows)


def test_minhash_uses_circular_shifts_and_estimates_jaccard_similarity():
    minhash = CirculantMinHash(1024)
    features = np.random.default_rng(0).choice(2**20, 9000, replace=False)

    left_signature, right_signature = minhash.signatures(
        [features[:7000], features[2000:]]
    )

    for shift in (0, 1, 1023):
        assert (
            left_signature[shift]
            == np.roll(minhash.ranking, -shift)[minhash.scatter[features[:7000]]].min()
        )
    assert np.mean(left_signature == right_signature) == pytest.approx(5 / 9, abs=0.05)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_tuned_bands_meet_false_negative_and_signature_length_limits(threshold):
    bands = tune_bands(threshold, 1e-6, 192)

    assert bands.miss_chance(threshold) <= 1e-6 and bands.count * bands.rows <= 192


def test_spanning_links_preserve_connected_components():
    adjacency = np.random.default_rng(1).random((40, 50)) < 0.02
    left_nodes = np.arange(40)
    right_nodes = np.arange(30, 80)
    edges = [
        (left_nodes[row], right_nodes[column]) for row, column in np.argwhere(adjacency)
    ]

    assert reference_components(
        range(80), zip(*spanning_links(adjacency, left_nodes, right_nodes))
    ) == reference_components(range(80), edges)
