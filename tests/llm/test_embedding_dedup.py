import math
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import embedding_dedup
from starmart.llm.embedding_dedup import find_similar_vectors
from starmart.llm.proximity_graph import robust_prune
from starmart.llm.steps import written
from starmart.operators.frames import create_small_dataframe
from tests.llm.corpus import CLASHING_COLUMNS, reference_components
from tests.support import collect_sorted_rows


def create_embeddings_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id bigint, label int, embedding array<double>"
    ).coalesce(3)
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def clustered_vectors() -> np.ndarray:
    """Generate small clusters that straddle the cosine threshold, and one dense cluster with a third of all rows."""
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(251, 32))
    small_clusters = np.repeat(centroids[1:], 4, axis=0) + rng.normal(
        scale=0.25, size=(1000, 32)
    )
    return np.concatenate(
        [small_clusters, centroids[0] + rng.normal(scale=0.05, size=(500, 32))]
    )


def compare_with_brute_force(spark, **options) -> tuple[float, float, float]:
    """Return the recall for the small clusters, the recall for the dense cluster, and the audited recall."""
    vectors = clustered_vectors()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.93
    rows = [(vec_id, 0, vector) for vec_id, vector in enumerate(vectors.tolist())]

    result = collect_sorted_rows(
        find_similar_vectors(create_embeddings_df(spark, rows), **options)
    )

    degrees = np.array([row[1] for row in result])
    true_degrees = adjacency.sum(axis=1) - 1
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert (degrees <= true_degrees).all() and all(
        component_ids[row[0]] == component_ids[row[2]] for row in result
    )
    return (
        degrees[:1000].sum() / true_degrees[:1000].sum(),
        degrees[1000:].sum() / true_degrees[1000:].sum(),
        result[0][-1],
    )


def test_finds_links_across_shards_even_when_cluster_exceeds_shard_size(spark):
    assert min(compare_with_brute_force(spark, shard_size=256)) >= 0.97


def test_retries_with_wider_beam_when_recall_audit_fails(spark, monkeypatch, caplog):
    monkeypatch.setattr(embedding_dedup, "_ATTEMPTS", ((1, 0), (48, 4)))

    assert min(compare_with_brute_force(spark, shard_size=400)) >= 0.97
    assert "a beam of 1 found only" in caplog.text


def test_audit_without_true_links_reports_null_recall_and_uses_widest_beam(
    spark, monkeypatch
):
    search_spy = Mock(wraps=embedding_dedup._search)
    monkeypatch.setattr(embedding_dedup, "_search", search_spy)
    rows = [(vec_id, 0, vector) for vec_id, vector in enumerate(np.eye(8).tolist())]

    result = find_similar_vectors(create_embeddings_df(spark, rows))

    assert collect_sorted_rows(result) == [
        (vec_id, 0, vec_id, True, None) for vec_id in range(8)
    ]
    assert result.dtypes[-1] == ("audited_recall", "double")
    assert [call.args[3] for call in search_spy.call_args_list] == [
        max(embedding_dedup._ATTEMPTS)[0]
    ]


def test_audit_sample_scales_with_table_size_and_counts_exactly_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_AUDIT_TILE_SIDE", 40, raising=False)
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(500, 32)), 6, axis=0) + rng.normal(
        scale=0.01, size=(3000, 32)
    )
    rows = [
        (vec_id, vec_id % 2, vector)
        for vec_id, vector in enumerate(vectors.tolist() * 2)
    ]
    nodes = written(
        embedding_dedup._distinct_vectors(
            embedding_dedup._with_fingerprints(create_embeddings_df(spark, rows))
        )
    )

    audit_rows = embedding_dedup._true_link_counts(nodes, 0.93, audit_size=10).collect()

    assert 3000 / 30 < len(audit_rows) < 3000 / 15
    # Each vector has two neighbours with the same label, and each neighbour appears in two rows.
    assert {row.true_links for row in audit_rows} == {4}


def test_links_only_valid_vectors_with_same_label_and_dimension(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    linked_rows = [
        (5, 1, [1.0, 0.0]),
        (5, 1, [1.0, 0.0]),
        (3, 1, [1e300, 3e299]),
        (4, 1, [1e-300, 7e-301]),
    ]
    isolated_rows = [
        (6, 2, [1.0, 0.0]),
        (7, 1, [1.0, 0.0, 0.0]),
        (8, None, [1.0, 0.0]),
        (9, None, [1.0, 0.0]),
    ]
    rows = [
        *linked_rows,
        *isolated_rows,
        *((vec_id, 1, vector) for vec_id, vector in enumerate(invalid_vectors, 10)),
        (None, 1, [1.0, 0.0]),
    ]

    result = collect_sorted_rows(
        find_similar_vectors(create_embeddings_df(spark, rows)).drop("audited_recall")
    )

    expected_component = [
        (3, 3, 3, True),
        (4, 1, 3, False),
        (5, 2, 3, False),
        (5, 2, 3, False),
    ]
    assert result == expected_component + [
        (vec_id, 0, vec_id, True) for vec_id in range(6, 22)
    ]


@pytest.mark.parametrize(("alpha", "expected"), [(1.0, [1, 4, -1]), (1.2, [1, 4, 3])])
def test_robust_prune_drops_neighbours_reachable_via_closer_neighbour(alpha, expected):
    points = np.array([0, 1, 2, 10, -1.5])

    graph = robust_prune(
        np.abs(points[:, None] - points), ~np.eye(5, dtype=bool), 3, alpha
    )

    assert graph[0].tolist() == expected
