import random
from itertools import pairwise, product

import numpy as np
import pytest

from starmart.llm import quality
from starmart.llm.crf import LinearChainCRF, fit_chain_model
from starmart.llm.quality import fit_quality, score_quality
from starmart.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    create_documents_df,
    filter_rows_with_id,
    edge_case_rows,
    random_text,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def line(rng: random.Random, is_good: bool) -> str:
    """Generate a synthetic line: a well-formed sentence if ``is_good``, otherwise low-quality text."""
    text = random_text(rng, rng.randint(10, 40))
    return (
        f"{text.capitalize()}."
        if is_good
        else rng.choice([text.upper().replace(" ", "!! "), text[:4] * 40])
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(12)
    rows = [
        (doc_id, "\n".join(line(rng, doc_id % 4 > 0) for _ in range(rng.randint(1, 6))))
        for doc_id in range(200)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)),
        (0, 1),
        (1, None),
        (None, 1),
        (9000, 0),
        (9004, 1),
    ]
    return create_documents_df(spark, rows + edge_case_rows()), create_small_dataframe(
        spark, labels, LABELS_SCHEMA
    )


def all_labellings(
    model: LinearChainCRF, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labellings = np.array(list(product((0, 1), repeat=len(features))))
    n_self_transitions = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
    potentials = np.exp(
        labellings @ (features @ model.weights) + model.coupling * n_self_transitions
    )
    return labellings, potentials / potentials.sum()


def test_crf_marginals_match_brute_force():
    model = LinearChainCRF(np.array([1.0, -2.0]), 1.5)
    features = np.random.default_rng(0).normal(size=(12, 2))
    distributions = (
        all_labellings(model, features[start:end])
        for start, end in pairwise([0, 1, 8, 12])
    )

    expected = np.concatenate(
        [probs @ labellings for labellings, probs in distributions]
    )

    assert model.marginals(
        [features[:5], features[5:]], np.array([1, 0, 7, 4])
    ) == pytest.approx(expected)


def test_crf_fit_recovers_true_parameters():
    true_model = LinearChainCRF(np.array([1.0, -0.5]), 1.2)
    rng = np.random.default_rng(1)
    sequences = rng.normal(size=(1500, 5, 2))
    labels = [
        rng.choice(labellings, p=probs)
        for labellings, probs in (all_labellings(true_model, seq) for seq in sequences)
    ]

    fitted_model = fit_chain_model(
        sequences.reshape(-1, 2), np.concatenate(labels), np.full(1500, 5)
    )

    assert [*fitted_model.weights, fitted_model.coupling] == pytest.approx(
        [1.0, -0.5, 1.2], abs=0.1
    )


def test_document_score_is_fraction_of_characters_in_good_lines(spark, training):
    rng = random.Random(13)
    good_lines = [line(rng, True) for _ in range(6)]
    bad_lines = [line(rng, False) for _ in range(3)]
    rows = [
        (1, "\n".join([*good_lines[:3], "", *bad_lines, *good_lines[3:]])),
        (2, "\n".join(good_lines)),
        (3, "\n".join(bad_lines)),
        *edge_case_rows(),
    ]

    scored_rows = score_quality(
        create_documents_df(spark, rows), fit_quality(*training)
    ).collect()

    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert (rows_by_id[1].n_lines, rows_by_id[1].bad_lines) == (9, [4, 5, 6])
    good_fraction = len("".join(good_lines)) / len("".join(good_lines + bad_lines))
    assert [
        rows_by_id[doc_id].score for doc_id in (1, 2, 3, 9000, 9001, 9002)
    ] == pytest.approx([good_fraction, 1, 0, 0, 0, 0], abs=0.1)
    assert len(scored_rows) == len(filter_rows_with_id(rows)) and all(
        0 <= row.score <= 1 for row in scored_rows
    )


def test_training_sample_size_is_bounded(training, monkeypatch):
    monkeypatch.setattr(
        quality, "fit_chain_model", lambda features, labels, lengths: len(features)
    )

    assert 40 < fit_quality(*training, most_lines=50) <= 50


def test_model_fit_without_labels_predicts_uniform_probabilities(spark, training):
    model = fit_quality(training[0], create_small_dataframe(spark, [], LABELS_SCHEMA))

    assert collect_sorted_rows(
        score_quality(create_documents_df(spark, [(1, "one\ntwo")]), model)
    ) == [(1, 0.5, 2, [])]
