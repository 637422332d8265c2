"""Tests for the Bloom filter that prunes non-matching rows before a shuffle join."""

import pytest

from starmart.llm import narrowing
from starmart.llm.narrowing import apply_bloom_filter
from tests.support import collect_sorted_values


@pytest.fixture
def docs(spark):
    return spark.range(-10_000, 10_000).selectExpr(
        "id AS doc_id", "id % 7 AS version", "'x' AS word", "0 AS bits"
    )


@pytest.mark.parametrize("keys", [["doc_id"], ["doc_id", "version"]])
def test_no_false_negatives_and_low_false_positive_rate(docs, keys):
    keys_df = docs.filter("doc_id % 10 = 0").selectExpr(
        "int(doc_id) AS doc_id", "version"
    )

    result_df = apply_bloom_filter(docs, keys_df, keys)

    retained_ids = collect_sorted_values(result_df, "doc_id")
    assert result_df.columns == docs.columns
    assert (
        set(range(-10_000, 10_000, 10)) <= set(retained_ids)
        and len(retained_ids) < 2_000 + 0.05 * 18_000
    )


def test_empty_key_set_returns_no_rows(docs):
    assert apply_bloom_filter(docs, docs.limit(0), ["doc_id"]).isEmpty()


@pytest.mark.parametrize("most_words", [100, 10])
def test_no_false_negatives_when_keys_exceed_filter_capacity(
    docs, monkeypatch, most_words
):
    monkeypatch.setattr(narrowing, "MOST_WORDS", most_words)
    matching_df = docs.filter("doc_id % 10 = 0")

    assert matching_df.exceptAll(
        apply_bloom_filter(docs, matching_df, ["doc_id"])
    ).isEmpty()
