import math
import random
from collections import Counter

import pytest

from starmart.llm import ngram_scores
from starmart.llm.ngram_scores import count_ngrams, score_documents
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    filter_rows_with_id,
    edge_case_rows,
    random_text,
)
from tests.support import assert_same_rows


def ngrams_of(text: str, order: int) -> Counter:
    """Count n-grams up to ``order``. The total word count is stored under the empty n-gram."""
    words = text.lower().encode().split()
    ngrams = (
        tuple(words[start : start + n])
        for n in range(1, order + 1)
        for start in range(len(words) - n + 1)
    )
    return Counter(ngrams) + Counter({(): len(words)})


def reference_score(
    doc_id: int, text: str, corpus_counts: Counter, excluded_counts: Counter, order: int
) -> tuple:
    words = text.lower().encode().split()
    n_backoffs = 0
    n_unknown = 0
    log_score = 0.0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(0, end - order) : end])
        while len(ngram) > 1 and corpus_counts[ngram] == excluded_counts[ngram]:
            ngram = ngram[1:]
            n_backoffs = n_backoffs + 1
            log_score = log_score + math.log10(0.4)
        n_unknown += corpus_counts[ngram] == excluded_counts[ngram]
        log_score += math.log10(
            max(corpus_counts[ngram] - excluded_counts[ngram], 1)
            / max(corpus_counts[ngram[:-1]] - excluded_counts[ngram[:-1]], 1)
        )
    return (
        doc_id,
        len(words),
        n_backoffs,
        n_unknown,
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


@pytest.fixture
def rows(monkeypatch):
    monkeypatch.setattr(ngram_scores, "NGRAMS_PER_PARTITION", 3000)
    rng = random.Random(14)
    texts = [
        replace_random_words(
            rng, random_text(rng, rng.choice([1, 2, 3, 80])), rng.randint(0, 2)
        )
        for _ in range(100)
    ]
    return [*enumerate([*texts, texts[-1].upper(), "ka lo " * 5000]), *edge_case_rows()]


def test_scores_documents_with_leave_one_out_counts(spark, rows):
    doc_ngram_counts = [
        (doc_id, text, ngrams_of(text, 3)) for doc_id, text in filter_rows_with_id(rows)
    ]
    corpus_counts = sum((ngrams for *_, ngrams in doc_ngram_counts), Counter())

    scored_rows = score_documents(create_documents_df(spark, rows)).collect()

    assert_same_rows(
        scored_rows,
        [
            reference_score(doc_id, text, corpus_counts, ngrams, 3)
            for doc_id, text, ngrams in doc_ngram_counts
        ],
    )


@pytest.mark.parametrize("counted", [60, 0])
def test_scores_documents_against_reference_corpus(spark, rows, counted):
    corpus_counts = sum((ngrams_of(text, 2) for _, text in rows[:counted]), Counter())

    scored_rows = score_documents(
        create_documents_df(spark, rows),
        count_ngrams(create_documents_df(spark, rows[:counted]), order=2),
    ).collect()

    assert_same_rows(
        scored_rows,
        [
            reference_score(*row, corpus_counts, Counter(), 2)
            for row in filter_rows_with_id(rows)
        ],
    )
