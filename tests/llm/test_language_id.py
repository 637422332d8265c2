import random

import pytest

from starmart.llm.language_id import fit_languages, identify_languages
from starmart.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    create_documents_df,
    filter_rows_with_id,
    edge_case_rows,
    random_text,
)
from tests.support import collect_sorted_rows

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi tu ren".split(),
    "bb": "sch ung ei ren ö".split(),
    "cc": "да ни го ры".split(),
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    rows = [
        (language, random_text(rng, 200, syllables))
        for language, syllables in SYLLABLES.items()
        for _ in range(5)
    ]
    return fit_languages(
        create_small_dataframe(
            spark,
            [*rows, (None, "zz"), ("dd", None), ("ee", "123 ?"), ("ff", "")],
            LABELLED_SCHEMA,
        )
    )


def test_estimates_language_proportions_and_ignores_single_foreign_word(spark, model):
    rng = random.Random(10)
    mixtures = [
        {"aa": 300},
        {"bb": 210, "aa": 90},
        {"cc": 150, "bb": 90, "aa": 60},
        {"bb": 299, "cc": 1},
    ]
    texts = [
        " ".join(
            random_text(rng, n_words, SYLLABLES[lang]).upper()
            for lang, n_words in mixture.items()
        )
        for mixture in mixtures
    ]

    predictions = sorted(
        identify_languages(
            create_documents_df(spark, list(enumerate(texts))), model
        ).collect()
    )

    assert model.languages == list(SYLLABLES)
    for row, mixture in zip(predictions, mixtures):
        assert row.proportions == pytest.approx(
            {lang: n_words / 300 for lang, n_words in mixture.items() if n_words > 1},
            abs=0.04,
        )
        assert (row.lang_pred, row.score) == (
            next(iter(mixture)),
            max(row.proportions.values()),
        )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [(1, "12 + 3 😀 ́"), (2, "語"), *edge_case_rows()]

    predictions = identify_languages(create_documents_df(spark, rows), model).collect()

    assert len(predictions) == len(filter_rows_with_id(rows)) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred not in SYLLABLES} == {
        1,
        9000,
        9001,
        9002,
    }
    assert {
        (row.lang_pred, row.score) for row in predictions if not row.proportions
    } == {("und", 0)}


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [([], ("und", 0)), ([("zz", "ka"), ("yy", "ka")], ("yy", 1))],
)
def test_empty_model_predicts_undetermined_and_ties_break_alphabetically(
    spark, labelled, expected
):
    model = fit_languages(create_small_dataframe(spark, labelled, LABELLED_SCHEMA))

    assert collect_sorted_rows(
        identify_languages(create_documents_df(spark, [(1, "ka")]), model),
        "lang_pred",
        "score",
    ) == [expected]
