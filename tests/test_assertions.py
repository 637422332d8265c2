import pytest

from starmart.operators.frames import create_small_dataframe
from starmart.quality import jobs
from starmart.quality.assertions import (
    AcceptedRange,
    AcceptedValues,
    AssertionsFailed,
    NoRowsFrom,
    NoRowsWhere,
    NotNull,
    Relationship,
    Unique,
    count_failures,
)
from tests.support import collect_sorted_rows

EXPECTED_FAILURES = {
    NotNull("children", "parent_id"): 2,
    Unique("children", "parent_id"): 2,
    Unique("parents", "id"): 1,
    Unique("children", "score"): 0,
    Relationship("children", "parent_id", "parents", "id"): 3,
    Relationship("parents", "id", "children", "parent_id"): 1,
    Relationship("parents", "id", "parents"): 0,
    Relationship("parents", "id", "nothing"): 3,
    Relationship("children", "score", "digits", "id"): 2,
    AcceptedValues("children", "parent_id", ("a",)): 2,
    AcceptedRange("children", "score", 1, 5): 2,
    AcceptedRange("children", "score", 1, 5, inclusive=False): 4,
    AcceptedRange("children", "score", maximum=5): 1,
    NoRowsWhere("children", "score", "even_scores", "score % 2 = 1"): 3,
    NoRowsFrom(
        "parents",
        "id",
        "childless",
        lambda models: models["parents"].filter("id = 'z'"),
    ): 1,
    NotNull("nothing", "id"): 0,
}


@pytest.fixture(scope="module")
def models(spark):
    child_rows = [
        ("a", 0),
        ("a", 1),
        ("a", 2),
        (None, 3),
        (None, 4),
        ("b", 5),
        ("b", 6),
        ("A", None),
    ]
    return {
        "children": create_small_dataframe(
            spark, child_rows, "parent_id string, score int"
        ),
        "parents": create_small_dataframe(
            spark, [("a",), ("a",), ("z",), (None,)], "id string"
        ),
        "digits": spark.range(5),
        "nothing": create_small_dataframe(spark, [], "id string"),
    }


@pytest.mark.parametrize(
    "assertion", EXPECTED_FAILURES, ids=lambda assertion: assertion.test
)
def test_failure_count_matches_violation_rows(models, assertion):
    assert assertion.violations(models).count() == EXPECTED_FAILURES[assertion]
    assert collect_sorted_rows(count_failures(models, [assertion])) == [
        (0, EXPECTED_FAILURES[assertion])
    ]


def test_failure_counts_are_unchanged_with_shared_scans(models):
    assert collect_sorted_rows(count_failures(models, list(EXPECTED_FAILURES))) == list(
        enumerate(EXPECTED_FAILURES.values())
    )


@pytest.mark.parametrize(
    "job", [jobs.staging_assertion_results, jobs.mart_assertion_results]
)
def test_raise_on_failure_raises_only_when_assertions_fail(
    spark, clean_extract, rough_extract, job
):
    job(spark, clean_extract, raise_on_failure=True)

    with pytest.raises(AssertionsFailed, match=r"unique on \w+_orders.order_id"):
        job(spark, rough_extract, raise_on_failure=True)
