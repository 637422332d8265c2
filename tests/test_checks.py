from datetime import timedelta

from pyspark.sql import functions as F

from starmart.clock import DEFAULT_AS_OF
from starmart.operators.frames import create_small_dataframe
from starmart.quality.checks import (
    Check,
    accepted_values,
    not_null,
    row_count_min,
    run_checks,
    unique,
)
from starmart.quality.freshness import FreshnessLimits, check_freshness
from tests.support import collect_sorted_rows

RESULT_COLUMNS = ("position", "check_name", "passed", "failed_rows", "details")


def keys(spark, *values):
    return create_small_dataframe(spark, [(value,) for value in values], "id string")


def make_loaded_at_df(spark, *ages):
    return create_small_dataframe(
        spark, [(DEFAULT_AS_OF - age,) for age in ages], "_loaded_at timestamp_ntz"
    )


def test_runs_all_checks_and_sums_failed_rows(spark):
    checks = [
        not_null("id"),
        unique("id"),
        accepted_values("id", ["it's", "b"]),
        row_count_min(7),
        row_count_min(5),
    ]

    results_df = run_checks(keys(spark, "a", "a", "a", None, None), checks)

    assert collect_sorted_rows(results_df, *RESULT_COLUMNS) == [
        (1, "not_null:id", False, 2, "2 null values in id"),
        (2, "unique:id", False, 3, "3 duplicate rows on ['id']"),
        (3, "accepted_values:id", False, 3, "3 rows with id outside ['b', \"it's\"]"),
        (4, "row_count_min", False, 2, "5 rows loaded, expected >= 7"),
        (5, "row_count_min", True, 0, "5 rows loaded, expected >= 5"),
    ]
    assert set(
        collect_sorted_rows(results_df, "row_count", "gate_passed", "rows_rejected")
    ) == {(5, False, 10)}


def test_missing_column_fails_checks_instead_of_raising(spark):
    results_df = run_checks(
        keys(spark, "a", "b"), [not_null("line"), unique("id", "line")]
    )

    assert collect_sorted_rows(results_df, *RESULT_COLUMNS) == [
        (1, "not_null:line", False, 2, "column line missing"),
        (2, "unique:['id', 'line']", False, 2, "missing columns ['line']"),
    ]
    assert collect_sorted_rows(
        run_checks(keys(spark), [not_null("line")]), "passed", "failed_rows"
    ) == [(False, 0)]


def test_custom_aggregate_check_counts_failures_and_passes_on_null(spark):
    length_check = Check("short_ids", F.sum(F.when(F.length("id") > 1, 1)))

    assert collect_sorted_rows(
        run_checks(keys(spark, "a", "bb"), [length_check]), "details"
    ) == [("1 of 2 rows failed",)]
    assert collect_sorted_rows(
        run_checks(keys(spark), [length_check]), "gate_passed"
    ) == [(True,)]


def test_table_is_stale_only_when_age_exceeds_limit(spark):
    hour = timedelta(hours=1)
    second = timedelta(seconds=1)
    tables = {
        "ahead": make_loaded_at_df(spark, -hour),
        "at warning": make_loaded_at_df(spark, 26 * hour, 99 * hour),
        "past warning": make_loaded_at_df(spark, 26 * hour + second),
        "at error": make_loaded_at_df(spark, 50 * hour),
        "past error": make_loaded_at_df(spark, 50 * hour + second),
        "empty": make_loaded_at_df(spark),
    }

    statuses = dict(
        collect_sorted_rows(
            check_freshness(tables, DEFAULT_AS_OF), "table_name", "status"
        )
    )

    assert [statuses[name] for name in tables] == [
        "pass",
        "pass",
        "warn",
        "warn",
        "error",
        "error",
    ]


def test_per_table_freshness_limits_apply_and_warning_does_not_block_build(spark):
    tables = {
        "weekly": make_loaded_at_df(spark, timedelta(days=8)),
        "daily": make_loaded_at_df(spark, timedelta(minutes=30)),
    }

    report_df = check_freshness(
        tables, DEFAULT_AS_OF, {"weekly": FreshnessLimits(7 * 24, float("inf"))}
    )

    assert collect_sorted_rows(
        report_df, "table_name", "age_hours", "status", "blocks_build"
    ) == [
        ("daily", 0.5, "pass", False),
        ("weekly", 192.0, "warn", False),
    ]
