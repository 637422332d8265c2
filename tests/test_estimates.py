"""Tests comparing approximate aggregations and order sampling with exact results."""

import math
from bisect import bisect_left, bisect_right

from starmart.ingest.jobs import sample_orders_with_children
from starmart.models.star import Star
from starmart.quality.jobs import approx_feed_profile
from starmart.quality.profile import find_frequent_values, profile_columns
from starmart.reports.jobs import approx_delivery_percentiles, approx_distinct_buyers
from starmart.sources.extracts import read_table
from tests import marketplace
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    collect_sorted_rows,
    run_reference_sql,
    collect_sorted_values,
)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(3, 0.05 * exact) and (estimate == 0) == (
        exact == 0
    )


def test_profile_has_exact_counts_and_distinct_estimates_within_tolerance(
    spark, extract
):
    connection = create_duckdb_connection(extract)
    profile = approx_feed_profile(spark, extract).collect()

    assert len(profile) == 52
    for table, column, *counts, estimate in profile:
        query = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM raw_{table}"
        ((*exact_counts, exact_distinct),) = connection.execute(query).fetchall()
        assert counts == exact_counts and is_close(
            estimate, exact_distinct
        ), f"{table}.{column}"


def test_sketches_stay_accurate_at_high_cardinality(spark):
    skewed_df = spark.range(0, 600_000, numPartitions=7).selectExpr(
        "CASE WHEN id >= 594000 THEN 'late' WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END AS key"
    )

    assert is_close(
        *collect_sorted_values(profile_columns({"rows": skewed_df}), "approx_distinct"),
        396_002,
    )
    assert collect_sorted_rows(
        find_frequent_values(skewed_df, "key"), "key_value", "approx_rows"
    ) == [("hot", 198_000), ("late", 6_000)]


def test_distinct_buyer_estimates_are_within_tolerance_for_groups_and_totals(
    spark, extract
):
    exact_counts = {
        (month, state): counts
        for month, state, *counts in run_reference_sql(extract, "exact_distinct_buyers")
    }
    approx_rows = approx_distinct_buyers(spark, extract).collect()

    assert len(approx_rows) == len(exact_counts)
    for month, state, row_count, estimate in approx_rows:
        assert row_count == exact_counts[month, state][0] and is_close(
            estimate, exact_counts[month, state][1]
        )


def test_delivery_percentiles_are_observed_values_within_rank_tolerance(spark, extract):
    hours_by_state = dict(run_reference_sql(extract, "delivery_hours_by_state"))
    percentile_rows = approx_delivery_percentiles(spark, extract).collect()

    assert len(percentile_rows) == len(hours_by_state)
    for state, count, *estimates in percentile_rows:
        assert count == len(hours_by_state[state]) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(hours_by_state[state], estimate - 1e-9) + 1
            max_rank = bisect_right(hours_by_state[state], estimate + 1e-9)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_sample_contains_exactly_the_rows_related_to_sampled_orders(
    spark, rough_extract, tmp_path
):
    source_tables = marketplace.generate_dirty_tables()

    def get_related_rows(order_ids: set[str]) -> marketplace.Tables:
        order_tables = (
            "raw_orders",
            "raw_order_items",
            "raw_order_payments",
            "raw_order_reviews",
        )
        rows = {
            name: [row for row in source_tables[name] if row["order_id"] in order_ids]
            for name in order_tables
        }
        for entity, child_table in (
            ("customer", "raw_orders"),
            ("product", "raw_order_items"),
            ("seller", "raw_order_items"),
        ):
            referenced_ids = {row[f"{entity}_id"] for row in rows[child_table]} - {None}
            rows[f"raw_{entity}s"] = [
                row
                for row in source_tables[f"raw_{entity}s"]
                if row[f"{entity}_id"] in referenced_ids
            ]
        return rows

    report = sample_orders_with_children(
        spark, rough_extract, 0.5, str(tmp_path)
    ).collect()

    assert report
    for order_id, *counts in report:
        assert counts == [len(rows) for rows in get_related_rows({order_id}).values()]
    for name, rows in get_related_rows({row.order_id for row in report}).items():
        assert_same_rows(
            read_table(spark, str(tmp_path), name).collect(),
            [list(row.values()) for row in rows],
        )


def test_fact_table_built_from_sample_matches_full_table_for_sampled_orders(
    spark, rough_extract, tmp_path
):
    sampled_ids = collect_sorted_values(
        sample_orders_with_children(spark, rough_extract, 0.3, str(tmp_path)),
        "order_id",
    )
    full_fact_rows = run_reference_sql(rough_extract, "fact_order_items")

    sample_fact_rows = Star.open(spark, str(tmp_path))["fact_order_items"].collect()

    assert sample_fact_rows
    assert_same_rows(
        sample_fact_rows,
        [
            (key, order_id, *rest)
            for key, order_id, *rest in full_fact_rows
            if order_id in sampled_ids
        ],
    )


def test_default_sample_is_about_ten_percent_and_subset_of_larger_sample(
    spark, sample_extract
):
    order_count = (
        read_table(spark, sample_extract, "raw_orders")
        .select("order_id")
        .dropna()
        .distinct()
        .count()
    )

    default_sample_ids = collect_sorted_values(
        sample_orders_with_children(spark, sample_extract), "order_id"
    )
    larger_sample_ids = collect_sorted_values(
        sample_orders_with_children(spark, sample_extract, 0.2), "order_id"
    )

    assert abs(len(default_sample_ids) - order_count / 10) <= 1.5 * math.sqrt(
        order_count
    )
    assert set(default_sample_ids) < set(larger_sample_ids)
