"""Tests for the ML models: prediction coverage, performance on held-out data and target leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from starmart import plain_sql
from starmart.clock import CALENDAR_START
from starmart.learning import jobs
from starmart.learning.fitting import (
    feature_vector,
    with_ridge_prediction,
    with_logistic_probability,
)
from starmart.learning.jobs import DEFAULT_CUTOFF
from starmart.learning.segments import segment
from starmart.operators.frames import create_small_dataframe
from tests import marketplace
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    collect_sorted_rows,
    run_reference_sql,
    collect_sorted_values,
)

FIRST_FORECAST_DAY = date(2024, 6, 3)


@pytest.fixture(scope="module")
def large_extract(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(params=["rough", "empty", "without a past"])
def awkward_extract(request, spark, tmp_path) -> str:
    if request.param != "without a past":
        return request.getfixturevalue(f"{request.param}_extract")
    tables = marketplace.generate_clean_tables()
    recent_tables = {
        name: tables[name][-5:] for name in ("raw_orders", "raw_order_reviews")
    }
    return marketplace.write_extract(tables | recent_tables, tmp_path)


def select(extract: str, model: str, columns: str, clauses: str) -> list[tuple]:
    return (
        create_duckdb_connection(extract)
        .execute(
            f"SELECT {columns} FROM ({plain_sql.build_standalone_query(model)}) {clauses}"
        )
        .fetchall()
    )


def area_under_roc(
    predictions_pdf: pd.DataFrame, label_column: str, score_column: str
) -> float:
    labeled_pdf = predictions_pdf.dropna(subset=label_column)
    positive_ranks = labeled_pdf[score_column].rank()[
        labeled_pdf[label_column].astype(bool)
    ]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labeled_pdf) - len(positive_ranks)
    )


def get_purchases_by_customer(extract: str) -> tuple[dict[str, set], dict[str, set]]:
    """Return the products each customer first purchased before the cutoff, and those first purchased on or after it."""
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for customer, product, first_purchase_ts in run_reference_sql(
        extract, "first_purchases"
    ):
        (train_purchases if first_purchase_ts < DEFAULT_CUTOFF else holdout_purchases)[
            customer
        ].add(product)
    return train_purchases, holdout_purchases


def recommendations(spark, extract: str) -> dict[str, list]:
    recs_by_customer = defaultdict(list)
    for customer, *recommendation in collect_sorted_rows(
        jobs.recommend_products(spark, extract)
    ):
        recs_by_customer[customer].append(recommendation)
    return recs_by_customer


def test_late_delivery_model_meets_auc_threshold(spark, large_extract):
    predictions_pdf = jobs.predict_late_delivery(spark, large_extract).toPandas()

    assert area_under_roc(predictions_pdf, "was_late", "late_probability") >= 0.68


def test_review_classifier_meets_auc_threshold(spark, large_extract):
    predictions_pdf = jobs.classify_review_comments(spark, large_extract).toPandas()

    assert (
        area_under_roc(predictions_pdf, "is_negative", "negative_probability") >= 0.78
    )


def test_freight_model_beats_historical_mean_baseline(spark, large_extract):
    train_filter = (
        f"WHERE freight_value >= 0 AND order_purchase_ts < '{DEFAULT_CUTOFF}'"
    )
    ((train_mean,),) = select(
        large_extract, "int_order_items_enriched", "avg(freight_value)", train_filter
    )
    predictions_pdf = (
        jobs.predict_freight(spark, large_extract)
        .where("freight_value >= 0")
        .toPandas()
    )
    actual_freight = predictions_pdf.freight_value.astype(float)

    assert (actual_freight - predictions_pdf.predicted_freight).abs().mean() <= 0.75 * (
        actual_freight - train_mean
    ).abs().mean()


def test_demand_forecast_beats_category_daily_mean_baseline(spark, large_extract):
    mean_daily_units = Counter()
    for category, day, units in run_reference_sql(
        large_extract, "daily_category_units"
    ):
        if day < FIRST_FORECAST_DAY:
            mean_daily_units[category] += (
                units / (FIRST_FORECAST_DAY - CALENDAR_START).days
            )
    forecast_pdf = jobs.forecast_category_demand(spark, large_extract).toPandas()

    model_error, baseline_error = (
        forecast_pdf.actual_units - prediction
        for prediction in (
            forecast_pdf.forecast_units,
            forecast_pdf.category.map(mean_daily_units),
        )
    )
    assert np.linalg.norm(model_error) <= 0.85 * np.linalg.norm(baseline_error)


def test_recommendation_hit_rate_beats_bestseller_baseline(spark, large_extract):
    train_purchases, holdout_purchases = get_purchases_by_customer(large_extract)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    model_hits = baseline_hits = 0
    for customer, recs in recommendations(spark, large_extract).items():
        model_hits += not holdout_purchases[customer].isdisjoint(
            product for _, product, _ in recs
        )
        baseline_hits += not holdout_purchases[customer].isdisjoint(
            islice((p for p in bestsellers if p not in train_purchases[customer]), 10)
        )

    assert model_hits > baseline_hits


def test_segments_are_compact_and_numbered_by_spend(spark, large_extract):
    customers_pdf = jobs.segment_customers(spark, large_extract).toPandas()
    features = customers_pdf[["recency_days", "order_count", "lifetime_value"]].astype(
        float
    )
    log_features = np.log1p(features.clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(
        features.lifetime_value.groupby(customers_pdf.segment)
        .mean()
        .sort_values()
        .index
    ) == [1, 2, 3, 4, 5]
    assert (squared_distances.argmin(axis=1) + 1 == customers_pdf.segment).mean() >= 0.9
    assert (
        squared_distances[customers_pdf.index, customers_pdf.segment - 1].sum()
        <= 0.45 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_late_delivery_model_scores_every_holdout_order_with_unique_id(
    spark, awkward_extract
):
    predictions = jobs.predict_late_delivery(spark, awkward_extract).collect()
    holdout_filter = f"QUALIFY count(*) OVER (PARTITION BY order_id) = 1 AND order_purchase_ts >= '{DEFAULT_CUTOFF}'"

    assert_same_rows(
        [row[:-1] for row in predictions],
        select(awkward_extract, "stg_orders", "order_id, was_late", holdout_filter),
    )
    assert all(0 <= row.late_probability <= 1 for row in predictions)


def test_review_classifier_scores_every_holdout_comment(spark, awkward_extract):
    predictions = jobs.classify_review_comments(spark, awkward_extract).collect()
    holdout_filter = f"WHERE review_comment_message IS NOT NULL AND review_creation_ts >= '{DEFAULT_CUTOFF}'"
    expected = select(
        awkward_extract,
        "stg_order_reviews",
        "review_id, order_id, review_score <= 2",
        holdout_filter,
    )

    assert_same_rows([row[:-1] for row in predictions], expected)
    assert all(0 <= row.negative_probability <= 1 for row in predictions)


def test_freight_model_scores_every_holdout_order_item(spark, awkward_extract):
    predictions = jobs.predict_freight(spark, awkward_extract).collect()
    columns = "order_id, order_item_id, product_id, freight_value"
    holdout_filter = f"WHERE order_purchase_ts >= '{DEFAULT_CUTOFF}'"

    assert_same_rows(
        [row[:-1] for row in predictions],
        select(awkward_extract, "int_order_items_enriched", columns, holdout_filter),
    )
    assert all(0 <= row.predicted_freight < math.inf for row in predictions)


def test_demand_forecast_covers_full_horizon_for_every_category_with_history(
    spark, awkward_extract
):
    units_sold = {
        (category, day): units
        for category, day, units in run_reference_sql(
            awkward_extract, "daily_category_units"
        )
    }
    categories = {category for category, day in units_sold if day < FIRST_FORECAST_DAY}
    expected_keys = [
        (category, FIRST_FORECAST_DAY + timedelta(day_offset))
        for category in categories
        for day_offset in range(28)
    ]

    forecast = jobs.forecast_category_demand(spark, awkward_extract).collect()

    assert_same_rows(
        [row[:-1] for row in forecast],
        [(*key, units_sold.get(key, 0)) for key in expected_keys],
    )
    assert all(0 <= row.forecast_units < math.inf for row in forecast)


def test_recommends_up_to_ten_unpurchased_products_per_buyer(spark, awkward_extract):
    train_purchases, _ = get_purchases_by_customer(awkward_extract)
    catalogue = set().union(*train_purchases.values())

    recs_by_customer = recommendations(spark, awkward_extract)

    for customer in train_purchases.keys() | recs_by_customer.keys():
        candidates = catalogue - train_purchases[customer]
        ranks, products, scores = (
            [row[index] for row in recs_by_customer[customer]] for index in range(3)
        )
        assert train_purchases[customer] and ranks == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len(candidates.intersection(products)) == len(products)
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )


@pytest.mark.parametrize(
    "examples",
    [
        pytest.param([(True, 1.0)], id="one row"),
        pytest.param([(True, None), (False, None)], id="nothing known"),
        pytest.param([(True, 2.0), (False, 2.0), (False, 2.0)], id="nothing varies"),
        pytest.param([(True, 5.0), (False, 1.0)], id="two rows"),
        pytest.param([(x > 50, x * 1e9) for x in range(100)], id="perfectly separated"),
    ],
)
def test_linear_models_handle_degenerate_training_data(spark, examples):
    features = feature_vector(["x", "2 * x", "0"])
    train_df = create_small_dataframe(
        spark, examples, "label boolean, x double"
    ).withColumn("features", features)
    scoring_df = create_small_dataframe(
        spark, [(None,), (-1e12,), (3.0,), (1e12,)], "x double"
    ).withColumn("features", features)

    assert all(
        0 <= value <= 1
        for value in collect_sorted_values(
            with_logistic_probability(train_df, scoring_df, "answer"), "answer"
        )
    )
    assert all(
        map(
            math.isfinite,
            collect_sorted_values(
                with_ridge_prediction(train_df, scoring_df, "answer"), "answer"
            ),
        )
    )


@pytest.mark.parametrize(
    ("spends", "segments"),
    [([], []), ([-5, 0, 0], [1, 1, 1]), ([90, 5, 90, 5], [2, 1, 2, 1])],
)
def test_identical_customers_share_segment_and_segment_ids_are_consecutive(
    spark, spends, segments
):
    customers = [
        (f"u{index}", 3, 1, Decimal(spend)) for index, spend in enumerate(spends)
    ]
    schema = "customer_unique_id string, recency_days int, order_count bigint, lifetime_value decimal(22,2)"

    assert [
        row[-1]
        for row in collect_sorted_rows(
            segment(create_small_dataframe(spark, customers, schema))
        )
    ] == segments


@pytest.mark.parametrize(
    ("job", "key", "table", "changes"),
    [
        (
            jobs.predict_late_delivery,
            ["order_id"],
            "raw_orders",
            {"order_status": "canceled"}
            | dict.fromkeys(
                ["order_delivered_carrier_date", "order_delivered_customer_date"],
                DEFAULT_CUTOFF,
            ),
        ),
        (
            jobs.predict_freight,
            ["order_id", "order_item_id"],
            "raw_order_items",
            {"freight_value": Decimal(999)},
        ),
        (
            jobs.classify_review_comments,
            ["review_id"],
            "raw_order_reviews",
            {"review_score": "1"},
        ),
        (
            jobs.forecast_category_demand,
            ["category", "calendar_date"],
            "raw_order_items",
            {"product_id": "p0"},
        ),
        (
            jobs.recommend_products,
            ["customer_unique_id", "product_id"],
            "raw_order_items",
            {"product_id": "p0"},
        ),
    ],
)
def test_future_outcomes_do_not_leak_into_predictions(
    spark, clean_extract, tmp_path, job, key, table, changes
):
    tables = marketplace.generate_clean_tables()
    latest_order_ids = {order["order_id"] for order in tables["raw_orders"][-8:]}
    tables[table] = [
        row | changes if row["order_id"] in latest_order_ids else row
        for row in tables[table]
    ]

    before_df, after_df = (
        job(spark, extract)
        for extract in (clean_extract, marketplace.write_extract(tables, tmp_path))
    )

    assert_same_rows(
        collect_sorted_rows(before_df, *key, before_df.columns[-1]),
        collect_sorted_rows(after_df, *key, after_df.columns[-1]),
    )
