from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from starmart.models import staging
from starmart.sources.feeds import (
    CATEGORY_TRANSLATIONS,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from tests.support import (
    create_feed_df,
    collect_sorted_rows,
    settings,
    collect_sorted_values,
)

ORDER_ITEM = {"order_id": "o1", "product_id": "p1", "price": Decimal(1)}


def test_city_names_are_capitalized_after_any_non_alphanumeric_character(spark):
    cities = {
        "VRUN-ÉTRA": "Vrun-Étra",
        " plesku d'almir ": "Plesku D'Almir",
        "7o tinra": "7o Tinra",
        "two  spaces - apart": "Two  Spaces - Apart",
        "\ttabbed\t": "\tTabbed\t",
        "sun😀ny $1\\town": "Sun😀Ny $1\\Town",
        "": "",
    }
    sellers = create_feed_df(
        spark, SELLERS, *({"seller_id": city, "seller_city": city} for city in cities)
    )

    assert (
        dict(
            collect_sorted_rows(
                staging.stg_sellers(sellers), "seller_id", "seller_city"
            )
        )
        == cities
    )


def test_addresses_are_trimmed_and_preserve_leading_zeros_and_nulls(spark):
    sellers = create_feed_df(
        spark,
        SELLERS,
        {"seller_id": "s1", "seller_zip_code_prefix": " 01234 ", "seller_state": " aa"},
        {"seller_id": "s2"},
        {"seller_city": "without an id"},
    )

    assert collect_sorted_rows(staging.stg_sellers(sellers)) == [
        ("s1", "01234", None, "AA"),
        ("s2", None, None, None),
    ]


def test_product_category_translation_requires_exact_match(spark):
    products = create_feed_df(
        spark,
        PRODUCTS,
        {
            "product_id": "p1",
            "product_category_name": "livros",
            "product_weight_g": Decimal(0),
        },
        {
            "product_id": "p2",
            "product_category_name": "livros ",
            "product_weight_g": Decimal(-1),
        },
        {"product_id": "p3"},
    )
    translations = create_feed_df(
        spark,
        CATEGORY_TRANSLATIONS,
        {"product_category_name": "livros", "product_category_name_english": "books"},
        {"product_category_name_english": "nameless"},
    )

    assert [
        row[:4]
        for row in collect_sorted_rows(staging.stg_products(products, translations))
    ] == [
        ("p1", "livros", "books", None),
        ("p2", "livros ", "unknown", -1),
        ("p3", "unknown", "unknown", None),
    ]


@pytest.mark.parametrize(
    ("bought", "hours", "days"),
    [
        (datetime(2024, 1, 1, 23), 2, 0),
        (datetime(2024, 1, 1, 23), -36, -1),
        pytest.param(
            datetime(2024, 3, 10, 2, 30),
            24,
            1,
            id="bought in the hour that the session's zone skips",
        ),
    ],
)
def test_delivery_days_are_24_hour_periods_truncated_toward_zero(
    spark, bought, hours, days
):
    timestamps = {
        "order_purchase_timestamp": bought,
        "order_delivered_customer_date": bought + timedelta(hours=hours),
    }
    orders = create_feed_df(
        spark, ORDERS, {"order_id": "o1", "customer_id": "c1"} | timestamps
    )

    assert collect_sorted_values(staging.stg_orders(orders), "delivery_days") == [days]


def test_order_is_late_only_if_delivered_strictly_after_estimate(spark):
    base_order = {
        "customer_id": "c1",
        "order_estimated_delivery_date": datetime(2024, 1, 9),
    }
    orders = create_feed_df(
        spark,
        ORDERS,
        base_order
        | {"order_id": "exact", "order_delivered_customer_date": datetime(2024, 1, 9)},
        base_order
        | {
            "order_id": "late",
            "order_delivered_customer_date": datetime(2024, 1, 9, 0, 0, 1),
        },
        base_order | {"order_id": "never"},
    )

    was_late_by_order = dict(
        collect_sorted_rows(staging.stg_orders(orders), "order_id", "was_late")
    )
    assert was_late_by_order == {"exact": False, "late": True, "never": None}


def test_prices_are_validated_before_rounding(spark):
    prices = (Decimal("1.005"), Decimal(0), Decimal("-0.004"), None)
    base_item = ORDER_ITEM | {"freight_value": Decimal("-2.345")}
    order_items = create_feed_df(
        spark, ORDER_ITEMS, *(base_item | {"price": price} for price in prices)
    )

    assert collect_sorted_rows(
        staging.stg_order_items(order_items), "price", "freight_value"
    ) == [
        (Decimal("0.00"), Decimal("-2.35")),
        (Decimal("1.01"), Decimal("-2.35")),
    ]


def test_review_scores_are_parsed_as_integers_from_one_to_five(spark):
    scores = ("05", " 4", "1", "0", "6", "-1", None)
    reviews = create_feed_df(
        spark,
        ORDER_REVIEWS,
        *({"order_id": "o1", "review_score": score} for score in scores)
    )

    assert collect_sorted_values(
        staging.stg_order_reviews(reviews), "review_score"
    ) == [1, 4, 5]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("column", "value"), [("order_item_id", "4.0"), ("price", Decimal(10**10))]
)
def test_invalid_cast_raises_regardless_of_ansi_mode(spark, ansi, column, value):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        SparkRuntimeException, match=column
    ):
        staging.stg_order_items(
            create_feed_df(spark, ORDER_ITEMS, ORDER_ITEM | {column: value})
        ).collect()
