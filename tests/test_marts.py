from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

from starmart.clock import DEFAULT_AS_OF
from starmart.functions.keys import NULL_KEY_PART
from starmart.models import marts
from starmart.models.star import LANDING_TABLES, Star
from tests.support import (
    assert_same_rows,
    create_feed_df,
    collect_sorted_rows,
    run_reference_sql,
    collect_sorted_values,
)

ORDER = {
    "order_id": "o1",
    "customer_id": "c1",
    "order_purchase_timestamp": datetime(2024, 1, 31, 23, 59),
}
MEASURES = (
    "item_count",
    "merchandise_value",
    "freight_value",
    "order_value",
    "payment_value",
    "payment_count",
)


def build_star(spark, **tables: list[dict]) -> Star:
    def read_table(name):
        return (
            create_feed_df(spark, LANDING_TABLES[name], *tables.get(name, ()))
            if name in LANDING_TABLES
            else None
        )

    return Star(spark, DEFAULT_AS_OF.date(), read_table)


def line(price, freight=None, **columns) -> dict:
    amounts = {"price": Decimal(price), "freight_value": freight and Decimal(freight)}
    return {"order_id": "o1", "product_id": "p1"} | amounts | columns


def md5_key(text: str) -> str:
    return md5(text.encode()).hexdigest()


def test_dim_date_matches_reference_sql(spark, empty_extract):
    days = collect_sorted_rows(marts.dim_date(spark, DEFAULT_AS_OF.date()))

    assert days[0] == (
        20230101,
        date(2023, 1, 1),
        2023,
        1,
        1,
        "January  ",
        1,
        0,
        "Sunday   ",
        True,
        52,
    )
    assert_same_rows(days, run_reference_sql(empty_extract, "dim_date"))


def test_dim_date_has_exclusive_end_one_year_from_today(spark):
    days = collect_sorted_values(
        marts.dim_date(spark, date(2024, 2, 29)), "calendar_date"
    )

    assert (len(days), days[-1]) == (789, date(2025, 2, 27))
    assert marts.dim_date(spark, date(2020, 1, 1)).isEmpty()


def test_item_payment_and_review_joins_do_not_fan_out(spark):
    star = build_star(
        spark,
        raw_orders=[ORDER],
        raw_order_items=[line(10, 1), line(10, 1)],
        raw_order_payments=[
            {"order_id": "o1", "payment_value": Decimal(amount)} for amount in (12, 10)
        ],
        raw_order_reviews=[{"order_id": "o1", "review_score": score} for score in "45"],
    )

    assert collect_sorted_rows(star["fact_orders"], *MEASURES, "avg_review_score") == [
        (2, 20, 2, 22, 22, 2, 4.5)
    ]


def test_order_without_related_rows_has_zero_totals_and_null_score(spark):
    fact = build_star(spark, raw_orders=[ORDER])["fact_orders"]

    assert collect_sorted_rows(fact, *MEASURES, "avg_review_score") == [
        (0, 0, 0, 0, 0, 0, None)
    ]
    assert collect_sorted_rows(
        fact, "order_key", "customer_key", "order_purchase_date_key"
    ) == [(md5_key("o1"), None, 20240131)]


def test_item_with_null_freight_adds_to_merchandise_but_not_order_value(spark):
    star = build_star(spark, raw_orders=[ORDER], raw_order_items=[line(10, 2), line(5)])

    assert collect_sorted_rows(star["fact_orders"], *MEASURES[:4]) == [(2, 15, 2, 12)]


def test_duplicate_order_duplicates_items_in_both_fact_tables(spark):
    star = build_star(spark, raw_orders=[ORDER, ORDER], raw_order_items=[line(10, 2)])

    assert collect_sorted_rows(star["fact_orders"], "item_count", "order_value") == [
        (2, 24),
        (2, 24),
    ]
    assert collect_sorted_values(star["fact_order_items"], "item_total_value") == [
        12,
        12,
    ]


def test_drops_orphan_items_but_keeps_orphan_payments_and_reviews(spark):
    star = build_star(
        spark,
        raw_order_items=[line(10)],
        raw_order_payments=[{"order_id": "o1", "payment_value": Decimal(1)}],
        raw_order_reviews=[{"order_id": "o1", "review_score": "3"}],
    )

    assert star["fact_order_items"].isEmpty()
    for fact in ("fact_payments", "fact_reviews"):
        assert collect_sorted_rows(
            star[fact], "order_id", "customer_key", "order_purchase_date_key"
        ) == [("o1", None, None)]


def test_item_key_hashes_staged_item_id_and_dimension_keys_are_looked_up(spark):
    star = build_star(
        spark,
        raw_orders=[ORDER],
        raw_order_items=[line(1, order_item_id="02", seller_id="unlisted"), line(1)],
        raw_products=[{"product_id": "p1"}],
    )

    assert collect_sorted_rows(
        star["fact_order_items"],
        "order_item_id",
        "order_item_key",
        "product_key",
        "seller_key",
    ) == [
        (None, md5_key(f"o1-{NULL_KEY_PART}"), md5_key("p1"), None),
        (2, md5_key("o1-2"), md5_key("p1"), None),
    ]


def test_non_null_message_counts_as_comment_and_response_time_can_be_negative(spark):
    review = {
        "order_id": "o1",
        "review_score": "3",
        "review_creation_date": datetime(2024, 3, 10),
    }
    reviews = [
        review
        | {
            "review_comment_message": "",
            "review_answer_timestamp": datetime(2024, 3, 10, 4, 30),
        },
        review
        | {
            "review_comment_title": "only a title",
            "review_answer_timestamp": datetime(2024, 3, 9, 23),
        },
    ]
    fact = build_star(spark, raw_order_reviews=reviews)["fact_reviews"]

    assert collect_sorted_rows(fact, "has_comment", "response_time_hours") == [
        (False, -1.0),
        (True, 4.5),
    ]
