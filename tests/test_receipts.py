"""Test payment allocation across sellers against hand-calculated results."""

from decimal import Decimal

from starmart.operators.frames import create_small_dataframe
from starmart.reports.receipts import allocate_seller_shares
from tests.support import collect_sorted_rows, settings

MAX_AMOUNT = "9999999999.99"

# Order ID -> (payment value, items as (seller, price, freight), expected share per seller).
CASES = {
    "remainders": (
        "1.00",
        [("a", "1", None), ("b", "1", "1")],
        {"a": "0.33", "b": "0.67"},
    ),
    "ties": (
        "0.02",
        [(None, "5", "0"), ("a", "5", "0"), ("B", "5", "0")],
        {"B": "0.01", "a": "0.01", None: "0"},
    ),
    "nothing billed": (
        "0.05",
        [("a", "0", "0"), ("b", "1", "-3")],
        {"a": "0.03", "b": "0.02"},
    ),
    "one bills nothing": (
        "7.00",
        [("a", "1", "-3"), ("b", "2", "0")],
        {"a": "0", "b": "7.00"},
    ),
    "repeated line": (
        "9.00",
        [("a", "1", "0"), ("a", "1", "0"), ("b", "1", "0")],
        {"a": "6.00", "b": "3.00"},
    ),
    "largest amounts": (
        MAX_AMOUNT,
        [("a", MAX_AMOUNT, MAX_AMOUNT), ("b", MAX_AMOUNT, MAX_AMOUNT)],
        {"a": "5000000000", "b": "4999999999.99"},
    ),
    "no lines": ("4.00", [], {None: "4.00"}),
    "unpaid": (None, [("a", "1", "0")], {}),
}


def cast_to_decimal(df, *columns):
    return df.withColumns(
        {column: df[column].cast("decimal(12,2)") for column in columns}
    )


def test_allocates_seller_shares_to_the_cent(spark):
    payment_rows = [
        (order, None, value) for order, (value, _, _) in CASES.items() if value
    ]
    item_rows = [
        (order, *item)
        for order, (_, order_items, _) in CASES.items()
        for item in order_items
    ]
    payments = create_small_dataframe(
        spark,
        payment_rows,
        "order_id string, payment_type string, payment_value string",
    )
    items = create_small_dataframe(
        spark,
        item_rows,
        "order_id string, seller_id string, price string, freight_value string",
    )

    shares = allocate_seller_shares(
        cast_to_decimal(payments, "payment_value"),
        cast_to_decimal(items, "price", "freight_value"),
    )

    expected = [
        (order, seller, Decimal(value))
        for order, (*_, allocation) in CASES.items()
        for seller, value in allocation.items()
    ]
    rows = collect_sorted_rows(shares, "order_id", "seller_id", "paid_value")
    assert len(rows) == len(expected) and set(rows) == set(expected)


def test_allocation_preserves_total_when_sellers_span_partitions(spark):
    items = spark.range(5000).selectExpr(
        "'o' AS order_id",
        "lpad(id, 4, '0') AS seller_id",
        "1.00 AS price",
        "0.00 AS freight_value",
    )
    payments = spark.sql(
        "SELECT 'o' AS order_id, 'voucher' AS payment_type, 82.10 AS payment_value"
    )

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = collect_sorted_rows(
            allocate_seller_shares(payments, items), "seller_id", "paid_value"
        )

    assert [value for _, value in rows] == [Decimal("0.02")] * 3210 + [
        Decimal("0.01")
    ] * 1790
