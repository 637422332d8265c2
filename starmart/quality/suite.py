"""The assertions that the warehouse is held to."""

from pyspark.sql import DataFrame

from starmart.models.rules import IS_UNBALANCED
from starmart.quality.assertions import (
    AcceptedRange,
    AcceptedValues,
    Assertion,
    Models,
    NoRowsFrom,
    NoRowsWhere,
    NotNull,
    Relationship,
    Unique,
)
from starmart.sources.feeds import ORDER_STATUSES, PAYMENT_TYPES

ORDER_STEPS = {
    "purchase": "order_purchase_ts",
    "approved": "order_approved_ts",
    "carrier": "order_delivered_carrier_ts",
    "delivered": "order_delivered_customer_ts",
}


def _keys(model: str, *columns: str) -> list[Assertion]:
    return [
        assertion_cls(model, column)
        for column in columns
        for assertion_cls in (NotNull, Unique)
    ]


def _foreign_key_assertions(model: str, column: str, parent: str) -> list[Assertion]:
    return [NotNull(model, column), Relationship(model, column, parent)]


def steps_out_of_order(models: Models) -> DataFrame:
    """Return order steps timestamped earlier than the closest preceding step with a non-null timestamp."""
    steps = list(ORDER_STEPS.items())
    stack_rows = []
    for index, (step, ts_column) in enumerate(steps[1:]):
        preceding_steps = steps[index::-1]
        when_clauses = " ".join(
            f"WHEN {column} IS NOT NULL THEN '{name}'"
            for name, column in preceding_steps
        )
        preceding_ts_columns = ", ".join(column for _, column in preceding_steps)
        stack_rows.append(
            f"CASE {when_clauses} END, '{step}', coalesce({preceding_ts_columns}), {ts_column}"
        )
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (previous_step, step, previous_ts, step_ts)"
    return (
        models["stg_orders"]
        .selectExpr("order_id", stack_expr)
        .filter("step_ts < previous_ts")
    )


MATCHES_PAYMENTS = NoRowsWhere(
    "fact_orders", "order_value", "matches_payments", IS_UNBALANCED
)

# Not part of the default suite; add it to any list of assertions to enforce it.
ORDER_TIMELINE = NoRowsFrom(
    "stg_orders", "order_id", "steps_in_order", steps_out_of_order
)

STAGING_ASSERTIONS = (
    *_keys("stg_customers", "customer_id"),
    NotNull("stg_customers", "customer_unique_id"),
    NotNull("stg_customers", "customer_state"),
    *_keys("stg_sellers", "seller_id"),
    *_keys("stg_products", "product_id"),
    NotNull("stg_products", "product_category_name_english"),
    *_keys("stg_orders", "order_id"),
    *_foreign_key_assertions("stg_orders", "customer_id", "stg_customers"),
    AcceptedValues("stg_orders", "order_status", ORDER_STATUSES),
    *_foreign_key_assertions("stg_order_items", "order_id", "stg_orders"),
    *_foreign_key_assertions("stg_order_items", "product_id", "stg_products"),
    AcceptedRange("stg_order_items", "price", minimum=0),
    *_foreign_key_assertions("stg_order_payments", "order_id", "stg_orders"),
    AcceptedValues("stg_order_payments", "payment_type", PAYMENT_TYPES),
    NotNull("stg_order_reviews", "review_id"),
    *_foreign_key_assertions("stg_order_reviews", "order_id", "stg_orders"),
    AcceptedRange("stg_order_reviews", "review_score", minimum=1, maximum=5),
)

MART_ASSERTIONS = (
    *_keys("dim_date", "date_key", "calendar_date"),
    *_keys("dim_customers", "customer_key", "customer_id"),
    *_keys("dim_products", "product_key", "product_id"),
    *_keys("dim_sellers", "seller_key", "seller_id"),
    *_keys("fact_orders", "order_key", "order_id"),
    *_foreign_key_assertions("fact_orders", "customer_key", "dim_customers"),
    AcceptedRange("fact_orders", "order_value", minimum=0),
    *_keys("fact_order_items", "order_item_key"),
    Relationship("fact_order_items", "product_key", "dim_products"),
    Relationship("fact_order_items", "seller_key", "dim_sellers"),
    *_keys("fact_payments", "payment_key"),
    AcceptedRange("fact_payments", "payment_value", minimum=0),
    *_keys("fact_reviews", "review_key"),
    AcceptedRange("fact_reviews", "review_score", minimum=1, maximum=5),
    MATCHES_PAYMENTS,
)

ALL_ASSERTIONS = STAGING_ASSERTIONS + MART_ASSERTIONS
