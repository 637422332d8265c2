"""Staging views that clean the landing tables for the marts.

They are written in Spark SQL so that one definition serves both as a DataFrame transformation, batch or streaming,
and as a catalog view that other sessions can query. The views do not deduplicate; the assertions report duplicates.
"""

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame

from starmart.functions.cleaning import (
    round_to_cents,
    normalize_label,
    title_case,
    parse_integer,
)
from starmart.models.rules import LINE_TOTAL


@dataclass(frozen=True)
class View:
    """A SQL template with a ``{placeholder}`` per input table. Call it with DataFrames in placeholder order."""

    query: str

    @property
    def inputs(self) -> tuple[str, ...]:
        return tuple(name for _, name, _, _ in Formatter().parse(self.query) if name)

    def __call__(self, *tables: DataFrame) -> DataFrame:
        return tables[0].sparkSession.sql(
            self.query, **dict(zip(self.inputs, tables, strict=True))
        )


@dataclass(frozen=True)
class RowFilter:
    """Validation rule for raw rows: all ``ids`` must be non-null, and ``value`` must satisfy ``in_range`` if set."""

    ids: tuple[str, ...]
    value: str | None = None
    in_range: str | None = None

    @property
    def has_ids(self) -> str:
        return " AND ".join(f"{column} IS NOT NULL" for column in self.ids)

    @property
    def keeps(self) -> str:
        return f"{self.has_ids} AND {self.in_range}" if self.in_range else self.has_ids


# Amounts are validated before rounding, so -0.004 is rejected even though it would round to 0.00.
ROW_FILTERS = {
    "customers": RowFilter(("customer_id",)),
    "sellers": RowFilter(("seller_id",)),
    "products": RowFilter(("product_id",)),
    "orders": RowFilter(("order_id", "customer_id")),
    "order_items": RowFilter(("order_id", "product_id"), "price", "price >= 0"),
    "order_payments": RowFilter(("order_id",), "payment_value", "payment_value >= 0"),
    "order_reviews": RowFilter(
        ("order_id",),
        "review_score",
        f"{parse_integer('review_score')} BETWEEN 1 AND 5",
    ),
}


def _address_columns_sql(entity: str) -> str:
    return f"""
        trim({entity}_zip_code_prefix) AS {entity}_zip_code_prefix,
        {title_case(f"trim({entity}_city)")} AS {entity}_city,
        upper(trim({entity}_state)) AS {entity}_state"""


stg_customers = View(f"""
    SELECT customer_id, customer_unique_id, {_address_columns_sql("customer")}
    FROM {{raw_customers}}
    WHERE {ROW_FILTERS["customers"].keeps}""")

stg_sellers = View(f"""
    SELECT seller_id, {_address_columns_sql("seller")}
    FROM {{raw_sellers}}
    WHERE {ROW_FILTERS["sellers"].keeps}""")

stg_products = View(f"""
    SELECT product_id,
           coalesce(product_category_name, 'unknown') AS product_category_name,
           coalesce(product_category_name_english, 'unknown') AS product_category_name_english,
           nullif(product_weight_g, 0) AS product_weight_g,
           nullif(product_length_cm, 0) AS product_length_cm,
           nullif(product_height_cm, 0) AS product_height_cm,
           nullif(product_width_cm, 0) AS product_width_cm
    FROM {{raw_products}} LEFT JOIN {{raw_product_category_name_translation}} USING (product_category_name)
    WHERE {ROW_FILTERS["products"].keeps}""")

# Delivery days are whole 24-hour periods, truncated toward zero; ``datediff`` would count date boundaries instead.
stg_orders = View(f"""
    SELECT order_id,
           customer_id,
           {normalize_label("order_status")} AS order_status,
           order_purchase_timestamp AS order_purchase_ts,
           order_approved_at AS order_approved_ts,
           order_delivered_carrier_date AS order_delivered_carrier_ts,
           order_delivered_customer_date AS order_delivered_customer_ts,
           order_estimated_delivery_date AS order_estimated_delivery_ts,
           bigint(extract(DAY FROM order_delivered_customer_date - order_purchase_timestamp)) AS delivery_days,
           order_delivered_customer_date > order_estimated_delivery_date AS was_late
    FROM {{raw_orders}}
    WHERE {ROW_FILTERS["orders"].keeps}""")

stg_order_items = View(f"""
    SELECT order_id,
           {parse_integer("order_item_id")} AS order_item_id,
           product_id,
           seller_id,
           shipping_limit_date AS shipping_limit_ts,
           {round_to_cents("price")} AS price,
           {round_to_cents("freight_value")} AS freight_value
    FROM {{raw_order_items}}
    WHERE {ROW_FILTERS["order_items"].keeps}""")

stg_order_payments = View(f"""
    SELECT order_id,
           {parse_integer("payment_sequential")} AS payment_sequential,
           {normalize_label("payment_type")} AS payment_type,
           payment_installments,
           {round_to_cents("payment_value")} AS payment_value
    FROM {{raw_order_payments}}
    WHERE {ROW_FILTERS["order_payments"].keeps}""")

stg_order_reviews = View(f"""
    SELECT review_id,
           order_id,
           {parse_integer("review_score")} AS review_score,
           review_comment_title,
           review_comment_message,
           review_creation_date AS review_creation_ts,
           review_answer_timestamp AS review_answer_ts
    FROM {{raw_order_reviews}}
    WHERE {ROW_FILTERS["order_reviews"].keeps}""")

# The inner join drops items with no matching order.
int_order_items_enriched = View(f"""
    SELECT order_id, order_item_id, product_id, seller_id, customer_id, order_status, order_purchase_ts,
           price, freight_value, {LINE_TOTAL} AS item_total_value, shipping_limit_ts
    FROM {{stg_order_items}} JOIN {{stg_orders}} USING (order_id)""")
