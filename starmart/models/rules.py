"""Business rules shared by reports, assertions and ML models."""

from decimal import Decimal

from pyspark.sql import DataFrame

from starmart.operators.joins import min_per_key

# An order counts as a sale unless its status is canceled, unavailable or null.
IS_SALE = "order_status NOT IN ('canceled', 'unavailable')"

# Total value of an order item. Null freight makes the total null, which excludes the item from the order value.
LINE_TOTAL = "price + freight_value"

# An order is settled if its payments are within this amount of its value.
PAYMENT_TOLERANCE = Decimal("1.00")
IS_UNBALANCED = f"{IS_SALE} AND abs(order_value - payment_value) > {PAYMENT_TOLERANCE}"

# Placeholder shown in reports for a missing category or location.
UNKNOWN = "unknown"


def get_product_categories(dim_products: DataFrame, key: str) -> DataFrame:
    """Return one ``category`` per product key or id, taking the minimum if a product has several."""
    return min_per_key(dim_products, key, category="product_category_name_english")


def get_unique_customer_ids(dim_customers: DataFrame, key: str) -> DataFrame:
    """Return the ``customer_unique_id`` for each customer key or id, excluding nulls.

    Every order gets a new ``customer_id``, so ``customer_unique_id`` is needed to identify a buyer across orders.
    """
    identified_customers = dim_customers.filter("customer_unique_id IS NOT NULL")
    return min_per_key(
        identified_customers, key, customer_unique_id="customer_unique_id"
    )
