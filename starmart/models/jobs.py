"""Jobs that each publish one model from an extract and return it as a DataFrame.

Each job overwrites the model in ``warehouse``, which defaults to a new scratch warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.models.star import LANDING_TABLES, MODELS, Star, publish, write_mart
from starmart.sources.warehouse import Warehouse


def stg_customers(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage customers with a non-null id, normalizing zip prefix, city and state."""
    return _publish_with_inputs(
        warehouse or Warehouse.scratch(spark), folder, "stg_customers"
    )


def stg_sellers(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage sellers with a non-null id, normalizing zip prefix, city and state."""
    return _publish_with_inputs(
        warehouse or Warehouse.scratch(spark), folder, "stg_sellers"
    )


def stg_products(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage products with a non-null id, adding the English category and setting zero weights and sizes to null."""
    return _publish_with_inputs(
        warehouse or Warehouse.scratch(spark), folder, "stg_products"
    )


def stg_orders(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage orders with non-null order and customer ids, normalizing status and adding delivery days and a late flag."""
    return _publish_with_inputs(
        warehouse or Warehouse.scratch(spark), folder, "stg_orders"
    )


def stg_order_items(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage items with order and product ids and a non-negative price, parsing item ids and rounding to cents."""
    return _publish_with_inputs(
        warehouse or Warehouse.scratch(spark), folder, "stg_order_items"
    )


def stg_order_payments(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage payments with an order id and a non-negative amount, normalizing the type and rounding to cents."""
    return _publish_with_inputs(
        warehouse or Warehouse.scratch(spark), folder, "stg_order_payments"
    )


def stg_order_reviews(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage reviews with an order id and a score from 1 to 5."""
    return _publish_with_inputs(
        warehouse or Warehouse.scratch(spark), folder, "stg_order_reviews"
    )


def int_order_items_enriched(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish items that match an order, enriched with its customer, status and purchase time, plus the line total."""
    return _publish_with_inputs(
        warehouse or Warehouse.scratch(spark), folder, "int_order_items_enriched"
    )


def dim_customers(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the customer dimension: staged customers with a surrogate key."""
    return _publish_with_inputs(
        warehouse or Warehouse.scratch(spark), folder, "dim_customers"
    )


def dim_sellers(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the seller dimension: staged sellers with a surrogate key."""
    return _publish_with_inputs(
        warehouse or Warehouse.scratch(spark), folder, "dim_sellers"
    )


def dim_products(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the product dimension: staged products with a surrogate key."""
    return _publish_with_inputs(
        warehouse or Warehouse.scratch(spark), folder, "dim_products"
    )


def fact_orders(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the order fact: each order's value, payment totals, late flag and average review score."""
    return _publish_alone(warehouse or Warehouse.scratch(spark), folder, "fact_orders")


def fact_order_items(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the order item fact: one row per unit sold, with customer, product, seller and purchase date keys."""
    return _publish_alone(
        warehouse or Warehouse.scratch(spark), folder, "fact_order_items"
    )


def fact_payments(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the payment fact with customer and purchase date keys, retaining payments with no matching order."""
    return _publish_alone(
        warehouse or Warehouse.scratch(spark), folder, "fact_payments"
    )


def fact_reviews(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the review fact with customer and purchase date keys, a comment flag and the response time."""
    return _publish_alone(warehouse or Warehouse.scratch(spark), folder, "fact_reviews")


def _publish_with_inputs(
    warehouse: Warehouse, folder: str, model_name: str
) -> DataFrame:
    required_tables = MODELS[model_name].upstream | {model_name}
    warehouse.attach_extract(
        folder,
        [feed for table, feed in LANDING_TABLES.items() if table in required_tables],
    )
    for model in MODELS.values():
        if model.name in required_tables:
            publish(warehouse, model)
    return Star.published_in(warehouse)[model_name]


def _publish_alone(warehouse: Warehouse, folder: str, model_name: str) -> DataFrame:
    """Publish a fact without materializing its dimensions. It only needs their keys, which are computed inline."""
    write_mart(warehouse, model_name, Star.open(warehouse.spark, folder)[model_name])
    return Star.stored_in(warehouse)[model_name]
