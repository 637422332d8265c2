"""Job entry points that run the machine learning models on an extract or a warehouse.

Each job trains on data before a cutoff and predicts for the period after it, so its output can be evaluated against
actual outcomes.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.clock import CALENDAR_START, DEFAULT_AS_OF
from starmart.functions.dates import timestamp_ntz_literal
from starmart.learning import (
    demand,
    freight,
    late_delivery,
    recommendations,
    review_text,
    segments,
)
from starmart.models.star import Star
from starmart.reports import customers, geography

DEFAULT_CUTOFF = datetime(2024, 3, 1)


def predict_late_delivery(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each new order's late delivery risk from features available at purchase time."""
    star = Star.open(spark, folder)
    table_names = (
        "stg_orders",
        "stg_order_items",
        "dim_customers",
        "dim_sellers",
        "raw_products",
    )
    return late_delivery.predict_late_delivery_risk(
        *(star[name] for name in table_names), cutoff
    )


def predict_freight(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each new order item's freight cost from its product size, price and shipping distance."""
    star = Star.open(spark, folder)
    order_items_df = geography.with_distance(
        star["int_order_items_enriched"],
        star["dim_sellers"],
        star["dim_customers"],
        star["raw_geolocation"],
    )
    return freight.expected_freight(order_items_df, star["raw_products"], cutoff)


def classify_review_comments(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each new review is negative, using only its text."""
    return review_text.predict_negative_review_risk(
        Star.open(spark, folder)["stg_order_reviews"], cutoff
    )


def forecast_category_demand(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, days: int = 28
) -> DataFrame:
    """Backtest the ``days`` days before ``as_of``, returning forecast and actual daily units per category."""
    star = Star.open(spark, folder)
    order_items_df = star["int_order_items_enriched"]
    forecast_start = as_of.date() - timedelta(days=days)
    return demand.category_demand(
        order_items_df, star["dim_products"], CALENDAR_START, forecast_start, days
    )


def recommend_products(
    spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten products not yet purchased to each unique customer with an order before the cutoff."""
    star = Star.open(spark, folder)
    history_df = star["int_order_items_enriched"].filter(
        F.col("order_purchase_ts") < timestamp_ntz_literal(cutoff)
    )
    return recommendations.recommend(history_df, star["dim_customers"])


def segment_customers(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Group unique customers into five segments by recency, frequency and monetary value (RFM)."""
    star = Star.open(spark, folder)
    return segments.segment(
        customers.lifetime_value(
            star["fact_orders"], star["dim_customers"], as_of.date()
        )
    )
