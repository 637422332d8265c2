"""Report job entry points. ``folder`` is a warehouse, or an extract from which the models are computed on the fly."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.clock import DEFAULT_AS_OF
from starmart.models.star import Star
from starmart.reports import (
    baskets,
    customers,
    delivery,
    geography,
    operations,
    receipts,
    sales,
)


def publish_run_summary(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report loads started in the last hour, ranked by finish time descending."""
    return operations.recent_loads(Star.open(spark, folder)["load_audit_log"], as_of)


def load_reliability_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly load reliability metrics for each feed."""
    return operations.load_reliability(Star.open(spark, folder)["load_audit_log"])


def order_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Report calendar attributes and order counts for every day from the first purchase through the last."""
    return sales.order_calendar(Star.open(spark, folder)["stg_orders"])


def daily_sales_calendar(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report sales for every calendar day, with rolling seven-day and year-to-date totals."""
    star = Star.open(spark, folder, as_of)
    return sales.daily_sales(star["fact_orders"], star["dim_date"])


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly revenue, revenue share and growth for each category."""
    star = Star.open(spark, folder)
    return sales.monthly_category_revenue(
        star["fact_order_items"], star["dim_products"]
    )


def sales_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales by customer city, by state and overall."""
    star = Star.open(spark, folder)
    return sales.sales_by_geography(star["fact_orders"], star["dim_customers"])


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top ten products by revenue in each category."""
    star = Star.open(spark, folder)
    return sales.top_products(star["fact_order_items"], star["dim_products"])


def product_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sold products by revenue and assign ABC classes."""
    return sales.revenue_concentration(Star.open(spark, folder)["fact_order_items"])


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report each seller's volume, cancellations, late deliveries and average review score."""
    star = Star.open(spark, folder)
    return sales.seller_scorecard(
        star["fact_order_items"], star["fact_orders"], star["dim_sellers"]
    )


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly payments by payment type."""
    return sales.payment_mix(Star.open(spark, folder)["fact_payments"])


def allocate_payments_to_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's payments to its sellers by payment type, exact to the cent."""
    star = Star.open(spark, folder)
    return receipts.allocate_seller_shares(
        star["stg_order_payments"], star["stg_order_items"]
    )


def customer_lifetime_value(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report recency, order count and total spend per unique customer."""
    star = Star.open(spark, folder)
    return customers.lifetime_value(
        star["fact_orders"], star["dim_customers"], as_of.date()
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly customer retention for each first-purchase cohort."""
    star = Star.open(spark, folder)
    return customers.cohort_retention(star["fact_orders"], star["dim_customers"])


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers by month and state, with totals that count each buyer once."""
    star = Star.open(spark, folder)
    return customers.distinct_buyers(star["stg_orders"], star["dim_customers"])


def delivery_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Report delivery time and lateness by seller state and customer state."""
    star = Star.open(spark, folder)
    return delivery.delivery_by_route(
        star["stg_order_items"],
        star["stg_orders"],
        star["dim_sellers"],
        star["dim_customers"],
    )


def fulfilment_stage_times(spark: SparkSession, folder: str) -> DataFrame:
    """Report approval, handling and transit durations by month."""
    return delivery.fulfilment_stage_times(Star.open(spark, folder)["stg_orders"])


def approx_delivery_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of delivery time per customer state."""
    star = Star.open(spark, folder)
    return delivery.delivery_percentiles(star["stg_orders"], star["dim_customers"])


def open_order_backlog(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report open order count, open value and overdue order count for each day before ``as_of``."""
    star = Star.open(spark, folder, as_of)
    return delivery.open_order_backlog(
        star["fact_orders"], star["dim_date"], as_of.date()
    )


def missed_shipping_limits(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report how often, and by how much, each seller misses the carrier handoff deadline."""
    star = Star.open(spark, folder)
    return delivery.missed_shipping_limits(
        star["stg_order_items"], star["stg_orders"], as_of
    )


def review_score_by_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Report review scores, comment rates and response times by delivery lateness."""
    star = Star.open(spark, folder)
    return delivery.review_scores_by_lateness(star["fact_reviews"], star["stg_orders"])


def zip_prefixes_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Report customer and seller zip prefixes, and whether each has geolocation data."""
    star = Star.open(spark, folder)
    return geography.zip_prefixes_in_use(
        star["dim_customers"], star["dim_sellers"], star["raw_geolocation"]
    )


def zip_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Report the median latitude and longitude of each zip prefix."""
    return geography.zip_centroids(Star.open(spark, folder)["raw_geolocation"])


def freight_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Report freight by seller-to-customer distance band."""
    star = Star.open(spark, folder)
    line_items = geography.with_distance(
        star["int_order_items_enriched"],
        star["dim_sellers"],
        star["dim_customers"],
        star["raw_geolocation"],
    )
    return geography.freight_by_distance(line_items)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Report product pairs that co-occur in at least two orders."""
    return baskets.product_pairs(Star.open(spark, folder)["stg_order_items"])


def product_affinity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group products that are linked, directly or transitively, by co-occurring in at least three orders."""
    return baskets.affinity_groups(Star.open(spark, folder)["stg_order_items"])


def frequent_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Report frequent category itemsets of any size."""
    star = Star.open(spark, folder)
    return baskets.frequent_category_sets(star["stg_order_items"], star["dim_products"])
