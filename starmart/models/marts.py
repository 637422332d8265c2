"""The four dimensions and four facts of the star schema.

Facts look up surrogate keys in the dimensions, so an unmatched customer, product or seller gets a null key. The
customer count grows with order volume, so dimensions are only broadcast when Spark measures them as small. Every fact
uses its order's purchase date. Facts built together can reuse ``shared_keyed_orders`` through the ``keyed`` argument.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.clock import CALENDAR_START
from starmart.functions.dates import date_key, hours_between, month_of_date_key
from starmart.functions.keys import surrogate_key
from starmart.functions.measures import to_money_total
from starmart.functions.packing import pack, get_string_columns
from starmart.models.rules import LINE_TOTAL
from starmart.operators.joins import (
    join_with_derived_default,
    join_aggregates,
    partitioned_once,
    salted_join,
)

# Partition column for large fact tables.
MONTH_COLUMN = "purchase_month"

_ID_COLUMNS = ("order_id", "customer_key", "product_id", "seller_id", "review_id")


def dim_date(
    spark: SparkSession, today: date, start: date = CALENDAR_START
) -> DataFrame:
    """Build the date dimension: one row per day from ``start`` (inclusive) to a year after ``today`` (exclusive)."""
    offsets = spark.range(0, max((today - start).days + 366, 0), numPartitions=1)
    dates = offsets.selectExpr(f"date_add(DATE '{start}', int(id)) AS calendar_date")
    return build_calendar_attributes(
        dates.filter(f"calendar_date < add_months(DATE '{today}', 12)")
    )


def build_calendar_attributes(dates: DataFrame) -> DataFrame:
    """Derive the date dimension attributes for each ``calendar_date``.

    Sunday is day 0 of the week, and month and day names are padded with spaces to nine characters.
    """
    return dates.select(
        date_key("calendar_date").alias("date_key"), "calendar_date"
    ).selectExpr(
        "*",
        "year(calendar_date) AS year",
        "quarter(calendar_date) AS quarter",
        "month(calendar_date) AS month",
        "rpad(date_format(calendar_date, 'MMMM'), 9) AS month_name",
        "day(calendar_date) AS day_of_month",
        "dayofweek(calendar_date) - 1 AS day_of_week",
        "rpad(date_format(calendar_date, 'EEEE'), 9) AS day_name",
        "weekday(calendar_date) >= 5 AS is_weekend",
        "weekofyear(calendar_date) AS iso_week",
    )


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    return stg_customers.select(surrogate_key("customer_id").alias("customer_key"), "*")


def dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    return stg_sellers.select(surrogate_key("seller_id").alias("seller_key"), "*")


def dim_products(stg_products: DataFrame) -> DataFrame:
    return stg_products.select(surrogate_key("product_id").alias("product_key"), "*")


def fact_orders(
    stg_orders: DataFrame,
    stg_order_items: DataFrame,
    stg_order_payments: DataFrame,
    stg_order_reviews: DataFrame,
    dim_customers: DataFrame,
    *,
    keyed: DataFrame | None = None,
) -> DataFrame:
    """Build the order fact: each order's value, payment totals, late flag and average review score."""
    totals = _aggregate_order_totals(
        stg_orders, stg_order_items, stg_order_payments, stg_order_reviews
    )
    orders = keyed or with_order_keys(stg_orders, dim_customers)
    skew_sources = _order_skew_sources(stg_orders, dim_customers)
    return join_aggregates(
        orders, totals, "order_id", sampled=skew_sources, ids=_ID_COLUMNS
    ).select(
        surrogate_key("order_id").alias("order_key"),
        "order_id",
        "customer_key",
        "order_status",
        "order_purchase_date_key",
        "order_purchase_ts",
        "order_approved_ts",
        "order_delivered_carrier_ts",
        "order_delivered_customer_ts",
        "order_estimated_delivery_ts",
        "delivery_days",
        "was_late",
        *totals.drop("order_id").columns,
    )


def fact_order_items(
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    dim_sellers: DataFrame,
    *,
    keyed: DataFrame | None = None,
) -> DataFrame:
    """Return one row per order item with a matching order, with customer, product, seller and date keys.

    The rows match ``int_order_items_enriched``. Building from that model's inputs looks up the customer once per
    order, which avoids an extra shuffle of all order items.
    """
    order_keys = build_order_keys(stg_orders, dim_customers, keyed)
    return build_order_items_fact(
        stg_order_items, order_keys, dim_products, dim_sellers, stg_orders
    )


def with_order_keys(stg_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Add the purchase date key and customer key to each order."""
    return _with_surrogate_key(
        _with_purchase_date_key(stg_orders),
        dim_customers,
        "customer",
        spread_by=["order_id"],
        keys_from=stg_orders,
    )


def shared_keyed_orders(
    stg_orders: DataFrame, dim_customers: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Compute and shuffle ``with_order_keys`` once, for reuse by all facts written inside the ``with`` block."""
    orders = with_order_keys(stg_orders, dim_customers).drop("customer_id")
    return partitioned_once(
        orders,
        "order_id",
        sampled=_order_skew_sources(stg_orders, dim_customers),
        ids=_ID_COLUMNS,
    )


def build_order_keys(
    stg_orders: DataFrame, dim_customers: DataFrame, keyed: DataFrame | None = None
) -> DataFrame:
    """Select the order-level keys and status used by the item, payment and review facts."""
    return (keyed or with_order_keys(stg_orders, dim_customers)).select(
        "order_id", "customer_key", "order_purchase_date_key", "order_status"
    )


def build_order_items_fact(
    stg_order_items: DataFrame,
    order_keys: DataFrame,
    dim_products: DataFrame,
    dim_sellers: DataFrame,
    stg_orders: DataFrame | None = None,
) -> DataFrame:
    """Build the order item fact using the output of ``build_order_keys``.

    Unless ``order_keys`` is materialized, pass ``stg_orders`` to sample for skewed keys.
    """
    salt_columns = ("order_id", "order_item_id", "product_id", "price")
    items = salted_join(
        stg_order_items,
        order_keys,
        "order_id",
        "inner",
        spread_by=salt_columns,
        table_keys_from=stg_orders,
        ids=_ID_COLUMNS,
    )
    for entity, dimension in (("product", dim_products), ("seller", dim_sellers)):
        items = _with_surrogate_key(
            items, dimension, entity, spread_by=salt_columns, keys_from=stg_order_items
        )
    return items.select(
        surrogate_key("order_id", "order_item_id").alias("order_item_key"),
        "order_id",
        "order_item_id",
        "customer_key",
        "product_key",
        "seller_key",
        "order_purchase_date_key",
        "order_status",
        "price",
        "freight_value",
        F.expr(LINE_TOTAL).alias("item_total_value"),
    )


def fact_payments(
    stg_order_payments: DataFrame,
    stg_orders: DataFrame,
    dim_customers: DataFrame,
    *,
    keyed: DataFrame | None = None,
) -> DataFrame:
    """Return one row per payment. Payments with no matching order are retained with null customer and date keys."""
    salt_columns = ("payment_sequential", "payment_value")
    return _with_order_keys(
        stg_order_payments, stg_orders, dim_customers, keyed, spread_by=salt_columns
    ).select(
        surrogate_key("order_id", "payment_sequential").alias("payment_key"),
        "order_id",
        "payment_sequential",
        "customer_key",
        "order_purchase_date_key",
        "payment_type",
        "payment_installments",
        "payment_value",
    )


def fact_reviews(
    stg_order_reviews: DataFrame,
    stg_orders: DataFrame,
    dim_customers: DataFrame,
    *,
    keyed: DataFrame | None = None,
) -> DataFrame:
    """Return one row per review. Reviews with no matching order are retained with null customer and date keys."""
    # Compute the flag before the join to avoid shuffling the comment text.
    reviews = stg_order_reviews.withColumn(
        "has_comment", F.col("review_comment_message").isNotNull()
    )
    salt_columns = ("review_id", "review_answer_ts")
    return _with_order_keys(
        reviews, stg_orders, dim_customers, keyed, spread_by=salt_columns
    ).select(
        surrogate_key("review_id").alias("review_key"),
        "review_id",
        "order_id",
        "customer_key",
        "order_purchase_date_key",
        "review_score",
        "has_comment",
        "review_creation_ts",
        "review_answer_ts",
        hours_between("review_creation_ts", "review_answer_ts").alias(
            "response_time_hours"
        ),
    )


def with_purchase_month(fact: DataFrame) -> DataFrame:
    """Add the purchase month (yyyyMM) partition column. Rows without a date go to the null partition."""
    return fact.withColumn(MONTH_COLUMN, month_of_date_key("order_purchase_date_key"))


def _aggregate_order_totals(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate item, payment and review measures to one row per packed ``order_id``.

    Pre-aggregating each input to order grain prevents join fan-out, shrinks skewed orders before the shuffle, and
    leaves the join inputs co-partitioned. A duplicated order also duplicates its items in ``fact_order_items``, so
    item totals are multiplied by the order's row count to reconcile with that table.
    """
    inputs = (orders, items, payments, reviews)
    orders, items, payments, reviews = (
        pack(df, *get_string_columns(df, ["order_id"])) for df in inputs
    )
    order_counts = orders.groupBy("order_id").agg(F.count("*").alias("listings"))
    item_totals = items.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum("price").alias("prices"),
        F.sum("freight_value").alias("freight"),
        F.sum(F.expr(LINE_TOTAL)).alias("line_totals"),
    )
    payment_totals = payments.groupBy("order_id").agg(
        F.count("*").alias("payments"), F.sum("payment_value").alias("paid")
    )
    review_scores = reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("avg_review_score")
    )
    totals = (
        order_counts.join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .join(review_scores, "order_id", "left")
    )
    return totals.select(
        "order_id",
        F.expr("coalesce(lines * listings, 0) AS item_count"),
        to_money_total(F.expr("prices * listings")).alias("merchandise_value"),
        to_money_total(F.expr("freight * listings")).alias("freight_value"),
        to_money_total(F.expr("line_totals * listings")).alias("order_value"),
        to_money_total("paid").alias("payment_value"),
        F.expr("coalesce(payments, 0) AS payment_count"),
        "avg_review_score",
    )


def _order_skew_sources(
    orders: DataFrame, customers: DataFrame
) -> dict[str, DataFrame]:
    """Map each join key to the table whose duplicate keys can fan out the keyed orders."""
    return {
        "order_id": orders,
        "customer_id": _select_dimension_keys(customers, "customer"),
    }


def _select_dimension_keys(dimension: DataFrame, entity: str) -> DataFrame:
    return dimension.select(f"{entity}_id", f"{entity}_key")


def _with_surrogate_key(
    df: DataFrame,
    dimension: DataFrame,
    entity: str,
    spread_by: Sequence[str],
    keys_from: DataFrame,
) -> DataFrame:
    dimension_keys = _select_dimension_keys(dimension, entity)
    default_key = surrogate_key(f"{entity}_id")
    return join_with_derived_default(
        df,
        dimension_keys,
        f"{entity}_id",
        default_key,
        spread_by=spread_by,
        keys_from=keys_from,
    )


def _with_order_keys(
    df: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    keyed: DataFrame | None,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add the customer and date keys from each row's order, or nulls if no order matches."""
    order_keys = build_order_keys(orders, customers, keyed)
    return salted_join(
        df,
        order_keys,
        "order_id",
        spread_by=spread_by,
        table_keys_from=orders,
        ids=_ID_COLUMNS,
    )


def _with_purchase_date_key(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_purchase_date_key", date_key("order_purchase_ts"))
