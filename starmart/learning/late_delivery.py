"""Predict the risk of late delivery at purchase time.

An order is late when seller handling time plus route transit time exceeds the promised delivery time. Both are
estimated from historical deliveries and used, along with the promised time, as logistic regression features.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import hours_between, timestamp_ntz_literal
from starmart.learning.fitting import feature_vector, with_logistic_probability
from starmart.operators.joins import min_per_key, lookup_join
from starmart.runtime import checkpoint_dataframe, materialize_to_parquet

# Smoothing strength: at this many deliveries, a seller's or route's mean has the same weight as the global mean.
PRIOR_DELIVERIES = 3

_FEATURES = (
    "ln(promised_days)",
    "handling",
    "transit",
    "ln(exp(handling) + exp(transit))",
    "destination_transit",
    "int(crosses_states)",
    "ln(lines)",
    "ln(weight_g)",
)


def predict_late_delivery_risk(
    stg_orders: DataFrame,
    stg_order_items: DataFrame,
    dim_customers: DataFrame,
    dim_sellers: DataFrame,
    raw_products: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Train on orders delivered before ``cutoff`` and predict ``late_probability`` for orders placed since.

    Orders with duplicate ids are excluded because their line items and outcome are ambiguous.
    """
    valid_orders = _prepare_orders(stg_orders, cutoff)
    shipments = materialize_to_parquet(
        _build_shipments(
            valid_orders, stg_order_items, dim_customers, dim_sellers, raw_products
        )
    )
    mean_handling, mean_transit = shipments.agg(
        F.avg("log_handling"), F.avg("log_transit")
    ).first()
    encoded = shipments
    for name, keys, target, global_mean in (
        ("handling", ["seller_id"], "log_handling", mean_handling),
        ("transit", ["seller_state", "customer_state"], "log_transit", mean_transit),
        ("destination_transit", ["customer_state"], "log_transit", mean_transit),
    ):
        encoded = _with_target_encoding(
            encoded, shipments, name, keys, target, global_mean or 0.0
        )

    # An order's delivery time is determined by its slowest shipment.
    max_columns = (
        "promised_days",
        "handling",
        "transit",
        "destination_transit",
        "crosses_states",
    )
    sum_columns = ("lines", "weight_g")
    orders = checkpoint_dataframe(
        encoded.groupBy("order_id", "is_past", "was_late")
        .agg(
            *(F.max(name).alias(name) for name in max_columns),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .select(
            "order_id",
            "is_past",
            "was_late",
            feature_vector(_FEATURES).alias("features"),
        )
    )
    training = orders.filter("is_past").withColumnRenamed("was_late", "label")
    predictions = with_logistic_probability(
        training, orders.filter("NOT is_past"), "late_probability"
    )
    return predictions.select("order_id", "was_late", "late_probability")


def _prepare_orders(stg_orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Select the training and scoring orders. Log handling and transit days are null for scoring orders."""
    duplicate_ids = stg_orders.groupBy("order_id").count().filter("count > 1")
    is_past = F.col("order_purchase_ts") < timestamp_ntz_literal(cutoff)
    has_outcome = F.col("was_late").isNotNull() & (
        F.col("order_delivered_customer_ts") < timestamp_ntz_literal(cutoff)
    )

    def past_log_days(start: str, end: str) -> Column:
        return F.when(is_past, F.log(hours_between(start, end) / 24))

    return (
        lookup_join(stg_orders, duplicate_ids, "order_id", "left_anti")
        .filter((is_past & has_outcome) | ~is_past)
        .select(
            "order_id",
            "customer_id",
            "was_late",
            is_past.alias("is_past"),
            (
                hours_between("order_purchase_ts", "order_estimated_delivery_ts") / 24
            ).alias("promised_days"),
            past_log_days("order_purchase_ts", "order_delivered_carrier_ts").alias(
                "log_handling"
            ),
            past_log_days(
                "order_delivered_carrier_ts", "order_delivered_customer_ts"
            ).alias("log_transit"),
        )
    )


def _build_shipments(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return one row per order and seller. An order without line items gets one row with a null seller."""
    parcels = (
        lookup_join(
            items,
            min_per_key(products, "product_id", weight_g="product_weight_g"),
            "product_id",
        )
        .groupBy("order_id", "seller_id")
        .agg(F.count("*").alias("lines"), F.expr("sum(double(weight_g)) AS weight_g"))
    )
    parcels = lookup_join(
        parcels,
        min_per_key(sellers, "seller_id", seller_state="seller_state"),
        "seller_id",
    )
    orders = lookup_join(
        orders,
        min_per_key(customers, "customer_id", customer_state="customer_state"),
        "customer_id",
    )
    return lookup_join(orders, parcels, "order_id").withColumn(
        "crosses_states", F.expr("seller_state <> customer_state")
    )


def _with_target_encoding(
    df: DataFrame,
    shipments: DataFrame,
    output_col: str,
    keys: Sequence[str],
    target: str,
    global_mean: float,
) -> DataFrame:
    """Add the leave-one-out mean ``target`` of past shipments with the same keys, smoothed toward ``global_mean``.

    Excluding a training row's own value prevents target leakage.
    """
    stats = shipments.groupBy(*keys).agg(
        F.sum(target).alias("_sum"), F.count(target).alias("_count")
    )
    total = (
        f"coalesce(_sum, 0) - coalesce({target}, 0) + {PRIOR_DELIVERIES * global_mean}D"
    )
    count = f"_count - int({target} IS NOT NULL) + {PRIOR_DELIVERIES}"
    return lookup_join(df, stats, keys, nulls_match=True).selectExpr(
        *df.columns, f"({total}) / ({count}) AS {output_col}"
    )
