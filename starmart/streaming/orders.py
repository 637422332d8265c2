"""Running aggregations of orders, order items and payments, independent of arrival order and batch boundaries.

No event-time watermark is set: rows can arrive weeks late and must still be counted, so state is retained indefinitely
and should use the RocksDB state store. Every function also accepts batch DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.cleaning import normalize_label
from starmart.functions.measures import to_money_total
from starmart.models import staging
from starmart.models.rules import LINE_TOTAL, PAYMENT_TOLERANCE
from starmart.operators.joins import lookup_join
from starmart.sources.feeds import LOADED_AT
from starmart.streaming.deduplication import deduplicate_stream

DAILY_KEY = ("purchase_date", "order_status")


def latest_status(order_changes: DataFrame) -> DataFrame:
    """Return each order's status from its latest extract, with first and last seen dates and row and status counts."""
    changes = order_changes.filter("order_id IS NOT NULL").withColumn(
        "status", F.expr(normalize_label("order_status"))
    )
    return changes.groupBy("order_id").agg(
        F.expr("max(struct(extract_date, status)).status AS order_status"),
        F.min("extract_date").alias("first_seen"),
        F.max("extract_date").alias("last_seen"),
        F.count("*").alias("row_count"),
        # Streaming does not support distinct counts. The set stays small because an order has only a few statuses.
        F.expr("bigint(size(collect_set(status))) AS status_count"),
    )


def deduplicate_order_events(raw_orders: DataFrame, grace_days: int = 2) -> DataFrame:
    """Emit ``seen`` and ``on time`` events, each at most once per purchase date, status and order.

    A row is on time if it was received within ``grace_days`` of its purchase. ``sighting`` holds the event type.
    """
    orders = raw_orders.filter(
        f"{staging.ROW_FILTERS['orders'].keeps} AND order_purchase_timestamp IS NOT NULL"
    )
    is_on_time = f"datediff({LOADED_AT}, order_purchase_timestamp) <= {grace_days}"
    return deduplicate_stream(
        orders.selectExpr(
            "date(order_purchase_timestamp) AS purchase_date",
            f"{normalize_label('order_status')} AS order_status",
            "order_id",
            f"explode(if({is_on_time}, array('seen', 'on time'), array('seen'))) AS sighting",
        )
    )


def daily_orders(sightings: DataFrame) -> DataFrame:
    """Aggregate ``deduplicate_order_events`` output into order and late-arrival deltas per purchase date and status.

    An order counts as late until it has an ``on time`` event, so an on-time duplicate read last still corrects the count.
    """
    return sightings.groupBy(*DAILY_KEY).agg(
        F.expr("count_if(sighting = 'seen') AS order_count"),
        F.expr("sum(if(sighting = 'seen', 1, -1)) AS late_arrivals"),
    )


def payment_balance(
    raw_order_items: DataFrame, raw_order_payments: DataFrame
) -> DataFrame:
    """Total each order's items and payments, and classify the order as underpaid, overpaid or settled.

    The two streams are unioned and aggregated instead of joined, so state holds one row per order, not every input row.
    """
    items = staging.stg_order_items(raw_order_items)
    payments = staging.stg_order_payments(raw_order_payments)
    entries = items.selectExpr(
        "order_id", "true AS is_line", f"{LINE_TOTAL} AS amount"
    ).unionByName(
        payments.selectExpr("order_id", "false AS is_line", "payment_value AS amount")
    )
    totals = entries.groupBy("order_id").agg(
        F.expr("count_if(is_line) AS line_count"),
        F.expr("count_if(NOT is_line) AS payment_count"),
        to_money_total(F.expr("sum(if(is_line, amount, NULL))")).alias("order_value"),
        to_money_total(F.expr("sum(if(is_line, NULL, amount))")).alias("payment_value"),
    )
    return totals.selectExpr(
        "*",
        f"""CASE WHEN order_value - payment_value > {PAYMENT_TOLERANCE} THEN 'underpaid'
                 WHEN payment_value - order_value > {PAYMENT_TOLERANCE} THEN 'overpaid'
                 ELSE 'settled' END AS balance""",
    )


def line_faults(raw_order_items: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Count each seller's order items in a batch, and those with a missing ID, invalid price or unknown product.

    Items are pre-aggregated before the product join, so a hot product key is looked up once per seller.
    """
    item_counts = raw_order_items.groupBy(
        "seller_id",
        "product_id",
        F.expr("order_id IS NULL OR product_id IS NULL").alias("lacks_id"),
        F.expr("price IS NULL OR price < 0").alias("lacks_price"),
    ).agg(F.count("*").alias("lines"))
    known_products = (
        raw_products.select("product_id").distinct().withColumn("listed", F.lit(True))
    )
    violation_conditions = {
        "missing_ids": "lacks_id",
        "bad_prices": "lacks_price",
        "unknown_products": "unlisted",
        "bad_rows": "lacks_id OR lacks_price OR unlisted",
    }
    return (
        lookup_join(item_counts, known_products, "product_id")
        .withColumn("unlisted", F.expr("product_id IS NOT NULL AND listed IS NULL"))
        .groupBy("seller_id")
        .agg(
            F.sum("lines").alias("row_count"),
            *(
                F.expr(f"sum(if({condition}, lines, 0)) AS {name}")
                for name, condition in violation_conditions.items()
            ),
        )
    )
