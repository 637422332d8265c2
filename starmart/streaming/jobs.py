"""Streaming jobs over an extract. Each processes the available files, stops, and returns its output table.

When rerun with the same ``warehouse``, a job resumes from its checkpoint and reads only new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.measures import safe_divide
from starmart.sources.extracts import read_table, stream_table
from starmart.sources.warehouse import Warehouse
from starmart.streaming import orders
from starmart.streaming.line_fact import LINE_FACT_SCHEMA, LineFactBuilder
from starmart.streaming.sinks import AppendSink, TotalsSink, UpsertSink


def stream_latest_order_status(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest status of each order from change records that may arrive out of order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    statuses = orders.latest_status(stream_table(spark, folder, "order_extracts"))
    return UpsertSink(statuses, warehouse, "order_status", ["order_id"]).catch_up()


def stream_daily_orders(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count orders by purchase date and status, ignoring duplicates and including late arrivals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    order_events = orders.deduplicate_order_events(
        stream_table(spark, folder, "raw_orders")
    )
    return TotalsSink(
        order_events, warehouse, "daily_orders", orders.DAILY_KEY, orders.daily_orders
    ).catch_up()


def stream_fact_order_items(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the order items fact table with the batch models, from streamed items and static orders and dimensions."""
    warehouse = warehouse or Warehouse.scratch(spark)
    order_items = stream_table(spark, folder, "raw_order_items")
    build_fact = LineFactBuilder(warehouse, folder)
    return AppendSink(
        order_items, warehouse, "fact_order_items", build_fact, LINE_FACT_SCHEMA
    ).catch_up()


def stream_payment_balance(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the running balance of each order from its items and payments, regardless of arrival order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    balances = orders.payment_balance(
        stream_table(spark, folder, "raw_order_items"),
        stream_table(spark, folder, "raw_order_payments"),
    )
    return UpsertSink(balances, warehouse, "payment_balance", ["order_id"]).catch_up()


def stream_quality_monitor(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track the running count and share of invalid order items for each seller."""
    warehouse = warehouse or Warehouse.scratch(spark)
    order_items = stream_table(spark, folder, "raw_order_items")
    count_violations = partial(
        orders.line_faults, raw_products=read_table(spark, folder, "raw_products")
    )
    counts = TotalsSink(
        order_items, warehouse, "line_faults", ["seller_id"], count_violations
    ).catch_up()
    return counts.withColumn("bad_share", safe_divide("bad_rows", "row_count"))
