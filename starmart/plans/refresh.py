"""Incremental refresh of the large fact tables.

The tables must be partitioned by purchase month. A refresh recomputes the rows affected by new data from the current
landing tables and replaces those partitions together. It is idempotent and safe to rerun after an interruption.
"""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import is_in_month, month_key
from starmart.models import staging
from starmart.models.marts import MONTH_COLUMN, with_purchase_month
from starmart.models.star import Star
from starmart.operators.joins import lookup_join
from starmart.runtime import run_concurrently, materialize_to_parquet
from starmart.sources.tables import PartitionedTable

_PURCHASE_TIME = "order_purchase_timestamp"


def merge_fact_orders(
    table: PartitionedTable,
    star: Star,
    order_ids: DataFrame,
    only_appended: bool = False,
) -> None:
    """Recompute the orders in ``order_ids``, which must be distinct, and upsert them into ``table``.

    Set ``only_appended`` if orders have only been appended since the table was written, as in an incremental load.
    Their landing rows then identify every affected partition, so no others are read. After a full reload, an order
    may have changed month with no record of the old one, so all partitions are searched for the order IDs.
    """
    orders = lookup_join(star["raw_orders"], order_ids, "order_id", "left_semi")
    subset = _filter_star_by_orders(
        star, orders, ("raw_order_items", "raw_order_payments", "raw_order_reviews")
    )
    updates = materialize_to_parquet(with_purchase_month(subset["fact_orders"]))
    existing = table.read()
    months = _distinct_months(updates.select(MONTH_COLUMN))
    if not only_appended:
        months |= _distinct_months(
            lookup_join(existing, order_ids, "order_id", "left_semi").select(
                MONTH_COLUMN
            )
        )
    in_months = F.col(MONTH_COLUMN).isin(list(months - {None})) | (
        F.col(MONTH_COLUMN).isNull() & F.lit(None in months)
    )
    unchanged = lookup_join(
        existing.filter(in_months), order_ids, "order_id", "left_anti"
    )
    table.replace_partitions(unchanged.unionByName(updates), months)


def refresh_order_item_partitions(
    table: PartitionedTable, star: Star, new_orders: DataFrame
) -> set[int | None]:
    """Rebuild the order item fact partitions that contain items of ``new_orders``, and return their months."""
    new_keys = staging.stg_orders(new_orders).select(
        "order_id", month_key("order_purchase_ts").alias(MONTH_COLUMN)
    )
    new_items = lookup_join(
        star["stg_order_items"],
        materialize_to_parquet(new_keys.distinct()),
        "order_id",
        "inner",
    )
    if months := _distinct_months(new_items.select(MONTH_COLUMN)):
        subset = _filter_star_by_orders(
            star, filter_orders_by_month(star, months), ["raw_order_items"]
        )
        table.replace_partitions(
            with_purchase_month(subset["fact_order_items"]), months
        )
    return months


def filter_orders_by_month(star: Star, months: Collection[int | None]) -> DataFrame:
    """Return the raw orders for ``months``, filtering on timestamp ranges so the scan can skip other row groups."""
    return star["raw_orders"].filter(
        reduce(or_, (is_in_month(_PURCHASE_TIME, month) for month in months))
    )


def _filter_star_by_orders(
    star: Star, orders: DataFrame, child_tables: Collection[str]
) -> Star:
    """Restrict the star to ``orders``. Materializing them gives Spark their size, so small batches avoid a shuffle."""
    orders = materialize_to_parquet(orders)
    keys = {"raw_customers": "customer_id"} | dict.fromkeys(child_tables, "order_id")

    def filter_table(name: str) -> DataFrame:
        return materialize_to_parquet(
            lookup_join(star[name], orders.select(keys[name]), keys[name], "left_semi")
        )

    return star.rebuilt_from(
        {"raw_orders": orders}
        | dict(zip(keys, run_concurrently(star.spark, filter_table, keys)))
    )


def _distinct_months(months_df: DataFrame) -> set[int | None]:
    return {month for (month,) in months_df.distinct().collect()}
