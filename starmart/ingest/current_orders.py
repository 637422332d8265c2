"""The current state of every order, including late-arriving orders and status updates the watermark load drops."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.feeds import ORDERS
from starmart.sources.upserts import UpsertTable
from starmart.sources.warehouse import Warehouse

# The latest extract takes precedence. Within an extract, prefer the row furthest along in the order lifecycle.
_PRECEDENCE = (
    "extract_date",
    "order_delivered_customer_date",
    "order_delivered_carrier_date",
    "order_approved_at",
    "order_purchase_timestamp",
    "order_estimated_delivery_date",
    "order_status",
    "customer_id",
)


class CurrentOrders(UpsertTable):
    """The ``live.current_orders`` table: one raw row per order, with the date of the latest extract containing it."""

    def __init__(self, warehouse: Warehouse):
        schema = f"{ORDERS.schema}, extract_date date"
        super().__init__(
            warehouse, "live", "current_orders", schema, ORDERS.key, _PRECEDENCE
        )

    def merge_file(self, orders_df: DataFrame, extract_date: date | None) -> None:
        """Upsert one file without watermark filtering or quality checks. Undated rows have the lowest precedence."""
        updates_df = orders_df.select(
            *ORDERS.columns, F.lit(extract_date).cast("date").alias("extract_date")
        )
        self.merge(updates_df.filter("order_id IS NOT NULL"))
