"""Order status history (SCD Type 2), which the landing table and the order fact table do not retain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.cleaning import normalize_label


def build_status_history(extracts_df: DataFrame) -> DataFrame:
    """Return one row per order and status interval, from the extract date the status appeared to the date it changed.

    ``valid_to`` is null for the current status. If one file has several statuses for an order, the maximum is used.
    """
    # Duplicates are aggregated first, so each order's window partition has at most one row per file.
    order_window = Window.partitionBy("order_id").orderBy("valid_from")
    is_unchanged = (F.row_number().over(order_window) > 1) & F.equal_null(
        F.lag("order_status").over(order_window), "order_status"
    )
    return (
        extracts_df.filter("order_id IS NOT NULL")
        .groupBy("order_id", F.col("extract_date").alias("valid_from"))
        .agg(F.max(F.expr(normalize_label("order_status"))).alias("order_status"))
        .withColumn("unchanged", is_unchanged)
        .filter("NOT unchanged")
        .select(
            "order_id",
            "order_status",
            "valid_from",
            F.lead("valid_from").over(order_window).alias("valid_to"),
        )
    )
