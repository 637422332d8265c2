"""Customer reports based on ``customer_unique_id``, since every order gets a new ``customer_id``."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_key
from starmart.functions.measures import distinct_sketch, to_money_total
from starmart.models.rules import IS_SALE, UNKNOWN, get_unique_customer_ids
from starmart.operators.joins import lookup_join


def lifetime_value(
    fact_orders: DataFrame, dim_customers: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute order count, spend, first and last purchase, recency and longest purchase gap per unique customer."""
    customer_metrics = (
        _sales_with_unique_customer_id(fact_orders, dim_customers)
        .groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            to_money_total(F.sum("order_value")).alias("lifetime_value"),
            F.min("order_purchase_ts").alias("first_purchase_ts"),
            F.max("order_purchase_ts").alias("last_purchase_ts"),
            # The array is bounded at one element per calendar day, regardless of the customer's order count.
            F.expr("sort_array(collect_set(date(order_purchase_ts))) AS days"),
        )
    )
    return customer_metrics.selectExpr(
        "* EXCEPT (days)",
        f"datediff(DATE '{as_of_date}', last_purchase_ts) AS recency_days",
        "array_max(transform(days, (day, index) -> datediff(day, get(days, index - 1)))) AS longest_gap_days",
    )


def cohort_retention(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Compute customer retention by first-purchase month and number of months since that month."""
    active_months = (
        _sales_with_unique_customer_id(fact_orders, dim_customers)
        .selectExpr("customer_unique_id", "trunc(order_purchase_ts, 'month') AS month")
        .distinct()
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_unique_id"))
        )
    )
    active_counts = active_months.groupBy(
        month_key("first_month").alias("cohort_month"),
        F.months_between("month", "first_month").cast("int").alias("months_since"),
    ).agg(F.count("*").alias("active_persons"))
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohorts = active_counts.withColumn(
        "cohort_size", F.max("active_persons").over(Window.partitionBy("cohort_month"))
    )
    return cohorts.withColumn(
        "retention", F.col("active_persons") / F.col("cohort_size")
    )


def distinct_buyers(stg_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month and state, per month, per state and overall; null marks a total.

    Totals merge the per-group HLL sketches, so each counts a buyer once and the orders are scanned only once.
    """
    buyers = dim_customers.filter("customer_unique_id IS NOT NULL").fillna(
        UNKNOWN, "customer_state"
    )
    sketches = (
        lookup_join(
            stg_orders.filter("order_purchase_ts IS NOT NULL"),
            buyers,
            "customer_id",
            "inner",
        )
        .groupBy(
            month_key("order_purchase_ts").alias("purchase_month"), "customer_state"
        )
        .agg(
            F.count("*").alias("matches"),
            F.expr(f"{distinct_sketch('customer_unique_id')} AS sketch"),
        )
    )
    return sketches.cube("purchase_month", "customer_state").agg(
        F.sum("matches").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_buyers"),
    )


def _sales_with_unique_customer_id(
    fact_orders: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    sales = fact_orders.filter(f"{IS_SALE} AND order_purchase_ts IS NOT NULL")
    return lookup_join(
        sales,
        get_unique_customer_ids(dim_customers, "customer_key"),
        "customer_key",
        "inner",
    )
