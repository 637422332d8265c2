"""Reports on delivery times and on-time performance."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import hours_between, timestamp_ntz_literal, month_key
from starmart.functions.measures import to_money_total
from starmart.models.rules import IS_SALE, UNKNOWN
from starmart.operators.joins import min_per_key, lookup_join
from starmart.operators.percentiles import exact_percentiles
from starmart.runtime import checkpoint_dataframe

FULFILMENT_STAGES = {
    "approval": ("order_purchase_ts", "order_approved_ts"),
    "handling": ("order_approved_ts", "order_delivered_carrier_ts"),
    "transit": ("order_delivered_carrier_ts", "order_delivered_customer_ts"),
}


def delivery_by_route(
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    dim_sellers: DataFrame,
    dim_customers: DataFrame,
) -> DataFrame:
    """Aggregate delivery days and lateness by seller state and customer state, with one shipment per order and seller.

    Join inputs are deduplicated so that duplicate rows do not cause fan-out. The 90th percentile is computed from
    a histogram of whole days.
    """
    delivered = stg_orders.filter("delivery_days IS NOT NULL")
    deliveries = (
        lookup_join(
            delivered,
            dim_customers.select("customer_id", "customer_state").distinct(),
            "customer_id",
        )
        .select("order_id", "customer_state", "delivery_days", "was_late")
        .distinct()
    )
    shipments = lookup_join(
        stg_order_items.select("order_id", "seller_id").distinct(),
        deliveries,
        "order_id",
        "inner",
    )
    route_cols = ["seller_state", "customer_state"]
    histogram = (
        lookup_join(
            shipments,
            dim_sellers.select("seller_id", "seller_state").distinct(),
            "seller_id",
        )
        .groupBy(*route_cols, "delivery_days")
        .agg(
            F.count("*").alias("shipments"),
            F.count_if("was_late").alias("late"),
            F.count("was_late").alias("judged"),
        )
    )
    route_window = Window.partitionBy(*route_cols)
    cumulative_shipments = F.sum("shipments").over(
        route_window.orderBy("delivery_days")
    )
    return (
        histogram.withColumn(
            "covers_p90",
            cumulative_shipments * 10 >= F.sum("shipments").over(route_window) * 9,
        )
        .groupBy(*route_cols)
        .agg(
            F.sum("shipments").alias("shipment_count"),
            F.expr("sum(delivery_days * shipments) / sum(shipments) AS mean_days"),
            F.expr("min(delivery_days) FILTER (WHERE covers_p90) AS p90_days"),
            F.expr("try_divide(sum(late), sum(judged)) AS late_share"),
        )
    )


def fulfilment_stage_times(stg_orders: DataFrame) -> DataFrame:
    """Compute order counts and mean, median and p95 duration in hours per purchase month and fulfilment stage."""
    stage_structs = (
        F.struct(
            F.lit(stage).alias("stage"),
            hours_between(start_col, end_col).alias("hours"),
        )
        for stage, (start_col, end_col) in FULFILMENT_STAGES.items()
    )
    durations = (
        stg_orders.filter("order_purchase_ts IS NOT NULL")
        .select(
            month_key("order_purchase_ts").alias("purchase_month"),
            F.inline(F.array(*stage_structs)),
        )
        .withColumn("completed", F.expr("if(hours >= 0, hours, NULL)"))
    )
    return exact_percentiles(
        durations,
        ["purchase_month", "stage"],
        {"median_hours": ("completed", 0.5), "p95_hours": ("completed", 0.95)},
        measures={
            "order_count": F.count("*"),
            "completed_count": F.count("completed"),
            "negative_count": F.expr("count_if(hours < 0)"),
            "mean_hours": F.avg("completed"),
        },
    )


def delivery_percentiles(
    stg_orders: DataFrame, dim_customers: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery hours per customer state, with a relative rank error of 1 / ``accuracy``."""
    delivery_hours = hours_between("order_purchase_ts", "order_delivered_customer_ts")
    delivered = stg_orders.select("customer_id", delivery_hours.alias("hours")).filter(
        "hours IS NOT NULL"
    )
    return (
        lookup_join(
            delivered,
            min_per_key(dim_customers, "customer_id", customer_state="customer_state"),
            "customer_id",
        )
        .fillna(UNKNOWN, "customer_state")
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy).alias("hours"),
        )
        .selectExpr(
            "* EXCEPT (hours)",
            "hours[0] AS p50_hours",
            "hours[1] AS p90_hours",
            "hours[2] AS p99_hours",
        )
    )


def open_order_backlog(
    fact_orders: DataFrame, dim_date: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute the backlog of undelivered and overdue sales for each calendar day before ``as_of_date``.

    Each order contributes at most four daily deltas. A cumulative sum over those deltas avoids a range join.
    """
    order_intervals = fact_orders.filter(
        f"{IS_SALE} AND order_purchase_ts IS NOT NULL"
    ).selectExpr(
        "order_value",
        "date(order_purchase_ts) AS opened",
        f"coalesce(date(order_delivered_customer_ts), DATE '{as_of_date}') AS closed",
        "date(order_estimated_delivery_ts) + 1 AS due",
    )
    deltas = order_intervals.filter("opened < closed").selectExpr("""stack(4,
            opened,                                            1,  order_value,  0,
            closed,                                           -1, -order_value,  0,
            if(due < closed, greatest(due, opened), NULL),     0,         NULL,  1,
            if(due < closed, closed, NULL),                    0,         NULL, -1
        ) AS (calendar_date, orders, value, overdue)""")
    report_dates = dim_date.filter(f"calendar_date < DATE '{as_of_date}'").selectExpr(
        "calendar_date", "true AS reported"
    )
    daily_deltas = (
        deltas.filter("calendar_date IS NOT NULL")
        .unionByName(report_dates, allowMissingColumns=True)
        .groupBy("calendar_date")
        .agg(
            *(
                F.sum(delta_col).alias(delta_col)
                for delta_col in ("orders", "value", "overdue")
            ),
            F.bool_or("reported").alias("reported"),
        )
    )
    # An unpartitioned window is safe here because the input has only one row per day.
    cumulative_window = Window.orderBy("calendar_date")
    backlog = daily_deltas.select(
        "calendar_date",
        F.sum("orders").over(cumulative_window).alias("open_orders"),
        to_money_total(F.sum("value").over(cumulative_window)).alias("open_value"),
        F.sum("overdue").over(cumulative_window).alias("overdue_orders"),
        "reported",
    )
    return (
        backlog.filter("reported")
        .drop("reported")
        .fillna(0, ["open_orders", "overdue_orders"])
    )


def missed_shipping_limits(
    stg_order_items: DataFrame, stg_orders: DataFrame, now: datetime
) -> DataFrame:
    """Count each seller's sold line items due at the carrier before ``now``, and how many are late or unshipped."""
    due_items = stg_order_items.filter(
        F.col("shipping_limit_ts") < timestamp_ntz_literal(now)
    )
    hours_late = hours_between("shipping_limit_ts", "order_delivered_carrier_ts")
    return (
        lookup_join(due_items, stg_orders.filter(IS_SALE), "order_id", "inner")
        .select("seller_id", hours_late.alias("hours_late"))
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("due_lines"),
            F.expr("count_if(hours_late > 0) AS late_lines"),
            F.expr("count_if(hours_late IS NULL) AS unshipped_lines"),
            F.expr(
                "count_if(hours_late > 0 OR hours_late IS NULL) / count(*) AS missed_share"
            ),
            F.expr("avg(hours_late) FILTER (WHERE hours_late > 0) AS mean_hours_late"),
        )
    )


def review_scores_by_lateness(
    fact_reviews: DataFrame, stg_orders: DataFrame
) -> DataFrame:
    """Break down review scores, comment rates and response times by late, on-time and unknown delivery status."""
    lateness = stg_orders.groupBy("order_id").agg(F.bool_or("was_late").alias("late"))
    reviews = lookup_join(fact_reviews, lateness, "order_id").selectExpr(
        f"CASE WHEN late THEN 'late' WHEN NOT late THEN 'on_time' ELSE '{UNKNOWN}' END AS delivery",
        "review_score",
        "has_comment",
        "response_time_hours",
    )
    review_metrics = exact_percentiles(
        checkpoint_dataframe(reviews),
        ["delivery", "review_score"],
        {"median_response_hours": ("response_time_hours", 0.5)},
        measures={
            "review_count": F.count("*"),
            "comment_share": F.expr("avg(int(has_comment))"),
        },
    )
    score_share = F.col("review_count") / F.sum("review_count").over(
        Window.partitionBy("delivery")
    )
    return review_metrics.withColumn("score_share", score_share).select(
        "delivery",
        "review_score",
        "review_count",
        "score_share",
        "comment_share",
        "median_response_hours",
    )
