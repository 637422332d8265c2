"""Sales reports by day, category, location, product, seller and payment type.

Window functions run over pre-aggregated rows (by day, month or category), never directly over the fact tables.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_of_date_key
from starmart.functions.measures import to_money_total, safe_divide
from starmart.models.marts import build_calendar_attributes
from starmart.models.rules import IS_SALE, UNKNOWN, get_product_categories
from starmart.operators.joins import min_per_key, lookup_join
from starmart.operators.ranking import running_totals, top_per_group
from starmart.runtime import materialize_to_parquet


def order_calendar(stg_orders: DataFrame) -> DataFrame:
    """Build a calendar from the first purchase through the last, with daily order counts across all statuses.

    Unlike the date dimension, it has no fixed start date, so no order falls outside its range.
    """
    daily_counts = stg_orders.groupBy(
        F.to_date("order_purchase_ts").alias("calendar_date")
    ).count()
    date_range = daily_counts.agg(
        F.sequence(F.min("calendar_date"), F.max("calendar_date")).alias("days")
    )
    calendar = build_calendar_attributes(
        date_range.select(F.explode("days").alias("calendar_date"))
    )
    return calendar.join(daily_counts, "calendar_date", "left").selectExpr(
        *calendar.columns, "coalesce(count, 0) AS order_count"
    )


def daily_sales(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute daily sales with rolling seven-day and year-to-date totals, including days with no sales."""
    sales = (
        fact_orders.filter(IS_SALE)
        .groupBy(F.col("order_purchase_date_key").alias("date_key"))
        .agg(F.count("*").alias("orders"), F.sum("order_value").alias("sold"))
    )
    rolling_7d_window = Window.orderBy("calendar_date").rowsBetween(-6, 0)
    ytd_window = Window.partitionBy("year").orderBy("calendar_date")
    return dim_date.join(sales, "date_key", "left").select(
        "calendar_date",
        "is_weekend",
        F.expr("coalesce(orders, 0) AS order_count"),
        to_money_total("sold").alias("revenue"),
        to_money_total(F.sum("sold").over(rolling_7d_window)).alias("revenue_7d"),
        to_money_total(F.sum("sold").over(ytd_window)).alias("revenue_ytd"),
    )


def monthly_category_revenue(
    fact_order_items: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Compute revenue by calendar month and category, with share of monthly revenue and month-over-month growth."""
    line_items = fact_order_items.filter(
        f"{IS_SALE} AND order_purchase_date_key IS NOT NULL"
    )
    monthly_sales = (
        lookup_join(
            line_items,
            get_product_categories(dim_products, "product_key"),
            "product_key",
        )
        .fillna(UNKNOWN, "category")
        .groupBy(
            month_of_date_key("order_purchase_date_key").alias("purchase_month"),
            "category",
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("price").alias("revenue"),
        )
    )
    month_index = F.expr("purchase_month DIV 100 * 12 + purchase_month % 100")
    previous_revenue = F.sum("revenue").over(
        Window.partitionBy("category").orderBy(month_index).rangeBetween(-1, -1)
    )
    return monthly_sales.withColumn(
        "month_before", to_money_total(previous_revenue)
    ).select(
        *monthly_sales.columns,
        safe_divide(
            "revenue", F.sum("revenue").over(Window.partitionBy("purchase_month"))
        ).alias("revenue_share"),
        safe_divide(F.expr("revenue - month_before"), "month_before").alias("growth"),
    )


def sales_by_geography(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Aggregate sales by customer city, with state subtotals and a grand total."""
    geo_cols = ["customer_state", "customer_city"]
    customers = dim_customers.fillna(UNKNOWN, geo_cols).withColumn(
        "place", F.struct(*geo_cols)
    )
    city_sales = (
        lookup_join(
            fact_orders.filter(IS_SALE),
            min_per_key(customers, "customer_key", place="place"),
            "customer_key",
        )
        .select("place.*", "order_value")
        .fillna(UNKNOWN, geo_cols)
        .groupBy(*geo_cols)
        .agg(F.count("*").alias("orders"), F.sum("order_value").alias("sold"))
    )
    sales_rollup = city_sales.rollup(*geo_cols).agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS geo_level"
        ),
        F.sum("orders").alias("order_count"),
        to_money_total(F.sum("sold")).alias("revenue"),
    )
    return sales_rollup.select(
        "geo_level",
        *geo_cols,
        "order_count",
        "revenue",
        safe_divide("revenue", "order_count").alias("avg_order_value"),
    )


def top_products(
    fact_order_items: DataFrame, dim_products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each category."""
    sales = (
        _product_sales(fact_order_items)
        .groupBy("product_key")
        .agg(
            F.count("*").alias("units"),
            F.sum("price").alias("revenue"),
            F.count_distinct("seller_key").alias("seller_count"),
        )
    )
    products = min_per_key(
        dim_products,
        "product_key",
        product_id="product_id",
        category="product_category_name_english",
    )
    ranked = top_per_group(
        sales.join(products, "product_key"),
        ["category"],
        [F.desc("revenue"), "product_id"],
        top_n,
    )
    return ranked.select(
        "category", "position", "product_id", "units", "revenue", "seller_count"
    )


def revenue_concentration(
    fact_order_items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by descending revenue: class A covers the first ``a_percent``, B up to ``b_percent``, C the rest."""
    product_revenue = (
        _product_sales(fact_order_items)
        .groupBy("product_key")
        .agg(F.sum("price").alias("revenue"))
    )
    return running_totals(
        product_revenue, [F.desc("revenue"), "product_key"], "revenue"
    ).select(
        "product_key",
        "position",
        "revenue",
        to_money_total("running_total").alias("cumulative_revenue"),
        safe_divide("running_total", "grand_total").alias("cumulative_share"),
        F.expr(
            f"""CASE WHEN (running_total - revenue) * 100 < grand_total * {a_percent} THEN 'A'
                     WHEN (running_total - revenue) * 100 < grand_total * {b_percent} THEN 'B'
                     ELSE 'C' END AS abc_class"""
        ),
    )


def seller_scorecard(
    fact_order_items: DataFrame, fact_orders: DataFrame, dim_sellers: DataFrame
) -> DataFrame:
    """Compute each seller's volume, plus cancellation, lateness and review metrics for orders with their items."""
    order_outcomes = fact_orders.groupBy("order_id").agg(
        F.expr("bool_or(order_status = 'canceled') AS canceled"),
        F.bool_or("was_late").alias("late"),
        F.max("avg_review_score").alias("score"),
    )
    # Aggregate to both the seller-order and seller-product grains in a single pass over the line items.
    grains = [["seller_key", "order_id"], ["seller_key", "product_key"]]
    aggregates = materialize_to_parquet(
        fact_order_items.filter("seller_key IS NOT NULL")
        .groupingSets(grains, "seller_key", "order_id", "product_key")
        .agg(F.count("*").alias("lines"), F.sum("price").alias("sold"))
    )
    metrics = (
        lookup_join(
            aggregates.filter("order_id IS NOT NULL"), order_outcomes, "order_id"
        )
        .unionByName(aggregates.filter("order_id IS NULL"), allowMissingColumns=True)
        .groupBy("seller_key")
        .agg(
            F.expr("sum(lines) FILTER (WHERE order_id IS NOT NULL) AS line_count"),
            to_money_total(
                F.expr("sum(sold) FILTER (WHERE order_id IS NOT NULL)")
            ).alias("merchandise_value"),
            F.count("product_key").alias("product_count"),
            F.count("order_id").alias("order_count"),
            F.count_if("canceled").alias("canceled_orders"),
            F.count_if("late").alias("late_orders"),
            F.expr("avg(int(late)) AS late_share"),
            F.avg("score").alias("avg_review_score"),
        )
    )
    return (
        min_per_key(dim_sellers, "seller_key", seller_id="seller_id")
        .join(metrics, "seller_key")
        .drop("seller_key")
    )


def payment_mix(fact_payments: DataFrame) -> DataFrame:
    """Aggregate payments by month and type: value, monthly share, instalments and orders with mixed payment types."""
    group_cols = ["purchase_month", "payment_type"]
    per_order = (
        fact_payments.withColumn(
            "purchase_month", month_of_date_key("order_purchase_date_key")
        )
        .groupBy("order_id", *group_cols)
        .agg(
            F.count("*").alias("payments"),
            F.sum("payment_value").alias("paid"),
            F.sum("payment_installments").alias("installments"),
            F.count("payment_installments").alias("with_installments"),
        )
    )
    window = Window.partitionBy("order_id")
    monthly_payments = (
        per_order.withColumn(
            "mixed",
            F.min("payment_type").over(window) < F.max("payment_type").over(window),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("payments").alias("payment_count"),
            F.count("*").alias("order_count"),
            to_money_total(F.sum("paid")).alias("paid_value"),
            safe_divide(F.sum("installments"), F.sum("with_installments")).alias(
                "avg_installments"
            ),
            F.count_if("mixed").alias("mixed_orders"),
        )
    )
    value_share = safe_divide(
        "paid_value", F.sum("paid_value").over(Window.partitionBy("purchase_month"))
    )
    return monthly_payments.withColumn("value_share", value_share).select(
        *group_cols,
        "payment_count",
        "order_count",
        "paid_value",
        "value_share",
        "avg_installments",
        "mixed_orders",
    )


def _product_sales(fact_order_items: DataFrame) -> DataFrame:
    return fact_order_items.filter(f"{IS_SALE} AND product_key IS NOT NULL")
