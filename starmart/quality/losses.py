"""Reconciliation of rows that are silently dropped or duplicated between the landing tables and reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import to_money_total
from starmart.models.staging import ROW_FILTERS, RowFilter
from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join
from starmart.quality.assertions import (
    Models,
    NoRowsWhere,
    NotNull,
    Relationship,
    run_assertions,
)

_DIMENSIONS = {
    "customer_key": ("dim_customers", "customer_key"),
    "order_purchase_date_key": ("dim_date", "date_key"),
    "product_key": ("dim_products", "product_key"),
    "seller_key": ("dim_sellers", "seller_key"),
}
_FACT_FOREIGN_KEYS = {
    "fact_orders": ("customer_key", "order_purchase_date_key"),
    "fact_order_items": (
        "customer_key",
        "order_purchase_date_key",
        "product_key",
        "seller_key",
    ),
    "fact_payments": ("customer_key", "order_purchase_date_key"),
    "fact_reviews": ("customer_key", "order_purchase_date_key"),
}
# Cumulative join fan-out: rows per staged order item after each step of building fact_order_items.
_ROW_MULTIPLIER_BY_STEP = {
    "staged": "1",
    "unknown_orders": "least(order_rows, 1)",
    "repeated_orders": "order_rows",
    "repeated_customers": "customer_rows",
    "repeated_products": "customer_rows * product_rows",
    "repeated_sellers": "customer_rows * product_rows * seller_rows",
}


def count_staging_outcomes(models: Models) -> DataFrame:
    """Count each landing table's rows by staging outcome: kept, or the reason they were dropped."""
    outcomes = union_all(
        models[f"raw_{table}"].selectExpr(
            f"'{table}' AS table_name", f"{_outcome_case_sql(row_filter)} AS outcome"
        )
        for table, row_filter in ROW_FILTERS.items()
    )
    counts = outcomes.groupBy("table_name", "outcome").agg(
        F.count("*").alias("row_count")
    )
    return counts.withColumn(
        "share",
        F.col("row_count") / F.sum("row_count").over(Window.partitionBy("table_name")),
    )


def summarise_key_resolution(models: Models) -> DataFrame:
    """Count the rows with null, unmatched and resolved values for each foreign key of each fact table."""
    assertions = [
        assertion
        for fact, keys in _FACT_FOREIGN_KEYS.items()
        for key in keys
        for assertion in (
            NotNull(fact, key),
            NoRowsWhere(fact, key, "filled", f"{key} IS NOT NULL"),
            Relationship(fact, key, *_DIMENSIONS[key]),
        )
    ]
    grouped_results = run_assertions(models, assertions).groupBy(
        "model_name", "column_name"
    )
    return grouped_results.agg(
        *(
            F.expr(f"sum(failures) FILTER (WHERE test_name = '{test}') AS {test}")
            for test in ("not_null", "filled", "relationships")
        )
    ).selectExpr(
        "model_name AS fact_name",
        "column_name AS key_column",
        "not_null + filled AS row_count",
        "not_null AS null_keys",
        "relationships AS dangling_keys",
        "filled - relationships AS resolved_keys",
    )


def reconcile_line_fact(models: Models) -> DataFrame:
    """Reconcile staged order items with their fact table, returning the totals and deltas after each step.

    Duplicate keys are counted instead of joined, so this stays cheap even when the join fan-out would be large.
    """
    orders = (
        _with_match_counts(models["stg_orders"], models["dim_customers"], "customer")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("order_rows"),
            F.sum("customer_rows").alias("customer_rows"),
        )
    )
    items = lookup_join(models["stg_order_items"], orders, "order_id").fillna(
        0, ["order_rows", "customer_rows"]
    )
    items = _with_match_counts(
        _with_match_counts(items, models["dim_products"], "product"),
        models["dim_sellers"],
        "seller",
    )

    steps, previous_sql = [], "0"
    for position, (step, current_sql) in enumerate(_ROW_MULTIPLIER_BY_STEP.items(), 1):
        multiplier = F.expr(current_sql)
        delta = F.expr(f"{current_sql} - {previous_sql}")
        previous_sql = current_sql
        steps.append(
            F.struct(
                F.lit(position).alias("position"),
                F.lit(step).alias("step"),
                F.zeroifnull(F.sum(multiplier)).alias("line_count"),
                to_money_total(F.sum(multiplier * F.col("price"))).alias(
                    "merchandise_value"
                ),
                F.zeroifnull(F.sum(delta)).alias("line_change"),
                to_money_total(F.sum(delta * F.col("price"))).alias("value_change"),
            )
        )
    return items.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def _with_match_counts(df: DataFrame, dimension: DataFrame, entity: str) -> DataFrame:
    """Add ``<entity>_rows``: the number of rows a left join to the dimension would produce for each input row."""
    key_counts = dimension.groupBy(f"{entity}_id").agg(
        F.count("*").alias(f"{entity}_rows")
    )
    return lookup_join(df, key_counts, f"{entity}_id").fillna(1, f"{entity}_rows")


def _outcome_case_sql(row_filter: RowFilter) -> str:
    reasons = {f"NOT ({row_filter.has_ids})": "missing_id"}
    if row_filter.value:
        reasons |= {
            f"{row_filter.value} IS NULL": "missing_value",
            f"NOT ({row_filter.in_range})": "out_of_range",
        }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for condition, reason in reasons.items()
    )
    return f"CASE {when_clauses} ELSE 'kept' END"
