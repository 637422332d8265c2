"""Allocation of order payments to sellers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import to_money_total
from starmart.operators.joins import lookup_join
from starmart.operators.ranking import running_totals

_RECEIPT_KEY = ["order_id", "payment_type"]


def allocate_seller_shares(
    stg_order_payments: DataFrame, stg_order_items: DataFrame
) -> DataFrame:
    """Allocate payments to sellers per order and payment type, preserving totals with the largest remainder method.

    A seller's ``billed_value`` is the price plus freight of their line items, floored at zero. Shares are proportional
    to it, or equal if the order's billed total is zero. Each share is rounded down to cents, and the remaining cents go
    to the largest remainders, with ties broken by ascending seller id, nulls last. Orders without line items are
    allocated to a null seller, and orders without payments produce no rows. Ranking is range-partitioned, so an order
    with very many sellers is distributed across tasks.
    """
    shares = _allocation_weights(stg_order_payments, stg_order_items).selectExpr(
        *_RECEIPT_KEY,
        "seller_id",
        "billed_value",
        "paid_cents",
        "paid_cents * weight div total_weight AS cents",
        "paid_cents * weight % total_weight AS remainder",
    )
    ranked = running_totals(
        shares,
        [*_RECEIPT_KEY, F.desc("remainder"), F.asc_nulls_last("seller_id")],
        "cents",
    )
    remaining_cents = F.max("paid_cents") - F.sum("cents")
    cutoffs = ranked.groupBy(*_RECEIPT_KEY).agg(
        (F.min("position") + remaining_cents).alias("cutoff")
    )
    paid_value = to_money_total(
        F.expr("(cents + int(position < cutoff)) * 0.01")
    ).alias("paid_value")
    shares_with_cutoff = lookup_join(
        ranked, cutoffs, _RECEIPT_KEY, "inner", nulls_match=True
    )
    return shares_with_cutoff.select(
        *_RECEIPT_KEY, "seller_id", "billed_value", paid_value
    )


def _allocation_weights(payments: DataFrame, line_items: DataFrame) -> DataFrame:
    """Return the ``paid_cents`` to allocate and the allocation ``weight`` per order, payment type and seller."""
    billed_value = F.expr("greatest(sum(price + coalesce(freight_value, 0)), 0)")
    bills = line_items.groupBy("order_id", "seller_id").agg(
        to_money_total(billed_value).alias("billed_value")
    )
    orders = bills.groupBy("order_id").agg(
        F.count("*").alias("sellers"), F.sum("billed_value").alias("order_total")
    )
    paid_totals = payments.groupBy(*_RECEIPT_KEY).agg(
        F.expr(f"{_to_cents_sql('sum(payment_value)')} AS paid_cents")
    )
    receipts = lookup_join(paid_totals, orders, "order_id")

    unmatched = receipts.filter("sellers IS NULL").withColumn(
        "billed_value", to_money_total(F.lit(0))
    )
    allocations = lookup_join(bills, receipts, "order_id", "inner").unionByName(
        unmatched, allowMissingColumns=True
    )
    return allocations.selectExpr(
        "*",
        f"if(order_total > 0, {_to_cents_sql('billed_value')}, 1) AS weight",
        f"if(order_total > 0, {_to_cents_sql('order_total')}, coalesce(sellers, 1)) AS total_weight",
    )


def _to_cents_sql(amount_expr: str) -> str:
    """Return SQL that converts an amount to cents as a decimal, since multiplying two amounts can overflow a long."""
    return f"CAST({amount_expr} * 100 AS decimal(24))"
