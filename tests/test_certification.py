"""Tests for quarantining invalid orders together with their child rows."""

from decimal import Decimal

import pytest

from starmart import cli
from starmart.ingest.control import AuditLog
from starmart.ingest.quarantine import quarantine_table
from starmart.models.star import Star
from starmart.plans.certification import publish_certified
from starmart.sources import feeds
from tests import marketplace
from tests.support import collect_sorted_rows, collect_sorted_values


def first(tables, table: str, **filters) -> dict:
    return next(row for row in tables[f"raw_{table}"] if filters.items() <= row.items())


def test_quarantines_invalid_orders_with_child_rows_and_publishes_valid_orders(
    spark, warehouse, tmp_path
):
    tables = marketplace.generate_clean_tables(orders=12)
    first(tables, "customers", customer_id="c0")["customer_state"] = None
    first(tables, "order_items", order_id="o0")["product_id"] = "unlisted"
    first(tables, "order_items", order_id="o1")["product_id"] = "unlisted"
    tables["raw_order_payments"].append(
        first(tables, "order_payments", order_id="o2") | {"payment_sequential": "01"}
    )
    first(tables, "order_payments", order_id="o3")["payment_type"] = "barter"
    first(tables, "order_items", order_id="o4")["freight_value"] = Decimal(-9000)
    for order_id, overpayment in (("o5", "1.01"), ("o6", "1.00")):
        first(tables, "orders", order_id=order_id)["order_status"] = "shipped"
        first(tables, "order_payments", order_id=order_id)["payment_value"] += Decimal(
            overpayment
        )
    delivery_dir = marketplace.write_delivery(tables, tmp_path)

    assert (
        cli.main(
            ["certify", warehouse.location, delivery_dir, "--prefix", warehouse.prefix],
            spark,
        )
        == 0
    )

    reasons = [
        "no_customer",
        "unknown_product",
        "repeated_number",
        "bad_payment_type",
        "negative_value",
        "unbalanced",
    ]
    reason_by_order_id = {f"o{index}": reason for index, reason in enumerate(reasons)}
    assert (
        dict(
            collect_sorted_rows(
                quarantine_table(warehouse, feeds.ORDERS).read(), "order_id", "reason"
            )
        )
        == reason_by_order_id
    )
    for feed in (feeds.ORDER_ITEMS, feeds.ORDER_PAYMENTS, feeds.ORDER_REVIEWS):
        expected_order_ids = sorted(
            row["order_id"]
            for row in tables[feed.landing_name]
            if row["order_id"] in reason_by_order_id
        )
        quarantined_rows = collect_sorted_rows(
            quarantine_table(warehouse, feed).read(), "order_id", "reason"
        )
        assert quarantined_rows == [
            (order_id, "no_certified_order") for order_id in expected_order_ids
        ]
    assert set(
        collect_sorted_values(Star.stored_in(warehouse)["fact_orders"], "order_id")
    ) == {f"o{n}" for n in range(6, 12)}
    audit_rows = collect_sorted_rows(
        AuditLog(warehouse).table.read(), "source_table", "rows_extracted"
    )
    assert audit_rows == sorted(
        (feed.source_table, len(tables[feed.landing_name])) for feed in feeds.FEEDS
    )


def test_rejects_incomplete_delivery(warehouse):
    with pytest.raises(ValueError, match="lacks"):
        publish_certified(warehouse, {})
