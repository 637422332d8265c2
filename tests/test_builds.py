from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from starmart.clock import DEFAULT_AS_OF, fixed_clock
from starmart.ingest.jobs import warehouse_setup
from starmart.models.marts import MONTH_COLUMN
from starmart.models.star import Star, write_partitioned_by_month
from starmart.operators.frames import create_small_dataframe
from starmart.plans import refresh
from starmart.plans.nightly import run_nightly
from starmart.quality.jobs import payment_reconciliation
from starmart.sources.warehouse import Warehouse
from tests import marketplace
from tests.support import assert_same_rows, final_plan, settings, run_reference_sql


def reopen_warehouse_after(warehouse: Warehouse, hours: int) -> Warehouse:
    """Reopen the warehouse with an empty catalog, simulating a new application started `hours` after DEFAULT_AS_OF."""
    clock = fixed_clock(DEFAULT_AS_OF + timedelta(hours=hours))
    return Warehouse(
        warehouse.spark, warehouse.location, clock, f"{warehouse.prefix}{hours}_"
    )


def statuses(stages) -> list[str]:
    return [stage.status for stage in stages]


def test_rejected_feed_stops_run_but_failed_assertion_keeps_marts(warehouse, tmp_path):
    tables = marketplace.generate_clean_tables()
    tables_with_duplicates = tables | {
        "raw_order_payments": tables["raw_order_payments"] * 2
    }
    unpaid_order_id = next(
        order["order_id"]
        for order in tables["raw_orders"]
        if order["order_status"] == "delivered"
    )
    incomplete_payments = {
        "raw_order_payments": [
            row
            for row in tables["raw_order_payments"]
            if row["order_id"] != unpaid_order_id
        ]
    }

    rejected_run = run_nightly(
        warehouse,
        marketplace.write_delivery(tables_with_duplicates, tmp_path / "first"),
    )
    retry_run = run_nightly(
        warehouse, marketplace.write_delivery(incomplete_payments, tmp_path / "second")
    )

    assert statuses(rejected_run) == ["failed", *["skipped"] * 4]
    assert retry_run[3:] == [
        ("test", "failed", 1, 1),
        ("summary", "skipped", None, None),
    ]
    assert Star.published_in(warehouse)["fact_orders"].count() == len(
        tables["raw_orders"]
    )


def test_payment_reconciliation_runs_on_loaded_warehouse_before_build(
    spark, warehouse, rough_extract
):
    warehouse_setup(spark, rough_extract, warehouse)

    discrepancies_df = payment_reconciliation(spark, warehouse.location)

    assert_same_rows(
        discrepancies_df.collect(),
        run_reference_sql(rough_extract, "payment_reconciliation"),
    )


def test_merge_moves_order_between_partitions_and_is_idempotent(
    spark, warehouse, clean_extract, tmp_path
):
    table = write_partitioned_by_month(
        warehouse, "fact_orders", Star.open(spark, clean_extract)["fact_orders"]
    )
    partitions_before = table.partitions()
    tables = marketplace.generate_clean_tables()
    tables["raw_orders"][0]["order_purchase_timestamp"] = None
    del tables["raw_orders"][1]
    updated_extract = marketplace.write_extract(tables, tmp_path)

    for _ in range(2):
        order_ids_df = create_small_dataframe(
            spark, [("o0",), ("o1",), (None,)], "order_id string"
        )
        refresh.merge_fact_orders(
            table, Star.open(spark, updated_extract), order_ids_df
        )
        assert_same_rows(
            table.read().drop(MONTH_COLUMN).collect(),
            run_reference_sql(updated_extract, "fact_orders"),
        )
    assert {
        month
        for month, path in table.partitions().items()
        if path != partitions_before.get(month)
    } == {202311, None}


def test_refresh_rewrites_only_partitions_with_new_order_items(
    spark, warehouse, tmp_path
):
    tables = marketplace.generate_clean_tables()
    order_without_items = {
        "order_id": "bare",
        "order_purchase_timestamp": datetime(2024, 2, 2),
    }
    tables["raw_orders"].append(tables["raw_orders"][0] | order_without_items)
    extract = marketplace.write_extract(tables, tmp_path)
    star = Star.open(spark, extract)
    new_orders_filter = "order_id IN ('o0', 'bare')"
    previous_star = star.rebuilt_from(
        {"raw_orders": star["raw_orders"].filter(f"NOT {new_orders_filter}")}
    )
    table = write_partitioned_by_month(
        warehouse, "fact_order_items", previous_star["fact_order_items"]
    )
    partitions_before = table.partitions()

    for _ in range(2):
        assert refresh.refresh_order_item_partitions(
            table, star, star["raw_orders"].filter(new_orders_filter)
        ) == {202311}
        assert_same_rows(
            table.read().drop(MONTH_COLUMN).collect(),
            run_reference_sql(extract, "fact_order_items"),
        )
    assert {
        month
        for month, path in table.partitions().items()
        if path != partitions_before[month]
    } == {202311}


def test_append_only_merge_reads_only_affected_partitions(
    spark, warehouse, clean_extract, tmp_path
):
    table = write_partitioned_by_month(
        warehouse, "fact_orders", Star.open(spark, clean_extract)["fact_orders"]
    )
    tables = marketplace.generate_clean_tables()
    tables["raw_orders"].append(
        tables["raw_orders"][0] | {"order_purchase_timestamp": datetime(2024, 2, 2)}
    )
    updated_extract = marketplace.write_extract(tables, tmp_path)
    (unaffected_file,) = Path(table.partitions()[202404].removeprefix("file:")).glob(
        "*.parquet"
    )
    original_bytes = unaffected_file.read_bytes()

    unaffected_file.write_bytes(b"unreadable")
    order_ids_df = create_small_dataframe(spark, [("o0",)], "order_id string")
    refresh.merge_fact_orders(
        table, Star.open(spark, updated_extract), order_ids_df, only_appended=True
    )
    unaffected_file.write_bytes(original_bytes)

    assert_same_rows(
        table.read().drop(MONTH_COLUMN).collect(),
        run_reference_sql(updated_extract, "fact_orders"),
    )


def test_month_filter_is_pushed_down_as_timestamp_ranges(spark, rough_extract):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(
            refresh.filter_orders_by_month(
                Star.open(spark, rough_extract), [202312, None]
            )
        )

    pushed_filters = plan.partition("PushedFilters")[2].replace(
        "order_purchase_timestamp", "t"
    )
    assert (
        "Or(And(GreaterThanOrEqual(t,2023-12-01T00:00),LessThan(t,2024-01-01T00:00)),IsNull(t))"
        in pushed_filters
    )
