"""Tests for streaming jobs with incremental, out-of-order input, restarts and replayed micro-batches."""

import os
import random
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from starmart.ingest.control import AuditLog
from starmart.sources.extracts import stream_table
from starmart.sources.feeds import DATED_ORDERS, LOADED_AT, ORDERS
from starmart.streaming import jobs, order_loads, sinks
from starmart.streaming.order_loads import start_order_loads
from starmart.streaming.orders import latest_status
from tests import marketplace
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_reference_sql,
    collect_sorted_values,
)

STREAMED_TABLES = {
    jobs.stream_latest_order_status: ["order_extracts"],
    jobs.stream_daily_orders: ["raw_orders"],
    jobs.stream_fact_order_items: ["raw_order_items"],
    jobs.stream_payment_balance: ["raw_order_items", "raw_order_payments"],
    jobs.stream_quality_monitor: ["raw_order_items"],
}


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a stream after a micro-batch is written but before it is checkpointed."""
    original_start_stream = sinks.start_stream

    def start_failing_stream(stream, warehouse, name, write, every):
        def write_then_fail(batch_df, batch_id):
            write(batch_df, batch_id)
            raise RuntimeError("power cut")

        return original_start_stream(stream, warehouse, name, write_then_fail, every)

    def run_with_crash(run_stream):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            for module in (sinks, order_loads):
                patch.setattr(module, "start_stream", start_failing_stream)
            run_stream()

    return run_with_crash


def make_order(order_id, day) -> dict:
    return {
        "order_id": order_id,
        "customer_id": "c1",
        "order_purchase_timestamp": datetime(2024, 5, day),
    }


def read_landed_orders(warehouse):
    return warehouse.landing_table(DATED_ORDERS).read().drop(LOADED_AT)


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_result_is_independent_of_input_order_batching_and_restarts(
    spark, warehouse, crash, tmp_path, job
):
    tables = marketplace.generate_dirty_tables()
    streamed_tables = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    extract_path = marketplace.write_extract(tables, tmp_path)
    for rows in streamed_tables.values():
        random.Random(8).shuffle(rows)

    for batch_index in range(3):
        for name, rows in streamed_tables.items():
            marketplace.add_file(tmp_path, name, rows[batch_index::3])
        if batch_index == 1:
            crash(lambda: job(spark, extract_path, warehouse))
        else:
            result_df = job(spark, extract_path, warehouse)

    assert_same_rows(result_df.collect(), run_reference_sql(extract_path, job.__name__))


def test_later_order_item_micro_batch_does_not_reread_customers(
    spark, warehouse, tmp_path
):
    tables = marketplace.generate_clean_tables()
    order_items = tables["raw_order_items"]
    extract_path = marketplace.write_extract(
        tables | {"raw_order_items": order_items[::2]}, tmp_path
    )
    jobs.stream_fact_order_items(spark, extract_path, warehouse)
    marketplace.add_file(tmp_path, "raw_order_items", order_items[1::2])
    expected = run_reference_sql(extract_path, "stream_fact_order_items")

    (customers_file,) = (tmp_path / "raw_customers.parquet").iterdir()
    original_stat = customers_file.stat()
    customers_file.write_bytes(bytes(original_stat.st_size))
    os.utime(customers_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    assert_same_rows(
        jobs.stream_fact_order_items(spark, extract_path, warehouse).collect(), expected
    )


def test_running_stream_keeps_sql_view_current_across_compactions(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "BATCHES_PER_COMPACTION", 2)
    extract_path = marketplace.write_extract({}, tmp_path)
    changes = marketplace.generate_dirty_tables()["order_extracts"]
    status_stream = latest_status(stream_table(spark, extract_path, "order_extracts"))
    query = sinks.UpsertSink(
        status_stream, warehouse, "order_status", ["order_id"]
    ).start(every="100 milliseconds")
    try:
        for batch_index in range(3):
            marketplace.add_file(tmp_path, "order_extracts", changes[batch_index::3])
            query.processAllAvailable()
            current_df = spark.table(warehouse.name_of("live", "order_status")).drop(
                "batch_id"
            )
            assert_same_rows(
                current_df.collect(),
                run_reference_sql(extract_path, "stream_latest_order_status"),
            )
    finally:
        query.stop()


def test_on_time_duplicate_processed_last_retracts_late_arrival(
    spark, warehouse, tmp_path
):
    counts = []
    for load_day in (9, 3, 2):
        marketplace.add_file(
            tmp_path,
            "raw_orders",
            [make_order("o1", 1) | {LOADED_AT: datetime(2024, 5, load_day, 23)}],
        )
        counts += collect_sorted_rows(
            jobs.stream_daily_orders(spark, str(tmp_path), warehouse),
            "order_count",
            "late_arrivals",
        )

    assert counts == [(1, 1), (1, 0), (1, 0)]


def test_new_file_with_old_modification_time_is_processed(spark, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    for day in (1, 2):
        existing_files = set(tmp_path.rglob("*"))
        row = make_order(f"o{day}", day) | {LOADED_AT: datetime(2024, 5, 9)}
        marketplace.add_file(tmp_path, "raw_orders", [row])
        marketplace.write_csv(
            inbox / f"extract_date=2024-05-0{day}" / "orders.csv",
            list(ORDERS.columns),
            [row],
        )
        for file in set(tmp_path.rglob("*")) - existing_files if day == 2 else ():
            os.utime(file, (1e9, 1e9))
        daily_orders_df = jobs.stream_daily_orders(spark, str(tmp_path), warehouse)
        start_order_loads(warehouse, str(inbox)).awaitTermination()

    assert (daily_orders_df.count(), read_landed_orders(warehouse).count()) == (2, 2)


def test_streamed_deliveries_match_batch_load_and_are_audited_once(
    warehouse, rough_extract, crash, tmp_path
):
    extract_rows = marketplace.generate_dirty_tables()["order_extracts"]

    def write_delivery(day: date):
        rows = [row for row in extract_rows if row["extract_date"] == day]
        delivery_dir = tmp_path / f"extract_date={day}"
        marketplace.write_csv(
            delivery_dir / "part 1.csv", list(ORDERS.columns), rows[::2]
        )
        marketplace.write_csv(
            delivery_dir / "part 2.csv",
            list(ORDERS.columns)[::-1],
            rows[1::2],
            line_end="\r\n",
        )

    *backlog_dates, latest_date = marketplace.FILE_DATES
    for day in reversed(backlog_dates):
        write_delivery(day)
    crash(lambda: start_order_loads(warehouse, str(tmp_path)).awaitTermination())
    write_delivery(latest_date)
    start_order_loads(warehouse, str(tmp_path)).awaitTermination()

    assert_same_rows(
        read_landed_orders(warehouse).collect(),
        run_reference_sql(rough_extract, "load_orders_incremental"),
    )
    assert collect_sorted_rows(AuditLog(warehouse).table.read(), "id", "status") == [
        (1, "success"),
        (2, "failed"),
        (3, "success"),
    ]


def run_and_get_audit_statuses(warehouse, inbox) -> list[str]:
    start_order_loads(warehouse, str(inbox)).awaitTermination()
    return [
        status
        for _, status in collect_sorted_rows(
            AuditLog(warehouse).table.read(), "id", "status"
        )
    ]


@pytest.mark.parametrize("mended_name", ["b.csv", "b2.csv"])
def test_rejected_delivery_stays_in_inbox_and_loads_in_full_once_corrected(
    warehouse, tmp_path, mended_name
):
    delivery_dir = tmp_path / "extract_date=2024-05-09"
    columns = list(ORDERS.columns)
    marketplace.write_csv(delivery_dir / "a.csv", columns, [make_order("o1", 1)])
    marketplace.write_csv(delivery_dir / "b.csv", columns, [make_order(None, 2)])
    for _ in range(2):
        assert (
            run_and_get_audit_statuses(warehouse, tmp_path) == ["failed"]
            and read_landed_orders(warehouse).isEmpty()
        )

    (delivery_dir / "b.csv").unlink()
    marketplace.write_csv(delivery_dir / mended_name, columns, [make_order("o2", 2)])

    assert run_and_get_audit_statuses(warehouse, tmp_path) == ["failed", "success"]
    assert collect_sorted_values(read_landed_orders(warehouse), "order_id") == [
        "o1",
        "o2",
    ]


def test_corrected_file_is_not_loaded_while_invalid_file_remains(warehouse, tmp_path):
    for name, order_id, expected in (
        ("b.csv", None, ["failed"]),
        ("b2.csv", "o2", ["failed", "failed"]),
    ):
        marketplace.write_csv(
            tmp_path / "extract_date=2024-05-09" / name,
            list(ORDERS.columns),
            [make_order(order_id, 2)],
        )

        assert (
            run_and_get_audit_statuses(warehouse, tmp_path) == expected
            and read_landed_orders(warehouse).isEmpty()
        )


def test_audits_empty_and_misnamed_deliveries_and_preserves_embedded_newlines(
    warehouse, tmp_path
):
    inbox = tmp_path / "the inbox"
    columns = list(ORDERS.columns)
    marketplace.write_csv(inbox / "extract_date=2024-05-08" / "orders.csv", columns, [])
    marketplace.write_csv(
        inbox / "extract_date=2024-05-09" / "orders.csv",
        columns,
        [make_order("p\r\n2", 1)],
        "\r\n",
    )
    marketplace.write_csv(
        inbox / "extract_date=2024-13-01" / "orders.csv",
        columns,
        [make_order("lost", 2)],
    )

    assert run_and_get_audit_statuses(warehouse, inbox) == [
        "success",
        "success",
        "failed",
    ]
    assert (
        "2024-13-01 is not named"
        in collect_sorted_values(AuditLog(warehouse).table.read(), "error_message")[-1]
    )
    assert collect_sorted_values(read_landed_orders(warehouse), "order_id") == [
        "p\r\n2"
    ]
