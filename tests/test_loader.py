import gzip
from datetime import datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from starmart.clock import DEFAULT_AS_OF
from starmart.ingest import jobs
from starmart.ingest.control import INITIAL_WATERMARK, LoadOutcome
from starmart.ingest.dated_files import DatedFiles
from starmart.ingest.loader import Loader
from starmart.ingest.quarantine import (
    RECORD_COLUMNS,
    load_folder_leniently,
    load_good_rows,
    quarantine_table,
)
from starmart.ingest.restart_drill import (
    AFTER_APPEND,
    BEFORE_APPEND,
    SimulatedCrash,
    FaultInjectingLoader,
)
from starmart.quality.checks import row_rule
from starmart.sources.extracts import read_table
from starmart.sources.feeds import ORDER_REVIEWS, ORDERS, PRODUCTS, SELLERS
from tests import marketplace
from tests.support import (
    create_feed_df,
    final_plan,
    collect_sorted_rows,
    collect_sorted_values,
)

NOON = datetime(2024, 5, 1, 12)
SECOND = timedelta(seconds=1)


@pytest.fixture
def loader(warehouse):
    return Loader(warehouse, (ORDERS, SELLERS, PRODUCTS))


def make_order(order_id, purchased_at=NOON, **columns) -> dict:
    return {
        "order_id": order_id,
        "customer_id": "c1",
        "order_purchase_timestamp": purchased_at,
    } | columns


def load(loader, feed, *rows, **options) -> LoadOutcome:
    return loader.load(
        feed, create_feed_df(loader.warehouse.spark, feed, *rows), **options
    )


def get_landed_ids(loader, feed) -> list[str]:
    return collect_sorted_values(
        loader.warehouse.landing_table(feed).read(), feed.key[0]
    )


def test_only_rows_strictly_after_watermark_are_validated_and_loaded(loader):
    load(loader, ORDERS, make_order("first"))
    skipped_rows = [
        make_order("tie"),
        make_order(None, NOON - SECOND),
        make_order("untimed", None, order_status="lost"),
    ]

    outcome = load(loader, ORDERS, *skipped_rows, make_order("new", NOON + SECOND))

    assert outcome == LoadOutcome(1, 1, 0, "success")
    assert get_landed_ids(loader, ORDERS) == ["first", "new"]
    assert collect_sorted_rows(loader.watermarks.table.read()) == [
        (
            "raw.orders",
            "order_purchase_timestamp",
            NOON + SECOND,
            DEFAULT_AS_OF,
            1,
            "success",
        )
    ]


def test_empty_batch_succeeds_and_id_with_newer_timestamp_is_appended_again(loader):
    outcomes = [
        load(loader, ORDERS, make_order("o1", purchased_at))
        for purchased_at in (NOON, NOON, NOON + SECOND)
    ]

    assert [(outcome.status, outcome.rows_loaded) for outcome in outcomes] == [
        ("success", n) for n in (1, 0, 1)
    ]
    assert get_landed_ids(loader, ORDERS) == ["o1", "o1"]
    assert collect_sorted_values(loader.audit_log.table.read(), "id") == [1, 2, 3]
    assert collect_sorted_values(loader.check_log.table.read(), "id") == list(
        range(1, 16)
    )


def test_invalid_row_fails_batch_without_advancing_watermark(loader):
    outcome = load(
        loader, ORDERS, make_order("good"), make_order("bad", order_status="Delivered")
    )

    assert outcome[:4] == (2, 0, 1, "failed")
    assert get_landed_ids(loader, ORDERS) == []
    assert loader.watermarks.value(ORDERS) == INITIAL_WATERMARK


def test_full_refresh_overwrites_table_and_can_rewind_watermark(loader):
    load(loader, ORDERS, make_order("recent"))

    load(loader, ORDERS, make_order("older", NOON - SECOND), full_refresh=True)
    assert (get_landed_ids(loader, ORDERS), loader.watermarks.value(ORDERS)) == (
        ["older"],
        NOON - SECOND,
    )
    load(loader, ORDERS, make_order("untimed", None), full_refresh=True)
    assert get_landed_ids(loader, ORDERS) == ["older"]
    load(loader, ORDERS, full_refresh=True)
    assert (get_landed_ids(loader, ORDERS), loader.watermarks.value(ORDERS)) == (
        [],
        NOON - SECOND,
    )


def test_rejected_snapshot_preserves_existing_rows_and_reports_errors(loader):
    load(loader, SELLERS, {"seller_id": "replaced"})
    load(loader, SELLERS, {"seller_id": "kept"})

    message = "not_null:seller_id: 2 null values in seller_id; unique:seller_id: 1 duplicate rows on ['seller_id']"
    assert load(loader, SELLERS, {}, {}) == (2, 0, 3, "failed", message)
    assert load(loader, SELLERS) == (
        0,
        0,
        1,
        "failed",
        "row_count_min: 0 rows loaded, expected >= 1",
    )
    assert collect_sorted_rows(loader.warehouse.landing_table(SELLERS).read()) == [
        ("kept", None, None, None, DEFAULT_AS_OF)
    ]


def test_named_delivery_is_processed_only_once(loader):
    delivery_name = "shop/2024-05-01 12:00 [*]"
    first_outcome = load(loader, SELLERS, {"seller_id": "s1"}, delivery=delivery_name)

    assert (
        load(
            loader,
            SELLERS,
            {"seller_id": "s2"},
            {"seller_id": "s3"},
            delivery=delivery_name,
        )
        == first_outcome
    )
    assert get_landed_ids(loader, SELLERS) == ["s1"]
    assert loader.audit_log.table.read().count() == 1


@pytest.mark.parametrize("point", [BEFORE_APPEND, AFTER_APPEND])
def test_restart_after_crash_loads_and_audits_batch_exactly_once(warehouse, point):
    with pytest.raises(SimulatedCrash):
        load(FaultInjectingLoader(warehouse, [ORDERS], point), ORDERS, make_order("o1"))

    restarted = Loader(warehouse, [ORDERS])
    load(restarted, ORDERS, make_order("o1"))

    assert (get_landed_ids(restarted, ORDERS), restarted.watermarks.value(ORDERS)) == (
        ["o1"],
        NOON,
    )
    assert (
        sum(collect_sorted_values(restarted.audit_log.table.read(), "rows_loaded")) == 1
    )


def test_load_error_is_audited_and_delivery_can_be_retried(spark, loader):
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('cut off')) AS seller_id"
    )
    with pytest.raises(SparkRuntimeException):
        loader.load(SELLERS, failing_df, delivery="monday")
    load(loader, SELLERS, {"seller_id": "s1"}, delivery="monday")

    (_, status, message), retry = collect_sorted_rows(
        loader.audit_log.table.read(), "id", "status", "error_message"
    )
    assert status == "failed" and "cut off" in message
    assert retry == (2, "success", None)


def test_custom_check_is_included_in_validation(warehouse):
    state_length_check = row_rule(
        "two_letters", "seller_state", F.length("seller_state") == 2
    )
    loader = Loader(warehouse, [SELLERS], {"sellers": [state_length_check]})

    outcome = load(
        loader, SELLERS, {"seller_id": "s1", "seller_state": "ABC"}, {"seller_id": "s2"}
    )

    assert (
        outcome.error_message
        == "two_letters:seller_state: 1 rows with seller_state not two_letters"
    )


def test_load_folder_continues_after_failed_feed_and_skips_missing_feed(
    loader, tmp_path
):
    (tmp_path / "orders.csv").write_text(
        "order_id,customer_id,order_status\no1,c1,shipped\n"
    )
    (tmp_path / "sellers.csv").write_text(
        "seller_zip_code_prefix,seller_id\n01234,s1\n"
    )

    outcomes = loader.load_folder(str(tmp_path))

    message = (
        "not_null:order_purchase_timestamp: column order_purchase_timestamp missing"
    )
    assert outcomes == {
        "orders": (1, 0, 1, "failed", message),
        "sellers": (1, 1, 0, "success", None),
    }
    assert collect_sorted_rows(
        loader.audit_report(), "source_table", "landed_rows"
    ) == [("raw.orders", 0), ("raw.sellers", 1)]


def test_malformed_record_fails_file_instead_of_being_dropped(loader, tmp_path):
    records = [
        "order_id,customer_id,order_purchase_timestamp",
        "o1,c1,2024-05-01",
        "o2,c2,yesterday",
    ]
    (tmp_path / "orders.csv").write_text("\n".join(records))

    outcome = loader.load_folder(str(tmp_path))["orders"]

    assert (
        outcome.status == "failed"
        and "readable_records: 1 records" in outcome.error_message
    )
    assert get_landed_ids(loader, ORDERS) == []


def test_old_malformed_record_is_skipped_and_new_one_fails_only_parse_check(
    loader, tmp_path
):
    load(loader, ORDERS, make_order("first"))
    header = (
        "order_id,customer_id,order_purchase_timestamp,order_approved_at,order_status"
    )

    (tmp_path / "orders.csv").write_text(
        f"{header}\nold,c1,2024-04-01,never\nnew,c1,2024-05-02,\n"
    )
    assert loader.load_folder(str(tmp_path))["orders"] == LoadOutcome(
        1, 1, 0, "success"
    )

    (tmp_path / "orders.csv").write_text(
        f"{header}\nbad,c1,2024-05-03,never\nnewer,c1,2024-05-04,\n"
    )
    assert loader.load_folder(str(tmp_path))["orders"][:4] == (2, 0, 1, "failed")
    assert collect_sorted_values(
        loader.check_log.table.read().filter("NOT passed"), "check_name"
    ) == ["readable_records"]


@pytest.mark.parametrize("load_folder", [Loader.load_folder, load_folder_leniently])
def test_corrupt_file_is_audited_as_failed_and_other_feeds_load(
    loader, tmp_path, load_folder
):
    # Synthetic corruption: one file is not gzip-compressed and the other is truncated.
    (tmp_path / "orders.csv.gz").write_bytes(b"not compressed")
    products_csv = "\n".join(["product_id", *map(str, range(100_000))])
    (tmp_path / "products.csv.gz").write_bytes(
        gzip.compress(products_csv.encode())[:100_000]
    )
    (tmp_path / "sellers.csv").write_text("seller_id\ns1\n")

    outcomes = load_folder(loader, str(tmp_path))

    expected = [
        ("raw.orders", "failed"),
        ("raw.products", "failed"),
        ("raw.sellers", "success"),
    ]
    assert (
        sorted((f"raw.{feed}", outcome.status) for feed, outcome in outcomes.items())
        == expected
    )
    assert (
        collect_sorted_rows(loader.audit_log.table.read(), "source_table", "status")
        == expected
    )


def test_malformed_records_are_quarantined_with_raw_text_and_excluded_from_duplicate_check(
    warehouse, tmp_path
):
    header = "review_id,order_id,review_creation_date"
    loader = Loader(warehouse, [ORDER_REVIEWS])
    (tmp_path / "order_reviews.csv").write_text(
        f'{header}\n,o1,2024-05-01\nr2,"o\n2",someday\n'
    )

    assert load_folder_leniently(loader, str(tmp_path))["order_reviews"] == LoadOutcome(
        2, 1, 1, "partial"
    )

    assert collect_sorted_values(
        warehouse.landing_table(ORDER_REVIEWS).read(), "order_id"
    ) == ["o1"]
    assert collect_sorted_rows(
        quarantine_table(warehouse, ORDER_REVIEWS).read(), "reason", *RECORD_COLUMNS
    ) == [("bad_value", "order_reviews.csv", header, 'r2,"o\n2",someday')]


@pytest.mark.parametrize(
    "text", ["seller_id,colour\ns2,red\n", "seller_city\nport\n", "seller_id\n"]
)
def test_lenient_load_rejects_delivery_with_schema_mismatch_or_no_rows(
    loader, tmp_path, text
):
    load(loader, SELLERS, {"seller_id": "kept"})
    (tmp_path / "sellers.csv").write_text(text)

    assert load_folder_leniently(loader, str(tmp_path))["sellers"].status == "failed"
    assert get_landed_ids(loader, SELLERS) == ["kept"]


def test_loader_reads_watermark_written_by_another_loader(loader):
    load(loader, ORDERS, make_order("first"))
    load(
        Loader(loader.warehouse, [ORDERS]), ORDERS, make_order("second", NOON + SECOND)
    )

    assert loader.watermarks.value(ORDERS) == NOON + SECOND


def test_dated_files_use_partition_pruning_and_do_not_rescan_source(
    spark, rough_extract
):
    files = DatedFiles(read_table(spark, rough_extract, "order_extracts"))

    assert list(files) == list(marketplace.FILE_DATES)
    for df in files.values():
        assert "PartitionFilters: [isnotnull(extract_date" in final_plan(df)
        assert not any(rough_extract in path for path in df.inputFiles())


def test_invalid_rows_are_quarantined_with_first_failure_reason(spark, loader):
    rows = [
        make_order("good"),
        make_order("twin"),
        make_order("twin", None),
        make_order("odd", order_status="Delivered"),
    ]

    outcome = load_good_rows(loader, ORDERS, create_feed_df(spark, ORDERS, *rows))

    assert outcome == LoadOutcome(4, 1, 3, "partial")
    assert (get_landed_ids(loader, ORDERS), loader.watermarks.value(ORDERS)) == (
        ["good"],
        NOON,
    )
    assert collect_sorted_rows(
        quarantine_table(loader.warehouse, ORDERS).read(),
        "order_id",
        "order_status",
        "reason",
    ) == [
        ("odd", "Delivered", "bad_status"),
        ("twin", None, "missing_required"),
        ("twin", None, "repeated_key"),
    ]


@pytest.mark.parametrize(
    "job",
    [jobs.load_orders_incremental, jobs.load_snapshot_feeds, jobs.upsert_order_updates],
)
def test_job_is_idempotent(spark, rough_extract, warehouse, job):
    first_result = collect_sorted_rows(job(spark, rough_extract, warehouse))

    assert (
        first_result
        and collect_sorted_rows(job(spark, rough_extract, warehouse)) == first_result
    )
