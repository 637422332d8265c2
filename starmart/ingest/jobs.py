"""Ingestion jobs that run on an extract.

Jobs that write data take a ``warehouse`` (a new scratch warehouse by default) and report on what they wrote.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.clock import DEFAULT_AS_OF
from starmart.functions.dates import timestamp_ntz_literal
from starmart.ingest import sampling, setup
from starmart.ingest.control import CheckLog, LoadOutcome
from starmart.ingest.current_orders import CurrentOrders
from starmart.ingest.dated_files import DatedFiles
from starmart.ingest.dropped_rows import find_dropped_rows
from starmart.ingest.loader import Loader
from starmart.ingest.quarantine import (
    filter_valid_rows,
    load_good_rows,
    quarantine_table,
)
from starmart.ingest.restart_drill import load_with_restarts
from starmart.ingest.snapshot_diff import diff_snapshots
from starmart.ingest.status_history import build_status_history
from starmart.operators.frames import union_all
from starmart.quality.checks import feed_checks, run_checks
from starmart.runtime import run_concurrently, new_scratch_path
from starmart.sources.csv_records import (
    NAMES,
    PARSE_ERROR_COLUMN,
    read_records,
    split_records,
    with_text_columns,
)
from starmart.sources.extracts import read_table
from starmart.sources.feeds import (
    DATED_ORDERS,
    FEEDS,
    LOADED_AT,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Feed,
)
from starmart.sources.warehouse import Warehouse

# Orders received before this cutoff form the initial snapshot that the dated files are merged into.
FIRST_DATED_FILE = datetime(2024, 4, 22)


def warehouse_setup(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Set up a warehouse, restore the extract, rerun the idempotent setup and return a summary of the tables."""
    warehouse = warehouse or Warehouse.scratch(spark)
    setup.set_up(warehouse)
    setup.restore(warehouse, folder)
    setup.set_up(warehouse)
    return setup.summarize_tables(warehouse)


def read_order_csv(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Parse raw order records into landing rows, each with either a load timestamp or a parse error."""
    orders_df = read_records(read_table(spark, folder, "csv_records"), ORDERS)
    return orders_df.withColumn(
        LOADED_AT,
        F.when(F.col(PARSE_ERROR_COLUMN).isNull(), timestamp_ntz_literal(as_of)),
    )


def read_review_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw review records, including multi-line comments, into typed rows with any parse errors."""
    return read_records(read_table(spark, folder, "csv_records"), ORDER_REVIEWS)


def check_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run each feed's quality checks per raw CSV file to identify the files that fail."""
    records_df = read_table(spark, folder, "csv_records")

    def check_files(feed: Feed) -> DataFrame:
        fields_df = with_text_columns(
            split_records(records_df.filter(records_df.feed_name == feed.name)), feed
        )
        return run_checks(
            fields_df, feed_checks(feed), by=("feed_name", "file_name"), header=NAMES
        )

    return union_all(
        map(check_files, (ORDERS, ORDER_REVIEWS, PRODUCTS, SELLERS))
    ).selectExpr(
        "feed_name",
        "file_name",
        "check_name",
        "passed",
        "failed_rows",
        "details",
        "gate_passed AS file_passed",
    )


def preload_check_report(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run every feed's quality checks without loading data, and return the resulting check log."""

    def check_feed(feed: Feed) -> DataFrame:
        results_df = run_checks(
            read_table(spark, folder, feed.landing_name), feed_checks(feed)
        )
        return results_df.withColumn("table_name", F.lit(feed.name))

    check_log = CheckLog(warehouse or Warehouse.scratch(spark))
    check_log.table.create()
    check_log.record(union_all(map(check_feed, FEEDS)).collect())
    return check_log.table.read().select(
        "table_name", "check_name", "passed", "failed_rows", "details"
    )


def load_snapshot_feeds(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Attempt to refresh the product and seller landing tables from raw snapshots, and return their contents."""
    loader = Loader(warehouse or Warehouse.scratch(spark), (PRODUCTS, SELLERS))
    records_df = read_table(spark, folder, "csv_records")

    def refresh_feed(feed: Feed) -> DataFrame:
        table = loader.warehouse.landing_table(feed)
        table.replace(read_table(spark, folder, feed.landing_name))
        loader.load(feed, read_records(records_df, feed).drop("record_id"))
        return table.read().withColumns(
            {"feed_name": F.lit(feed.name), "loaded_at": F.col(LOADED_AT)}
        )

    products_df, sellers_df = run_concurrently(spark, refresh_feed, loader.feeds)
    return products_df.selectExpr(
        "feed_name",
        "product_id AS entity_id",
        "product_category_name AS label",
        "product_weight_g",
        "loaded_at",
    ).union(
        sellers_df.selectExpr(
            "feed_name", "seller_id", "seller_city", "NULL", "loaded_at"
        )
    )


def product_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products that the raw snapshot would insert, delete or update, flagging category changes."""
    current_df = read_table(spark, folder, PRODUCTS.landing_name).select(
        *PRODUCTS.columns
    )
    records_df = read_records(read_table(spark, folder, "csv_records"), PRODUCTS)
    snapshot_df = records_df.filter(F.col(PARSE_ERROR_COLUMN).isNull()).select(
        *PRODUCTS.columns
    )
    changes_df = diff_snapshots(
        current_df, snapshot_df, "product_id", watched="product_category_name"
    )
    return changes_df.withColumnRenamed("watched_changed", "category_changed")


def load_orders_incremental(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally load each dated order file from the stored watermark, and return the loaded orders."""
    loader = _load_dated_files(warehouse or Warehouse.scratch(spark), folder)
    return loader.warehouse.landing_table(DATED_ORDERS).read().drop(LOADED_AT)


def resume_interrupted_load(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the dated order files with two simulated restarts, and report each file's outcome and watermark."""
    return load_with_restarts(
        warehouse or Warehouse.scratch(spark),
        read_table(spark, folder, "order_extracts"),
    )


def reload_order_history(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the dated files (attempt 0), then run full refreshes from the raw order history (1) and its valid rows (2).

    Each row describes the landing table and the watermark after the attempt.
    """
    loader = _load_dated_files(warehouse or Warehouse.scratch(spark), folder)

    def summarize_attempt(attempt: int, outcome: LoadOutcome | None) -> DataFrame:
        return (
            loader.warehouse.landing_table(DATED_ORDERS)
            .read()
            .select(
                F.lit(attempt).alias("attempt"),
                F.lit(outcome and outcome.status).cast("string").alias("status"),
                F.lit(outcome and outcome.rows_extracted)
                .cast("bigint")
                .alias("rows_extracted"),
                F.lit(outcome and outcome.rows_rejected)
                .cast("bigint")
                .alias("rows_rejected"),
                F.count("*").alias("landed_rows"),
                F.min("order_purchase_timestamp").alias("first_purchase_ts"),
                timestamp_ntz_literal(loader.watermarks.value(DATED_ORDERS)).alias(
                    "watermark"
                ),
            )
        )

    history_df = read_table(spark, folder, ORDERS.landing_name)
    summaries = [summarize_attempt(0, None)]
    for attempt, df in enumerate(
        (history_df, filter_valid_rows(history_df, ORDERS)), 1
    ):
        summaries.append(
            summarize_attempt(attempt, loader.load(DATED_ORDERS, df, full_refresh=True))
        )
    return union_all(summaries)


def watermark_dropped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dated order rows that the incremental load drops before validation, with a reason for each."""
    return find_dropped_rows(read_table(spark, folder, "order_extracts"))


def upsert_order_updates(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse | None = None,
    start: datetime = FIRST_DATED_FILE,
) -> DataFrame:
    """Upsert the dated order files into the orders received before ``start``, and return each order's latest state."""
    current_orders = CurrentOrders(warehouse or Warehouse.scratch(spark))
    history_df = read_table(spark, folder, ORDERS.landing_name).filter(
        F.col(LOADED_AT) < timestamp_ntz_literal(start)
    )
    extracts = {
        None: history_df,
        **DatedFiles(read_table(spark, folder, "order_extracts")),
    }
    # The latest extract date takes precedence regardless of merge order, so files can be merged concurrently.
    run_concurrently(
        spark,
        lambda extract_date: current_orders.merge_file(
            extracts[extract_date], extract_date
        ),
        extracts,
    )
    current_orders.compact()
    return current_orders.read()


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity interval of each order's statuses, as observed in the dated order files."""
    return build_status_history(read_table(spark, folder, "order_extracts"))


def load_with_quarantine(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load each feed's valid rows, quarantine the rest and return row counts by table and outcome."""
    loader = Loader(warehouse or Warehouse.scratch(spark))

    def load_feed(feed: Feed) -> DataFrame:
        load_good_rows(loader, feed, read_table(spark, folder, feed.landing_name))
        loaded_df = (
            loader.warehouse.landing_table(feed)
            .read()
            .selectExpr("'landed' AS outcome")
        )
        quarantined_df = (
            quarantine_table(loader.warehouse, feed).read().select("reason")
        )
        return loaded_df.union(quarantined_df).withColumn(
            "table_name", F.lit(feed.name)
        )

    outcomes_df = union_all(run_concurrently(spark, load_feed, FEEDS))
    return outcomes_df.groupBy("table_name", "outcome").agg(
        F.count("*").alias("row_count")
    )


def sample_orders_with_children(
    spark: SparkSession,
    folder: str,
    fraction: float = 0.1,
    output_path: str | None = None,
) -> DataFrame:
    """Write a deterministic sample of orders and related rows to ``output_path``, and return row counts per order."""
    source_tables = {
        feed.landing_name: read_table(spark, folder, feed.landing_name)
        for feed in FEEDS
    }
    sample = sampling.write_order_sample(
        source_tables, output_path or new_scratch_path(spark, "sample"), fraction
    )
    return sampling.count_rows_per_order(sample)


def _load_dated_files(warehouse: Warehouse, folder: str) -> Loader:
    loader = Loader(warehouse, [DATED_ORDERS])
    for extract_date, df in DatedFiles(
        read_table(warehouse.spark, folder, "order_extracts")
    ).items():
        loader.load(DATED_ORDERS, df, delivery=extract_date.isoformat())
    return loader
