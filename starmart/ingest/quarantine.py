"""The lenient load: land a delivery's good rows and set the others aside, instead of refusing it whole."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.literals import sql_string_literals
from starmart.ingest.control import LoadOutcome
from starmart.ingest.loader import (
    Loader,
    conform_to_landing_schema,
    new_load_id,
    max_watermark_value,
)
from starmart.operators.joins import lookup_join, flag_possible_duplicates
from starmart.runtime import materialize_to_parquet
from starmart.sources.csv_records import ORIGIN_COLUMN, PARSE_ERROR_COLUMN
from starmart.sources.feeds import Feed
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse

RECORD_COLUMNS = ("file_name", "csv_header", "csv_text")
_RECORD_SCHEMA = ", ".join(f"{column} string" for column in RECORD_COLUMNS)


def with_rejection_reason(rows: DataFrame, feed: Feed) -> DataFrame:
    """Add the first ``reason`` for which a row would fail the feed's gate, or null.

    The reasons are ``missing_required``, ``repeated_key`` and ``bad_status``. Every copy of a repeated key is
    marked, since nothing tells which one is right. A CSV record with a ``problem`` has no key to repeat.
    """
    reasons = {f"{column} IS NULL": "missing_required" for column in feed.required}
    judged = rows
    readable = (
        rows.filter(F.col(PARSE_ERROR_COLUMN).isNull())
        if PARSE_ERROR_COLUMN in rows.columns
        else rows
    )
    if feed.key:
        suspects = flag_possible_duplicates(
            readable.select(*feed.key), feed.key, "_may_repeat"
        ).filter("_may_repeat")
        repeated = (
            suspects.groupBy(*feed.key)
            .agg(F.count("*").alias("_copies"))
            .filter("_copies > 1")
        )
        # Once stored, the repeated keys have a known size. If they are few, the wide rows are never shuffled.
        judged = lookup_join(
            rows, materialize_to_parquet(repeated), feed.key, nulls_match=True
        )
        reasons["_copies > 1"] = "repeated_key"
    reasons |= {
        f"{column} NOT IN ({sql_string_literals(values)})": "bad_status"
        for column, values in feed.accepted.items()
    }
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for condition, reason in reasons.items()
    )
    return judged.selectExpr(
        *rows.columns,
        f"CASE {cases} END AS reason" if cases else "string(NULL) AS reason",
    )


def filter_valid_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    """The rows that a load with quarantine would land."""
    return with_rejection_reason(rows, feed).filter("reason IS NULL").drop("reason")


def quarantine_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Rows that were set aside, and why. Those from CSV files also have their file's name, header and exact text."""
    return warehouse.table(
        "quarantine",
        feed.name,
        f"{feed.landing_schema}, reason string, {_RECORD_SCHEMA}",
    )


def with_quarantine_columns(rows: DataFrame) -> DataFrame:
    """Replace ``problem`` and ``origin`` with the quarantine's columns. Only a row with a reason keeps its text."""
    record = {column: F.col(ORIGIN_COLUMN)[column] for column in RECORD_COLUMNS}
    record["csv_text"] = F.when(F.col("reason").isNotNull(), record["csv_text"])
    return rows.withColumns(record).drop(PARSE_ERROR_COLUMN, ORIGIN_COLUMN)


def load_folder_leniently(loader: Loader, folder: str) -> dict[str, LoadOutcome]:
    """Apply ``load_good_rows`` to every feed that has CSV files in ``folder``."""
    return loader.for_each_delivery(folder, partial(load_good_rows, loader))


def load_good_rows(loader: Loader, feed: Feed, rows: DataFrame) -> LoadOutcome:
    """Replace the feed's landing table with a whole delivery's good rows, and its quarantine with the others.

    No watermark applies, but an incremental feed's is reset to what landed. An unreadable CSV record has its
    problem as the reason. The load is audited as ``partial`` if any row was set aside. A delivery that is unusable
    as a whole, by its header or for having too few rows, is refused and leaves both tables as they are.
    """
    started = loader.warehouse.clock()
    with loader.auditing_errors(feed):
        judged = validate_rows(rows, feed, started)
    return load_validated_rows(loader, feed, judged, started, rows.columns)


def validate_rows(rows: DataFrame, feed: Feed, loaded_at: datetime) -> DataFrame:
    """A delivery in the landing columns, with the ``reason`` for which each row is to be set aside, or null."""
    return with_rejection_reason(
        conform_to_landing_schema(rows, feed, loaded_at), feed
    ).withColumn("reason", F.coalesce(PARSE_ERROR_COLUMN, "reason"))


def load_validated_rows(
    loader: Loader,
    feed: Feed,
    judged: DataFrame,
    started: datetime,
    delivered_columns: Collection[str],
) -> LoadOutcome:
    """Finish ``load_good_rows`` for rows from ``judge``, to which the caller may have added reasons of its own."""
    warehouse = loader.warehouse
    load_id = new_load_id(feed)
    landing = warehouse.landing_table(feed)
    quarantine = quarantine_table(warehouse, feed)
    with loader.auditing_errors(feed):
        good, bad = landing.stage_apart(
            with_quarantine_columns(judged), F.col("reason").isNull()
        )
        landed, newest = (
            good.read().agg(F.count("*"), max_watermark_value(feed)).first()
        )
        reasons = dict(bad.read().groupBy("reason").count().collect())

    rejected = sum(reasons.values())
    missing = sorted({*feed.required, *feed.key}.difference(delivered_columns))
    faults = {
        "a header has an unknown column": "unknown_column" in reasons,
        f"missing columns {missing}": missing,
        f"fewer than {feed.min_rows} rows": landed + rejected < feed.min_rows,
    }
    if message := "; ".join(fault for fault, applies in faults.items() if applies):
        quarantine.create()
        return loader.record(
            feed,
            load_id,
            started,
            LoadOutcome(landed + rejected, 0, rejected, "failed", message),
        )
    quarantine.replace(bad, load_id)
    landing.replace(good, load_id)
    outcome = LoadOutcome(
        landed + rejected, landed, rejected, "partial" if rejected else "success"
    )
    return loader.record(feed, load_id, started, outcome, newest)
