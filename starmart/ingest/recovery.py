"""Quarantine malformed CSV records with their raw text, and reprocess them later with corrected parsing options."""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal
from starmart.ingest.loader import conform_to_landing_schema
from starmart.ingest.quarantine import (
    RECORD_COLUMNS,
    quarantine_table,
    with_quarantine_columns,
)
from starmart.sources.csv_files import read_feed
from starmart.sources.csv_records import (
    ORIGIN_COLUMN,
    BASIC_FORMATS,
    PARSE_ERROR_COLUMN,
    PARSE_ERROR_TYPES,
    parse_records,
)
from starmart.sources.feeds import LOADED_AT, Feed
from starmart.sources.files import HadoopFileSystem, fingerprint
from starmart.sources.tables import to_schema_ddl
from starmart.sources.warehouse import Warehouse


def land_readable_records(
    warehouse: Warehouse,
    feed: Feed,
    paths: Sequence[str],
    formats: Mapping[str, str] = BASIC_FORMATS,
) -> None:
    """Append parsed records to the landing table without quality checks, and malformed ones to the quarantine table.

    This is idempotent: rerunning with the same files, even after an interruption, adds each record only once.
    """
    landing = warehouse.landing_table(feed)
    quarantine = quarantine_table(warehouse, feed)
    landing.create()
    quarantine.create()
    if not paths:
        return
    fs = HadoopFileSystem(warehouse.spark, paths[0])
    batch_id = (
        f"files-{fingerprint(file for path in paths for file in fs.data_files(path))}"
    )
    records_df = conform_to_landing_schema(
        read_feed(warehouse.spark, paths, feed, formats), feed, warehouse.clock()
    )
    flagged_df = with_quarantine_columns(
        records_df.withColumn("reason", F.col(PARSE_ERROR_COLUMN))
    )
    parsed_batch, malformed_batch = landing.stage_apart(
        flagged_df, F.col("reason").isNull()
    )
    quarantine.append(malformed_batch, batch_id)
    landing.append(parsed_batch, batch_id)


def retry_quarantine(
    warehouse: Warehouse,
    feed: Feed,
    formats: Mapping[str, str] = BASIC_FORMATS,
    ignore_unknown_columns: bool = False,
    time_patterns: Sequence[str] = (),
) -> None:
    """Reparse quarantined malformed records with the given options, and move those that parse to the landing table.

    Recovered records skip the quality checks and do not update the watermark. The source files are not needed.

    The quarantine table is atomically replaced with two batches, remaining and recovered, and the latter is then moved
    with a single rename. Each record is thus always in exactly one table, and the next retry completes an interrupted move.
    """
    landing = warehouse.landing_table(feed)
    quarantine = quarantine_table(warehouse, feed)
    if not quarantine.exists():
        return
    landing.create()
    quarantine.move_batches("recovered-*", landing)
    quarantined_df = quarantine.read()
    is_malformed = (
        F.col("reason").isin(*PARSE_ERROR_TYPES) & F.col("csv_text").isNotNull()
    )
    malformed_df = quarantined_df.filter(is_malformed).select(*RECORD_COLUMNS, "reason")
    reparsed_df = parse_records(
        malformed_df, feed, formats, ignore_unknown_columns, time_patterns
    )
    record_exprs = {column: F.col(ORIGIN_COLUMN)[column] for column in RECORD_COLUMNS}
    timestamped_df = reparsed_df.withColumns(
        record_exprs | {LOADED_AT: timestamp_ntz_literal(warehouse.clock())}
    ).drop(ORIGIN_COLUMN)
    non_retryable_df = quarantined_df.filter(~is_malformed).withColumn(
        PARSE_ERROR_COLUMN, F.col("reason")
    )
    recovered_batch, remaining_batch = quarantine.stage_apart(
        timestamped_df.unionByName(non_retryable_df), F.col(PARSE_ERROR_COLUMN).isNull()
    )
    # Keep earlier loads as empty batches so that rerunning one is still a no-op.
    empty_batches = dict.fromkeys(quarantine.batches())
    quarantine.replace_batches(
        empty_batches
        | {f"recovered-{uuid4().hex}": recovered_batch, "remaining": remaining_batch}
    )
    quarantine.move_batches("recovered-*", landing)


def get_record_outcomes(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the feed's stored records in the quarantine schema, marked ``landed``, ``recovered`` or ``quarantined``.

    ``reason`` holds the error from the record's first parse attempt.
    """
    quarantined_df = quarantine_table(warehouse, feed).read()
    landed_df = warehouse.table("raw", feed.name, to_schema_ddl(quarantined_df)).read()
    outcome = F.when(F.col("reason").isNull(), "landed").otherwise("recovered")
    return landed_df.withColumn("outcome", outcome).union(
        quarantined_df.withColumn("outcome", F.lit("quarantined"))
    )
