"""Read extracts: folders of landed Parquet data, with one ``<table>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starmart.sources.feeds import DATED_ORDERS, FEEDS
from starmart.sources.files import escape_pattern

AUDIT_LOG_SCHEMA = (
    "id bigint, source_table string, run_started_at timestamp_ntz, run_finished_at timestamp_ntz, "
    "rows_extracted bigint, rows_loaded bigint, rows_rejected bigint, status string, error_message string"
)

SCHEMAS = {feed.landing_name: feed.landing_schema for feed in FEEDS} | {
    "order_extracts": DATED_ORDERS.schema,
    "csv_records": "record_id bigint, feed_name string, file_name string, csv_header string, csv_text string",
    "load_audit_log": AUDIT_LOG_SCHEMA,
}


def table_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def stream_table(
    spark: SparkSession, folder: str, table_name: str, max_batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream the table's existing and new files in micro-batches with a soft size limit of ``max_batch_bytes``."""
    # The file source requires a folder or a glob pattern. Using a glob also supports single-file tables.
    pattern = f"{escape_pattern(folder)}/{{{table_name}.parquet}}"
    return (
        file_stream_reader(spark)
        .schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(pattern)
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts files of any age.

    By default, Spark skips files more than a week older than the newest file it has seen.
    """
    return spark.readStream.option("maxFileAge", "36500d")
