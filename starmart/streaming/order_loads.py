"""Incremental orders load with quality gates, run as a stream over an inbox of CSV deliveries.

The stream only detects which deliveries have new files. The batch reader then reads each of those in full, so the
rows match a batch load and large files are split across tasks.
"""

import re
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.ingest.control import LoadOutcome
from starmart.ingest.loader import Loader, new_load_id
from starmart.sources.csv_files import read_feed
from starmart.sources.csv_records import PRECISE_FORMATS
from starmart.sources.extracts import file_stream_reader
from starmart.sources.feeds import DATED_ORDERS, ORDERS
from starmart.sources.files import HadoopFileSystem, escape_pattern, fingerprint
from starmart.sources.warehouse import Warehouse
from starmart.streaming.sinks import start_stream

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def start_order_loads(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Load each delivery that appears in ``inbox`` into ``raw.orders``, oldest first, with its ``extract_date``.

    A delivery is an ``extract_date=<yyyy-MM-dd>`` directory of CSV files with headers, moved into the inbox once it is
    complete. Each delivery is validated independently as a unit, and only once while its files are unchanged, even if
    its micro-batch is replayed. Any other inbox entry is recorded as failed in the audit log.

    A rejected delivery is audited, left in place and does not block later ones. The whole directory is revalidated
    when a file is added, or on the next stream start after any other change. The watermark still applies on retry,
    so fix a delivery before a later one is loaded. An error is also audited but, unlike a rejection, stops the stream.
    """
    loader = Loader(warehouse, [DATED_ORDERS])
    inbox = HadoopFileSystem(warehouse.spark, inbox).qualified(inbox)
    retry_rejected_deliveries(loader, inbox)

    def load_changed_deliveries(delivery_names: DataFrame, batch_id: int) -> None:
        for (name,) in sorted(delivery_names.distinct().collect()):
            load_delivery(loader, inbox, name)

    reader = (
        file_stream_reader(warehouse.spark)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    relative_path = F.substr("path", F.lit(len(inbox) + 2))
    delivery_names = reader.load(escape_pattern(inbox)).select(
        F.substring_index(relative_path, "/", 1).alias("name")
    )
    return start_stream(
        delivery_names, warehouse, "order_loads", load_changed_deliveries, every
    )


def retry_rejected_deliveries(loader: Loader, inbox: str) -> dict[str, LoadOutcome]:
    """Retry attempted deliveries that loaded nothing and have since changed. Do not call while the stream is running."""
    attempted, loaded = (
        {load_id.rpartition("-")[0] for load_id in table.batches()}
        for table in (
            loader.audit_log.table,
            loader.warehouse.landing_table(DATED_ORDERS),
        )
    )
    rejected = attempted - loaded
    names = [
        name
        for name in HadoopFileSystem(loader.warehouse.spark, inbox).names(inbox)
        if new_load_id(ORDERS, name) in rejected
    ]
    return {
        name: outcome
        for name in names
        if (outcome := load_delivery(loader, inbox, name))
    }


def load_delivery(loader: Loader, inbox: str, name: str) -> LoadOutcome | None:
    """Validate and load one inbox entry. Return None if it has no files or the same files were already processed."""
    spark = loader.warehouse.spark
    folder = f"{inbox}/{name}"
    fs = HadoopFileSystem(spark, inbox)
    files = list(fs.data_files(folder)) if fs.exists(folder) else []
    attempt_id = f"{name}-{fingerprint(files)}"
    if not files or loader.audit_log.table.batches(new_load_id(ORDERS, attempt_id)):
        return None
    if (extract_date := _extract_date(name)) is None:
        failed_outcome = LoadOutcome(
            None, 0, None, "failed", f"{name} is not named extract_date=<yyyy-MM-dd>"
        )
        return loader.record(
            DATED_ORDERS,
            new_load_id(ORDERS, attempt_id),
            loader.warehouse.clock(),
            failed_outcome,
        )
    with loader.auditing_errors(DATED_ORDERS):
        df = read_feed(spark, [file.path for file in files], ORDERS, PRECISE_FORMATS)
    return loader.load(
        DATED_ORDERS,
        df.withColumn("extract_date", F.lit(extract_date)),
        delivery=attempt_id,
    )


def _extract_date(name: str) -> date | None:
    if match := re.fullmatch(r"extract_date=(\d{4}-\d\d-\d\d)", name):
        with suppress(ValueError):
            return date.fromisoformat(match[1])
    return None
