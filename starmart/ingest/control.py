"""Control tables in the ``meta`` layer: watermarks, the load audit log and data quality check results."""

from collections.abc import Sequence
from datetime import datetime
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Row
from pyspark.sql import functions as F

from starmart.operators.frames import create_small_dataframe
from starmart.sources.extracts import AUDIT_LOG_SCHEMA
from starmart.sources.feeds import Feed
from starmart.sources.warehouse import Warehouse

INITIAL_WATERMARK = datetime(1970, 1, 1)

WATERMARKS_SCHEMA = (
    "source_table string, watermark_column string, last_watermark_value timestamp_ntz, "
    "last_run_at timestamp_ntz, last_run_row_count bigint, last_run_status string"
)
_Watermark = Row(*(column.split()[0] for column in WATERMARKS_SCHEMA.split(", ")))
CHECK_LOG_SCHEMA = (
    "id bigint, check_name string, table_name string, run_at timestamp_ntz, "
    "passed boolean, failed_rows bigint, details string"
)
OUTCOME_SCHEMA = "rows_extracted bigint, rows_loaded bigint, rows_rejected bigint, status string, error_message string"


class LoadOutcome(NamedTuple):
    """A load's result in the audit log. ``status`` is ``success``, ``failed`` or, with quarantine, ``partial``."""

    rows_extracted: int | None
    rows_loaded: int
    rows_rejected: int | None
    status: str
    error_message: str | None = None


class _AutoIncrementLog:
    """An append-only table with auto-incrementing IDs, thread-safe for concurrent feed loads."""

    def __init__(self, warehouse: Warehouse, name: str, schema: str):
        self.table = warehouse.table("meta", name, schema)
        self._warehouse = warehouse
        self._schema = schema
        self._last_id: int | None = None
        self._lock = Lock()

    def _append(self, rows: Sequence[Sequence], batch_id: str | None = None) -> None:
        with self._lock:
            if self._last_id is None:
                self._last_id = self._greatest_stored_id()
            rows_with_ids = [
                (row_id, *row) for row_id, row in enumerate(rows, self._last_id + 1)
            ]
            self._last_id += len(rows)
        self.table.append(
            create_small_dataframe(
                self._warehouse.spark, rows_with_ids, self._schema
            ).coalesce(1),
            batch_id,
        )

    def _greatest_stored_id(self) -> int:
        if not self.table.batches():
            return 0
        return self.table.read().agg(F.max("id")).first()[0] or 0


class AuditLog(_AutoIncrementLog):
    """Audit log with one row per load attempt. The load ID is used as the batch ID to make writes idempotent."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "load_audit_log", AUDIT_LOG_SCHEMA)

    def record(
        self,
        feed: Feed,
        load_id: str | None,
        started_at: datetime,
        outcome: LoadOutcome,
    ) -> None:
        self._append(
            [(feed.source_table, started_at, self._warehouse.clock(), *outcome)],
            load_id,
        )

    def outcome_of(self, load_id: str) -> LoadOutcome | None:
        if not self.table.batches(load_id):
            return None
        return LoadOutcome(
            *self.table.read(load_id).select(*LoadOutcome._fields).first()
        )


class CheckLog(_AutoIncrementLog):
    """Data quality log with one row per executed check, whether it passed or failed."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "data_quality_results", CHECK_LOG_SCHEMA)

    def record(self, results: Sequence[Row]) -> None:
        """Log results from ``run_checks``. Each row must also include a ``table_name``."""
        now = self._warehouse.clock()
        self._append(
            [
                (
                    row.check_name,
                    row.table_name,
                    now,
                    row.passed,
                    row.failed_rows,
                    row.details,
                )
                for row in results
            ]
        )


class Watermarks:
    """High-watermark table with one row per incremental feed, holding its maximum loaded watermark column value."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("meta", "load_watermarks", WATERMARKS_SCHEMA)
        self._warehouse = warehouse
        self._lock = Lock()
        self._known: tuple[list[str], dict[str, Row]] = ([], {})

    def value(self, feed: Feed) -> datetime | None:
        with self._lock:
            row = self._stored().get(feed.source_table)
        return row and row.last_watermark_value

    def seed(self, feed: Feed) -> None:
        """Initialize the feed's watermark if it does not have one."""
        if self.value(feed) is None:
            self._store(feed, INITIAL_WATERMARK, None, None, None)

    def move(self, feed: Feed, watermark: datetime, row_count: int) -> None:
        self._store(feed, watermark, self._warehouse.clock(), row_count, "success")

    def _stored(self) -> dict[str, Row]:
        """Return the cached rows, reloading only if the table's batch IDs changed. Every write has a unique ID."""
        if (batch_ids := self.table.batches()) != self._known[0]:
            self._known = batch_ids, {
                row.source_table: row for row in self.table.read().collect()
            }
        return self._known[1]

    def _store(self, feed: Feed, *state) -> None:
        with self._lock:
            rows = self._stored() | {
                feed.source_table: _Watermark(
                    feed.source_table, feed.watermark_column, *state
                )
            }
            df = create_small_dataframe(
                self._warehouse.spark, list(rows.values()), WATERMARKS_SCHEMA
            )
            batch_id = uuid4().hex
            self.table.replace(df.coalesce(1), batch_id)
            self._known = [batch_id], rows
