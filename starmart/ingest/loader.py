"""Validated load: stage a delivery next to its landing table, run quality checks, and publish it atomically.

A delivery is parsed once, while it is staged as Parquet. The checks then read only the columns they need, and
publishing is a rename, so the published rows are exactly the rows that were validated.

The landed batch and the audit row share the load ID, and the audit row is written last. A landed batch with no
audit row therefore indicates an interrupted load, which the next load completes before reading the watermark.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starmart.functions.cleaning import strict_cast
from starmart.functions.dates import timestamp_ntz_literal
from starmart.ingest.control import AuditLog, CheckLog, LoadOutcome, Watermarks
from starmart.ingest.setup import set_up
from starmart.operators.frames import union_all
from starmart.operators.joins import flag_possible_duplicates
from starmart.quality.checks import Check, feed_checks, run_checks
from starmart.runtime import run_concurrently
from starmart.sources.csv_files import read_delivery
from starmart.sources.csv_records import ORIGIN_COLUMN, ORIGIN_TYPE, PARSE_ERROR_COLUMN
from starmart.sources.feeds import FEEDS, LOADED_AT, Feed
from starmart.sources.tables import StagedWrite
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MAY_REPEAT = "_may_repeat"
_READABLE_CHECK_NAME = "readable_records"
_UNREADABLE_DETAILS = (
    "{failed} records with an unknown column, extra fields or a bad value"
)


class Loader:
    """Loads ``feeds`` into a warehouse, initializing the warehouse if necessary.

    ``extra_checks`` maps feed names to custom quality checks that run in addition to the built-in ones.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feeds: Sequence[Feed] = FEEDS,
        extra_checks: Mapping[str, Sequence[Check]] | None = None,
    ):
        set_up(warehouse, feeds)
        self.warehouse = warehouse
        self.feeds = feeds
        self.audit_log = AuditLog(warehouse)
        self.check_log = CheckLog(warehouse)
        self.watermarks = Watermarks(warehouse)
        self._extra_checks = extra_checks or {}
        self._in_order: set[str] = set()

    def load_folder(
        self, folder: str, full_refresh: bool = False
    ) -> dict[str, LoadOutcome]:
        """Load every feed that has CSV files in ``folder``. A failed feed does not stop the others."""
        return self.for_each_delivery(
            folder, partial(self.load, full_refresh=full_refresh)
        )

    def for_each_delivery(
        self, folder: str, load_fn: Callable[[Feed, DataFrame], LoadOutcome]
    ) -> dict[str, LoadOutcome]:
        """Call ``load_fn`` concurrently with the records of every feed that has files in ``folder``.

        A feed whose files cannot be read is audited and returned as failed, just like one that fails validation.
        """
        spark = self.warehouse.spark

        def load_files(feed: Feed) -> LoadOutcome | None:
            try:
                with self.auditing_errors(feed):
                    delivery_df = read_delivery(spark, folder, feed)
                return None if delivery_df is None else load_fn(feed, delivery_df)
            except Exception as error:
                log.exception("Feed %s could not be loaded", feed.name)
                return _failed_outcome(error)

        outcomes = run_concurrently(spark, load_files, self.feeds)
        return {
            feed.name: outcome for feed, outcome in zip(self.feeds, outcomes) if outcome
        }

    def load(
        self,
        feed: Feed,
        rows: DataFrame,
        full_refresh: bool = False,
        delivery: str | None = None,
    ) -> LoadOutcome:
        """Validate one delivery and write it to the landing table.

        A snapshot feed overwrites its table. An incremental feed appends rows strictly after its watermark and drops
        the rest unvalidated; with ``full_refresh`` it overwrites the table and resets the watermark, even backwards.
        Loading a named ``delivery`` is idempotent: loading it again returns the first outcome and changes nothing.
        """
        # Recovery is only needed on this loader's first load of the feed, or after a load that raised.
        if feed.name not in self._in_order:
            self._finish_interrupted_loads(feed)
        self._in_order.discard(feed.name)
        load_id = new_load_id(feed, delivery)
        outcome = self.audit_log.outcome_of(load_id) or self._gate_and_land(
            feed, rows, full_refresh, load_id
        )
        self._in_order.add(feed.name)
        return outcome

    @contextmanager
    def auditing_errors(self, feed: Feed) -> Iterator[None]:
        """Audit an exception as a failed load and re-raise it. The load ID is omitted so the delivery can be retried."""
        started_at = self.warehouse.clock()
        try:
            yield
        except Exception as error:
            self.audit_log.record(feed, None, started_at, _failed_outcome(error))
            raise

    def publish(
        self,
        feed: Feed,
        batch: StagedWrite,
        load_id: str,
        is_append: bool,
        row_count: int,
    ) -> None:
        """Commit a validated batch to the landing table."""
        table = self.warehouse.landing_table(feed)
        if not is_append:
            table.replace(batch, load_id)
        elif row_count:
            table.append(batch, load_id)

    def record(
        self,
        feed: Feed,
        load_id: str,
        started_at: datetime,
        outcome: LoadOutcome,
        new_watermark: datetime | None = None,
    ) -> LoadOutcome:
        """Finalize a load: set the watermark to ``new_watermark``, if given, then write the audit row."""
        if new_watermark is not None:
            self.watermarks.move(feed, new_watermark, outcome.rows_loaded)
        self.audit_log.record(feed, load_id, started_at, outcome)
        return outcome

    def audit_report(self) -> DataFrame:
        """Return the outcome of every audited load, with its table's current row count as ``landed_rows``."""
        sources_df = union_all(
            self.warehouse.landing_table(feed)
            .read()
            .select(F.lit(feed.source_table).alias("source_table"))
            for feed in self.feeds
        )
        landed_counts_df = sources_df.groupBy("source_table").agg(
            F.count("*").alias("landed_rows")
        )
        audit_df = self.audit_log.table.read().select(
            "source_table", *LoadOutcome._fields
        )
        return audit_df.join(landed_counts_df, "source_table", "left").fillna(
            0, "landed_rows"
        )

    def _gate_and_land(
        self, feed: Feed, rows: DataFrame, full_refresh: bool, load_id: str
    ) -> LoadOutcome:
        started_at = self.warehouse.clock()
        is_append = feed.watermark_column is not None and not full_refresh
        with self.auditing_errors(feed):
            batch = self._stage(feed, rows, is_append, started_at)
            results = self._check(
                feed, batch, absent=set(feed.columns).difference(rows.columns)
            )

        row_count = results[-1].row_count
        new_watermark = results[-1].newest
        if failures := [result for result in results if not result.passed]:
            message = "; ".join(
                f"{result.check_name}: {result.details}" for result in failures
            )
            rejected_outcome = LoadOutcome(
                row_count,
                0,
                sum(result.failed_rows for result in failures),
                "failed",
                message,
            )
            return self.record(feed, load_id, started_at, rejected_outcome)
        self.publish(feed, batch, load_id, is_append, row_count)
        return self.record(
            feed,
            load_id,
            started_at,
            LoadOutcome(row_count, row_count, 0, "success"),
            new_watermark,
        )

    def _stage(
        self, feed: Feed, rows: DataFrame, is_append: bool, started_at: datetime
    ) -> StagedWrite:
        batch_df = conform_to_landing_schema(rows, feed, started_at)
        # Malformed records must reach validation unless known to be old; so must all rows if the watermark column is missing.
        if is_append and feed.watermark_column in rows.columns:
            row_timestamp = F.coalesce(
                feed.watermark_column, f"{ORIGIN_COLUMN}.watermark_value"
            )
            batch_df = batch_df.filter(
                F.coalesce(
                    row_timestamp > timestamp_ntz_literal(self.watermarks.value(feed)),
                    F.col(PARSE_ERROR_COLUMN).isNotNull(),
                )
            )
        return self.warehouse.landing_table(feed).stage(batch_df.drop(ORIGIN_COLUMN))

    def _check(self, feed: Feed, batch: StagedWrite, absent: set[str]) -> list[Row]:
        """Run and log the feed's quality checks. The last check, for malformed records, is logged only if it fails."""
        parse_check = Check(
            _READABLE_CHECK_NAME, F.count(PARSE_ERROR_COLUMN), _UNREADABLE_DETAILS
        )
        checks = [
            *feed_checks(feed, _MAY_REPEAT),
            *self._extra_checks.get(feed.name, ()),
            parse_check,
        ]
        watermark_expr = (
            timestamp_ntz_literal(None)
            if feed.watermark_column in absent
            else max_watermark_value(feed)
        )

        def collect_results(rows: DataFrame) -> list[Row]:
            return run_checks(
                rows,
                checks,
                measures={"newest": watermark_expr, "table_name": F.lit(feed.name)},
            ).collect()

        staged_df = batch.read().drop(*absent)
        if feed.key and absent.isdisjoint(feed.key):
            staged_df = flag_possible_duplicates(staged_df, feed.key, _MAY_REPEAT)
        results = collect_results(staged_df)
        if not results[-1].passed:
            # Exclude malformed records from column checks: their nulls come from the parser, not the source file.
            parsed_results = collect_results(
                staged_df.filter(F.col(PARSE_ERROR_COLUMN).isNull())
            )
            results = [
                parsed_result if check.columns else result
                for check, result, parsed_result in zip(checks, results, parsed_results)
            ]
        self.check_log.record(results[:-1] if results[-1].passed else results)
        return results

    def _finish_interrupted_loads(self, feed: Feed) -> None:
        table = self.warehouse.landing_table(feed)
        pattern = f"load-{feed.name}-*"
        for load_id in set(table.batches(pattern)).difference(
            self.audit_log.table.batches(pattern)
        ):
            batch_df = table.read(load_id)
            row_count, started_at, new_watermark = batch_df.agg(
                F.count("*"), F.min(LOADED_AT), max_watermark_value(feed)
            ).first()
            outcome = LoadOutcome(row_count, row_count, 0, "success")
            self.record(
                feed,
                load_id,
                started_at or self.warehouse.clock(),
                outcome,
                new_watermark,
            )


def new_load_id(feed: Feed, delivery: str | None = None) -> str:
    """Return the path-safe ID under which a load's rows and audit row are stored."""
    return f"load-{feed.name}-{quote(delivery or uuid4().hex, safe='')}"


def max_watermark_value(feed: Feed) -> Column:
    """Return the aggregate expression for a batch's watermark, or a null literal for a snapshot feed."""
    return (
        F.max(feed.watermark_column)
        if feed.watermark_column
        else timestamp_ntz_literal(None)
    )


def conform_to_landing_schema(
    rows: DataFrame, feed: Feed, loaded_at: datetime
) -> DataFrame:
    """Cast columns by name to the feed's landing schema plus ``problem`` and ``origin``. Missing columns are null."""
    target_types = {
        **feed.columns,
        PARSE_ERROR_COLUMN: "string",
        ORIGIN_COLUMN: ORIGIN_TYPE,
    }
    source_types = dict(rows.dtypes)
    if unknown_columns := sorted(
        set(source_types).difference(target_types, [LOADED_AT])
    ):
        raise ValueError(f"Feed {feed.name} has no columns {unknown_columns}")

    def build_cast_expr(column: str) -> str:
        if column not in source_types:
            return f"CAST(NULL AS {target_types[column]})"
        return (
            column
            if source_types[column] == target_types[column]
            else strict_cast(column, target_types[column])
        )

    conformed_df = rows.selectExpr(
        *(f"{build_cast_expr(column)} AS {column}" for column in target_types)
    )
    return conformed_df.withColumn(LOADED_AT, timestamp_ntz_literal(loaded_at))


def _failed_outcome(error: Exception) -> LoadOutcome:
    cause = getattr(error, "java_exception", None) or f"{type(error).__name__}: {error}"
    return LoadOutcome(None, 0, None, "failed", str(cause).splitlines()[0])
