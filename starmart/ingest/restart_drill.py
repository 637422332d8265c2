"""Inject crashes at the incremental load's two critical points to verify that restarts are safe on a storage backend."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.ingest.dated_files import DatedFiles
from starmart.ingest.loader import Loader
from starmart.operators.frames import create_small_dataframe
from starmart.sources.feeds import DATED_ORDERS, Feed
from starmart.sources.tables import StagedWrite
from starmart.sources.warehouse import Warehouse

BEFORE_APPEND = "after the checks, before the rows land"
AFTER_APPEND = "after the rows land, before the watermark moves"


class SimulatedCrash(Exception):
    """Raised to interrupt a load at an injected crash point."""


class FaultInjectingLoader(Loader):
    """A loader that raises at ``crash_point``, if given, while publishing its first non-empty validated batch."""

    def __init__(
        self, warehouse: Warehouse, feeds: Sequence[Feed], crash_point: str | None
    ):
        super().__init__(warehouse, feeds)
        self._point = crash_point

    def publish(
        self,
        feed: Feed,
        batch: StagedWrite,
        load_id: str,
        is_append: bool,
        row_count: int,
    ) -> None:
        if row_count and self._point == BEFORE_APPEND:
            raise SimulatedCrash(self._point)
        super().publish(feed, batch, load_id, is_append, row_count)
        if row_count and self._point == AFTER_APPEND:
            raise SimulatedCrash(self._point)


def load_with_restarts(
    warehouse: Warehouse,
    extracts_df: DataFrame,
    crash_points: Sequence[str] = (AFTER_APPEND, BEFORE_APPEND),
) -> DataFrame:
    """Load dated order files, crashing at each of ``crash_points`` in turn, and return a per-file report.

    After each crash, a new loader retries the same file using only persisted state.
    """
    pending_crashes = iter(crash_points)
    loader = FaultInjectingLoader(
        warehouse, [DATED_ORDERS], next(pending_crashes, None)
    )
    dated_files = DatedFiles(extracts_df)
    file_results = []
    for extract_date, df in dated_files.items():
        outcome = None
        while outcome is None:
            try:
                outcome = loader.load(
                    DATED_ORDERS, df, delivery=extract_date.isoformat()
                )
            except SimulatedCrash:
                loader = FaultInjectingLoader(
                    warehouse, [DATED_ORDERS], next(pending_crashes, None)
                )
        watermark = loader.watermarks.value(DATED_ORDERS)
        file_results.append(
            (
                extract_date,
                outcome.rows_extracted,
                outcome.rows_rejected,
                outcome.status,
                watermark,
            )
        )

    report_df = create_small_dataframe(
        warehouse.spark,
        file_results,
        "extract_date date, rows_extracted bigint, rows_rejected bigint, status string, watermark_after timestamp_ntz",
    )
    for count_column, df in {
        "rows_in_file": dated_files.rows,
        "landed_rows": warehouse.landing_table(DATED_ORDERS).read(),
    }.items():
        report_df = report_df.join(
            df.groupBy("extract_date").agg(F.count("*").alias(count_column)),
            "extract_date",
            "left",
        )
    return report_df.fillna(0, "landed_rows").select(
        "extract_date",
        "rows_in_file",
        "rows_extracted",
        "rows_rejected",
        "status",
        "landed_rows",
        "watermark_after",
    )
