"""Nightly pipeline: load a folder of CSV feeds, then build and test the star schema."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from starmart.ingest.control import AuditLog
from starmart.ingest.loader import Loader
from starmart.models.star import MARTS, Star
from starmart.plans.build import build_all, row_counts
from starmart.quality.assertions import Assertion, run_assertions
from starmart.quality.checks import Check
from starmart.quality.freshness import FreshnessLimits, check_landing_freshness
from starmart.quality.suite import ALL_ASSERTIONS
from starmart.reports.operations import recent_loads
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGE_SCHEMA = "stage string, status string, item_count bigint, problem_count bigint"


class StageResult(NamedTuple):
    """``status`` is ``success``, ``failed`` if the stage found problems, or ``skipped`` after a failed stage."""

    stage: str
    status: str
    item_count: int | None = None
    problem_count: int | None = None


def run_nightly(
    warehouse: Warehouse,
    feed_folder: str,
    full_refresh: bool = False,
    extra_checks: Mapping[str, Sequence[Check]] | None = None,
    freshness_limits: Mapping[str, FreshnessLimits] | None = None,
    assertions: Sequence[Assertion] = ALL_ASSERTIONS,
) -> list[StageResult]:
    """Run the load, freshness, build, test and summary stages, stopping at the first failure.

    Nothing is rolled back: feeds that passed their quality gate remain loaded, marts that fail a test remain
    published, and the next run continues from that state. Failure details are written to this module's logger.
    ``extra_checks`` and ``freshness_limits`` are keyed by feed name.
    """
    stages = {
        "load": lambda: _run_load_stage(
            Loader(warehouse, extra_checks=extra_checks), feed_folder, full_refresh
        ),
        "freshness": lambda: _run_freshness_stage(warehouse, freshness_limits),
        "build": lambda: _build(warehouse),
        "test": lambda: _run_test_stage(warehouse, assertions),
        "summary": lambda: log_run_summary(warehouse),
    }
    results: list[StageResult] = []
    for name, run_stage in stages.items():
        if succeeded(results):
            item_count, problem_count = run_stage()
            results.append(
                StageResult(
                    name,
                    "failed" if problem_count else "success",
                    item_count,
                    problem_count,
                )
            )
        else:
            results.append(StageResult(name, "skipped"))
    return results


def succeeded(results: list[StageResult]) -> bool:
    return all(result.status == "success" for result in results)


def log_run_summary(warehouse: Warehouse) -> tuple[int, int]:
    """Log the loads from the last hour and return their count. The problem count is always 0."""
    loads = recent_loads(AuditLog(warehouse).table.read(), warehouse.clock()).collect()
    for load in loads:
        log.info(
            "%s: %s, %s rows loaded", load.source_table, load.status, load.rows_loaded
        )
    return len(loads), 0


def _run_load_stage(
    loader: Loader, feed_folder: str, full_refresh: bool
) -> tuple[int, int]:
    """Load the feeds and return the number of rows loaded and feeds rejected."""
    results = loader.load_folder(feed_folder, full_refresh)
    rejected_feeds = {
        feed: result for feed, result in results.items() if result.status == "failed"
    }
    for feed, result in rejected_feeds.items():
        log.warning("Feed %s was refused: %s", feed, result.error_message)
    return sum(result.rows_loaded for result in results.values()), len(rejected_feeds)


def _run_freshness_stage(
    warehouse: Warehouse, limits: Mapping[str, FreshnessLimits] | None
) -> tuple[int, int]:
    """Return the number of tables checked and the number stale enough to block the build."""
    results = check_landing_freshness(warehouse, limits).collect()
    for row in results:
        if row.status != "pass":
            log.warning(
                "Table %s was last loaded at %s: %s",
                row.table_name,
                row.max_loaded_at,
                row.status,
            )
    return len(results), sum(row.status == "error" for row in results)


def _build(warehouse: Warehouse) -> tuple[int, int]:
    """Build the marts and return their total row count. The problem count is always 0, as a failed build raises."""
    return sum(row_counts(build_all(warehouse), MARTS).values()), 0


def _run_test_stage(
    warehouse: Warehouse, assertions: Sequence[Assertion]
) -> tuple[int, int]:
    """Run the assertions and return the number of violations and failed assertions."""
    failed = (
        run_assertions(Star.published_in(warehouse), assertions)
        .filter("NOT passed")
        .collect()
    )
    for row in failed:
        log.warning(
            "%s.%s has %d %s failures",
            row.model_name,
            row.column_name,
            row.failures,
            row.test_name,
        )
    return sum(row.failures for row in failed), len(failed)
