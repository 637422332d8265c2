"""Command-line interface with one subcommand per warehouse task, for scheduled or manual runs.

Every command prints its report, and exits with status 1 if it found a problem.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart.clock import fixed_clock, utc_now
from starmart.ingest import setup
from starmart.ingest.control import OUTCOME_SCHEMA, LoadOutcome
from starmart.ingest.loader import Loader
from starmart.ingest.quarantine import load_folder_leniently
from starmart.ingest.recovery import retry_quarantine
from starmart.learning import jobs as learning_jobs
from starmart.models.star import MARTS, Star
from starmart.operators.frames import create_small_dataframe
from starmart.plans import build, nightly
from starmart.plans.certification import publish_certified
from starmart.plans.publishing import publish_marts
from starmart.quality import jobs as quality_jobs
from starmart.quality.assertions import Assertion, NoRowsFrom, run_assertions
from starmart.quality.freshness import check_landing_freshness
from starmart.quality.suite import ALL_ASSERTIONS
from starmart.reports import jobs as report_jobs
from starmart.runtime import run_concurrently
from starmart.session import build_session
from starmart.sources.csv_files import read_delivery
from starmart.sources.csv_records import PRECISE_FORMATS
from starmart.sources.database import Database
from starmart.sources.feeds import FEEDS
from starmart.sources.settings import FreshnessLimits
from starmart.sources.warehouse import Warehouse
from starmart.streaming.order_loads import start_order_loads

SHOWN_ROWS = 100

# Read-only warehouse jobs, keyed by name.
REPORTS = {
    name: job
    for module in (quality_jobs, report_jobs, learning_jobs)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

Command = Callable[[Warehouse, argparse.Namespace], bool]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    clock = fixed_clock(options.as_of) if options.as_of else utc_now
    spark = spark or build_session()
    warehouse = Warehouse(
        spark, options.warehouse, clock, options.prefix, options.by_month
    )
    if options.calendar_start:
        warehouse.change_settings(options.calendar_start)
    return 0 if options.command(warehouse, options) else 1


def _set_up(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Create any missing landing and control tables."""
    setup.set_up(warehouse)
    if options.restore:
        setup.restore(warehouse, options.restore)
    return _show_and_check(setup.summarize_tables(warehouse))


def _settings(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Save the given settings for future runs and show all current settings."""
    limits = {
        feed: FreshnessLimits(float(warn), float(error))
        for feed, warn, error in options.freshness
    }
    settings = warehouse.change_settings(freshness_limits=limits)
    rows = [
        (feed.name, *map(float, settings.hours_of(feed.name)), settings.calendar_start)
        for feed in FEEDS
    ]
    schema = "feed string, warn_hours double, error_hours double, calendar_start date"
    return _show_and_check(create_small_dataframe(warehouse.spark, rows, schema))


def _load(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Validate and load a folder of CSV feeds."""
    loader = Loader(warehouse)
    if options.quarantine:
        outcomes = load_folder_leniently(loader, options.feeds)
    else:
        outcomes = loader.load_folder(options.feeds, options.full_refresh)
    return _show_load_outcomes(warehouse.spark, outcomes)


def _certify(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Load all nine feeds, excluding orders that would fail an assertion, and build the models."""
    spark = warehouse.spark
    deliveries = run_concurrently(
        spark,
        lambda feed: (feed.name, read_delivery(spark, options.feeds, feed)),
        FEEDS,
    )
    result = publish_certified(warehouse, dict(deliveries))
    for model in result.unsound_models:
        print(f"{model} failed its assertions or was skipped")
    return _show_load_outcomes(spark, result.loads) and not result.unsound_models


def _retry_quarantine(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Load the quarantined CSV records that can be parsed with more lenient rules."""
    for feed in FEEDS:
        retry_quarantine(
            warehouse,
            feed,
            PRECISE_FORMATS,
            options.ignore_unknown_columns,
            options.time_patterns,
        )
    return True


def _freshness(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Check whether the landing tables are fresh enough for a build."""
    return _show_and_check(check_landing_freshness(warehouse), problem="blocks_build")


def _build(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Publish the staging views and rebuild the marts."""
    setup.set_up(warehouse)
    if options.gated:
        return _show_and_check(
            build.build_gated(warehouse, _collect_assertions(options)),
            problem="status <> 'passed'",
        )
    row_counts = build.row_counts(build.build_all(warehouse), MARTS)
    return _show_and_check(
        create_small_dataframe(
            warehouse.spark,
            list(row_counts.items()),
            "model_name string, row_count bigint",
        )
    )


def _test(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Run every assertion on the staging models and the marts."""
    return _show_and_check(
        run_assertions(Star.stored_in(warehouse), _collect_assertions(options)),
        problem="NOT passed",
    )


def _nightly(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Load, check freshness, build, test and summarise, stopping at the first stage that fails."""
    stages = nightly.run_nightly(
        warehouse,
        options.feeds,
        options.full_refresh,
        assertions=_collect_assertions(options),
    )
    return _show_and_check(
        create_small_dataframe(warehouse.spark, stages, nightly.STAGE_SCHEMA),
        problem="status <> 'success'",
    )


def _stream_orders(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Load dated order extracts as they arrive in the inbox folder."""
    start_order_loads(warehouse, options.inbox, options.every).awaitTermination()
    return True


def _publish(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Copy marts to the relational database at STARMART_JDBC_URL."""
    publish_marts(
        Database.from_environment(),
        Star.stored_in(warehouse),
        options.schema,
        options.marts,
    )
    return True


def _report(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """Run a report, a quality listing or a learned model on the warehouse."""
    job = REPORTS[options.name]
    job_kwargs = (
        {"as_of": warehouse.clock()}
        if "as_of" in inspect.signature(job).parameters
        else {}
    )
    report_df = job(warehouse.spark, warehouse.location, **job_kwargs)
    if options.output:
        report_df.write.parquet(options.output)
    else:
        report_df.show(SHOWN_ROWS, truncate=False)
    return True


def _superseded(warehouse: Warehouse, options: argparse.Namespace) -> bool:
    """List superseded folders that a retention job can delete when no writes are in progress."""
    for folder in warehouse.superseded():
        print(folder)
    return True


def _collect_assertions(options: argparse.Namespace) -> list[Assertion]:
    custom_assertions = [
        NoRowsFrom.sql(path.stem, path.read_text(encoding="utf-8"))
        for path in options.assertions
    ]
    return [*ALL_ASSERTIONS, *custom_assertions]


def _show_load_outcomes(
    spark: SparkSession, outcomes: Mapping[str, LoadOutcome]
) -> bool:
    rows = [(feed, *outcome) for feed, outcome in outcomes.items()]
    return _show_and_check(
        create_small_dataframe(spark, rows, f"feed string, {OUTCOME_SCHEMA}"),
        problem="status = 'failed'",
    )


def _show_and_check(summary_df: DataFrame, problem: str = "false") -> bool:
    """Print a small summary DataFrame and return True if no row matches the ``problem`` SQL predicate."""
    collected_df = create_small_dataframe(
        summary_df.sparkSession, summary_df.collect(), summary_df.schema.toDDL()
    )
    collected_df.show(SHOWN_ROWS, truncate=False)
    return collected_df.filter(problem).isEmpty()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Marketplace feeds to a tested star schema."
    )
    parser.set_defaults(calendar_start=None, by_month=False)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument("warehouse", help="the warehouse's folder")
        subparser.add_argument(
            "--prefix",
            default="",
            help="put before the names of the catalog namespaces",
        )
        subparser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="run as if it were this time (UTC, no zone)",
        )
        subparser.set_defaults(command=command)
        return subparser

    nightly_parser = add_command("nightly", _nightly)
    add_command("setup", _set_up).add_argument(
        "--restore", metavar="EXTRACT", help="fill the tables from a Parquet extract"
    )
    load_parser = add_command("load", _load)
    certify_parser = add_command("certify", _certify)
    add_command("freshness", _freshness)
    build_parser = add_command("build", _build)
    build_parser.add_argument(
        "--gated", action="store_true", help="test each model before its dependants"
    )
    test_parser = add_command("test", _test)
    settings_parser = add_command("settings", _settings)
    settings_parser.add_argument(
        "--freshness",
        nargs=3,
        action="append",
        default=[],
        metavar=("FEED", "WARN", "ERROR"),
        help="limits in hours",
    )

    load_mode_group = load_parser.add_mutually_exclusive_group()
    load_mode_group.add_argument(
        "--quarantine",
        action="store_true",
        help="replace each table, setting bad rows aside",
    )
    for subparser in (nightly_parser, load_mode_group):
        subparser.add_argument(
            "--full-refresh",
            action="store_true",
            help="ignore the watermark and replace all orders",
        )
    for subparser in (nightly_parser, load_parser, certify_parser):
        subparser.add_argument("feeds", help="the folder of CSV files")
    for subparser in (nightly_parser, build_parser, settings_parser):
        subparser.add_argument(
            "--calendar-start",
            type=date.fromisoformat,
            help="from now on, start dim_date on this day",
        )
    for subparser in (nightly_parser, build_parser):
        subparser.add_argument(
            "--by-month",
            action="store_true",
            help="from now on, store the facts by purchase month",
        )
    for subparser in (nightly_parser, build_parser, test_parser):
        subparser.add_argument(
            "--assertions",
            type=Path,
            nargs="+",
            default=[],
            help="SQL files that select violations",
        )

    stream_parser = add_command("stream-orders", _stream_orders)
    stream_parser.add_argument(
        "inbox", help="the folder that receives extract_date=<day> folders"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, such as '1 minute'",
    )
    retry_parser = add_command("retry-quarantine", _retry_quarantine)
    retry_parser.add_argument(
        "--ignore-unknown-columns",
        action="store_true",
        help="skip fields that the feed lacks",
    )
    retry_parser.add_argument(
        "--time-patterns",
        nargs="+",
        default=[],
        help="further forms, such as 'dd/MM/yyyy HH:mm'",
    )
    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument(
        "marts", nargs="+", choices=MARTS, metavar="MART", help="%(choices)s"
    )
    publish_parser.add_argument(
        "--schema",
        default="marts",
        help="the database schema, created if absent (default: marts)",
    )
    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="%(choices)s"
    )
    report_parser.add_argument(
        "--output",
        help=f"write all rows to this new Parquet folder instead of showing {SHOWN_ROWS}",
    )
    add_command("superseded", _superseded)
    return parser
