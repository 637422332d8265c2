"""Initialize a warehouse, or restore one from a backup."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal
from starmart.ingest.control import AuditLog, CheckLog, Watermarks
from starmart.operators.frames import union_all
from starmart.runtime import run_concurrently
from starmart.sources import extracts
from starmart.sources.feeds import FEEDS, Feed
from starmart.sources.tables import Table
from starmart.sources.warehouse import Warehouse


def set_up(warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS) -> None:
    """Create any missing landing tables, control tables and initial watermarks. Safe to run on every startup."""
    run_concurrently(
        warehouse.spark,
        Table.create,
        [*_control_tables(warehouse), *map(warehouse.landing_table, feeds)],
    )
    for feed in feeds:
        if feed.watermark_column:
            Watermarks(warehouse).seed(feed)


def restore(warehouse: Warehouse, folder: str) -> None:
    """Overwrite the landing tables and audit log from an extract, without validation, and reset the watermarks to match."""
    spark = warehouse.spark
    targets = {feed.landing_name: warehouse.landing_table(feed) for feed in FEEDS}
    targets["load_audit_log"] = AuditLog(warehouse).table
    run_concurrently(
        spark,
        lambda name: targets[name].replace(extracts.read_table(spark, folder, name)),
        targets,
    )
    for feed in FEEDS:
        if feed.watermark_column:
            restored_df = targets[feed.landing_name].read()
            new_watermark, row_count = restored_df.agg(
                F.max(feed.watermark_column), F.count("*")
            ).first()
            if new_watermark is not None:
                Watermarks(warehouse).move(feed, new_watermark, row_count)


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count and watermark, if any, of every landing and control table."""

    def summarize_table(
        layer: str, table: Table, watermark: datetime | None = None
    ) -> DataFrame:
        return table.read().select(
            F.lit(layer).alias("namespace_name"),
            F.lit(table.name.rpartition(".")[2]).alias("table_name"),
            F.expr("count(*) AS row_count"),
            timestamp_ntz_literal(watermark).alias("watermark"),
        )

    watermarks = Watermarks(warehouse)
    landing_summaries = [
        summarize_table(
            "raw",
            warehouse.landing_table(feed),
            watermarks.value(feed) if feed.watermark_column else None,
        )
        for feed in FEEDS
    ]
    return union_all(
        landing_summaries
        + [summarize_table("meta", table) for table in _control_tables(warehouse)]
    )


def _control_tables(warehouse: Warehouse) -> list[Table]:
    return [
        control_cls(warehouse).table for control_cls in (Watermarks, AuditLog, CheckLog)
    ]
