"""Freshness checks for the landing tables, and arrival delay metrics for orders."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import hours_between, timestamp_ntz_literal
from starmart.functions.literals import sql_text
from starmart.operators.frames import union_all
from starmart.sources.feeds import FEEDS, LOADED_AT
from starmart.sources.settings import FreshnessLimits
from starmart.sources.warehouse import Warehouse

_FRESHNESS_STATUS_SQL = """
    CASE WHEN age_hours IS NULL OR age_hours > error_after THEN 'error'
         WHEN age_hours > warn_after THEN 'warn'
         ELSE 'pass' END"""


def check_freshness(
    tables: Mapping[str, DataFrame],
    now: datetime,
    limits: Mapping[str, FreshnessLimits] | None = None,
) -> DataFrame:
    """Return each table's latest load time, its age in hours, and a ``pass``, ``warn`` or ``error`` status.

    An empty table has ``error`` status. ``blocks_build`` is true on every row if any table has that status.
    """
    limits = limits or {}
    result = F.struct(
        "table_name",
        "max_loaded_at",
        "age_hours",
        F.expr(_FRESHNESS_STATUS_SQL).alias("status"),
    )
    return (
        union_all(
            _get_latest_load(name, table, limits.get(name, FreshnessLimits()))
            for name, table in tables.items()
        )
        .withColumn(
            "age_hours", hours_between("max_loaded_at", timestamp_ntz_literal(now))
        )
        .agg(F.collect_list(result).alias("tables"))
        .selectExpr(
            "inline(tables)", "array_contains(tables.status, 'error') AS blocks_build"
        )
    )


def check_landing_freshness(
    warehouse: Warehouse, limits: Mapping[str, FreshnessLimits] | None = None
) -> DataFrame:
    """Check the nine landing tables' freshness against the warehouse clock. ``limits`` override the stored settings."""
    tables = {feed.name: warehouse.landing_table(feed).read() for feed in FEEDS}
    return check_freshness(
        tables,
        warehouse.clock(),
        {**warehouse.settings().freshness_limits, **(limits or {})},
    )


def arrival_delays(raw_orders: DataFrame) -> DataFrame:
    """Return order counts and their cumulative share by number of days between purchase and first load.

    This shows how many recent days of a report are still incomplete because of late-arriving data.
    """
    delays = (
        raw_orders.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.datediff(F.min(LOADED_AT), F.min("order_purchase_timestamp")).alias(
                "delay_days"
            )
        )
        .filter("delay_days IS NOT NULL")
        .groupBy("delay_days")
        .agg(F.count("*").alias("order_count"))
    )
    # Unpartitioned windows are safe here: the input has only one row per distinct delay.
    running, total = (
        F.sum("order_count").over(spec)
        for spec in (Window.orderBy("delay_days"), Window.partitionBy())
    )
    return delays.withColumn("arrived_share", running / total)


def _get_latest_load(name: str, table: DataFrame, limits: FreshnessLimits) -> DataFrame:
    return table.selectExpr(
        f"{sql_text(name)} AS table_name",
        f"max({LOADED_AT}) AS max_loaded_at",
        f"double('{limits.warn_after_hours}') AS warn_after",
        f"double('{limits.error_after_hours}') AS error_after",
    )
