"""Operational reports built from the load audit log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import (
    hours_between,
    timestamp_ntz_literal,
    month_key,
    seconds_between,
)
from starmart.quality.freshness import FreshnessLimits


def recent_loads(
    audit_log: DataFrame, now: datetime, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Rank loads started after ``now - lookback``: unfinished loads first, then by finish time descending."""
    # An unpartitioned window is safe here because an hour of audit data is about one row per feed.
    position = F.row_number().over(
        Window.orderBy(F.desc_nulls_first("run_finished_at"), "id")
    )
    return audit_log.filter(
        F.col("run_started_at") > timestamp_ntz_literal(now - lookback)
    ).select(
        position.cast("bigint").alias("position"),
        "source_table",
        "rows_loaded",
        "status",
        "run_finished_at",
    )


def load_reliability(
    audit_log: DataFrame, stale_hours: float = FreshnessLimits.warn_after_hours
) -> DataFrame:
    """Aggregate runs, failures, row counts, run time and recoveries from staleness per table and month."""
    monthly_metrics = audit_log.groupBy(
        "source_table", month_key("run_started_at").alias("run_month")
    ).agg(
        F.count("*").alias("run_count"),
        F.expr("count_if(status = 'failed') AS failed_runs"),
        F.expr("count_if(run_finished_at IS NULL) AS unfinished_runs"),
        F.expr("coalesce(sum(rows_loaded), 0) AS rows_loaded"),
        F.expr("coalesce(sum(rows_rejected), 0) AS rows_rejected"),
        F.avg(seconds_between("run_started_at", "run_finished_at")).alias(
            "mean_seconds"
        ),
    )
    stale_gap_counts = _count_stale_gaps(audit_log, stale_hours)
    return monthly_metrics.join(
        stale_gap_counts, ["source_table", "run_month"], "left"
    ).fillna(0, "stale_spells")


def _count_stale_gaps(audit_log: DataFrame, stale_hours: float) -> DataFrame:
    """Count successful runs that started more than ``stale_hours`` after the previous successful run.

    Such a gap cannot fit in a time bucket of that length, so only each bucket's first and last success are compared.
    """
    time_bucket = F.floor(
        hours_between(timestamp_ntz_literal(datetime.min), "run_started_at")
        / stale_hours
    )
    previous_start = F.lag("last_start").over(
        Window.partitionBy("source_table").orderBy("period")
    )
    return (
        audit_log.filter("status = 'success'")
        .groupBy("source_table", time_bucket.alias("period"))
        .agg(
            F.min("run_started_at").alias("first_start"),
            F.max("run_started_at").alias("last_start"),
        )
        .withColumn("gap_hours", hours_between(previous_start, "first_start"))
        .groupBy("source_table", month_key("first_start").alias("run_month"))
        .agg(F.count_if(F.col("gap_hours") > stale_hours).alias("stale_spells"))
    )
