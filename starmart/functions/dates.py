"""Date and time expressions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; ``F.lit`` would shift the value by the system time zone."""
    return F.expr(
        f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        if value
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def date_key(column: str) -> Column:
    """Return the yyyyMMdd date dimension key for a date or timestamp."""
    return F.expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def month_key(column: str) -> Column:
    """Return the yyyyMM month key for a date or timestamp."""
    return F.expr(f"year({column}) * 100 + month({column})")


def is_in_month(column: str, month: int | None) -> Column:
    """Match timestamps in a yyyyMM month, using a range to allow predicate pushdown. ``None`` matches nulls."""
    if month is None:
        return F.col(column).isNull()
    month_start = f"make_timestamp_ntz({month // 100}, {month % 100}, 1, 0, 0, 0)"
    return F.expr(
        f"{column} >= {month_start} AND {column} < {month_start} + INTERVAL 1 MONTH"
    )


def month_of_date_key(column: str) -> Column:
    """Convert a yyyyMMdd date key to a yyyyMM month key."""
    return F.expr(f"CAST({column} DIV 100 AS INT)")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed seconds with microsecond precision, negative if ``end`` is before ``start``."""
    start, end = (
        F.col(column) if isinstance(column, str) else column for column in (start, end)
    )
    return (end - start).cast("decimal(18,6)").cast("double")


def hours_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / 3600
